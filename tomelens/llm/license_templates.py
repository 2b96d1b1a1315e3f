"""Notice templates for detecting common licenses."""

from typing import NamedTuple


class Template(NamedTuple):
    """A notice in which square brackets mark the mandatory key phrases. The rest only adds to the score."""

    label: str
    notice: str


# Minimal phrases that identify a license by name.
MENTIONS = (
    Template("mit", "[under the MIT license]"),
    Template("apache-2", "[Apache License, Version 2]"),
    Template("cc-by-nc", "[CC BY-NC]"),
)

# Opening words of the license texts and their standard notices.
NOTICES = (
    Template(
        "mit",
        "[Permission is hereby granted, free of charge], to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to [deal in the Software without restriction]',
    ),
    Template(
        "apache-2",
        "You may obtain a copy of the License at http://www.[apache.org/licenses/LICENSE-2.0]",
    ),
    Template(
        "bsd",
        "[Redistribution and use in source and binary forms], with or without modification, "
        "[are permitted] provided that the following conditions are met",
    ),
    Template(
        "isc",
        "[Permission to use, copy, modify], and/or distribute this software for any purpose "
        "[with or without fee is hereby granted]",
    ),
    *(
        Template(label, notice)
        for label, name, version in (
            ("gpl-2", "GNU General Public License", "2"),
            ("gpl-3", "GNU General Public License", "3"),
            ("lgpl-2.1", "GNU Lesser General Public License", "2.1"),
            ("lgpl-3", "GNU Lesser General Public License", "3"),
            ("agpl-3", "GNU Affero General Public License", "3"),
        )
        for notice in (
            f"licensed under the [{name}], [version {version}]",
            f"under the terms of the [{name}] as published by the Free Software Foundation, either [version {version}]",
        )
    ),
    Template(
        "mpl-2",
        "This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]",
    ),
    Template(
        "unlicense",
        "This is [free and unencumbered software released into the public domain]",
    ),
    Template("cc0", "dedicated to the public domain under [CC0 1.0] Universal"),
    Template("cc-by", "licensed under [CC BY 4.0]"),
    Template(
        "cc-by",
        "licensed under a [Creative Commons Attribution 4.0] International License",
    ),
    Template("cc-by-sa", "licensed under [CC BY-SA]"),
    Template(
        "cc-by-sa", "licensed under a [Creative Commons Attribution-ShareAlike] License"
    ),
    Template("cc-by-nd", "licensed under [CC BY-ND]"),
    Template(
        "cc-by-nd",
        "licensed under a [Creative Commons Attribution-NoDerivatives] License",
    ),
    Template(
        "cc-by-nc",
        "licensed under a [Creative Commons Attribution-NonCommercial] License",
    ),
    Template("all-rights-reserved", "[All rights reserved]"),
)

TEMPLATES = MENTIONS + NOTICES

"""Extract links, category tags and redirects from page text."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    coalesce,
    get,
    lit,
    regexp_extract_all,
    transform,
)

from tomelens.functions.titles import CATEGORY_PREFIX, as_title


def _extract_targets(
    text: Column | str, before: str = "", condition: str = ""
) -> Column:
    """Extract targets from ``[[target#section|label]]``. Possessive quantifiers avoid backtracking on unclosed links."""
    pattern = before + r"\[\[" + condition + r"([^\[\]|#]*+)[^\[\]]*+\]\]"
    return array_distinct(
        transform(regexp_extract_all(text, lit(pattern), 1), as_title)
    )


def extract_all_targets(text: Column | str) -> Column:
    """Return the distinct non-empty targets of links and category tags, or an empty array for null text."""
    return coalesce(array_remove(_extract_targets(text), ""), array())


def link_targets(text: Column | str) -> Column:
    """Return the distinct titles that the text links to, excluding category tags."""
    return _extract_targets(text, condition=f"(?!{CATEGORY_PREFIX})")


def category_tags(text: Column | str) -> Column:
    """Return the distinct categories tagged in the text, including the namespace prefix."""
    return _extract_targets(text, condition=f"(?={CATEGORY_PREFIX})")


def redirect_target(text: Column | str) -> Column:
    """Return the target title of a redirect, or null for other pages."""
    return get(_extract_targets(text, before=r"\A(?i:#REDIRECT) *+"), 0)


def has_redirect_marker(text: Column) -> Column:
    """Return whether the text starts with a redirect marker, even if it has no valid target."""
    return coalesce(text.rlike(r"\A(?i:#REDIRECT)"), lit(False))

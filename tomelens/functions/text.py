"""Column expressions for text size, checksums and display formatting."""

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat,
    format_number,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    substring,
    transform,
    when,
)

UNCATEGORIZED = "uncategorized"

_SCORED_LABEL_PATTERN = r"(?s)\A(.*) \((-?\d+\.\d\d)\)\z"
_CHECKSUM_PATTERN = r"\A[0-9a-z]{31}\z"


def byte_size(text: Column | str) -> Column:
    """Return the UTF-8 length in bytes, or 0 for null."""
    return coalesce(octet_length(text), lit(0)).cast("bigint")


def truncate_text(text: Column, width: int) -> Column:
    return when(
        length(text) > width, concat(substring(text, 1, width - 3), lit("..."))
    ).otherwise(text)


def _base36_to_hex(checksums: pa.Array) -> pa.Array:
    return pa.array(
        [
            checksum and f"{int(checksum, 36):040x}"
            for checksum in checksums.to_pylist()
        ],
        pa.string(),
    )


def matches_checksum(text: Column, checksum: Column) -> Column:
    """Return whether ``checksum`` matches the text's SHA-1 in dump format: 31 lowercase base-36 digits.

    No Spark numeric type holds 160 bits, so the checksum is converted in a Python UDF. The text stays in the JVM.
    """
    digest = arrow_udf(_base36_to_hex, "string")(
        when(checksum.rlike(_CHECKSUM_PATTERN), checksum)
    )
    return coalesce(digest == sha1(text), lit(False))


def render_list(names: Column | str) -> Column:
    """Format an array as ``['a', "b's"]``, or as ``None`` if it is null."""

    def quote_name(name: Column) -> Column:
        quote = when(name.contains("'") & ~name.contains('"'), '"').otherwise("'")
        backslash = lit("\\")
        escaped = replace(
            replace(name, backslash, lit("\\\\")), quote, concat(backslash, quote)
        )
        return concat(quote, escaped, quote)

    formatted = concat(
        lit("["), array_join(transform(names, quote_name), ", "), lit("]")
    )
    return coalesce(formatted, lit("None"))


def format_scored_label(label: Column, score: Column) -> Column:
    """Format a label and score as ``music (0.80)``, or return ``uncategorized`` if either is null."""
    formatted = concat(
        label.cast("string"), lit(" ("), format_number(score, 2), lit(")")
    )
    return coalesce(formatted, lit(UNCATEGORIZED))


def parse_scored_label(category: Column) -> tuple[Column, Column]:
    """Parse :func:`format_scored_label` output into a label and an exact decimal score (null if absent)."""
    label = regexp_replace(category, _SCORED_LABEL_PATTERN, "$1")
    return label, regexp_extract(category, _SCORED_LABEL_PATTERN, 2).try_cast(
        "decimal(5,2)"
    )

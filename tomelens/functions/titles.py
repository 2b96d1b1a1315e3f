"""Page title normalization, encoding and tokenization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    trim,
    url_encode,
    when,
)

NAMESPACES = ("Category", "Help", "Module", "Project", "Template")
MAIN_NAMESPACE = "Main"
CATEGORY_PREFIX = "Category:"


def as_title(article: Column | str) -> Column:
    """Convert underscores back to spaces in titles from logs, top lists and links."""
    return replace(article, lit("_"), lit(" "))


def is_category(title: Column) -> Column:
    return title.startswith(CATEGORY_PREFIX)


def namespace(title: Column | str) -> Column:
    prefix = regexp_extract(title, r"\A([^:]*):", 1)
    return when(prefix.isin(*NAMESPACES), prefix).otherwise(MAIN_NAMESPACE)


def title_key(title: Column | str) -> Column:
    """Return a normalized key for matching titles that differ only in case, underscores or extra spaces."""
    return trim(regexp_replace(lower(title), "[ _]+", " "))


def percent_encode(title: Column | str) -> Column:
    """Percent-encode a title for use as a URL path segment or query value."""
    return replace(url_encode(title), lit("+"), lit("%20"))


def words(text: Column | str) -> Column:
    """Tokenize text into runs of letters. Lowercasing happens afterward because it can add combining marks."""
    return transform(
        regexp_extract_all(text, lit(r"\p{L}+"), 0), lambda word: lower(word)
    )

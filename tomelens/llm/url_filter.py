"""Allow or block pages by URL, using a small set of site-level rules and a block list of any size.

URLs are canonicalized before being matched against the block list. A Bloom filter rules out almost
all unlisted pages map-side, so only possible matches are shuffled for the exact join.
"""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rtrim,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
)

from tomelens.llm.bloom import MAX_FILTER_BYTES, BloomFilter
from tomelens.llm.frames import stage
from tomelens.operators.relational import lookup

_HOST_PATH_QUERY = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
# Host components that don't change which site is identified: credentials, "www.", a trailing dot, a default port.
_HOST_STRIP_PATTERN = r"(?s)\A(?:.*@)?(?:www\.)?|\.?(?::80|:443)?\z"
_TRACKING_PARAMETER = r"(?i)\A(?:utm_[a-z]+|gclid|fbclid|msclkid)(?:=|\z)"


class Rule(NamedTuple):
    """A rule that matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def extract_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``; empty if missing."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return _extract_url_part(url, 2)


def _extract_url_part(url: Column, group: int) -> Column:
    return coalesce(regexp_extract(url, _HOST_PATH_QUERY, group), lit(""))


def canonical_url(url: Column) -> Column:
    """Return the canonical URL, or null if there is no host.

    It consists of the normalized host, the path without trailing slashes and the sorted non-tracking query parameters.
    """
    host = regexp_replace(extract_host(url), _HOST_STRIP_PATTERN, "")
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return when(
        host != "",
        concat_ws("?", concat(host, rtrim(extract_path(url), lit("/"))), query),
    )


def _matching_rule_field(rules: Sequence[Rule], field: str) -> Column:
    """Return ``field`` of the longest rule matching the ``host`` and ``path`` columns. Block rules win ties."""
    dotted_host = concat(lit("."), "host")
    path = col("path")
    match_exprs = (
        when(
            dotted_host.endswith(f".{rule.host.lower()}") & path.startswith(rule.path),
            getattr(rule, field),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (len(rule.name), rule.verdict, rule.name),
            reverse=True,
        )
    )
    return coalesce(*match_exprs, lit(None).cast("string"))


def filter_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[Rule] = (),
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, ``canonical_url``, ``listed``, the matching ``rule`` and the ``verdict``.

    Both DataFrames must have a ``url`` column. The longest matching rule takes precedence; if none
    matches, a page is blocked if it is on the block list. URLs that are null or lack ``://`` get an
    empty host and path and are allowed. In the block list, such URLs and duplicates are ignored.
    An empty block list blocks nothing. Duplicate pages are preserved, other columns pass through,
    and output columns overwrite existing ones of the same name.
    """
    canonical = canonical_url(col("url"))
    blocked_urls = stage(
        block_list.select(canonical.alias("canonical_url")).distinct()
    ).dropna()
    url_hash = xxhash64("canonical_url")
    maybe_listed = BloomFilter.build(
        blocked_urls, url_hash, max_filter_bytes
    ).may_contain(url_hash)

    canonical_pages = pages.drop("listed").withColumn("canonical_url", canonical)
    checked_candidates = lookup(
        canonical_pages.filter(maybe_listed),
        blocked_urls.withColumn("listed", lit(True)).hint("shuffle_hash"),
        "canonical_url",
    )
    default_verdict = when(col("listed"), "block").otherwise("allow")
    return (
        canonical_pages.filter(~maybe_listed)
        .unionByName(checked_candidates, allowMissingColumns=True)
        .withColumns(
            {"listed": col("listed").isNotNull(), "host": extract_host(col("url"))}
        )
        .withColumn("path", extract_path(col("url")))
        .withColumns(
            {
                "rule": _matching_rule_field(rules, "name"),
                "verdict": coalesce(
                    _matching_rule_field(rules, "verdict"), default_verdict
                ),
            }
        )
    )

"""Tests for URL filtering. All URLs and credentials are synthetic."""

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, lit, xxhash64

from tests.support import assert_rows_equal, create_df
from tomelens.llm.bloom import BloomFilter
from tomelens.llm.url_filter import Rule, canonical_url, filter_urls

RULES = [
    Rule("block", "net"),
    Rule("allow", "example.net", "/en/"),
    Rule("allow", "a.org"),
    Rule("block", "a.org"),
]


def create_urls_df(spark, urls):
    return create_df(spark, "url string", [(url,) for url in urls])


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(20_000).select(xxhash64("id").alias("hash"))
    bloom = BloomFilter.build(keys_df, col("hash"))
    assert len(bloom.passing(keys_df.toArrow()["hash"].to_numpy())) == 20_000
    assert (
        len(bloom.passing(np.random.default_rng(0).integers(-(2**63), 2**63, 100_000)))
        < 500
    )


def test_canonicalizes_urls(spark):
    cases = {
        "HTTP://user:secret@WWW.Example.com:80/A/?b=2&utm_source=x&a=1#top": "example.com/A?a=1&b=2",
        "https://example.com./": "example.com",
        "https://example.com:8080?gclid=1": "example.com:8080",
        "example.com/no-scheme": None,
        None: None,
    }
    assert_rows_equal(
        create_urls_df(spark, cases).select("url", canonical_url(col("url"))),
        cases.items(),
    )


def test_longest_matching_rule_takes_precedence_over_blocklist(spark):
    long_path = "/" + "x" * 500_000
    cases = {
        "http://A.Example.NET/en/1?q#f": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?to=http://x/": ("example.net", "", None, "allow"),
        "http://internet/": ("internet", "/", None, "allow"),
        "http://a.org/tie": ("a.org", "/tie", "a.org/", "block"),
        "https://www.spam.test/1/#a": ("www.spam.test", "/1/", None, "block"),
        "http://É.test" + long_path: ("É.test", long_path, None, "allow"),
        "spam.test/1": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    conflicting_columns = dict.fromkeys(
        ["host", "listed", "verdict", "hash"], lit("own")
    )
    pages_df = create_urls_df(spark, [*cases, *cases]).withColumns(conflicting_columns)
    blocklist_df = create_urls_df(
        spark,
        [
            "http://spam.test/1",
            "http://spam.test/1/",
            "http://a.example.net/en/1?q",
            "",
            None,
        ],
    )
    result_df = filter_urls(pages_df, blocklist_df, RULES).select(
        "url", "host", "path", "rule", "verdict", "hash"
    )
    assert_rows_equal(
        result_df, [(url, *expected, "own") for url, expected in cases.items()] * 2
    )


@pytest.mark.parametrize("n_listed", [0, 500])
def test_join_removes_false_positives_from_saturated_bloom_filter(spark, n_listed):
    pages_df = spark.range(1_000).withColumn(
        "url", concat(lit("http://site.test/"), "id")
    )
    result_df = filter_urls(
        pages_df, pages_df.filter(col("id") < n_listed), max_filter_bytes=32
    )
    assert_rows_equal(
        result_df.select("id", "verdict"),
        [(n, "block" if n < n_listed else "allow") for n in range(1_000)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(
            create_urls_df(spark, []), create_urls_df(spark, []), RULES
        ).collect()
        == []
    )

"""Tests comparing column expressions with their pure Python equivalents."""

import hashlib
from datetime import date, datetime
from urllib.parse import unquote

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.odd_tables import TITLES
from tests.support import at, create_df
from tomelens.functions import dates, markup, text, titles
from tomelens.functions.dates import DateRange

VALUE = "value"


@pytest.fixture
def apply(spark):
    def evaluate(column_fn, values, data_type="string"):
        df = create_df(spark, f"{VALUE} {data_type}", [(value,) for value in values])
        return df.select(column_fn(col(VALUE))).toArrow()[0].to_pylist()

    return evaluate


def test_percent_encoding_round_trips(apply):
    assert [
        unquote(encoded) for encoded in apply(titles.percent_encode, TITLES)
    ] == list(TITLES)


def test_percent_encoding_escapes_all_but_safe_characters(apply):
    assert apply(titles.percent_encode, ["a.-_*", "/?#& +~é"]) == [
        "a.-_*",
        "%2F%3F%23%26%20%2B%7E%C3%A9",
    ]


def test_words_are_tokenized_on_non_letters(apply):
    actual = apply(
        titles.words, ["Rock'n'Roll_2nd", "東京 Éa", "e\u0301clair", "12 🙂", None]
    )
    assert actual == [
        ["rock", "n", "roll", "nd"],
        ["東京", "éa"],
        ["e", "clair"],
        [],
        None,
    ]


def test_namespace_requires_exact_known_prefix(apply):
    assert apply(titles.namespace, ["Help:a:b", "help:a", " Help:a", "Help", None]) == [
        "Help",
        *["Main"] * 4,
    ]


def test_title_key_normalizes_only_case_spaces_and_underscores(apply):
    assert apply(titles.title_key, ["_ É_  B ", "a\tb", "__"]) == ["é b", "a\tb", ""]


def test_render_list_matches_python_str(apply):
    lists = [
        None,
        [],
        ["a", "a"],
        ["it's"],
        ['"q"'],
        ["'both\""],
        ["back\\slash", "é🙂"],
    ]
    assert apply(text.render_list, lists, "array<string>") == [
        str(names) for names in lists
    ]


def test_score_rounding_matches_python_formatting(apply):
    scores = [0.0, 0.005, 0.125, 0.375, 0.905, 0.995, 1.0, -0.4]
    actual = apply(
        lambda score: text.format_scored_label(lit("art"), score),
        [*scores, None],
        "double",
    )
    assert actual == [*(f"art ({score:.2f})" for score in scores), "uncategorized"]


def test_parse_scored_label_splits_at_last_parenthesis(apply):
    categories = ["art (fine) (0.50)", "uncategorized"]
    assert apply(lambda value: text.parse_scored_label(value)[0], categories) == [
        "art (fine)",
        "uncategorized",
    ]
    assert apply(lambda value: text.parse_scored_label(value)[1], categories) == [
        0.5,
        None,
    ]


def test_truncate_text_counts_code_points(apply):
    actual = apply(
        lambda value: text.truncate_text(value, 5), ["🙂" * 5, "🙂" * 6, None]
    )
    assert actual == ["🙂" * 5, "🙂🙂...", None]


def test_checksums_must_be_zero_padded_lowercase_base36(apply):
    def checksum(content):
        return (
            np.base_repr(int(hashlib.sha1(content.encode()).hexdigest(), 16), 36)
            .lower()
            .zfill(31)
        )

    padding_case = next(
        content for content in map(str, range(999)) if checksum(content).startswith("0")
    )
    valid = [(content, checksum(content)) for content in (*TITLES, padding_case)]
    invalid = [
        ("a", checksum("b")),
        ("a", checksum("a").upper()),
        (padding_case, checksum(padding_case)[1:]),
        ("a", "z" * 31),
    ]
    actual = apply(
        lambda pair: text.matches_checksum(pair[0], pair[1]),
        valid + invalid,
        "array<string>",
    )
    assert actual == [True] * len(valid) + [False] * len(invalid)


def test_extracts_link_targets_and_category_tags(apply):
    page = (
        "[[A_b|label]] [[A b#part]] [[ c ]] [[x[y]] [[[d]]] [[Category:E_f|key]] [[open"
    )
    assert apply(markup.link_targets, [page, None]) == [["A b", " c ", "d"], None]
    assert apply(markup.category_tags, [page]) == [["Category:E f"]]


def test_extracts_link_at_end_of_long_text(apply):
    assert apply(
        markup.link_targets, ["[[" + "never closed " * 200_000 + "[[Last]]"]
    ) == [["Last"]]


def test_redirect_must_be_at_start_of_text(apply):
    pages = [
        "#redirect  [[A_b#c]] [[D]]",
        " #REDIRECT [[A]]",
        "#REDIRECT: [[A]]",
        "#REDIRECT [[A",
    ]
    assert apply(markup.redirect_target, pages) == ["A b", None, None, None]


def test_parses_only_valid_timestamps_in_exact_format(apply):
    invalid = [
        "2023-02-29T00:00:00Z",
        "2024-01-01T23:59:60Z",
        "2024-1-1T00:00:00Z",
        "2024-01-01T00:00:00",
        "",
        None,
    ]
    actual = apply(dates.parse_iso_time, ["2024-02-29T23:59:59Z", *invalid])
    assert actual == [at("2024-02-29T23:59:59"), *[None] * len(invalid)]


def test_date_boundaries_use_utc(apply):
    timestamps = [
        at("1969-12-31T23:59:59.5"),
        at("2024-12-01"),
        at("2024-12-31T23:59:59.9"),
        at("2025-01-01"),
    ]
    assert apply(dates.utc_date, timestamps, "timestamp") == list(
        map(datetime.date, timestamps)
    )
    assert apply(
        DateRange.month_of(date(2024, 12, 9)).covers, timestamps, "timestamp"
    ) == [False, True, True, False]


def test_date_ranges():
    assert DateRange.trailing(date(2024, 12, 31), 180).label == "20240704/20241231"
    assert DateRange(date(2023, 12, 31), date(2024, 1, 1)).months() == [
        date(2023, 12, 1),
        date(2024, 1, 1),
    ]
    with pytest.raises(ValueError, match="ends before"):
        DateRange(date(2024, 1, 2), date(2024, 1, 1))

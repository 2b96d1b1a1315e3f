"""Tests for API response parsing. All response bodies, including the malformed ones, are synthetic."""

import json

import pytest

from tests.support import assert_rows_equal, at, create_df
from tomelens.defaults import REPORT_PERIOD
from tomelens.functions import answers
from tomelens.operators import responses


@pytest.fixture
def check(spark):
    def assert_parses_to(parser, expected, status=200):
        responses_df = create_df(
            spark, "http_status int, body string", [(status, body) for body in expected]
        )
        assert {
            body: tuple(parsed)
            for body, parsed in responses_df.select("body", parser()).collect()
        } == expected

    return assert_parses_to


def pages(*page_entries):
    return json.dumps({"query": {"pages": dict(zip(("9", "3", "5"), page_entries))}})


def test_view_total_distinguishes_zero_from_null(check):
    check(
        answers.view_total,
        {
            '{"items":[{"views":3},{"views":4000000000}]}': ("ok", 4_000_000_003),
            ' \n{"items":[]}\n': ("ok", 0),
            '{"items":[{"views":3}],"continue":null}': ("incomplete", 3),
            '{"items":[{"views":3},{"x":4}]}': ("malformed", None),
            '{"items":[{"views":"3"}]}': ("malformed", None),
            '{"items":[{"views":3.5}]}': ("malformed", None),
            '{"items":[{"views":true}]}': ("malformed", None),
            '{"items":[{"views":3},7]}': ("malformed", None),
            '{"items":[null]}': ("malformed", None),
            '{"items":{"views":3}}': ("malformed", None),
            '{"items":"[]"}': ("malformed", None),
            "{}": ("malformed", None),
        },
    )


def test_rejects_body_that_is_not_a_single_json_object(check):
    bodies = (
        None,
        "",
        "<html>",
        '{"items":[',
        '{"items":[]}}',
        '{"items":[]} {}',
        "{'items':[]}",
        '[{"items":[]}]',
    )
    check(
        answers.view_total,
        dict.fromkeys((*bodies, "null", '{"items":[]},"more":{}'), ("not_json", None)),
    )


def test_unmatched_closing_brackets_cannot_bypass_json_validation(check):
    bodies = [
        f'{{"items":[{{"views":1}}]}}],{field}}} junk'
        for field in ('"whole":true', '"seal":0')
    ]
    check(answers.view_total, dict.fromkeys(bodies, ("not_json", None)))


@pytest.mark.parametrize(
    ("status", "outcome"),
    [(None, "no_answer"), (404, "http_error"), (503, "http_error")],
)
def test_valid_body_is_ignored_unless_status_is_200(check, status, outcome):
    check(answers.view_total, {'{"items":[{"views":3}]}': (outcome, None)}, status)


def test_category_list_uses_last_page_with_categories_array(check):
    x = {"title": "Category:X"}
    y = {"title": "Category:Y"}
    check(
        answers.category_list,
        {
            pages({"categories": [y, x, {"ns": 14}, None, y]}): (
                "ok",
                ["Category:Y", "Category:X", "Category:Y"],
            ),
            pages({"categories": [x]}, {"categories": [y]}, {}): ("ok", ["Category:Y"]),
            pages({"categories": [x]}, {"categories": []}): ("ok", []),
            pages({"categories": [x, 5]}, {"categories": "none"}, 7): (
                "ok",
                ["Category:X"],
            ),
            pages({"missing": ""}): ("ok", []),
            '{"error":{"code":"x"}}': ("malformed", []),
            "not json": ("not_json", None),
        },
    )


def test_edit_count_uses_first_page(check):
    check(
        answers.edit_count,
        {
            pages({"revisions": [{"revid": 1}, {}]}, {"revisions": [{}]}): ("ok", 2),
            pages({"revisions": [{"revid": "x"}, None, 3]}): ("ok", 3),
            pages({"missing": ""}, {"revisions": [{}]}): ("ok", 0),
            pages(): ("malformed", None),
            '{"query":{"pages":[]}}': ("malformed", None),
            '{"error":{}}': ("malformed", None),
        },
    )


def test_top_list_preserves_all_entries_of_first_item(check):
    entries = [
        {"article": "A", "views": 9},
        {"views": 8},
        {"article": "A", "views": "many"},
    ]
    body = json.dumps({"items": [{"articles": entries}, {"articles": entries}]})
    check(
        answers.top_list,
        {
            body: ("ok", [("A", 9), (None, 8), ("A", None)]),
            '{"items":[]}': ("malformed", None),
        },
    )


def test_uses_latest_response_even_if_request_failed(spark):
    def make_response(
        response_id, title, status, views, fetch_date, date_range=REPORT_PERIOD.label
    ):
        return (
            response_id,
            "pageviews",
            title,
            date_range,
            status,
            json.dumps({"items": [{"views": views}]}),
            at(fetch_date),
        )

    rows = [
        make_response(2, "Failed later", 200, 1, "2025-01-01"),
        make_response(1, "Failed later", 500, 2, "2025-01-02"),
        make_response(4, "Same second", 200, 4, "2025-01-01"),
        make_response(3, "Same second", 200, 3, "2025-01-01"),
        make_response(5, "Other dates", 200, 5, "2025-01-01", "20240101/20240131"),
    ]
    titles_df = create_df(
        spark,
        "title string",
        [("Failed later",), ("Same second",), ("Other dates",), (None,)],
    )
    assert_rows_equal(
        responses.enrich(
            titles_df,
            responses.view_totals(
                create_df(spark, "api_responses", rows), REPORT_PERIOD
            ),
        ),
        [
            ("Failed later", 500, "http_error", None),
            ("Same second", 200, "ok", 4),
            ("Other dates", None, "no_response", None),
            (None, None, "no_response", None),
        ],
    )

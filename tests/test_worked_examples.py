"""Queries on a handful of made-up rows, against results worked out by hand."""

import json
from datetime import date, datetime

import pytest

from tests import odd_tables
from tests.support import assert_rows_equal, at
from tomelens.plans.catalog import QUERIES

JANUARY, FEBRUARY, DECEMBER = (date(2024, month, 1) for month in (1, 2, 12))
TWO_TOPICS = {
    "word_vectors": [("song", [1.0, 0.0]), ("hill", [0.0, 1.0])],
    "topic_labels": [("music", [1.0, 0.0]), ("geography", [0.0, 1.0])],
}


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, odd_tables.write(tmp_path, tables)
    )


def december_date(day):
    return DECEMBER.replace(day=day)


def make_page(page_id, title, text=None, timestamp=None):
    return page_id, title, {"text": text, "timestamp": timestamp}


def view(log_id, article, day, views, received=None):
    return log_id, "simple", article, None, None, at(day), views, at(received or day)


def make_edit(rev_id, page_id, day, **more):
    return {
        "rev_id": rev_id,
        "page_id": page_id,
        "edited_at": at(day),
        "received_at": at(day),
        **more,
    }


def top_list(response_id, day, articles, status=200):
    body = json.dumps(
        {
            "items": [
                {
                    "articles": [
                        {"article": name, "views": views} for name, views in articles
                    ]
                }
            ]
        }
    )
    return (
        response_id,
        "en",
        "all-access",
        december_date(day),
        status,
        body,
        at("2025-01-01"),
    )


def make_response(
    response_id, endpoint, title, status=200, body=None, day="2024-12-10"
):
    return (
        response_id,
        endpoint,
        title,
        "20241201/20241231" if endpoint == "pageviews" else None,
        status,
        body,
        at(day),
    )


TOP_LISTS = [
    top_list(1, 1, [("A", 9), ("B", 5), ("C", 4), ("D", 1)]),
    top_list(2, 2, [("B", 7), ("A", None), ("C", 3), (None, 2), ("B", 1), ("E", 1)]),
    top_list(3, 3, [("A", 8)]),
    top_list(4, 3, [("A", 8)], status=500),
    top_list(5, 4, [("A", 6)]),
]


def test_streaks_end_at_a_failed_list(run):
    streaks = [
        ("A", 1, 2, 2, 1, 9),
        ("A", 4, 4, 1, 1, 6),
        ("B", 1, 2, 2, 1, 12),
        ("C", 1, 2, 2, 3, 7),
    ]
    streaks += [("D", 1, 1, 1, 4, 1), ("E", 2, 2, 1, 6, 1)]
    expected = [
        (article, december_date(first), december_date(last), *rest)
        for article, first, last, *rest in streaks
    ]
    assert_rows_equal(
        run("trending_streaks", top_responses=TOP_LISTS).drop("project", "access"),
        expected,
    )


def test_movers_need_a_list_on_the_day_before(run):
    moves = [
        ("B", 1, 2, "rose"),
        ("A", 2, 1, "fell"),
        ("C", 3, 3, "same"),
        ("E", 6, None, "entered"),
    ]
    expected = [(december_date(2), *move) for move in (*moves, ("D", None, 4, "left"))]
    assert_rows_equal(
        run("trending_movers", top_responses=TOP_LISTS).drop("project", "access"),
        expected,
    )


def test_spikes_at_their_limits(run):
    days = [
        ("Early", "01-28", 900),
        ("Level", "01-01", 280),
        ("Level", "01-29", 50),
        ("Above", "01-01", 279),
    ]
    days += [
        ("Above", "01-29", 50),
        ("Small", "01-29", 49),
        ("Aged", "01-01", 999),
        ("Aged", "01-30", 60),
    ]
    log = [
        view(number, article, f"2024-{day}", views)
        for number, (article, day, views) in enumerate(days)
    ]
    expected = [
        ("Above", date(2024, 1, 29), 50, 279),
        ("Aged", date(2024, 1, 30), 60, 0),
    ]
    assert_rows_equal(run("view_spikes", view_log=log * 2).drop("project"), expected)


EDITS = [
    make_edit(1, 1, "2024-01-05", user_id=7, username="Old"),
    make_edit(2, 1, "2024-01-05", user_id=7, username="New"),
    make_edit(3, 2, "2024-01-31T23:59:59", user_id=8, username="Once"),
    make_edit(4, 2, "2024-01-09"),
    make_edit(5, 1, "2024-02-01", user_id=7, username="New"),
    make_edit(6, 2, "2024-02-02", user_id=7),
]


def test_contributors_by_month(run):
    expected = [
        (7, JANUARY, "New", 2, 1, 1, True, 0.5),
        (8, JANUARY, "Once", 1, 1, 1, True, 0.25),
        (None, JANUARY, None, 1, 1, 1, True, 0.25),
        (7, FEBRUARY, None, 2, 2, 2, False, 1.0),
    ]
    assert_rows_equal(run("contributor_activity", revision_log=EDITS * 2), expected)


def test_one_of_two_newcomers_stays(run):
    assert_rows_equal(
        run("editor_retention", revision_log=EDITS),
        [(JANUARY, 0, 2, 1.0), (JANUARY, 1, 1, 0.5)],
    )


def test_reverts_and_what_they_undo(run):
    histories = {
        1: ["a", "b", "a", "b", "c"],
        2: ["a", "a", None, None, "a"],
        3: [None, "a", None],
    }
    edits = [
        make_edit(10 * page_id + step, page_id, "2024-01-01", sha1=sha1)
        for page_id, history in histories.items()
        for step, sha1 in enumerate(history)
    ]
    assert_rows_equal(
        run("edit_reverts", revision_log=edits),
        [(1, 5, 2, 2, 2), (2, 5, 1, 2, 2), (3, 3, 0, 0, 3)],
    )


def test_correlation_counts_pages_without_rows_as_zero(run):
    """Views 0, 1, 5 against edits 0, 0, 1; as ranks 1, 2, 3 against 1.5, 1.5, 3."""
    found = run(
        "views_edits_correlation",
        dump_pages=[make_page(1, "A"), make_page(2, "B b"), make_page(3, "C")],
        view_log=[
            view(1, "B_b", "2024-12-01", 1),
            view(2, "C", "2024-12-02", 5),
            view(3, "C", "2024-11-02", 5),
        ],
        revision_log=[make_edit(1, 3, "2024-12-03")],
    )
    assert_rows_equal(found, [(DECEMBER, 2, 1, 3 / (14 * 2 / 3) ** 0.5, 3**0.5 / 2)])


def test_reasons_to_fetch_again(run):
    tries = [
        ("pageviews", "A", 200),
        ("categories", "A", 404),
        ("revisions", "A", 200),
        ("revisions", "A", 429),
    ]
    tries += [
        ("categories", "B", 503),
        ("categories", "B", 200),
        ("revisions", "B", None),
    ]
    found = run(
        "refetch_backlog",
        dump_pages=[make_page(1, "A"), make_page(2, "B"), make_page(3, "")],
        api_responses=[
            make_response(number, *one_try) for number, one_try in enumerate(tries)
        ],
        revision_log=[make_edit(1, 1, "2024-12-11"), make_edit(2, 2, "2024-12-10")],
    )
    expected = [
        ("categories", "A", "outdated"),
        ("revisions", "A", "failed"),
        ("revisions", "B", "failed"),
    ]
    assert_rows_equal(
        found.drop("fetched_at"), [*expected, ("pageviews", "B", "never_fetched")]
    )


def test_pagerank_of_one_link(run):
    """A's score goes from a to 0.075 + 0.425 * (1 - a) in each round, starting at 0.5."""
    limit = 0.5 / 1.425
    score = limit + (0.5 - limit) * 0.425**20
    pages = [
        make_page(1, "A", "[[B_b|x]] [[B b#y]] [[A]] [[Nowhere]] [[Category:B b]]"),
        make_page(2, "B b"),
    ]
    assert_rows_equal(
        run("link_pagerank", dump_pages=pages), [(1, 0, 1, score), (2, 1, 0, 1 - score)]
    )


def test_nearest_centroids(run):
    vectors = [
        (1, [3, 4], 7),
        (2, [3, -4], 7),
        (3, [0, 2], 5),
        (4, [1, 1], None),
        (5, [0, 0], 7),
    ]
    rows = [
        (vec_id, [*map(float, start), *[0.0] * 62], label)
        for vec_id, start, label in vectors
    ] + [(6, [1.0], 7)]
    expected = [
        (1, 5, 0.8, "5 (0.80)"),
        (2, 7, 0.6, "7 (0.60)"),
        (3, 5, 1.0, "5 (1.00)"),
        (4, 5, 0.5**0.5, "5 (0.71)"),
    ]
    unusable = [(vec_id, None, None, "uncategorized") for vec_id in (5, 6)]
    assert_rows_equal(
        run("embedding_centroid_labels", embeddings=rows), expected + unusable
    )


def test_wanted_pages(run):
    pages = [
        make_page(1, "A", "[[Red link]] [[Red_link|x]] [[B]] [[Category:C]] [[#top]]")
    ]
    pages.append(make_page(2, "B", "[[Red link]] [[a]]"))
    log = [view(1, "Red_link", "2024-12-31", 4), view(2, "Red_link", "2024-11-30", 9)]
    assert_rows_equal(
        run("wanted_pages", dump_pages=pages, view_log=log),
        [("Red link", 2, 4), ("a", 1, 0)],
    )


def test_outdated_pages(run):
    pages = [
        make_page(1, "A", timestamp="2024-01-05T00:00:00Z"),
        make_page(2, "B", timestamp="yesterday"),
    ]
    expected = [(1, "A", datetime(2024, 1, 5), 1, datetime(2024, 2, 1))]
    assert_rows_equal(
        run("outdated_pages", dump_pages=pages, revision_log=EDITS * 2), expected
    )


def test_delivery_of_the_view_log(run):
    log = [view(1, "A", "2024-12-01", 2, "2024-12-03")] * 3 + [
        view(2, None, "2024-12-01", 5, "2024-12-03T00:30")
    ]
    assert_rows_equal(
        run("view_log_delivery", view_log=log),
        [("simple", DECEMBER, 2, 2, 1, 1, 5, 48.5)],
    )


def test_topics_of_a_top_list(run):
    listed = top_list(
        1, 1, [("Other", 2), ("A_song", 5), ("Hill", 2), ("Song", 1), ("A song", 9)]
    )
    found = run("trending_topics", top_responses=[listed], **TWO_TOPICS).drop(
        "project", "list_date"
    )
    assert_rows_equal(
        found,
        [
            ("uncategorized", 1, 1, 2, 0.2),
            ("music", 2, 2, 6, 0.6),
            ("geography", 1, 3, 2, 0.2),
        ],
    )


def test_topics_of_categories(run):
    def body(names):
        return json.dumps(
            {
                "query": {
                    "pages": {"1": {"categories": [{"title": name} for name in names]}}
                }
            }
        )

    lists = {"Song": "XY", "A song": "X", "Hill": "XY", "Other": "XZ"}
    answers = [
        make_response(n, "categories", title, body=body(names))
        for n, (title, names) in enumerate(lists.items())
    ]
    found = run("category_topics", api_responses=answers, **TWO_TOPICS)
    assert_rows_equal(found, [("X", "music", 3, 2 / 3), ("Y", "geography", 2, 0.5)])

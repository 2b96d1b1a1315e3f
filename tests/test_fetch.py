"""Tests for API fetching over a fake transport. The URLs, user agent and responses are dummy values."""

import json
from collections import Counter
from contextlib import nullcontext
from datetime import date
from types import SimpleNamespace
from urllib.parse import unquote

import pytest
from pyspark.sql.functions import col, current_timestamp, lit, when

from tests.fake_service import read_calls, scripted_transport
from tests.support import assert_rows_equal, at, create_df, collect_sorted_rows
from tomelens.functions.answers import CATEGORIES, PAGEVIEWS, REVISIONS, TOP
from tomelens.functions.dates import DateRange
from tomelens.jobs.fetch import fetch, read_landing_table
from tomelens.jobs.histories import CONTINUATION_PARAM, fetch_histories
from tomelens.jobs.refresh import refresh_responses
from tomelens.operators.responses import view_totals
from tomelens.operators.service_requests import (
    RequestScope,
    build_requests,
    top_list_responses,
)
from tomelens.sources.transports import HttpTransport


def build_view_requests(spark, titles):
    return build_requests(
        create_df(spark, "title string", [(title,) for title in titles]),
        endpoints=[PAGEVIEWS],
    )


def fail_after_batches(transport, num_batches, batch_size=None):
    """Wrap the transport so that it sends ``num_batches`` batches and then raises StopIteration."""
    send_fns = iter([transport.send] * num_batches)
    return SimpleNamespace(
        batch_size=batch_size, send=lambda batch_df: next(send_fns)(batch_df)
    )


def test_retries_only_transient_failures_and_rerun_sends_nothing(spark, tmp_path):
    statuses = {
        "Fine": [200],
        "Unknown": [404],
        "Busy": [429, None, 200],
        "Down": [500, 503, 500, 200],
    }
    transport = scripted_transport(tmp_path / "calls", statuses)
    requests_df = build_view_requests(spark, [*statuses, "Fine", "", None])
    responses_df = fetch(requests_df, transport, str(tmp_path / "landing"))
    expected = [
        (title, *attempt)
        for title, codes in statuses.items()
        for attempt in enumerate(codes[:3], 1)
    ]
    assert_rows_equal(responses_df.select("title", "try_no", "http_status"), expected)
    assert responses_df.select("response_id").distinct().count() == len(expected)
    assert_rows_equal(
        view_totals(responses_df, RequestScope().period)
        .dropna()
        .select("title", "views"),
        [("Fine", 2), ("Busy", 2)],
    )

    assert_rows_equal(
        fetch(requests_df, transport, str(tmp_path / "landing")),
        collect_sorted_rows(responses_df),
    )
    assert len(read_calls(tmp_path / "calls")) == len(expected)


def test_resumed_run_sends_only_pending_requests(spark, tmp_path):
    transport = scripted_transport(tmp_path / "calls", {})
    requests_df = build_view_requests(spark, map(str, range(20)))
    landing_path = str(tmp_path / "landing")
    with pytest.raises(StopIteration):
        fetch(
            requests_df, fail_after_batches(transport, 1, batch_size=10), landing_path
        )
    assert 0 < read_landing_table(spark, landing_path).count() < 20

    assert fetch(requests_df, transport, landing_path).count() == 20
    assert list(Counter(read_calls(tmp_path / "calls")).values()) == [1] * 20


def test_resumed_refresh_sends_exact_backlog_and_supersedes_old_responses(
    spark, tmp_path
):
    transport = scripted_transport(
        tmp_path / "calls", {"Down": [503, 503, 503, 500, 200]}
    )
    pages_df = create_df(
        spark,
        "dump_pages",
        [(1, "Fine", None), (2, "Down", None), (3, "Edited", None), (4, "New", None)],
    )
    edits_df = create_df(
        spark,
        "revision_log",
        [{"rev_id": 1, "page_id": 3, "edited_at": at("2200-01-01")}],
    )
    requests_df = build_requests(pages_df.filter("id < 4"))
    landing_path = str(tmp_path / "landing")
    responses_df = fetch(requests_df, transport, landing_path)
    previous_max_id = max(row.response_id for row in responses_df.collect())

    with pytest.raises(StopIteration):
        refresh_responses(
            pages_df, edits_df, fail_after_batches(transport, 1), landing_path
        )
    assert (
        refresh_responses(pages_df, edits_df, transport, landing_path)
        .filter("tries > 0")
        .count()
        == 6
    )
    responses_df = read_landing_table(spark, landing_path)
    expected = [("Down", PAGEVIEWS, 1), ("Down", PAGEVIEWS, 2), ("New", PAGEVIEWS, 1)]
    expected += [
        (title, endpoint, 1)
        for title in ("Edited", "New")
        for endpoint in (CATEGORIES, REVISIONS)
    ]
    assert_rows_equal(
        responses_df.filter(responses_df.response_id > previous_max_id).select(
            "title", "endpoint", "try_no"
        ),
        expected,
    )
    assert_rows_equal(
        view_totals(responses_df, RequestScope().period)
        .filter("title = 'Down'")
        .select("views"),
        [(2,)],
    )
    assert (
        fetch(build_requests(pages_df), transport, landing_path).count()
        == responses_df.count()
        == len(read_calls(tmp_path / "calls"))
    )


def test_interrupted_history_fetch_resumes_from_last_continuation_token(
    spark, tmp_path
):
    def send(requests_df):
        query_json = '"query":{"pages":{"1":{"revisions":[{"timestamp":"2024-01-01T00:00:00Z"},{}]}}}}'
        body = when(
            col("request").endswith("=max"),
            '{"continue":{"rvcontinue":"a|1"},' + query_json,
        )
        body = body.when(
            col("request").endswith("=a%7C1"),
            '{"continue":{"rvcontinue":"b"},' + query_json,
        )
        response_cols = {
            "http_status": lit(200),
            "body": body.otherwise("{" + query_json),
            "fetched_at": current_timestamp(),
        }
        return requests_df.withColumns(response_cols)

    transport = SimpleNamespace(send=send)
    pages_df = create_df(spark, "title string", [("A",)])
    with pytest.raises(StopIteration):
        fetch_histories(pages_df, fail_after_batches(transport, 2), str(tmp_path))
    for remaining_batches in (1, 0):
        result_df = fetch_histories(
            pages_df, fail_after_batches(transport, remaining_batches), str(tmp_path)
        ).drop("title", "oldest_edit")
        assert_rows_equal(
            result_df, [(1, None, 2, 6), (2, "a|1", 2, 6), (3, "b", 2, 6)]
        )


def paging_transport(call_log, next_tokens, busy=None, **options):
    """Build a transport that paginates via ``next_tokens`` and returns 503 on the first use of the ``busy`` token."""
    call_log.touch()

    def get(url, headers, timeout):
        token = unquote(url.partition(CONTINUATION_PARAM)[2]) or None
        should_fail = (
            busy and token == busy and json.dumps(url) not in call_log.read_text()
        )
        with call_log.open("a") as file:
            file.write(json.dumps([url]) + "\n")
        body = {"query": {"pages": {"1": {"revisions": [{}]}}}}
        if token in next_tokens:
            body["continue"] = {"rvcontinue": next_tokens[token]}
        return SimpleNamespace(
            status_code=503 if should_fail else 200, headers={}, text=json.dumps(body)
        )

    session = nullcontext(SimpleNamespace(get=get))
    return HttpTransport(
        "",
        "https://a.invalid/api",
        "tests/1.0",
        pause=0,
        open_session=lambda: session,
        **options,
    )


def test_long_history_is_fetched_in_few_batches_without_redundant_requests(
    spark, tmp_path, caplog
):
    tokens = [None, *(f"{number}|é ~*+/_.-" for number in range(30))]
    transport = paging_transport(
        tmp_path / "calls", dict(zip(tokens, tokens[1:])), busy=tokens[20]
    )
    caplog.set_level("INFO", "tomelens.jobs.fetch")
    for _ in range(2):
        result_df = fetch_histories(
            create_df(spark, "title string", [("A",)]),
            transport,
            str(tmp_path / "landing"),
        )
        assert_rows_equal(
            result_df.select("answer_no", "continued_from", "edits"),
            [(*row, 31) for row in enumerate(tokens, 1)],
        )
        assert len(read_calls(tmp_path / "calls")) == 32
        assert caplog.messages.count("sending 1 request(s)") == 3


def test_pagination_commits_and_continues_when_commit_interval_elapses(
    spark, tmp_path, caplog
):
    transport = paging_transport(
        tmp_path / "calls", {None: "a", "a": "b"}, commit_seconds=0
    )
    caplog.set_level("INFO", "tomelens.jobs.fetch")
    result_df = fetch_histories(
        create_df(spark, "title string", [("A",)]), transport, str(tmp_path / "landing")
    )
    assert_rows_equal(
        result_df.select("answer_no", "continued_from"), [(1, None), (2, "a"), (3, "b")]
    )
    assert caplog.messages.count("sending 1 request(s)") == 3


def test_batch_size_scales_with_concurrency(tmp_path):
    sizes = [
        scripted_transport(
            tmp_path / "calls", {}, max_parallel=n, commit_seconds=60
        ).batch_size
        for n in (1, 500)
    ]
    assert sizes == [600, 300_000]


def test_throttled_task_respects_retry_after(spark, tmp_path):
    transport = scripted_transport(
        tmp_path / "calls", {"A": [429], "B": [429]}, max_parallel=1
    )
    responses_df = fetch(
        build_view_requests(spark, "AB"),
        transport,
        str(tmp_path / "landing"),
        max_tries=1,
    )
    first, second = sorted(row.fetched_at for row in responses_df.collect())
    assert (second - first).total_seconds() >= 1


def test_requests_use_scope_and_transport_settings(spark, tmp_path):
    scope = RequestScope(
        "a",
        "b",
        "c",
        "desktop",
        "user",
        DateRange.month_of(date(2023, 2, 1)),
        date(2023, 2, 3),
    )
    requests_df = build_requests(
        create_df(spark, "title string", [("A/B",)]), scope, [PAGEVIEWS, REVISIONS, TOP]
    )
    transport = scripted_transport(tmp_path / "calls", {}, max_parallel=2)
    responses_df = fetch(requests_df, transport, str(tmp_path / "landing"))
    expected_urls = (
        "https://b.invalid/api?action=query&format=json&prop=revisions&titles=A%2FB&rvlimit=max",
        "https://metrics.invalid/per-article/a/desktop/user/A%2FB/monthly/20230201/20230228",
        "https://metrics.invalid/top/c/desktop/2023/02/03",
    )
    assert sorted(read_calls(tmp_path / "calls")) == [
        (url, "tests/1.0", 5) for url in expected_urls
    ]
    assert (
        transport.send(
            responses_df.select("project", "request", "try_no")
        ).rdd.getNumPartitions()
        == 2
    )
    top_lists_df = top_list_responses(responses_df).select(
        "project", "access", "list_date"
    )
    assert_rows_equal(top_lists_df, [("c", "desktop", date(2023, 2, 3))])

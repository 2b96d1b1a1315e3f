"""Tests for streaming jobs with late data, duplicate deliveries and restarts."""

import re
import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, rand

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    create_df,
    collect_sorted_rows,
    stages_run,
)
from tomelens import storage
from tomelens.plans import streams
from tomelens.plans.inputs import zero_shot_model
from tomelens.plans.sql_fragments import RECORDS
from tomelens.sources import merge_table
from tomelens.sources.chunk_files import restore_chunk_files
from tomelens.sources.pieces import stream_pieces
from tomelens.sources.tables import stream_table, table_reader
from tomelens.sources.text_files import stream_titles, write_titles
from tomelens.streaming import labeling
from tomelens.streaming.activity import ViewsWithEdits, combine_logs
from tomelens.streaming.backfill import Feed, release
from tomelens.streaming.daily_views import DailyViews
from tomelens.streaming.dump_ingest import DumpIngest
from tomelens.streaming.edit_bursts import EditBursts
from tomelens.streaming.title_views import TitleViews
from tomelens.streaming.trending import TrendingTitles


@pytest.fixture
def table(spark, odd_dir):
    return table_reader(spark, odd_dir)


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a runner that delivers three batches, fails the job after ``fail_after`` writes and restarts it."""
    monkeypatch.setattr(merge_table, "LOADS_PER_MERGE", 2)

    def run(
        make_job, stream, feeds, fail_after, patch_target=(storage, "create_marker")
    ):
        original_write = getattr(*patch_target)
        write_counter = count(1)
        failures = 0

        def write_then_fail(*args):
            original_write(*args)
            if next(write_counter) == fail_after:
                raise ConnectionAbortedError

        monkeypatch.setattr(*patch_target, write_then_fail)
        for batches in zip(*(feed.portions(3) for feed in feeds)):
            for feed, batch_df in zip(feeds, batches):
                feed.deliver(batch_df, feed.inbox)
            try:
                make_job().catch_up(stream)
            except StreamingQueryException as error:
                assert "ConnectionAbortedError" in str(error)
                failures += 1
                make_job().catch_up(stream)
        assert failures == 1
        return make_job()

    return run


def shuffled_feed(df, deliver=release):
    """Build a feed with random arrival order, so that even duplicate rows arrive at different times."""
    return Feed.of(
        storage.stage(df.withColumn("turn", rand(1) * 10**6)), "turn", deliver
    )


def test_dump_ingest(spark, tmp_path, odd_dir, table, run_with_a_stop):
    feed = replace(
        Feed.of(table("dump_chunks"), "chunk_no", restore_chunk_files),
        arrival=-col("chunk_no"),
    )
    job = run_with_a_stop(
        lambda: DumpIngest(spark, str(tmp_path)),
        stream_pieces(spark, feed.inbox),
        [feed],
        3,
    )
    pages_df = job.result().selectExpr(
        "id", "title", "revision.id as rev_id", "revision.timestamp"
    )
    assert_matches_sql(pages_df, streams.STREAM_DUMP_INGEST_SQL, odd_dir)
    quarantine_sql = f"""with {RECORDS}
        select 'chunk-' || chunk_no || '.xml.bz2' as file from all_records where is_broken or id is null"""
    assert_matches_sql(job.quarantine.read().select("file"), quarantine_sql, odd_dir)


def test_title_views(spark, tmp_path, odd_dir, table, run_with_a_stop):
    feed = shuffled_feed(table("api_responses"))
    job = run_with_a_stop(
        lambda: TitleViews(spark, str(tmp_path)), feed.parquet_stream(), [feed], 2
    )
    assert_matches_sql(job.result(), streams.STREAM_TITLE_PAGEVIEWS_SQL, odd_dir)


def test_daily_views(spark, tmp_path, odd_dir, table, run_with_a_stop):
    feed = Feed.of(table("view_log"), "received_at")
    job = run_with_a_stop(
        lambda: DailyViews(spark, str(tmp_path)), feed.parquet_stream(), [feed], 4
    )
    assert_matches_sql(job.result(), streams.STREAM_DAILY_VIEWS_SQL, odd_dir)
    rejected_sql = """select distinct log_id from view_log
        where article is null or received_at > viewed_at + interval 48 hours"""
    assert_matches_sql(job.set_aside.read().select("log_id"), rejected_sql, odd_dir)


def test_trending_titles(spark, tmp_path, odd_dir, table, run_with_a_stop):
    feed = shuffled_feed(table("top_responses"))
    pages_df = table("dump_pages")
    job = run_with_a_stop(
        lambda: TrendingTitles(spark, str(tmp_path), pages_df),
        feed.parquet_stream(),
        [feed],
        3,
    )
    assert_matches_sql(job.result(), streams.STREAM_TRENDING_TITLES_SQL, odd_dir)


def test_edit_bursts(spark, tmp_path, odd_dir, table, run_with_a_stop):
    feed = shuffled_feed(table("revision_log"))
    job = run_with_a_stop(
        lambda: EditBursts(spark, str(tmp_path)), feed.parquet_stream(), [feed], 3
    )
    assert_matches_sql(job.result(), streams.STREAM_EDIT_BURSTS_SQL, odd_dir)


def test_views_with_edits(spark, tmp_path, odd_dir, table, run_with_a_stop):
    feeds = [shuffled_feed(table("view_log")), shuffled_feed(table("revision_log"))]
    events_df = combine_logs(*(feed.parquet_stream() for feed in feeds), "simple")
    job = run_with_a_stop(
        lambda: ViewsWithEdits(spark, str(tmp_path), table("dump_pages")),
        events_df,
        feeds,
        5,
    )
    assert_matches_sql(job.result(), streams.STREAM_VIEWS_WITH_EDITS_SQL, odd_dir)


def test_title_labeling(spark, tmp_path, odd_dir, table, run_with_a_stop):
    model = zero_shot_model(spark, odd_dir)
    scored_batches = []

    class SpyModel:
        def rank(self, titles, count):
            scored_batches.append(collect_sorted_rows(titles))
            return model.rank(titles, count)

    def make_job():
        return labeling.TitleLabeling(spark, str(tmp_path), SpyModel())

    feed = shuffled_feed(table("title_lines"), write_titles)
    job = run_with_a_stop(
        make_job,
        stream_titles(spark, feed.inbox),
        [feed],
        2,
        (labeling, "write_labeled"),
    )
    assert_matches_sql(job.result(), streams.STREAM_CATEGORIZE_TITLES_SQL, odd_dir)
    first, failed, retried, last = scored_batches
    assert failed == retried
    assert_rows_equal(job.result().select("title"), first + retried + last)


def results_per_batch(spark, job, table_name, batches):
    input_dir = storage.new_scratch_path(spark, "inbox")
    for rows in batches:
        create_df(spark, table_name, rows).write.parquet(input_dir, mode="append")
        job.catch_up(stream_table(spark, input_dir, table_name))
        yield job.result()


def test_newer_failed_response_retracts_top_list(spark, tmp_path):
    def make_batch(response_id, status):
        body = '{"items":[{"articles":[{"article":"A","views":3}]}]}'
        return [
            (
                response_id,
                "en",
                "desktop",
                date(2024, 12, 1),
                status,
                body,
                at("2025-01-01"),
            )
        ]

    job = TrendingTitles(
        spark, str(tmp_path), create_df(spark, "title string", [("A",)])
    )
    results = results_per_batch(
        spark,
        job,
        "top_responses",
        [make_batch(1, 200), make_batch(3, 500), make_batch(2, 200)],
    )
    assert [result.count() for result in results] == [1, 0, 0]


def test_late_revision_merges_two_bursts(spark, tmp_path):
    def make_edits(*times):
        return [
            {"rev_id": int(time), "page_id": 1, "edited_at": at(f"20240101T{time}")}
            for time in times
        ]

    batches = [
        make_edits("1000", "1001", "1002", "1102", "1103", "1104"),
        make_edits("1032", "1000"),
    ]
    results = results_per_batch(
        spark, EditBursts(spark, str(tmp_path)), "revision_log", batches
    )
    assert [collect_sorted_rows(result.select("edits")) for result in results] == [
        [(3,), (3,)],
        [(7,)],
    ]


def test_report_from_much_older_file_is_counted_exactly_once(spark, tmp_path, plan_of):
    def make_batch(log_id, day):
        return [(log_id, "en", "A", None, None, at(day), 1, at(day))]

    recent = make_batch(1, "2024-12-20")
    old = make_batch(2, "2024-10-01")
    job = DailyViews(spark, str(tmp_path))
    results = results_per_batch(spark, job, "view_log", [recent, old, old + recent])
    assert [collect_sorted_rows(result.select("reports")) for result in results] == [
        [(1,)],
        [(1,), (1,)],
        [(1,), (1,)],
    ]

    state_df = job.seen.read(days=[date(2024, 10, 1)])
    assert re.search(r"PartitionFilters: \[[^\]]*202410", plan_of(state_df))
    assert all("202410" in file for file in state_df.inputFiles())


def test_daily_views_reads_each_report_only_for_its_target_tables(spark, tmp_path):
    day = at("2024-12-01")
    reports = [
        (log_id, "en", "A" if log_id % 2 else None, None, None, day, 1, day)
        for log_id in range(1_000)
    ]
    job = DailyViews(spark, str(tmp_path))
    with stages_run(spark) as stages:
        (result,) = results_per_batch(spark, job, "view_log", [reports])
    assert_rows_equal(result, [("en", "A", day.date(), 500, 500)])
    # Each report is read on ingestion, to record its ID, and for either the totals or the rejected-rows table.
    assert sum(stage.inputRecords() for stage in stages) <= 3 * len(reports)


def test_daily_views_handles_empty_batches_nulls_and_duplicates(spark, tmp_path):
    def make_report(log_id, article, views, received_at="2024-12-01"):
        return (
            log_id,
            "en",
            article,
            None,
            None,
            at("2024-12-01"),
            views,
            at(received_at),
        )

    no_article = make_report(1, None, 5)
    late = make_report(2, "", 5, "2024-12-09")
    null_views = make_report(3, "", None)
    batches = [
        [],
        [no_article, no_article, late],
        [null_views, null_views],
        [no_article, late, null_views],
    ]
    job = DailyViews(spark, str(tmp_path))
    results = results_per_batch(spark, job, "view_log", batches)
    assert [
        collect_sorted_rows(result.select("views", "reports")) for result in results
    ] == [[], [], [(0, 1)], [(0, 1)]]
    assert_rows_equal(
        job.set_aside.read().select("log_id", "reason"),
        [(1, "no_article"), (2, "too_late")],
    )


def activity_per_batch(spark, folder, pages, batches):
    """Yield the ``ViewsWithEdits`` result after each batch.

    Each batch is a pair of lists: views as (log_id, article, day, views) and edits as (rev_id, page_id, day),
    where ``day`` is a day of December 2024.
    """
    job = ViewsWithEdits(
        spark, f"{folder}/job", create_df(spark, "id bigint, title string", pages)
    )
    base_row = {"received_at": at("2024-12-31")}

    def to_timestamp(day):
        return day and at(f"2024-12-{day:02d}")

    for views, edits in batches:
        logs = {
            "view_log": [
                dict(
                    base_row,
                    log_id=log_id,
                    project="simple",
                    article=article,
                    viewed_at=to_timestamp(day),
                    views=view_count,
                )
                for log_id, article, day, view_count in views
            ],
            "revision_log": [
                dict(
                    base_row,
                    rev_id=rev_id,
                    page_id=page_id,
                    edited_at=to_timestamp(day),
                )
                for rev_id, page_id, day in edits
            ],
        }
        for name, rows in logs.items():
            create_df(spark, name, rows).write.parquet(
                f"{folder}/{name}", mode="append"
            )
        job.catch_up(
            combine_logs(
                *(stream_table(spark, f"{folder}/{name}", name) for name in logs),
                "simple",
            )
        )
        yield job.result().select("id", F.day("activity_date"), "edits", "views")


def test_views_with_edits_scans_totals_once(spark, tmp_path):
    pages = [(page_id, f"Page {page_id}") for page_id in range(500)]
    views = [(n, title, 1, 7) for n, title in pages]
    edits = [(n, n, 1) for n, _ in pages]
    with stages_run(spark) as stages:
        (result,) = activity_per_batch(spark, tmp_path, pages, [(views, edits)])
    assert_rows_equal(result, [(page_id, 1, 1, 7) for page_id, _ in pages])
    # Each event is read once on ingestion, twice from storage, and once as its own row in the totals.
    assert sum(stage.inputRecords() for stage in stages) <= 4 * len(
        views + edits
    ) + len(pages)


def test_views_join_edits_across_batches_with_nulls_duplicates_and_shared_titles(
    spark, tmp_path
):
    pages = [(1, "A b"), (1, "A b"), (2, "A b"), (3, None), (4, "")]
    views = [(1, "A_b", 1, None), (2, None, 1, 9), (3, "A b", None, 9)]
    edits = [(1, 1, 1), (2, 3, 1), (3, 4, 2), (4, 1, None), (5, None, 1), (6, 99, 1)]
    batches = [
        (views * 2, edits * 2),
        ([*views, (4, "", 2, 3), (5, "A b", 1, 5)], edits),
        ([], [(7, 2, 1)]),
    ]
    assert [
        collect_sorted_rows(result)
        for result in activity_per_batch(spark, tmp_path, pages, batches)
    ] == [
        [(1, 1, 1, 0)],
        [(1, 1, 1, 5), (4, 2, 1, 3)],
        [(1, 1, 1, 5), (2, 1, 1, 5), (4, 2, 1, 3)],
    ]


def test_backfill_scans_source_twice_regardless_of_batch_count(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    batch_dfs = Feed.of(
        spark.range(120).mapInArrow(count_rows, "id bigint"), "id"
    ).portions(12)
    assert [
        row.id for batch_df in batch_dfs for row in sorted(batch_df.collect())
    ] == list(range(120))
    assert rows_read.value == 240


def test_running_job_ingests_files_as_they_arrive(spark, tmp_path):
    job = DailyViews(spark, str(tmp_path / "job"))
    input_dir = str(tmp_path / "inbox")
    storage.make_folder(spark, input_dir)
    day = at("2024-12-01")
    deadline = time.monotonic() + 120
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            job.follow, stream_table(spark, input_dir, "view_log"), "200 milliseconds"
        )
        try:
            for log_id in range(2):
                report_df = create_df(
                    spark, "view_log", [(log_id, "en", "A", None, None, day, 5, day)]
                )
                report_df.write.parquet(input_dir, mode="append")
                while job.totals.next_load() <= log_id:
                    assert time.monotonic() < deadline and not future.done()
                    time.sleep(0.2)
            spark.streams.active[0].processAllAvailable()
        finally:
            for query in spark.streams.active:
                query.stop()
    future.result()
    assert_rows_equal(job.result().select("views", "reports"), [(10, 2)])

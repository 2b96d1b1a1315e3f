"""Tests for incrementally updated tables: reruns, interrupted runs and out-of-order loads."""

import logging
from datetime import date

import pytest
from pyspark.sql.functions import col, unix_seconds

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    create_df,
    page_xml,
    collect_sorted_rows,
    write_dump,
)
from tomelens import storage
from tomelens.jobs import page_store, view_tables
from tomelens.jobs.response_store import LatestResponseStore, check_health
from tomelens.plans.service import RESPONSE_COMPACTION_SQL
from tomelens.sources.merge_table import LOAD, LOADS_PER_MERGE, MergeTable, sum_resolver
from tomelens.sources.tables import read_table
from tomelens.storage import Output

SCHEMA = "key string, amount bigint"


def test_compacting_old_loads_preserves_table_contents(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA, sum_resolver("amount"))
    num_loads = LOADS_PER_MERGE + 2
    for _ in range(num_loads):
        table.add(create_df(spark, SCHEMA, [("a", 1), (None, 2)]))
    assert_rows_equal(
        table.read().drop(LOAD), [("a", num_loads), (None, 2 * num_loads)]
    )
    assert_rows_equal(
        table.read(
            only=create_df(spark, "key string", [("a",)]), before=num_loads - 1
        ).drop(LOAD),
        [("a", num_loads - 1)],
    )
    assert len(table.unused_folders()) == LOADS_PER_MERGE


def test_failed_and_replayed_loads_leave_table_unchanged(spark, tmp_path):
    table = MergeTable(spark, str(tmp_path), SCHEMA)
    table.add(create_df(spark, SCHEMA, [("a", 1)]), load=0)
    assert_rows_equal(
        table.add(create_df(spark, SCHEMA, [("a", 2)]), load=0), [("a", 1, 0)]
    )
    with pytest.raises(Exception, match="stopped"):
        table.add(
            spark.range(2).selectExpr(
                "'b' as key", "if(id = 1, raise_error('stopped'), id) as amount"
            )
        )
    assert_rows_equal(table.read(), [("a", 1, 0)])


def test_land_dump_is_idempotent(spark, tmp_path):
    invalid_page = page_xml(2, "B", rev_id="x")
    dump = write_dump(tmp_path / "dump", {1: page_xml(1, "A") * 2 + invalid_page})
    for _ in range(2):
        stored_df, quarantined_df = page_store.land_dump(
            spark, dump, str(tmp_path / "table")
        )
    assert_rows_equal(
        stored_df.select("id", "revision.contributor.username"), [(1, "Editor")] * 2
    )
    assert_rows_equal(quarantined_df, [("chunk-1.xml.bz2", "bad_id", invalid_page)])


def test_merge_can_be_interrupted_and_rerun(spark, tmp_path, monkeypatch):
    store = page_store.PageStore(spark, str(tmp_path / "store"))
    store.reset(
        create_df(
            spark,
            "dump_pages",
            [(page_id, "Old", {"id": 5, "text": "old"}) for page_id in (1, 2, 3, 3)],
        )
    )
    rows_before = collect_sorted_rows(store.read())
    updates = [(1, 6), (2, 5), (3, 4), (4, None), (None, 9)]
    dump = write_dump(
        tmp_path / "dump",
        {1: "".join(page_xml(page, "New", rev, "new") for page, rev in updates)},
    )

    def fail_before_pages_commit(spark, path, create_marker=storage.create_marker):
        if "/pages/" in path:
            raise InterruptedError
        create_marker(spark, path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(storage, "create_marker", fail_before_pages_commit)
        store.merge(dump)
    assert_rows_equal(store.read(), rows_before)

    store.merge(dump)
    expected = [
        (1, "new", "updated"),
        (2, "old", "kept"),
        (3, "old", "kept"),
        (4, "new", "inserted"),
    ]
    assert_rows_equal(store.read().select("id", "revision.text", "outcome"), expected)
    store.merge(dump)
    assert_rows_equal(
        store.read().select("id", "revision.text", "outcome"),
        [(*row[:2], "kept") for row in expected],
    )
    assert_rows_equal(store.quarantined().select("fault"), [("no_page_id",)])


def test_response_merge_is_order_independent_and_idempotent(spark, tmp_path, odd_dir):
    store = LatestResponseStore(spark, str(tmp_path))
    for bucket in (2, 0, 1, 2):
        store.merge(
            read_table(spark, odd_dir, "api_responses").filter(
                col("response_id") % 3 == bucket
            )
        )
    assert_matches_sql(store.read(), RESPONSE_COMPACTION_SQL, odd_dir)


def test_unparseable_responses_are_quarantined_with_body(spark, tmp_path):
    bodies = ('{"items":[]}', "{}", "<html>")
    responses = [
        (i, "pageviews", "A", None, 200, body, at("2025-01-01"))
        for i, body in enumerate(bodies)
    ]
    check_health(create_df(spark, "api_responses", responses), Output(str(tmp_path)))
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_rows_equal(
        quarantined_df.select("body", "outcome"),
        [("{}", "malformed"), ("<html>", "not_json")],
    )


def test_validation_classifies_valid_and_invalid_pages(spark, tmp_path):
    revision = {
        "timestamp": "2024-01-02T03:04:05Z",
        "text": "",
        "sha1": "phoiac9h4m842xq45sp7s6u21eteeq1",
    }
    page_store.validate(
        create_df(spark, "dump_pages", [(1, "A", revision), (2, " B", None)]),
        Output(str(tmp_path)),
    )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "pages")).select(
            "id", "verdict", unix_seconds("edited_at"), "problems"
        ),
        [
            (1, "sound", 1_704_164_645, []),
            (2, "quarantined", None, ["padded_title", "missing_revision"]),
        ],
    )


def test_preview_logs_schema(spark, caplog):
    with caplog.at_level(logging.INFO, "tomelens"):
        page_store.preview(create_df(spark, "dump_pages", []))
    assert "contributor: struct" in caplog.text


def test_monthly_rerun_overwrites_only_target_month(spark, tmp_path):
    def make_view_log(views):
        days = enumerate(map(at, ("2024-11-30T23:59", "2024-12-01")))
        return create_df(
            spark,
            "view_log",
            [(n, "en", "A", "desktop", None, day, views, day) for n, day in days],
        )

    view_tables.update_monthly_views(make_view_log(1), str(tmp_path))
    monthly_df = view_tables.update_monthly_views(
        make_view_log(2), str(tmp_path), date(2024, 12, 1)
    )
    assert_rows_equal(
        monthly_df.select("month", "views"),
        [(date(2024, 11, 1), 1), (date(2024, 12, 1), 2)] * 4,
    )


def test_monthly_update_rejects_folder_with_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileExistsError, match="notes.txt"):
        view_tables.update_monthly_views(
            create_df(spark, "view_log", []), str(tmp_path)
        )
    assert [path.name for path in tmp_path.iterdir()] == ["notes.txt"]

"""End-to-end tests for the CLI commands. The URLs and user agent are dummy values."""

import logging

import pytest

from tests import odd_tables
from tests.fake_service import read_calls, scripted_transport
from tests.support import assert_matches_sql, assert_rows_equal, page_xml, write_dump
from tomelens.cli import commands, main
from tomelens.plans import dump as dump_queries
from tomelens.plans.pages import TITLE_COLLISIONS_SQL
from tomelens.sources.text_files import read_labeled, read_titles


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)), spark)


@pytest.fixture
def dump(tmp_path):
    return write_dump(tmp_path / "dump", dict(odd_tables.build()["dump_chunks"]))


@pytest.fixture
def out(tmp_path):
    return tmp_path / "out"


def test_split_preserves_pages(spark, run, tmp_path, out, capsys):
    dump = write_dump(
        tmp_path / "dump",
        {1: "\n".join(page_xml(page_id, "T") for page_id in range(9))},
    )
    assert run("split", dump, tmp_path / "chunks", "--max-bytes", 600) == 0
    assert run("pages", tmp_path / "chunks", out) == 0
    assert_rows_equal(
        spark.read.parquet(f"{out}/pages").select("id"),
        [(page_id,) for page_id in range(9)],
    )
    assert "chunk-3.xml.bz2" in capsys.readouterr().out


def test_insights_writes_all_analyses(spark, run, dump, out, odd_dir):
    assert run("insights", dump, out, "--tables", odd_dir) == 0
    sql_by_output = {
        "views": dump_queries.DUMP_TITLE_PAGEVIEWS_SQL,
        "categories": dump_queries.DUMP_TITLE_CATEGORIES_SQL,
        "edits": dump_queries.DUMP_TITLE_EDITS_SQL,
        "trends": dump_queries.DUMP_TRENDING_TITLES_SQL,
        "summary": dump_queries.DUMP_ALL_INSIGHTS_SQL,
    }
    for name, sql in sql_by_output.items():
        assert_matches_sql(
            spark.read.parquet(f"{out}/{name}").drop("http_status", "outcome"),
            sql,
            odd_dir,
        )


def test_labels_dump_titles_with_trained_classifier(spark, run, dump, out, odd_dir):
    assert run("insights", dump, out, "--title-file") == 0
    assert {path.name for path in out.iterdir()} == {"titles", "quarantine", "summary"}
    assert run("train", out, "--tables", odd_dir) == 0
    assert (
        run(
            "categorize",
            out / "titles",
            out / "labeled",
            "--tables",
            odd_dir,
            "--classifier",
            out,
        )
        == 0
    )
    expected = read_titles(spark, f"{out}/titles").filter("title != ''").collect()
    assert_rows_equal(read_labeled(spark, f"{out}/labeled").select("title"), expected)


def test_missing_top_list_logs_warning(spark, run, dump, out, odd_dir, caplog):
    with caplog.at_level(logging.WARNING):
        assert (
            run(
                "insights",
                dump,
                out,
                "--tables",
                odd_dir,
                "--trends",
                "--trend-date",
                "1999-01-01",
            )
            == 0
        )
    assert "no top list for en, all-access, 1999-01-01: no_response" in caplog.text
    assert spark.read.parquet(f"{out}/trends").isEmpty()


def test_half_year_respects_limit_and_flags_skipped_titles(
    spark, run, tmp_path, out, monkeypatch
):
    dump = write_dump(
        tmp_path / "dump", {1: "".join(page_xml(1, title) for title in "ABC")}
    )
    monkeypatch.setattr(
        commands,
        "HttpTransport",
        lambda **_: scripted_transport(tmp_path / "calls", {"B": [404]}),
    )
    api_args = (
        "--metrics-url",
        "https://metrics.invalid",
        "--agent",
        "tests/1.0",
        "--landing",
        tmp_path / "landing",
    )
    assert (
        run("half-year", dump, out, "--limit", 2, "--as-of", "2024-07-01", *api_args)
        == 0
    )
    assert [url[-17:] for url, *_ in read_calls(tmp_path / "calls")] == [
        "20240103/20240701"
    ] * 2
    result_df = spark.read.parquet(f"{out}/half_year_views")
    assert_rows_equal(
        result_df,
        [("A", 200, "ok", 2, "false"), ("B", 404, "http_error", None, "true")],
    )


def test_refetches_only_when_requested(run, tmp_path, monkeypatch):
    dump = write_dump(tmp_path / "dump", {1: page_xml(1, "A")})
    tables_dir = odd_tables.write(tmp_path, {"dump_pages": [(1, "A", None)]})
    monkeypatch.setattr(
        commands,
        "HttpTransport",
        lambda **_: scripted_transport(tmp_path / "calls", {}),
    )
    api_args = (
        "--metrics-url",
        "m",
        "--query-url",
        "q",
        "--agent",
        "tests/1.0",
        "--landing",
        tmp_path / "landing",
    )
    steps = [
        (("insights", dump, tmp_path / "first", "--views"), 1),
        (("insights", dump, tmp_path / "again", "--views", "--ask-again"), 2),
        (("refresh", "--tables", tables_dir), 4),
    ]
    for args, expected_total_calls in steps:
        assert run(*args, *api_args) == 0
        assert len(read_calls(tmp_path / "calls")) == expected_total_calls


@pytest.mark.parametrize("command", ["land", "merge"])
def test_ingested_dump_can_be_saved_as_queryable_table(
    run, tmp_path, out, capsys, command
):
    dump = write_dump(tmp_path / "dump", {1: page_xml(1, "Help:Contents")})
    assert run(command, dump, out, "--save", tmp_path / "dump_pages.parquet") == 0
    assert run("query", "namespace_profile", tmp_path) == 0
    assert "Help|" in capsys.readouterr().out


def test_audit_lists_truncated_files_first(run, dump, capsys):
    assert run("audit", dump, "--show", 2) == 0
    assert capsys.readouterr().out.count("true") == 2


@pytest.mark.parametrize(
    ("command", "table", "written"),
    [
        ("validate", "dump_pages", "pages/verdict=sound"),
        ("rechunk", "dump_pages", "chunks/chunk_id=1"),
        ("health", "api_responses", "quarantine"),
        ("compact", "api_responses", "loads-*"),
        ("monthly", "view_log", "views/month=2024-12-01"),
    ],
)
def test_table_commands_write_parquet_output(
    run, out, odd_dir, command, table, written
):
    assert run(command, f"{odd_dir}/{table}.parquet", out) == 0
    assert list(out.glob(f"{written}/*.parquet"))


@pytest.mark.parametrize("job", commands.STREAMS)
def test_watch_succeeds_on_empty_input_directory(run, tmp_path, out, odd_dir, job):
    for log_name in ("view_log", "revision_log"):
        (tmp_path / "inbox" / log_name).mkdir(parents=True)
    assert (
        run(
            "watch", job, tmp_path / "inbox", out, "--tables", odd_dir, "--max-files", 5
        )
        == 0
    )


def test_query_result_can_be_saved(spark, run, out, odd_dir):
    assert run("query", "title_collisions", odd_dir, "--save", out) == 0
    assert_matches_sql(spark.read.parquet(str(out)), TITLE_COLLISIONS_SQL, odd_dir)


def test_missing_inputs_and_options_report_errors(run, tmp_path, out, capsys):
    assert run("pages", tmp_path / "missing", out) == 1
    assert run("train", out) == 1
    stderr = capsys.readouterr().err
    assert "dump not found" in stderr
    assert "--tables is needed" in stderr

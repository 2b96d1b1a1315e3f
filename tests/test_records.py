"""Tests for reading dump files, using synthetic pages, some of them deliberately malformed."""

import bz2
from random import Random

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    page_xml,
    collect_sorted_rows,
    settings,
    write_dump,
)
from tomelens.jobs.dump_files import read_first_titles
from tomelens.plans import dump
from tomelens.plans.inputs import chunk_folder
from tomelens.sources import pieces, records
from tomelens.sources.records import IdRule
from tomelens.sources.schemas import RECORD_ORDER, TITLE_SCHEMA


def test_both_readers_return_same_records_for_edge_case_files(
    spark, odd_dir, both_readers
):
    assert_matches_sql(
        dump.dump_land_pages(spark, odd_dir), dump.DUMP_LAND_PAGES_SQL, odd_dir
    )


def test_file_audit_matches_archive_audit(spark, odd_dir, both_readers):
    archive_audit = collect_sorted_rows(dump.dump_chunk_audit(spark, odd_dir))
    expected = [
        (f"chunk-{chunk_no}.xml.bz2", *counts) for chunk_no, *counts in archive_audit
    ]
    assert_rows_equal(
        records.audit_files(spark, chunk_folder(spark, odd_dir)), expected
    )


def test_audit_includes_zero_byte_files(spark, tmp_path):
    (tmp_path / "chunk-1.xml.bz2").touch()
    assert_rows_equal(
        records.audit_files(spark, str(tmp_path)),
        [("chunk-1.xml.bz2", 0, 0, 0, False, 0)],
    )


def test_truncated_trailing_record_is_dropped_without_quarantine(
    spark, tmp_path, both_readers
):
    full_page = page_xml(1, "Whole")
    folder = write_dump(
        tmp_path / "odd [name] 100%",
        {1: full_page, 2: full_page.removesuffix("</page>"), 3: full_page[:20]},
    )
    assert_rows_equal(
        records.read_records(spark, folder).select("chunk_no", "fault"), [(1, None)]
    )


def test_text_is_decoded_without_trimming(spark, tmp_path):
    titles = {
        "<title> a  b </title>": " a  b ",
        "<title>  </title>": "  ",
        "<title></title>": "",
        "<title />": "",
        "": None,
        '<title lang="x">007</title>': "007",
        "<title>&amp;amp; &#233;&#x1F642; &lt;/page&gt;</title>": "&amp; é🙂 </page>",
        "<title>&quot; &quot;</title>": '" "',
        "<title>a<![CDATA[<b>]]><!-- note -->c</title>": "a<b>c",
    }
    text = "".join(
        f"<page>{element}<id>{page_id}</id></page>"
        for page_id, element in enumerate(titles)
    )
    records_df = records.read_records(
        spark, write_dump(tmp_path, {1: text}), TITLE_SCHEMA
    )
    assert_rows_equal(
        records.filter_valid_records(records_df).select("id", "title"),
        enumerate(titles.values()),
    )


def test_parses_anonymous_contributors_and_deleted_revision_fields(spark, tmp_path):
    revisions = (
        "<revision><contributor><ip>192.0.2.1</ip></contributor><minor/><text>t</text></revision>",
        '<revision><contributor deleted="deleted"/><comment deleted="deleted"/><text bytes="0"/></revision>',
        "<revision/>",
    )
    text = "".join(
        f"<page>{revision}<id>{page_id}</id></page>"
        for page_id, revision in enumerate(revisions)
    )
    valid_df = records.filter_valid_records(
        records.read_records(spark, write_dump(tmp_path, {1: text}))
    )
    assert_rows_equal(
        valid_df.select(
            "id", "revision.contributor.username", "revision.comment", "revision.text"
        ),
        [(0, None, None, "t"), (1, None, "", ""), (2, None, None, None)],
    )


@pytest.mark.parametrize(
    ("rule", "without_id", "with_bad_revision_id"),
    [
        (IdRule.PAGE_ID_IF_PRESENT, None, None),
        (IdRule.PAGE_ID_REQUIRED, "no_page_id", None),
        (IdRule.ALL_IDS_IF_PRESENT, None, "bad_id"),
    ],
)
def test_detects_faults_in_elements_outside_read_schema(
    spark, tmp_path, rule, without_id, with_bad_revision_id
):
    faults = {
        page_xml(-(2**63), "Sound"): None,
        page_xml(None, "A"): without_id,
        page_xml(1, "A", rev_id="r1"): with_bad_revision_id,
        **{page_xml(page_id, "A"): "bad_page_id" for page_id in ("x", "", 1.5, 2**63)},
        **{
            page_xml(1, "A").replace("body", text): "ill_formed"
            for text in ("a & b", "<b>", "&nbsp;", "<page>")
        },
    }
    records_df = records.read_records(
        spark, write_dump(tmp_path, {1: "\n".join(faults)}), TITLE_SCHEMA, rule
    )
    assert_rows_equal(
        records_df.select("raw", "fault"),
        [(fault and raw, fault) for raw, fault in faults.items()],
    )


@pytest.mark.parametrize("streams", [1, 7])
def test_large_file_is_split_across_tasks_and_preserves_order(spark, tmp_path, streams):
    rng = Random(0)
    pages = [
        page_xml(page_id, "T", text=rng.randbytes(1_000).hex()) + "\n"
        for page_id in range(700)
    ]
    step = len(pages) // streams
    compressed = b"".join(
        bz2.compress("".join(pages[i : i + step]).encode(), 1)
        for i in range(0, len(pages), step)
    )
    assert len(compressed) > pieces.WHOLE_FILE_BYTES
    (tmp_path / "whole.xml.bz2").write_bytes(compressed)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100_000}):
        records_df = records.read_records(spark, str(tmp_path / "whole.xml.bz2"))
    assert records_df.select("split").distinct().count() > 5
    assert [
        row.id for row in records_df.orderBy(*RECORD_ORDER).select("id").collect()
    ] == list(range(len(pages)))


def test_first_titles_follow_chunk_order_and_skip_empty_files(spark, tmp_path):
    chunks = {
        1: "",
        2: "",
        3: page_xml("x", "Bad"),
        9: page_xml(5, "A") + page_xml(4, None),
        10: page_xml(1, "C") * 2,
    }
    assert_rows_equal(
        read_first_titles(spark, write_dump(tmp_path, chunks), 3),
        [(1, "A"), (2, None), (3, "C")],
    )


def test_explicit_path_accepts_any_non_hidden_filename(spark, tmp_path, both_readers):
    text = (page_xml(1, "A") + page_xml(2, "B")).encode()
    for name, content in {
        "part1.xml-p1p2.bz2": bz2.compress(text),
        "pages.txt": text,
    }.items():
        (tmp_path / name).write_bytes(content)
        assert_rows_equal(
            read_first_titles(spark, str(tmp_path / name)), [(1, "A"), (2, "B")]
        )
    assert_rows_equal(
        records.read_records(spark, str(tmp_path)).select("file"),
        [("part1.xml-p1p2.bz2",)] * 2,
    )

    (tmp_path / "_hidden.xml").write_bytes(text)
    with pytest.raises(ValueError, match="_hidden.xml"):
        records.read_records(spark, str(tmp_path / "_hidden.xml"))


def test_missing_dump_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="dump not found"):
        records.read_records(spark, str(tmp_path / "missing"))

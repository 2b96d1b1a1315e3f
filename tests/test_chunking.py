"""Tests for dump splitting and page re-chunking, checked against sequential reference implementations."""

import bz2
import re
from itertools import accumulate
from random import Random

import pyarrow.parquet as pq
import pytest

from tests import odd_tables
from tests.support import assert_rows_equal, create_df, page_xml, settings, write_dump
from tomelens.jobs.dump_files import split_dump
from tomelens.jobs.page_store import rechunk
from tomelens.operators.chunking import (
    assign_chunks,
    chunk_limit,
    pack_chunks,
    partition_pages,
)
from tomelens.sources.pieces import WHOLE_FILE_BYTES
from tomelens.sources.units import DumpUnits
from tomelens.storage import Output


def reference_chunks(units, limit):
    chunks = [[]]
    for unit in units:
        chunks[-1].append(unit)
        if sum(map(len, chunks[-1])) >= limit:
            chunks.append([])
    return [chunk for chunk in chunks if chunk]


def assert_split(output_dir, texts, limit):
    units = [
        unit
        for text in texts
        for unit in re.findall(rb"(?s).*?</page>[^\n]*\n?", text.encode())
    ]
    expected = {
        f"chunk-{n}.xml.bz2": b"".join(chunk)
        for n, chunk in enumerate(reference_chunks(units, limit), 1)
    }
    assert {
        path.name: bz2.decompress(path.read_bytes()) for path in output_dir.iterdir()
    } == expected


@pytest.mark.parametrize("limit", [1, 90, 10**6])
def test_pack_chunks_matches_sequential_reference(spark, limit):
    sizes = Random(limit).choices([1, 2, 3, 7, 200], [9, 9, 9, 9, 1], k=400)
    units_df = create_df(
        spark, "unit bigint, end bigint", enumerate(accumulate(sizes), 1)
    )
    chunks = reference_chunks([b"x" * size for size in sizes], limit)
    first_unit_ids = accumulate(map(len, chunks), initial=1)
    expected = [
        (n, next(first_unit_ids), len(chunk), sum(map(len, chunk)))
        for n, chunk in enumerate(chunks, 1)
    ]
    assert_rows_equal(
        pack_chunks(units_df, limit)[0].selectExpr(
            "chunk_id", "first_unit", "units", "end - start"
        ),
        expected,
    )


def test_edge_case_files_are_split_byte_for_byte(spark, tmp_path, both_readers):
    chunks = dict(odd_tables.build()["dump_chunks"])
    split_dump(
        spark,
        write_dump(tmp_path / "dump", chunks),
        str(tmp_path / "new" / "chunks"),
        1_500,
    )
    assert_split(tmp_path / "new" / "chunks", chunks.values(), 1_500)


def test_large_file_is_split_across_multiple_tasks(spark, tmp_path):
    rng = Random(0)
    pages = (
        page_xml(page_id, "é", text=rng.randbytes(1_500).hex())
        for page_id in range(400)
    )
    text = "\n".join(("<pages>", *pages, "</pages>\n"))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 100_000}):
        split_dump(
            spark,
            write_dump(tmp_path / "dump", {1: text}),
            str(tmp_path / "chunks"),
            250_000,
        )
    assert_split(tmp_path / "chunks", [text], 250_000)


def test_large_file_split_preserves_bom_and_trailing_unmatched_tag(spark, tmp_path):
    rng = Random(1)
    pages = (
        page_xml(page_id, "T", text=rng.randbytes(1_500).hex())
        for page_id in range(400)
    )
    text = "\n".join(("\ufeff<pages>", *pages, "</page>"))
    dump_path = tmp_path / "100% [part] 1.xml-p1p400.bz2"
    assert dump_path.write_bytes(bz2.compress(text.encode(), 1)) > WHOLE_FILE_BYTES
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 200_000}):
        chunks_df = split_dump(spark, str(dump_path), str(tmp_path / "chunks"), 250_000)
    assert_split(tmp_path / "chunks", [text], 250_000)
    assert sum(chunk.units for chunk in chunks_df.collect()) == 401


def test_split_dump_handles_file_boundary_edge_cases(spark, tmp_path, both_readers):
    suffixes = (
        "",
        "\n",
        " x",
        "\n</page>",
        "\n</pages>\n",
        "\n</pages>\n</page>",
        "</page>",
        "\n<page>",
        " </page",
    )
    texts = [
        f"{prefix}</page>{suffix}"
        for prefix in ("", "\ufeff", "\ufeff\ufeff<page>\n")
        for suffix in suffixes
    ] + ["\ufeff"]
    split_dump(
        spark,
        write_dump(tmp_path / "dump", dict(enumerate(texts))),
        str(tmp_path / "chunks"),
        30,
    )
    assert_split(tmp_path / "chunks", texts, 30)


def test_chunking_shuffles_text_only_once(spark, tmp_path, plan_of):
    pages_df = create_df(
        spark,
        "dump_pages",
        [(1, "T", {"text": "a"})] * 10_001 + [(2, "T", {"text": "b"})] * 2,
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        units = DumpUnits(spark, write_dump(tmp_path, {1: page_xml(1, "A")}))
        pre_write_df = units.texts(
            assign_chunks(units.fragments, *pack_chunks(units.ends, 100))
        )
        assert "- Exchange" not in plan_of(pre_write_df)
        assert (
            plan_of(partition_pages(pages_df.filter("id = 2"), 10)).count("- Exchange")
            == 1
        )
    assert_rows_equal(
        partition_pages(pages_df, 1).select("id", "revision.text", "chunk_id"),
        [(1, "a", 1), (2, "b", 2)],
    )


def test_split_dump_refuses_to_overwrite_existing_chunk_files(spark, tmp_path):
    dump_dir = write_dump(tmp_path, {1: page_xml(1, "A")})
    with pytest.raises(FileExistsError):
        split_dump(spark, dump_dir, dump_dir)


def test_chunk_limit_is_lowered_only_for_small_inputs():
    assert [chunk_limit(total, 100, 20) for total in (0, 41, 10**9)] == [1, 3, 100]
    with pytest.raises(ValueError, match="positive"):
        chunk_limit(1, 0, 1)


def test_rechunked_pages_are_compressed_in_id_order_without_empty_chunks(
    spark, tmp_path
):
    texts = {5: "last", 4: "x" * 25, 3: None, 2: "éé", 1: "ab"}
    pages_df = create_df(
        spark,
        "dump_pages",
        [(page_id, "T", {"text": text}) for page_id, text in texts.items()] * 2,
    )
    rechunk(pages_df, Output(str(tmp_path)), max_bytes=10)
    ids_by_partition = {}
    for path in sorted(tmp_path.glob("chunks/*/*.zstd.parquet")):
        ids_by_partition.setdefault(path.parent.name, []).extend(
            pq.read_table(path)["id"].to_pylist()
        )
    assert ids_by_partition == {"chunk_id=1": [1, 2, 3, 4], "chunk_id=4": [5]}

"""Divide a dump into units for chunking, with a boundary after each line that contains ``</page>``.

Units are not parsed, so headers and malformed pages are preserved. Text after a file's last boundary is dropped.
Offsets are computed from sizes alone; the text itself is not shuffled until it is written.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bool_and,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    length,
    lit,
    size,
    sort_array,
    stack,
    struct,
    substr,
    substring_index,
    when,
)

from tomelens.functions.text import byte_size
from tomelens.operators.running import BLOCK, aggregate_preceding
from tomelens.sources import pieces
from tomelens.sources.pieces import CLOSING_TAG, byte_order_mark
from tomelens.storage import save_and_observe, stage

# With a row per split and an entry per chunk, this is enough for more than 100 TB of XML.
MAX_BROADCAST_ROUTE_BYTES = 256 * 2**20


class DumpUnits:
    """Reads a dump and computes cumulative byte offsets across all its files.

    ``ends`` contains each unit's number (``unit``) and end offset (``end``). ``fragments`` contains
    the ``offset`` of each text segment delimited by unit boundaries and closing tags.
    """

    def __init__(self, spark: SparkSession, dump: str):
        self._pieces = _stage_pieces(spark, dump)
        sizes_df = self._pieces.drop("piece")
        self._edges = stage(_detect_file_boundaries(sizes_df))
        fragments_df = _split_into_fragments(sizes_df.join(self._edges, "path")).select(
            struct("chunk_no", "file", "split").alias(BLOCK),
            "path",
            "split",
            "place",
            "size",
            "closes",
        )
        running_totals = {
            "offset": (F.sum, col("size")),
            "earlier": (F.sum, col("closes").cast("bigint")),
        }
        offsets_df = stage(
            aggregate_preceding(fragments_df, [], ["place"], **running_totals)
            .drop(BLOCK)
            .fillna(0)
        )
        self.ends = offsets_df.filter("closes").selectExpr(
            "earlier + 1 as unit", "offset + size as end"
        )
        self.fragments = offsets_df.filter("size > 0").select(
            "offset", "path", "split", "place"
        )

    def texts(self, assignments_df: DataFrame) -> DataFrame:
        """Return ``chunk_no``, ``text`` and an ``offset`` sort key for each fragment, given its assigned ``chunk_id``.

        Chunk start positions are joined to each input split, so text is assigned to chunks during the
        scan. This avoids a shuffle as long as the routing table is small enough to broadcast.
        """
        routes_df = (
            assignments_df.groupBy("path", "split", "chunk_id")
            .agg(F.min("place").alias("place"), F.min("offset").alias("offset"))
            .groupBy("path", "split")
            .agg(
                sort_array(collect_list(struct("place", "offset", "chunk_id"))).alias(
                    "starts"
                )
            )
            .join(self._edges, "path")
        )
        routes_df, estimated_bytes = save_and_observe(
            routes_df, stage, F.sum(byte_size("path") + 128 + 48 * size("starts"))
        )
        if (estimated_bytes or 0) <= MAX_BROADCAST_ROUTE_BYTES:
            routes_df = broadcast(routes_df)
        piece_bytes = concat("mark", concat("piece", lit(CLOSING_TAG)).cast("binary"))
        return (
            _split_into_fragments(self._pieces.join(routes_df, ["path", "split"]))
            .filter("size > 0")
            .withColumn("start", _find_last_start(col("starts"), col("place")))
            .select(
                col("start.chunk_id").alias("chunk_no"),
                struct("start.offset", "place").alias("offset"),
                substr(piece_bytes, col("skip") + 1, "size").alias("text"),
            )
        )


def _find_last_start(starts: Column, position: Column) -> Column:
    """Binary search the sorted ``starts`` array for the last entry at or before ``position``."""

    def advance(index: Column, step: Column) -> Column:
        return when(
            get(starts, index + step)["place"] <= position, index + step
        ).otherwise(index)

    return get(
        starts,
        aggregate(lit([2**power for power in reversed(range(30))]), lit(0), advance),
    )


def _stage_pieces(spark: SparkSession, dump: str) -> DataFrame:
    """Stage pieces with position columns and the byte size of their ``first_line`` (null if there is no line feed)."""
    piece = col("piece")
    first_line_size = when(
        piece.contains("\n"), byte_size(substring_index(piece, "\n", 1)) + 1
    )
    with pieces.pack_small_files(spark):
        return stage(
            pieces.add_position_columns(pieces.read_pieces(spark, dump)).withColumn(
                "first_line", first_line_size
            )
        )


def _detect_file_boundaries(sizes_df: DataFrame) -> DataFrame:
    """Recover per-file details that a split-based scan omits: the BOM (``lost_mark``) and the ``ends_closed`` flag."""

    @arrow_udf("binary")
    def read_boms(paths: pa.Array) -> pa.Array:
        return pa.array(map(byte_order_mark, paths.to_pylist()), pa.binary())

    sort_key = struct("split", "serial")
    return (
        pieces.resolve_closed_flags(
            sizes_df.withColumn("in_splits", col("closed").isNull())
        )
        .groupBy("path", "in_splits")
        .agg(
            F.min(sort_key)["serial"].alias("first_serial"),
            F.max(sort_key)["serial"].alias("last_serial"),
            bool_and("closed").alias("ends_closed"),
        )
        .withColumn("lost_mark", read_boms(when(col("in_splits"), col("path"))))
        .drop("in_splits")
    )


def _split_into_fragments(pieces_df: DataFrame) -> DataFrame:
    """Split each piece into two fragments: the rest of the line after the preceding ``</page>``, and the remainder.

    ``place`` orders fragments within an input split. ``skip`` and ``size`` are the fragment's byte offset
    and length within the concatenated BOM (``mark``), piece and closing tag.
    """
    is_first = col("serial") == col("first_serial")
    is_last = col("serial") == col("last_serial")
    is_closed = ~is_last | col("ends_closed")
    ends_line = ~is_first & (col("first_line").isNotNull() | ~is_closed)
    head_size = when(ends_line, coalesce("first_line", "piece_size")).otherwise(0)
    head_fragment = (lit(0), lit(0).cast("bigint"), head_size, ends_line)
    tail_size = when(
        is_closed, length("mark") + col("piece_size") - head_size + len(CLOSING_TAG)
    )
    tail_fragment = (lit(1), head_size, tail_size, is_closed & is_last)
    return (
        pieces_df.withColumnRenamed("size", "piece_size")
        .withColumn("mark", when(is_first, col("lost_mark")).otherwise(lit(b"")))
        .select(
            "*",
            stack(lit(2), *head_fragment, *tail_fragment).alias(
                "half", "skip", "size", "closes"
            ),
        )
        .filter("size > 0 or closes")
        .withColumn("place", 2 * col("serial") + col("half"))
    )

"""Order-preserving partitioning of pages into size-bounded chunks."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, first, lit

from tomelens.functions.text import byte_size
from tomelens.operators.pages import deduplicate_pages
from tomelens.operators.running import BLOCK, aggregate_preceding, assign_range_blocks
from tomelens.storage import stage

# Maximum number of chunks, or lower-level blocks, across which one task resolves cut points.
_FAN_IN = 8
_CUTS_PER_BLOCK = 100_000
# A page id is a hot key if its row count exceeds both this value and the total row count divided by it.
_HOT_KEY_COPIES = 10_000
_HOP_SCHEMA = "end bigint, unit bigint, goal bigint"


def chunk_limit(total_bytes: int, max_bytes: int, min_chunks: int) -> int:
    """Return ``max_bytes``, reduced if needed so that a small input still yields about ``min_chunks`` chunks."""
    if max_bytes < 1 or min_chunks < 1:
        raise ValueError("max_bytes and min_chunks must be positive")
    return max(1, min(max_bytes, -(-total_bytes // min_chunks)))


def page_layout(pages: DataFrame, max_bytes: int, min_chunks: int = 1) -> DataFrame:
    """Compute cumulative byte offsets in id order and assign each page to the chunk in which it starts."""
    sizes = assign_range_blocks(
        stage(deduplicate_pages(pages, byte_size("revision.text").alias("size_bytes"))),
        ["id"],
    )
    limit = chunk_limit(
        sizes.agg(F.sum("size_bytes")).first()[0] or 0, max_bytes, min_chunks
    )
    return (
        aggregate_preceding(sizes, [], ["id"], start_offset=(F.sum, col("size_bytes")))
        .fillna(0, "start_offset")
        .select(
            "id",
            "size_bytes",
            "start_offset",
            expr(f"start_offset div {limit} + 1").alias("chunk_id"),
        )
    )


def partition_pages(pages: DataFrame, max_bytes: int, min_chunks: int = 1) -> DataFrame:
    """Deduplicate pages, add their :func:`page_layout` and range-partition by id, shuffling the text only once.

    Partitioning by chunk could cause skew, as a chunk may hold any number of empty pages. Hot keys,
    of which there are fewer than ``_HOT_KEY_COPIES``, are deduplicated first to avoid overloading a partition.
    """
    hot_counts = (
        pages.groupBy("id")
        .count()
        .where(col("count") > max(_HOT_KEY_COPIES, pages.count() // _HOT_KEY_COPIES))
    )
    df = pages
    if hot_ids := [row.id for row in hot_counts.collect()]:
        df = pages.where(~col("id").isin(hot_ids)).union(
            pages.where(col("id").isin(hot_ids)).dropDuplicates(["id"])
        )
    df = df.unionByName(
        stage(page_layout(pages, max_bytes, min_chunks)), allowMissingColumns=True
    )
    agg_exprs = (
        first(name, ignorenulls=True).alias(name) for name in df.columns if name != "id"
    )
    return (
        df.repartitionByRange("id")
        .groupBy("id")
        .agg(*agg_exprs)
        .sortWithinPartitions("chunk_id", "id")
    )


def _compute_block_exits(hops: pd.DataFrame, max_entry_target: int) -> pd.DataFrame:
    """For each unit that can be the block's first cut point, compute the target offset on exiting the block."""
    hops = hops.sort_values("end")
    end_offsets = hops["end"].to_numpy()
    target_offsets = hops["goal"].to_numpy()
    successors = np.searchsorted(end_offsets, target_offsets)
    entries = hops.iloc[: np.searchsorted(end_offsets, max_entry_target) + 1]
    positions = np.arange(len(entries))
    while (in_block := successors[positions] < len(end_offsets)).any():
        positions[in_block] = successors[positions[in_block]]
    return entries[["end", "unit"]].assign(goal=target_offsets[positions])


def _find_block_cuts(hops: pd.DataFrame, target_offset: int) -> pd.DataFrame:
    """Return the cut points within a block, starting from ``target_offset``."""
    hops = hops.sort_values("end")
    end_offsets = hops["end"].to_numpy()
    target_offsets = hops["goal"].to_numpy()
    cut_indices = []
    while (index := np.searchsorted(end_offsets, target_offset)) < len(end_offsets):
        cut_indices.append(index)
        target_offset = target_offsets[index]
    return hops.iloc[cut_indices][["end", "unit", "goal"]]


def _resolve_cut_chain(
    hops: DataFrame, limit: int, total_bytes: int, block_bytes: int
) -> DataFrame:
    """Return the rows of ``hops`` on the chain of cut points whose first target offset is ``limit``.

    Each cut falls at the first unit whose ``end`` reaches the target offset, and that unit's ``goal``
    becomes the next target. The chain can only enter a block of ``block_bytes`` near its start, so
    each block is reduced to its candidate entry points and their exits. The reduced problem is solved
    recursively with larger blocks, and then each block is traversed from its actual entry point.
    """
    blocks = hops.withColumn(BLOCK, expr(f"(end - 1) div {block_bytes}")).groupBy(BLOCK)
    if total_bytes <= block_bytes:
        return blocks.applyInPandas(
            lambda pdf: _find_block_cuts(pdf, limit), _HOP_SCHEMA
        )
    exits = stage(
        blocks.applyInPandas(
            lambda key, pdf: _compute_block_exits(
                pdf, int(key[0]) * block_bytes + limit
            ),
            _HOP_SCHEMA,
        )
    )
    entries = _resolve_cut_chain(
        exits, limit, total_bytes, block_bytes * _FAN_IN
    ).select(col("end").alias("entry"))
    return blocks.cogroup(
        entries.groupBy(expr(f"(entry - 1) div {block_bytes}"))
    ).applyInPandas(
        lambda pdf, entry: _find_block_cuts(
            pdf, entry["entry"].iloc[0] if len(entry) else total_bytes + 1
        ),
        _HOP_SCHEMA,
    )


def pack_chunks(
    units: DataFrame, max_bytes: int, min_chunks: int = 1
) -> tuple[DataFrame, int]:
    """Greedily pack units into chunks, preserving their order.

    Each chunk ends with the unit that brings it to or past the size limit, and the next starts empty.
    ``units`` has the 1-based index ``unit`` and the byte offset ``end`` of each unit. Returns the
    chunks (``chunk_id``, ``first_unit``, ``units``, ``start``, ``end``) and the effective limit.
    Although every cut point depends on the previous one, no task processes more than a few chunks' offsets.
    """
    total_bytes = units.agg(F.max("end")).first()[0] or 0
    limit = chunk_limit(total_bytes, max_bytes, min_chunks)
    hops = units.select("end", "unit", (col("end") + limit).alias("goal"))
    cuts = (
        _resolve_cut_chain(hops, limit, total_bytes, limit * _FAN_IN)
        .where(col("end") < total_bytes)
        .union(hops.where(col("end") == total_bytes))
        .withColumn(BLOCK, expr(f"end div {limit} div {_CUTS_PER_BLOCK}"))
    )
    numbered_cuts = aggregate_preceding(
        stage(cuts),
        [],
        ["end"],
        earlier=(F.sum, lit(1)),
        start=(F.max, col("end")),
        used=(F.max, col("unit")),
    ).fillna(0)
    chunks = numbered_cuts.select(
        (col("earlier") + 1).alias("chunk_id"),
        (col("used") + 1).alias("first_unit"),
        (col("unit") - col("used")).alias("units"),
        "start",
        "end",
    )
    return stage(chunks), limit


def assign_chunks(texts: DataFrame, chunks: DataFrame, limit: int) -> DataFrame:
    """Add the ``chunk_id`` of the chunk that contains each text's ``offset``.

    A bucket of ``limit`` bytes overlaps at most two chunks, so the range join can run as an equi-join.
    """
    buckets = chunks.withColumn(
        "stretch", expr(f"explode(sequence(start div {limit}, (end - 1) div {limit}))")
    )
    return (
        texts.withColumn("stretch", expr(f"offset div {limit}"))
        .join(buckets, "stretch")
        .where("start <= offset and offset < end")
        .select(*texts.columns, "chunk_id")
    )

"""Nearest neighbor search by cosine similarity.

Queries have ``query`` and ``vector`` columns, and items have ``item`` and ``vector``; vectors must
be non-null and non-zero. Results have ``query``, ``item``, ``similarity`` and ``rank``.
Similarities are compared at nine decimal places, with ties broken by ascending item. Tasks multiply
blocks of bounded size and emit only the top k items per query, never the full cross product.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    ceil,
    col,
    concat_ws,
    count,
    explode,
    lit,
    pmod,
    rint,
    sequence,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructType

from tomelens.functions.structs import struct_of
from tomelens.learning.arrays import to_matrix, normalize_rows
from tomelens.learning.cells import ITEMS_PER_CELL, SEARCH_RADIUS, partition_into_cells
from tomelens.operators.relational import top_per_key
from tomelens.storage import stage, stage_and_count

BLOCK_ROWS = 20_000

_TIE_DECIMALS = 9
_MAX_PRODUCTS_PER_BLOCK = 2**18


def is_normalizable(vector: Column | str) -> Column:
    """Check that the vector is non-zero, so that its cosine similarity is defined."""
    return (array_max(vector) != 0) | (array_min(vector) != 0)


def hash_vector(vector: Column | str) -> Column:
    """Return a 128-bit hash of the vector, used to deduplicate vectors before searching."""
    return concat_ws(":", F.hex(xxhash64(vector)), F.hex(xxhash64(lit(1), vector)))


def _row_blocks(matrix: np.ndarray, num_items: int) -> list[np.ndarray]:
    """Split the matrix into row blocks to bound the size of each product with ``num_items`` vectors."""
    step = max(1, _MAX_PRODUCTS_PER_BLOCK // num_items)
    return [matrix[start : start + step] for start in range(0, len(matrix), step)]


def _top_k_pairs(queries: pa.Table, items: pa.Table, k: int) -> pa.Table:
    """Pair each query with its ``k`` nearest items, in descending order of similarity."""
    items = items.sort_by("item")
    k = min(k, len(items))
    item_indices = [np.empty(0, np.int64)]
    similarities = [np.empty(0)]
    if k and len(queries):
        item_matrix = normalize_rows(to_matrix(items["vector"])).T
        for block in _row_blocks(
            normalize_rows(to_matrix(queries["vector"])), len(items)
        ):
            cosines = block @ item_matrix
            rounded_scores = np.rint(cosines * 10**_TIE_DECIMALS)
            top_indices = np.empty((len(block), k), np.int64)
            for rank in range(k):
                top_indices[:, rank] = rounded_scores.argmax(axis=1)
                rounded_scores[np.arange(len(block)), top_indices[:, rank]] = -np.inf
            item_indices.append(top_indices.ravel())
            similarities.append(np.take_along_axis(cosines, top_indices, 1).ravel())
    return pa.table(
        {
            "query": queries["query"].take(np.arange(len(queries)).repeat(k)),
            "item": items["item"].take(np.concatenate(item_indices)),
            "similarity": np.concatenate(similarities).clip(-1.0, 1.0),
        }
    )


def _pair_schema(queries: DataFrame, items: DataFrame) -> StructType:
    query_type = queries.schema["query"].dataType
    item_type = items.schema["item"].dataType
    return struct_of(query=query_type, item=item_type, similarity=DoubleType())


def _keep_top_k(pairs: DataFrame, k: int) -> DataFrame:
    return top_per_key(
        pairs,
        ["query"],
        [rint(col("similarity") * 10**_TIE_DECIMALS).desc(), "item"],
        k,
    )


def _search_cells(
    queries: DataFrame, items: DataFrame, k: int, block_rows: int
) -> DataFrame:
    """Search each query's ``cell``. Large cells are sharded into a grid of blocks with about ``block_rows`` rows per side."""

    def count_shards(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy("cell").agg(
            ceil(count("*") / block_rows).alias(f"{side}_shards")
        )

    shard_counts = stage(
        count_shards(queries, "query").join(count_shards(items, "item"), "cell")
    )

    def group_by_block(df: DataFrame, side: str, other_side: str):
        return (
            df.join(shard_counts, "cell")
            .select(
                side,
                "vector",
                "cell",
                pmod(xxhash64(side), f"{side}_shards").alias(f"{side}_shard"),
                explode(sequence(lit(0), col(f"{other_side}_shards") - 1)).alias(
                    f"{other_side}_shard"
                ),
            )
            .groupBy("cell", "query_shard", "item_shard")
        )

    cogrouped = group_by_block(queries, "query", "item").cogroup(
        group_by_block(items, "item", "query")
    )
    pairs = cogrouped.applyInArrow(
        lambda left, right: _top_k_pairs(left, right, k), _pair_schema(queries, items)
    )
    return _keep_top_k(pairs, k)


def exact_neighbors(
    queries: DataFrame, items: DataFrame, k: int, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Find the exact ``k`` nearest items. Up to ``block_rows`` items are broadcast; larger sets are searched in blocks."""
    queries = queries.select("query", "vector")
    items, num_items = stage_and_count(items.select("item", "vector"))
    if num_items > block_rows:
        single_cell = {"cell": lit(0)}
        return _search_cells(
            queries.withColumns(single_cell),
            items.withColumns(single_cell),
            k,
            block_rows,
        )
    broadcast_items = items.sparkSession.sparkContext.broadcast(items.toArrow())
    ranks = np.arange(1, min(k, num_items) + 1, dtype=np.int32)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = _top_k_pairs(pa.table(batch), broadcast_items.value, k)
            yield from pairs.append_column(
                "rank", [np.tile(ranks, len(batch))]
            ).to_batches()

    return queries.mapInArrow(
        search, _pair_schema(queries, items).add("rank", "integer")
    )


def approximate_neighbors(
    queries: DataFrame,
    items: DataFrame,
    k: int,
    search_radius: float = SEARCH_RADIUS,
    cell_items: int = ITEMS_PER_CELL,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Find ``k`` approximate neighbors per query in cells of about ``cell_items`` items within ``search_radius``."""
    queries, items = partition_into_cells(
        queries, items, k, search_radius, cell_items, block_rows
    )
    return _search_cells(queries, items, k, block_rows)

"""Partition normalized vectors with hierarchical k-means and select the cells each query must probe.

Cell size and fan-out are fixed, so more items increase the tree depth rather than the work per level.
Every fit uses all items, and a level's centroids are never collected on a single node. A query probes
each cell whose boundary is within ``radius_factor`` times its distance to the nearest centroid.
"""

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    size,
    sqrt,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tomelens.learning.arrays import to_list_array, to_matrix, normalize_rows
from tomelens.storage import save_and_observe, stage, stage_and_count

ITEMS_PER_CELL = 1_000
FAN_OUT = 64
SEARCH_RADIUS = 0.2

_KMEANS_ITERATIONS = 10


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ centers.T
        + (centers**2).sum(axis=1),
        0,
    )


def _weighted_kmeans(block: pa.Table) -> pa.Table:
    """Run weighted k-means and return at most ``parts`` centroids, each with its cluster's total weight."""
    block = block.sort_by("draw")
    points = to_matrix(block["vector"])
    weights = block["weight"].to_numpy()
    centers = points[: block["parts"][0].as_py()]
    for _ in range(_KMEANS_ITERATIONS):
        _, assignments = np.unique(
            _squared_distances(points, centers).argmin(axis=1), return_inverse=True
        )
        cluster_weights = np.bincount(assignments, weights)
        centers = np.column_stack(
            [
                np.bincount(assignments, weights * values) / cluster_weights
                for values in points.T
            ]
        )
    vectors = to_list_array(centers.ravel(), np.full(len(centers), centers.shape[1]))
    metadata = block.select(["cell", "parts"]).slice(0, len(centers))
    return metadata.append_column("vector", vectors).append_column(
        "weight", [cluster_weights]
    )


def _assign_blocks(
    df: DataFrame, rows_per_block: int
) -> tuple[DataFrame, DataFrame, int]:
    """Hash-partition each cell's rows into blocks.

    Returns the rows with a ``block`` id, the row and block counts per cell, and the maximum block count.
    """
    sizes_df = df.groupBy("cell").agg(
        count("*").alias("size"), ceil(count("*") / rows_per_block).alias("blocks")
    )
    sizes_df, max_blocks = save_and_observe(sizes_df, stage, F.max("blocks"))
    hashed_df = df.join(sizes_df, "cell").withColumn("draw", xxhash64("vector"))
    return (
        hashed_df.withColumn("block", pmod("draw", "blocks")),
        sizes_df,
        max_blocks or 1,
    )


def _fit_centroids(
    items: DataFrame,
    max_blocks: int,
    remaining_levels: int,
    items_per_cell: int,
    rows_per_block: int,
) -> DataFrame:
    """Fit each cell's child centroids by clustering its blocks, then reclustering the results until one block remains."""
    n_clusters = ceil(F.pow(col("size") / items_per_cell, 1 / remaining_levels))
    l2_norm = sqrt(aggregate("vector", lit(0.0), lambda acc, x: acc + x * x))
    points_df = items.withColumns(
        {
            "parts": least(n_clusters, lit(max(2, rows_per_block // 4))),
            "weight": lit(1.0),
        }
    )
    norms = array_repeat(l2_norm, size("vector"))
    points_df = points_df.withColumn(
        "vector", zip_with("vector", norms, lambda x, norm: x / norm)
    )
    while True:
        block_centers = points_df.groupBy("cell", "block")
        block_centers = block_centers.applyInArrow(
            _weighted_kmeans,
            "cell bigint, parts bigint, vector array<double>, weight double",
        )
        centers = stage(block_centers.withColumn("child", xxhash64("cell", "vector")))
        if max_blocks == 1:
            return centers
        points_df, _, max_blocks = _assign_blocks(centers, rows_per_block)


def _apply_with_centroids(
    blocks_df: DataFrame,
    sizes_df: DataFrame,
    centers: DataFrame,
    func: Callable,
    schema: StructType,
) -> DataFrame:
    """Cogroup each block with its cell's centroids and apply ``func`` to the pair."""
    replicated_df = centers.join(sizes_df.select("cell", "blocks"), "cell")
    replicated_df = stage(
        replicated_df.withColumn("block", explode(sequence(lit(0), col("blocks") - 1)))
    )
    cogrouped = blocks_df.groupBy("cell", "block").cogroup(
        replicated_df.groupBy("cell", "block")
    )
    empty_table = to_arrow_schema(schema).empty_table()
    return stage(
        cogrouped.applyInArrow(
            lambda block, cell_centers: (
                func(block, cell_centers.sort_by("child")) if block else empty_table
            ),
            schema,
        )
    )


def _assign_to_nearest_cell(items: pa.Table, centers: pa.Table) -> pa.Table:
    assignments = _squared_distances(
        normalize_rows(to_matrix(items["vector"])), to_matrix(centers["vector"])
    ).argmin(axis=1)
    return items.select(["item", "vector"]).append_column(
        "cell", centers["child"].take(assignments)
    )


def _probe_cells(
    queries: pa.Table, centers: pa.Table, min_candidates: int, radius_factor: float
) -> pa.Table:
    """Return one row per query and child cell to probe.

    Selects the cells within the search radius, plus the next nearest until they cover ``min_candidates`` items.
    The distance to the hyperplane bisecting a cell's centroid and the query's nearest centroid is a lower bound
    on the distance to any item in that cell. ``crossed`` combines these distances across tree levels.
    """
    center_vectors = to_matrix(centers["vector"])
    sq_distances = _squared_distances(
        normalize_rows(to_matrix(queries["vector"])), center_vectors
    )
    order = np.argsort(sq_distances, axis=1)
    sq_distances = np.take_along_axis(sq_distances, order, 1)
    center_distances = np.sqrt(_squared_distances(center_vectors, center_vectors))[
        order[:, :1], order
    ]
    plane_distances = (sq_distances - sq_distances[:, :1]) / np.maximum(
        2 * center_distances, 1e-12
    )
    boundary_distances = np.hypot(
        queries["crossed"].to_numpy()[:, None], plane_distances
    )
    radius = np.minimum(queries["radius"].to_numpy(), np.sqrt(sq_distances[:, 0]))
    cell_sizes = centers["count"].to_numpy()[order]
    query_idx, cell_rank = np.nonzero(
        (boundary_distances <= radius_factor * radius[:, None])
        | (cell_sizes.cumsum(axis=1) - cell_sizes < min_candidates)
    )
    return pa.table(
        {
            **{name: queries[name].take(query_idx) for name in ("query", "vector")},
            "cell": centers["child"].take(order[query_idx, cell_rank]),
            "crossed": boundary_distances[query_idx, cell_rank],
            "radius": radius[query_idx],
        }
    )


def partition_into_cells(
    queries: DataFrame,
    items: DataFrame,
    min_candidates: int,
    radius_factor: float,
    items_per_cell: int,
    rows_per_block: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the queries with one row per ``cell`` to probe, and the items with their assigned ``cell``."""
    root_cell = lit(0).cast("bigint").alias("cell")
    items, n_items = stage_and_count(items.select("item", "vector", root_cell))
    queries = queries.select(
        "query",
        "vector",
        root_cell,
        lit(0.0).alias("crossed"),
        lit(2.0).alias("radius"),
    )
    for remaining_levels in range(
        math.ceil(math.log(max(n_items / items_per_cell, 1), FAN_OUT)), 0, -1
    ):
        blocks_df, sizes_df, max_blocks = _assign_blocks(items, rows_per_block)
        centers = _fit_centroids(
            blocks_df, max_blocks, remaining_levels, items_per_cell, rows_per_block
        )
        items = _apply_with_centroids(
            blocks_df, sizes_df, centers, _assign_to_nearest_cell, items.schema
        )
        nonempty_cells_df = centers.join(
            items.groupBy(col("cell").alias("child")).count(), "child"
        )
        blocks_df, sizes_df, _ = _assign_blocks(queries, rows_per_block)
        schema = queries.schema.toNullable()
        queries = _apply_with_centroids(
            blocks_df,
            sizes_df,
            nonempty_cells_df,
            lambda block, cell_centers: _probe_cells(
                block, cell_centers, min_candidates, radius_factor
            ),
            schema,
        )
    return queries, items

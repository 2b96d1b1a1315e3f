"""Graph traversals that iterate until convergence. Edges have the columns ``source`` and ``target``.

Every iteration is staged to shared storage. This truncates query plans, limits recomputation after an
executor failure to one iteration, and gives Spark accurate sizes for broadcasting small intermediate tables.
"""

from functools import partial
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, mode, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from tomelens.operators.relational import lookup
from tomelens.storage import Output, read_parquet, save_and_observe, stage_and_count

_EDGE_BUCKETS = 256


def _bucket(node_column: str) -> Column:
    return pmod(xxhash64(col(node_column).cast("string")), lit(_EDGE_BUCKETS))


def _stage_edges_by_source(edges: DataFrame) -> tuple[DataFrame, int]:
    """Stage the edges sorted by their source's hash ``bucket`` to enable data skipping."""
    bucketed = edges.select("source", "target", _bucket("source").alias("bucket"))
    return stage_and_count(
        bucketed.hint("rebalance", "bucket").sortWithinPartitions("bucket")
    )


def propagate_labels(seeds: DataFrame, edges: DataFrame) -> DataFrame:
    """Propagate labels by breadth-first search, returning each reached ``node``, its ``label`` and ``wave`` (BFS level).

    ``seeds`` (``node``, ``label``) form level 0. A node takes the most frequent label among the edges
    that first reach it; ties go to the smallest label.

    Each level reads only the edges in the frontier's buckets and anti-joins its candidates against recent
    levels only. Once those joins have cost as much as a full edge scan, edges into those levels are pruned.
    """
    spark = seeds.sparkSession
    output = Output.scratch(spark)
    next_frontier = seeds.select("node", "label")
    schema = StructType(list(next_frontier.schema)).add("wave", "integer")
    edges, n_edges = _stage_edges_by_source(edges)
    recent_paths, n_recent, n_checked = [], 0, 0
    for level in count():
        metrics = struct(F.count("*"), collect_set(_bucket("node")))
        frontier, (frontier_size, buckets) = save_and_observe(
            next_frontier, partial(output.save, f"wave={level}"), metrics
        )
        if not frontier_size:
            return read_parquet(spark, schema, output.folder)
        recent_paths.append(output.path(f"wave={level}"))
        n_recent += frontier_size
        n_checked += n_recent
        visited = read_parquet(spark, frontier.schema, *recent_paths).select("node")
        if n_checked >= n_edges:
            edges, n_edges = _stage_edges_by_source(
                edges.join(visited.toDF("target"), "target", "left_anti")
            )
            recent_paths, n_recent, n_checked = [], 0, 0
        next_frontier = (
            edges.filter(f"bucket in ({', '.join(map(str, buckets))})")
            .join(frontier.withColumnRenamed("node", "source"), "source")
            .groupBy(col("target").alias("node"))
            .agg(mode("label", deterministic=True).alias("label"))
            .join(visited, "node", "left_anti")
        )


def resolve_pointer_chains(pointers: DataFrame) -> DataFrame:
    """Resolve each ``source`` to the end of its chain by pointer jumping, counting ``hops``.

    Each source has one outgoing edge, and ``arrived`` must be true where ``target`` has none. The distance
    covered doubles with each iteration. If an iteration resolves no more chains, the rest must end in cycles.
    """
    is_unresolved = ~col("arrived")
    state, remaining = stage_and_count(
        pointers.select("source", "target", "arrived", lit(1).alias("hops")),
        is_unresolved,
    )
    prev_remaining = None
    while remaining and remaining != prev_remaining:
        successors = state.select(
            col("source").alias("target"),
            struct("target", "arrived", "hops").alias("onward"),
        )
        advanced = lookup(
            state.filter(is_unresolved), successors, "target", "inner"
        ).select(
            "source",
            "onward.target",
            "onward.arrived",
            col("hops") + col("onward.hops"),
        )
        prev_remaining = remaining
        state, remaining = stage_and_count(
            state.filter("arrived").union(advanced), is_unresolved
        )
    return state

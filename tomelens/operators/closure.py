"""Transitive closure of a directed graph. Edges are rows of ``source`` and ``target``.

In a hierarchy each node reaches few others. In a large strongly connected component (SCC) all nodes
reach each other, so the component is condensed into one node instead of enumerating its pairs.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    lit,
    log2,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from tomelens.operators.relational import lookup, coalesce_zero
from tomelens.storage import stage, stage_and_count

# SCC detection only runs if the pair count would exceed both of these thresholds.
FEW_PAIRS = 500_000
PAIRS_PER_EDGE = 30

# Broadcast up to this many changed values to avoid shuffling all edges in an iteration.
FEW_NEWS = 50_000

# An iteration uses path doubling only if the join produces at most this many rows per known pair.
_DOUBLING_COST = 4


class TransitiveClosure(NamedTuple):
    """Reachable ``pairs``, in which each ``node`` listed in ``merged`` is represented by its ``component``."""

    merged: DataFrame
    pairs: DataFrame


def compute_transitive_closure(edges: DataFrame) -> TransitiveClosure:
    """Compute the transitive closure, condensing SCCs only if there would be too many pairs.

    Small cycles are harmless and SCC detection takes many iterations, so the original graph is tried first.
    """
    pairs = _find_reachable_pairs(edges, may_give_up=True)
    if pairs is not None:
        return TransitiveClosure(_empty_components(edges), pairs)
    components = strongly_connected_components(edges)
    condensed = map_to_components(
        map_to_components(edges, "source", components), "target", components
    )
    return TransitiveClosure(
        components, _find_reachable_pairs(condensed, may_give_up=False)
    )


def map_to_components(df: DataFrame, column: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component, leaving unmapped nodes unchanged."""
    joined = lookup(
        df,
        components.select(
            col("node").alias(column), col("component").alias("_component")
        ),
        column,
    )
    return joined.withColumn(column, coalesce("_component", column)).select(*df.columns)


def _empty_components(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("source as node", "source as component").limit(0)


def _measure_join_sizes(pairs: DataFrame, max_distance: int) -> Row:
    """Count the ``edges`` and ``pairs``, and the rows that joining the frontier to each would produce."""
    return (
        pairs.selectExpr(
            "distance", "stack(2, source, true, target, false) as (node, leaves)"
        )
        .groupBy("node")
        .agg(
            expr("count_if(leaves and distance = 1) as edges"),
            expr("count_if(leaves) as pairs"),
            expr(f"count_if(not leaves and distance = {max_distance}) as arrivals"),
        )
        .selectExpr(
            "sum(edges) as edges",
            "sum(pairs) as pairs",
            "sum(arrivals * edges) as by_edges",
            "sum(arrivals * pairs) as by_pairs",
        )
        .first()
    )


def _find_reachable_pairs(edges: DataFrame, may_give_up: bool) -> DataFrame | None:
    """Return all pairs connected by a path, or None if ``may_give_up`` is set and there are too many.

    Each join's output size is computed before it runs. Only the frontier (the pairs at the greatest
    distance so far) is extended: by all known pairs where that is cheap, such as along chains, and
    otherwise by one edge.
    """
    pairs = stage(edges.distinct().withColumn("distance", lit(1)))
    max_distance = 1
    while (sizes := _measure_join_sizes(pairs, max_distance)).by_edges:
        if may_give_up and sizes.pairs + sizes.by_edges > max(
            FEW_PAIRS, PAIRS_PER_EDGE * sizes.edges
        ):
            return None
        stride = max_distance if sizes.by_pairs <= _DOUBLING_COST * sizes.pairs else 1
        frontier = pairs.filter(col("distance") == max_distance).selectExpr(
            "source", "target as via"
        )
        extensions = pairs.filter(col("distance") <= stride).withColumnRenamed(
            "source", "via"
        )
        shortest_paths = (
            lookup(frontier, extensions, "via", "inner")
            .select(
                "source", "target", (col("distance") + max_distance).alias("distance")
            )
            .unionByName(pairs)
            .groupBy("source", "target")
            .agg(F.min("distance").alias("distance"))
        )
        max_distance += stride
        pairs, frontier_size = stage_and_count(
            shortest_paths, col("distance") == max_distance
        )
        if not frontier_size:
            break
    return pairs.drop("distance")


def _rank_nodes(edges: DataFrame) -> DataFrame:
    """Assign a unique ``rank``, starting at 0, to each ``node`` with both incoming and outgoing edges.

    Only these nodes can be on a cycle. High-degree nodes come first, so that a large SCC is resolved in
    one pass. Nodes of similar degree are ordered by hash, so that ranks aren't monotonic along a chain.
    """
    candidates = (
        edges.selectExpr("stack(2, source, true, target, false) as (node, leaves)")
        .groupBy("node")
        .agg(expr("least(count_if(leaves), count_if(not leaves)) as degree"))
        .filter("degree > 0")
    )
    ordered = candidates.orderBy(floor(log2("degree")).desc(), xxhash64("node"))
    return stage(ordered.select("node", monotonically_increasing_id().alias("rank")))


def _propagate_min_ranks(edges: DataFrame, ranks: DataFrame) -> DataFrame:
    """Find the minimum rank (``least``) reachable from each ``rank``, both ``forward`` and backward.

    ``edges`` connects ranks. A missing row in the result means that the minimum is 0.

    A node messages its neighbors only when its value has decreased, and becomes inactive once it has
    sent 0. Each node also reads the value of its current minimum (pointer jumping), so a long chain
    takes a few dozen iterations instead of one per edge.
    """
    keys = ["forward", "rank"]
    min_rank = col("least")
    arcs = edges.selectExpr(
        "stack(2, true, target, source, false, source, target) as (forward, rank, listener)"
    )
    initial = ranks.selectExpr(
        "explode(array(true, false)) as forward",
        "rank",
        "rank as least",
        "true as fallen",
    )
    state, n_changed = stage_and_count(initial)
    while n_changed:
        changed = state.filter("fallen").select(*keys, min_rank)
        active = state.filter(min_rank > 0).select(*keys, min_rank)
        messages = arcs.join(
            broadcast(changed) if n_changed <= FEW_NEWS else changed, keys
        ).select("forward", "listener", min_rank)
        pointers = active.filter("least != rank").toDF("forward", "listener", "rank")
        jump_messages = pointers.join(active, keys, "left").select(
            "forward", "listener", coalesce_zero("least")
        )
        next_state = (
            messages.union(jump_messages)
            .withColumnRenamed("listener", "rank")
            .unionByName(
                active.withColumn("before", min_rank), allowMissingColumns=True
            )
            .groupBy(*keys)
            .agg(F.min(min_rank).alias("least"), F.min("before").alias("before"))
            .dropna(subset="before")
            .select(*keys, min_rank, (min_rank < col("before")).alias("fallen"))
        )
        state, n_changed = stage_and_count(next_state, col("fallen"))
    return state


def _label_nodes(edges: DataFrame) -> DataFrame:
    """Return each ranked ``node`` with its ``rank`` and label (``mark``).

    The label holds the minimum rank that the node reaches and the minimum rank that reaches it.
    """
    ranks = _rank_nodes(edges)
    for side in ("source", "target"):
        edges = (
            lookup(edges, ranks.toDF(side, "rank"), side, "inner")
            .drop(side)
            .withColumnRenamed("rank", side)
        )
    fwd_min, bwd_min = (
        F.min(when(col("forward") == forward, col("least")))
        for forward in (True, False)
    )
    min_ranks = (
        _propagate_min_ranks(stage(edges), ranks)
        .groupBy("rank")
        .agg(fwd_min.alias("ahead"), bwd_min.alias("behind"))
    )
    label = struct(coalesce_zero("ahead"), coalesce_zero("behind")).alias("mark")
    return stage(ranks.join(min_ranks, "rank", "left").select("node", "rank", label))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to the representative of its SCC (``component``), omitting the representatives themselves.

    Nodes in the same SCC have the same label, so edges between different labels can be dropped. A node
    whose forward and backward minimum ranks are equal is in the same SCC as the node with that rank.
    The remaining nodes are relabeled in the next iteration.
    """
    components = _empty_components(edges)
    edges, n_edges = stage_and_count(edges.filter("source != target").distinct())
    while n_edges:
        labels = _label_nodes(edges)
        is_resolved = col("mark.ahead") == col("mark.behind")
        resolved = labels.filter(is_resolved)
        representatives = resolved.filter("rank = mark.ahead").select(
            "mark", col("node").alias("component")
        )
        components = components.union(
            lookup(resolved, representatives, "mark", "inner").select(
                "node", "component"
            )
        )
        unresolved = labels.filter(~is_resolved).drop("rank")
        outgoing = lookup(
            edges, unresolved.withColumnRenamed("node", "source"), "source", "inner"
        )
        same_label = lookup(
            outgoing,
            unresolved.withColumnRenamed("node", "target"),
            ["target", "mark"],
            "left_semi",
        )
        edges, n_edges = stage_and_count(same_label.select("source", "target"))
    return stage(components.filter("node != component"))

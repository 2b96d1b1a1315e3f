"""Roll up totals over a hierarchy with cycles and multiple paths, counting each group once per ancestor.

Three kinds of equivalence classes avoid materializing every (node, ancestor) pair:

* ``family``: nodes with the same parents, and therefore the same ancestors;
* ``lineage``: groups whose nodes belong to the same families, and therefore contribute to the same ancestors;
* ``kin``: parents of the same families, which therefore receive the same sums.

A hub's children thus collapse into one ``family`` and its parents into one ``kin``, linked by a single row.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, concat_ws, lit, xxhash64

from tomelens.operators.closure import map_to_components, compute_transitive_closure
from tomelens.operators.relational import lookup
from tomelens.storage import stage


def _hash_member_sets(rows: DataFrame, key: str, member: str, name: str) -> DataFrame:
    """Compute an order-independent 128-bit hash of the distinct members of each ``key``."""
    hashes = (F.hex(bit_xor(xxhash64(lit(seed), member))) for seed in range(2))
    return stage(
        rows.select(key, member)
        .distinct()
        .groupBy(key)
        .agg(concat_ws(":", *hashes).alias(name))
    )


def roll_up(groups: DataFrame, edges: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` for each ``node`` over the groups assigned to it or any of its descendants.

    ``groups`` has one row per ``group`` and assigned ``node``, holding the group's ``measures``.
    ``edges`` has the columns ``node`` and ``parent``.
    """
    sums = [F.sum(name).alias(name) for name in measures]
    node_classes = _hash_member_sets(edges, "node", "parent", "family")
    parents = stage(
        edges.join(node_classes, "node")
        .select("family", col("parent").alias("node"))
        .distinct()
    )
    class_edges = (
        parents.toDF("source", "node")
        .join(node_classes.toDF("node", "target"), "node")
        .drop("node")
    )
    component_map, closure = compute_transitive_closure(class_edges)
    node_classes, parents = (
        map_to_components(rows, "family", component_map)
        for rows in (node_classes, parents)
    )

    memberships = groups.join(node_classes, "node")
    group_classes = _hash_member_sets(memberships, "group", "family", "lineage")
    parent_classes = _hash_member_sets(parents, "node", "family", "kin")
    direct_links = (
        memberships.join(group_classes, "group").select("lineage", "family").distinct()
    )
    ancestor_links = lookup(
        direct_links, closure.toDF("family", "target"), "family", "inner"
    ).select("lineage", "target")
    parent_links = (
        parents.join(parent_classes, "node").select("family", "kin").distinct()
    )
    targets = stage(
        lookup(direct_links.union(ancestor_links), parent_links, "family", "inner")
        .select("lineage", "kin")
        .distinct()
    )

    classified_groups = groups.join(group_classes, "group", "left")
    class_totals = (
        classified_groups.drop("node").distinct().groupBy("lineage").agg(*sums)
    )
    rolled_up = lookup(
        parent_classes,
        lookup(targets, class_totals, "lineage", "inner").groupBy("kin").agg(*sums),
        "kin",
        "inner",
    )
    direct_only = classified_groups.join(parent_classes, "node", "left").join(
        targets, ["lineage", "kin"], "left_anti"
    )
    return (
        rolled_up.select("node", *measures)
        .union(direct_only.select("node", *measures))
        .groupBy("node")
        .agg(*sums)
    )

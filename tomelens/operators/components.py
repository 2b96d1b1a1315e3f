"""Connected components by graph contraction. The number of iterations is logarithmic in the component size."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from tomelens.operators.relational import lookup
from tomelens.operators.traversal import resolve_pointer_chains
from tomelens.storage import stage_and_count


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Orient each edge from the larger node to the smaller, dropping self-loops and duplicates."""
    oriented = edges.select(
        greatest(*edges.columns).alias("source"), least(*edges.columns).alias("target")
    )
    return oriented.filter("source != target").distinct()


def _resolve_roots(forest: DataFrame) -> DataFrame:
    """Map every ``source`` to the root of its tree."""
    non_roots = forest.select(
        col("source").alias("target"), lit(False).alias("arrived")
    )
    return resolve_pointer_chains(
        lookup(forest, non_roots, "target").fillna(True, "arrived")
    ).select("source", "target")


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Each iteration links every node to its smallest neighbor and contracts each resulting tree into one node.
    """
    edges, n_edges = stage_and_count(_canonicalize_edges(edges))
    root_mappings = []
    while n_edges:
        roots = _resolve_roots(
            edges.groupBy("source").agg(F.min("target").alias("target"))
        )
        root_mappings.append(roots)
        for side in ("source", "target"):
            edges = edges.join(roots.toDF(side, "root"), side, "left")
            edges = edges.withColumn(side, coalesce("root", side)).drop("root")
        edges, n_edges = stage_and_count(_canonicalize_edges(edges))
    forest = reduce(DataFrame.union, root_mappings, edges)
    return (_resolve_roots(forest) if len(root_mappings) > 1 else forest).toDF(
        "node", "root"
    )

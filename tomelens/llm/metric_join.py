"""Jaccard similarity join over regions of any size.

A region too large for one task is iteratively partitioned in Spark into Voronoi cells and their
boundary windows. Some regions can't be split because all their sets fall within one window, typically
a large group of near-duplicates. Sets linked to the same pivots form a cluster (the ``clan`` column) and
need no further comparison with each other, so such a region is tiled to cover only the remaining pairs.
"""

from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    length,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from tomelens.llm import voronoi
from tomelens.llm.frames import stage
from tomelens.llm.voronoi import Sets
from tomelens.operators.relational import lookup, top_per_key
from tomelens.storage import save_and_observe

REGION_BYTES = 2 * 2**20

# Per-set overhead added to the size of its shingles. Also caps the number of sets in a region.
_SET_OVERHEAD_BYTES = 4096
# A cell larger than this fraction of its parent region isn't split again.
_MAX_SHARE = 0.9
_MEMBER_SCHEMA = "region string, node bigint, shingles binary, novelty double, guest boolean, clan bigint, before bigint"


def _estimated_bytes() -> Column:
    return F.sum(length("shingles") + _SET_OVERHEAD_BYTES)


def _slice_id(n_slices_col: str) -> Column:
    return pmod(xxhash64("region", "node"), n_slices_col)


def _partition_slice(
    members: pa.Table, candidates: pa.Table, threshold: Fraction, spanning: bool
) -> pa.Table:
    """Assign members to Voronoi cells. All slices of a region share the same pivot candidates, so their cells agree."""
    candidates = candidates.sort_by("rank")
    pivots = Sets.unpack(candidates["shingles"])
    pivot_distances, pivot_links = pivots.compare(pivots, threshold)
    distances, member_links = pivots.compare(
        Sets.unpack(members["shingles"]), threshold
    )
    is_primary, is_replica = voronoi.assign_cells(distances, pivot_distances, threshold)
    cell_idx, member_idx = np.nonzero(is_primary | is_replica)

    pivot_components = np.arange(len(pivots))
    voronoi.merge_components(
        pivot_components, np.arange(len(pivots)), np.arange(len(pivots)), pivot_links
    )
    cluster_ids = candidates["node"].take(pivot_components[member_links.argmax(axis=0)])
    assigned = members.take(member_idx)
    return pa.table(
        {
            "region": pc.binary_join_element_wise(
                assigned["region"], pa.array(cell_idx).cast(pa.string()), "/"
            ),
            **{name: assigned[name] for name in ("node", "shingles", "novelty")},
            "guest": is_replica[cell_idx, member_idx],
            "clan": pc.if_else(
                member_links.any(axis=0) & spanning, cluster_ids, members["clan"]
            ).take(member_idx),
            "before": assigned["load"],
        }
    )


def _split_regions(
    members: DataFrame, threshold: Fraction, spanning: bool, region_bytes: int
) -> DataFrame:
    """Run one partitioning round. The lowest-novelty sets are the pivots, since they are central to large clusters."""
    members = members.withColumn("n_slices", ceil(col("load") / region_bytes))
    candidates = top_per_key(
        members, ["region"], ["novelty", "node"], voronoi.N_PIVOT_CANDIDATES
    ).select(
        *(col(name).alias(name) for name in ("region", "node", "shingles", "rank")),
        explode(sequence(lit(0), col("n_slices") - 1)).alias("slice"),
    )
    slices = members.withColumn("slice", _slice_id("n_slices")).groupBy(
        "region", "slice"
    )
    return slices.cogroup(candidates.groupBy("region", "slice")).applyInArrow(
        lambda group, pivots: _partition_slice(group, pivots, threshold, spanning),
        _MEMBER_SCHEMA,
    )


def _tile_regions(members: DataFrame, region_bytes: int) -> DataFrame:
    """Split regions into two-slice tiles that cover every pair of members not already in the same cluster."""
    members = members.withColumn("side", coalesce("clan", lit(-1)))
    clusters = members.groupBy("region", "side").agg(
        ceil(2 * _estimated_bytes() / region_bytes).alias("n_slices")
    )
    other_clusters = clusters.toDF("region", "other_side", "other_slices")
    cluster_pairs = clusters.join(other_clusters, "region").filter(
        "side != other_side or side = -1"
    )
    slice_key = concat_ws(":", "side", _slice_id("n_slices"))
    other_key = concat_ws(":", "other_side", "other_slice")
    return (
        lookup(members, cluster_pairs, ["region", "side"], "inner")
        .withColumn("other_slice", explode(sequence(lit(0), col("other_slices") - 1)))
        .withColumns(
            {
                "region": concat_ws(
                    "/", "region", sort_array(array(slice_key, other_key))
                ),
                "guest": slice_key > other_key,
            }
        )
    )


def _join_region(members: pa.Table, threshold: Fraction, spanning: bool) -> pa.Table:
    members = members.sort_by([("guest", "ascending"), ("novelty", "ascending")])
    n_primary = len(members) - pc.sum(members["guest"]).as_py()
    find_links = voronoi.spanning_links if spanning else voronoi.all_links
    left, right = find_links(Sets.unpack(members["shingles"]), n_primary, threshold)
    return pa.table(
        {"left": members["node"].take(left), "right": members["node"].take(right)}
    )


def join_regions(
    regions: DataFrame,
    threshold: Fraction,
    spanning: bool,
    region_bytes: int = REGION_BYTES,
) -> DataFrame:
    """Return the edges (``left``, ``right``) between similar nodes in each region, possibly with duplicates.

    With ``spanning``, return only about one edge per node while preserving the connected components.
    """
    initial_columns = {
        "guest": lit(False),
        "clan": lit(None).cast("bigint"),
        "before": lit(None).cast("bigint"),
    }
    members = stage(regions.withColumns(initial_columns))
    is_splittable = coalesce(col("load") <= _MAX_SHARE * col("before"), lit(True))
    leaf_regions, cluster_edges = [], []
    while True:
        region_sizes = (
            members.groupBy("region", "before")
            .agg(_estimated_bytes().alias("load"))
            .filter(col("load") > region_bytes)
        )
        region_sizes = region_sizes.select(
            "region", "load", is_splittable.alias("divisible")
        )
        oversized_regions, splittable_flags = save_and_observe(
            region_sizes, stage, collect_set("divisible")
        )
        leaf_regions.append(members.join(oversized_regions, "region", "anti"))
        pending_members = members.join(oversized_regions, "region")
        if False in splittable_flags:
            leaf_regions.append(
                _tile_regions(pending_members.filter("not divisible"), region_bytes)
            )
        if True not in splittable_flags:
            break
        members = stage(
            _split_regions(
                pending_members.filter("divisible"), threshold, spanning, region_bytes
            )
        )
        cluster_edges.append(
            members.selectExpr("node as left", "clan as right").dropna()
        )

    required_columns = ["region", "node", "shingles", "novelty", "guest"]
    region_groups = reduce(
        DataFrame.union, (part.select(required_columns) for part in leaf_regions)
    ).groupBy("region")
    links = region_groups.applyInArrow(
        lambda group: _join_region(group, threshold, spanning),
        "left bigint, right bigint",
    )
    return reduce(DataFrame.union, cluster_edges, links)

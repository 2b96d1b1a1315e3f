"""Find pairs of categories that share at least two titles.

Titles are never paired, so category size does not affect the number of pairs. Pairing the categories
of a title is quadratic in the length of its list. These steps limit that cost without losing any pair:

* identical lists are deduplicated and weighted by their count;
* categories with a single title are filtered out;
* a long list is paired only within its intersection with each other list. For a hub category, whose
  list count exceeds this list's length, pairing with the full list is cheaper than the join. The
  whole list is also paired directly if its intersections would cost more in total;
* pair generation is split into fixed-size bands that are distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    sort_array,
    struct,
)

from tomelens.operators.relational import lookup
from tomelens.session import parallelism
from tomelens.storage import stage, stage_and_count

_BAND_SIZE = 64


def _memberships(category_sets: DataFrame, long_list: int) -> DataFrame:
    """Explode each distinct ``list`` into one row per category, keeping categories with multiple ``titles``.

    A list shared by multiple titles is never flagged as long, since all its pairs belong in the result.
    """
    lists = category_sets.groupBy("categories").agg(
        F.min("title").alias("list"), count("*").alias("weight")
    )
    length = array_size("categories").cast("bigint").alias("length")
    members = stage(lists).select(
        "list", "weight", length, explode("categories").alias("category")
    )
    category_counts = members.groupBy("category").agg(
        F.sum("weight").alias("titles"), count("*").alias("lists")
    )
    shared_members = lookup(
        members, category_counts.filter("titles > 1"), "category", "inner"
    )
    return shared_members.withColumn(
        "is_long", (col("length") > long_list) & (col("weight") == 1)
    )


def _collect_members(
    memberships: DataFrame, *keys: str, leads: Column | None = None
) -> DataFrame:
    """Collect ``members`` per list and ``keys``, starting with the ``n_leading`` members to pair (all by default)."""
    leads = lit(True) if leads is None else leads
    member = struct(
        (~leads).alias("follows"), struct("category", "titles").alias("member")
    )
    return (
        memberships.groupBy("list", "weight", *keys)
        # Group size is bounded by the category list of a single response.
        .agg(
            sort_array(collect_list(member))["member"].alias("members"),
            count_if(leads).alias("n_leading"),
        ).filter("n_leading > 0 and array_size(members) > 1")
    )


def _generate_pairs(lists: DataFrame) -> DataFrame:
    """Pair each leading member with every later one as ``a`` and ``b`` in name order, parallelized by band."""
    length = array_size("members")
    band = F.slice(
        "members", 1, least(col("n_leading") - col("start") + 1, lit(_BAND_SIZE))
    )
    return (
        lists.withColumn(
            "start", explode(sequence(lit(1), "n_leading", lit(_BAND_SIZE)))
        )
        .withColumn("members", F.slice("members", col("start"), length))
        .repartition(parallelism(lists.sparkSession), "list", "members")
        .select("list", "weight", "members", posexplode(band).alias("index", "one"))
        .select(
            "list",
            "weight",
            "one",
            explode(F.slice("members", col("index") + 2, length)).alias("other"),
        )
        .select(
            "list",
            "weight",
            least("one", "other").alias("a"),
            greatest("one", "other").alias("b"),
        )
    )


def candidate_pairs(category_sets: DataFrame, long_list: int) -> DataFrame:
    """Generate distinct candidate pairs per ``list``, including every pair shared with another title."""
    members, n_long = stage_and_count(
        _memberships(category_sets, long_list), col("is_long")
    )
    if not n_long:
        return _generate_pairs(_collect_members(members))
    is_hub = col("lists") > col("length")
    other_lists = members.selectExpr("category", "list as other")
    matches = members.filter(col("is_long") & ~is_hub).join(other_lists, "category")
    overlaps = stage(
        _collect_members(matches.filter("list != other"), "other", "length")
    )
    costs = overlaps.groupBy("list", "length").agg(
        F.sum(col("n_leading") ** 2).alias("cost")
    )
    dense_lists = stage(
        costs.filter("cost > length * length").select(
            "list", lit(True).alias("is_dense")
        )
    )

    members = members.join(dense_lists, "list", "left")
    use_overlaps = col("is_long") & col("is_dense").isNull()
    full_lists = _collect_members(members.filter(~use_overlaps)).union(
        _collect_members(members.filter(use_overlaps), leads=is_hub)
    )
    return _generate_pairs(full_lists).union(
        _generate_pairs(
            overlaps.drop("other").join(dense_lists, "list", "left_anti")
        ).distinct()
    )


def overlapping_categories(category_sets: DataFrame, long_list: int = 100) -> DataFrame:
    """Compute ``shared_titles`` and ``jaccard`` per overlapping pair from each title's sorted, distinct ``categories``."""
    return (
        candidate_pairs(category_sets, long_list)
        .groupBy(
            col("a.category").alias("category_a"),
            col("b.category").alias("category_b"),
            expr("a.titles + b.titles").alias("memberships"),
        )
        .agg(F.sum("weight").alias("shared_titles"))
        .filter("shared_titles > 1")
        .withColumn("jaccard", expr("shared_titles / (memberships - shared_titles)"))
        .drop("memberships")
    )

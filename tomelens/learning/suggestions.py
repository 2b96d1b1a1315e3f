"""Suggest categories for pages that have none in the service.

Two signals are combined: the category tags in a page's own text, and the categories of its nearest
neighbors. Pages with identical vectors share a vector hash (``meaning``) and are searched once.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    struct,
    when,
)

from tomelens.functions.markup import category_tags
from tomelens.learning.encoder import WordEncoder
from tomelens.learning.neighbors import (
    approximate_neighbors,
    hash_vector,
    is_normalizable,
)
from tomelens.operators.relational import lookup, top_per_key
from tomelens.storage import stage


def _extract_page_features(pages: DataFrame, encoder: WordEncoder) -> DataFrame:
    """Return one row per page, with the ``tags`` in its text and a ``vector`` encoding its title and full text."""
    text = concat_ws(" ", "title", "revision.text")
    content = pages.select(
        "id", "title", category_tags("revision.text").alias("tags"), text.alias("text")
    )
    features = encoder.encode(content, "text").drop("text").dropDuplicates(["id"])
    return features.withColumn(
        "meaning", when(is_normalizable("vector"), hash_vector("vector"))
    )


def _tag_precision(labeled: DataFrame) -> Column:
    """Compute the Laplace-smoothed precision of tags on categorized pages; 0.5 if there are no tags."""
    num_correct = coalesce(
        F.sum(array_size(array_intersect("tags", "categories"))), lit(0)
    )
    return labeled.agg(
        (num_correct + 1) / (coalesce(F.sum(array_size("tags")), lit(0)) + 2)
    ).scalar()


def _compute_neighbor_votes(
    labeled: DataFrame, unlabeled: DataFrame, num_neighbors: int
) -> DataFrame:
    """Compute each category's ``vote`` per vector hash: its similarity-weighted share of the nearest categorized pages."""
    labeled = labeled.dropna(subset="meaning").withColumnRenamed("meaning", "item")
    queries = (
        unlabeled.dropna(subset="meaning")
        .selectExpr("meaning as query", "vector")
        .distinct()
    )
    neighbors = approximate_neighbors(
        queries, labeled.select("item", "vector").distinct(), num_neighbors
    )
    category_counts = (
        labeled.select("item", explode("categories").alias("category"))
        .groupBy("item", "category")
        .count()
    )
    shares = lookup(
        category_counts,
        labeled.groupBy("item").agg(F.count("*").alias("pages")),
        "item",
        "inner",
    )
    return (
        lookup(neighbors.filter("similarity > 0"), shares, "item", "inner")
        .groupBy(col("query").alias("meaning"), "category")
        .agg((F.sum(expr("similarity * count / pages")) / num_neighbors).alias("vote"))
    )


def _select_candidates(unlabeled: DataFrame, votes: DataFrame, count: int) -> DataFrame:
    """Select each page's tags and its top ``count`` categories by vote. No other category can score higher."""
    page_columns = ("id", "title", "meaning")
    top_voted = top_per_key(votes, ["meaning"], [desc("vote"), "category"], count)
    return (
        unlabeled.select(
            *page_columns, explode("tags").alias("category"), lit(True).alias("tagged")
        )
        .union(
            lookup(unlabeled, top_voted, "meaning", "inner").select(
                *page_columns, "category", lit(False)
            )
        )
        .groupBy(*page_columns, "category")
        .agg(bool_or("tagged").alias("tagged"))
    )


def _most_common_categories(labeled: DataFrame, count: int) -> Column:
    """Return an array of the ``count`` most common categories with their ``score``."""
    category_counts = (
        labeled.select(explode("categories").alias("category"))
        .groupBy("category")
        .count()
    )
    share = col("count") / labeled.agg(F.count("*")).scalar()
    most_common = (
        category_counts.orderBy(desc("count"), "category")
        .limit(count)
        .select("category", share.alias("score"))
    )
    return most_common.agg(collect_list(struct("category", "score"))).scalar()


def suggest_categories(
    pages: DataFrame,
    category_sets: DataFrame,
    encoder: WordEncoder,
    count: int = 3,
    num_neighbors: int = 20,
) -> DataFrame:
    """Suggest the top ``count`` categories, with a ``score`` from 0 to 1, for each page whose title has none.

    ``category_sets`` has ``title`` and ``categories`` columns. Pages with no tags or neighbor votes
    fall back to the most common categories, scored by their share of the categorized pages.
    """
    features = stage(
        lookup(_extract_page_features(pages, encoder), category_sets, "title")
    )
    labeled = features.dropna(subset="categories")
    unlabeled = features.filter(col("categories").isNull())
    votes = stage(_compute_neighbor_votes(labeled, unlabeled, num_neighbors))
    candidates = lookup(
        _select_candidates(unlabeled, votes, count), votes, ["meaning", "category"]
    ).fillna(0, "vote")
    error_probability = (1 - col("vote")) * (
        1 - col("tagged").cast("int") * _tag_precision(labeled)
    )
    scores = candidates.select(
        "id", "title", "category", (1 - error_probability).alias("score")
    )
    untagged = unlabeled.filter(get("tags", 0).isNull())
    fallback_pages = lookup(untagged, votes.select("meaning"), "meaning", "anti")
    fallback_pages = fallback_pages.withColumn(
        "common", _most_common_categories(labeled, count)
    )
    scores = scores.union(fallback_pages.select("id", "title", inline("common")))
    suggestions = top_per_key(scores, ["id"], [desc("score"), "category"], count)
    return suggestions.select("id", "title", "rank", "category", "score")

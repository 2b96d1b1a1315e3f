"""The category hierarchy defined by tags in page text. It may contain cycles and multiple paths between nodes.

Only category pages are traversed; all other pages are joined once afterwards.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    explode,
    lit,
    sort_array,
    struct,
    when,
)

from tomelens.functions.dates import DateRange
from tomelens.functions.markup import category_tags
from tomelens.functions.titles import is_category
from tomelens.operators.pages import deduplicate_pages
from tomelens.operators.relational import lookup
from tomelens.operators.rollup import roll_up
from tomelens.operators.traversal import propagate_labels
from tomelens.operators.views import with_views
from tomelens.storage import stage


def _extract_category_tags(pages: DataFrame) -> DataFrame:
    return stage(
        deduplicate_pages(
            pages, "title", sort_array(category_tags("revision.text")).alias("tags")
        )
    )


def _explode_categories(page_tags: DataFrame) -> DataFrame:
    return page_tags.select("id", "title", explode("tags").alias("category"))


def compute_depths(pages: DataFrame, root_category: str) -> DataFrame:
    """Compute each page's shortest distance to ``root_category`` and its lowest-id parent on a shortest path."""
    page_tags = _extract_category_tags(pages)
    is_root = col("title") == root_category
    subcategories = _explode_categories(page_tags.filter(is_category(col("title"))))
    edges = stage(
        subcategories.select(
            col("category").alias("source"), col("title").alias("target")
        ).distinct()
    )
    seeds = (
        page_tags.filter(is_root)
        .select(col("title").alias("node"), lit(0).alias("label"))
        .distinct()
    )
    depths = propagate_labels(seeds, edges).select(
        col("node").alias("category"), (col("wave") + 1).alias("depth")
    )

    # If several pages share a category's title, use the one with the minimum depth as the parent of its members.
    parents = (
        lookup(subcategories, depths, "category", "inner")
        .select("title", "depth", "id")
        .union(page_tags.filter(is_root).select("title", lit(0), "id"))
        .groupBy(col("title").alias("category"))
        .agg(F.min(struct("depth", "id")).alias("parent"))
    )
    candidates = lookup(_explode_categories(page_tags), parents, "category", "inner")
    best_parents = candidates.groupBy("id").agg(F.min("parent").alias("parent"))
    return page_tags.join(best_parents, "id", "left").select(
        "id",
        "title",
        when(is_root, 0).otherwise(col("parent.depth") + 1).alias("depth"),
        when(is_root, None).otherwise(col("parent.id")).alias("parent_id"),
    )


def aggregate_tree_views(
    pages: DataFrame, view_log: DataFrame, project: str, period: DateRange
) -> DataFrame:
    """Roll up page counts and views for each category and all its subcategories, counting every page once."""
    page_tags = _extract_category_tags(pages).filter(array_size("tags") > 0)
    subcategories = _explode_categories(page_tags.filter(is_category(col("title"))))
    groups = stage(
        with_views(page_tags, view_log, project, period)
        .groupBy("tags")
        .agg(
            F.min("id").alias("group"),
            count("*").alias("pages"),
            F.sum("views").alias("views"),
        )
        .select("group", "pages", "views", explode("tags").alias("node"))
    )
    totals = roll_up(
        groups,
        subcategories.selectExpr("title as node", "category as parent"),
        ["pages", "views"],
    )
    direct_counts = groups.groupBy("node").agg(F.sum("pages").alias("direct_pages"))
    return direct_counts.join(totals, "node").withColumnRenamed("node", "category")

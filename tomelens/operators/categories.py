"""Analyses of the category lists that the service returns for each title."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_size,
    coalesce,
    count,
    create_map,
    desc,
    explode,
    lit,
    sort_array,
)

from tomelens.functions.dates import DateRange
from tomelens.functions.markup import category_tags
from tomelens.operators.pages import distinct_titles, deduplicate_pages
from tomelens.operators.relational import lookup, top_per_key
from tomelens.operators.responses import category_lists, view_totals


def category_sets(responses: DataFrame) -> DataFrame:
    """Return the sorted, distinct ``categories`` of each title that has at least one."""
    categorized = category_lists(responses).filter(array_size("categories") > 0)
    return categorized.select(
        "title", sort_array(array_distinct("categories")).alias("categories")
    )


def members_with_views(
    pages: DataFrame, responses: DataFrame, period: DateRange
) -> DataFrame:
    """Return one row per dump title and category, with the title's ``views`` (null if unknown)."""
    return (
        category_sets(responses)
        .join(distinct_titles(pages), "title", "left_semi")
        .join(view_totals(responses, period), "title", "left")
        .select(explode("categories").alias("category"), "title", "views")
    )


def views_per_category(members: DataFrame) -> DataFrame:
    return members.groupBy("category").agg(
        count("*").alias("titles"),
        count("views").alias("measured_titles"),
        F.sum("views").alias("views"),
    )


def top_titles(members: DataFrame, top_n: int = 5) -> DataFrame:
    ranked = top_per_key(
        members.dropna(subset="views"), ["category"], [desc("views"), "title"], top_n
    )
    return ranked.select("category", "rank", "title", "views")


def find_source_mismatches(pages: DataFrame, responses: DataFrame) -> DataFrame:
    """Find categories present only in the page text or only in the service response.

    Titles for which the service returns no categories are excluded.
    """
    page_tags = deduplicate_pages(
        pages, "title", coalesce(category_tags("revision.text"), array()).alias("tags")
    )
    differences = create_map(
        lit("dump"),
        array_except("tags", "categories"),
        lit("service"),
        array_except("categories", "tags"),
    )
    return (
        lookup(page_tags, category_sets(responses), "title", "inner")
        .select("id", "title", explode(differences).alias("found_in", "names"))
        .select("id", "title", explode("names").alias("category"), "found_in")
    )

"""Redirect resolution. A title shared by several pages resolves to the page with the smallest id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, min_by, when

from tomelens.functions.dates import DateRange
from tomelens.functions.markup import redirect_target
from tomelens.operators.pages import deduplicate_pages
from tomelens.operators.relational import lookup
from tomelens.operators.traversal import resolve_pointer_chains
from tomelens.operators.views import title_totals
from tomelens.storage import stage


def _extract_redirect_targets(pages: DataFrame) -> DataFrame:
    return stage(
        deduplicate_pages(
            pages, "title", redirect_target("revision.text").alias("leads_to")
        )
    )


def _build_title_lookup(page_targets: DataFrame) -> DataFrame:
    return (
        page_targets.dropna(subset="title")
        .groupBy("title")
        .agg(
            F.min("id").alias("id"),
            min_by(col("leads_to").isNull(), "id").alias("is_final"),
        )
    )


def _resolve_destinations(page_targets: DataFrame) -> DataFrame:
    """Return the ``id``, ``outcome``, ``final_id`` and ``hops`` of every redirect."""
    redirects = page_targets.dropna(subset="leads_to").select(
        col("id").alias("source"), col("leads_to").alias("title")
    )
    pointers = lookup(redirects, _build_title_lookup(page_targets), "title").select(
        "source",
        col("id").alias("target"),
        coalesce("is_final", lit(True)).alias("arrived"),
    )
    is_resolved = col("arrived") & col("target").isNotNull()
    return resolve_pointer_chains(pointers).select(
        col("source").alias("id"),
        when(is_resolved, "resolved")
        .when(col("arrived"), "broken")
        .otherwise("loop")
        .alias("outcome"),
        when(is_resolved, col("target")).alias("final_id"),
        when(is_resolved, col("hops")).alias("hops"),
    )


def resolve_redirects(pages: DataFrame) -> DataFrame:
    """Resolve every redirect to its final page, or flag it as broken or circular."""
    page_targets = _extract_redirect_targets(pages)
    return (
        page_targets.dropna(subset="leads_to")
        .select("id", "title")
        .join(_resolve_destinations(page_targets), "id")
    )


def aggregate_redirect_views(
    pages: DataFrame, view_log: DataFrame, project: str, period: DateRange
) -> DataFrame:
    """Return each non-redirect page's direct views, with the count and views of the redirects that resolve to it."""
    page_targets = _extract_redirect_targets(pages)
    page_views = (
        _build_title_lookup(page_targets)
        .join(title_totals(view_log, project, period), "title")
        .select("id", "views")
    )
    is_redirect = col("leads_to").isNotNull()
    return (
        page_targets.join(page_views, "id", "left")
        .join(_resolve_destinations(page_targets), "id", "left")
        .groupBy(when(is_redirect, col("final_id")).otherwise(col("id")).alias("id"))
        .agg(
            F.sum(when(~is_redirect, col("views"))).alias("own_views"),
            count_if(is_redirect).alias("redirects"),
            F.sum(when(is_redirect, col("views"))).alias("redirect_views"),
        )
        .dropna(subset="id")
        .fillna(0)
    )

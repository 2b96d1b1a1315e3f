"""Analyses that relate page views to edits."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tomelens.functions.dates import utc_month
from tomelens.operators import views
from tomelens.operators.edits import deduplicate_revisions
from tomelens.operators.pages import deduplicate_pages
from tomelens.operators.relational import lookup
from tomelens.operators.running import aggregate_following, assign_range_blocks
from tomelens.storage import stage


def views_per_revision(
    pages: DataFrame, revision_log: DataFrame, view_log: DataFrame, project: str
) -> DataFrame:
    """Count the views each revision received while it was its page's current revision.

    Views and revisions are unioned into one timeline per title. A revision's view count is the reverse
    cumulative sum of views at its timestamp minus that at the next revision's. This avoids a range
    join, so neither heavily viewed titles nor pages that share a title cause join fan-out.
    """
    titles = deduplicate_pages(pages, "title").withColumnRenamed("id", "page_id")
    revisions = deduplicate_revisions(
        revision_log, "page_id", col("edited_at").alias("moment")
    )
    view_counts = views.totals(
        views.filter_by_project(view_log, project),
        "title",
        col("viewed_at").alias("moment"),
    )
    timeline = (
        lookup(revisions, titles, "page_id", "inner")
        .unionByName(view_counts, allowMissingColumns=True)
        .withColumn("is_read", col("rev_id").isNull())
    )
    order_by = ["moment", "is_read", "rev_id"]
    blocks = assign_range_blocks(timeline, ["title", *order_by])
    cumulative_views = stage(
        aggregate_following(blocks, ["title"], order_by, to_come=(F.sum, col("views")))
        .filter(~col("is_read"))
        .fillna(0, "to_come")
        .drop("title", "views")
    )
    return aggregate_following(
        cumulative_views,
        ["page_id"],
        order_by,
        next=(F.min, struct(*order_by, "to_come")),
    ).select(
        "rev_id",
        "page_id",
        col("moment").alias("live_from"),
        col("next.moment").alias("live_until"),
        (col("to_come") - coalesce("next.to_come", lit(0))).alias("views"),
    )


def _joint_histogram(
    pages: DataFrame, revision_log: DataFrame, view_log: DataFrame, project: str
) -> DataFrame:
    """Count ``pages`` per combination of ``views`` and ``edits`` for each month present in both logs.

    Inactive pages are counted by subtraction, which avoids a cross join of pages and months.
    """
    titles = deduplicate_pages(pages, "title")
    months = view_log.select(utc_month("viewed_at").alias("month")).distinct()
    months = months.join(
        revision_log.select(utc_month("edited_at").alias("month")).distinct(), "month"
    )
    monthly_views = lookup(
        titles, views.monthly_title_totals(view_log, project), "title", "inner"
    ).drop("title")
    monthly_edits = (
        deduplicate_revisions(
            revision_log,
            col("page_id").alias("id"),
            utc_month("edited_at").alias("month"),
        )
        .groupBy("id", "month")
        .agg(count("*").alias("edits"))
        .join(titles, "id", "left_semi")
    )
    active_counts = (
        monthly_views.join(monthly_edits, ["id", "month"], "full")
        .fillna(0)
        .groupBy("month", "views", "edits")
        .count()
    )
    deltas = active_counts.selectExpr(
        "month",
        "stack(2, views, edits, count, 0L, 0L, -count) as (views, edits, pages)",
    )
    baseline = months.select(
        "month", lit(0), lit(0), pages.agg(count_distinct("id")).scalar()
    )
    return (
        deltas.join(
            broadcast(months), "month", "left_semi"
        )  # Safe to broadcast: one row per month.
        .union(baseline)
        .groupBy("month", "views", "edits")
        .agg(F.sum("pages").alias("pages"))
    )


def _deviations_from_mean(histogram: DataFrame, measure: str) -> DataFrame:
    """Center each distinct value of a measure, and its average rank, on their monthly means.

    The window stays small because it holds distinct counts rather than pages: counts that sum to T
    have at most sqrt(2T) + 1 distinct values.
    """
    month_window = Window.partitionBy("month")
    page_count = col("pages")
    value = col(measure).cast("double")
    total_pages = F.sum(page_count).over(month_window)
    return (
        histogram.groupBy("month", measure)
        .agg(F.sum(page_count).alias("pages"))
        .select(
            "month",
            measure,
            (
                value
                - try_divide(F.sum(value * page_count).over(month_window), total_pages)
            ).alias(f"{measure}_value"),
            (
                F.sum(page_count).over(month_window.orderBy(measure))
                - (page_count + total_pages) / 2
            ).alias(f"{measure}_rank"),
        )
    )


def views_edits_correlation(
    pages: DataFrame, revision_log: DataFrame, view_log: DataFrame, project: str
) -> DataFrame:
    """Compute the monthly Pearson and Spearman correlations between views and edits over all pages."""
    histogram = stage(_joint_histogram(pages, revision_log, view_log, project))
    weight = col("pages")

    def norm_product(suffix: str) -> Column:
        x = col(f"views_{suffix}")
        y = col(f"edits_{suffix}")
        return sqrt(F.sum(weight * x * x) * F.sum(weight * y * y))

    def correlation(suffix: str) -> Column:
        covariance = F.sum(weight * col(f"views_{suffix}") * col(f"edits_{suffix}"))
        return when(
            norm_product("rank") > 0, try_divide(covariance, norm_product(suffix))
        )

    return (
        histogram.join(_deviations_from_mean(histogram, "views"), ["month", "views"])
        .join(_deviations_from_mean(histogram, "edits"), ["month", "edits"])
        .groupBy("month")
        .agg(
            F.sum(when(col("views") > 0, weight).otherwise(0)).alias("viewed_pages"),
            F.sum(when(col("edits") > 0, weight).otherwise(0)).alias("edited_pages"),
            correlation("value").alias("pearson"),
            correlation("rank").alias("spearman"),
        )
    )

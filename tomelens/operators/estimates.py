"""Compact summaries of the view log: distinct articles, quantiles and heavy hitters."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
    trunc,
    xxhash64,
)

from tomelens.functions.dates import utc_date
from tomelens.operators import views
from tomelens.operators.relational import lookup

# 2^14 registers: at most 16 KiB per sketch and a standard error of 0.8%.
_SKETCH_PRECISION = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 10_000


def daily_article_sketches(view_log: DataFrame) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of the articles viewed per project and day. Duplicate records don't affect it.

    Articles are hashed first because the sketch would otherwise ignore empty strings.
    """
    return (
        views.drop_null_articles(view_log)
        .groupBy("project", utc_date("viewed_at").alias("view_date"))
        .agg(hll_sketch_agg(xxhash64("article"), _SKETCH_PRECISION).alias("sketch"))
    )


def estimate_distinct_articles(sketches: DataFrame) -> DataFrame:
    """Estimate distinct article counts per day, per month and overall by merging the daily sketches."""
    periods = create_map(
        lit("day"),
        col("view_date"),
        lit("month"),
        trunc("view_date", "month"),
        lit("all"),
        lit(None),
    )
    return (
        sketches.select(
            "project", "sketch", explode(periods).alias("grain", "period_start")
        )
        .groupBy("project", "grain", "period_start")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("articles"))
    )


def monthly_quantiles(
    view_log: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Compute approximate percentiles of monthly article views per project and month."""
    quantiles = percentile_approx(
        "views", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    return (
        views.monthly_totals(view_log)
        .groupBy("project", "month")
        .agg(
            count("*").alias("articles"),
            map_from_arrays(lit(list(percentiles)), quantiles).alias("quantiles"),
        )
        .select(
            "project",
            "month",
            "articles",
            explode("quantiles").alias("percentile", "views"),
        )
        .select("project", "month", "percentile", "articles", "views")
    )


def find_heavy_hitters(
    view_log: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all articles with at least ``share`` of their project's views, and none below ``share - tolerance``.

    A frequency sketch would double-count redelivered records, and after deduplication exact totals
    cost little more. The totals are therefore exact, with the threshold at the midpoint of the tolerance.
    """
    article_totals = views.totals(
        views.drop_null_articles(view_log).filter(col("views") > 0),
        "project",
        "article",
    )
    thresholds = article_totals.groupBy("project").agg(
        (F.sum("views") * (share - tolerance / 2)).alias("threshold")
    )
    return (
        lookup(article_totals, thresholds, "project", "inner")
        .filter("views >= threshold")
        .drop("threshold")
    )

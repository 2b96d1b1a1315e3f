"""Forecast next month's views per article.

The forecast is a weighted blend of three signals: the median of all logged months, their
exponentially weighted mean, and the last month's views. The weights minimize absolute error in a
backtest on the most recent months, so they adapt to how spiky or steady the traffic is.
"""

from datetime import date
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    inline,
    least,
    lit,
    map_from_entries,
    months_between,
    sequence,
    sort_array,
    struct,
    transform,
    zip_with,
)

from tomelens.operators.views import monthly_totals
from tomelens.storage import save_and_observe, stage

HALF_LIFE_MONTHS = 6
BACKTEST_MONTHS = 2

SIGNALS = ("median", "mean", "last")
# Search grid for the blend weights. The first row is the default when there is no backtest data.
_CANDIDATE_WEIGHTS = (
    np.array(
        [
            (10, 0, 0),
            *(
                tenths
                for tenths in product(range(13), repeat=3)
                if 6 <= sum(tenths) <= 12
            ),
        ]
    )
    / 10
)
_RATIO_BUCKETS = 40


def _compute_signals(lag: int, history_months: int) -> Column:
    """Compute the signals for the month ``lag`` months before the target, using only earlier months."""
    num_months = history_months - lag
    monthly_views = F.slice("by_lag", lag + 2, num_months)
    sorted_views = sort_array(monthly_views)
    weights = 0.5 ** (np.arange(num_months) / HALF_LIFE_MONTHS)
    weighted = zip_with(
        monthly_views,
        lit((weights / weights.sum()).tolist()),
        lambda views, weight: views * weight,
    )
    values = (
        sorted_views[(num_months - 1) // 2] / 2 + sorted_views[num_months // 2] / 2,
        aggregate(weighted, lit(0.0), lambda acc, x: acc + x),
        monthly_views[0].cast("double"),
    )
    return struct(
        *(value.alias(name) for name, value in zip(SIGNALS, values)),
        col("by_lag")[lag].alias("actual")
    )


def _fit_blend_weights(series: DataFrame, history_months: int) -> list[float]:
    """Return the candidate weights that minimize absolute error in the backtests.

    Error scales linearly with views, so articles with similar ratios of signals to actual views are
    bucketed and summed first. This collects at most 41^3 rows, regardless of the number of articles.
    Decimal sums are exact, so the result does not depend on task order.
    """
    backtests = [
        _compute_signals(lag, history_months)
        for lag in range(1, min(BACKTEST_MONTHS + 1, history_months))
    ]
    if not backtests:
        return _CANDIDATE_WEIGHTS[0].tolist()
    columns = (*SIGNALS, "actual")
    total = sum(map(col, columns))
    bucket_sums = (
        series.select(inline(array(*backtests)))
        .filter((least(*columns) >= 0) & (total > 0))
        .groupBy(*(floor(col(name) / total * _RATIO_BUCKETS) for name in SIGNALS))
        .agg(
            *(
                F.sum(col(name).cast("decimal(22,2)")).cast("double").alias(name)
                for name in columns
            )
        )
        .select(*columns)
        .collect()
    )
    samples = np.array(sorted(bucket_sums)).reshape(-1, len(columns))
    errors = np.abs(_CANDIDATE_WEIGHTS @ samples[:, :-1].T - samples[:, -1]).sum(axis=1)
    return _CANDIDATE_WEIGHTS[errors.argmin()].tolist()


def forecast_month(view_log: DataFrame, month: date) -> DataFrame:
    """Return predicted and actual views in ``month`` for each article seen before it. Predictions use only earlier rows."""
    per_article = (
        monthly_totals(view_log)
        .withColumn(
            "lag", months_between(lit(month.replace(day=1)), "month").cast("int")
        )
        .groupBy("project", "article")
        .agg(
            F.max("lag").alias("age"),
            map_from_entries(collect_list(struct("lag", "views"))).alias("logged"),
        )
        .filter("age > 0")
    )
    series, history_months = save_and_observe(
        per_article, stage, coalesce(F.max("age"), lit(1))
    )
    lags = sequence(lit(0), lit(history_months))
    series = series.withColumn(
        "by_lag", transform(lags, lambda lag: coalesce(col("logged")[lag], lit(0)))
    )
    blend = sum(
        col(name) * weight
        for name, weight in zip(SIGNALS, _fit_blend_weights(series, history_months))
    )
    return series.select(
        "*", inline(array(_compute_signals(0, history_months)))
    ).select(
        "project",
        "article",
        col("by_lag")[1].alias("last_month_views"),
        col("actual").alias("actual_views"),
        greatest(lit(0.0), blend).alias("predicted_views"),
    )

"""Incrementally update month-partitioned tables derived from the view log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, trunc

from tomelens.functions.dates import DateRange
from tomelens.operators import estimates, views
from tomelens.storage import make_folder, read_parquet, require_replaceable


def _filter_by_month(view_log_df: DataFrame, month: date | None) -> DataFrame:
    return (
        view_log_df
        if month is None
        else view_log_df.filter(DateRange.month_of(month).covers(col("viewed_at")))
    )


def _overwrite_month_partitions(df: DataFrame, path: str) -> DataFrame:
    """Overwrite only the month partitions present in ``df`` and return the full table."""
    require_replaceable(df.sparkSession, path, "month=.*", "a monthly table")
    make_folder(df.sparkSession, path)
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
        "month"
    ).parquet(path)
    return read_parquet(df.sparkSession, df.schema, path).select(*df.columns)


def update_monthly_views(
    view_log_df: DataFrame, path: str, month: date | None = None
) -> DataFrame:
    """Write view counts by access method and agent for ``month``, or for all months if None."""
    return _overwrite_month_partitions(
        views.by_access_and_agent(_filter_by_month(view_log_df, month)), path
    )


def update_article_sketches(
    view_log_df: DataFrame, path: str, month: date | None = None
) -> DataFrame:
    """Write daily distinct-article sketches for ``month``, or for all months if None."""
    sketches_df = estimates.daily_article_sketches(_filter_by_month(view_log_df, month))
    return _overwrite_month_partitions(
        sketches_df.withColumn("month", trunc("view_date", "month")), path
    )

"""Aggregate daily views per article from the streaming view log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tomelens.defaults import LATE_HOURS
from tomelens.functions.dates import utc_date
from tomelens.operators.relational import coalesce_zero
from tomelens.operators.views import delay_hours
from tomelens.session import fallback_settings
from tomelens.sources.merge_table import LOAD, sum_resolver
from tomelens.sources.schemas import TABLE_SCHEMAS
from tomelens.storage import stage
from tomelens.streaming.job import StreamJob, collect_distinct_dates

_SCHEMA = "project string, article string, view_date date, views bigint, reports bigint"
_sum_daily_views = sum_resolver("views", "reports")
# Allowing more writers than distinct reason values lets a task write partitioned output without sorting.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 4}


class DailyViews(StreamJob):
    """Aggregate daily views from a ``view_log`` stream, whose files may arrive in any order.

    Reports received more than ``late_hours`` after the view, or missing an article, are quarantined in
    the ``set_aside`` table. Lateness is computed from the report itself, so it is independent of batching.
    Redelivered reports are exact duplicates, so deduplication only reads ids with the same received dates.
    """

    def __init__(self, spark: SparkSession, folder: str, late_hours: int = LATE_HOURS):
        super().__init__(spark, folder)
        self.late_hours = late_hours
        self.seen = self.table(
            "seen", "log_id bigint, received_on date", dated_by="received_on"
        )
        self.totals = self.table("totals", _SCHEMA, _sum_daily_views)
        self.set_aside = self.table(
            "set_aside", f"{TABLE_SCHEMAS['view_log']}, reason string"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        reason = when(delay_hours() > self.late_hours, "too_late").when(
            col("article").isNull(), "no_article"
        )
        return stream.withColumns(
            {"reason": reason, "received_on": utc_date("received_at")}
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # The dates are only used to filter stored ids, and none exist before the first batch.
        seen_ids = self.seen.read(
            before=batch_id,
            days=collect_distinct_dates(batch, "received_on") if batch_id else [],
        )
        with fallback_settings(batch.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            reports = stage(
                batch.distinct().join(seen_ids, "log_id", "left_anti"),
                self.spark,
                partition_by="reason",
            )
        self.seen.add(reports, batch_id)
        valid_reports = reports.filter(col("reason").isNull()).select(
            "project",
            "article",
            utc_date("viewed_at").alias("view_date"),
            coalesce_zero("views"),
            lit(1).alias("reports"),
        )
        self.set_aside.add(reports.filter(col("reason").isNotNull()), batch_id)
        self.totals.add(_sum_daily_views(valid_reports), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().drop(LOAD)

"""Track pages viewed and edited on the same day from the streaming view and revision logs."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, lit, when

from tomelens.functions.dates import utc_date
from tomelens.operators.pages import deduplicate_pages
from tomelens.operators.relational import lookup
from tomelens.operators.views import filter_by_project
from tomelens.sources.merge_table import LOAD, sum_resolver, latest_row_resolver
from tomelens.storage import stage
from tomelens.streaming.job import StreamJob

_EVENT_SCHEMA = "is_edit boolean, event_id bigint, received_on date, day date, title string, page_id bigint, amount bigint"
# Each row holds a page's edit count, or a title's view count if page_id is null.
_TOTAL_SCHEMA = "title string, day date, page_id bigint, amount bigint"
_RESULT_SCHEMA = "id bigint, activity_date date, edits bigint, views bigint"
_DAY_KEY = ("title", "day")
_sum_amounts = sum_resolver("amount")


def combine_logs(
    view_log: DataFrame, revision_log: DataFrame, project: str
) -> DataFrame:
    """Union the view and revision logs into a single event stream."""
    received_on = utc_date("received_at").alias("received_on")
    views = filter_by_project(view_log, project).select(
        lit(False).alias("is_edit"),
        col("log_id").alias("event_id"),
        received_on,
        utc_date("viewed_at").alias("day"),
        "title",
        coalesce("views", lit(0)).alias("amount"),
    )
    edits = revision_log.select(
        lit(True).alias("is_edit"),
        col("rev_id").alias("event_id"),
        received_on,
        utc_date("edited_at").alias("day"),
        "page_id",
        lit(1).alias("amount"),
    )
    return views.unionByName(edits, allowMissingColumns=True)


class ViewsWithEdits(StreamJob):
    """Join daily view and edit counts from the :func:`combine_logs` stream; ``pages`` is a static table.

    A stream-stream join would need a watermark, dropping late rows, and would pair every view with
    every edit. Instead, each log is aggregated by day, and only the days affected by a batch are joined.
    Redelivered events are exact duplicates, so deduplication only reads events with the same received dates.
    """

    def __init__(self, spark: SparkSession, folder: str, pages: DataFrame):
        super().__init__(spark, folder)
        self.titles = stage(
            deduplicate_pages(pages, "title").withColumnRenamed("id", "page_id")
        )
        self.events = self.table("events", _EVENT_SCHEMA, dated_by="received_on")
        self.totals = self.table("totals", _TOTAL_SCHEMA, _sum_amounts, dated_by="day")
        self.activity = self.table(
            "activity", _RESULT_SCHEMA, latest_row_resolver("id", "activity_date")
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # The dates are only used to filter stored rows, and none exist before the first batch.
        received_dates, days = (
            batch.agg(collect_set("received_on"), collect_set("day")).first()
            if batch_id
            else ([], [])
        )
        seen_events = self.events.read(before=batch_id, days=received_dates)
        new_events = self.events.add(
            batch.distinct().join(seen_events, ["is_edit", "event_id"], "left_anti"),
            batch_id,
        )

        edits = lookup(
            new_events.filter("is_edit").drop("title"), self.titles, "page_id", "inner"
        )
        amounts = (
            new_events.filter("not is_edit")
            .unionByName(edits)
            .select(*_DAY_KEY, "page_id", "amount")
        )
        deltas = self.totals.add(_sum_amounts(amounts), batch_id)

        totals = _sum_amounts(
            deltas.unionByName(self._totals_for(deltas, days, batch_id)).drop(LOAD)
        )
        # Each window partition has one row of views and one row per edited page, regardless of event volume.
        views = F.max(when(col("page_id").isNull(), col("amount"))).over(
            Window.partitionBy(*_DAY_KEY)
        )
        active_pages = totals.withColumn("views", views).dropna(
            subset=[*_DAY_KEY, "page_id", "views"]
        )
        column_mapping = {"page_id": "id", "day": "activity_date", "amount": "edits"}
        self.activity.add(active_pages.withColumnsRenamed(column_mapping), batch_id)

    def result(self) -> DataFrame:
        return self.activity.read().drop(LOAD)

    def _totals_for(
        self, df: DataFrame, days: Sequence[date], before: int
    ) -> DataFrame:
        """Read totals prior to batch ``before`` for the (title, day) keys in ``df``, which must fall on ``days``."""
        return self.totals.read(
            only=df.select(*_DAY_KEY).distinct(), before=before, days=days
        )

"""Maintain trend statistics for every dump title from incoming top lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from tomelens.operators import trends
from tomelens.operators.pages import distinct_titles
from tomelens.operators.relational import last_per_key, lookup
from tomelens.operators.responses import ATTEMPT_ORDER
from tomelens.operators.trends import SERIES_KEY
from tomelens.sources.merge_table import latest_load_resolver
from tomelens.storage import stage
from tomelens.streaming.job import StreamJob, collect_distinct_dates

_MONTH_KEY = (*SERIES_KEY, "month")
_MONTH_SCHEMA = "project string, access string, month date"
_LIST_SCHEMA = (
    f"{_MONTH_SCHEMA}, list_date date, fetched_at timestamp, response_id bigint, "
    "articles array<struct<article: string, views: bigint>>"
)
_RECORD_SCHEMA = f"{_MONTH_SCHEMA}, title string, days bigint, best_rank int, last_date date, views bigint"


def _get_latest_attempt(lists: DataFrame) -> DataFrame:
    return last_per_key(lists, [*_MONTH_KEY, "list_date"], ATTEMPT_ORDER)


class TrendingTitles(StreamJob):
    """Aggregate trend statistics from a ``top_responses`` stream; ``pages`` is a static table.

    A newer response supersedes an older one, and a best rank can't be retracted incrementally.
    The latest lists are therefore stored, and statistics are recomputed for each month affected by a
    batch. Each such month also gets a null-title tombstone row, which clears it if no titles remain.
    """

    def __init__(self, spark: SparkSession, folder: str, pages: DataFrame):
        super().__init__(spark, folder)
        self.titles = stage(distinct_titles(pages))
        self.lists = self.table(
            "lists", _LIST_SCHEMA, _get_latest_attempt, dated_by="month"
        )
        self.records = self.table(
            "trends", _RECORD_SCHEMA, latest_load_resolver(*_MONTH_KEY)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        new_lists = trends.get_latest_lists(batch).withColumn(
            "month", trunc("list_date", "month")
        )
        affected_months = (
            self.lists.add(new_lists, batch_id).select(*_MONTH_KEY).distinct()
        )
        lists = self.lists.read(
            only=affected_months, days=collect_distinct_dates(affected_months, "month")
        )
        monthly_stats = lookup(
            trends.aggregate_monthly_stats(lists), self.titles, "title", "left_semi"
        )
        self.records.add(
            monthly_stats.unionByName(affected_months, allowMissingColumns=True),
            batch_id,
        )

    def result(self) -> DataFrame:
        return trends.aggregate_overall_stats(
            self.records.read().dropna(subset="title")
        )

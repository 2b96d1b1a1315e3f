"""Maintain each title's current view total from incoming API responses."""

from pyspark.sql import DataFrame, SparkSession

from tomelens.functions import answers
from tomelens.operators.relational import last_per_key
from tomelens.operators.responses import ATTEMPT_ORDER, filter_by_endpoint
from tomelens.streaming.job import StreamJob

_KEY = ("title", "date_range")
_SCHEMA = "title string, date_range string, fetched_at timestamp, response_id bigint, views bigint"


def _get_latest_attempt(totals: DataFrame) -> DataFrame:
    return last_per_key(totals, _KEY, ATTEMPT_ORDER)


class TitleViews(StreamJob):
    """Upsert view totals from an ``api_responses`` stream, keeping the latest attempt by fetch time, not arrival."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.totals = self.table("totals", _SCHEMA, _get_latest_attempt)

    def prepare(self, stream: DataFrame) -> DataFrame:
        views = answers.view_total()["views"].alias("views")
        return filter_by_endpoint(stream, answers.PAGEVIEWS).select(
            *_KEY, *ATTEMPT_ORDER, views
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.add(_get_latest_attempt(batch), batch_id)

    def result(self) -> DataFrame:
        return self.totals.read().select(*_KEY, "response_id", "views")

"""Validate landed responses and maintain the latest response per request."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tomelens.functions.answers import MALFORMED, NOT_JSON
from tomelens.operators import responses
from tomelens.sources.merge_table import LOAD, MergeTable
from tomelens.storage import Output, stage

_CURRENT_SCHEMA = (
    "endpoint string, title string, date_range string, response_id bigint, "
    "http_status int, body string, fetched_at timestamp, last_success_at timestamp"
)


def check_health(landed_df: DataFrame, output: Output) -> DataFrame:
    """Count responses by endpoint, day and outcome, and write unparseable ones to ``quarantine`` with their body."""
    is_unparseable = col("outcome").isin(NOT_JSON, MALFORMED)
    classified_df = stage(
        responses.with_outcome(landed_df).withColumn(
            "body", when(is_unparseable, col("body"))
        )
    )
    output.save("quarantine", classified_df.filter(is_unparseable))
    return responses.count_outcomes(classified_df)


class LatestResponseStore:
    """Stores the latest attempt for each request. Merges are idempotent and order-independent."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = MergeTable(spark, path, _CURRENT_SCHEMA, responses.compact)

    def merge(self, attempts_df: DataFrame) -> None:
        self._table.add(responses.compact(responses.with_success_time(attempts_df)))

    def read(self) -> DataFrame:
        return self._table.read().drop(LOAD)

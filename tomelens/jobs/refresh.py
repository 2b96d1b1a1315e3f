"""Refresh a landing table by fetching missing responses and superseding failed or stale ones."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tomelens import storage
from tomelens.jobs.fetch import (
    filter_responses_by_requests,
    fetch,
    last_response_id,
    read_landing_table,
)
from tomelens.operators.relational import last_per_key
from tomelens.operators.service_requests import (
    TITLE_ENDPOINTS,
    RequestScope,
    find_pending_requests,
    build_requests,
    build_requests_from_rows,
)
from tomelens.sources.transports import Transport


@contextmanager
def refresh_run(spark: SparkSession, landing: str) -> Iterator[int]:
    """Start or resume a refresh and yield its watermark, the last response id before it began.

    Runs are tracked with empty marker files in a subdirectory of the landing table that readers ignore.
    """
    markers_path = f"{landing}/_refreshes"
    markers = sorted(
        name
        for name in storage.list_names(spark, markers_path)
        if not name.startswith(".")
    )
    start_markers = [name for name in markers if "-after-" in name]
    if len(markers) == 2 * len(start_markers):
        start_markers.append(
            f"{len(start_markers):08d}-after-{last_response_id(spark, landing)}"
        )
        storage.create_marker(spark, f"{markers_path}/{start_markers[-1]}")
    run_id, _, watermark = start_markers[-1].partition("-after-")
    yield int(watermark)
    storage.create_marker(spark, f"{markers_path}/{run_id}-finished")


def refresh_responses(
    pages_df: DataFrame,
    revision_log_df: DataFrame,
    transport: Transport,
    landing: str,
    scope: RequestScope = RequestScope(),
) -> DataFrame:
    """Send only the requests whose responses are missing, failed or stale, resetting their attempt counts.

    Returns every request for the pages with the ``reason`` it was sent (if any), the number of new
    attempts in ``tries``, and its latest response. Earlier responses remain in the table.
    """
    spark = pages_df.sparkSession
    key_cols = ["endpoint", "title"]
    storage.require_exists(spark, landing, "landing table")
    requests_df = build_requests(pages_df, scope, TITLE_ENDPOINTS)
    with refresh_run(spark, landing) as watermark:
        is_new = col("response_id") > watermark
        existing_df = filter_responses_by_requests(
            requests_df, read_landing_table(spark, landing).filter(~is_new)
        )
        pending_df = storage.stage(
            find_pending_requests(
                pages_df, existing_df, revision_log_df, scope.period
            ).drop("fetched_at")
        )
        landed_df = fetch(
            build_requests_from_rows(pending_df, scope),
            transport,
            landing,
            since=watermark,
        )
    attempt_count = when(is_new, col("try_no")).otherwise(0).alias("tries")
    responses_df = filter_responses_by_requests(requests_df, landed_df).select(
        *key_cols, "response_id", attempt_count, "http_status", "body"
    )
    latest_df = last_per_key(responses_df, key_cols, ["response_id"]).join(
        pending_df, key_cols, "left"
    )
    return latest_df.select(*key_cols, "reason", "tries", "http_status", "body")

"""Fetch API responses into a landing table, with retries and resumable runs."""

import logging
from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, monotonically_increasing_id
from pyspark.sql.types import StructType

from tomelens import storage
from tomelens.functions.answers import is_transient
from tomelens.sources.transports import (
    RESPONSE_SCHEMA,
    PaginatingTransport,
    NextRequest,
    Transport,
)

log = logging.getLogger(__name__)

MAX_ATTEMPTS = 3
LANDING_SCHEMA = (
    "response_id bigint, endpoint string, title string, date_range string, "
    f"project string, request string, try_no int, {RESPONSE_SCHEMA}"
)
_REQUEST_KEY_COLUMNS = ["project", "request"]


def read_landing_table(spark: SparkSession, landing_path: str) -> DataFrame:
    """Read all attempts from the landing table. Analyses accept this table in place of ``api_responses``."""
    return storage.read_parquet(spark, LANDING_SCHEMA, landing_path).select(
        *StructType.fromDDL(LANDING_SCHEMA).names
    )


def last_response_id(spark: SparkSession, landing_path: str) -> int:
    """Return the maximum response ID in the landing table, or 0 if it is empty. Create the table if it is missing."""
    storage.make_folder(spark, landing_path)
    return (
        read_landing_table(spark, landing_path).agg(F.max("response_id")).first()[0]
        or 0
    )


def filter_responses_by_requests(
    requests: DataFrame, responses: DataFrame
) -> DataFrame:
    """Keep only responses to ``requests``, since a landing table may be shared across editions or access methods."""
    return responses.join(requests, _REQUEST_KEY_COLUMNS, "left_semi")


def _get_pending_requests(
    requests: DataFrame, responses: DataFrame, max_tries: int
) -> DataFrame:
    """Return the requests that are unsent or eligible for retry, each with its next ``try_no``."""
    latest_attempts = responses.groupBy(*_REQUEST_KEY_COLUMNS).agg(
        max_by("try_no", "response_id").alias("tries"),
        max_by("http_status", "response_id").alias("status"),
    )
    return (
        requests.join(latest_attempts, _REQUEST_KEY_COLUMNS, "left")
        .fillna(0, "tries")
        .filter(is_transient(col("status")) & (col("tries") < max_tries))
        .select(*requests.columns, (col("tries") + 1).alias("try_no"))
    )


def _iter_batches(
    requests: DataFrame, row_count: int, batch_size: int | None
) -> Iterator[DataFrame]:
    """Yield even batches of about ``batch_size`` requests, staged as separate files so that no row is read twice."""
    if batch_size is None or row_count <= batch_size:
        yield requests
        return
    for file in storage.stage(
        requests.repartition(-(-row_count // batch_size))
    ).inputFiles():
        yield storage.read_parquet(
            requests.sparkSession, requests.schema, unquote(file)
        )


def append_responses(responses: DataFrame, landing_path: str, last_id: int) -> int:
    """Append responses with IDs greater than ``last_id`` and return the new maximum ID."""

    def append(df: DataFrame) -> None:
        df.write.parquet(landing_path, mode="append", partitionBy="endpoint")

    responses_with_ids = responses.withColumn(
        "response_id", monotonically_increasing_id() + (last_id + 1)
    )
    _, max_id = storage.save_and_observe(
        responses_with_ids, append, F.max("response_id")
    )
    return max_id or last_id


def fetch(
    requests: DataFrame,
    transport: Transport,
    landing_path: str,
    max_tries: int = MAX_ATTEMPTS,
    since: int = 0,
    follow_up: Callable[[DataFrame], DataFrame] | None = None,
    next_request: NextRequest | None = None,
) -> DataFrame:
    """Send ``requests``, append every response and failure to the table at ``landing_path`` and return that table.

    Pending requests are derived from the table itself, so an interrupted run resumes and a completed
    run sends nothing. Missing responses, throttling and server errors are retried. Attempts with a
    response ID at or below ``since`` are ignored, which lets a refresh refetch them. ``follow_up``
    derives additional requests from stored responses. ``next_request`` does the same for a single
    response, so after the first round a paginating transport does not need a separate round per page.
    """
    spark = requests.sparkSession
    columns = requests.columns
    last_id = last_response_id(spark, landing_path)
    responses = read_landing_table(spark, landing_path)
    recent_responses = responses.filter(col("response_id") > since)
    if follow_up:
        requests = requests.union(
            follow_up(recent_responses).select(columns)
        ).distinct()
    pending, pending_count = storage.stage_and_count(
        _get_pending_requests(requests, recent_responses, max_tries)
    )
    send = transport.send
    while pending_count:
        log.info("sending %d request(s)", pending_count)
        in_current_round = col("response_id") > last_id
        for batch in _iter_batches(pending, pending_count, transport.batch_size):
            last_id = append_responses(send(batch), landing_path, last_id)
        responses = read_landing_table(spark, landing_path)
        retryable = responses.filter(
            in_current_round
            & is_transient(col("http_status"))
            & (col("try_no") < max_tries)
        )
        pending = retryable.select(*columns, (col("try_no") + 1).alias("try_no"))
        if follow_up:
            sent = responses.filter(in_current_round)
            unsent = (
                follow_up(sent)
                .select(columns)
                .join(
                    sent.select(_REQUEST_KEY_COLUMNS), _REQUEST_KEY_COLUMNS, "left_anti"
                )
            )
            pending = pending.union(unsent.select(*columns, lit(1)))
            if next_request and isinstance(transport, PaginatingTransport):
                send = partial(transport.send_chains, next_request=next_request)
        pending, pending_count = storage.stage_and_count(pending)
    return responses

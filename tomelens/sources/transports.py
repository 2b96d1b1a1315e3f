"""Transports that send requests over HTTP or replay recorded responses offline."""

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice
from typing import Any, Protocol, runtime_checkable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, struct, when
from pyspark.sql.types import StructType

from tomelens.functions.answers import PAGEVIEWS
from tomelens.operators.relational import top_per_key
from tomelens.operators.responses import ATTEMPT_ORDER
from tomelens.storage import stage

RESPONSE_SCHEMA = "http_status int, body string, fetched_at timestamp"

_TYPICAL_RESPONSE_SECONDS = 0.1
_RESPONSES_PER_BATCH = 200

# Maps a request and its response body to the request for the next page, if any.
NextRequest = Callable[[str, str], str | None]


class Transport(Protocol):
    # Approximate number of requests per commit; None commits all responses for an attempt at once.
    batch_size: int | None

    def send(self, requests_df: DataFrame) -> DataFrame:
        """Add the ``RESPONSE_SCHEMA`` columns to each request; status and body are null if there was no response."""


@runtime_checkable
class PaginatingTransport(Transport, Protocol):
    def send_chains(
        self, requests_df: DataFrame, next_request: NextRequest
    ) -> DataFrame:
        """Like ``send``, but follow pagination within each task and return the pages in order.

        Pagination may stop after any response so that the pages fetched so far can be committed.
        """


def paginate(
    request: dict, fetch: Callable[[dict], tuple], next_request: NextRequest
) -> Iterator[dict]:
    """Yield the request for each page along with the status, body and timestamp returned by ``fetch``."""
    seen_requests = set()
    while request["request"] not in seen_requests:
        seen_requests.add(request["request"])
        status, body, fetched_at = fetch(request)
        yield {**request, "http_status": status, "body": body, "fetched_at": fetched_at}
        next_page = (
            next_request(request["request"], body) if status == 200 and body else None
        )
        if next_page is None:
            return
        request = {**request, "request": next_page, "try_no": 1}


def with_response_schema(requests_df: DataFrame) -> StructType:
    return StructType([*requests_df.schema, *StructType.fromDDL(RESPONSE_SCHEMA)])


def _create_http_session() -> Any:
    import requests

    return requests.Session()


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests from up to ``max_parallel`` tasks, each working sequentially over a keep-alive connection.

    Paths are appended to ``metrics_url`` and query strings to ``query_url``; both may contain ``{project}``.
    Each task sleeps ``pause`` seconds before a first attempt, doubles the delay on each retry (exponential
    backoff), and honors the ``Retry-After`` header. Responses are committed roughly every
    ``commit_seconds``, which bounds the work lost if a run is interrupted. A task may spend up to
    another ``commit_seconds`` following pagination.
    """

    metrics_url: str
    query_url: str
    agent: str
    timeout: float = 30.0
    max_parallel: int = 4
    pause: float = 0.05
    commit_seconds: float = 1800.0
    open_session: Callable[[], Any] = _create_http_session

    @property
    def batch_size(self) -> int:
        return self.max_parallel * max(
            1, round(self.commit_seconds / (self.pause + _TYPICAL_RESPONSE_SECONDS))
        )

    def send(self, requests_df: DataFrame) -> DataFrame:
        return self._in_tasks(requests_df, self._send_batches)

    def send_chains(
        self, requests_df: DataFrame, next_request: NextRequest
    ) -> DataFrame:
        return self._in_tasks(
            requests_df, lambda batches: self._follow_batches(batches, next_request)
        )

    def _in_tasks(self, requests_df: DataFrame, map_fn: Callable) -> DataFrame:
        return requests_df.repartition(self.max_parallel, "request").mapInPandas(
            map_fn, with_response_schema(requests_df)
        )

    def _follow_batches(
        self, batches: Iterator[pd.DataFrame], next_request: NextRequest
    ) -> Iterator[pd.DataFrame]:
        deadline = time.monotonic() + self.commit_seconds

        def next_before_deadline(request: str, body: str) -> str | None:
            return next_request(request, body) if time.monotonic() < deadline else None

        def fetch(session: Any, row: dict) -> tuple:
            return self._get(session, row["project"], row["request"], row["try_no"])

        with self.open_session() as session:
            rows = (row for batch in batches for row in batch.to_dict("records"))
            responses = (
                page
                for row in rows
                for page in paginate(row, partial(fetch, session), next_before_deadline)
            )
            while response_batch := list(islice(responses, _RESPONSES_PER_BATCH)):
                yield pd.DataFrame(response_batch)

    def _send_batches(self, batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with self.open_session() as session:
            for batch in batches:
                responses = [
                    self._get(session, *request)
                    for request in zip(batch.project, batch.request, batch.try_no)
                ]
                yield batch.join(
                    pd.DataFrame(
                        responses, batch.index, ["http_status", "body", "fetched_at"]
                    )
                )

    def _get(self, session: Any, project: str, request: str, attempt: int) -> tuple:
        base_url = (
            self.query_url if request.startswith("?") else self.metrics_url
        ).format(project=project)
        time.sleep(self.pause * 2 ** (attempt - 1))
        try:
            response = session.get(
                base_url + request,
                headers={"User-Agent": self.agent},
                timeout=self.timeout,
            )
        except OSError:
            return None, None, pd.Timestamp.now("UTC")
        fetched_at = pd.Timestamp.now("UTC")
        if (retry_after := response.headers.get("Retry-After", "")).isdecimal():
            time.sleep(int(retry_after))
        return response.status_code, response.text, fetched_at


class RecordedTransport:
    """Replays recorded responses: a request's nth attempt gets its nth response, or none once they are exhausted.

    Responses are looked up with a join, so the recorded table can be of any size.
    """

    batch_size = None

    def __init__(self, responses_df: DataFrame, max_tries: int):
        attempts_df = top_per_key(
            self._with_key(responses_df), ["_key"], ATTEMPT_ORDER, max_tries
        )
        self._tries = stage(
            attempts_df.select(
                "_key", col("rank").alias("try_no"), "http_status", "body"
            )
        )

    def send(self, requests_df: DataFrame) -> DataFrame:
        joined_df = self._with_key(requests_df).join(
            self._tries, ["_key", "try_no"], "left"
        )
        return joined_df.select(
            *requests_df.columns,
            "http_status",
            "body",
            current_timestamp().alias("fetched_at"),
        )

    @staticmethod
    def _with_key(df: DataFrame) -> DataFrame:
        date_range = when(col("endpoint") == PAGEVIEWS, col("date_range"))
        return df.withColumn(
            "_key", struct("endpoint", "title", date_range.alias("dates"))
        )

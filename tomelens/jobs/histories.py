"""Fetch complete edit histories by paginating through the revisions endpoint."""

import json
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    get,
    lit,
    split,
    substring_index,
    url_decode,
)

from tomelens.functions import answers
from tomelens.functions.answers import REVISIONS
from tomelens.functions.titles import percent_encode
from tomelens.jobs.fetch import fetch
from tomelens.operators.relational import lookup
from tomelens.operators.responses import get_latest_attempts, filter_by_endpoint
from tomelens.operators.running import aggregate_preceding, assign_range_blocks
from tomelens.operators.service_requests import RequestScope, build_requests
from tomelens.sources.transports import Transport
from tomelens.storage import stage

CONTINUATION_PARAM = "&rvcontinue="


def _build_continuation_requests(landed: DataFrame) -> DataFrame:
    """Return responses that have a continuation token, with ``request`` replaced by the next-page request."""
    token = answers.parse_history_part()["continuation"]
    next_request = concat(
        substring_index("request", CONTINUATION_PARAM, 1),
        lit(CONTINUATION_PARAM),
        percent_encode(token),
    )
    continuations_df = filter_by_endpoint(landed, REVISIONS).filter(
        col("body").contains("rvcontinue")
    )
    return continuations_df.filter(next_request != col("request")).withColumn(
        "request", next_request
    )


def _build_next_request(request: str, body: str) -> str | None:
    """Build the next-page request from a well-formed response, matching ``_build_continuation_requests``.

    Returns None if no token can be parsed, leaving that function to handle the response.
    """
    try:
        token = quote(json.loads(body)["continue"]["rvcontinue"], safe="*").replace(
            "~", "%7E"
        )
    except (ValueError, LookupError, TypeError, RecursionError):
        return None
    return request.partition(CONTINUATION_PARAM)[0] + CONTINUATION_PARAM + token


def fetch_histories(
    pages_df: DataFrame,
    transport: Transport,
    landing_path: str,
    scope: RequestScope = RequestScope(),
) -> DataFrame:
    """Fetch each title's full history into a dedicated landing table and summarize the parseable responses.

    The first round fetches the first response for every title. In later rounds, a ``PaginatingTransport``
    follows multiple continuation tokens per title, while other transports follow one. An interrupted run
    resumes from the stored tokens, and rerunning a completed one sends no requests.
    """
    requests_df = build_requests(pages_df, scope, [REVISIONS])
    landed_df = fetch(
        requests_df,
        transport,
        landing_path,
        follow_up=_build_continuation_requests,
        next_request=_build_next_request,
    )
    latest_df = get_latest_attempts(
        filter_by_endpoint(landed_df, REVISIONS),
        ["title", "request"],
        answers.parse_history_part().alias("part"),
    )
    parts_df = stage(
        latest_df.select("title", "request", "response_id", "part.*")
    ).dropna(subset="revisions")
    blocks_df = assign_range_blocks(parts_df, ["title", "response_id"])
    numbered_df = aggregate_preceding(
        blocks_df, ["title"], ["response_id"], earlier=(F.sum, lit(1))
    ).fillna(0, "earlier")
    return lookup(
        numbered_df,
        parts_df.groupBy("title").agg(F.sum("revisions").alias("edits")),
        "title",
        "inner",
    ).select(
        "title",
        (col("earlier") + 1).cast("int").alias("answer_no"),
        url_decode(get(split("request", CONTINUATION_PARAM), 1)).alias(
            "continued_from"
        ),
        "revisions",
        "oldest_edit",
        "edits",
    )

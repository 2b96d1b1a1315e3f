"""Build the lookup service requests needed to analyze a dump."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    get,
    inline,
    lit,
    split,
    struct,
    when,
)

from tomelens import defaults
from tomelens.functions.answers import (
    CATEGORIES,
    PAGEVIEWS,
    REVISIONS,
    TOP,
    is_transient,
)
from tomelens.functions.dates import DateRange
from tomelens.functions.titles import percent_encode
from tomelens.operators.pages import (
    distinct_titles,
    filter_nonempty_titles,
    deduplicate_pages,
)
from tomelens.operators.responses import filter_by_period, get_latest_attempts

TITLE_ENDPOINTS = (PAGEVIEWS, CATEGORIES, REVISIONS)
ENDPOINTS = (*TITLE_ENDPOINTS, TOP)


@dataclass(frozen=True)
class RequestScope:
    """The projects, access methods and dates to query the service for."""

    views_project: str = defaults.DUMP_PROJECT
    lookup_project: str = defaults.LOOKUP_PROJECT
    trend_project: str = defaults.LOOKUP_PROJECT
    access: str = defaults.ALL_ACCESS
    agents: str = defaults.ALL_AGENTS
    period: DateRange = defaults.REPORT_PERIOD
    trend_date: date = defaults.TREND_DATE


def _request_struct(scope: RequestScope, endpoint: str) -> Column:
    def build_title_url(prefix: str, suffix: str) -> Column:
        return concat(lit(prefix), percent_encode("title"), lit(suffix))

    # These path and query string formats are defined by the service.
    project, request = {
        PAGEVIEWS: (
            scope.views_project,
            build_title_url(
                f"/per-article/{scope.views_project}/{scope.access}/{scope.agents}/",
                f"/monthly/{scope.period.label}",
            ),
        ),
        CATEGORIES: (
            scope.lookup_project,
            build_title_url(
                "?action=query&format=json&prop=categories&titles=", "&cllimit=max"
            ),
        ),
        REVISIONS: (
            scope.lookup_project,
            build_title_url(
                "?action=query&format=json&prop=revisions&titles=", "&rvlimit=max"
            ),
        ),
        TOP: (
            scope.trend_project,
            lit(
                f"/top/{scope.trend_project}/{scope.access}/{scope.trend_date:%Y/%m/%d}"
            ),
        ),
    }[endpoint]
    return struct(
        lit(endpoint).alias("endpoint"),
        col("title"),
        lit(scope.period.label if endpoint == PAGEVIEWS else None)
        .cast("string")
        .alias("date_range"),
        lit(project).alias("project"),
        request.alias("request"),
    )


def build_requests(
    pages: DataFrame,
    scope: RequestScope = RequestScope(),
    endpoints: Sequence[str] = ENDPOINTS,
) -> DataFrame:
    """Build one request per distinct non-empty title and endpoint, plus one top-list request with a null title."""
    null_title_row = pages.sparkSession.range(1, numPartitions=1).select(
        lit(None).cast("string").alias("title")
    )
    requests = null_title_row.select(inline(array(_request_struct(scope, TOP)))).filter(
        lit(TOP in endpoints)
    )
    title_requests = [
        _request_struct(scope, endpoint) for endpoint in endpoints if endpoint != TOP
    ]
    if title_requests:
        requests = (
            distinct_titles(filter_nonempty_titles(pages))
            .select(inline(array(*title_requests)))
            .union(requests)
        )
    return requests


def build_requests_from_rows(
    request_keys: DataFrame, scope: RequestScope = RequestScope()
) -> DataFrame:
    """Build a request for each ``endpoint`` and ``title`` row, such as those from :func:`find_pending_requests`."""
    cases = (
        when(col("endpoint") == endpoint, _request_struct(scope, endpoint))
        for endpoint in TITLE_ENDPOINTS
    )
    return request_keys.select(inline(array(coalesce(*cases))))


def top_list_responses(responses: DataFrame) -> DataFrame:
    """Select the landed top-list responses and map them to the ``top_responses`` table schema."""
    path_segments = split("request", "/")
    return responses.filter(col("endpoint") == TOP).select(
        "response_id",
        "project",
        get(path_segments, 3).alias("access"),
        array_join(F.slice(path_segments, 5, 3), "-")
        .try_cast("date")
        .alias("list_date"),
        "http_status",
        "body",
        "fetched_at",
    )


def find_pending_requests(
    pages: DataFrame, responses: DataFrame, revision_log: DataFrame, period: DateRange
) -> DataFrame:
    """Return pending requests with a ``reason``: never fetched, failed with a transient error, or outdated by an edit."""
    last_edits = revision_log.groupBy(col("page_id").alias("id")).agg(
        F.max("edited_at").alias("edited_at")
    )
    expected_requests = (
        deduplicate_pages(filter_nonempty_titles(pages), "title")
        .join(last_edits, "id", "left")
        .groupBy("title")
        .agg(F.max("edited_at").alias("edited_at"))
        .withColumn("endpoint", explode(lit(list(TITLE_ENDPOINTS))))
    )
    latest_attempts = get_latest_attempts(
        filter_by_period(responses, period), ["endpoint", "title"], "http_status"
    )
    reason = (
        when(col("fetched_at").isNull(), "never_fetched")
        .when(is_transient(col("http_status")), "failed")
        .when(
            (col("endpoint") != PAGEVIEWS) & (col("edited_at") > col("fetched_at")),
            "outdated",
        )
    )
    return (
        expected_requests.join(latest_attempts, ["endpoint", "title"], "left")
        .select("endpoint", "title", reason.alias("reason"), "fetched_at")
        .filter(col("reason").isNotNull())
    )

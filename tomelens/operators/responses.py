"""Extract per-title facts from landed request attempts.

A request's current response is its latest attempt, even if that attempt failed. Bodies are parsed
before the shuffle, so only the extracted values are shuffled. Each fact includes the ``http_status``
and ``outcome`` of its response.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    count_distinct,
    get,
    lit,
    max_by,
    nullif,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    try_subtract,
    when,
)

from tomelens.functions import answers
from tomelens.functions.answers import CATEGORIES, PAGEVIEWS, REVISIONS
from tomelens.functions.dates import DateRange, parse_iso_time, utc_date
from tomelens.operators.pages import first_pages
from tomelens.operators.relational import last_per_key, lookup
from tomelens.storage import stage

ATTEMPT_ORDER = ("fetched_at", "response_id")
REQUEST_KEY = ("endpoint", "title", "date_range")


def get_latest_attempts(
    tries: DataFrame, keys: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Return ``columns`` from the latest attempt per key, with its fetch time and response id."""
    return last_per_key(
        tries.select(*keys, *ATTEMPT_ORDER, *columns), keys, ATTEMPT_ORDER
    )


def filter_by_endpoint(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.filter(col("endpoint") == endpoint)


def filter_by_period(responses: DataFrame, period: DateRange) -> DataFrame:
    """Drop page-view responses whose date range does not match ``period``."""
    return responses.filter(
        (col("endpoint") != PAGEVIEWS) | (col("date_range") == period.label)
    )


def _parse_latest_responses(
    responses: DataFrame, endpoint: str, parsed_body: Column
) -> DataFrame:
    latest = get_latest_attempts(
        filter_by_endpoint(responses, endpoint),
        ["title"],
        "http_status",
        parsed_body.alias("answer"),
    )
    return latest.select("title", "http_status", "answer.*")


def view_totals(responses: DataFrame, period: DateRange) -> DataFrame:
    """Return each title's ``views`` in the period: 0 if there were none, null if the request failed."""
    return _parse_latest_responses(
        filter_by_period(responses, period), PAGEVIEWS, answers.view_total()
    )


def category_lists(responses: DataFrame) -> DataFrame:
    """Return each title's ``categories``: empty if there are none, null if the request failed."""
    return _parse_latest_responses(responses, CATEGORIES, answers.category_list())


def edit_counts(responses: DataFrame) -> DataFrame:
    """Return the number of ``edits`` in each title's latest response, or null if the request failed."""
    return _parse_latest_responses(responses, REVISIONS, answers.edit_count())


def enrich(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Left join ``facts`` on title. Titles that were never requested get the outcome ``no_response``."""
    return lookup(rows, facts, "title").fillna(answers.NO_RESPONSE, "outcome")


def sample_page_views(
    pages: DataFrame, responses: DataFrame, period: DateRange, limit: int = 100
) -> DataFrame:
    """Return views for the ``limit`` pages with the smallest ids, parsing only the responses for their titles."""
    sample = stage(first_pages(pages, limit, "title"))
    totals = view_totals(lookup(responses, sample, "title", "left_semi"), period)
    return sample.join(totals, "title", "left").select("id", "title", "views")


def with_outcome(responses: DataFrame) -> DataFrame:
    view_outcome = when(col("endpoint") == PAGEVIEWS, answers.view_total()["outcome"])
    return responses.withColumn(
        "outcome", view_outcome.otherwise(answers.parse_page_outcome()["outcome"])
    )


def count_outcomes(classified_responses: DataFrame) -> DataFrame:
    return classified_responses.groupBy(
        "endpoint", utc_date("fetched_at").alias("fetch_date"), "outcome"
    ).agg(count("*").alias("responses"), count_distinct("title").alias("titles"))


def with_success_time(tries: DataFrame) -> DataFrame:
    return tries.withColumn(
        "last_success_at", when(col("http_status") == 200, col("fetched_at"))
    )


def compact(tries: DataFrame) -> DataFrame:
    """Keep the latest attempt and the maximum ``last_success_at`` per request. Safe to reapply to compacted rows."""
    payload = struct(
        *(
            name
            for name in tries.columns
            if name not in (*REQUEST_KEY, "last_success_at")
        )
    )
    return (
        tries.groupBy(*REQUEST_KEY)
        .agg(
            max_by(payload, struct(*ATTEMPT_ORDER)).alias("latest"),
            F.max("last_success_at").alias("last_success_at"),
        )
        .select(*REQUEST_KEY, "latest.*", "last_success_at")
    )


def monthly_series(responses: DataFrame, period: DateRange) -> DataFrame:
    """Return views and month-over-month change for every month in the period, per title with a usable response."""
    months = period.months()

    def sum_month_views(month_prefix: Column) -> Column:
        return answers.sum_views(
            F.filter("items", lambda item: item["timestamp"].startswith(month_prefix))
        )

    totals = transform(lit([f"{month:%Y%m}" for month in months]), sum_month_views)
    return (
        _parse_latest_responses(
            filter_by_period(responses, period), PAGEVIEWS, answers.parse_view_items()
        )
        .filter(col("items").isNotNull())
        .select("title", totals.alias("totals"))
        .select("title", "totals", posexplode_outer("totals").alias("index", "views"))
        .select(
            "title",
            add_months(lit(months[0]), col("index")).alias("month"),
            "views",
            try_subtract("views", get("totals", col("index") - 1)).alias("view_change"),
        )
    )


def revision_history(responses: DataFrame) -> DataFrame:
    """Deduplicate the revisions from all attempts by title and revision id, keeping the latest response's values."""
    entry = col("entry")
    entries = (
        filter_by_endpoint(responses, REVISIONS)
        .filter(col("http_status") == 200)
        .select(
            "title",
            *ATTEMPT_ORDER,
            posexplode(answers.parse_revision_list()["revisions"]).alias(
                "index", "entry"
            ),
        )
        .filter(entry["revid"].isNotNull())
        .select(
            "title",
            entry["revid"].alias("revid"),
            nullif(entry["parentid"], lit(0)).alias("parentid"),
            entry["user"].alias("username"),
            entry["anon"].isNotNull().alias("anonymous"),
            parse_iso_time(entry["timestamp"]).alias("edited_at"),
            struct(*ATTEMPT_ORDER, -col("index")).alias("precedence"),
        )
    )
    return last_per_key(entries, ["title", "revid"], ["precedence"]).drop("precedence")

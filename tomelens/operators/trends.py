"""Analyses of the daily lists of most viewed articles.

Each response contains one list. Lists are shuffled as arrays and exploded afterwards, and an
article counts at most once a day, so a group is bounded to two lists or one row per calendar day.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    explode,
    first,
    lit,
    min_by,
    posexplode,
    posexplode_outer,
    row_number,
    unix_date,
    when,
)

from tomelens.functions import answers
from tomelens.functions.titles import as_title
from tomelens.operators.pages import distinct_titles
from tomelens.operators.relational import lookup
from tomelens.operators.responses import ATTEMPT_ORDER, get_latest_attempts
from tomelens.session import parallelism

SERIES_KEY = ("project", "access")
LIST_KEY = (*SERIES_KEY, "list_date")


def get_latest_lists(top_responses: DataFrame) -> DataFrame:
    """Return the latest attempt per project, access and day, with ``outcome`` and ``articles`` (null on failure)."""
    latest_attempts = get_latest_attempts(
        top_responses, LIST_KEY, "http_status", "body"
    )
    return latest_attempts.withColumn("answer", answers.top_list()).select(
        *LIST_KEY, *ATTEMPT_ORDER, "answer.*"
    )


def get_daily_list(
    top_responses: DataFrame, project: str, access: str, day: date
) -> DataFrame:
    predicate = (
        (col("project") == project)
        & (col("access") == access)
        & (col("list_date") == day)
    )
    return get_latest_lists(top_responses.filter(predicate))


def explode_entries(lists: DataFrame) -> DataFrame:
    """Explode lists into ``rank``, ``article`` and ``views`` rows, keeping duplicates and nulls."""
    exploded = lists.select(
        *LIST_KEY, posexplode_outer("articles").alias("index", "entry")
    )
    return exploded.filter(col("index").isNotNull()).select(
        *LIST_KEY, (col("index") + 1).alias("rank"), "entry.*"
    )


def explode_title_entries(lists: DataFrame, normalize: bool = True) -> DataFrame:
    """Explode lists with ``article`` renamed to ``title``; ``normalize`` replaces underscores with spaces."""
    title = as_title("article") if normalize else col("article")
    return explode_entries(lists).select(
        *LIST_KEY, "rank", title.alias("title"), "views"
    )


def deduplicate_entries(entries: DataFrame, key_column: str) -> DataFrame:
    """Keep the top-ranked entry per non-null ``key_column`` value in each list, filling null views with 0."""
    return (
        entries.filter(col(key_column).isNotNull())
        .groupBy(*LIST_KEY, key_column)
        .agg(
            F.min("rank").alias("rank"),
            coalesce(min_by("views", "rank"), lit(0)).alias("views"),
        )
    )


def filter_to_dump_titles(entries: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep the entries whose title exactly matches a page title."""
    return lookup(entries, distinct_titles(pages), "title", "left_semi").select(
        *entries.columns
    )


def find_streaks(lists: DataFrame) -> DataFrame:
    """Find each streak of consecutive days on which an article is listed."""
    article_window = Window.partitionBy(*SERIES_KEY, "article").orderBy("list_date")
    return (
        deduplicate_entries(explode_entries(lists), "article")
        .withColumn("run", unix_date("list_date") - row_number().over(article_window))
        .groupBy(*SERIES_KEY, "article", "run")
        .agg(
            F.min("list_date").alias("first_date"),
            F.max("list_date").alias("last_date"),
            count("*").cast("int").alias("days"),
            F.min("rank").alias("best_rank"),
            F.sum("views").alias("views"),
        )
        .drop("run")
    )


def _with_previous_day(lists: DataFrame) -> DataFrame:
    """Pair the lists of consecutive days as ``today`` and ``yesterday``, where both are non-empty."""
    today, yesterday = (
        first(when(col("days_later") == offset, col("articles")), True)
        for offset in (0, 1)
    )
    return (
        lists.withColumn("days_later", explode(lit([0, 1])))
        .withColumn("list_date", date_add("list_date", "days_later"))
        .repartition(parallelism(lists.sparkSession), *LIST_KEY)
        .groupBy(*LIST_KEY)
        .agg(today.alias("today"), yesterday.alias("yesterday"))
        .filter((array_size("today") > 0) & (array_size("yesterday") > 0))
    )


def compute_rank_changes(lists: DataFrame) -> DataFrame:
    """Compute each article's day-over-day rank change, where both days have a non-empty list."""
    rank = col("rank")
    previous_rank = col("previous_rank")
    best_today, best_yesterday = (
        F.min(when(col("days_ago") == offset, col("index") + 1)) for offset in (0, 1)
    )
    movement = (
        when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "left")
        .when(rank < previous_rank, "rose")
        .when(rank > previous_rank, "fell")
        .otherwise("same")
    )
    return (
        _with_previous_day(lists)
        .select(
            *LIST_KEY,
            posexplode(array("today.article", "yesterday.article")).alias(
                "days_ago", "articles"
            )
        )
        .select(*LIST_KEY, "days_ago", posexplode("articles").alias("index", "article"))
        .filter(col("article").isNotNull())
        .groupBy(*LIST_KEY, "article")
        .agg(best_today.alias("rank"), best_yesterday.alias("previous_rank"))
        .withColumn("movement", movement)
    )


def missing_titles(lists: DataFrame, pages: DataFrame) -> DataFrame:
    """Return listed titles that match no page, with their project count, days listed, best rank and views."""
    return (
        deduplicate_entries(explode_title_entries(lists), "title")
        .groupBy("title")
        .agg(
            count_distinct("project").alias("projects"),
            count_distinct("list_date").alias("days"),
            F.min("rank").alias("best_rank"),
            F.sum("views").alias("views"),
        )
        .join(distinct_titles(pages), "title", "left_anti")
    )


def aggregate_monthly_stats(lists: DataFrame) -> DataFrame:
    """Aggregate days listed, best rank, last date and views per project, access, ``month`` and title.

    ``lists`` must have a ``month`` column derived from ``list_date``. Each partition key has at most
    31 lists, and the exploded entries are not shuffled.
    """
    month_key = [*SERIES_KEY, "month"]
    return (
        lists.repartition(parallelism(lists.sparkSession), *month_key)
        .select(*month_key, "list_date", posexplode("articles").alias("index", "entry"))
        .filter(col("entry.article").isNotNull())
        .groupBy(*month_key, as_title("entry.article").alias("title"), "list_date")
        .agg(
            (F.min("index") + 1).alias("rank"),
            min_by("entry.views", "index").alias("views"),
        )
        .groupBy(*month_key, "title")
        .agg(
            count("*").alias("days"),
            F.min("rank").alias("best_rank"),
            F.max("list_date").alias("last_date"),
            coalesce(F.sum("views"), lit(0)).alias("views"),
        )
    )


def aggregate_overall_stats(monthly_stats: DataFrame) -> DataFrame:
    """Roll up the output of :func:`aggregate_monthly_stats` across all months."""
    return monthly_stats.groupBy(*SERIES_KEY, "title").agg(
        F.sum("days").alias("days"),
        F.min("best_rank").alias("best_rank"),
        F.max("last_date").alias("last_date"),
        F.sum("views").alias("views"),
    )

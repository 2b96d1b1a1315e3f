"""Totals and rankings from the view log.

Redelivered reports are deduplicated in a shuffle by report id, which avoids skew from popular
articles. Sums are then pre-aggregated in each task, and only totals are joined. The partition
count scales with the number of reports, so that per-task memory doesn't grow with the log.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    broadcast,
    coalesce,
    col,
    count_if,
    datediff,
    desc,
    explode,
    last_day,
    lit,
    pmod,
    sequence,
    unix_date,
    unix_micros,
    when,
)

from tomelens.defaults import ALL_ACCESS, ALL_AGENTS
from tomelens.functions.dates import (
    DateRange,
    parse_iso_time,
    utc_date,
    utc_midnight,
    utc_month,
)
from tomelens.functions.titles import as_title
from tomelens.operators.pages import distinct_titles, deduplicate_pages
from tomelens.operators.relational import (
    lookup,
    coalesce_zero,
    top_overall,
    top_per_key,
)

ACCESS_METHODS = ("desktop", "mobile-web", "mobile-app")
AGENTS = ("user", "spider", "automated")
REPORTS_PER_TASK = 400_000

_MICROS_PER_HOUR = 3_600_000_000


def delay_hours() -> Column:
    """Return a report's delivery delay in hours."""
    return (unix_micros("received_at") - unix_micros("viewed_at")) / _MICROS_PER_HOUR


def drop_null_articles(view_log: DataFrame) -> DataFrame:
    return view_log.filter(col("article").isNotNull())


def filter_by_project(view_log: DataFrame, project: str) -> DataFrame:
    """Keep the project's reports with a non-null article and add the normalized ``title``."""
    return (
        drop_null_articles(view_log)
        .filter(col("project") == project)
        .withColumn("title", as_title("article"))
    )


def _partial_view_totals(
    view_log: DataFrame, *keys: Column | str
) -> tuple[DataFrame, int]:
    """Return per-partition sums of deduplicated ``views`` by ``keys``, and the partition count."""
    num_partitions = max(
        view_log.sparkSession.sparkContext.defaultParallelism,
        -(-view_log.count() // REPORTS_PER_TASK),
    )
    partition_id = pmod(F.hash("log_id"), lit(num_partitions)).alias("_slice")
    reports = view_log.select(
        *keys, "log_id", coalesce_zero("views"), partition_id
    ).repartitionById(num_partitions, "_slice")
    partial_totals = (
        reports.distinct()
        .groupBy(*reports.columns[: len(keys)], "_slice")
        .agg(F.sum("views").alias("views"))
    )
    return partial_totals.drop("_slice"), num_partitions


def totals(view_log: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum ``views`` by ``keys``, deduplicating reports and treating null views as 0."""
    partial_totals, num_partitions = _partial_view_totals(view_log, *keys)
    key_names = partial_totals.columns[: len(keys)]
    return (
        partial_totals.repartition(num_partitions, *key_names)
        .groupBy(*key_names)
        .agg(F.sum("views").alias("views"))
    )


def daily_totals(view_log: DataFrame) -> DataFrame:
    return totals(
        drop_null_articles(view_log),
        "project",
        "article",
        utc_date("viewed_at").alias("view_date"),
    )


def monthly_totals(view_log: DataFrame) -> DataFrame:
    return totals(
        drop_null_articles(view_log),
        "project",
        "article",
        utc_month("viewed_at").alias("month"),
    )


def title_totals(view_log: DataFrame, project: str, period: DateRange) -> DataFrame:
    return totals(
        filter_by_project(view_log, project).filter(period.covers(col("viewed_at"))),
        "title",
    )


def monthly_title_totals(view_log: DataFrame, project: str) -> DataFrame:
    return totals(
        filter_by_project(view_log, project),
        "title",
        utc_month("viewed_at").alias("month"),
    )


def with_views(
    df: DataFrame, view_log: DataFrame, project: str, period: DateRange
) -> DataFrame:
    """Add the total ``views`` of each row's title in the period, defaulting to 0."""
    return lookup(df, title_totals(view_log, project, period), "title").select(
        *df.columns, coalesce_zero("views")
    )


def trailing_totals(
    pages: DataFrame, view_log: DataFrame, project: str, days: int
) -> DataFrame:
    """Compute each title's views and active days over a trailing window for each month in the log.

    The window runs from ``days`` days before the month end through the month end, inclusive.
    """
    view_date = col("view_date")
    month_offsets = sequence(lit(0), lit(days // 28))
    month_ends = view_log.filter(col("project") == project).select(
        last_day(utc_date("viewed_at")).alias("as_of")
    )
    window_totals = (
        totals(
            filter_by_project(view_log, project),
            "title",
            utc_date("viewed_at").alias("view_date"),
        )
        .withColumn("months_later", explode(month_offsets))
        .withColumn("as_of", last_day(add_months(view_date, col("months_later"))))
        .filter(datediff("as_of", view_date) <= days)
        .groupBy("as_of", "title")
        .agg(F.sum("views").alias("views"), F.count("*").alias("active_days"))
    )
    return (
        window_totals.join(
            broadcast(month_ends.distinct()), "as_of", "left_semi"
        )  # broadcasts one row per month
        .join(distinct_titles(pages), "title", "left_semi")
        .select(*window_totals.columns)
    )


def by_access_and_agent(view_log: DataFrame) -> DataFrame:
    """Sum monthly views per article, access method and agent, with subtotals across access, agent and both."""

    def value_or_unknown(column: str, allowed_values: tuple[str, ...]) -> Column:
        return (
            when(col(column).isin(*allowed_values), col(column))
            .otherwise("unknown")
            .alias(column)
        )

    keys = ["project", "article", "month"]
    partial_totals, num_partitions = _partial_view_totals(
        drop_null_articles(view_log).withColumn("month", utc_month("viewed_at")),
        *keys,
        value_or_unknown("access", ACCESS_METHODS),
        value_or_unknown("agent", AGENTS),
    )
    return (
        partial_totals.repartition(num_partitions, *keys)
        .withColumn("access", explode(array("access", lit(ALL_ACCESS))))
        .withColumn("agent", explode(array("agent", lit(ALL_AGENTS))))
        .groupBy(*keys, "access", "agent")
        .agg(F.sum("views").alias("views"))
    )


def daily_top(view_log: DataFrame, pages: DataFrame, count: int = 100) -> DataFrame:
    """Return each project's most viewed articles per day, flagging those present in the dump."""
    top_articles = top_per_key(
        daily_totals(view_log),
        ["project", "view_date"],
        [desc("views"), "article"],
        count,
    )
    dump_titles = distinct_titles(pages).withColumn("in_dump", lit(True))
    return (
        lookup(
            top_articles.withColumn("title", as_title("article")), dump_titles, "title"
        )
        .fillna(False, "in_dump")
        .select("project", "view_date", "rank", "article", "views", "in_dump")
    )


def detect_spikes(
    view_log: DataFrame, days: int = 28, factor: int = 5, min_views: int = 50
) -> DataFrame:
    """Find days on which an article's views exceed ``factor`` times its mean over the preceding ``days`` days.

    The first ``days`` days of the log are excluded because their lookback window is incomplete.
    """
    lookback = (
        Window.partitionBy("project", "article")
        .orderBy(unix_date("view_date"))
        .rangeBetween(-days, -1)
    )
    first_day = view_log.agg(utc_date(F.min("viewed_at"))).scalar()
    return (
        daily_totals(view_log)
        .withColumn("prior_views", coalesce(F.sum("views").over(lookback), lit(0)))
        .filter(
            (col("views") >= min_views)
            & (days * col("views") > factor * col("prior_views"))
        )
        .filter(datediff("view_date", first_day) >= days)
    )


def find_stale_popular_pages(
    pages: DataFrame,
    view_log: DataFrame,
    project: str,
    period: DateRange,
    edited_before: date,
    count: int = 100,
) -> DataFrame:
    """Return the most viewed pages among those last edited before ``edited_before``."""
    with_last_edit = pages.withColumn(
        "last_edit", parse_iso_time(col("revision.timestamp"))
    )
    stale_pages = deduplicate_pages(
        with_last_edit.filter(col("last_edit") < utc_midnight(edited_before)),
        "title",
        "last_edit",
    )
    viewed_pages = lookup(
        stale_pages,
        title_totals(view_log, project, period).filter(col("views") > 0),
        "title",
        "inner",
    )
    return top_overall(viewed_pages, [desc("views"), "id"], count).select(
        "rank", "id", "title", "last_edit", "views"
    )


def delivery_quality(view_log: DataFrame, late_hours: int) -> DataFrame:
    """Compute delivery quality metrics per project and view date.

    Counts reports, redeliveries, and the late or null-article reports that streaming totals can't use.
    """
    is_late = col("delay") > late_hours
    return (
        view_log.groupBy(
            "log_id",
            "project",
            utc_date("viewed_at").alias("view_date"),
            coalesce_zero("views"),
            delay_hours().alias("delay"),
            col("article").isNull().alias("unnamed"),
        )
        .count()
        .groupBy("project", "view_date")
        .agg(
            F.count("*").alias("reports"),
            F.sum(col("count") - 1).alias("redeliveries"),
            count_if("unnamed").alias("without_article"),
            count_if(is_late).alias("late_reports"),
            F.sum(when(is_late, col("views")).otherwise(0)).alias("late_views"),
            F.max("delay").alias("max_delay_hours"),
        )
    )

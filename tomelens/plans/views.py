"""Queries on the view log."""

from pyspark.sql import DataFrame, SparkSession

from tomelens.defaults import (
    DUMP_DATE,
    DUMP_PROJECT,
    HALF_YEAR_DAYS,
    LATE_HOURS,
    REPORT_PERIOD,
)
from tomelens.jobs import view_tables
from tomelens.learning.forecast import forecast_month
from tomelens.operators import estimates, views
from tomelens.operators.pages import deduplicate_pages
from tomelens.plans.sql_fragments import PAGES, REPORTS, iso_timestamp_sql
from tomelens.sources.tables import read_table, table_reader
from tomelens.storage import new_scratch_path


def pageviews_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum logged views per page over the report period, including pages with no views."""
    load_table = table_reader(spark, data_dir)
    return views.with_views(
        deduplicate_pages(load_table("dump_pages"), "title"),
        load_table("view_log"),
        DUMP_PROJECT,
        REPORT_PERIOD,
    )


PAGEVIEWS_ROLLUP_SQL = f"""with {PAGES}, {REPORTS}
select id, title, coalesce(views, 0) as views from stored_pages left join december using (title)"""


def views_last_180_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing half-year views at each month end for titles with reports in that window."""
    load_table = table_reader(spark, data_dir)
    return views.trailing_totals(
        load_table("dump_pages"), load_table("view_log"), DUMP_PROJECT, HALF_YEAR_DAYS
    )


VIEWS_LAST_180_DAYS_SQL = f"""with {REPORTS}
select as_of, title, sum(views)::bigint as views, count(distinct view_date) as active_days
from (select distinct last_day(view_date) as as_of from reports where project = 'simple')
join reports on view_date between as_of - 180 and as_of
where project = 'simple' and title in (select title from dump_pages)
group by all"""


def views_by_access_and_agent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each article's monthly views by access method and agent, with totals over both dimensions."""
    return view_tables.update_monthly_views(
        read_table(spark, data_dir, "view_log"), new_scratch_path(spark, "views")
    )


VIEWS_BY_ACCESS_AND_AGENT_SQL = f"""with {REPORTS}
select project, article, month, coalesce(known_access, 'all-access') as access,
    coalesce(known_agent, 'all-agents') as agent, sum(views)::bigint as views
from (
    select *, if(access in ('desktop', 'mobile-web', 'mobile-app'), access, 'unknown') as known_access,
        if(agent in ('user', 'spider', 'automated'), agent, 'unknown') as known_agent
    from reports where article is not null)
group by project, article, month, cube (known_access, known_agent)"""


def daily_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most viewed articles per project and day, flagging those present in the dump."""
    load_table = table_reader(spark, data_dir)
    return views.daily_top(load_table("view_log"), load_table("dump_pages"))


DAILY_TOP_ARTICLES_SQL = f"""with {REPORTS}
select project, view_date,
    row_number() over (partition by project, view_date order by views desc, article)::int as rank,
    article, views, coalesce(title in (select title from dump_pages), false) as in_dump
from (select project, view_date, article, title, sum(views)::bigint as views from reports group by all)
where article is not null qualify rank <= 100"""


def view_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days on which an article has at least 50 views and over five times its prior 28-day mean."""
    return views.detect_spikes(read_table(spark, data_dir, "view_log"))


VIEW_SPIKES_SQL = f"""with {REPORTS}, daily as (
    select project, article, view_date, sum(views)::bigint as views from reports where article is not null group by all
)
select daily.*, coalesce(sum(earlier.views), 0)::bigint as prior_views
from daily left join daily as earlier on earlier.project = daily.project and earlier.article = daily.article
    and earlier.view_date between daily.view_date - 28 and daily.view_date - 1
where daily.views >= 50 and daily.view_date >= (select min(view_date) + 28 from reports)
group by all having 28 * daily.views > 5 * prior_views"""


def stale_popular_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most viewed pages last edited more than a year before the dump date."""
    load_table = table_reader(spark, data_dir)
    cutoff_date = DUMP_DATE.replace(year=DUMP_DATE.year - 1)
    return views.find_stale_popular_pages(
        load_table("dump_pages"),
        load_table("view_log"),
        DUMP_PROJECT,
        REPORT_PERIOD,
        cutoff_date,
    )


STALE_POPULAR_PAGES_SQL = f"""with {PAGES}, {REPORTS}
select row_number() over (order by views desc, id)::int as rank, id, title,
    {iso_timestamp_sql("revision.timestamp")} as last_edit, views
from stored_pages join december using (title) where views > 0 and last_edit < '2023-12-01' qualify rank <= 100"""


def view_log_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, null-article and late reports per day to show what the streaming totals exclude."""
    return views.delivery_quality(read_table(spark, data_dir, "view_log"), LATE_HOURS)


VIEW_LOG_DELIVERY_SQL = f"""with {REPORTS}
select project, view_date, count(*) as reports, sum(deliveries - 1)::bigint as redeliveries,
    count(*) - count(article) as without_article, count(*) filter (hours > 48) as late_reports,
    coalesce(sum(views) filter (hours > 48), 0)::bigint as late_views, max(hours) as max_delay_hours
from (select *, (epoch_us(received_at) - epoch_us(viewed_at)) / 3600e6 as hours from reports)
join (select log_id, count(*) as deliveries from view_log group by log_id) using (log_id) group by all"""


def approx_distinct_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct articles viewed per day, per month and overall from stored daily sketches."""
    view_log_df = read_table(spark, data_dir, "view_log")
    return estimates.estimate_distinct_articles(
        view_tables.update_article_sketches(
            view_log_df, new_scratch_path(spark, "sketches")
        )
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of monthly article views."""
    return estimates.monthly_quantiles(read_table(spark, data_dir, "view_log"))


def approx_heavy_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: articles with roughly 0.5% or more of their project's views."""
    return estimates.find_heavy_hitters(read_table(spark, data_dir, "view_log"))


def view_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each article's views for the report month from prior months and return them with the actuals."""
    return forecast_month(read_table(spark, data_dir, "view_log"), REPORT_PERIOD.first)

"""Queries that backfill the streaming jobs from the stored tables and return their final tables."""

from pyspark.sql import DataFrame, SparkSession

from tomelens.defaults import DUMP_PROJECT
from tomelens.plans.inputs import zero_shot_model
from tomelens.plans.sql_fragments import (
    PARSED_RESPONSES,
    ENTRIES,
    PAGES,
    RECORDS,
    REPORTS,
    REVISIONS,
    topic_scores_sql,
)
from tomelens.sources.chunk_files import restore_chunk_files
from tomelens.sources.pieces import stream_pieces
from tomelens.sources.tables import read_table
from tomelens.sources.text_files import stream_titles, write_titles
from tomelens.storage import new_scratch_path
from tomelens.streaming.activity import ViewsWithEdits, combine_logs
from tomelens.streaming.backfill import Feed, backfill
from tomelens.streaming.daily_views import DailyViews
from tomelens.streaming.dump_ingest import DumpIngest
from tomelens.streaming.edit_bursts import EditBursts
from tomelens.streaming.labeling import TitleLabeling
from tomelens.streaming.title_views import TitleViews
from tomelens.streaming.trending import TrendingTitles


def stream_dump_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all chunk files and return the latest revision of each page."""
    chunk_feed = Feed.of(
        read_table(spark, data_dir, "dump_chunks"), "chunk_no", restore_chunk_files
    )
    pages_df = backfill(
        DumpIngest(spark, new_scratch_path(spark, "stream")),
        stream_pieces(spark, chunk_feed.inbox),
        chunk_feed,
    )
    return pages_df.selectExpr(
        "id", "title", "revision.id as rev_id", "revision.timestamp"
    )


STREAM_DUMP_INGEST_SQL = f"""with {RECORDS}
select id, title, rev_id, "timestamp" from records where id is not null
qualify row_number() over (partition by id order by rev_id desc nulls last, chunk_no, place) = 1"""


def stream_title_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses and return the latest view total per title and date range."""
    response_feed = Feed.of(read_table(spark, data_dir, "api_responses"), "response_id")
    return backfill(
        TitleViews(spark, new_scratch_path(spark, "stream")),
        response_feed.parquet_stream(),
        response_feed,
    )


STREAM_TITLE_PAGEVIEWS_SQL = f"""with {PARSED_RESPONSES}
select title, date_range, response_id, views from answers where endpoint = 'pageviews'"""


def stream_daily_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily views per article, dropping duplicate reports and those more than 48 hours late."""
    view_feed = Feed.of(read_table(spark, data_dir, "view_log"), "received_at")
    return backfill(
        DailyViews(spark, new_scratch_path(spark, "stream")),
        view_feed.parquet_stream(),
        view_feed,
    )


STREAM_DAILY_VIEWS_SQL = f"""with {REPORTS}
select project, article, view_date, sum(views)::bigint as views, count(*) as reports
from reports where article is not null and received_at <= viewed_at + interval 48 hours group by all"""


def stream_trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all top lists and return trend statistics for each dump title that appears in them."""
    top_list_feed = Feed.of(read_table(spark, data_dir, "top_responses"), "response_id")
    job = TrendingTitles(
        spark,
        new_scratch_path(spark, "stream"),
        read_table(spark, data_dir, "dump_pages"),
    )
    return backfill(job, top_list_feed.parquet_stream(), top_list_feed)


STREAM_TRENDING_TITLES_SQL = f"""with {ENTRIES}
select project, access, title, count(*) as days, min(rank) as best_rank, max(list_date) as last_date,
    coalesce(sum(views), 0)::bigint as views
from first_titles semi join dump_pages using (title) group by all"""


def stream_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each page's edits with a maximum gap of 30 minutes and return sessions of three or more edits."""
    revision_feed = Feed.of(read_table(spark, data_dir, "revision_log"), "received_at")
    return backfill(
        EditBursts(spark, new_scratch_path(spark, "stream")),
        revision_feed.parquet_stream(),
        revision_feed,
    )


STREAM_EDIT_BURSTS_SQL = f"""with {REVISIONS}, marked as (
    select *, edit_time > lag(edit_time) over (partition by page_id order by edit_time) + interval 30 minutes as opens
    from revisions
)
select page_id, min(edit_time) as first_edit, max(edit_time) as last_edit, count(*) as edits,
    count(distinct user_id) as editors, count(*) - count(user_id) as anonymous_edits
from (select *, count(*) filter (opens) over (partition by page_id order by edit_time) as burst from marked)
group by page_id, burst having count(*) >= 3"""


def stream_views_with_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's daily edit and view counts for the days on which it had both."""
    view_feed = Feed.of(read_table(spark, data_dir, "view_log"), "received_at")
    revision_feed = Feed.of(read_table(spark, data_dir, "revision_log"), "received_at")
    events_df = combine_logs(
        view_feed.parquet_stream(), revision_feed.parquet_stream(), DUMP_PROJECT
    )
    job = ViewsWithEdits(
        spark,
        new_scratch_path(spark, "stream"),
        read_table(spark, data_dir, "dump_pages"),
    )
    return backfill(job, events_df, view_feed, revision_feed)


STREAM_VIEWS_WITH_EDITS_SQL = f"""with {PAGES}, {REPORTS}, {REVISIONS}
select id, activity_date, edits, views
from stored_pages
join (select page_id as id, edit_date as activity_date, count(*) as edits from revisions group by all) using (id)
join (
    select title, view_date as activity_date, sum(views)::bigint as views
    from reports where project = 'simple' group by all
) using (title, activity_date)"""


def stream_categorize_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all title files and return the topic of each distinct title."""
    title_feed = Feed.of(
        read_table(spark, data_dir, "title_lines"), "line_no", write_titles
    )
    job = TitleLabeling(
        spark, new_scratch_path(spark, "stream"), zero_shot_model(spark, data_dir)
    )
    return backfill(job, stream_titles(spark, title_feed.inbox), title_feed)


STREAM_CATEGORIZE_TITLES_SQL = f"""with {topic_scores_sql("title_lines")}
select title, category from topics where title <> ''"""

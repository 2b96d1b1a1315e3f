"""Queries on the revision log, alone and joined with the view log."""

from pyspark.sql import DataFrame, SparkSession

from tomelens.defaults import DUMP_PROJECT
from tomelens.operators import edits, readership
from tomelens.plans.sql_fragments import PAGES, REPORTS, REVISIONS, iso_timestamp_sql
from tomelens.sources.tables import read_table, table_reader


def edits_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each page's edits, with both the full count and the count capped at one API response."""
    load_table = table_reader(spark, data_dir)
    return edits.summarize_page_edits(
        load_table("dump_pages"), load_table("revision_log")
    )


EDITS_ROLLUP_SQL = f"""with {PAGES}, {REVISIONS}
select id, title, count(rev_id) as edits, least(count(rev_id), 500) as listed_edits,
    count(distinct user_id) as editors, max(edit_time) as last_edit
from stored_pages left join revisions on id = page_id group by all"""


def outdated_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages edited after their stored revision, to show how urgently a newer dump is needed."""
    load_table = table_reader(spark, data_dir)
    return edits.find_stale_pages(load_table("dump_pages"), load_table("revision_log"))


OUTDATED_PAGES_SQL = f"""with {PAGES}, {REVISIONS}
select id, title, stored_edit, count(*) as edits_behind, max(edit_time) as last_edit
from (select id, title, {iso_timestamp_sql("revision.timestamp")} as stored_edit from stored_pages)
join revisions on id = page_id and edit_time > stored_edit group by all"""


def contributor_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count edits, pages and active days per contributor and month, flagging each contributor's first month."""
    return edits.summarize_contributor_activity(
        read_table(spark, data_dir, "revision_log")
    )


CONTRIBUTOR_ACTIVITY_SQL = f"""with {REVISIONS}
select user_id, month, last(username order by edited_at, rev_id) as username, count(*) as edits,
    count(distinct page_id) as pages, count(distinct edit_date) as active_days,
    month = min(month) over (partition by user_id) as is_first_month,
    count(*) / sum(count(*)) over (partition by month) as edit_share
from revisions group by user_id, month"""


def editor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each monthly cohort of new contributors."""
    return edits.compute_cohort_retention(read_table(spark, data_dir, "revision_log"))


EDITOR_RETENTION_SQL = f"""with {REVISIONS}, newcomers as (
    select user_id, min(month) as first_month, count(*) over (partition by min(month)) as cohort_size
    from revisions where user_id is not null group by user_id
)
select first_month, date_diff('month', first_month, month)::int as months_later, count(distinct user_id) as editors,
    editors / min(cohort_size) as retained_share
from revisions join newcomers using (user_id) group by first_month, months_later"""


def edit_reverts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each page's reverts, reverted edits and surviving edits."""
    return edits.count_reverts(read_table(spark, data_dir, "revision_log"))


EDIT_REVERTS_SQL = f"""with {REVISIONS}, numbered as (
    select page_id, sha1, row_number() over (partition by page_id order by edited_at, rev_id) as place from revisions
), twinned as (
    select *, if(sha1 is null, null, lag(place) over (partition by page_id, sha1 order by place)) as twin from numbered
), judged as (
    select page_id, coalesce(place - twin > 1, false) as is_revert, exists (
        from twinned as later
        where later.page_id = this.page_id and later.twin < this.place and this.place < later.place
    ) as is_undone
    from twinned as this
)
select page_id, count(*) as edits, count(*) filter (is_revert) as reverts, count(*) filter (is_undone) as undone,
    count(*) filter (not is_revert and not is_undone) as lasting
from judged group by page_id"""


def views_per_revision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the views each revision received while it was the page's current revision."""
    load_table = table_reader(spark, data_dir)
    return readership.views_per_revision(
        load_table("dump_pages"),
        load_table("revision_log"),
        load_table("view_log"),
        DUMP_PROJECT,
    )


VIEWS_PER_REVISION_SQL = f"""with {PAGES}, {REVISIONS}, {REPORTS}, live as (
    select rev_id, page_id, title, edit_time as live_from,
        lead(edit_time) over (partition by page_id order by edited_at, rev_id) as live_until
    from revisions join stored_pages on id = page_id
)
select rev_id, page_id, live_from, live_until, coalesce(sum(views), 0)::bigint as views
from live left join (select title, timezone('UTC', viewed_at) as view_time, views from reports where project = 'simple')
    as seen on seen.title = live.title and view_time >= live_from and view_time < coalesce(live_until, 'infinity')
group by all"""


def views_edits_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly Pearson and Spearman correlations between page views and edits."""
    pages, revision_log, view_log = map(
        table_reader(spark, data_dir), ("dump_pages", "revision_log", "view_log")
    )
    return readership.views_edits_correlation(
        pages, revision_log, view_log, DUMP_PROJECT
    )


VIEWS_EDITS_CORRELATION_SQL = f"""with {PAGES}, {REVISIONS}, {REPORTS}, months as (
    select month from reports intersect select month from revisions
), measured as (
    select month, coalesce(views, 0) as views, coalesce(edits, 0) as edits
    from (select id, title, unnest((select list(month) from months)) as month from stored_pages)
    left join (select title, month, sum(views) as views from reports where project = 'simple' group by all)
        using (title, month)
    left join (select page_id as id, month, count(*) as edits from revisions group by all) using (id, month)
), ranked as (
    select *,
        rank() over (partition by month order by views) + count(*) over (partition by month, views) / 2 as view_rank,
        rank() over (partition by month order by edits) + count(*) over (partition by month, edits) / 2 as edit_rank
    from measured
)
select month, count(*) filter (views > 0) as viewed_pages, count(*) filter (edits > 0) as edited_pages,
    nullif(corr(views, edits), 'nan') as pearson, nullif(corr(view_rank, edit_rank), 'nan') as spearman
from months left join ranked using (month) group by month"""

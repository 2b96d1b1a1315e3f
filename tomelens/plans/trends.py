"""Queries on the daily top lists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tomelens.defaults import ALL_ACCESS
from tomelens.operators import trends
from tomelens.plans.sql_fragments import ENTRIES
from tomelens.sources.tables import read_table


def _load_latest_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.get_latest_lists(read_table(spark, data_dir, "top_responses"))


def top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rank, article and views of every entry in the latest version of each top list."""
    return trends.explode_title_entries(
        _load_latest_lists(spark, data_dir), normalize=False
    )


TOP_ARTICLES_SQL = f"with {ENTRIES} select project, access, list_date, rank, article as title, views from entries"


def trending_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries that match a stored page title after replacing underscores with spaces."""
    return trends.filter_to_dump_titles(
        trends.explode_title_entries(_load_latest_lists(spark, data_dir)),
        read_table(spark, data_dir, "dump_pages"),
    )


TRENDING_NORMALIZED_SQL = f"""with {ENTRIES}
select project, access, list_date, rank, title, views from entries where title in (select title from dump_pages)"""


def trending_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each article's streaks of consecutive days in the top lists."""
    return trends.find_streaks(_load_latest_lists(spark, data_dir))


TRENDING_STREAKS_SQL = f"""with {ENTRIES}
select project, access, article, min(list_date) as first_date, max(list_date) as last_date, count(*)::int as days,
    min(rank) as best_rank, coalesce(sum(views), 0)::bigint as views
from (
    select *, list_date - row_number() over (partition by project, access, article order by list_date)::int as run
    from first_articles)
group by project, access, article, run"""


def trending_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-over-day rank changes, including articles that entered or left a top list."""
    return trends.compute_rank_changes(_load_latest_lists(spark, data_dir))


TRENDING_MOVERS_SQL = f"""with {ENTRIES}
select project, access, list_date, article, rank, previous_rank,
    case when previous_rank is null then 'entered' when rank is null then 'left'
        when rank < previous_rank then 'rose' when rank > previous_rank then 'fell' else 'same' end as movement
from (
    from first_articles
    full join (select project, access, list_date + 1 as list_date, article, rank as previous_rank from first_articles)
        using (project, access, list_date, article))
semi join entries using (project, access, list_date)
semi join (select project, access, list_date + 1 as list_date from entries) using (project, access, list_date)"""


def trending_missing_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find titles that trend in any project but are missing from the dump."""
    top_lists_df = _load_latest_lists(spark, data_dir).filter(
        col("access") == ALL_ACCESS
    )
    return trends.missing_titles(
        top_lists_df, read_table(spark, data_dir, "dump_pages")
    )


TRENDING_MISSING_TITLES_SQL = f"""with {ENTRIES}
select title, count(distinct project) as projects, count(distinct list_date) as days, min(rank) as best_rank,
    coalesce(sum(views), 0)::bigint as views
from first_titles anti join dump_pages using (title) where access = 'all-access' group by title"""

"""Queries on the categories that the API returns for titles."""

from pyspark.sql import DataFrame, SparkSession

from tomelens.defaults import REPORT_PERIOD
from tomelens.learning.suggestions import suggest_categories
from tomelens.operators import categories
from tomelens.operators.overlap import overlapping_categories
from tomelens.plans.inputs import word_encoder
from tomelens.plans.sql_fragments import PARSED_RESPONSES, TARGETS
from tomelens.sources.tables import read_table, table_reader


def _load_category_members(spark: SparkSession, data_dir: str) -> DataFrame:
    load_table = table_reader(spark, data_dir)
    return categories.members_with_views(
        load_table("dump_pages"), load_table("api_responses"), REPORT_PERIOD
    )


def category_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dump titles in each category and sum their views in the report period."""
    return categories.views_per_category(_load_category_members(spark, data_dir))


CATEGORY_VIEWS_SQL = f"""with {PARSED_RESPONSES}
select category, count(*) as titles, count(views) as measured_titles, sum(views)::bigint as views
from memberships semi join dump_pages using (title) left join view_answers using (title) group by category"""


def category_top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed dump titles in each category."""
    return categories.top_titles(_load_category_members(spark, data_dir))


CATEGORY_TOP_TITLES_SQL = f"""with {PARSED_RESPONSES}
select category, row_number() over (partition by category order by views desc, title)::int as rank, title, views
from memberships semi join dump_pages using (title) join view_answers using (title)
where views is not null qualify rank <= 5"""


def category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find category pairs that share two or more titles, with their Jaccard similarity."""
    return overlapping_categories(
        categories.category_sets(read_table(spark, data_dir, "api_responses"))
    )


CATEGORY_COOCCURRENCE_SQL = f"""with {PARSED_RESPONSES}, sized as (
    select *, count(*) over (partition by category) as size from memberships
)
select a.category as category_a, b.category as category_b, count(*) as shared_titles,
    count(*) / (a.size + b.size - count(*)) as jaccard
from sized as a join sized as b on a.title = b.title and a.category < b.category
group by a.category, b.category, a.size, b.size having count(*) >= 2"""


def category_source_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the category tags in a page's text and the API's categories for its title."""
    load_table = table_reader(spark, data_dir)
    return categories.find_source_mismatches(
        load_table("dump_pages"), load_table("api_responses")
    )


CATEGORY_SOURCE_GAPS_SQL = f"""with {TARGETS}, {PARSED_RESPONSES}, named as (
    select id, title, target as category, 'dump' as found_in
    from targets semi join memberships using (title) where starts_with(target, 'Category:')
    union all
    select id, title, category, 'service' from stored_pages join memberships using (title)
)
select id, title, category, min(found_in) as found_in from named group by all having count(*) = 1"""


def category_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to three scored categories per uncategorized page, learned from the categorized pages."""
    load_table = table_reader(spark, data_dir)
    known_categories = categories.category_sets(load_table("api_responses"))
    return suggest_categories(
        load_table("dump_pages"), known_categories, word_encoder(spark, data_dir)
    )

"""Queries that read the dump's XML chunks."""

from pyspark.sql import DataFrame, SparkSession

from tomelens.defaults import MIN_CHUNKS, REPORT_PERIOD
from tomelens.jobs import dump_files, insights, page_store
from tomelens.jobs.link_store import LinkStore
from tomelens.operators.service_requests import RequestScope
from tomelens.plans.inputs import chunk_folder
from tomelens.plans.sql_fragments import (
    PARSED_RESPONSES,
    ENTRIES,
    PAGES,
    RECORDS,
    xml_element_sql,
)
from tomelens.sources.records import audit_archive
from tomelens.sources.tables import read_table
from tomelens.storage import Output, new_scratch_path


def dump_core_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id, title and revision timestamp of every valid record in the chunk files."""
    return insights.build_core_table(
        spark, chunk_folder(spark, data_dir), Output.scratch(spark)
    )


DUMP_CORE_TABLE_SQL = f'with {RECORDS} select id, title, "timestamp" from records'


def dump_title_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the dump's titles for topic labeling and return the exported lines."""
    return insights.export_titles(
        spark, chunk_folder(spark, data_dir), Output.scratch(spark)
    )


DUMP_TITLE_EXPORT_SQL = rf"""with {RECORDS}
select regexp_replace(title, '[\r\n]', ' ', 'g') as title from records where title is not null"""


def dump_title_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's views in the report period: 0 if it has none, null if the request failed."""
    api_responses = read_table(spark, data_dir, "api_responses")
    dump_dir = chunk_folder(spark, data_dir)
    return insights.title_views(
        spark, dump_dir, api_responses, REPORT_PERIOD, Output.scratch(spark)
    ).select("title", "views")


DUMP_TITLE_PAGEVIEWS_SQL = f"""with {RECORDS}, {PARSED_RESPONSES}
select title, views from records left join view_answers using (title)"""


def dump_title_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's categories: empty if it has none, null if the request failed."""
    api_responses = read_table(spark, data_dir, "api_responses")
    dump_dir = chunk_folder(spark, data_dir)
    return insights.title_categories(
        spark, dump_dir, api_responses, Output.scratch(spark)
    ).select("title", "categories")


DUMP_TITLE_CATEGORIES_SQL = f"""with {RECORDS}, {PARSED_RESPONSES}
select title, categories from records left join category_answers using (title)"""


def dump_title_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of revisions the API lists for each record, or null if the request failed."""
    api_responses = read_table(spark, data_dir, "api_responses")
    dump_dir = chunk_folder(spark, data_dir)
    return insights.title_edits(
        spark, dump_dir, api_responses, Output.scratch(spark)
    ).select("title", "edits")


DUMP_TITLE_EDITS_SQL = f"""with {RECORDS}, {PARSED_RESPONSES}
select title, edits from records left join edit_answers using (title)"""


def dump_trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries of one day's top list that exactly match a dump title."""
    top_responses = read_table(spark, data_dir, "top_responses")
    return insights.trending_titles(
        spark,
        chunk_folder(spark, data_dir),
        top_responses,
        RequestScope(),
        Output.scratch(spark),
    )


DUMP_TRENDING_TITLES_SQL = f"""with {RECORDS}, {ENTRIES}
select rank, article as title, views from day_list where article in (select title from records)"""


def dump_six_month_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's views in the 180 days up to the end of the report period, where available."""
    api_responses = read_table(spark, data_dir, "api_responses")
    dump_dir = chunk_folder(spark, data_dir)
    return insights.half_year_views(
        spark, dump_dir, api_responses, REPORT_PERIOD.last, Output.scratch(spark)
    )


DUMP_SIX_MONTH_VIEWS_SQL = f"""with {RECORDS}, {PARSED_RESPONSES}
select title, views from records join half_year_answers using (title) where views is not null"""


def dump_all_insights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis and return views, category count, edits and trending rank per title."""
    api_responses, top_responses = (
        read_table(spark, data_dir, name) for name in ("api_responses", "top_responses")
    )
    dump_dir = chunk_folder(spark, data_dir)
    return insights.analyze_dump(
        spark, dump_dir, api_responses, top_responses, Output.scratch(spark)
    )["summary"]


DUMP_ALL_INSIGHTS_SQL = f"""with {RECORDS}, {PARSED_RESPONSES}, {ENTRIES}
select title, view_answers.views, len(category_answers.categories) as category_count, edit_answers.edits, trending_rank
from (select distinct title from records where title is not null)
left join view_answers using (title)
left join category_answers using (title)
left join edit_answers using (title)
left join (select article as title, min(rank) as trending_rank from day_list group by article) using (title)"""


def dump_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Re-split the dump by size and return one row per resulting chunk file."""
    dump_dir = chunk_folder(spark, data_dir)
    return dump_files.split_dump(
        spark, dump_dir, new_scratch_path(spark, "split"), min_chunks=MIN_CHUNKS
    )


DUMP_SPLIT_SQL = r"""
with recursive sized as (
    select chunk_no, strlen(unnest(found)) as size, generate_subscripts(found, 1) as place
    from (select chunk_no, regexp_extract_all(xml_text, '(?s).*?</page>[^\n]*\n?') as found from dump_chunks)
), laid_out as (
    select row_number() over in_order as unit, (sum(size) over in_order)::bigint as ends_at,
        sum(size) over () as total, least(157286400, ceil(total / 20)) as size_limit
    from sized window in_order as (order by chunk_no, place)
), cuts as (
    select 0::bigint as chunk_id, 0::bigint as unit, 0::bigint as ends_at
    union all
    select chunk_id + 1, min(laid_out.unit), min(laid_out.ends_at)
    from cuts join laid_out on laid_out.unit > cuts.unit and laid_out.ends_at >= least(total, cuts.ends_at + size_limit)
    group by chunk_id
)
select cuts.chunk_id, 'chunk-' || cuts.chunk_id || '.xml.bz2' as file_name, previous.unit + 1 as first_unit,
    cuts.unit - previous.unit as units, cuts.ends_at - previous.ends_at as size_bytes
from cuts join cuts as previous on previous.chunk_id = cuts.chunk_id - 1"""


def dump_land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the dump's records into a nested table and return all fields flattened."""
    stored_pages, _ = page_store.land_dump(
        spark, chunk_folder(spark, data_dir), new_scratch_path(spark, "landed")
    )
    return stored_pages.selectExpr(
        "id",
        "title",
        "revision.id as rev_id",
        "revision.parentid",
        "revision.timestamp",
        "revision.comment",
        "revision.contributor.username",
        "revision.contributor.id as user_id",
        "revision.model",
        "revision.format",
        "revision.text",
        "revision.sha1",
    )


DUMP_LAND_PAGES_SQL = f"""with {RECORDS}
select id, title, rev_id, try_cast({xml_element_sql("revision", "parentid")} as bigint) as parentid, "timestamp",
    {xml_element_sql("revision", "comment")} as comment,
    {xml_element_sql("contributor", "username")} as username,
    try_cast({xml_element_sql("contributor", "id")} as bigint) as user_id,
    {xml_element_sql("revision", "model")} as model,
    {xml_element_sql("revision", "format")} as format,
    {xml_element_sql("revision", "text")} as text,
    {xml_element_sql("revision", "sha1")} as sha1
from records
where (rev_id is null) = ({xml_element_sql("revision", "id")} is null)
    and (parentid is null) = ({xml_element_sql("revision", "parentid")} is null)
    and (user_id is null) = ({xml_element_sql("contributor", "id")} is null)"""


def dump_chunk_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each archived chunk's total, malformed and untitled record counts, truncation flag and size."""
    return audit_archive(read_table(spark, data_dir, "dump_chunks"))


DUMP_CHUNK_AUDIT_SQL = f"""with {RECORDS}
select chunk_no, count(place) as records, count(*) filter (is_broken) as broken,
    count(*) filter (not is_broken and coalesce(title, '') = '') as untitled, cut_off, size_bytes
from (
    select chunk_no, contains(regexp_replace(xml_text, '(?s)^.*</page>', ''), '<page>') as cut_off,
        strlen(xml_text) as size_bytes
    from dump_chunks)
left join all_records using (chunk_no)
group by all"""


def dump_first_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles of the dump's first ten valid records, as sample input for trial runs."""
    return dump_files.read_first_archived_titles(
        read_table(spark, data_dir, "dump_chunks")
    )


DUMP_FIRST_TITLES_SQL = f"""with {RECORDS}
select row_number() over (order by chunk_no, place)::int as position, title from records qualify position <= 10"""


def dump_merge_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the newer dump into the stored pages and return each page with its merge outcome."""
    store = page_store.PageStore(spark, new_scratch_path(spark, "pages"))
    store.reset(read_table(spark, data_dir, "dump_pages"))
    store.merge(chunk_folder(spark, data_dir))
    return store.read().selectExpr(
        "id",
        "title",
        "revision.id as rev_id",
        "revision.timestamp",
        "outcome",
        "renamed",
    )


DUMP_MERGE_PAGES_SQL = f"""with {RECORDS}, {PAGES}, winners as (
    select * from (
        select id, title, revision.id as rev_id, revision."timestamp", false as is_record, 0 as chunk_no, 0 as place
        from stored_pages
        union all
        select id, title, rev_id, "timestamp", true, chunk_no, place from records where id is not null)
    qualify row_number() over (partition by id order by rev_id desc nulls last, is_record, chunk_no, place) = 1
)
select winners.id, winners.title, rev_id, "timestamp",
    case when stored_pages.id is null then 'inserted' when is_record then 'updated' else 'kept' end as outcome,
    outcome = 'updated' and winners.title is distinct from stored_pages.title as renamed
from winners left join stored_pages on winners.id = stored_pages.id"""


def dump_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the links and category tags that the newer dump adds to or removes from each page."""
    store = LinkStore(spark, new_scratch_path(spark, "links"))
    store.reset(read_table(spark, data_dir, "dump_pages"))
    return store.update(chunk_folder(spark, data_dir))


DUMP_LINK_CHANGES_SQL = rf"""with {RECORDS}, {PAGES}, newest as (
    select id, rev_id, {xml_element_sql("revision", "text")} as new_text
    from records where id is not null and rev_id is not null
    qualify row_number() over (partition by id order by rev_id desc, chunk_no, place) = 1
), texts as (
    select id, unnest(['added', 'removed']) as change, unnest([new_text, revision.text]) as text
    from newest left join stored_pages using (id) where coalesce(rev_id > revision.id, true)
), found as (
    select id, change,
        replace(regexp_extract(unnest(regexp_extract_all(text, '\[\[([^\[\]]*)\]\]', 1)), '^[^|#]*'), '_', ' ')
            as target
    from texts
)
select id, target, if(starts_with(target, 'Category:'), 'category', 'link') as kind, min(change) as change
from found where target <> '' group by id, target having count(distinct change) = 1"""

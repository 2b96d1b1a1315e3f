"""Queries on lookup service requests and their ingested responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tomelens.defaults import HALF_YEAR, REPORT_PERIOD
from tomelens.functions.text import render_list
from tomelens.jobs.fetch import MAX_ATTEMPTS, fetch
from tomelens.jobs.response_store import LatestResponseStore, check_health
from tomelens.operators import responses, service_requests
from tomelens.operators.relational import last_per_key
from tomelens.plans.sql_fragments import (
    PARSED_RESPONSES,
    PAGES,
    REQUIRED_REQUESTS,
    iso_timestamp_sql,
)
from tomelens.sources.tables import read_table, table_reader
from tomelens.sources.transports import RecordedTransport
from tomelens.storage import Output, new_scratch_path


def request_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build all requests needed to analyze the stored pages, with percent-encoded titles."""
    return service_requests.build_requests(
        read_table(spark, data_dir, "dump_pages")
    ).drop("date_range")


REQUEST_TABLE_SQL = f"""with {REQUIRED_REQUESTS}
select endpoint, title, if(endpoint = 'pageviews', 'simple', 'en') as project,
    printf(case endpoint
        when 'pageviews' then '/per-article/simple/all-access/all-agents/%s/monthly/20241201/20241231'
        when 'categories' then '?action=query&format=json&prop=categories&titles=%s&cllimit=max'
        else '?action=query&format=json&prop=revisions&titles=%s&rvlimit=max' end,
        replace(replace(url_encode(title), '%2A', '*'), '~', '%7E')) as request
from wanted
union all select 'top', null, 'en', '/top/en/all-access/2024/12/01'"""


def fetch_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fetch job against recorded responses and return each request's attempt count and final response."""
    load_table = table_reader(spark, data_dir)
    requests_df = service_requests.build_requests(
        load_table("dump_pages"), endpoints=service_requests.TITLE_ENDPOINTS
    )
    responses_df = fetch(
        requests_df,
        RecordedTransport(load_table("api_responses"), MAX_ATTEMPTS),
        new_scratch_path(spark, "landing"),
    )
    attempts_df = responses_df.select(
        "endpoint", "title", col("try_no").alias("tries"), "http_status", "body"
    )
    return last_per_key(attempts_df, ["endpoint", "title"], ["tries"])


FETCH_RESPONSES_SQL = f"""with {REQUIRED_REQUESTS}, recorded as (
    select *, row_number() over (partition by endpoint, title order by fetched_at, response_id) as tries
    from api_responses where endpoint <> 'pageviews' or date_range = '20241201/20241231'
)
select endpoint, title, tries::int as tries, http_status, body
from (select *, unnest([1, 2, 3]) as tries from wanted) left join recorded using (endpoint, title, tries)
where tries = 3 or (http_status <> 429 and http_status < 500)
qualify row_number() over (partition by endpoint, title order by tries) = 1"""


def capped_pageviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return view counts for the 100 pages with the lowest ids, as a trial run."""
    load_table = table_reader(spark, data_dir)
    return responses.sample_page_views(
        load_table("dump_pages"), load_table("api_responses"), REPORT_PERIOD
    )


CAPPED_PAGEVIEWS_SQL = f"""with {PAGES}, {PARSED_RESPONSES}
select id, title, views from stored_pages left join view_answers using (title) order by id limit 100"""


def response_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses and titles by endpoint, day and outcome to surface failures and truncated lists."""
    return check_health(
        read_table(spark, data_dir, "api_responses"), Output.scratch(spark)
    )


RESPONSE_HEALTH_SQL = f"""with {PARSED_RESPONSES}
select endpoint, timezone('UTC', fetched_at)::date as fetch_date,
    case when http_status is null then 'no_answer'
        when http_status <> 200 then 'http_error'
        when doc is null then 'not_json'
        when if(endpoint = 'pageviews', views, edits) is null then 'malformed'
        when json_exists(doc, '$.continue') then 'incomplete'
        else 'ok' end as outcome,
    count(*) as responses, count(distinct title) as titles
from tries group by all"""


def response_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest response and last success timestamp for each request."""
    store = LatestResponseStore(spark, new_scratch_path(spark, "responses"))
    store.merge(read_table(spark, data_dir, "api_responses"))
    return store.read()


RESPONSE_COMPACTION_SQL = """
select endpoint, title, date_range, response_id, http_status, body, timezone('UTC', fetched_at) as fetched_at,
    timezone('UTC', max(fetched_at) filter (http_status = 200) over request) as last_success_at
from api_responses
window request as (partition by endpoint, title, date_range)
qualify row_number() over (request order by fetched_at desc, response_id desc) = 1"""


def refetch_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests pending for the next fetch run, with the reason for each."""
    load_table = table_reader(spark, data_dir)
    return service_requests.find_pending_requests(
        load_table("dump_pages"),
        load_table("api_responses"),
        load_table("revision_log"),
        REPORT_PERIOD,
    )


REFETCH_BACKLOG_SQL = f"""with {REQUIRED_REQUESTS}, {PARSED_RESPONSES}
select endpoint, title,
    case when response_id is null then 'never_fetched'
        when http_status is null or http_status = 429 or http_status >= 500 then 'failed'
        when endpoint <> 'pageviews' and last_edit > fetched_at then 'outdated' end as reason,
    timezone('UTC', fetched_at) as fetched_at
from wanted
left join (from view_answers union all from category_answers union all from edit_answers) using (endpoint, title)
left join (select title, max(edited_at) as last_edit from dump_pages join revision_log on id = page_id group by title)
    using (title)
where reason is not null"""


def categories_rendered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each title's categories as a bracketed string for text output, or ``"None"`` if the request failed."""
    categories_df = responses.category_lists(
        read_table(spark, data_dir, "api_responses")
    )
    return categories_df.select("title", render_list("categories").alias("categories"))


CATEGORIES_RENDERED_SQL = rf"""with {PARSED_RESPONSES}
select title, case when categories is null then 'None' else concat('[', array_to_string(list_transform(
    list_transform(categories, lambda name: replace(name, '\', '\\')),
    lambda name: if(contains(name, '''') and not contains(name, '"'),
        '"' || name || '"', '''' || replace(name, '''', '\''') || '''')), ', '), ']') end as categories
from category_answers"""


def monthly_view_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each title's views for every month of the half year, with the month-over-month change."""
    return responses.monthly_series(
        read_table(spark, data_dir, "api_responses"), HALF_YEAR
    )


MONTHLY_VIEW_SERIES_SQL = f"""with {PARSED_RESPONSES}, series as (
    select title, month, coalesce(list_sum(list_transform(
        list_filter(items, lambda item: starts_with(item ->> 'timestamp', strftime(month, '%Y%m'))),
        lambda item: (item ->> 'views')::bigint)), 0)::bigint as views
    from (select title, items, make_date(2024, unnest(range(7, 13)), 1) as month from half_year_answers
        where views is not null)
)
select *, views - lag(views) over (partition by title order by month) as view_change from series"""


def response_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed edit history from all revision responses, deduplicated by title and revision id."""
    history_df = responses.revision_history(
        read_table(spark, data_dir, "api_responses")
    )
    return Output.scratch(spark).save("history", history_df)


RESPONSE_REVISIONS_SQL = f"""with {PARSED_RESPONSES}, listed as (
    select title, fetched_at, response_id, unnest(found) as entry, generate_subscripts(found, 1) as place
    from (select *, json_extract(members[1], '$.revisions[*]') as found from tries where endpoint = 'revisions')
)
select title, (entry ->> 'revid')::bigint as revid, nullif((entry ->> 'parentid')::bigint, 0) as parentid,
    entry ->> 'user' as username, json_exists(entry, '$.anon') as anonymous,
    {iso_timestamp_sql("entry ->> 'timestamp'")} as edited_at
from listed where json_type(entry, '$.revid') like '%BIGINT'
qualify row_number() over (partition by title, revid order by fetched_at desc, response_id desc, place) = 1"""

"""Common table expressions shared by the DuckDB versions of the queries."""


def xml_element_sql(xml_expr: str, tag: str) -> str:
    """Return a SQL expression for the unescaped text of an XML element, or null if the element is absent."""
    text_expr = f"regexp_extract({xml_expr}, '<{tag}(?: [^>]*[^/])?>([^<]*)', 1)"
    for entity, character in (
        ("lt", "<"),
        ("gt", ">"),
        ("quot", '"'),
        ("apos", "''"),
        ("#039", "''"),
        ("amp", "&"),
    ):
        text_expr = f"replace({text_expr}, '&{entity};', '{character}')"
    return f"case when regexp_matches({xml_expr}, '<{tag}[ />]') then {text_expr} end"


def iso_timestamp_sql(text_expr: str) -> str:
    pattern = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\dZ"
    return f"case when regexp_full_match({text_expr}, '{pattern}') then try_strptime({text_expr}, '%Y-%m-%dT%H:%M:%SZ') end"


RECORDS = rf"""
raw_records as (
    select chunk_no, unnest(found) as raw, generate_subscripts(found, 1) as place
    from (select chunk_no, regexp_extract_all(xml_text, '(?s)<page>.*?</page>') as found from dump_chunks)
), record_parts as (
    select chunk_no, place,
        list_reduce(
            regexp_extract_all(regexp_replace(raw, '<[^<>]*/>', '', 'g'), '<(/?[^ <>]+)', 1),
            lambda nesting, tag: case
                when tag[1] <> '/' then nesting || '/' || tag
                when ends_with(nesting, tag) then left(nesting, len(nesting) - len(tag))
                else 'mismatch' end,
            '') = ''
        and not regexp_matches(regexp_replace(raw, '<[^<>]*>|&(lt|gt|quot|apos|amp|#\d+);', '', 'g'), '[<&]')
            as well_formed,
        regexp_replace(raw, '(?s)<revision>.*</revision>', '') as page,
        regexp_replace(regexp_extract(raw, '(?s)<revision>.*</revision>'), '(?s)<contributor>.*</contributor>', '')
            as revision,
        regexp_extract(raw, '(?s)<contributor>.*</contributor>') as contributor
    from raw_records
), all_records as (
    select *,
        {xml_element_sql("page", "id")} as id_text,
        try_cast(id_text as bigint) as id,
        not well_formed or (id_text is not null and id is null) as is_broken,
        {xml_element_sql("page", "title")} as title,
        try_cast({xml_element_sql("revision", "id")} as bigint) as rev_id,
        {xml_element_sql("revision", "timestamp")} as "timestamp"
    from record_parts
), records as (select * from all_records where not is_broken)"""

PAGES = "stored_pages as (select distinct * from dump_pages)"

TARGETS = rf"""{PAGES}, targets as (
    select distinct id, title, replace(regexp_extract(inside, '^[^|#]*'), '_', ' ') as target
    from (
        select id, title, unnest(regexp_extract_all(revision.text, '\[\[([^\[\]]*)\]\]', 1)) as inside
        from stored_pages)
), owners as (select title, min(id) as id from stored_pages group by title)"""

_JSON_BODY = "case when http_status = 200 and json_valid(body) and ltrim(body) like '{%' then body::json end"
_NEWEST_FIRST = "order by fetched_at desc, response_id desc"

PARSED_RESPONSES = f"""
tries as (
    select *,
        {_JSON_BODY} as doc,
        json_extract(doc, '$.query.pages.*') as members,
        json_extract(doc, '$.items[*]') as items,
        list_filter(items, lambda item: json_type(item, '$.views') like '%BIGINT') as counted,
        case when json_type(doc, '$.items') = 'ARRAY' and len(counted) = len(items)
            then coalesce(list_sum(list_transform(counted, lambda item: (item ->> 'views')::bigint)), 0)::bigint
        end as views,
        list_filter(members, lambda member: json_type(member, '$.categories') = 'ARRAY')[-1] as categorized,
        case when doc is not null then list_filter(
            coalesce(json_extract_string(categorized, '$.categories[*].title'), []), lambda name: name is not null)
        end as categories,
        case when len(members) > 0 then coalesce(json_array_length(members[1], '$.revisions'), 0)::bigint end as edits
    from api_responses
), answers as (
    select * from tries qualify row_number() over (
        partition by endpoint, title, if(endpoint = 'pageviews', date_range, null) {_NEWEST_FIRST}) = 1
), view_answers as (select * from answers where endpoint = 'pageviews' and date_range = '20241201/20241231'
), half_year_answers as (select * from answers where endpoint = 'pageviews' and date_range = '20240704/20241231'
), category_answers as (select * from answers where endpoint = 'categories'
), edit_answers as (select * from answers where endpoint = 'revisions'
), memberships as (select distinct title, unnest(categories) as category from category_answers)"""

REQUIRED_REQUESTS = """
wanted as (
    select distinct unnest(['pageviews', 'categories', 'revisions']) as endpoint, title
    from dump_pages where title <> ''
)"""

ENTRIES = f"""
lists as (
    select project, access, list_date, json_extract({_JSON_BODY}, '$.items[0].articles[*]') as articles
    from top_responses qualify row_number() over (partition by project, access, list_date {_NEWEST_FIRST}) = 1
), entries as (
    select project, access, list_date, rank, entry ->> 'article' as article, replace(article, '_', ' ') as title,
        case when json_type(entry, '$.views') like '%BIGINT' then (entry ->> 'views')::bigint end as views
    from (
        select project, access, list_date, unnest(articles) as entry, generate_subscripts(articles, 1)::int as rank
        from lists)
), first_titles as (
    select * from entries where title is not null
    qualify row_number() over (partition by project, access, list_date, title order by rank) = 1
), first_articles as (
    select * from entries where article is not null
    qualify row_number() over (partition by project, access, list_date, article order by rank) = 1
), day_list as (select * from entries where project = 'en' and access = 'all-access' and list_date = '2024-12-01')"""

REPORTS = """
reports as (
    select * replace (coalesce(views, 0) as views), replace(article, '_', ' ') as title,
        timezone('UTC', viewed_at)::date as view_date, date_trunc('month', view_date)::date as month
    from (select distinct * from view_log)
), december as (
    select title, sum(views)::bigint as views
    from reports where project = 'simple' and month = '2024-12-01' group by title
)"""

REVISIONS = """
revisions as (
    select *, timezone('UTC', edited_at) as edit_time, edit_time::date as edit_date,
        date_trunc('month', edit_date)::date as month
    from (select distinct * from revision_log)
)"""


def topic_scores_sql(table: str) -> str:
    """Return the ``scores`` (all labels) and ``topics`` (top label) CTEs for each title in ``table``."""
    return rf"""
title_vectors as (
    select title, dimension, avg(value::double) as value
    from (
        select title, lower(unnest(regexp_extract_all(title, '\pL+'))) as word
        from (select distinct title from {table}))
    join (select word, unnest(embedding) as value, generate_subscripts(embedding, 1) as dimension from word_vectors)
        using (word)
    group by all
), products as (
    select title, label, sum(value * weight::double) as product
    from title_vectors
    join (select label, unnest(embedding) as weight, generate_subscripts(embedding, 1) as dimension from topic_labels)
        using (dimension)
    group by all
), scores as (
    select title, row_number() over (partition by title order by product desc, label)::int as rank, label,
        exp(product) / sum(exp(product)) over (partition by title) as score
    from products
), topics as (
    select title, coalesce(label, 'uncategorized') as topic, printf('%.2f', score) as written_score,
        coalesce(label || ' (' || written_score || ')', 'uncategorized') as category
    from (select distinct title from {table}) left join (select * from scores where rank = 1) using (title)
)"""

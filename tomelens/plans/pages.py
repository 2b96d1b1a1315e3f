"""Queries on the stored page table."""

from pyspark.sql import DataFrame, SparkSession

from tomelens.defaults import MIN_CHUNKS
from tomelens.jobs import page_store, search
from tomelens.operators import pages
from tomelens.plans.sql_fragments import PAGES, iso_timestamp_sql
from tomelens.sources.tables import read_table
from tomelens.storage import Output, new_scratch_path


def pages_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the schema and return the first ten pages with long values truncated."""
    return page_store.preview(read_table(spark, data_dir, "dump_pages"))


PAGES_PREVIEW_SQL = f"""with {PAGES}
select id, if(len(title) > 20, left(title, 17) || '...', title) as title,
    if(len(revision.timestamp) > 20, left(revision.timestamp, 17) || '...', revision.timestamp) as "timestamp"
from stored_pages order by id limit 10"""


def pages_rechunk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the table as id-ordered chunks of similar size and return each page's chunk assignment."""
    pages_df = read_table(spark, data_dir, "dump_pages")
    chunked_df = page_store.rechunk(
        pages_df, Output.scratch(spark), min_chunks=MIN_CHUNKS
    )
    return chunked_df.select("id", "size_bytes", "start_offset", "chunk_id")


PAGES_RECHUNK_SQL = f"""with {PAGES}
select id, size_bytes, (sum(size_bytes) over (order by id) - size_bytes)::bigint as start_offset,
    start_offset // greatest(1, least(157286400, ceil(sum(size_bytes) over () / 20)))::bigint + 1 as chunk_id
from (select id, coalesce(strlen(revision.text), 0) as size_bytes from stored_pages)"""


def pages_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return validation errors per page: invalid titles or timestamps, missing fields and checksum mismatches."""
    return page_store.validate(
        read_table(spark, data_dir, "dump_pages"), Output.scratch(spark)
    )


PAGES_VALIDATION_SQL = f"""with recursive {PAGES}, division as (
    select id, '' as digits,
        ('0x' || digest[1:10])::bigint::hugeint * (1::hugeint << 60) + ('0x' || digest[11:25])::bigint as high,
        ('0x' || digest[26:40])::bigint::hugeint as low
    from (select id, sha1(revision.text) as digest from stored_pages where revision.text is not null)
    union all
    select id, lower(to_base(((high % 36 * (1::hugeint << 60) + low) % 36)::bigint, 36)) || digits,
        high // 36, (high % 36 * (1::hugeint << 60) + low) // 36
    from division where len(digits) < 31
), checked as (
    select id, unnest([
        if(coalesce(title, '') = '', 'missing_title', null),
        if(title like ' %' or title like '% ', 'padded_title', null),
        if(revision is null, 'missing_revision', null),
        if(revision is not null and {iso_timestamp_sql("revision.timestamp")} is null, 'bad_timestamp', null),
        if(revision is not null and revision.text is null, 'missing_text', null),
        if(revision.sha1 not in ('', digits), 'sha1_mismatch', null)]) as problem
    from stored_pages left join (select id, digits from division where len(digits) = 31) using (id)
)
select * from checked where problem is not null"""


def namespace_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate page counts, text size and edit time range by namespace and redirect status."""
    return pages.namespace_profile(read_table(spark, data_dir, "dump_pages"))


NAMESPACE_PROFILE_SQL = f"""with {PAGES}
select coalesce(nullif(regexp_extract(title, '^(Category|Help|Module|Project|Template):', 1), ''), 'Main') as namespace,
    coalesce(revision.text ilike '#redirect%', false) as is_redirect,
    count(*) as pages, count(distinct title) as titles, coalesce(sum(strlen(revision.text)), 0)::bigint as text_bytes,
    min({iso_timestamp_sql("revision.timestamp")}) as oldest_edit, max({iso_timestamp_sql("revision.timestamp")}) as newest_edit
from stored_pages group by all"""


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct pages that share a normalized title, which makes title-keyed analyses ambiguous."""
    return pages.title_collisions(read_table(spark, data_dir, "dump_pages"))


TITLE_COLLISIONS_SQL = f"""with {PAGES}
select trim(regexp_replace(lower(title), '[ _]+', ' ', 'g'), ' ') as title_key, count(*) as pages,
    count(distinct title) as spellings, min(id) as first_id, max(id) as last_id
from stored_pages where title_key <> '' group by all having count(*) > 1"""


def page_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index of all page text and return the top ten pages per word by BM25 score."""
    index = search.build_index(
        read_table(spark, data_dir, "dump_pages"), new_scratch_path(spark, "index")
    )
    return search.top_pages_per_word(index)


PAGE_SEARCH_INDEX_SQL = rf"""with {PAGES}, postings as (
    select word, id, count(*) as occurrences, count(*) over (partition by word) as pages,
        sum(count(*)) over (partition by id) as length, count(distinct id) over () as size,
        sum(count(*)) over () / count(distinct id) over () as mean_length
    from (select id, lower(unnest(regexp_extract_all(revision.text, '\pL+'))) as word from stored_pages)
    group by word, id
), scored as (
    select *, ln(1 + (size - pages + 0.5e0) / (pages + 0.5e0)) * 2.2e0 * occurrences
        / (occurrences + 1.2e0 * (0.25e0 + 0.75e0 * length / mean_length)) as score
    from postings
)
select word, row_number() over (partition by word order by round(score, 9) desc, id)::int as rank,
    id, occurrences, pages, score
from scored qualify rank <= 10"""

"""Page projections, validation and profiling."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    coalesce,
    col,
    count,
    count_distinct,
    struct,
    when,
)

from tomelens.functions.dates import parse_iso_time
from tomelens.functions.markup import has_redirect_marker
from tomelens.functions.text import byte_size, matches_checksum, truncate_text
from tomelens.functions.titles import namespace, title_key
from tomelens.operators.relational import first_per_key, top_overall
from tomelens.sources.schemas import RECORD_ORDER
from tomelens.storage import stage_and_count


def deduplicate_pages(pages: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``id`` and ``columns`` with one row per page.

    Rows with the same id are exact duplicates, so projecting first is safe and avoids shuffling the page text.
    """
    return pages.select("id", *columns).distinct()


def distinct_titles(rows: DataFrame) -> DataFrame:
    return rows.select("title").filter(col("title").isNotNull()).distinct()


def filter_nonempty_titles(rows: DataFrame) -> DataFrame:
    """Drop rows with a null or empty title. Whitespace-only titles are kept."""
    return rows.filter(col("title") != "")


def select_core_columns(pages: DataFrame) -> DataFrame:
    """Select the id, title and unparsed revision timestamp."""
    return pages.select("id", "title", "revision.timestamp")


def first_pages(pages: DataFrame, limit: int, *columns: Column | str) -> DataFrame:
    """Return the ``limit`` pages with the smallest ids."""
    return deduplicate_pages(pages, *columns).orderBy("id").limit(limit)


def preview(pages: DataFrame, limit: int = 10, width: int = 20) -> DataFrame:
    """Return the core columns of the first pages, with values truncated to ``width`` characters."""
    truncated = (
        truncate_text(col(name), width).alias(name) for name in ("title", "timestamp")
    )
    return first_pages(select_core_columns(pages), limit, *truncated)


def first_titles(
    read_records: Callable[[int], DataFrame], n_files: int, limit: int = 10
) -> DataFrame:
    """Return the title and ``position`` of the first ``limit`` records in a dump of ``n_files`` files.

    ``read_records(n)`` returns the records of the first n files; n grows only until enough records are found.
    """
    files_to_read = limit
    while True:
        first_records = top_overall(
            read_records(files_to_read).select(*RECORD_ORDER, "title"),
            RECORD_ORDER,
            limit,
        )
        titles, n_titles = stage_and_count(
            first_records.select(col("rank").alias("position"), "title")
        )
        if n_titles == limit or files_to_read >= n_files:
            return titles
        files_to_read *= 8


def newest_revisions(records: DataFrame) -> DataFrame:
    """Return the record with the highest revision id per page. Ties go to the first record in the dump."""
    revision_id = col("revision.id")
    return first_per_key(
        records, ["id"], [revision_id.isNull(), bitwise_not(revision_id), *RECORD_ORDER]
    )


def detect_changes(stored: DataFrame, records: DataFrame) -> DataFrame:
    """Return the new pages and newer revisions in ``records`` to upsert into ``stored``, with ``outcome`` and ``renamed``."""
    existing = stored.select(
        "id", struct("title", col("revision.id").alias("rev_id")).alias("stored")
    )
    is_new = col("stored").isNull()
    revision_id = col("revision.id")
    is_newer = coalesce(revision_id > col("stored.rev_id"), revision_id.isNotNull())
    return (
        newest_revisions(records)
        .join(existing, "id", "left")
        .filter(is_new | is_newer)
        .select(
            "id",
            "title",
            "revision",
            when(is_new, "inserted").otherwise("updated").alias("outcome"),
            (~is_new & ~col("title").eqNullSafe(col("stored.title"))).alias("renamed"),
        )
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Deduplicate pages, add the parsed ``edited_at`` timestamp and list failed checks in ``problems``."""
    title = col("title")
    text = col("revision.text")
    checksum = col("revision.sha1")
    has_revision = col("revision").isNotNull()
    checks = {
        "missing_title": byte_size(title) == 0,
        "padded_title": title.startswith(" ") | title.endswith(" "),
        "missing_revision": ~has_revision,
        "bad_timestamp": has_revision & col("edited_at").isNull(),
        "missing_text": has_revision & text.isNull(),
        "sha1_mismatch": text.isNotNull()
        & (checksum != "")
        & ~matches_checksum(text, checksum),
    }
    return (
        pages.dropDuplicates(["id"])
        .withColumn("edited_at", parse_iso_time(col("revision.timestamp")))
        .withColumn(
            "problems",
            array_compact(
                array(*(when(condition, name) for name, condition in checks.items()))
            ),
        )
    )


def namespace_profile(pages: DataFrame) -> DataFrame:
    """Aggregate counts, text size and edit time range per namespace, separately for redirects and other pages."""
    text = col("revision.text")
    page_stats = deduplicate_pages(
        pages,
        "title",
        has_redirect_marker(text).alias("is_redirect"),
        byte_size(text).alias("text_bytes"),
        parse_iso_time(col("revision.timestamp")).alias("edited_at"),
    )
    return page_stats.groupBy(namespace("title").alias("namespace"), "is_redirect").agg(
        count("*").alias("pages"),
        count_distinct("title").alias("titles"),
        F.sum("text_bytes").alias("text_bytes"),
        F.min("edited_at").alias("oldest_edit"),
        F.max("edited_at").alias("newest_edit"),
    )


def title_collisions(pages: DataFrame) -> DataFrame:
    """Find groups of distinct pages whose titles match after normalizing case and spacing."""
    return (
        deduplicate_pages(pages, "title")
        .groupBy(title_key("title").alias("title_key"))
        .agg(
            count("*").alias("pages"),
            count_distinct("title").alias("spellings"),
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
        )
        .filter((col("title_key") != "") & (col("pages") > 1))
    )

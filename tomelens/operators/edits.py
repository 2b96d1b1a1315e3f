"""Edit counts, contributors and reverts from the revision log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    dayofmonth,
    least,
    lit,
    max_by,
    months_between,
    struct,
    when,
)

from tomelens.defaults import SERVICE_LIST_LIMIT
from tomelens.functions.dates import parse_iso_time, utc_date, utc_month
from tomelens.operators.pages import deduplicate_pages
from tomelens.operators.relational import lookup
from tomelens.operators.running import (
    aggregate_following,
    aggregate_preceding,
    assign_range_blocks,
)
from tomelens.storage import stage

EDIT_ORDER = ("edited_at", "rev_id")


def deduplicate_revisions(revision_log: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``rev_id`` and ``columns`` once per revision. Rows that share an id are assumed to be identical."""
    return revision_log.select("rev_id", *columns).distinct()


def summarize_page_edits(
    pages: DataFrame, revision_log: DataFrame, list_limit: int = SERVICE_LIST_LIMIT
) -> DataFrame:
    """Return the edit count, editor count and last edit time of every page.

    ``listed_edits`` is the edit count capped at what a single service response would list.
    """
    edit_stats = (
        deduplicate_revisions(revision_log, "page_id", "user_id", "edited_at")
        .groupBy(col("page_id").alias("id"))
        .agg(
            count("*").alias("edits"),
            count_distinct("user_id").alias("editors"),
            F.max("edited_at").alias("last_edit"),
        )
    )
    return (
        deduplicate_pages(pages, "title")
        .join(edit_stats, "id", "left")
        .fillna(0, ["edits", "editors"])
        .withColumn("listed_edits", least("edits", lit(list_limit)))
        .select("id", "title", "edits", "listed_edits", "editors", "last_edit")
    )


def find_stale_pages(pages: DataFrame, revision_log: DataFrame) -> DataFrame:
    """Find pages with logged edits newer than their stored revision, and count those edits."""
    stored_pages = deduplicate_pages(
        pages, "title", parse_iso_time(col("revision.timestamp")).alias("stored_edit")
    )
    revisions = deduplicate_revisions(
        revision_log, col("page_id").alias("id"), "edited_at"
    )
    return (
        lookup(revisions, stored_pages, "id", "inner")
        .filter(col("edited_at") > col("stored_edit"))
        .groupBy(*stored_pages.columns)
        .agg(count("*").alias("edits_behind"), F.max("edited_at").alias("last_edit"))
    )


def summarize_contributor_activity(revision_log: DataFrame) -> DataFrame:
    """Return each contributor's monthly activity and share of edits. Anonymous edits count as one contributor."""
    day_bit = call_function(
        "shiftleft", lit(1).cast("bigint"), dayofmonth(utc_date("edited_at"))
    )
    revisions = deduplicate_revisions(
        revision_log, "user_id", "username", "page_id", "edited_at"
    )
    revisions = revisions.withColumn("month", utc_month("edited_at"))
    activity = revisions.groupBy("user_id", "month").agg(
        max_by("username", struct(*EDIT_ORDER)).alias("username"),
        count("*").alias("edits"),
        count_distinct("page_id").alias("pages"),
        bit_count(bit_or(day_bit)).cast("bigint").alias("active_days"),
    )
    monthly_totals = revisions.groupBy("month").agg(count("*").alias("all_edits"))
    return activity.join(
        broadcast(monthly_totals), "month"
    ).select(  # Safe to broadcast: one row per month
        *activity.columns,
        (col("month") == F.min("month").over(Window.partitionBy("user_id"))).alias(
            "is_first_month"
        ),
        (col("edits") / col("all_edits")).alias("edit_share"),
    )


def compute_cohort_retention(revision_log: DataFrame) -> DataFrame:
    """Return the count and share of active contributors by first-edit month and months elapsed.

    Anonymous edits are excluded. Both windows have at most one row per month in each partition.
    """
    active = (
        revision_log.dropna(subset="user_id")
        .select("user_id", utc_month("edited_at").alias("month"))
        .distinct()
    )
    return (
        active.withColumn(
            "first_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "first_month",
            months_between("month", "first_month").cast("int").alias("months_later"),
        )
        .agg(count("*").alias("editors"))
        .withColumn(
            "retained_share",
            col("editors") / F.max("editors").over(Window.partitionBy("first_month")),
        )
    )


def count_reverts(revision_log: DataFrame) -> DataFrame:
    """Count the edits per page that are reverts, were reverted, or neither.

    The ``twin`` column identifies the most recent earlier revision with the same checksum. A revision
    is a revert if it has such a match and the match is not its immediate predecessor. It is reverted
    if a later revision's match precedes it. All three lookups are running min/max aggregates, so a
    heavily edited page can be split across tasks.
    """
    revisions = deduplicate_revisions(revision_log, "page_id", "edited_at", "sha1")
    blocks = assign_range_blocks(revisions, ["page_id", *EDIT_ORDER])
    sort_key = struct(*EDIT_ORDER)
    key_if_sha1 = when(col("sha1").isNotNull(), sort_key)
    with_match = stage(
        aggregate_preceding(
            blocks, ["page_id", "sha1"], EDIT_ORDER, twin=(F.max, key_if_sha1)
        ).drop("sha1")
    )

    is_revert = coalesce(col("twin") < col("previous"), lit(False))
    was_reverted = coalesce(col("restored") < sort_key, lit(False))
    with_previous = aggregate_preceding(
        with_match, ["page_id"], EDIT_ORDER, previous=(F.max, sort_key)
    )
    return (
        aggregate_following(
            with_previous, ["page_id"], EDIT_ORDER, restored=(F.min, col("twin"))
        )
        .groupBy("page_id")
        .agg(
            count("*").alias("edits"),
            count_if(is_revert).alias("reverts"),
            count_if(was_reverted).alias("undone"),
            count_if(~is_revert & ~was_reverted).alias("lasting"),
        )
    )

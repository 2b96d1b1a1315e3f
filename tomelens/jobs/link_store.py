"""Incrementally update a table of page links and category tags from newer dumps."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, struct, when

from tomelens.functions.markup import extract_all_targets
from tomelens.functions.titles import is_category
from tomelens.operators.pages import newest_revisions, deduplicate_pages
from tomelens.sources import records
from tomelens.sources.merge_table import MergeTable, latest_row_resolver
from tomelens.sources.records import IdRule
from tomelens.sources.schemas import PAGE_SCHEMA
from tomelens.storage import stage_and_count


def _target_kind() -> Column:
    return when(is_category(col("target")), "category").otherwise("link").alias("kind")


class LinkStore:
    """Stores the link targets of each page's latest revision. Page text is reduced to its targets at read time."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._pages = MergeTable(
            spark,
            path,
            "id long, rev_id long, targets array<string>",
            latest_row_resolver("id"),
        )

    def reset(self, full_dump_df: DataFrame) -> None:
        """Reinitialize the store from a DataFrame with the page schema."""
        targets = extract_all_targets("revision.text").alias("targets")
        self._pages.replace(
            deduplicate_pages(full_dump_df, col("revision.id").alias("rev_id"), targets)
        )

    def update(self, dump_path: str) -> DataFrame:
        """Upsert the dump's newer revisions and return the targets ``added`` to or ``removed`` from each page."""
        valid_df = records.filter_valid_records(
            records.read_records(
                self._spark, dump_path, PAGE_SCHEMA, IdRule.PAGE_ID_REQUIRED
            )
        )
        projections = {
            "targets": extract_all_targets("revision.text"),
            "revision": struct(col("revision.id").alias("id")),
        }
        existing_df = self._pages.read().selectExpr(
            "id", "rev_id as stored_rev_id", "targets as earlier"
        )
        updates_df, update_count = stage_and_count(
            newest_revisions(
                valid_df.filter("revision.id is not null").withColumns(projections)
            )
            .join(existing_df, "id", "left")
            .filter("stored_rev_id is null or revision.id > stored_rev_id")
            .selectExpr(
                "id",
                "revision.id as rev_id",
                "targets",
                "coalesce(earlier, array()) as earlier",
            )
        )
        if update_count:
            self._pages.add(updates_df)
        diff_expr = "stack(2, 'added', array_except(targets, earlier), 'removed', array_except(earlier, targets))"
        changes_df = updates_df.selectExpr("id", f"{diff_expr} as (change, targets)")
        return changes_df.withColumn("target", explode("targets")).select(
            "id", "target", _target_kind(), "change"
        )

    def read(self) -> DataFrame:
        """Return one row per page ``id`` and ``target``, with ``kind`` set to ``link`` or ``category``."""
        return (
            self._pages.read()
            .select("id", explode("targets").alias("target"))
            .select("*", _target_kind())
        )

"""Maintain a typed page table: ingest a dump, upsert newer ones, validate and rechunk."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, explode, lit, when
from pyspark.sql.types import StructType

from tomelens.defaults import CHUNK_BYTES
from tomelens.operators import chunking, pages
from tomelens.sources import records
from tomelens.sources.merge_table import LOAD, MergeTable, latest_row_resolver
from tomelens.sources.records import IdRule
from tomelens.sources.schemas import PAGE_SCHEMA, QUARANTINE_SCHEMA
from tomelens.storage import Output

log = logging.getLogger(__name__)


def land_dump(
    spark: SparkSession, dump_path: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Ingest the dump into a typed page table and a quarantine table under ``output_path``, and return both.

    A rerun replaces the contents of both tables.
    """
    records_df = records.read_records(
        spark, dump_path, PAGE_SCHEMA, IdRule.ALL_IDS_IF_PRESENT
    )
    quarantine_table = MergeTable(spark, f"{output_path}/quarantine", QUARANTINE_SCHEMA)
    pages_table = MergeTable(spark, f"{output_path}/pages", PAGE_SCHEMA)
    quarantine_table.replace(records.broken(records_df))
    pages_table.replace(records.filter_valid_records(records_df))
    return pages_table.read().drop(LOAD), quarantine_table.read().drop(LOAD)


class PageStore:
    """Stores the latest revision for each page id. A merge writes only changed pages."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        schema = (
            StructType(list(PAGE_SCHEMA))
            .add("outcome", "string")
            .add("renamed", "boolean")
        )
        self._pages = MergeTable(
            spark, f"{path}/pages", schema, latest_row_resolver("id")
        )
        self._quarantine = MergeTable(spark, f"{path}/quarantine", QUARANTINE_SCHEMA)

    def reset(self, full_dump_df: DataFrame) -> None:
        """Reinitialize the store from a DataFrame with the page schema."""
        initial_status = {"outcome": lit("kept"), "renamed": lit(False)}
        self._pages.replace(
            full_dump_df.dropDuplicates(["id"]).withColumns(initial_status)
        )

    def merge(self, dump_path: str) -> None:
        """Upsert the chunk files in ``dump_path``. Readers see the previous snapshot until the last step commits."""
        records_df = records.read_records(
            self._spark, dump_path, PAGE_SCHEMA, IdRule.PAGE_ID_REQUIRED
        )
        self._quarantine.add(records.broken(records_df).exceptAll(self.quarantined()))
        self._pages.add(
            pages.detect_changes(
                self._pages.read(), records.filter_valid_records(records_df)
            )
        )

    def read(self) -> DataFrame:
        """Return all pages with their ``outcome`` and ``renamed`` flag from the latest merge."""
        in_latest_load = col(LOAD) == self._pages.next_load() - 1
        return self._pages.read().select(
            *PAGE_SCHEMA.names,
            when(in_latest_load, col("outcome")).otherwise("kept").alias("outcome"),
            (in_latest_load & col("renamed")).alias("renamed"),
        )

    def quarantined(self) -> DataFrame:
        return self._quarantine.read().drop(LOAD)


def preview(pages_df: DataFrame, limit: int = 10) -> DataFrame:
    """Log the table's schema and return a condensed view of its first ``limit`` pages."""
    log.info("page schema:\n%s", pages_df.schema.treeString())
    return pages.preview(pages_df, limit)


def validate(pages_df: DataFrame, output: Output) -> DataFrame:
    """Write the pages to ``pages/verdict=sound`` or ``pages/verdict=quarantined``; return each problem found."""
    verdict = when(array_size("problems") == 0, "sound").otherwise("quarantined")
    validated_df = output.save(
        "pages",
        pages.validate_pages(pages_df).withColumn("verdict", verdict),
        "verdict",
    )
    return validated_df.filter(col("verdict") == "quarantined").select(
        "id", explode("problems").alias("problem")
    )


def rechunk(
    pages_df: DataFrame,
    output: Output,
    max_bytes: int = CHUNK_BYTES,
    min_chunks: int = 1,
) -> DataFrame:
    """Rewrite the pages to ``chunks/chunk_id=<n>``, compressed and sorted by id, and return the written table."""
    return output.save(
        "chunks",
        chunking.partition_pages(pages_df, max_bytes, min_chunks),
        "chunk_id",
        compression="zstd",
    )

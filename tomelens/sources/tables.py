"""Readers for stored tables. Each table is a ``<name>.parquet`` file or folder in a shared data folder."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tomelens.sources.schemas import TABLE_SCHEMAS
from tomelens.storage import literal_path, read_parquet, require_exists


def read_rows(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read the Parquet file or folder at ``path`` using the named table's schema."""
    require_exists(spark, path, f"table {name}")
    return read_parquet(spark, TABLE_SCHEMAS[name], path)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_rows(spark, f"{data_dir}/{name}.parquet", name)


def table_reader(spark: SparkSession, data_dir: str) -> Callable[[str], DataFrame]:
    """Return a function that reads tables from ``data_dir`` by name."""
    return partial(read_table, spark, data_dir)


def stream_table(
    spark: SparkSession, inbox: str, name: str, **options: str
) -> DataFrame:
    """Stream the named table from Parquet files arriving in ``inbox``. ``options`` are passed to the file source."""
    require_exists(spark, inbox, "inbox")
    return (
        spark.readStream.schema(TABLE_SCHEMAS[name])
        .options(**options)
        .parquet(literal_path(inbox))
    )

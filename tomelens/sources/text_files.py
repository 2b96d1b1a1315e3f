"""Read and write title files (one title per line) and ``||``-delimited CSVs of labeled titles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    monotonically_increasing_id,
    translate,
    when,
)

from tomelens import storage

LABELED_SCHEMA = "title string, category string"

_BYTE_ORDER_MARK = "\ufeff"
_IDS_PER_TASK = 2**33

# Quote every value, because an unquoted title ending in "|" would make the delimiter ambiguous.
_CSV_OPTIONS = {
    "sep": "||",
    "header": "true",
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_titles(titles: DataFrame, folder: str) -> None:
    """Append text files to ``folder`` with one non-null title per line, replacing embedded line breaks with spaces.

    Readers strip a byte order mark (BOM) from the start of a file. If a file's first title begins
    with that character, an extra BOM is prepended to preserve it.
    """
    is_first_row = monotonically_increasing_id() % _IDS_PER_TASK == 0
    bom = when(
        col("opens_file") & col("title").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    flagged_df = titles.filter(col("title").isNotNull()).select(
        "title", is_first_row.alias("opens_file")
    )
    lines_df = flagged_df.select(concat(bom, translate("title", "\r\n", "  ")))
    lines_df.write.mode("append").option("maxRecordsPerFile", 0).text(folder)


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from a text file or a folder of text files into a ``title`` column."""
    storage.require_exists(spark, path, "title file")
    return spark.read.text(storage.literal_path(path)).toDF("title")


def stream_titles(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Streaming version of :func:`read_titles`. ``options`` are passed to the file source."""
    storage.require_exists(spark, folder, "title folder")
    return (
        spark.readStream.options(**options)
        .text(storage.literal_path(folder))
        .toDF("title")
    )


def write_labeled(labeled_df: DataFrame, folder: str) -> None:
    """Write ``title`` and ``category`` as CSV, overwriting previous output. Fail if ``folder`` has other contents."""
    storage.require_replaceable(
        labeled_df.sparkSession, folder, r"part-.*\.csv", "a labeled CSV"
    )
    labeled_df.select("title", "category").write.mode("overwrite").options(
        **_CSV_OPTIONS
    ).csv(folder)


def read_labeled(spark: SparkSession, folder: str) -> DataFrame:
    """Read labeled titles recursively from ``folder``."""
    storage.require_exists(spark, folder, "labeled CSV")
    reader = spark.read.schema(LABELED_SCHEMA).options(
        **_CSV_OPTIONS, recursiveFileLookup="true"
    )
    return reader.csv(storage.literal_path(folder))

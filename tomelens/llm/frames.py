"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    get,
    lit,
    sha2,
    sort_array,
    substring,
    transform,
    unhex,
    zip_with,
)

from tomelens import storage
from tomelens.operators.relational import lookup
from tomelens.session import fallback_settings

TEXT_KEY = "text_key"

_STAGING_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": True,
    "spark.sql.execution.arrow.maxBytesPerBatch": 16 * 2**20,
    "spark.sql.parquet.compression.codec": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": 16 * 2**20,
}


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage, clean up the upstream shuffle files, and read the result back."""
    with fallback_settings(rows.sparkSession, _STAGING_CONF):
        return storage.stage(rows)


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of ``compute`` and delete its intermediate staging tables."""
    output_path = storage.new_scratch_path(spark, "stage")
    with storage.scratch_scope(spark), fallback_settings(spark, _STAGING_CONF):
        return storage.save_new(compute(), output_path)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return coalesce(col("text").cast("binary"), lit(b""))


def digest(value: Column) -> Column:
    """Hash a value to a 128-bit join key (truncated SHA-256)."""
    return unhex(substring(sha2(value, 256), 1, 32))


def text_key() -> Column:
    """Return the text's content hash. Keying results by it avoids special handling of null and duplicate ids."""
    return digest(text_bytes()).alias(TEXT_KEY)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Return a temporary column name that doesn't collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def join_on_text_key(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left join ``results``, which must have at most one row per text key, overwriting columns of the same name."""
    join_key = unique_column_name(docs, TEXT_KEY)
    result_columns = [name for name in results.columns if name != TEXT_KEY]
    return lookup(
        docs.withColumn(join_key, text_key()).drop(*result_columns),
        results.withColumnRenamed(TEXT_KEY, join_key),
        join_key,
    ).drop(join_key)


def anti_join_on_text_key(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose text key is not in ``rejected``."""
    join_key = unique_column_name(docs, TEXT_KEY)
    return lookup(
        docs.withColumn(join_key, text_key()),
        rejected.select(col(TEXT_KEY).alias(join_key)),
        join_key,
        "anti",
    ).drop(join_key)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of ``struct`` as top-level columns."""
    temp_col = unique_column_name(rows, "fields")
    with_struct = rows.withColumn(temp_col, struct)
    return with_struct.withColumns(
        {
            field: col(temp_col)[field]
            for field in with_struct.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, avoiding per-element re-evaluation inside array lambdas."""
    return transform(array(value), body)[0]


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent half-open spans (``start``, ``end``) into a sorted array of disjoint spans.

    With starts and ends sorted independently, there is a gap wherever a start exceeds the previous end.
    """

    def merge_sorted(endpoints: Column) -> Column:
        starts = endpoints["starts"]
        ends = endpoints["ends"]
        merged_starts = F.filter(
            starts,
            lambda start, index: coalesce(start > get(ends, index - 1), lit(True)),
        )
        merged_ends = F.filter(
            ends, lambda end, index: coalesce(get(starts, index + 1) > end, lit(True))
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda start, end: F.struct(start.alias("start"), end.alias("end")),
        )

    return let(
        F.struct(
            sort_array(spans["start"]).alias("starts"),
            sort_array(spans["end"]).alias("ends"),
        ),
        merge_sorted,
    )


def total_span_length(spans: Column) -> Column:
    """Sum the lengths of an array of disjoint spans."""
    return aggregate(
        spans,
        lit(0).cast("bigint"),
        lambda total, span: total + span["end"] - span["start"],
    )

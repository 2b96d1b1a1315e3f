"""Skew-resistant joins and per-key row selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    xxhash64,
)


def lookup(
    rows: DataFrame, table: DataFrame, keys: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` with few rows per key.

    Adaptive query execution splits a skewed join partition only if both sides come directly from a
    shuffle, which is not the case for a side just grouped by the join keys. Adding a hash of the keys
    as an extra join key forces a shuffle on each side, so hot keys are always split. A sufficiently
    small table is still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    hash_column = "_key_hash"
    while hash_column in (*rows.columns, *table.columns):
        hash_column += "_"
    left, right = (
        side.withColumn(hash_column, xxhash64(*keys)) for side in (rows, table)
    )
    return left.join(right, [*keys, hash_column], how).drop(hash_column)


def _select_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], agg_func
) -> DataFrame:
    payload = struct(*(name for name in rows.columns if name not in keys))
    return (
        rows.groupBy(*keys)
        .agg(agg_func(payload, struct(*order_by)).alias("_row"))
        .select(*keys, "_row.*")
    )


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key in sort order (nulls first), using partial aggregation before the shuffle."""
    return _select_row_per_key(rows, keys, order_by, max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key in sort order (nulls first), using partial aggregation before the shuffle."""
    return _select_row_per_key(rows, keys, order_by, min_by)


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key with their ``rank``.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full to one task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(col("rank") <= limit)


def top_overall(
    rows: DataFrame, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows with their ``rank``. Only those rows enter the single-partition window."""
    return (
        rows.orderBy(*order_by)
        .limit(limit)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def coalesce_zero(name: str) -> Column:
    """Replace nulls with 0, preserving the column name."""
    return coalesce(col(name), lit(0)).alias(name)

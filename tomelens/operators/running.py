"""Running aggregates over groups of any size.

A window function shuffles a whole group into one task, or the whole table if there are no partition
keys. This module splits rows into ordered blocks instead. Each block is windowed separately and seeded
with a one-row aggregate of the preceding blocks, so no task processes more than one block of a group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id

from tomelens.storage import stage

BLOCK = "block"

AggregateSpec = tuple[Callable[[str], Column], Column]


def assign_range_blocks(rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Partition rows into evenly sized ranges of ``order_by`` and add the partition id as ``block``.

    Range boundaries are sampled, so the result is staged to keep them stable if tasks are rerun.
    """
    return stage(
        rows.repartitionByRange(*order_by).withColumn(BLOCK, spark_partition_id())
    )


def aggregate_preceding(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: AggregateSpec
) -> DataFrame:
    """Add aggregates over the preceding rows with the same key. The first row of each key gets null.

    Each aggregate is a pair of ``F.sum``, ``F.min`` or ``F.max`` and its input column. Within a key,
    ``block`` must be non-decreasing when sorted by ``order_by``. ``blocks`` is read twice.
    """
    return _scan(blocks, keys, order_by, asc, aggs)


def aggregate_following(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggs: AggregateSpec
) -> DataFrame:
    """Add aggregates over the following rows with the same key. See :func:`aggregate_preceding`."""
    return _scan(blocks, keys, order_by, desc, aggs)


def _scan(
    blocks: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    direction: Callable[[str], Column],
    aggs: dict[str, AggregateSpec],
) -> DataFrame:
    def build_running_aggs(
        partition_by: Sequence[str], *ordering: Column
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*ordering)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {
            name: agg_func(name).over(window) for name, (agg_func, _) in aggs.items()
        }

    rows = blocks.withColumns({name: value for name, (_, value) in aggs.items()})
    prefix_aggs = (
        rows.groupBy(*keys, BLOCK)
        .agg(*(agg_func(name).alias(name) for name, (agg_func, _) in aggs.items()))
        .withColumns(build_running_aggs(keys, direction(BLOCK)))
        .dropna(how="all", subset=list(aggs))
        .withColumn("_carried", lit(True))
    )
    return (
        rows.withColumn("_carried", lit(False))
        .unionByName(prefix_aggs, allowMissingColumns=True)
        .withColumns(
            build_running_aggs(
                [*keys, BLOCK], desc("_carried"), *map(direction, order_by)
            )
        )
        .filter(~col("_carried"))
        .drop("_carried")
    )

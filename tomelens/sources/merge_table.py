"""Merge-on-read upserts on plain Parquet.

Each load is written to its own folder and committed by creating a marker file, so an interrupted
load has no effect and a replayed load is skipped. Readers merge the loads with the table's
``resolve`` function. Upsert cost therefore scales with the load rather than the table, and files
that a reader may be using are never modified or deleted.
"""

import uuid
from collections.abc import Callable, Collection
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, year
from pyspark.sql.types import LongType, StructType

from tomelens import storage
from tomelens.operators.relational import lookup

LOAD = "load_no"
LOADS_PER_MERGE = 8

_PARTITION = "month_no"

Resolve = Callable[[DataFrame], DataFrame]


def latest_row_resolver(*keys: str) -> Resolve:
    """Return a resolver that keeps the latest row per key. Columns are aggregated separately to allow pruning."""

    def resolve(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(
            *(max_by(name, LOAD).alias(name) for name in df.columns if name not in keys)
        )

    return resolve


def latest_load_resolver(*keys: str) -> Resolve:
    """Return a resolver that keeps, for each key, all rows from the latest load containing that key."""

    def resolve(df: DataFrame) -> DataFrame:
        return lookup(
            df,
            df.groupBy(*keys).agg(F.max(LOAD).alias(LOAD)),
            [*keys, LOAD],
            "left_semi",
        )

    return resolve


def sum_resolver(*measures: str) -> Resolve:
    """Return a resolver that sums ``measures``, grouping by all other columns except ``load_no``."""

    def resolve(df: DataFrame) -> DataFrame:
        keys = [name for name in df.columns if name not in (*measures, LOAD)]
        load_aggs = [F.max(LOAD).alias(LOAD)] if LOAD in df.columns else []
        return df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in measures), *load_aggs
        )

    return resolve


class _Part(NamedTuple):
    """A data folder containing loads ``first`` through ``last``, inclusive."""

    first: int
    last: int
    name: str

    @classmethod
    def named(cls, name: str) -> "_Part":
        _, first, last, _ = name.split("-")
        return cls(int(first), int(last), name)


class MergeTable:
    """A single-writer, merge-on-read table. Each row is tagged with the ``load_no`` that wrote it.

    ``resolve`` merges rows from multiple loads into the current state and must give the same result
    if it is applied to earlier loads first. Without it, loads are simply appended. Setting ``dated_by``
    partitions the table by month on that date column, which must be non-null and part of the key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        resolve: Resolve | None = None,
        dated_by: str | None = None,
    ):
        fields = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._spark = spark
        self._folder = folder
        self._schema = StructType(list(fields)).add(LOAD, LongType())
        self._resolve = resolve or (lambda df: df)
        self._dated_by = dated_by

    def next_load(self) -> int:
        return max((part.last + 1 for part in self._committed()), default=0)

    def read(
        self,
        only: DataFrame | None = None,
        before: int | None = None,
        days: Collection[date] | None = None,
    ) -> DataFrame:
        """Read the current snapshot, or the previous one if ``before`` is the latest load number.

        ``only`` is a DataFrame of distinct keys to filter on before merging. ``days`` filters a
        partitioned table to those dates, without listing files in other monthly partitions.
        """
        parts = [part for part in self._live() if before is None or part.last < before]
        df = self._scan(parts) if days is None else self._scan_days(parts, days)
        if only is not None:
            df = lookup(df, only, only.columns, "left_semi")
        return (self._resolve(df) if len(parts) > 1 else df).select(*self._schema.names)

    def add(self, df: DataFrame, load: int | None = None) -> DataFrame:
        """Commit ``df``, which must already be resolved, as a new load and return the stored rows.

        Streaming jobs pass their batch ID as ``load``; the write is skipped if it is already committed.
        """
        next_load = self.next_load()
        load = next_load if load is None else load
        if load >= next_load:
            self._merge_before(load)
            self._commit(df.withColumn(LOAD, lit(load)), load, load)
        return self._scan(
            [part for part in self._committed() if part.first == part.last == load]
        )

    def replace(self, df: DataFrame) -> None:
        """Commit ``df`` as a load that supersedes all earlier ones."""
        load = self.next_load()
        self._commit(df.withColumn(LOAD, lit(load)), 0, load)

    def unused_folders(self) -> list[str]:
        """List superseded and uncommitted load folders for a retention job, which must not run during a write."""
        live_names = {part.name for part in self._live()}
        return [
            f"{self._folder}/{name}"
            for name in self._part_names(self._folder)
            if name not in live_names
        ]

    def _part_names(self, folder: str) -> list[str]:
        return sorted(
            name
            for name in storage.list_names(self._spark, folder)
            if name.startswith("loads-")
        )

    def _committed(self) -> list[_Part]:
        return [
            _Part.named(name) for name in self._part_names(f"{self._folder}/_commits")
        ]

    def _live(self) -> list[_Part]:
        """Return the committed parts that are not superseded by a part with a wider load range."""
        live_parts: list[_Part] = []
        for part in sorted(
            self._committed(), key=lambda part: (part.first, -part.last)
        ):
            if not live_parts or part.last > live_parts[-1].last:
                live_parts.append(part)
        return live_parts

    def _scan(self, parts: list[_Part]) -> DataFrame:
        if not parts:
            return self._spark.createDataFrame([], self._schema).limit(0)
        reader = self._spark.read.schema(self._schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(
            *(storage.literal_path(f"{self._folder}/{part.name}") for part in parts)
        )

    def _scan_days(self, parts: list[_Part], days: Collection[date]) -> DataFrame:
        months = sorted({day.year * 100 + day.month for day in days})
        target_partitions = {f"{_PARTITION}={month}" for month in months}
        scans = []
        for folder in (f"{self._folder}/{part.name}" for part in parts):
            if names := target_partitions.intersection(
                storage.list_names(self._spark, folder)
            ):
                reader = self._spark.read.schema(self._schema).option(
                    "basePath", folder
                )
                df = reader.parquet(
                    *(
                        storage.literal_path(f"{folder}/{name}")
                        for name in sorted(names)
                    )
                )
                scans.append(df.filter(col(_PARTITION).isin(months)).drop(_PARTITION))
        return reduce(DataFrame.union, scans or [self._scan([])]).filter(
            col(self._dated_by).isin(list(days))
        )

    def _commit(self, df: DataFrame, first: int, last: int) -> None:
        name = f"loads-{first:08d}-{last:08d}-{uuid.uuid4().hex}"
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema)
        )
        writer = typed_df.write
        if self._dated_by:
            typed_df = typed_df.withColumn(
                _PARTITION, year(self._dated_by) * 100 + F.month(self._dated_by)
            )
            writer = typed_df.sortWithinPartitions(
                _PARTITION, self._dated_by
            ).write.partitionBy(_PARTITION)
        writer.parquet(f"{self._folder}/{name}")
        storage.create_marker(self._spark, f"{self._folder}/_commits/{name}")

    def _merge_before(self, load: int) -> None:
        """Run tiered compaction: merge the last 8 loads on every 8th load, the last 64 on every 64th, and so on.

        Both the folders opened per read and the rewrites per row stay logarithmic in the number of loads.
        """
        tier_size = 1
        while load and load % (tier_size * LOADS_PER_MERGE) == 0:
            tier_size *= LOADS_PER_MERGE
        parts = [part for part in self._live() if part.first >= load - tier_size]
        if len(parts) > 1:
            self._commit(
                self._resolve(self._scan(parts)), parts[0].first, parts[-1].last
            )

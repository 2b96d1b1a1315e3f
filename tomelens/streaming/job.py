"""Base class and shared helpers for streaming jobs."""

from abc import ABC, abstractmethod
from contextlib import AbstractContextManager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, current_timestamp
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tomelens.session import fallback_settings, parallelism
from tomelens.sources.merge_table import MergeTable, Resolve
from tomelens.storage import scratch_scope

# RocksDB keeps state on disk instead of the heap, and each batch checkpoints only the changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": True,
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": False,
    "spark.sql.streaming.noDataMicroBatches.enabled": False,
}


def _stream_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Scale state and file listing parallelism to the core count, instead of 200 partitions and one task per file."""
    parallelism_keys = (
        "spark.sql.shuffle.partitions",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
    )
    return fallback_settings(
        spark, _STATE_SETTINGS | dict.fromkeys(parallelism_keys, parallelism(spark))
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, while an aggregation combines them
    before the shuffle. ``current_timestamp`` returns the batch timestamp, which is stable across retries.
    """
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect the distinct values of a date column, used to prune the stored state that a batch reads."""
    return df.agg(collect_set(column)).first()[0]


class StreamJob(ABC):
    """Base class for a streaming job that stores its tables and checkpoint under ``folder``.

    On restart, Spark replays the unfinished batch with the same batch id. Table writes are idempotent
    per batch id, so no rows are lost or duplicated, regardless of where the job stopped.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result table as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the job; ``trigger`` takes the arguments of ``DataStreamWriter.trigger``."""
        writer = (
            self.prepare(stream)
            .writeStream.outputMode("update")
            .foreachBatch(self._apply_and_clean_up)
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/_checkpoint")
        with _stream_settings(self.spark):
            return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data, then stop."""
        self._run(stream, availableNow=True)

    def follow(self, stream: DataFrame, interval: str) -> None:
        """Process new data at a trigger ``interval`` such as ``5 minutes``, until the query is stopped."""
        self._run(stream, processingTime=interval)

    def table(
        self,
        name: str,
        schema: StructType | str,
        resolver: Resolve | None = None,
        dated_by: str | None = None,
    ) -> MergeTable:
        return MergeTable(
            self.spark, f"{self.folder}/{name}", schema, resolver, dated_by
        )

    def _run(self, stream: DataFrame, **trigger: str | bool) -> None:
        with _stream_settings(self.spark):
            self.start(stream, **trigger).awaitTermination()

    def _apply_and_clean_up(self, batch: DataFrame, batch_id: int) -> None:
        with scratch_scope(self.spark):
            self.apply(batch, batch_id)

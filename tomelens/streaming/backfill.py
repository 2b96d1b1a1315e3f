"""Backfill a streaming job by replaying stored rows, unchanged and in arrival order, into its input folders."""

import math
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx, when

from tomelens.storage import (
    literal_path,
    make_folder,
    move,
    read_parquet,
    new_scratch_path,
)
from tomelens.streaming.job import StreamJob

# Each delivery becomes one micro-batch, so this also limits state growth per batch.
ROWS_PER_BATCH = 500_000_000


def release(portion: DataFrame, inbox: str) -> None:
    """Move the scratch files of one batch from :meth:`Feed.portions` into the input folder ``inbox``."""
    for file in portion.inputFiles():
        move(portion.sparkSession, unquote(file), f"{inbox}/{uuid.uuid4().hex}.parquet")


def _assign_batch_number(
    arrival: Column, boundaries: Sequence[int], offset: int = 0
) -> Column:
    """Return ``offset`` plus the number of sorted ``boundaries`` below ``arrival``, as a binary search expression."""
    if not boundaries:
        return lit(offset)
    mid = len(boundaries) // 2
    upper_branch = _assign_batch_number(
        arrival, boundaries[mid + 1 :], offset + mid + 1
    )
    return when(
        arrival <= boundaries[mid],
        _assign_batch_number(arrival, boundaries[:mid], offset),
    ).otherwise(upper_branch)


@dataclass(frozen=True)
class Feed:
    """A backfill source whose ``rows`` are batched by ``arrival`` and written to ``inbox`` by ``deliver``."""

    rows: DataFrame
    arrival: Column
    deliver: Callable[[DataFrame, str], object]
    inbox: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        arrival_col: str,
        deliver: Callable[[DataFrame, str], object] = release,
    ) -> "Feed":
        """Create a feed with a new, empty input folder. ``arrival_col`` must hold non-null numbers or timestamps."""
        inbox = new_scratch_path(df.sparkSession, "inbox")
        make_folder(df.sparkSession, inbox)
        return cls(df, col(arrival_col).cast("bigint"), deliver, inbox)

    def parquet_stream(self) -> DataFrame:
        return self.rows.sparkSession.readStream.schema(self.rows.schema).parquet(
            literal_path(self.inbox)
        )

    def portions(self, num_batches: int) -> list[DataFrame]:
        """Range-partition the rows by arrival into similarly sized batches, one folder each. Scans the rows twice."""
        boundaries = [0] * (num_batches - 1)
        if boundaries:
            quantiles = [i / num_batches for i in range(1, num_batches)]
            boundaries = (
                self.rows.agg(
                    percentile_approx(self.arrival, quantiles, 20 * num_batches)
                ).first()[0]
                or boundaries
            )
        spark = self.rows.sparkSession
        folder = new_scratch_path(spark, "portions")
        batched_df = self.rows.withColumn(
            "portion", _assign_batch_number(self.arrival, boundaries)
        )
        batched_df.write.parquet(folder, partitionBy="portion")
        partition_paths = [f"{folder}/portion={i}" for i in range(num_batches)]
        for partition_path in partition_paths:
            make_folder(spark, partition_path)
        return [read_parquet(spark, self.rows.schema, path) for path in partition_paths]


def backfill(
    job: StreamJob, stream: DataFrame, *feeds: Feed, min_deliveries: int = 2
) -> DataFrame:
    """Replay the feeds in batches, run ``job`` on ``stream`` after each batch, and return the job's result."""
    num_batches = max(
        min_deliveries,
        math.ceil(sum(feed.rows.count() for feed in feeds) / ROWS_PER_BATCH),
    )
    for batches in zip(*(feed.portions(num_batches) for feed in feeds)):
        for feed, batch in zip(feeds, batches):
            feed.deliver(batch, feed.inbox)
        job.catch_up(stream)
    return job.result()

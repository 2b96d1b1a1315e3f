"""Write chunk files with byte-exact contents."""

import bz2
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tomelens.session import parallelism
from tomelens.storage import evaluate, make_folder, resolve_arrow_path, qualify_path

FILE_PATTERN = "*.xml*.bz2"
FILE_NAME = "chunk-%d.xml.bz2"
FILE_NUMBER = r"^chunk-(-?\d+)\.xml\.bz2$"


def write_chunk_files(text_df: DataFrame, folder: str, level: int = 9) -> None:
    """Write one bz2 file per ``chunk_no``, concatenating its ``text`` values in ``offset`` order.

    Spark's text sink cannot set file names or omit the line separator, so each task streams its
    rows directly to a temporary file and renames it on completion. This makes task retries
    idempotent and keeps streaming readers from seeing partial files.
    """
    spark = text_df.sparkSession
    make_folder(spark, folder)
    output_uri = qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = resolve_arrow_path(output_uri)
        rows = (
            row
            for batch in batches
            for row in zip(batch["chunk_no"].to_pylist(), batch["text"].to_pylist())
        )
        for chunk_no, chunk_rows in groupby(rows, key=itemgetter(0)):
            temp_path = f"{root}/.{uuid.uuid4().hex}.part"
            with fs.open_output_stream(temp_path, compression=None) as sink, bz2.open(
                sink, "wb", level
            ) as file:
                file.writelines(text for _, text in chunk_rows)
            fs.move(temp_path, f"{root}/{FILE_NAME % chunk_no}")
            yield pa.record_batch({"chunk_no": pa.array([chunk_no], pa.int64())})

    sorted_df = text_df.repartition(
        parallelism(spark), "chunk_no"
    ).sortWithinPartitions("chunk_no", "offset")
    evaluate(
        sorted_df.select("chunk_no", col("text").cast("binary")).mapInArrow(
            write_partition, "chunk_no bigint"
        )
    )


def restore_chunk_files(chunks: DataFrame, folder: str) -> str:
    """Restore archived chunks (``chunk_no``, ``xml_text``) to files in ``folder`` at the lowest compression level."""
    text_df = chunks.select(
        "chunk_no", lit(0).alias("offset"), col("xml_text").alias("text")
    )
    write_chunk_files(text_df, folder, level=1)
    return folder

"""Jobs that split, index and sample raw dump files."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string

from tomelens import storage
from tomelens.defaults import CHUNK_BYTES
from tomelens.operators import chunking, pages
from tomelens.sources import records
from tomelens.sources.chunk_files import FILE_NAME, FILE_NUMBER, write_chunk_files
from tomelens.sources.pieces import list_files, read_pieces
from tomelens.sources.schemas import TITLE_SCHEMA
from tomelens.sources.units import DumpUnits


def split_dump(
    spark: SparkSession,
    dump_path: str,
    output_dir: str,
    max_bytes: int = CHUNK_BYTES,
    min_chunks: int = 1,
) -> DataFrame:
    """Split a dump file or directory into ``chunk-<n>.xml.bz2`` files and return their metadata.

    Page order is preserved and pages are never split. A chunk ends once its uncompressed size reaches
    ``max_bytes``, or a smaller limit that yields about ``min_chunks`` chunks. ``output_dir`` must
    not already contain chunk files, because stale files would be read as part of this dump.
    """
    if any(
        re.match(FILE_NUMBER, name) for name in storage.list_names(spark, output_dir)
    ):
        raise FileExistsError(f"{output_dir} already holds chunk files")
    units = DumpUnits(spark, dump_path)
    chunks, size_limit = chunking.pack_chunks(units.ends, max_bytes, min_chunks)
    write_chunk_files(
        units.texts(chunking.assign_chunks(units.fragments, chunks, size_limit)),
        output_dir,
    )
    return chunks.select(
        "chunk_id",
        format_string(FILE_NAME, "chunk_id").alias("file_name"),
        "first_unit",
        "units",
        (col("end") - col("start")).alias("size_bytes"),
    )


def index_dump(
    spark: SparkSession, dump_path: str, output: storage.Output
) -> DataFrame:
    """Write and return the ``index`` table of record offsets for a single dump file."""
    storage.require_exists(spark, dump_path, "dump")
    if not storage.is_file(spark, dump_path):
        raise IsADirectoryError(
            f"offsets refer to one file, but this is a folder: {dump_path}"
        )
    return output.save("index", records.locate_records(spark, dump_path))


def read_first_titles(
    spark: SparkSession, dump_path: str, limit: int = 10
) -> DataFrame:
    """Return the titles of the first ``limit`` valid records in file order, without opening later files."""
    files = list_files(spark, dump_path) or [dump_path]

    def read_first_files(num_files: int) -> DataFrame:
        return records.filter_valid_records(
            records.parse_records(
                spark, read_pieces(spark, *files[:num_files]), TITLE_SCHEMA
            )
        )

    return pages.first_titles(read_first_files, len(files), limit)


def read_first_archived_titles(chunks: DataFrame, limit: int = 10) -> DataFrame:
    """Like :func:`read_first_titles`, but read from a table of archived chunks."""

    def read_first_chunks(num_chunks: int) -> DataFrame:
        last_chunk_no = (
            chunks.select("chunk_no")
            .orderBy("chunk_no")
            .limit(num_chunks)
            .agg(F.max("chunk_no"))
            .first()[0]
        )
        return records.filter_valid_records(
            records.read_archived_records(
                chunks.filter(col("chunk_no") <= last_chunk_no)
            )
        )

    return pages.first_titles(read_first_chunks, chunks.count(), limit)

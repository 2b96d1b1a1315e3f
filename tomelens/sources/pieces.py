"""Read a dump as pieces: text segments split on ``</page>``, excluding the delimiter.

Spark's XML source reads each file in a single task and drops pages from files without a root element.
Splitting on the closing tag instead reads large compressed files in parallel with no data loss.
Files too small to split are read whole, which also reveals whether they end with the delimiter.

Each row has the source file (``path``, ``file``), the start offset of its input ``split``, the text
(``piece``) and a ``closed`` flag that is true if the piece is followed by ``</page>``.
"""

import codecs
import re
from collections.abc import Sequence
from contextlib import AbstractContextManager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    format_string,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_extract,
    split,
    struct,
)

from tomelens.functions.text import byte_size
from tomelens.session import fallback_settings, parallelism
from tomelens.sources.chunk_files import FILE_NAME, FILE_NUMBER, FILE_PATTERN
from tomelens.storage import (
    is_file,
    literal_path,
    resolve_arrow_path,
    require_exists,
    stage,
)

OPENING_TAG = "<page>"
CLOSING_TAG = "</page>"

# Maximum compressed size for reading a file whole.
WHOLE_FILE_BYTES = 512 * 2**10


def pack_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that packs small files into fewer tasks.

    By default, Spark assigns each file an open cost of 4 MiB and lists it in a separate task.
    """
    settings = {
        "spark.sql.files.openCostInBytes": 128 * 2**10,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism(spark),
    }
    return fallback_settings(spark, settings)


def _read_text(
    spark: SparkSession, paths: Sequence[str], **options: str | bool
) -> DataFrame:
    return spark.read.text([literal_path(path) for path in paths], **options)


def _split_into_pieces(files_df: DataFrame) -> DataFrame:
    """Explode rows whose ``piece`` column contains a whole file into one row per piece."""
    return (
        files_df.withColumn("parts", split("piece", CLOSING_TAG))
        .withColumn("tags", array_size("parts") - 1)
        .select(
            "path",
            "file",
            "split",
            "tags",
            posexplode_outer("parts").alias("index", "piece"),
        )
        .select(*files_df.columns, (col("index") < col("tags")).alias("closed"))
    )


def _with_file_metadata(texts: DataFrame) -> DataFrame:
    return texts.select(
        col("_metadata.file_path").alias("path"),
        col("_metadata.file_name").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("piece"),
    )


def _glob_filter_options(spark: SparkSession, dumps: Sequence[str]) -> dict[str, str]:
    """Validate the paths and return the glob filter option for folders. Explicit file paths are not filtered."""
    for dump in dumps:
        require_exists(spark, dump, "dump")
    files = [dump for dump in dumps if is_file(spark, dump)]
    if 0 < len(files) < len(dumps):
        raise ValueError("name either files or folders, not both")
    for file in files:
        if file.rpartition("/")[2].startswith(("_", ".")):
            raise ValueError(
                f"Spark doesn't read files whose name starts with '_' or '.': {file}"
            )
    return {} if files else {"pathGlobFilter": FILE_PATTERN}


def read_pieces(spark: SparkSession, *dumps: str) -> DataFrame:
    """Read pieces from files, or from the ``*.xml*.bz2`` files in folders.

    For large files, ``closed`` is null until :func:`resolve_closed_flags` populates it.
    File size filters prune the listing, so each file is opened by only one of the two scans.
    """
    glob_options = _glob_filter_options(spark, dumps)
    is_small = col("_metadata.file_size") <= WHOLE_FILE_BYTES
    small_df = _read_text(spark, dumps, wholetext=True, **glob_options).filter(is_small)
    large_df = _read_text(spark, dumps, lineSep=CLOSING_TAG, **glob_options).filter(
        ~is_small
    )
    return _split_into_pieces(_with_file_metadata(small_df)).unionByName(
        _with_file_metadata(large_df), allowMissingColumns=True
    )


def stream_pieces(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream pieces from files as they arrive. ``options`` are passed to the file source.

    ``closed`` is null until :func:`resolve_closed_flags` populates it.
    """
    require_exists(spark, folder, "chunk folder")
    reader = spark.readStream.options(**options)
    texts = reader.text(
        literal_path(folder), lineSep=CLOSING_TAG, pathGlobFilter=FILE_PATTERN
    )
    return _with_file_metadata(texts).withColumn("closed", lit(None).cast("boolean"))


def read_archived_pieces(chunks_df: DataFrame) -> DataFrame:
    """Read pieces directly from a table of archived chunks (``chunk_no``, ``xml_text``)."""
    files_df = chunks_df.withColumn("file", format_string(FILE_NAME, "chunk_no"))
    return _split_into_pieces(
        files_df.selectExpr("file as path", "file", "0L as split", "xml_text as piece")
    )


def list_files(spark: SparkSession, dump: str) -> list[str]:
    """List the dump's files sorted by chunk number, falling back to file name."""

    def sort_key(path: str) -> tuple[list[int], str]:
        name = path.rpartition("/")[2]
        return [int(number) for number in re.findall(FILE_NUMBER, name)], name

    return [
        unquote(path)
        for path in sorted(read_pieces(spark, dump).inputFiles(), key=sort_key)
    ]


def byte_order_mark(path: str | None) -> bytes:
    """Return the file's UTF-8 BOM, if any, which a split-based scan drops. Only the first block is read."""
    if path is None:
        return b""
    fs, file_path = resolve_arrow_path(unquote(path))
    with fs.open_input_stream(file_path) as file:
        return (
            codecs.BOM_UTF8
            if file.read(len(codecs.BOM_UTF8)) == codecs.BOM_UTF8
            else b""
        )


def add_position_columns(pieces_df: DataFrame) -> DataFrame:
    """Add ``chunk_no`` from the file name, a unique ``serial`` that increases within a split, and ``size`` in bytes."""
    return pieces_df.withColumns(
        {
            "chunk_no": regexp_extract("file", FILE_NUMBER, 1).try_cast("bigint"),
            "serial": monotonically_increasing_id(),
            "size": byte_size("piece"),
        }
    )


def _find_unclosed_pieces(last_pieces_df: DataFrame, paths: Sequence[str]) -> DataFrame:
    """Return the ``serial`` of the last piece of each file in ``paths`` that does not end with ``</page>``.

    A file's ``span`` is the total size of its pieces plus one delimiter each. It equals the file size
    if the file ends with the delimiter, and is one delimiter longer otherwise. Rescanning with the
    shorter ``<page>`` delimiter therefore gives a larger span only if the file ends with ``</page>``.
    """
    opening_tag_spans_df = (
        _with_file_metadata(
            _read_text(last_pieces_df.sparkSession, paths, lineSep=OPENING_TAG)
        )
        .groupBy("path")
        .agg(F.sum(byte_size("piece") + len(OPENING_TAG)).alias("other_span"))
    )
    return (
        last_pieces_df.join(opening_tag_spans_df, "path")
        .filter("other_span <= span")
        .select("last.serial")
    )


def resolve_closed_flags(
    staged_df: DataFrame, is_required: Column | bool = True
) -> DataFrame:
    """Populate ``closed`` for staged pieces with position columns. It is reliable wherever ``is_required`` is true.

    A scan does not report whether a file's last piece was followed by the delimiter, so large files
    are rescanned when required. The paths collected to the driver are a subset of the file
    listing that Spark already holds.
    """
    last_pieces_df = (
        staged_df.filter(col("closed").isNull())
        .groupBy("path")
        .agg(
            F.sum(col("size") + len(CLOSING_TAG)).alias("span"),
            F.max(struct("split", "serial", lit(is_required).alias("needed"))).alias(
                "last"
            ),
        )
        .filter("last.needed")
    )
    paths = [unquote(row.path) for row in last_pieces_df.select("path").collect()]
    if not paths:
        return staged_df.fillna(True, "closed")
    with pack_small_files(staged_df.sparkSession):
        unclosed_df = stage(_find_unclosed_pieces(last_pieces_df, paths)).withColumn(
            "unclosed", lit(True)
        )
    is_closed = coalesce("closed", col("unclosed").isNull())
    return (
        staged_df.join(unclosed_df, "serial", "left")
        .withColumn("closed", is_closed)
        .drop("unclosed")
    )

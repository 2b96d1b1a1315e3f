"""Parse page records from a dump. A record runs from ``<page>`` to the next ``</page>`` in the same file.

A records DataFrame contains the declared page fields, the position in the dump (``RECORD_ORDER``),
and the ``fault`` code and ``raw`` text, both of which are null for valid records.
"""

from enum import Enum, auto

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_or,
    col,
    concat,
    count_if,
    from_xml,
    instr,
    lit,
    substr,
    substring_index,
    when,
    xpath,
    xpath_int,
)
from pyspark.sql.types import DataType, StringType, StructType

from tomelens.functions.structs import struct_of
from tomelens.functions.text import byte_size
from tomelens.operators.running import BLOCK, aggregate_preceding
from tomelens.sources import pieces
from tomelens.sources.pieces import CLOSING_TAG, OPENING_TAG
from tomelens.sources.schemas import PAGE_SCHEMA, RECORD_ORDER, TITLE_SCHEMA
from tomelens.storage import stage

_CORRUPT_RECORD_COLUMN = "_ill_formed"
_XML_OPTIONS = {
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}
_ID_XPATH = "(//id|//parentid)"
_NONSTANDARD_ID_PATTERN = r"<(id|parentid)(?=[\s/>])(?!>\d{1,18}</)"


class IdRule(Enum):
    """Validation rule for a record's IDs."""

    PAGE_ID_IF_PRESENT = auto()
    PAGE_ID_REQUIRED = auto()
    ALL_IDS_IF_PRESENT = auto()


def _as_string_types(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        return struct_of(
            **{field.name: _as_string_types(field.dataType) for field in data_type}
        )
    return StringType()


def _has_invalid_id(raw: Column) -> Column:
    """Check whether a well-formed record has a non-integer ID. XPath is skipped if all IDs are plain digits."""
    id_values = xpath(raw, lit(f"{_ID_XPATH}/text()"))
    valid_count = array_size(
        F.filter(id_values, lambda value: value.try_cast("bigint").isNotNull())
    )
    return when(
        raw.rlike(_NONSTANDARD_ID_PATTERN),
        valid_count != xpath_int(raw, lit(f"count({_ID_XPATH})")),
    )


def _parse_pieces(
    pieces_df: DataFrame,
    schema: StructType,
    id_rule: IdRule = IdRule.PAGE_ID_IF_PRESENT,
) -> DataFrame:
    """Parse each piece as if it were closed. ``opened`` indicates whether it contains a ``<page>`` tag.

    Fields are parsed as strings and cast afterwards, so an invalid number nulls only its own field.
    """
    numbered_df = pieces.add_position_columns(pieces_df)
    start = instr("piece", OPENING_TAG)
    raw, page = col("raw"), col("page")
    parsed_df = numbered_df.withColumn(
        "raw", when(start > 0, concat(substr("piece", start), lit(CLOSING_TAG)))
    )
    parsed_df = parsed_df.withColumn(
        "page",
        from_xml(
            raw,
            _as_string_types(schema).add(_CORRUPT_RECORD_COLUMN, StringType()),
            _XML_OPTIONS,
        ),
    )

    fault = when(page[_CORRUPT_RECORD_COLUMN].isNotNull(), "ill_formed")
    fault = fault.when(
        page["id"].isNotNull() & page["id"].try_cast("bigint").isNull(), "bad_page_id"
    )
    if id_rule is IdRule.PAGE_ID_REQUIRED:
        fault = fault.when(page["id"].isNull(), "no_page_id")
    if id_rule is IdRule.ALL_IDS_IF_PRESENT:
        fault = fault.when(_has_invalid_id(raw), "bad_id")

    return parsed_df.select(
        *(name for name in numbered_df.columns if name != "piece"),
        raw.isNotNull().alias("opened"),
        *(
            page[field.name].try_cast(field.dataType).alias(field.name)
            for field in schema
        ),
        fault.alias("fault"),
        raw,
    ).withColumn("raw", when(col("fault").isNotNull(), raw))


def _select_records(parsed_df: DataFrame, schema: StructType) -> DataFrame:
    return parsed_df.filter("opened and closed").select(
        *RECORD_ORDER, *schema.names, "fault", "raw"
    )


def parse_records(
    spark: SparkSession,
    pieces_df: DataFrame,
    schema: StructType,
    id_rule: IdRule = IdRule.PAGE_ID_IF_PRESENT,
) -> DataFrame:
    """Parse pieces into records, staging the result so that downstream queries do not reparse them."""
    with pieces.pack_small_files(spark):
        parsed_df = stage(_parse_pieces(pieces_df, schema, id_rule), spark)
    return _select_records(
        pieces.resolve_closed_flags(parsed_df, col("opened")), schema
    )


def read_records(
    spark: SparkSession,
    dump: str,
    schema: StructType = PAGE_SCHEMA,
    id_rule: IdRule = IdRule.PAGE_ID_IF_PRESENT,
) -> DataFrame:
    """Read records from a ``*.xml.bz2`` file or a folder of them. Raise ``FileNotFoundError`` if it is missing."""
    return parse_records(spark, pieces.read_pieces(spark, dump), schema, id_rule)


def read_archived_records(
    chunks_df: DataFrame, schema: StructType = TITLE_SCHEMA
) -> DataFrame:
    """Read records directly from a table of archived chunks."""
    return _select_records(
        _parse_pieces(pieces.read_archived_pieces(chunks_df), schema), schema
    )


def locate_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``position``, uncompressed byte range, ID and title of each record in a single file.

    The ID and title are null for records flagged as ``broken``.
    """
    prefix_size = byte_size(substring_index("piece", OPENING_TAG, 1))
    pieces_df = pieces.read_pieces(spark, path).withColumns(
        {"lead": prefix_size, "in_splits": col("closed").isNull()}
    )
    parsed_df = stage(_parse_pieces(pieces_df, TITLE_SCHEMA).drop("raw"))
    split_file = parsed_df.filter("in_splits").select("path").first()
    bom_size = len(pieces.byte_order_mark(split_file and split_file.path))

    is_record = col("opened") & col("closed")
    is_invalid = col("fault").isNotNull()
    span = col("size") + len(CLOSING_TAG)
    blocks_df = pieces.resolve_closed_flags(parsed_df, col("opened")).withColumn(
        BLOCK, col("split")
    )
    offsets_df = aggregate_preceding(
        blocks_df,
        [],
        ["serial"],
        offset=(F.sum, span),
        earlier=(F.sum, is_record.cast("bigint")),
    )
    return (
        offsets_df.fillna(0, ["offset", "earlier"])
        .filter(is_record)
        .select(
            (col("earlier") + 1).alias("position"),
            (col("offset") + col("lead") + bom_size).alias("start_offset"),
            (span - col("lead")).alias("size_bytes"),
            *(when(~is_invalid, col(name)).alias(name) for name in TITLE_SCHEMA.names),
            is_invalid.alias("broken"),
        )
    )


def _aggregate_audit_metrics(parsed_df: DataFrame, group_key: str) -> DataFrame:
    is_opened = col("opened")
    is_closed = col("closed")
    is_record = is_opened & is_closed
    is_invalid = col("fault").isNotNull()
    return parsed_df.groupBy(group_key).agg(
        count_if(is_record).alias("records"),
        count_if(is_record & is_invalid).alias("broken"),
        count_if(is_record & ~is_invalid & (byte_size("title") == 0)).alias("untitled"),
        bool_or(is_opened & ~is_closed).alias("cut_off"),
        F.sum(col("size") + is_closed.cast("int") * len(CLOSING_TAG)).alias(
            "size_bytes"
        ),
    )


def audit_files(spark: SparkSession, dump: str) -> DataFrame:
    """Return total, invalid and untitled record counts, a truncation flag and the size for each ``file``."""
    pieces_df = pieces.read_pieces(spark, dump)
    with pieces.pack_small_files(spark):
        metrics_df = _aggregate_audit_metrics(
            pieces.resolve_closed_flags(stage(_parse_pieces(pieces_df, TITLE_SCHEMA))),
            "file",
        )
    # Zero-byte files are listed but never scanned.
    files_df = spark.createDataFrame(
        [(path.rpartition("/")[2],) for path in pieces_df.inputFiles()], "file string"
    )
    return files_df.join(metrics_df, "file", "left").fillna(0).fillna(False)


def audit_archive(chunks_df: DataFrame) -> DataFrame:
    """Return the :func:`audit_files` metrics for each ``chunk_no`` in a table of archived chunks."""
    return _aggregate_audit_metrics(
        _parse_pieces(pieces.read_archived_pieces(chunks_df), TITLE_SCHEMA), "chunk_no"
    )


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    return records_df.filter(col("fault").isNull()).drop("fault", "raw")


def broken(records_df: DataFrame) -> DataFrame:
    """Return the invalid records to quarantine, in ``QUARANTINE_SCHEMA``."""
    return records_df.filter(col("fault").isNotNull()).select("file", "fault", "raw")

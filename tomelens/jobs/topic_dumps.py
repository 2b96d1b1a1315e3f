"""Export one XML dump per topic so that any dump analysis can run on a single topic."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, StringType, StructType

from tomelens import storage
from tomelens.learning.topic_models import TopicModel
from tomelens.learning.topics import with_topic
from tomelens.sources import records
from tomelens.sources.pieces import read_pieces
from tomelens.sources.schemas import PAGE_SCHEMA

# Matches any character not allowed in XML 1.0.
_INVALID_XML_CHARS = r"[^\t\n\r\x20-\ud7ff\ue000-\ufffd\x{10000}-\x{10FFFF}]"


def _sanitize_for_xml(column: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        fields = (
            _sanitize_for_xml(column[field.name], field.dataType).alias(field.name)
            for field in data_type
        )
        return when(column.isNotNull(), struct(*fields))
    return (
        regexp_replace(column, _INVALID_XML_CHARS, "\ufffd")
        if isinstance(data_type, StringType)
        else column
    )


def _unescape_partition_value(value: Column) -> Column:
    return url_decode(replace(value, lit("+"), lit("%2B")))


def export_by_topic(pages_df: DataFrame, model: TopicModel, path: str) -> None:
    """Deduplicate pages and write them to ``<path>/topic=<title's topic>``, overwriting any previous export.

    Invalid XML characters are replaced with U+FFFD. Fails if ``path`` contains anything other than an export.
    """
    storage.require_replaceable(pages_df.sparkSession, path, "topic=.*", "an export")
    fields = (
        _sanitize_for_xml(col(field.name), field.dataType).alias(field.name)
        for field in PAGE_SCHEMA
    )
    writer = (
        with_topic(pages_df.dropDuplicates(["id"]), model)
        .select("topic", *fields)
        .write.partitionBy("topic")
    )
    writer.xml(
        path, rowTag="page", rootTag="pages", mode="overwrite", compression="bzip2"
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read all exported dumps in a single scan and return each page with its partition's ``topic``."""
    raw_df = read_pieces(spark, path).withColumn("file", col("path"))
    # The topic is escaped twice: once in the partition directory name and again in the file URI.
    topic = _unescape_partition_value(
        _unescape_partition_value(regexp_extract("file", r"/topic=([^/]*)/[^/]*\z", 1))
    )
    pages_df = records.filter_valid_records(
        records.parse_records(spark, raw_df, PAGE_SCHEMA)
    )
    return pages_df.select(topic.alias("topic"), *PAGE_SCHEMA.names)

"""Helpers that build the jobs' input files and models from stored tables."""

from pyspark.sql import SparkSession

from tomelens.learning.encoder import WordEncoder
from tomelens.learning.topic_models import LinearTopicModel
from tomelens.sources.chunk_files import restore_chunk_files
from tomelens.sources.tables import read_table
from tomelens.sources.text_files import write_titles
from tomelens.storage import new_scratch_path


def chunk_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived dump to ``*.xml.bz2`` files and return their directory."""
    return restore_chunk_files(
        read_table(spark, data_dir, "dump_chunks"), new_scratch_path(spark, "chunks")
    )


def title_folder(spark: SparkSession, data_dir: str) -> str:
    """Restore the archived title lines to text files and return their directory."""
    titles_dir = new_scratch_path(spark, "titles")
    write_titles(read_table(spark, data_dir, "title_lines"), titles_dir)
    return titles_dir


def word_encoder(spark: SparkSession, data_dir: str) -> WordEncoder:
    return WordEncoder(read_table(spark, data_dir, "word_vectors"))


def zero_shot_model(spark: SparkSession, data_dir: str) -> LinearTopicModel:
    return LinearTopicModel(
        word_encoder(spark, data_dir), read_table(spark, data_dir, "topic_labels")
    )

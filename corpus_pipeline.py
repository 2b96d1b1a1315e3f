"""Build a training mix from raw documents in five sequential stages.

Each stage takes the Spark session, the documents and the table directory. All stages but the last
preserve the input columns. The quality rules drop null and empty texts, the near-duplicate join
removes duplicate rows, and an empty table passes through every stage. Each stage also handles such
rows when run standalone, as documented by its operator.

Usage: ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, struct, when

from tomelens import storage
from tomelens.llm import (
    decontamination,
    frames,
    mixing,
    near_duplicates,
    quality_rules,
    repeats,
)
from tomelens.llm.queries import MIN_PASSAGE_WORDS, compute_language_rates, read_table
from tomelens.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return quality_rules.filter_by_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the smallest id per group. Texts with no words are all kept."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages of at least 400 bytes or over 50 words. Keeps all rows; those with none are unchanged."""
    cleaned_df = repeats.remove_repeats(
        docs.select("text", struct("*").alias("row")), min_words=MIN_PASSAGE_WORDS
    )
    row = col("row")
    updated_row = row.withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", length("kept_text").cast(docs.schema["n_chars"].dataType)
        )
    return cleaned_df.select(
        when(size("removed_spans") > 0, updated_row).otherwise(row).alias("row")
    ).select("row.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to meet the language targets. Null and empty texts are dropped."""
    return mixing.resample_documents(compute_language_rates(docs)).drop("posteriors")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("decontamination", decontaminate),
    ("mixing", mix_to_targets),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the training mix from ``sf_dir``. Each stage's output is written to the shared directory and read back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = frames.stage(stage_fn(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Filter, deduplicate, decontaminate and mix a corpus."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    args = parser.parse_args()
    spark = build_session()
    storage.require_not_exists(spark, args.output)
    with storage.scratch_scope(spark):
        storage.save_new(run(spark, args.tables), args.output)


if __name__ == "__main__":
    main()

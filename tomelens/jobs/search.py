"""Build and query an inverted index of page text with BM25 scoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, count_if, lit, log, posexplode_outer

from tomelens import storage
from tomelens.functions.titles import words
from tomelens.operators.relational import lookup, top_overall, top_per_key

INDEX_SCHEMA = "word string, id bigint, occurrences bigint, pages bigint, score double"

# Standard BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75

_TIE_DECIMALS = 9


def build_index(pages_df: DataFrame, index_path: str) -> DataFrame:
    """Write and return an inverted index with one row per word and page containing it. Pages without words are excluded.

    Files are range-partitioned by word and page id, so a search reads few files and a frequent word spans several.
    """
    tokenized_df = (
        pages_df.select("id", "revision.text")
        .dropDuplicates(["id"])
        .select("id", words("text").alias("words"))
    )
    postings_df = storage.stage(
        tokenized_df.withColumn("length", array_size("words"))
        .select("id", "length", posexplode_outer("words").alias("place", "word"))
        .filter("word is not null")
        .groupBy("id", "length", "word")
        .agg(
            F.count("*").alias("occurrences"), (F.min("place") == 0).alias("opens_page")
        )
    )
    n_pages, n_words = postings_df.agg(
        count_if("opens_page"), F.sum("occurrences")
    ).first()
    doc_freq = col("pages")
    term_freq = col("occurrences")
    idf = log(1 + (n_pages - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = (
        1 - BM25_B + BM25_B * col("length") / (n_words / n_pages if n_pages else 1)
    )
    score = idf * (BM25_K1 + 1) * term_freq / (term_freq + BM25_K1 * length_norm)
    doc_freq_df = storage.stage(
        postings_df.groupBy("word").agg(F.count("*").alias("pages"))
    )
    index_df = lookup(postings_df, doc_freq_df, "word", "inner")
    index_df = index_df.select("word", "id", term_freq, doc_freq, score.alias("score"))
    return storage.save_new(index_df.orderBy("word", "id"), index_path)


def top_pages_per_word(index_df: DataFrame, count: int = 10) -> DataFrame:
    """Return the top ``count`` pages per word, comparing scores to nine decimals and breaking ties by lowest id."""
    top_df = top_per_key(
        index_df, ["word"], [F.round("score", _TIE_DECIMALS).desc(), "id"], count
    )
    return top_df.select("word", "rank", "id", "occurrences", "pages", "score")


def search(
    spark: SparkSession, index_path: str, text: str, count: int = 10
) -> DataFrame:
    """Return the top ``count`` indexed pages by total BM25 score over the distinct words in ``text``."""
    storage.require_exists(spark, index_path, "index")
    query_terms = spark.range(1).select(words(lit(text))).first()[0]
    postings_df = storage.read_parquet(spark, INDEX_SCHEMA, index_path).filter(
        col("word").isin(query_terms)
    )
    scores_df = postings_df.groupBy("id").agg(F.sum("score").alias("score"))
    return top_overall(
        scores_df, [F.round("score", _TIE_DECIMALS).desc(), "id"], count
    ).select("rank", "id", "score")

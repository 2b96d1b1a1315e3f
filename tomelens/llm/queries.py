"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    length,
    lit,
    map_values,
    sha2,
    size,
    sort_array,
)

from tomelens import storage
from tomelens.llm import (
    decontamination,
    licenses,
    line_quality,
    mixing,
    near_duplicates,
    quality_rules,
    repeats,
    token_counts,
    toxicity,
)
from tomelens.llm.frames import TEXT_KEY, total_span_length, text_bytes, text_key
from tomelens.llm.license_templates import MENTIONS, NOTICES
from tomelens.llm.training import held_out
from tomelens.operators.relational import lookup, coalesce_zero

LANGUAGE_TARGETS = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}
VOCABULARY_FILE = "piece_bpe_32k.model"
MIN_PASSAGE_WORDS = 51
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5

_FOLDED_TEXT_SQL = f"translate(coalesce(text, ''), '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(storage.literal_path(f"{data_dir}/{name}.parquet"))


def compute_language_rates(docs: DataFrame) -> DataFrame:
    """Compute mixing rates for ``LANGUAGE_TARGETS``. ``lang`` only trains the classifier, so it may contain nulls."""
    model = mixing.fit_domain_model(
        docs, docs.select("doc_id", col("lang").alias("label"))
    )
    return mixing.compute_mixing_rates(docs, model, LANGUAGE_TARGETS)


def domain_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling rate for a corpus-sized mix that meets the language targets."""
    docs_with_rates = compute_language_rates(read_table(spark, data_dir, "documents"))
    confidence = array_max(map_values("posteriors")).alias("domain_probability")
    return docs_with_rates.select(
        "doc_id", "source", "n_tokens", "domain", confidence, "rate", "copies"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses each document declares. Base matches are plain mentions; the rest are longer notices."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    all_matches = col("licenses")
    base_matches = col("base")
    return (
        licenses.scan_licenses(
            read_table(spark, data_dir, "documents"), MENTIONS + NOTICES
        )
        .withColumn(
            "base",
            F.filter(all_matches, lambda match: match["template"] < len(MENTIONS)),
        )
        .select(
            "doc_id",
            "n_words",
            size(base_matches).cast("bigint").alias("n_base"),
            array_min(base_matches["word"]).alias("first_word"),
            array_max(base_matches["word"]).alias("last_word"),
            format_labels(base_matches).alias("base_labels"),
            format_labels(all_matches).alias("labels"),
            coalesce(array_max(all_matches["score"]), lit(0.0)).alias("score"),
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each document is covered by repeated 400-byte substrings, and hash the remainder.

    A repeated passage of over 50 words is often shorter than 400 bytes. ``n_passage_words`` and
    ``n_passages`` count the words and the maximal spans of all such passages, removed or not.
    """
    docs = read_table(spark, data_dir, "documents")
    candidates = repeats.find_repeat_candidates(
        docs, repeats.MIN_REPEAT_BYTES, MIN_PASSAGE_WORDS
    )
    passages = repeats.repeated_word_runs(
        candidates, MIN_PASSAGE_WORDS, screened=True
    ).select(
        TEXT_KEY,
        total_span_length(col("spans")).alias("n_passage_words"),
        size("spans").cast("bigint").alias("n_passages"),
    )
    removals = repeats.remove_repeats(candidates, screened=True).select(
        TEXT_KEY,
        total_span_length(col("removed_spans")).alias("n_removed"),
        size("removed_spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )
    doc_stats = docs.select(
        text_key(),
        "doc_id",
        length(text_bytes()).cast("bigint").alias("n_bytes"),
        sha2(text_bytes(), 256).alias("whole_sha256"),
    )
    return lookup(
        doc_stats, lookup(removals.distinct(), passages, TEXT_KEY), TEXT_KEY
    ).select(
        "doc_id",
        "n_bytes",
        coalesce_zero("n_removed"),
        coalesce_zero("n_spans"),
        coalesce("kept_sha256", "whole_sha256").alias("kept_sha256"),
        coalesce_zero("n_passage_words"),
        coalesce_zero("n_passages"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, linking those with Jaccard similarity of at least 0.8 on five-word shingles."""
    grouped = near_duplicates.group_near_duplicates(
        read_table(spark, data_dir, "documents")
    )
    return grouped.select("doc_id", "n_shingles", "component_id", "component_size")


NEAR_DUPLICATE_GROUPS_SQL = rf"""with recursive texts as (
    select doc_id, regexp_extract_all({_FOLDED_TEXT_SQL}, '[^\x20\x09-\x0D]+') as words from documents
), shingles as (
    select distinct doc_id, unnest([words[i : i + 4] for i in range(1, greatest(len(words) - 3, 2))]) as shingle
    from texts where len(words) > 0
), sizes as (
    select doc_id, count(shingle) as n_shingles from texts left join shingles using (doc_id) group by doc_id
), common as (
    select a.doc_id as one, b.doc_id as other, count(*) as size
    from shingles a join shingles b using (shingle) group by all
), links as (
    select one, other from common join sizes a on a.doc_id = one join sizes b on b.doc_id = other
    where 100 * size >= 80 * (a.n_shingles + b.n_shingles - size)
), reached as (
    select doc_id, doc_id as one from texts union select doc_id, other from reached join links using (one)
)
select doc_id, n_shingles, min(one) as component_id, count(*) as component_size
from sizes join reached using (doc_id) group by all"""


def unigram_token_counts(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Count the tokens in each document. ``model_file`` defaults to ``VOCABULARY_FILE`` in ``$TOKENIZER_DIR``."""
    vocabulary = token_counts.read_vocabulary(
        model_file or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    docs_with_counts = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    return docs_with_counts.select(
        "doc_id", "n_pre_tokens", "n_tokens", "log_probability"
    )


def _training_labels(spark: SparkSession, data_dir: str, column: str) -> DataFrame:
    labels = read_table(spark, data_dir, "labels").filter(~held_out(col("doc_id")))
    return labels.select("doc_id", col(column).alias("label"))


def _predictions(scored: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out(col("doc_id")).alias("held_out"), "score", predicted
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model and score each document. Labels for 20% of the documents are held out."""
    docs = read_table(spark, data_dir, "documents")
    model = line_quality.fit_line_model(
        docs, _training_labels(spark, data_dir, "quality")
    )
    return _predictions(line_quality.score_lines(docs, model), QUALITY_THRESHOLD)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels outside the 20% holdout provide the positive examples and class prior."""
    docs = read_table(spark, data_dir, "documents")
    labels = _training_labels(spark, data_dir, "toxic")
    model = toxicity.fit_toxicity_model(
        docs, labels.filter("label = 1"), toxicity.estimate_toxic_prior(docs, labels)
    )
    return _predictions(toxicity.score_toxicity(docs, model), TOXICITY_THRESHOLD)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text metrics and whether it passes the weighted quality rules."""
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scored = quality_rules.score_quality(read_table(spark, data_dir, "documents"))
    return scored.select(
        "doc_id", *metric_columns, "base_failed", "kept", "quality_probability"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each document's word 10-gram overlap with the benchmark and summarize the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_list = array_join(sort_array(col("items").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        total_span_length(col("hit_spans")).alias("n_hit"),
        size("items").cast("bigint").alias("n_items"),
        sha2(item_list, 256).alias("items_sha256"),
        (size("hit_spans") > 0).alias("contaminated"),
    )


BENCHMARK_OVERLAP_SQL = rf"""with split as (
    select doc_id, item_id, regexp_extract_all({_FOLDED_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') as words
    from (select * from documents union all by name select * from benchmark)
), windows as (
    select item_id, unnest([words[i : i + 9] for i in range(1, greatest(len(words) - 8, 2))]) as stretch
    from split where doc_id is null and len(words) > 0
), stretches as (
    select doc_id, unnest(range(1, len(words) - size + 2)) as start,
        unnest([words[i : i + size - 1] for i in range(1, len(words) - size + 2)]) as stretch
    from split, (select distinct len(stretch) as size from windows) where doc_id is not null
), hits as (
    select doc_id, item_id::varchar as item, unnest(range(start, start + len(stretch))) as word
    from stretches join windows using (stretch)
)
select doc_id, len(any_value(words)) as n_words, count(distinct word) as n_hit, count(distinct item) as n_items,
    sha256(coalesce(string_agg(distinct item, ',' order by item), '')) as items_sha256, n_hit > 0 as contaminated
from split left join hits using (doc_id) where doc_id is not null group by doc_id"""

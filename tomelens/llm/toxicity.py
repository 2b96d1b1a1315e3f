"""Train a toxicity classifier with positive-unlabeled (PU) learning.

Moderation confirms toxic texts but rarely non-toxic ones, so unlabeled text serves as the negative
class. Its loss is corrected using the class prior (the known fraction of toxic text) and clamped at
zero, because a negative loss would let the model overfit the positives
(Kiryo et al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).

Only the confirmed examples are sampled. Every distinct text in the corpus is used as unlabeled data:
each text is reduced to its predictive words, one classifier is trained per block of texts against
the same positive examples, and the classifiers' weights are averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from tomelens.llm.bloom import BloomFilter
from tomelens.llm.frames import stage, text_bytes, with_struct_fields
from tomelens.llm.training import SampleLimit, minimize_adam, sample_examples, sigmoid
from tomelens.llm.words import (
    ALPHANUMERIC_LOWER,
    Words,
    to_list_array,
    offsets_to_segment_ids,
    map_text_slices,
    raw_bytes,
    slice_batches,
    iter_slices,
)
from tomelens.session import parallelism

TOXIC_LIMIT = SampleLimit(texts=5_000, total_bytes=16 * 2**20)
# Target size of a training block: one entry per text plus one per predictive word in each text.
BLOCK_ENTRIES = 100_000

_TRAINING_STEPS = 400
_STEM_BYTES = 6
_MIN_PRECISION = 0.4
_SHRINKAGE = 0.003
# A lower intercept would fit texts with many predictive words equally well but miss those with only one.
_LOWEST_INTERCEPT = -2.5


def _extract_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all words and their prefix stems (to match inflected forms), with each term's source text index."""
    words = Words.split(texts, ALPHANUMERIC_LOWER)
    text_ids = offsets_to_segment_ids(words.bounds)
    needs_stem = np.diff(raw_bytes(words.values)[1]) > _STEM_BYTES
    stems = pc.binary_slice(words.values.filter(needs_stem), 0, _STEM_BYTES)
    return pa.concat_arrays([words.values, stems]), np.append(
        text_ids, text_ids[needs_stem]
    )


def _term_presence(
    texts: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text, vocabulary term) occurrences as two parallel index arrays."""
    terms, text_ids = _extract_terms(texts)
    term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
    pairs = np.sort((text_ids << 32 | term_ids)[term_ids >= 0])
    return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], 2**32)


@dataclass(frozen=True)
class _Sample:
    """A sparse binary document-term matrix for ``size`` texts, in coordinate (COO) format."""

    size: int
    texts: np.ndarray
    words: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, vocabulary: pa.Array) -> "_Sample":
        parts = [
            np.add(
                _term_presence(texts[rows], vocabulary),
                [[rows.start], [0]],
                dtype=np.int32,
            )
            for rows in iter_slices(texts)
        ]
        return cls(len(texts), *np.concatenate(parts, axis=1))

    def only(self, word_ids: np.ndarray) -> "_Sample":
        """Return the sample restricted to the vocabulary indexes ``word_ids``, which must be sorted."""
        mask = np.isin(self.words, word_ids)
        return _Sample(
            self.size, self.texts[mask], np.searchsorted(word_ids, self.words[mask])
        )

    def thinned(self, keep_prob: float = 0.35, n_copies: int = 10) -> "_Sample":
        """Return copies of the texts with random word dropout, so that each word must be predictive on its own."""
        copy_ids, entry_ids = np.nonzero(
            np.random.default_rng(0).random((n_copies, len(self.words))) < keep_prob
        )
        return _Sample(
            self.size * n_copies,
            self.texts[entry_ids] + copy_ids * self.size,
            self.words[entry_ids],
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Score each text. ``weights`` has one entry per word, followed by the intercept."""
        return sigmoid(
            np.bincount(self.texts, weights[self.words], self.size) + weights[-1]
        )

    def mean_score(self, weights: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean score (the sigmoid loss when all texts are labeled non-toxic) and its gradient."""
        scores = self.scores(weights)
        logit_grads = scores * (1 - scores) / self.size
        return scores.mean(), np.append(
            np.bincount(self.words, logit_grads[self.texts], len(weights) - 1),
            logit_grads.sum(),
        )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return the distinct texts with their hash as ``draw``. Only possible duplicates have their text shuffled."""
    texts = docs.select(text_bytes().alias("text")).withColumn("draw", xxhash64("text"))
    duplicate_hashes = stage(texts.groupBy("draw").count().filter("count > 1"))
    maybe_duplicate = BloomFilter.build(duplicate_hashes, col("draw")).may_contain(
        col("draw")
    )
    return texts.filter(~maybe_duplicate).union(
        texts.filter(maybe_duplicate).distinct()
    )


def _document_frequencies(
    texts: DataFrame, vocabulary: pa.Array
) -> tuple[np.ndarray, int]:
    """Return the document frequency of each vocabulary word and the total number of texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in slice_batches(batches):
            counts[:-1] += np.bincount(
                _term_presence(batch["text"], vocabulary)[1], minlength=len(vocabulary)
            )
            counts[-1] += len(batch)
        yield pa.record_batch(
            {"word": np.flatnonzero(counts), "n_texts": counts[counts > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_partition, "word bigint, n_texts bigint"
    )
    merged_counts = (
        partial_counts.groupBy("word").agg(F.sum("n_texts").alias("n_texts")).toArrow()
    )
    totals = np.zeros(len(vocabulary) + 1, np.int64)
    totals[merged_counts["word"].to_numpy()] = merged_counts["n_texts"].to_numpy()
    return totals[:-1], int(totals[-1])


def _select_predictive_words(
    toxic: _Sample, doc_freqs: np.ndarray, n_texts: int, prior: float, max_words: int
) -> np.ndarray:
    """Return the indexes of words significantly more frequent in toxic texts than in the corpus of ``n_texts``.

    A word's estimated precision must exceed ``_MIN_PRECISION``. The significance threshold grows with
    the vocabulary size to correct for multiple comparisons.
    """
    toxic_freqs = np.bincount(toxic.words, minlength=len(doc_freqs))
    expected_fraction = toxic.size / (toxic.size + n_texts)
    total_freqs = toxic_freqs + doc_freqs
    z_scores = (
        2
        * np.sqrt(total_freqs)
        * (
            np.arcsin(np.sqrt(toxic_freqs / (total_freqs + 1)))
            - np.arcsin(np.sqrt(expected_fraction))
        )
    )
    precision = prior * (toxic_freqs / toxic.size) / ((doc_freqs + 1) / n_texts)
    predictive_ids = np.flatnonzero(
        (precision > _MIN_PRECISION) & (z_scores > np.sqrt(np.log(len(doc_freqs) + 1)))
    )
    return np.sort(
        predictive_ids[np.argsort(-z_scores[predictive_ids], kind="stable")[:max_words]]
    )


def _minimise_risk(
    toxic: _Sample, unlabeled: _Sample, n_words: int, prior: float
) -> np.ndarray:
    """Minimize the PU risk with non-negative word weights, so that benign padding can't lower a text's score."""
    l2_penalty = np.append(np.full(n_words, _SHRINKAGE * prior / toxic.size), 0)

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        (toxic_mean, toxic_grad), (unlabeled_mean, unlabeled_grad) = toxic.mean_score(
            weights
        ), unlabeled.mean_score(weights)
        non_toxic_grad = (
            unlabeled_grad - prior * toxic_grad
            if unlabeled_mean > prior * toxic_mean
            else 0
        )
        return non_toxic_grad - prior * toxic_grad + l2_penalty * weights

    initial_weights = np.append(np.zeros(n_words), np.log(prior / (1 - prior)))
    lower_bounds = np.append(
        np.zeros(n_words), min(initial_weights[-1], _LOWEST_INTERCEPT)
    )
    return minimize_adam(
        compute_gradient, initial_weights, _TRAINING_STEPS, rate=0.2, floor=lower_bounds
    )


def _fit_averaged_weights(
    toxic: _Sample, texts: DataFrame, words: pa.Array, prior: float, n_blocks: int
) -> np.ndarray:
    """Hash-partition the texts into blocks, train a classifier on each and average them, weighted by block size."""

    def extract_word_ids(batch_texts: pa.Array) -> dict[str, pa.Array]:
        text_ids, word_ids = _term_presence(batch_texts, words)
        return {
            "words": to_list_array(
                word_ids, np.searchsorted(text_ids, np.arange(len(batch_texts) + 1))
            )
        }

    def train_block(block: pa.Table) -> pa.Table:
        word_lists = block.sort_by("draw")["words"].combine_chunks()
        unlabeled = _Sample(
            len(word_lists),
            word_lists.value_parent_indices().to_numpy(),
            word_lists.flatten().to_numpy(),
        )
        weights = _minimise_risk(
            toxic.thinned(), unlabeled.thinned(), len(words), prior
        )
        sizes = np.full(len(weights), len(word_lists))
        return pa.table(
            {"word": np.arange(len(weights)), "weight": weights, "n_texts": sizes}
        )

    features = texts.select(
        "draw",
        map_text_slices(extract_word_ids, "words array<int>")["words"].alias("words"),
    )
    bucketed = features.withColumn("block", pmod("draw", lit(n_blocks)))
    blocks = bucketed.repartition(parallelism(texts.sparkSession), "block").groupBy(
        "block"
    )
    block_weights = blocks.applyInArrow(
        train_block, "word bigint, weight double, n_texts bigint"
    )
    weighted_mean = F.round(F.sum(col("weight") * col("n_texts")) / F.sum("n_texts"), 9)
    return (
        block_weights.groupBy("word")
        .agg(weighted_mean.alias("weight"))
        .toArrow()
        .sort_by("word")["weight"]
        .to_numpy()
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over the presence of ``words``; the last entry in ``weights`` is the intercept."""

    words: pa.Array
    weights: np.ndarray


def estimate_toxic_prior(docs: DataFrame, labels: DataFrame) -> float:
    """Return the toxic fraction of the distinct texts in ``labels`` (``doc_id``, ``label``: 0 or 1), or 0 if none.

    A text is toxic if any of its duplicates is labeled toxic. Null labels and unmatched ids are ignored.
    """
    text_hashes = docs.select("doc_id", xxhash64(text_bytes()).alias("draw")).distinct()
    labeled = text_hashes.join(
        labels.select("doc_id", "label").dropna().distinct(), "doc_id"
    )
    return (
        labeled.groupBy("draw")
        .agg(F.max("label").alias("label"))
        .agg(avg("label"))
        .first()[0]
        or 0.0
    )


def fit_toxicity_model(
    docs: DataFrame,
    confirmed: DataFrame,
    prior: float,
    toxic_limit: SampleLimit = TOXIC_LIMIT,
    max_words: int = 5_000,
    block_entries: int = BLOCK_ENTRIES,
) -> ToxicityModel:
    """Fit a model on a bounded sample of ``confirmed`` toxic documents (``doc_id``), using all documents as unlabeled.

    Texts are deduplicated, so ``prior`` is the toxic fraction of distinct texts (:func:`estimate_toxic_prior`).
    The model uses at most ``max_words`` words. Null and duplicate ids are ignored. The result is independent
    of partitioning. If there are no confirmed documents, the model predicts the prior for every text.
    """
    prior = min(max(prior, 1e-6), 1 - 1e-6)
    examples, _ = sample_examples(
        docs, confirmed.select("doc_id", lit(1).alias("label")), toxic_limit
    )
    if not len(examples):
        return ToxicityModel(
            pa.array([], pa.large_binary()), np.log([prior / (1 - prior)])
        )

    vocabulary = pa.chunked_array(
        _extract_terms(examples[rows])[0].unique() for rows in iter_slices(examples)
    ).unique()
    toxic = _Sample.of(examples, vocabulary)
    texts = _deduplicate_texts(docs)
    doc_freqs, n_texts = _document_frequencies(texts, vocabulary)
    selected_ids = _select_predictive_words(toxic, doc_freqs, n_texts, prior, max_words)
    words = vocabulary.take(selected_ids)
    n_blocks = math.ceil((n_texts + doc_freqs[selected_ids].sum()) / block_entries)
    return ToxicityModel(
        words,
        _fit_averaged_weights(toxic.only(selected_ids), texts, words, prior, n_blocks),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` between 0 and 1, overwriting any existing column of that name.

    Each predictive word counts once, regardless of its position or the text length. Null and empty
    texts get the minimum score, and identical texts get identical scores.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray]:
        return {"score": _Sample.of(texts, model.words).scores(model.weights)}

    return with_struct_fields(docs, map_text_slices(score_batch, "score double"))

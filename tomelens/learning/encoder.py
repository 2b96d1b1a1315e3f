"""Encode text as the mean embedding of its in-vocabulary words, weighted by term frequency."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    array_size,
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    zip_with,
)

from tomelens.functions.titles import words
from tomelens.learning.arrays import to_list_array, to_matrix
from tomelens.operators.relational import lookup

MAX_BROADCAST_BYTES = 128 * 2**20


class Vocabulary(NamedTuple):
    """In-memory word vectors for a task. ``dimensions`` has one row per dimension and one column per word."""

    words: pa.Array
    dimensions: np.ndarray

    @classmethod
    def of(cls, word_vectors: pa.Table) -> "Vocabulary":
        sorted_vectors = word_vectors.sort_by("word")
        return cls(
            sorted_vectors["word"].combine_chunks(),
            np.ascontiguousarray(to_matrix(sorted_vectors["embedding"]).T),
        )

    def mean_vectors(self, token_lists: pa.ListArray) -> pa.ListArray:
        """Return the mean embedding of each token list.

        Embeddings are summed in a fixed order so that token order cannot affect floating-point rounding.
        """
        word_idx = (
            pc.index_in(token_lists.flatten(), self.words).fill_null(-1).to_numpy()
        )
        row_idx = np.repeat(
            np.arange(len(token_lists)),
            token_lists.value_lengths().fill_null(0).to_numpy(),
        )
        row_idx, word_idx = np.divmod(
            np.sort((row_idx * len(self.words) + word_idx)[word_idx >= 0]),
            max(len(self.words), 1),
        )
        counts = np.bincount(row_idx, minlength=len(token_lists))
        has_known_words = counts > 0
        sums = [
            np.bincount(row_idx, dimension[word_idx], len(token_lists))[has_known_words]
            for dimension in self.dimensions
        ]
        means = (
            np.array(sums).reshape(len(sums), has_known_words.sum())
            / counts[has_known_words]
        )
        return to_list_array(means.T.ravel(), has_known_words * len(sums))


class WordEncoder:
    """Encodes text using a lookup table of ``word`` and ``embedding``.

    A vocabulary of up to ``max_broadcast_bytes`` is broadcast to avoid a shuffle. A larger one is
    joined to the tokenized text instead.
    """

    def __init__(
        self, word_vectors: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ):
        self._word_vectors = word_vectors.select("word", "embedding")
        embedding_dim = array_size("embedding")
        stats = word_vectors.agg(
            F.max(embedding_dim), F.sum(octet_length("word") + 8 * embedding_dim)
        ).first()
        self.width, size_bytes = (value or 0 for value in stats)
        self._broadcast = None
        if size_bytes <= max_broadcast_bytes:
            vocabulary = Vocabulary.of(self._word_vectors.toArrow())
            self._broadcast = word_vectors.sparkSession.sparkContext.broadcast(
                tuple(vocabulary)
            )

    def encode(self, df: DataFrame, text_col: str = "title") -> DataFrame:
        """Add a ``vector`` column encoding the full text in ``text_col``, or null if no word is in the vocabulary."""
        if self._broadcast is None:
            return self._encode_by_join(df, text_col)
        broadcast = self._broadcast

        @arrow_udf("array<double>")
        def mean_vector(token_lists: pa.Array) -> pa.Array:
            return Vocabulary(*broadcast.value).mean_vectors(token_lists)

        return df.withColumn("vector", mean_vector(words(text_col)))

    def _encode_by_join(self, df: DataFrame, text_col: str) -> DataFrame:
        keyed_df = df.withColumn("_text_key", unhex(sha2(text_col, 256)))
        distinct_texts_df = keyed_df.select("_text_key", text_col).distinct()
        tokens_df = distinct_texts_df.select(
            "_text_key", explode(words(text_col)).alias("word")
        )

        def add_weighted_embedding(acc: Column, term: Column) -> Column:
            term_freq = term["count"].cast("double")
            return zip_with(
                acc,
                term["embedding"],
                lambda partial_sum, x: partial_sum + term_freq * x,
            )

        # Sort each text's distinct words so that the floating-point sum is deterministic.
        terms = sort_array(collect_list(struct("word", "count", "embedding")))
        sums = aggregate(
            "terms", array_repeat(lit(0.0), self.width), add_weighted_embedding
        )
        vectors_df = (
            lookup(
                tokens_df.groupBy("_text_key", "word").count(),
                self._word_vectors,
                "word",
                "inner",
            )
            .groupBy("_text_key")
            .agg(terms.alias("terms"), F.sum("count").alias("known"))
            .select(
                "_text_key",
                transform(sums, lambda total: total / col("known")).alias("vector"),
            )
        )
        return lookup(keyed_df, vectors_df, "_text_key").select(*df.columns, "vector")

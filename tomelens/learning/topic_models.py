"""Pluggable models that score titles against candidate topics."""

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tomelens.defaults import TOPICS
from tomelens.learning.arrays import not_null_mask, softmax, to_list_array, to_matrix
from tomelens.learning.encoder import WordEncoder
from tomelens.operators.pages import distinct_titles
from tomelens.operators.relational import lookup
from tomelens.session import parallelism
from tomelens.storage import stage

MAX_TOPICS = 1_000
_TOPICS_TYPE = "array<struct<label: string, score: double>>"

# Takes titles and candidate labels; returns one score per title and label, in input order.
Classifier = Callable[[list[str], list[str]], Sequence[Sequence[float]]]


class TopicModel(Protocol):
    def rank(self, titles: DataFrame, k: int) -> DataFrame:
        """Add ``topics``: the ``label`` and ``score`` of each title's top ``k`` topics, or null if it can't be scored."""


def _top_k_topics(scores: np.ndarray, labels: Sequence[str], k: int) -> pa.ListArray:
    """Return the top ``k`` labels per row, breaking ties by label order; null for rows with a non-finite score."""
    is_scored = np.isfinite(scores).all(axis=1)
    top_k = np.argsort(-scores[is_scored], axis=1, kind="stable")[:, :k]
    columns = [
        pa.array(labels, pa.string()).take(top_k.ravel()),
        np.take_along_axis(scores[is_scored], top_k, 1).ravel(),
    ]
    return to_list_array(
        pa.StructArray.from_arrays(columns, ["label", "score"]),
        is_scored * top_k.shape[1],
    )


def collect_topics(topics: DataFrame, max_topics: int = MAX_TOPICS) -> pa.Table:
    """Collect the topics into a table sorted by ``label``. Its size is checked because it is sent to every task."""
    table = topics.limit(max_topics + 1).toArrow()
    if len(table) > max_topics:
        raise ValueError(f"there are more than max_topics={max_topics} topics")
    return table.sort_by("label")


def linear_scores(
    vectors: pa.Array, weights: np.ndarray, bias: np.ndarray | float = 0.0
) -> np.ndarray:
    """Compute ``softmax(weights @ vector + bias)`` for each vector; NaN for null vectors.

    ``einsum`` keeps scores deterministic, whereas a BLAS product may vary with a row's position in the batch.
    """
    not_null = not_null_mask(vectors)
    scores = np.full((len(vectors), len(weights)), np.nan)
    if not_null.any() and len(weights):
        scores[not_null] = softmax(
            np.einsum("td,ld->tl", to_matrix(vectors), weights) + bias
        )
    return scores


class LinearTopicModel:
    """Score topics by softmax over the dot product of each ``embedding`` and the title vector, plus an optional ``bias``.

    This is a zero-shot model when the topics are embedded in the same space as the word vectors.
    """

    def __init__(
        self, encoder: WordEncoder, topics: DataFrame, max_topics: int = MAX_TOPICS
    ):
        self.encoder = encoder
        self.topics = collect_topics(topics, max_topics)

    def rank(self, titles: DataFrame, k: int) -> DataFrame:
        labels = self.topics["label"].to_pylist()
        weights = to_matrix(self.topics["embedding"])
        bias = (
            self.topics["bias"].to_numpy()
            if "bias" in self.topics.column_names
            else 0.0
        )

        @arrow_udf(_TOPICS_TYPE)
        def predict_topics(vectors: pa.Array) -> pa.Array:
            return _top_k_topics(linear_scores(vectors, weights, bias), labels, k)

        return (
            self.encoder.encode(titles)
            .withColumn("topics", predict_topics("vector"))
            .drop("vector")
        )


def _classify_with_bisection(
    classifier: Classifier, titles: list[str], labels: list[str]
) -> np.ndarray:
    """Score a batch of titles. On failure, bisect it recursively so that only the failing titles get NaN."""
    try:
        return np.asarray(classifier(titles, labels), dtype=np.float64).reshape(
            len(titles), len(labels)
        )
    except Exception as error:
        if len(titles) == 1:
            logging.getLogger(__name__).warning("cannot score %r: %s", titles[0], error)
            return np.full((1, len(labels)), np.nan)
    middle = len(titles) // 2
    return np.vstack(
        [
            _classify_with_bisection(classifier, half, labels)
            for half in (titles[:middle], titles[middle:])
        ]
    )


@dataclass(frozen=True)
class PretrainedTopicModel:
    """Run batch inference on distinct titles with an expensive zero-shot classifier, loaded once per task.

    Titles that the classifier fails on are left unscored; a model load error fails the job.
    """

    load: Callable[[], Classifier]
    labels: Sequence[str] = TOPICS
    batch_size: int = 256

    def rank(self, titles: DataFrame, k: int) -> DataFrame:
        load_classifier = self.load
        labels = sorted(self.labels)
        batch_size = self.batch_size

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            classifier = None
            for batch in batches:
                classifier = classifier or load_classifier()
                for start in range(0, len(batch), batch_size):
                    minibatch = batch.slice(start, batch_size)
                    scores = _classify_with_bisection(
                        classifier, minibatch["title"].to_pylist(), labels
                    )
                    yield minibatch.append_column(
                        "topics", _top_k_topics(scores, labels, k)
                    )

        repartitioned = distinct_titles(titles).repartition(
            parallelism(titles.sparkSession), "title"
        )
        scored = stage(
            repartitioned.mapInArrow(
                score_batches, f"title string, topics {_TOPICS_TYPE}"
            )
        )
        return lookup(titles, scored, "title").select(*titles.columns, "topics")

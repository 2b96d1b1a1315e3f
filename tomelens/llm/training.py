"""Utilities for drawing bounded training samples and fitting small models."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, crc32, length, lit, xxhash64

from tomelens.llm.frames import text_bytes
from tomelens.operators.relational import top_per_key
from tomelens.session import fallback_settings


@dataclass(frozen=True)
class SampleLimit:
    """Maximum text count and total byte size of a training sample. Texts are never truncated to fit."""

    texts: int
    total_bytes: int = 32 * 2**20


def held_out(doc_id: Column, folds: int = 5) -> Column:
    """Return whether a document is in the holdout set; false for null ids."""
    return coalesce(
        crc32(doc_id.cast("string").cast("binary")) % folds == 0, lit(False)
    )


def _sample_round_robin(candidates: DataFrame, max_rows: int) -> pa.Table:
    """Select up to ``max_rows`` candidates in round-robin order across labels."""
    # If the limit exceeds this threshold, Spark shuffles all rows for a label to one task before applying it.
    with fallback_settings(
        candidates.sparkSession,
        {"spark.sql.optimizer.windowGroupLimitThreshold": max_rows},
    ):
        ranked = top_per_key(candidates, ["label"], ["draw", "size"], max_rows)
        return ranked.orderBy("rank", "size", "label").limit(max_rows).toArrow()


def sample_examples(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit, per_label: bool = False
) -> tuple[pa.Array, list]:
    """Return a sample of texts and their labels, given ``labels`` (``doc_id``, ``label``).

    Sampling is based on the text hash, so it is independent of partitioning. Duplicates with the
    same label count once, and null labels are ignored. Only sampled texts are shuffled or collected.
    With ``per_label``, the sample is balanced across labels, and a rare label's unused quota goes to the others.
    """
    texts = docs.withColumn("text", text_bytes())
    key_columns = [xxhash64("text").alias("draw"), length("text").alias("size")]
    valid_labels = labels.select("doc_id", "label").dropna().distinct()
    candidates = (
        texts.select("doc_id", *key_columns)
        .distinct()
        .join(valid_labels, "doc_id")
        .drop("doc_id")
    )
    eligible = candidates.filter(col("size") <= limit.total_bytes).distinct()
    if per_label:
        sample = _sample_round_robin(eligible, limit.texts)
    else:
        sample = eligible.orderBy("draw", "size", "label").limit(limit.texts).toArrow()
    sample = sample.filter(np.cumsum(sample["size"].to_numpy()) <= limit.total_bytes)

    sample_keys = broadcast(
        docs.sparkSession.createDataFrame(sample.select(["draw", "size"]))
    )
    sample_texts = (
        texts.select(*key_columns, "text")
        .join(sample_keys, ["draw", "size"], "semi")
        .distinct()
        .toArrow()
    )
    text_by_hash = dict(
        zip(sample_texts["draw"].to_pylist(), sample_texts["text"].to_pylist())
    )
    return (
        pa.array(
            [text_by_hash[text_hash] for text_hash in sample["draw"].to_pylist()],
            pa.binary(),
        ),
        sample["label"].to_pylist(),
    )


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def minimize_adam(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    steps: int,
    rate: float,
    floor: np.ndarray | float = -np.inf,
) -> np.ndarray:
    """Run Adam with linear learning rate decay to zero, clipping the parameters to the lower bound ``floor``."""
    params = initial_params
    first_moment = np.zeros_like(initial_params)
    second_moment = np.zeros_like(initial_params)
    for step in range(1, steps + 1):
        grad = gradient_fn(params)
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * grad**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        params = np.maximum(params - rate * (1 - (step - 1) / steps) * direction, floor)
    return params

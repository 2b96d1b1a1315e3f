"""Resample a corpus to target domain weights using soft domain assignments.

A classifier gives each document a posterior over the domains, so its tokens count towards several
of them. Projected gradient descent then fits a sampling rate for every document (its expected number
of copies in the mix) such that the expected token count of each domain meets its target.
"""

import logging
import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    arrow_udf,
    col,
    element_at,
    explode,
    floor,
    lit,
    map_from_arrays,
    sequence,
    shiftrightunsigned,
    when,
    xxhash64,
)

from tomelens.llm.frames import (
    TEXT_KEY,
    join_on_text_key,
    stage,
    text_bytes,
    text_key,
    with_struct_fields,
)
from tomelens.llm.training import SampleLimit, minimize_adam, sample_examples
from tomelens.llm.words import (
    SPACED,
    Words,
    to_list_array,
    offsets_to_segment_ids,
    map_text_slices,
    raw_bytes,
    iter_slices,
)

TRAINING_LIMIT = SampleLimit(texts=4_000)

_FEATURE_BITS = 10
_log = logging.getLogger(__name__)


def _trigram_profiles(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text: square roots of its hashed byte trigram frequencies, plus a bias term."""
    data, offsets = raw_bytes(texts)
    lowercased = np.frombuffer(data.tobytes().lower(), np.uint8).astype(np.uint32)
    text_ids = offsets_to_segment_ids(offsets)
    trigrams = lowercased[:-2] << 16 | lowercased[1:-1] << 8 | lowercased[2:]
    flat_indices = (
        text_ids[2:] << _FEATURE_BITS
        | trigrams * np.uint32(0x9E3779B1) >> 32 - _FEATURE_BITS
    )
    counts = np.bincount(
        flat_indices[text_ids[:-2] == text_ids[2:]],
        minlength=len(texts) << _FEATURE_BITS,
    )
    counts = counts.reshape(len(texts), -1)
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return np.column_stack([np.sqrt(frequencies), np.ones(len(texts))])


def _softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class DomainModel:
    """Softmax regression on byte trigrams, with one column of ``weights`` per domain."""

    domains: tuple[str, ...]
    weights: np.ndarray

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        return _softmax(_trigram_profiles(texts) @ self.weights)


def fit_domain_model(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = TRAINING_LIMIT
) -> DomainModel:
    """Fit a classifier on a bounded sample of the documents in ``labels`` (``doc_id``, ``label``: the domain name).

    The sample is stratified by label so that rare domains are represented. Null labels are ignored.
    If there are no labels, the model has a single domain, ``unknown``.
    """
    texts, sample_labels = sample_examples(
        docs,
        labels.withColumn("label", col("label").cast("string")),
        limit,
        per_label=True,
    )
    if not sample_labels:
        return DomainModel(("unknown",), np.zeros((2**_FEATURE_BITS + 1, 1)))
    domains, label_indices = np.unique(
        np.array(sample_labels, object), return_inverse=True
    )
    features = np.concatenate(
        [_trigram_profiles(texts[rows]) for rows in iter_slices(texts)],
        dtype=np.float32,
    )
    one_hot = np.eye(len(domains), dtype=np.float32)[label_indices]

    def gradient(weights: np.ndarray) -> np.ndarray:
        return (
            features.T @ (_softmax(features @ weights) - one_hot) / len(one_hot)
            + 1e-5 * weights
        )

    initial_weights = np.zeros((features.shape[1], len(domains)), np.float32)
    return DomainModel(
        tuple(domains), minimize_adam(gradient, initial_weights, steps=80, rate=0.3)
    )


def _compute_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Return ``n_tokens``, ``posteriors`` and ``mass`` (tokens summed over all its rows) for each distinct text."""

    def classify(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        posteriors = to_list_array(
            model.posteriors(texts).round(12).ravel(),
            np.arange(len(texts) + 1) * len(model.domains),
        )
        return {"n_tokens": Words.split(texts, SPACED).counts, "posteriors": posteriors}

    classified = with_struct_fields(
        docs.select("text"),
        map_text_slices(classify, "n_tokens bigint, posteriors array<double>"),
    )
    return classified.groupBy(text_key(), "n_tokens").agg(
        F.min("posteriors").alias("posteriors"), F.sum("n_tokens").alias("mass")
    )


def _to_matrix(posteriors: pa.Array) -> np.ndarray:
    return posteriors.flatten().to_numpy().reshape(len(posteriors), -1)


@dataclass(frozen=True)
class _GradientDescentState:
    """Step history of an accelerated projected gradient descent over all sampling rates.

    A document's gradient is its posterior times a vector shared by all documents. Tasks can therefore
    recompute rates from these vectors, so no step has to write or shuffle a table of rates.
    """

    start: float
    max_rate: float
    steps: tuple[np.ndarray, ...] = ()

    def replay(self, posteriors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the current rates and the lookahead point at which the next gradient is evaluated."""
        rates = lookahead = np.full(len(posteriors), min(self.start, self.max_rate))
        for iteration, step in enumerate(self.steps):
            prev_rates = rates
            rates = np.clip(lookahead - posteriors @ step, 0, self.max_rate)
            lookahead = rates + iteration / (iteration + 3) * (rates - prev_rates)
        return rates, lookahead

    def rate(self, posteriors: Column) -> Column:
        @arrow_udf("double")
        def replay_rates(values: pa.Array) -> pa.Array:
            return pa.array(self.replay(_to_matrix(values))[0].round(9))

        return replay_rates(posteriors)


def _domain_totals(
    memberships: DataFrame, state: _GradientDescentState, n_domains: int
) -> np.ndarray:
    """Sum tokens per domain. Rows are weighted by the current rates, the lookahead rates, then each domain's posterior."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2 + n_domains, n_domains))
        for batch in batches:
            posteriors = _to_matrix(batch["posteriors"])
            totals += (
                np.vstack([*state.replay(posteriors), posteriors.T])
                * batch["mass"].to_numpy()
            ) @ posteriors
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    partial_sums = memberships.select("posteriors", "mass").mapInArrow(
        sum_partition, "cell bigint, total double"
    )
    totals = np.zeros((2 + n_domains, n_domains))
    for cell, total in partial_sums.groupBy("cell").sum("total").collect():
        totals.flat[cell] = total
    return totals


def _fit_rates(
    memberships: DataFrame,
    target_shares: np.ndarray,
    state: _GradientDescentState,
    tolerance: float,
    max_steps: int,
) -> _GradientDescentState:
    """Minimize the squared residuals until the targets are met, the totals converge or ``max_steps`` is reached.

    Residuals are weighted by the inverse of the domain overlap matrix. That makes 1 the right step
    size, and a single step suffices if no rate reaches a bound.
    """
    totals, lookahead, *overlap = _domain_totals(memberships, state, len(target_shares))
    token_budget = state.start * np.sum(overlap)
    target_totals = token_budget * target_shares
    preconditioner = np.linalg.pinv(overlap, rcond=1e-9, hermitian=True)
    for _ in range(max_steps):
        if np.abs(totals - target_totals).max() <= tolerance * token_budget:
            break
        state = replace(
            state, steps=(*state.steps, preconditioner @ (lookahead - target_totals))
        )
        prev_totals, (totals, lookahead, *_) = totals, _domain_totals(
            memberships, state, len(target_shares)
        )
        if (
            max(np.abs(totals - prev_totals).max(), np.abs(lookahead - totals).max())
            <= tolerance * token_budget / 100
        ):
            break
    if (
        max_residual := np.abs(totals - target_totals).max()
    ) > tolerance * token_budget:
        _log.warning(
            "the mix misses a target by %.2f%% of its tokens",
            100 * max_residual / token_budget,
        )
    return state


def compute_mixing_rates(
    docs: DataFrame,
    model: DomainModel,
    targets: Mapping[str, float],
    size: float = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 1e-4,
    max_steps: int = 60,
    seed: int = 0,
) -> DataFrame:
    """Add ``n_tokens``, ``posteriors``, the most likely ``domain``, the sampling ``rate`` and ``copies`` (the rounded rate).

    The token budget is ``size`` times the corpus's whitespace-delimited token count. ``targets`` are
    relative weights of the model's domains: omitted domains get weight 0, and if all are 0, the mix is
    uniform. Targets for domains unknown to the model are ignored with a warning. Rates are unbounded
    unless ``max_rate`` is set. Infeasible targets are approximated, with a warning.

    Rates are rounded stochastically using a hash of ``doc_id``, text and ``seed``, so duplicate rows
    get the same result and reruns are deterministic. Null and empty texts get rate 0. Ties between
    domains are broken by name. Output columns overwrite existing columns of the same name.
    """
    if min(targets.values(), default=0) < 0 or size <= 0 or max_rate <= 0:
        raise ValueError(
            "targets must not be negative; size and max_rate must be positive"
        )
    if unknown_domains := sorted(
        domain
        for domain, weight in targets.items()
        if weight and domain not in model.domains
    ):
        _log.warning(
            "the mix leaves out the targets of domains that the model lacks: %s",
            ", ".join(unknown_domains),
        )
    weights = np.array([targets.get(domain, 0.0) for domain in model.domains])
    target_shares = (
        weights / weights.sum()
        if weights.any()
        else np.full(len(weights), 1 / len(weights))
    )
    memberships = stage(_compute_domain_posteriors(docs, model))
    state = _fit_rates(
        memberships,
        target_shares,
        _GradientDescentState(float(size), float(max_rate)),
        tolerance,
        max_steps,
    )

    domains = lit(list(model.domains))
    posteriors = col("posteriors")
    text_rates = memberships.select(
        TEXT_KEY,
        "n_tokens",
        map_from_arrays(domains, posteriors).alias("posteriors"),
        element_at(
            domains, array_position(posteriors, array_max(posteriors)).cast("int")
        ).alias("domain"),
        when(col("n_tokens") > 0, state.rate(posteriors)).otherwise(0.0).alias("rate"),
    )
    uniform_draw = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_bytes()), 11) / 2**53
    )
    docs_with_rates = join_on_text_key(
        docs.withColumn("copies", uniform_draw), text_rates
    )
    return docs_with_rates.withColumn("copies", floor(col("rate") + col("copies")))


def resample_documents(docs_with_rates: DataFrame) -> DataFrame:
    """Repeat each row from :func:`compute_mixing_rates` ``copies`` times, adding a 1-based ``copy`` index."""
    return docs_with_rates.filter("copies > 0").withColumn(
        "copy", explode(sequence(lit(1), "copies"))
    )

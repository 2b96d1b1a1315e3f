"""A line-level quality classifier that uses neighboring lines as context.

A conditional random field labels each line of a text as good or bad. The text's score is the
length-weighted mean of the line probabilities, i.e. the expected fraction of good content.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tomelens.llm.crf import ChainField
from tomelens.llm.frames import with_struct_fields
from tomelens.llm.training import SampleLimit, sample_examples
from tomelens.llm.words import (
    SPACED_LOWER,
    Words,
    to_list_array,
    sizes_to_offsets,
    offsets_to_segment_ids,
    map_text_slices,
    raw_bytes,
    splitmix64,
    iter_slices,
)

TRAINING_LIMIT = SampleLimit(texts=5_000)

# Character classes for the per-line byte histogram. Any other byte counts as a symbol (class 0).
_BYTE_CLASSES = (
    string.ascii_lowercase.encode() + bytes(range(128, 256)),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    string.whitespace.encode(),
    b".,;:'\"()-",
)
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES, 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)


def _is_duplicate_in_scope(hashes: np.ndarray, scope_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their scope."""
    keys = hashes.view(np.uint64) + splitmix64(scope_ids.astype(np.uint64))
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1


def _true_fractions(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the fraction of true flags in each segment, or 0 for an empty segment."""
    return np.diff(sizes_to_offsets(flags)[bounds]) / np.maximum(np.diff(bounds), 1)


def line_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the per-line feature matrix, line sizes in bytes including the newline, and each text's line offsets."""
    lines_per_text = pc.split_pattern(texts, b"\n")
    lines = lines_per_text.flatten()
    bounds = sizes_to_offsets(lines_per_text.value_lengths().to_numpy())
    line_to_text = offsets_to_segment_ids(bounds)

    data, byte_bounds = raw_bytes(lines)
    sizes = np.diff(byte_bounds)
    n_classes = len(_BYTE_CLASSES) + 1
    class_counts = np.bincount(
        offsets_to_segment_ids(byte_bounds) * n_classes + _BYTE_TO_CLASS[data],
        minlength=len(lines) * n_classes,
    )
    last_byte = np.append(data, np.uint8(0))[byte_bounds[1:] - 1]

    words = Words.split(lines, SPACED_LOWER)
    trigrams, trigram_bounds = words.shingles(3)
    trigram_to_line = offsets_to_segment_ids(trigram_bounds)
    text_word_counts = np.diff(words.bounds[bounds])[line_to_text]
    features = np.column_stack(
        [
            np.ones(len(lines)),
            np.sqrt(
                class_counts.reshape(-1, n_classes) / np.maximum(sizes, 1)[:, None]
            ),
            np.log1p(sizes) / 5,
            np.log1p(sizes / np.maximum(words.counts, 1)) / 2,
            np.isin(last_byte, list(b".!?")) & (sizes > 0),
            _true_fractions(
                _is_duplicate_in_scope(trigrams, trigram_to_line), trigram_bounds
            ),
            _true_fractions(
                _is_duplicate_in_scope(trigrams, line_to_text[trigram_to_line]),
                trigram_bounds,
            ),
            np.exp(-words.counts / 4),
            np.exp(-text_word_counts / 8),
            np.exp(-text_word_counts / 32),
        ]
    )
    return features, sizes + 1, bounds


def fit_line_model(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit = TRAINING_LIMIT
) -> ChainField:
    """Fit the CRF on a bounded sample of the documents in ``labels`` (``doc_id``, ``label``: 1 good, 0 bad).

    Lines inherit their document's label. Null labels are ignored, and a document with both labels
    is an example of both classes. With no labels, the model scores everything 0.5.
    """
    texts, doc_labels = sample_examples(docs, labels, limit)
    batches = [line_features(texts[rows]) for rows in iter_slices(texts)] or [
        line_features(texts)
    ]
    features = np.concatenate([features for features, _, _ in batches])
    n_lines = np.concatenate([np.diff(bounds) for _, _, bounds in batches])
    return ChainField.fit(
        features,
        np.repeat(np.equal(doc_labels, 1).astype(int), n_lines),
        sizes_to_offsets(n_lines),
    )


def score_lines(docs: DataFrame, model: ChainField) -> DataFrame:
    """Add ``line_scores`` (the probability that each line is good) and ``score`` (their length-weighted mean).

    A null or empty text is scored as one empty line. Each text is one sequence, regardless of length.
    Identical texts get identical scores. Output columns overwrite existing columns of the same name.
    """

    def score_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        features, sizes, bounds = line_features(texts)
        line_scores = model.marginals(features, bounds)
        doc_scores = np.add.reduceat(
            line_scores * sizes, bounds[:-1]
        ) / np.add.reduceat(sizes, bounds[:-1])
        return {
            "score": doc_scores.round(9),
            "line_scores": to_list_array(line_scores.astype(np.float32), bounds),
        }

    return with_struct_fields(
        docs, map_text_slices(score_batch, "score double, line_scores array<float>")
    )

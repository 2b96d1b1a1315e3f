"""Detect license notices by looking up their rarest words in a positional inverted index.

Each key phrase of a template is indexed by its words with the highest inverse document frequency
(IDF). Candidate start positions are the intersection of those words' posting lists, shifted by
their offsets. Candidates are verified word by word, and a template matches where all its key
phrases occur with roughly the same spacing as in the notice.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tomelens.llm.frames import text_bytes, with_struct_fields
from tomelens.llm.license_templates import TEMPLATES, Template
from tomelens.llm.words import (
    ALPHANUMERIC_LOWER,
    Words,
    to_list_array,
    map_text_slices,
    slice_batches,
)

_INDEXED_WORDS_PER_PHRASE = 2
_RESULT_SCHEMA = "n_words bigint, licenses array<struct<template:int,label:string,word:bigint,score:double>>"


class _Postings:
    """A positional index of template words in a batch of texts. Positions are word offsets across the whole batch."""

    def __init__(self, texts: pa.Array, vocabulary: pa.Array):
        words = Words.split(texts, ALPHANUMERIC_LOWER)
        self.bounds = words.bounds
        self.codes = pc.index_in(words.values, vocabulary).fill_null(-1).to_numpy()
        in_vocab_positions = np.flatnonzero(self.codes >= 0)
        self._places = in_vocab_positions[
            np.argsort(self.codes[in_vocab_positions], kind="stable")
        ]
        self._cuts = np.searchsorted(
            self.codes[self._places], np.arange(len(vocabulary) + 1)
        )

    def of(self, term_id: int) -> np.ndarray:
        return self._places[self._cuts[term_id] : self._cuts[term_id + 1]]

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def phrase_starts(self, phrase: np.ndarray, idf: np.ndarray) -> np.ndarray:
        rarest_offsets = np.argsort(-idf[phrase], kind="stable")[
            :_INDEXED_WORDS_PER_PHRASE
        ]
        starts = reduce(
            np.intersect1d,
            (self.of(phrase[offset]) - offset for offset in rarest_offsets),
        )
        starts = starts[self.text_at(starts) == self.text_at(starts + len(phrase) - 1)]
        for offset, term_id in enumerate(phrase):
            starts = starts[self.codes[starts + offset] == term_id]
        return starts

    def any_within(
        self,
        positions: np.ndarray,
        texts: np.ndarray,
        first: np.ndarray,
        last: np.ndarray,
    ) -> np.ndarray:
        """Check whether each text contains any of the sorted ``positions`` from ``first`` to ``last``, inclusive."""
        low = np.maximum(first, self.bounds[texts])
        high = np.minimum(last + 1, self.bounds[texts + 1])
        return np.searchsorted(positions, high) > np.searchsorted(positions, low)


@dataclass(frozen=True)
class _CompiledTemplate:
    """A template encoded as vocabulary term ids, with a slice for each key phrase."""

    codes: np.ndarray
    phrases: tuple[slice, ...]

    def find(
        self, postings: _Postings, idf: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position of the first key phrase and the score for each match."""
        anchor, *other_phrases = self.phrases
        starts = postings.phrase_starts(self.codes[anchor], idf)
        if not len(starts):
            return starts, np.zeros(0)
        for phrase in other_phrases:
            actual = postings.phrase_starts(self.codes[phrase], idf)
            expected = starts + phrase.start - anchor.start
            starts = starts[
                postings.any_within(
                    actual, postings.text_at(starts), expected - slop, expected + slop
                )
            ]
        notice_starts = starts - anchor.start
        unique_term_ids = np.unique(self.codes)
        window = (
            postings.text_at(starts),
            notice_starts - slop,
            notice_starts + len(self.codes) - 1 + slop,
        )
        matched_idf = sum(
            idf[term_id] * postings.any_within(postings.of(term_id), *window)
            for term_id in unique_term_ids
        )
        return starts, (matched_idf / idf[unique_term_ids].sum()).round(9)


def _compile_templates(
    templates: Sequence[Template],
) -> tuple[pa.Array, list[_CompiledTemplate]]:
    """Return the shared vocabulary and the templates encoded against it."""
    notices = [
        Words.split(pa.array(re.split(r"[\[\]]", notice)), ALPHANUMERIC_LOWER)
        for _, notice in templates
    ]
    if not notices or not all(
        len(parts.counts) > 1 and parts.counts[1::2].all() for parts in notices
    ):
        raise ValueError(
            "give at least one template, each with its key phrases in square brackets"
        )
    vocabulary = pa.concat_arrays([parts.values for parts in notices]).unique()
    return vocabulary, [
        _CompiledTemplate(
            pc.index_in(parts.values, vocabulary).to_numpy(),
            tuple(map(slice, parts.bounds[1::2], parts.bounds[2::2])),
        )
        for parts in notices
    ]


def _compute_idf(docs: DataFrame, vocabulary: pa.Array) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each vocabulary word over all documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in slice_batches(batches):
            postings = _Postings(batch["text"], vocabulary)
            cumulative_counts = (
                np.searchsorted(postings.of(term_id), postings.bounds)
                for term_id in range(len(vocabulary))
            )
            totals += [
                *(np.count_nonzero(np.diff(counts)) for counts in cumulative_counts),
                len(batch),
            ]
        yield pa.record_batch({"code": np.arange(len(totals)), "texts": totals})

    partial_counts = docs.select(text_bytes().alias("text")).mapInArrow(
        count_partition, "code bigint, texts bigint"
    )
    totals = dict(partial_counts.groupBy("code").sum("texts").collect())
    *doc_frequencies, n_texts = (
        totals.get(term_id, 0) for term_id in range(len(vocabulary) + 1)
    )
    return 1 + np.log((1 + n_texts) / (1 + np.array(doc_frequencies)))


def scan_licenses(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES, slop: int = 4
) -> DataFrame:
    """Add ``n_words`` and ``licenses`` (all matches, in text order). Scans the corpus twice without shuffling text.

    Each match has its ``template`` index, its ``label``, the zero-based ``word`` position of its first
    key phrase, and a ``score``: the IDF-weighted fraction of the notice's words found around it.
    Later key phrases may be shifted by up to ``slop`` words. Matching ignores ASCII case and punctuation.

    Null and empty texts have no words or matches. Matches at the same position are in template order.
    Duplicate rows get identical results. Output columns overwrite existing columns of the same name.
    """
    vocabulary, patterns = _compile_templates(templates)
    idf = _compute_idf(docs, vocabulary)
    labels = pa.array([template.label for template in templates])

    def scan_batch(texts: pa.Array) -> dict[str, np.ndarray | pa.Array]:
        postings = _Postings(texts, vocabulary)
        starts, scores = zip(
            *(pattern.find(postings, idf, slop) for pattern in patterns)
        )
        order = np.argsort(np.concatenate(starts), kind="stable")
        template_idx = np.repeat(np.arange(len(patterns)), list(map(len, starts)))[
            order
        ]
        positions = np.concatenate(starts)[order]
        matches = {
            "template": template_idx,
            "label": labels.take(template_idx),
            "word": positions - postings.bounds[postings.text_at(positions)],
            "score": np.concatenate(scores)[order],
        }
        return {
            "n_words": np.diff(postings.bounds),
            "licenses": to_list_array(
                pa.record_batch(matches).to_struct_array(),
                np.searchsorted(positions, postings.bounds),
            ),
        }

    return with_struct_fields(docs, map_text_slices(scan_batch, _RESULT_SCHEMA))

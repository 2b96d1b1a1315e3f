"""Batches of texts as arrays of bytes, words and shingles, for use inside tasks."""

import string
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tomelens.llm.frames import text_bytes

# Working arrays are tens of times larger than their texts, so batches are worked off in slices.
SLICE_BYTES = 2 * 2**20
_SLICE_ROWS = 2048


def _build_translation_table(separators: str, fold_case: bool) -> bytes:
    """A translation table that turns the separators into blanks, and perhaps A-Z into a-z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


SPACED = _build_translation_table(string.whitespace, fold_case=False)
SPACED_LOWER = _build_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC_LOWER = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), fold_case=True
)


def raw_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null texts end to end, and the bounds of each text in them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of the given sizes start when laid end to end, followed by their total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(bounds: np.ndarray) -> np.ndarray:
    """The number of the run that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """``arange(start, start + size)`` for every pair, end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive rows of at most ``max_bytes`` together; a longer text stands alone."""
    bounds = raw_bytes(texts)[1]
    start = 0
    while start < len(texts):
        fitting = (
            int(np.searchsorted(bounds, bounds[start] + max_bytes, side="right")) - 1
        )
        end = min(max(fitting, start + 1), start + _SLICE_ROWS)
        yield slice(start, end)
        start = end


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The batches, cut into slices by the size of their column ``text``."""
    for batch in batches:
        for rows in iter_slices(batch["text"], max_bytes):
            yield batch[rows]


def map_text_slices(
    compute: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]],
    fields: str,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """A struct of the declared ``fields``, which ``compute`` gives for each slice of the column ``text``."""
    schema = StructType.fromDDL(fields)
    layout = list(to_arrow_type(schema))

    def as_struct(columns: Mapping[str, np.ndarray | pa.Array]) -> pa.Array:
        return (
            pa.record_batch(dict(columns))
            .select(schema.names)
            .cast(pa.schema(layout))
            .to_struct_array()
        )

    @arrow_udf(schema)
    def describe_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [as_struct(compute(texts[rows])) for rows in iter_slices(texts, max_bytes)]
        )

    return describe_texts(text_bytes())


def splitmix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values, with the constants of SplitMix64."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """The words of several texts end to end. Those of text ``i`` lie between ``bounds[i]`` and ``bounds[i + 1]``."""

    values: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, rule: bytes) -> "Words":
        data, text_bounds = raw_bytes(texts)
        folded = data.tobytes().translate(rule)
        inside = np.frombuffer(b" " + folded + b" ", np.uint8) != ord(" ")
        before, after = inside[:-1], inside[1:]
        breaks = before != after
        breaks[text_bounds] = True
        starts = np.flatnonzero(breaks & after)
        ends = np.flatnonzero(breaks & before)
        buffers = [
            None,
            pa.py_buffer(sizes_to_offsets(ends - starts)),
            pa.py_buffer(folded.translate(None, b" ")),
        ]
        return cls(
            pa.Array.from_buffers(pa.large_binary(), len(starts), buffers),
            np.searchsorted(starts, text_bounds),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, the same in every process."""
        coded = self.values.dictionary_encode()
        distinct = pd.util.hash_array(
            coded.dictionary.to_numpy(zero_copy_only=False), categorize=False
        )
        return distinct[coded.indices.to_numpy()]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Signed hashes of all runs of ``width`` words in text order, and the bounds of each text in them.

        A text of fewer words, but not none, is one shingle.
        """
        hashes, counts = self.hashes(), self.counts
        state = np.zeros(len(hashes), np.uint64)
        whole = np.zeros(len(counts), np.uint64)
        for step in range(min(width, len(hashes))):
            growing = state[: len(hashes) - step]
            growing *= np.uint64(0x9E3779B97F4A7C15)
            growing += hashes[step:]
            complete = counts == step + 1
            whole[complete] = state[self.bounds[:-1][complete]]
        short = (counts > 0) & (counts < width)
        state[self.bounds[:-1][short]] = whole[short]
        sizes = np.maximum(counts - width + 1, counts > 0)
        return splitmix64(state[concat_ranges(self.bounds[:-1], sizes)]).view(
            np.int64
        ), sizes_to_offsets(sizes)

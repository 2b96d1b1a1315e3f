"""Build Burrows-Wheeler transforms (BWTs) of sets of byte strings and merge them by interleave refinement.

A BWT has one row per suffix, in sorted order, and stores only the byte preceding each suffix. Merging
preserves the row order within each shard, so it only has to determine how the shards interleave.
The interleave is refined iteratively (Holt and McMillan, "Merging of multi-string BWTs with
applications", 2014), and the first pass to distinguish two adjacent rows gives their longest common
prefix, or LCP (Egidi and Manzini, "Lightweight BWT and LCP merging via the Gap algorithm", 2017).

Wider integers, such as word hashes, can replace bytes. Lengths and depths are then measured in those symbols.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from tomelens.llm.words import sizes_to_offsets

# Sentinel that terminates every string; all other symbols are positive.
_END_MARKER = 0
_KEY_BITS = 63


def _encode_symbols(values: np.ndarray) -> np.ndarray:
    """Encode values as small positive integers, preserving their sort order."""
    if values.dtype == np.uint8:
        return values + np.uint16(1)
    alphabet, ranks = np.unique(values, return_inverse=True)
    return (ranks + 1).astype(np.min_scalar_type(len(alphabet)))


class _PartitionRefinement:
    """An ordering of rows, partitioned into blocks of rows that compare equal so far.

    ``block`` holds the start position of each row's block, and ``open`` lists the unresolved
    positions: those in blocks with more than one row.
    """

    def __init__(self, size: int):
        self.order = np.arange(size, dtype=np.int32)
        self.block = np.zeros(size, np.int32)
        self.open = np.arange(size)

    def split(self, rows: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Assign ``rows``, presorted by ``keys``, to the unresolved positions. Return the positions where the key changes."""
        positions = self.open
        is_boundary = np.ones(len(rows) + 1, bool)
        np.not_equal(keys[1:], keys[:-1], out=is_boundary[1:-1])
        self.order[positions] = rows
        self.block[rows] = np.maximum.accumulate(positions * is_boundary[:-1])
        self.open = positions.compress(~(is_boundary[:-1] & is_boundary[1:]))
        return positions.compress(is_boundary[:-1])

    def refine(
        self, rows: np.ndarray, lookahead_rows: np.ndarray, sort_kind: str
    ) -> np.ndarray:
        """Sort the unresolved ``rows`` within each block by the blocks of their ``lookahead_rows``."""
        keys = self.block.take(rows).astype(np.int64) << 32 | self.block.take(
            lookahead_rows
        )
        sort_order = np.argsort(keys, kind=sort_kind)
        return self.split(rows.take(sort_order), keys.take(sort_order))


def _build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. The empty suffix sorts first and is excluded from the result."""
    size = len(symbols)
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    depth = _KEY_BITS // symbol_bits
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(depth, np.int64))
    keys = np.zeros(size + 1, np.int64)
    for offset in range(depth):
        keys <<= symbol_bits
        keys |= padded[offset : offset + size + 1]
    blocks = _PartitionRefinement(size + 1)
    sort_order = np.argsort(keys)
    blocks.split(sort_order, keys.take(sort_order))
    while len(blocks.open):
        suffixes = blocks.order.take(blocks.open)
        blocks.refine(suffixes, suffixes + depth, "quicksort")
        depth *= 2
    return blocks.order[1:]


@dataclass(frozen=True)
class Transform:
    """A multi-string BWT. ``preceding`` holds the byte before each suffix, except in ``whole`` rows (entire strings).

    The first rows are the empty suffixes, one per string; their order defines the string IDs.
    """

    preceding: np.ndarray
    whole: np.ndarray

    @classmethod
    def of(cls, data: np.ndarray, bounds: np.ndarray) -> tuple["Transform", np.ndarray]:
        """Return the BWT of the strings delimited by ``bounds`` and the input index of each string ID."""
        symbols = np.insert(_encode_symbols(data), bounds[1:], _END_MARKER)
        suffixes = _build_suffix_array(symbols)
        preceding = np.insert(data, bounds[1:], 0).take(suffixes - 1)
        end_positions = bounds[1:] + np.arange(len(bounds) - 1)
        transform = cls(
            preceding,
            np.flatnonzero(symbols.take(suffixes - 1) == _END_MARKER).astype(np.int32),
        )
        return transform, np.searchsorted(end_positions, suffixes[: len(end_positions)])


class ShardMerge:
    """BWT shards merged by the first ``depth`` bytes of their suffixes.

    Rows and strings are numbered consecutively across shards. ``interleave`` lists the rows in merged
    order. ``common`` holds each row's LCP length with the previous row: capped at ``depth``, and
    otherwise rounded down to the depth of a refinement pass.
    """

    def __init__(self, shards: Sequence[Transform], depth: int):
        offsets = sizes_to_offsets([len(shard.preceding) for shard in shards])
        self._depth = depth
        self._preceding = _encode_symbols(
            np.concatenate([shard.preceding for shard in shards])
        )
        self._preceding[
            np.concatenate(
                [offset + shard.whole for offset, shard in zip(offsets, shards)]
            )
        ] = _END_MARKER
        last_columns = np.split(self._preceding, offsets[1:-1])
        sort_orders = [
            offset + np.argsort(column, kind="stable")
            for offset, column in zip(offsets, last_columns)
        ]
        self._shorter = np.concatenate(sort_orders).astype(np.int32)
        self._leading = self._preceding.take(self._shorter)
        self.interleave, self.common = self._refine()

    def _refine(self) -> tuple[np.ndarray, np.ndarray]:
        """Compute the interleave and LCP array by prefix doubling, starting from the leading bytes.

        Each pass can look ahead by the depth already sorted, so the depth doubles each time. Each
        shard's rows are already in order within a block, so the stable sort only merges those runs.
        """
        depths = [self._depth]
        while depths[0] > 1:
            depths.insert(0, (depths[0] + 1) // 2)
        symbol_bits = max(int(self._leading.max()).bit_length(), 1)
        packed_depths = [depth for depth in depths if depth * symbol_bits <= _KEY_BITS]
        blocks, lcp, prefix_ends = self._first_pass(packed_depths, symbol_bits)

        splits = []
        for prev_depth, next_depth in pairwise(depths[len(packed_depths) - 1 :]):
            if not len(blocks.open):
                break
            lookahead = (
                self._shorter.take(prefix_ends)
                if next_depth == 2 * prev_depth
                else prefix_ends
            )
            rows = blocks.order.take(blocks.open)
            splits.append(
                (blocks.refine(rows, lookahead.take(rows), "stable"), prev_depth)
            )
            if next_depth < self._depth:
                prefix_ends = prefix_ends.take(lookahead)
        refined_lcp = np.full(len(lcp), self._depth, np.int32)
        for positions, prev_depth in reversed(splits):
            refined_lcp[positions] = prev_depth
        return blocks.order, np.where(lcp < packed_depths[-1], lcp, refined_lcp)

    def _first_pass(
        self, depths: Sequence[int], symbol_bits: int
    ) -> tuple[_PartitionRefinement, np.ndarray, np.ndarray]:
        """Process all ``depths`` that fit in one packed key with a single sort, since they involve nearly every row.

        Return the blocks, the LCP lengths so far, and the row that starts at the last symbol of each key.
        """
        keys = self._leading.astype(np.int64)
        prefix_ends = np.arange(len(self._leading), dtype=np.int32)
        successors = np.where(self._leading == _END_MARKER, prefix_ends, self._shorter)
        for prev_depth, next_depth in pairwise(depths):
            lookahead = (
                successors.take(prefix_ends)
                if next_depth == 2 * prev_depth
                else prefix_ends
            )
            keys = keys << symbol_bits * (next_depth - prev_depth) | keys.take(
                lookahead
            )
            prefix_ends = prefix_ends.take(lookahead)
        sort_order = np.argsort(keys, kind="stable")
        keys = keys.take(sort_order)

        # End markers always count as a mismatch, even against another end marker.
        diff_bits = keys[1:] ^ keys[:-1]
        lcp = np.zeros(len(keys), np.int32)
        terminated = np.flatnonzero(keys[1:] & (2**symbol_bits - 1) == _END_MARKER)
        for shift in range(0, depths[-1] * symbol_bits, symbol_bits):
            diff_bits[
                terminated[
                    keys[terminated + 1] >> shift & (2**symbol_bits - 1) == _END_MARKER
                ]
            ] |= (1 << shift)
        for depth in depths:
            np.putmask(
                lcp[1:], diff_bits < 1 << symbol_bits * (depths[-1] - depth), depth
            )
        blocks = _PartitionRefinement(len(keys))
        blocks.split(sort_order, np.cumsum(lcp < depths[-1], dtype=np.int32))
        return blocks, lcp, prefix_ends

    def locate(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's string ID and suffix length by following the LF mapping from the end of every string."""
        lf_mapping = np.empty_like(self._shorter)
        lf_mapping[self._shorter] = np.arange(len(lf_mapping), dtype=np.int32)
        string_ids = np.empty_like(lf_mapping)
        suffix_lengths = np.empty_like(lf_mapping)
        rows = np.flatnonzero(self._leading == _END_MARKER)
        active_ids, length = np.arange(len(rows)), 0
        while len(rows):
            string_ids[rows], suffix_lengths[rows] = active_ids, length
            has_preceding = self._preceding.take(rows) != _END_MARKER
            rows = lf_mapping.take(rows[has_preceding])
            active_ids = active_ids[has_preceding]
            length = length + 1
        return string_ids, suffix_lengths

    def repeated_suffixes(
        self, string_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the string ID and length of each suffix in a repeated interval.

        An interval is a maximal run of rows that share their first ``depth`` bytes.
        ``string_counts`` holds the number of occurrences of each string.
        """
        string_ids, suffix_lengths = self.locate()
        matches_previous = np.append(self.common == self._depth, False)
        is_repeated = (string_counts > 1).take(string_ids)
        is_repeated[
            self.interleave.compress(matches_previous[:-1] | matches_previous[1:])
        ] = True
        rows = np.flatnonzero(is_repeated & (suffix_lengths >= self._depth))
        return string_ids.take(rows), suffix_lengths.take(rows)

"""Split texts into overlapping segments so that identical windows fall in segments with the same anchor.

A window's anchor is its minimizer: the smallest hash among its fixed-length substrings, which depends
only on the window's bytes. A segment is a run of consecutive windows with the same anchor. Each window
belongs to exactly one segment, so comparing only segments with the same anchor misses no matches.
"""

from typing import NamedTuple

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
# Hash windows in batches that fit in the CPU cache.
_WINDOWS_PER_BATCH = 2**15
# The anchor never changes in periodic text, so runs are capped at this multiple of the window size.
_MAX_RUN_LENGTH = 2


class Segments(NamedTuple):
    """``text`` is a text index and ``start`` an offset into it. Only ``periodic`` segments can contain duplicate windows."""

    text: np.ndarray
    start: np.ndarray
    size: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span < width:
        step = min(span, width - span)
        values = np.minimum(values[:-step], values[step:])
        span = span + step
    return values


class Segmenter:
    def __init__(self, window_bytes: int, anchor_bytes: int):
        self._window = window_bytes
        self._anchor_bytes = anchor_bytes
        self._powers, self._inverse_powers = (
            np.full(_WINDOWS_PER_BATCH + window_bytes, base, np.uint64).cumprod()
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
        )

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Compute a polynomial rolling hash of every substring of length ``anchor_bytes``."""
        prefix_sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * self._powers[: len(data)], out=prefix_sums[1:])
        differences = (
            prefix_sums[self._anchor_bytes :] - prefix_sums[: -self._anchor_bytes]
        )
        return (
            differences
            * self._inverse_powers[: len(differences)]
            * np.uint64(_HASH_BASE)
        ).view(np.int64)

    def _runs(self, data: np.ndarray) -> list[np.ndarray]:
        """Return the start offset of each run, the anchor of each run, and the offsets of repeated anchors.

        If a window starts with its anchor and the next window has the same anchor, it must occur twice.
        """
        batch_results = []
        for offset in range(0, len(data) - self._window + 1, _WINDOWS_PER_BATCH):
            hashes = self._hashes(
                data[offset : offset + _WINDOWS_PER_BATCH + self._window]
            )
            anchors = _sliding_minimum(hashes, self._window - self._anchor_bytes + 1)
            same_anchor = anchors[:-1] == anchors[1:]
            run_starts = np.flatnonzero(np.append(offset == 0, ~same_anchor))
            repeat_offsets = np.flatnonzero(
                same_anchor & (hashes[: len(same_anchor)] == anchors[:-1])
            )
            batch_results.append(
                (offset + run_starts, anchors[run_starts], offset + repeat_offsets)
            )
        return [np.concatenate(parts) for parts in zip(*batch_results)]

    def cut(self, data: np.ndarray, bounds: np.ndarray) -> Segments:
        """Split the texts delimited by ``bounds`` into segments. Texts shorter than a window produce none."""
        if len(data) < self._window:
            return Segments(*np.zeros((4, 0), np.int64), np.zeros(0, bool))
        run_starts, anchors, repeat_offsets = self._runs(data)
        last_window_starts = bounds[1:] - self._window
        splits = np.unique(
            np.concatenate(
                [run_starts, bounds, np.maximum(last_window_starts + 1, bounds[:-1])]
            )
        )
        max_run = _MAX_RUN_LENGTH * self._window
        extra_splits = (
            np.arange(splits[run], splits[run + 1], max_run)[1:]
            for run in np.flatnonzero(np.diff(splits) > max_run)
        )
        splits = np.sort(np.concatenate([splits, *extra_splits]))

        text_indices = np.searchsorted(bounds, splits[:-1], side="right") - 1
        in_bounds = splits[:-1] <= last_window_starts[text_indices]
        text_indices = text_indices[in_bounds]
        starts = splits[:-1][in_bounds]
        ends = splits[1:][in_bounds]
        return Segments(
            text=text_indices,
            start=starts - bounds[text_indices],
            size=ends - starts + self._window - 1,
            anchor=anchors[np.searchsorted(run_starts, starts, side="right") - 1],
            periodic=np.searchsorted(repeat_offsets, ends - 1)
            > np.searchsorted(repeat_offsets, starts),
        )

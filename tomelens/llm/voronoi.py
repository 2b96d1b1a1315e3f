"""Exact Jaccard similarity self-join of sets within a single task.

Pivots partition the sets into Voronoi cells by Jaccard distance. If a set matches one in another
cell, the triangle inequality places it within a margin of that cell's boundary, so it is replicated
into that cell. Every matching pair then shares a cell. Cells are partitioned recursively for as long
as that reduces the number of comparisons.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tomelens.llm.words import (
    sizes_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    raw_bytes,
)

N_PIVOT_CANDIDATES = 16

_LEAF_SIZE = 8
_ROWS_PER_BATCH = 128
_MATRIX_CELLS = 2**22
_EPSILON = 1e-9


@dataclass(frozen=True)
class Sets:
    """Non-empty integer sets, stored as a flat ``elements`` array with offsets in ``bounds``."""

    elements: np.ndarray
    bounds: np.ndarray

    @classmethod
    def unpack(cls, packed: pa.ChunkedArray) -> "Sets":
        """Deserialize a binary column in which each value holds one set's 64-bit elements."""
        data, offsets = raw_bytes(packed.combine_chunks())
        return cls(data.copy().view(np.int64), offsets // 8)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def take(self, indices: np.ndarray) -> "Sets":
        sizes = self.sizes[indices]
        return Sets(
            self.elements[concat_ranges(self.bounds[indices], sizes)],
            sizes_to_offsets(sizes),
        )

    def overlaps(self, other: "Sets") -> np.ndarray:
        """Compute pairwise intersection sizes with ``other`` using matrix multiplication."""
        encoded = pa.array(self.elements).dictionary_encode()
        columns = (
            encoded.indices.to_numpy(),
            pc.index_in(other.elements, encoded.dictionary).fill_null(-1).to_numpy(),
        )
        rows = offsets_to_segment_ids(self.bounds), offsets_to_segment_ids(other.bounds)
        width = max(
            1, min(len(encoded.dictionary), _MATRIX_CELLS // max(len(self), len(other)))
        )
        counts = np.zeros((len(self), len(other)), np.int64)
        for start in range(0, len(encoded.dictionary), width):
            left = np.zeros((len(self), width), np.float32)
            right = np.zeros((len(other), width), np.float32)
            for matrix, row, column in zip((left, right), rows, columns):
                in_block = (start <= column) & (column < start + width)
                matrix[row[in_block], column[in_block] - start] = 1
            counts += (left @ right.T).astype(np.int64)
        return counts

    def compare(
        self, other: "Sets", threshold: Fraction
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return pairwise Jaccard distances to ``other`` and a mask of the pairs with similarity >= ``threshold``.

        The mask is computed in exact integer arithmetic.
        """
        overlaps = self.overlaps(other)
        unions = self.sizes[:, None] + other.sizes - overlaps
        return (
            1 - overlaps / unions,
            overlaps * threshold.denominator >= unions * threshold.numerator,
        )


def assign_cells(
    distances: np.ndarray, candidate_distances: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks of shape (cells, sets): each set's home cell, and the cells it is replicated into.

    ``distances`` holds the distances from the pivot candidates to the sets, and ``candidate_distances``
    those among the candidates. A candidate is skipped if it is so close to a pivot that their margins
    would coincide. The last cell holds the outliers that are far from all pivots, using a virtual pivot
    equidistant from every set. For any two cells, only the lower-numbered one needs replicas from the other.
    """
    radius = float(1 - threshold) + _EPSILON
    pivots: list[int] = []
    for candidate in range(len(candidate_distances)):
        if (candidate_distances[candidate, pivots] > 2 * radius).all():
            pivots.append(candidate)
    outlier_distance = 2.5 * radius
    distances = np.vstack(
        [distances[pivots], np.full(distances.shape[1], outlier_distance)]
    )
    cell_ids = np.arange(len(distances))[:, None]
    nearest = distances.argmin(axis=0)
    in_margin = distances <= np.minimum(
        distances.min(axis=0) + 2 * radius, outlier_distance + radius
    )
    return cell_ids == nearest, in_margin & (cell_ids < nearest)


def _iter_leaf_cells(
    sets: Sets, n_home: int, threshold: Fraction
) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the members (replicas last) and the home set count of each cell that isn't worth splitting."""
    stack = [(np.arange(len(sets)), n_home)]
    while stack:
        members, n_home = stack.pop()
        if n_home and len(members) > _LEAF_SIZE:
            candidates = np.arange(
                0, len(members), -(-len(members) // N_PIVOT_CANDIDATES)
            )
            distances, _ = sets.take(members[candidates]).compare(
                sets.take(members), threshold
            )
            homes, replicas = assign_cells(
                distances, distances[:, candidates], threshold
            )
            if homes.sum(axis=1) @ (homes | replicas).sum(axis=1) < 0.9 * n_home * len(
                members
            ):
                stack += [
                    (np.append(members[home], members[replica]), home.sum())
                    for home, replica in zip(homes, replicas)
                ]
                continue
        yield members, n_home


def _iter_comparison_batches(
    sets: Sets, n_home: int, threshold: Fraction
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of row and column indices that together cover every match of the first ``n_home`` sets."""
    for members, n_cell_home in _iter_leaf_cells(sets, n_home, threshold):
        rows = members[: min(n_cell_home, len(members) - 1)]
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            yield rows[start : start + _ROWS_PER_BATCH], members[start + 1 :]


def all_links(
    sets: Sets, n_home: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right indices of matching pairs.

    The result includes every match of the first ``n_home`` sets and may contain duplicates.
    """
    pairs = [np.zeros((2, 0), np.int64)]
    for rows, columns in _iter_comparison_batches(sets, n_home, threshold):
        row_idx, col_idx = np.nonzero(
            sets.take(rows).compare(sets.take(columns), threshold)[1]
        )
        pairs.append(np.stack([rows[row_idx], columns[col_idx]]))
    left, right = np.concatenate(pairs, axis=1)
    return left[left != right], right[left != right]


def merge_components(
    labels: np.ndarray, rows: np.ndarray, columns: np.ndarray, matches: np.ndarray
) -> None:
    """Merge the components of matching rows and columns in place, keeping the smallest label."""
    for row, row_matches in zip(rows, matches):
        labels_to_merge = np.append(labels[columns[row_matches]], labels[row])
        if labels_to_merge.min() != labels_to_merge.max():
            labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()


def spanning_links(
    sets: Sets, n_home: int, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return at most one edge per set, forming the same connected components as :func:`all_links`.

    Skips comparisons between sets already known to be connected.
    """
    labels = np.arange(len(sets))
    for rows, columns in _iter_comparison_batches(sets, n_home, threshold):
        if (labels[rows] == labels[rows[0]]).all():
            columns = columns[labels[columns] != labels[rows[0]]]
        if len(columns):
            merge_components(
                labels,
                rows,
                columns,
                sets.take(rows).compare(sets.take(columns), threshold)[1],
            )
    non_roots = np.flatnonzero(labels != np.arange(len(sets)))
    return non_roots, labels[non_roots]

"""Task-local steps of the Jaccard join: prefix selection and pairwise comparison of two blocks of sets."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa

from wavetally.llm.ragged import RaggedArray, lengths_to_offsets, find_run_starts
from wavetally.llm.slicing import iter_slice_bounds

# Shingles shared by more than this fraction of all pairs are cheaper to count with a matrix product than pair by pair.
_DENSITY_THRESHOLD = 1 / 256
_MAX_CELLS_PER_CHUNK = 2_000_000


def choose_prefixes(
    frequencies: RaggedArray, sizes: np.ndarray, threshold: Fraction, max_matches: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's required number of prefix matches and the number of shared shingles in its prefix.

    ``frequencies`` holds, in ascending order, the number of sets containing each of a set's shared shingles; its
    private shingles sort before these. Similar sets overlap in at least ``ceil(threshold * size)`` shingles, so their
    first ``m`` common shingles lie within the first ``size - ceil(threshold * size) + m``. A longer prefix scans more
    postings, but at most one in ``m`` of them can become a candidate, which costs ``size`` steps to verify. The ``m``
    with the lowest estimated cost is selected.
    """
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    matches = np.minimum(np.arange(1, max_matches + 1)[:, None], min_overlaps)
    lengths = np.maximum(frequencies.lengths - min_overlaps + matches, 0)
    cumulative_postings = lengths_to_offsets(frequencies.values - 1)
    starts = frequencies.offsets[:-1]
    n_postings = cumulative_postings[starts + lengths] - cumulative_postings[starts]
    best = np.argmin(n_postings * (1 + sizes / matches), axis=0), np.arange(len(sizes))
    return matches[best], lengths[best]


@dataclass(frozen=True)
class SetBlock:
    """A block of sets, each with its shared shingles in ascending order of frequency."""

    numbers: np.ndarray
    sizes: np.ndarray
    n_docs: np.ndarray
    matches: np.ndarray
    prefixes: RaggedArray
    shingles: RaggedArray

    @classmethod
    def of_table(cls, table: pa.Table) -> SetBlock:
        """Build a block from an Arrow table with the per-set columns produced by ``jaccard_join``."""
        shingles = RaggedArray.of_list_column(table["shingles"])
        columns = (
            table[name].to_numpy() for name in ("set", "size", "n_docs", "matches")
        )
        return cls(
            *columns, shingles.heads(table["prefix_length"].to_numpy()), shingles
        )

    def head(self, n_sets: int) -> SetBlock:
        """Return the first ``n_sets`` sets of the block."""
        columns = (
            column[:n_sets]
            for column in (self.numbers, self.sizes, self.n_docs, self.matches)
        )
        return SetBlock(
            *columns, self.prefixes.between(0, n_sets), self.shingles.between(0, n_sets)
        )


def find_similar_pairs(
    left: SetBlock, right: SetBlock, allowed: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return a mask of the ``allowed`` pairs that meet the Jaccard threshold.

    Only sets that pass the size and prefix filters are compared in full.
    """
    smaller = np.minimum.outer(left.sizes, right.sizes)
    larger = np.maximum.outer(left.sizes, right.sizes)
    similar = allowed & (
        smaller * threshold.denominator >= larger * threshold.numerator
    )
    similar &= count_intersections(left.prefixes, right.prefixes) >= np.minimum.outer(
        left.matches, right.matches
    )
    rows = np.flatnonzero(similar.any(axis=1))
    columns = np.flatnonzero(similar.any(axis=0))
    intersections = count_intersections(
        left.shingles.take(rows), right.shingles.take(columns)
    )
    unions = np.add.outer(left.sizes[rows], right.sizes[columns]) - intersections
    similar[np.ix_(rows, columns)] &= (
        intersections * threshold.denominator >= unions * threshold.numerator
    )
    return similar


def count_intersections(left: RaggedArray, right: RaggedArray) -> np.ndarray:
    """Compute the intersection size of every pair of left and right sets using inverted indexes."""
    (left_values, left_lists), (right_values, right_lists) = _build_inverted_index(
        left
    ), _build_inverted_index(right)
    _, left_idx, right_idx = np.intersect1d(
        left_values, right_values, assume_unique=True, return_indices=True
    )
    n_pairs = left_lists.lengths[left_idx] * right_lists.lengths[right_idx]
    counts = np.zeros((len(left), len(right)), np.int64)

    is_dense = n_pairs > _DENSITY_THRESHOLD * counts.size
    dense = np.flatnonzero(is_dense)
    sparse = np.flatnonzero(~is_dense)
    for start, stop in iter_slice_bounds(
        np.full(len(dense), len(left) + len(right)), _MAX_CELLS_PER_CHUNK
    ):
        rows = left_lists.take(left_idx[dense[start:stop]])
        columns = right_lists.take(right_idx[dense[start:stop]])
        counts += (
            _build_incidence_matrix(rows, len(left)).T
            @ _build_incidence_matrix(columns, len(right))
        ).astype(np.int64)
    for start, stop in iter_slice_bounds(n_pairs[sparse], _MAX_CELLS_PER_CHUNK):
        rows = left_lists.take(left_idx[sparse[start:stop]])
        columns = right_lists.take(right_idx[sparse[start:stop]][rows.owners])
        np.add.at(
            counts.ravel(),
            np.repeat(rows.values * len(right), columns.lengths) + columns.values,
            1,
        )
    return counts


def label_components(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node id in its connected component. The graph must fit in one task."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _build_inverted_index(sets: RaggedArray) -> tuple[np.ndarray, RaggedArray]:
    """Return the distinct values and, for each, the posting list of sets that contain it."""
    order = np.argsort(sets.values)
    starts = find_run_starts(sets.values[order])
    return sets.values[order[starts]], RaggedArray(
        sets.owners[order], np.append(starts, len(order))
    )


def _build_incidence_matrix(lists: RaggedArray, n_columns: int) -> np.ndarray:
    matrix = np.zeros((len(lists), n_columns), np.float32)
    matrix[lists.owners, lists.values] = 1
    return matrix

"""Row-wise scatter and sum for narrow matrices, where NumPy's generic routines incur per-element overhead."""

from __future__ import annotations

import ctypes
import math
from functools import cache
from itertools import accumulate, pairwise

import numpy as np

from wavetally.llm.ragged import lengths_to_offsets, concat_ranges, find_run_starts

_CACHE_LINE_BYTES = 64
# Terms per row that are summed with block additions. Few rows have more.
_N_LEVELS = 8


def tiles(n_rows: int, size: int) -> list[slice]:
    """Return consecutive slices of at most ``size`` rows."""
    return [slice(start, start + size) for start in range(0, n_rows, size)]


def aligned_empty(shape: tuple[int, ...], dtype: np.dtype) -> np.ndarray:
    """Allocate an uninitialized, cache-line-aligned array, so that SIMD accesses don't straddle cache lines."""
    buffer = np.empty(math.prod(shape) * dtype.itemsize + _CACHE_LINE_BYTES, np.uint8)
    return np.ndarray(
        shape,
        dtype,
        buffer,
        -ctypes.addressof(ctypes.c_char.from_buffer(buffer)) % _CACHE_LINE_BYTES,
    )


def aligned_copy(values: np.ndarray) -> np.ndarray:
    """Copy ``values`` into an array allocated by ``aligned_empty``."""
    copy = aligned_empty(values.shape, values.dtype)
    copy[...] = values
    return copy


def put_rows(matrix: np.ndarray, row_indices: np.ndarray, values: np.ndarray) -> None:
    """Assign ``matrix[row_indices] = values``, copying each row as a single element."""
    row_dtype = _row_dtype(matrix.shape[1] * matrix.itemsize)
    matrix.view(row_dtype).put(row_indices, values.view(row_dtype))


@cache
def _row_dtype(n_bytes: int) -> np.dtype:
    return np.dtype((np.void, n_bytes))


def sum_levels_in_place(terms: np.ndarray, level_sizes: list[int]) -> np.ndarray:
    """Split ``terms`` by descending ``level_sizes``, add each level to the first's leading rows, and return the first."""
    for start, stop in pairwise(accumulate(level_sizes)):
        if stop > start:
            terms[: stop - start] += terms[start:stop]
    return terms[: level_sizes[0]]


class RowAccumulator:
    """Sums values by target row index (a segment sum). ``rows`` holds the distinct ``target_rows``.

    Rows with the most terms come first, so adding every row's second term, then every row's third term and so on takes
    one vectorized block addition per level. Only terms beyond ``_N_LEVELS`` are summed row by row.
    """

    def __init__(self, target_rows: np.ndarray) -> None:
        # Sorting packed (row, position) keys is much faster than ``argsort``, especially with a narrow dtype.
        shift = len(target_rows).bit_length()
        dtype = (
            np.int32
            if int(target_rows.max(initial=0)).bit_length() + shift < 32
            else np.int64
        )
        keys = target_rows.astype(dtype) << shift | np.arange(
            len(target_rows), dtype=dtype
        )
        keys.sort()
        starts = find_run_starts(keys >> shift)
        counts = np.concatenate([starts[1:], [len(keys)]]) - starts
        depths = np.minimum(counts, _N_LEVELS + 1)
        *self._sizes, n_overflow_rows, _ = (
            len(starts) - np.bincount(depths, minlength=_N_LEVELS + 2).cumsum()
        ).tolist()
        depth_order = np.argsort(-depths.astype(np.int8), kind="stable")
        starts, overflow_counts = (
            starts.take(depth_order),
            counts.take(depth_order[:n_overflow_rows]) - _N_LEVELS,
        )
        levels = [starts[:size] + level for level, size in enumerate(self._sizes)]
        keys = keys.take(
            np.concatenate(
                [
                    *levels,
                    concat_ranges(
                        starts[:n_overflow_rows] + _N_LEVELS, overflow_counts
                    ),
                ]
            )
        ).astype(np.intp)
        self.rows = keys[: len(starts)] >> shift
        self._order = keys & (2**shift - 1)
        self._beyond = sum(self._sizes) + lengths_to_offsets(overflow_counts)[:-1]

    def of(self, values: np.ndarray) -> np.ndarray:
        """Return the sum for each index in ``rows``, given one row of ``values`` per entry in ``target_rows``."""
        terms = values.take(self._order, axis=0)
        if len(self._beyond):
            terms[: len(self._beyond)] += np.add.reduceat(terms, self._beyond)
        return sum_levels_in_place(terms, self._sizes)

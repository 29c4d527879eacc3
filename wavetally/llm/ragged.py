"""Ragged arrays: variable-length numeric lists stored in a flat buffer for vectorised NumPy operations."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def find_run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_run_start)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length lists, where list ``i`` is ``values[offsets[i]:offsets[i + 1]]``. Offsets span all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: Sequence[Sequence[int]], dtype: DTypeLike) -> RaggedArray:
        """Build a ragged array from Python lists."""
        return cls(
            np.fromiter(chain.from_iterable(lists), dtype),
            lengths_to_offsets([len(row) for row in lists]),
        )

    @classmethod
    def of_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
    ) -> RaggedArray:
        """View the bytes of an Arrow string or binary column as lists of ``dtype``. The column must have no nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def of_list_column(cls, column: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """View an Arrow list column as a ragged array. The column must have no nulls."""
        lists = (
            column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
        )
        return cls(
            lists.flatten().to_numpy(),
            lengths_to_offsets(lists.value_lengths().to_numpy()),
        )

    @classmethod
    def concat(cls, arrays: Sequence[RaggedArray]) -> RaggedArray:
        """Concatenate ragged arrays in order."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the list that contains each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, dtype: DTypeLike = np.int64) -> np.ndarray:
        """Return the sum of each list, or 0 for an empty list."""
        sums = np.zeros(len(self), dtype)
        is_nonempty = self.lengths > 0
        sums[is_nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_nonempty], dtype=dtype
        )
        return sums

    def take(self, indices: np.ndarray) -> RaggedArray:
        """Return the lists at ``indices``, in that order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return RaggedArray(
            self.values.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths),
        )

    def between(self, start: int, stop: int) -> RaggedArray:
        """Return a view of the lists in the index range ``[start, stop)``."""
        offsets = self.offsets[start : stop + 1]
        return RaggedArray(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def heads(self, lengths: np.ndarray) -> RaggedArray:
        """Return the first ``lengths[i]`` values of each list ``i``."""
        return RaggedArray(
            self.values.take(concat_ranges(self.offsets[:-1], lengths)),
            lengths_to_offsets(lengths),
        )

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values of each list by a boolean mask over ``values``."""
        return RaggedArray(
            self.values[mask],
            lengths_to_offsets(RaggedArray(mask, self.offsets).sums()),
        )

    def ending_with(self, value: int) -> RaggedArray:
        """Return a copy with ``value`` appended to each list."""
        return RaggedArray(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self.offsets)),
        )

    def to_binary(self, dtype: DTypeLike) -> pa.Array:
        """Convert to an Arrow binary column, packing each list as values of ``dtype``."""
        values = np.ascontiguousarray(self.values, dtype)
        buffers = [
            None,
            pa.py_buffer(self.offsets * values.itemsize),
            pa.py_buffer(values.view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_list_column(self) -> pa.Array:
        """Convert to an Arrow list column."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

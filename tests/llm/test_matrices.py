"""Tests for the matrix row helpers, checked against general-purpose NumPy equivalents."""

from __future__ import annotations

import numpy as np
import pytest

from wavetally.llm.matrices import RowAccumulator, aligned_copy


@pytest.mark.parametrize("first_row", [0, 2**30])
@pytest.mark.parametrize("counts", [[0], [1], [500], [1] * 64, [8, 9], range(30)])
def test_row_accumulator_matches_numpy_add_at(counts, first_row):
    rng = np.random.default_rng(0)
    row_indices = rng.permutation(np.arange(len(counts)).repeat(counts))
    values = rng.normal(size=(len(row_indices), 3))
    expected = np.zeros((len(counts), 3))
    np.add.at(expected, row_indices, values)
    accumulator = RowAccumulator(first_row + row_indices)
    assert sorted(accumulator.rows - first_row) == np.flatnonzero(counts).tolist()
    np.testing.assert_allclose(
        accumulator.of(values), expected[accumulator.rows - first_row]
    )


@pytest.mark.parametrize("n_rows", [1, 7, 100_000])
def test_aligned_copy_is_cache_line_aligned(n_rows):
    values = np.arange(3 * n_rows, dtype=np.float32).reshape(3, -1).T
    aligned = aligned_copy(values)
    assert (
        aligned.ctypes.data % 64 == 0
        and aligned.flags.c_contiguous
        and np.array_equal(aligned, values)
    )

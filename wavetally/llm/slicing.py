"""Split a task's input into size-bounded slices on row boundaries."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wavetally.tasks import Batches

# Intermediate arrays take tens of bytes per byte of text, so texts are processed in slices of this size.
SLICE_BYTES = 2 * 1024 * 1024
# At this slice size, the intermediate arrays fit in the CPU cache.
CACHE_SLICE_BYTES = 256 * 1024


def iter_slice_bounds(sizes: np.ndarray, limit: int) -> Iterable[tuple[int, int]]:
    """Return ``(start, stop)`` ranges whose total size, excluding their last element, is at most ``limit``."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = np.flatnonzero(np.diff(starts // limit, prepend=-1))
    return pairwise([*boundaries.tolist(), len(sizes)])


def iter_text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``n_bytes`` each, without splitting any text."""
    for start, stop in iter_slice_bounds(pc.binary_length(texts).to_numpy(), n_bytes):
        yield _ensure_valid_utf8(texts[start:stop])


def iter_batch_slices(batches: Batches, column: str = "text") -> Batches:
    """Yield batch slices with about ``SLICE_BYTES`` in ``column``, which holds strings, binary or lists of longs."""
    for batch in batches:
        values = batch[column]
        column_index = batch.schema.get_field_index(column)
        sizes = (
            pc.multiply(values.value_lengths(), 8)
            if pa.types.is_list(values.type)
            else pc.binary_length(values)
        )
        for start, stop in iter_slice_bounds(sizes.to_numpy(), SLICE_BYTES):
            yield batch[start:stop].set_column(
                column_index, column, _ensure_valid_utf8(values[start:stop])
            )


def _ensure_valid_utf8(values: pa.Array) -> pa.Array:
    """Replace invalid UTF-8. Spark strings may hold arbitrary bytes, and Arrow validates much faster than Spark."""
    try:
        values.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                text.decode(errors="replace")
                for text in values.cast(pa.large_binary()).to_pylist()
            ]
        )
    return values

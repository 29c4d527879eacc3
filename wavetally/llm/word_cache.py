"""A bounded cache from words to token ids, with vectorized batch lookups."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

from wavetally.llm.ragged import RaggedArray

_KEY_BYTES = 24
# Row n pads a key after its first n bytes with 0xFF, which never occurs in UTF-8.
_KEY_PADDING = (
    np.where(np.arange(_KEY_BYTES) >= np.arange(_KEY_BYTES + 1)[:, None], 0xFF, 0)
    .astype("u1")
    .view("u8")
)
_KEY_MULTIPLIERS = np.random.default_rng(0).integers(
    2**64, size=_KEY_BYTES // 8, dtype=np.uint64
) | np.uint64(1)
_IDS_PER_WORD = 6


class WordCache:
    """Caches up to ``capacity`` words of at most 24 bytes, using 72 bytes per entry, and is cleared when full.

    Keys are compared byte for byte. A hash collision evicts the earlier word, which only affects performance.
    """

    def __init__(self, dtype: DTypeLike, capacity: int = 2**21) -> None:
        slot_bits = (4 * capacity - 1).bit_length()
        self._shift = np.uint64(64 - slot_bits)
        self._slots = np.zeros(2**slot_bits, np.int32)
        self._keys = np.zeros((capacity, _KEY_BYTES // 8), np.uint64)
        self._ids = RaggedArray(
            np.zeros(_IDS_PER_WORD * capacity, dtype), np.zeros(capacity + 1, np.int64)
        )
        # Unused slots point to entry 0, which is reserved for the empty word.
        self._keys[0] = _KEY_PADDING[0]
        self._n_entries = 1

    def look_up(
        self, words: RaggedArray, encode: Callable[[str], list[int]]
    ) -> RaggedArray:
        """Return the token ids of each UTF-8 word. ``encode`` is called once per distinct uncached word."""
        keys = _keys(words)
        is_cacheable = words.lengths <= _KEY_BYTES
        slots = ((keys @ _KEY_MULTIPLIERS) >> self._shift).view(np.int64)
        entries = self._slots.take(slots).astype(np.int64)
        key_diffs = self._keys.take(entries, axis=0) ^ keys
        misses = np.flatnonzero(
            ((key_diffs[:, 0] | key_diffs[:, 1] | key_diffs[:, 2]) != 0) | ~is_cacheable
        )
        missed_words = (
            words.take(misses).to_binary(np.uint8).view(pa.string()).dictionary_encode()
        )
        new_ids = RaggedArray.of_lists(
            list(map(encode, missed_words.dictionary.to_pylist())),
            self._ids.values.dtype,
        )
        dict_indices = missed_words.indices.to_numpy()

        next_entry = self._n_entries
        n_ids = self._ids.offsets[self._n_entries]
        if next_entry + len(new_ids) > len(self._keys) or n_ids + len(
            new_ids.values
        ) > len(self._ids.values):
            entries[misses] = next_entry + dict_indices
            cached_ids = RaggedArray(
                self._ids.values[:n_ids], self._ids.offsets[: next_entry + 1]
            )
            self._slots[:], self._n_entries = 0, 1
            return RaggedArray.concat([cached_ids, new_ids]).take(entries)

        self._n_entries += len(new_ids)
        self._ids.values[n_ids : n_ids + len(new_ids.values)] = new_ids.values
        self._ids.offsets[next_entry : self._n_entries + 1] = n_ids + new_ids.offsets
        entries[misses] = next_entry + dict_indices
        to_insert = misses[is_cacheable[misses]]
        self._keys[entries[to_insert]] = keys[to_insert]
        self._slots[slots[to_insert]] = entries[to_insert]
        return self._ids.take(entries)


def _keys(words: RaggedArray) -> np.ndarray:
    padded = np.append(words.values, np.zeros(_KEY_BYTES, np.uint8))
    windows = np.ndarray(len(words.values) + 1, f"V{_KEY_BYTES}", padded, strides=(1,))
    keys = windows[words.offsets[:-1]].view(np.uint64).reshape(-1, _KEY_BYTES // 8)
    keys |= _KEY_PADDING.take(np.minimum(words.lengths, _KEY_BYTES), axis=0)
    return keys

"""Vectorized word splitting, hashing and shingling for batches of texts."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wavetally.llm.ragged import RaggedArray, lengths_to_offsets, concat_ranges
from wavetally.llm.slicing import CACHE_SLICE_BYTES, iter_text_slices

# An odd 64-bit multiplier with well-distributed bits: 2**64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Entry n pads a chunk after its first n bytes with 0xFF, which never occurs in UTF-8.
_CHUNK_PADDING = np.array(
    [2**64 - 2 ** (8 * n_bytes) for n_bytes in range(9)], np.uint64
)
_MAX_CHUNKED_BYTES = 32


def _lowercase_two_byte_char(point: int) -> list[int]:
    character = chr(max(point, 0x80))
    lower = character.lower().encode()
    return list(lower if len(lower) == 2 else character.encode())


_TWO_BYTE_LOWER = np.array(
    list(map(_lowercase_two_byte_char, range(0x800))), np.uint8
).T.copy()


def lowercase_bytes(texts: pa.Array) -> RaggedArray:
    """Return the texts' UTF-8 bytes, lowercasing letters below U+0800 (Latin, Greek, Cyrillic and Armenian)."""
    text_bytes = RaggedArray.of_binary(pc.ascii_lower(texts))
    data = text_bytes.values.copy()
    lead_indices = np.flatnonzero(data >> 5 == 0b110)
    code_points = (data[lead_indices] & 0x1F).astype(np.int64) << 6 | data[
        lead_indices + 1
    ] & 0x3F
    data[lead_indices], data[lead_indices + 1] = _TWO_BYTE_LOWER.take(
        code_points, axis=1
    )
    return RaggedArray(data, text_bytes.offsets)


def find_words(
    texts: RaggedArray, punctuation: bytes = b""
) -> tuple[RaggedArray, np.ndarray]:
    """Return the words' start offsets in the byte buffer, grouped by text, and their lengths.

    Words are separated by ASCII whitespace. Each byte in ``punctuation`` is always treated as a separate word.
    """
    data = texts.values
    is_non_space = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    is_word_byte = reduce(
        np.logical_and, (data != mark for mark in punctuation), is_non_space
    )
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(is_word_byte[1:] & is_word_byte[:-1])
    is_boundary[texts.offsets] = True
    starts = np.flatnonzero(is_non_space & is_boundary[:-1])
    ends = np.flatnonzero(is_non_space & is_boundary[1:])
    return (
        RaggedArray(starts, np.searchsorted(starts, texts.offsets)),
        ends + 1 - starts,
    )


def hash_words(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each UTF-8 byte range. Hashing is vectorized across words, eight bytes at a time."""
    chunks = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=(1,)
    )
    hashes = _mix_hash(chunks[starts] | _CHUNK_PADDING.take(lengths, mode="clip"))
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _MAX_CHUNKED_BYTES, 8):
        remaining = lengths[pending] - offset
        chunk = chunks[starts[pending] + offset] | _CHUNK_PADDING.take(
            remaining, mode="clip"
        )
        hashes[pending] = _mix_hash(hashes[pending] + chunk)
        pending = pending[remaining > 8]
    long_words = zip(starts[pending].tolist(), lengths[pending].tolist(), strict=True)
    hashes[pending] = [
        xxhash.xxh3_64_intdigest(data[start : start + length])
        for start, length in long_words
    ]
    return hashes


def _mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to 64-bit values in place."""
    values += _MULTIPLIER
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= _MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def compute_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    """Return the sorted, deduplicated 64-bit hashes of each text's shingles of ``width`` words.

    Words are separated by ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than ``width``
    words yields a single shingle of all its words, and a text without words yields none.
    """
    parts = (
        _compute_shingle_sets(part, width)
        for part in iter_text_slices(texts, CACHE_SLICE_BYTES)
    )
    return RaggedArray.concat([RaggedArray.of_lists([], np.int64), *parts])


def _compute_shingle_sets(texts: pa.Array, width: int) -> RaggedArray:
    text_bytes = RaggedArray.of_binary(pc.ascii_lower(texts))
    word_starts, lengths = find_words(text_bytes)
    # Pad each text with placeholder values, so that a short text still fills one window.
    offsets = lengths_to_offsets(word_starts.lengths + width - 1)
    words = np.full(offsets[-1] + width - 1, _MULTIPLIER)
    words[concat_ranges(offsets[:-1], word_starts.lengths)] = hash_words(
        text_bytes.values, word_starts.values, lengths
    )
    hashes = np.zeros(offsets[-1], np.uint64)
    for position in range(width):
        hashes += words[position : position + len(hashes)]
        hashes *= _MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    counts = np.maximum(word_starts.lengths - width + 1, word_starts.lengths > 0)
    shingles = RaggedArray(hashes.view(np.int64), offsets).heads(counts)
    for text_shingles in shingles:
        text_shingles.sort()
    is_distinct = np.ones(len(shingles.values) + 1, bool)
    is_distinct[1:-1] = shingles.values[1:] != shingles.values[:-1]
    is_distinct[shingles.offsets] = True
    return shingles.where(is_distinct[:-1])

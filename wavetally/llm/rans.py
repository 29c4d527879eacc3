"""Static range asymmetric numeral system (rANS) coding (Duda, 2013) with interleaved states (Giesen, 2014).

Symbol ``i`` of a block belongs to lane ``i % n_lanes``. Each lane has a 64-bit state, and all lanes share one stream
of 32-bit words, so each coding step takes a few vectorised operations. Every ``STEPS_PER_SEGMENT`` steps, a checkpoint
records the states, the stream position and a checksum, so that each segment can be decoded independently.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import cached_property

import numpy as np

STEPS_PER_SEGMENT = 256
MAX_LANES = 2048
SYMBOL_TYPE = WORD_TYPE = np.dtype("<u4")

_WORD_BITS = np.uint64(32)
_STATE_LOWER_BOUND = np.uint64(2**32)
_MIN_PRECISION = 20


class CorruptDataError(ValueError):
    """Raised when encoded data is truncated or fails checksum validation."""


@dataclass(frozen=True)
class FrequencyTable:
    """Symbol frequencies normalised to a power-of-two slot count. Symbols with zero frequency can't be encoded."""

    frequencies: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> FrequencyTable:
        """Allocate one slot to each observed symbol and distribute the rest in proportion to the counts."""
        counts = counts if counts.any() else np.ones(1, np.int64)
        frequencies = (counts > 0).astype(np.int64)
        n_slots = 2 ** max(_MIN_PRECISION, int(frequencies.sum()).bit_length() + 4)
        frequencies += (counts / counts.sum() * (n_slots - frequencies.sum())).astype(
            np.int64
        )
        frequencies[counts.argmax()] += n_slots - frequencies.sum()
        return cls(frequencies.astype(np.uint64))

    @cached_property
    def precision(self) -> np.uint64:
        """The number of bits in a slot index."""
        return np.uint64(int(self.frequencies.sum()).bit_length() - 1)

    @cached_property
    def first_slots(self) -> np.ndarray:
        """The first slot of each symbol, i.e. its exclusive cumulative frequency."""
        return np.cumsum(self.frequencies) - self.frequencies

    @cached_property
    def symbols(self) -> np.ndarray:
        """The slot-to-symbol lookup table."""
        symbol_ids = np.arange(
            len(self.frequencies), dtype=np.min_scalar_type(len(self.frequencies))
        )
        return np.repeat(symbol_ids, self.frequencies.astype(np.int64))


def checkpoint_dtype(n_lanes: int) -> np.dtype:
    """Return the dtype of a checkpoint: the segment's word offset, the CRC-32 of its symbols and the lane states."""
    return np.dtype(
        [("position", "<u8"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )


@dataclass(frozen=True)
class EncodedBlock:
    """A block of encoded symbols that can be decoded given only the frequency table."""

    n_symbols: int
    checkpoints: np.ndarray
    words: np.ndarray

    @property
    def n_lanes(self) -> int:
        """The number of interleaved states."""
        return self.checkpoints["states"].shape[1]


def encode(
    symbols: np.ndarray, table: FrequencyTable, max_lanes: int = MAX_LANES
) -> EncodedBlock:
    """Encode symbols in reverse so that they decode in their original order."""
    symbols = np.ascontiguousarray(symbols, SYMBOL_TYPE)
    n_lanes = min(max(1, len(symbols) // STEPS_PER_SEGMENT), max_lanes)
    segment_length = STEPS_PER_SEGMENT * n_lanes
    checkpoints = np.zeros(
        -(-len(symbols) // segment_length), checkpoint_dtype(n_lanes)
    )
    all_states = np.full(n_lanes, _STATE_LOWER_BOUND)
    word_chunks = [np.zeros(0, WORD_TYPE)]
    n_words = 0
    for start in reversed(range(0, len(symbols), n_lanes)):
        step_symbols = symbols[start : start + n_lanes].astype(np.int64)
        states = all_states[: len(step_symbols)]
        frequencies = table.frequencies.take(step_symbols)
        if not frequencies.all():
            raise ValueError(
                f"The frequency table lacks the symbol {step_symbols[frequencies == 0][0]}"
            )
        renorm_lanes = np.flatnonzero(
            states >> (np.uint64(64) - table.precision) >= frequencies
        )
        word_chunks.append(states[renorm_lanes].astype(WORD_TYPE))
        n_words += len(renorm_lanes)
        states[renorm_lanes] >>= _WORD_BITS
        quotients, remainders = np.divmod(states, frequencies)
        states[:] = (
            (quotients << table.precision)
            + remainders
            + table.first_slots.take(step_symbols)
        )
        if start % segment_length == 0:
            checksum = zlib.crc32(symbols[start : start + segment_length])
            checkpoints[start // segment_length] = (n_words, checksum, all_states)
    checkpoints["position"] = n_words - checkpoints["position"]
    return EncodedBlock(len(symbols), checkpoints, np.concatenate(word_chunks[::-1]))


def decode(
    block: EncodedBlock, table: FrequencyTable, start: int = 0, stop: int | None = None
) -> np.ndarray:
    """Return the symbols in ``[start, stop)``, decoding only the segments that contain them."""
    stop = block.n_symbols if stop is None else stop
    segment_length = STEPS_PER_SEGMENT * block.n_lanes
    segment_ids = range(start // segment_length, -(-stop // segment_length))
    symbols = np.concatenate(
        [
            np.zeros(0, SYMBOL_TYPE),
            *(_decode_segment(block, table, i) for i in segment_ids),
        ]
    )
    return symbols[start % segment_length :][: stop - start]


def _decode_segment(
    block: EncodedBlock, table: FrequencyTable, segment_id: int
) -> np.ndarray:
    checkpoint = block.checkpoints[segment_id]
    n_lanes = block.n_lanes
    segment_length = STEPS_PER_SEGMENT * n_lanes
    symbols = np.zeros(
        min(segment_length, block.n_symbols - segment_id * segment_length), SYMBOL_TYPE
    )
    states = checkpoint["states"]
    position = int(checkpoint["position"])
    for start in range(0, len(symbols), n_lanes):
        states = states[: len(symbols) - start]
        slots = states & np.uint64(len(table.symbols) - 1)
        decoded = table.symbols.take(slots.view(np.int64)).astype(np.int64)
        symbols[start : start + n_lanes] = decoded
        states = (
            table.frequencies.take(decoded) * (states >> table.precision)
            + slots
            - table.first_slots.take(decoded)
        )
        renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
        if position + len(renorm_lanes) > len(block.words):
            raise CorruptDataError(
                f"Segment {segment_id} runs past the end of its block"
            )
        states[renorm_lanes] = (
            states[renorm_lanes] << _WORD_BITS
            | block.words[position : position + len(renorm_lanes)]
        )
        position += len(renorm_lanes)
    if zlib.crc32(symbols) != checkpoint["checksum"]:
        raise CorruptDataError(f"Segment {segment_id} doesn't match its checksum")
    return symbols

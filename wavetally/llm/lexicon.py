"""The corpus vocabulary and its mapping from words to language model symbols.

The most frequent words get dedicated symbols. All other words share symbols by suffix and are distinguished by their
corpus counts. A word's probability is therefore its symbol's probability times its share of that symbol's count.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.llm.ragged import RaggedArray, find_run_starts
from wavetally.llm.slicing import CACHE_SLICE_BYTES, iter_batch_slices, iter_text_slices
from wavetally.llm.words import find_words, hash_words, lowercase_bytes
from wavetally.session import materialize
from wavetally.tasks import Batches, map_batches

_PUNCTUATION_MARKS = b".,!?"
_SUFFIX_MASK = 0xFFFF
# Terminates the sorted keys. It cannot collide with a word's key, since UTF-8 never contains the byte 0xFF.
_SENTINEL_KEY = 2**63 - 1
_DIRECTORY_SHIFT = 42
_TOKENS_PER_FLUSH = 8_000_000


@dataclass(frozen=True)
class Lexicon:
    """The sorted ``keys`` of in-vocabulary words, with each word's symbol and the log of its share of that symbol.

    The last entry is a sentinel, not a word.
    An out-of-vocabulary (OOV) word gets the share of a single occurrence. If the word appears in the corpus, the caller
    must multiply that share by its count.
    """

    keys: np.ndarray
    symbols: np.ndarray
    log_shares: np.ndarray
    single_log_shares: np.ndarray
    symbol_counts: np.ndarray

    def encode(self, texts: pa.Array) -> tuple[RaggedArray, np.ndarray, RaggedArray]:
        """Return each text's token symbols, each token's log share, and each text's OOV keys."""
        tokens = _tokenize(texts)
        keys = tokens.values
        indices = self._places(tokens.values)
        symbols = self.symbols.take(indices)
        log_shares = self.log_shares.take(indices)
        oov_indices = np.flatnonzero(self.keys.take(indices) != keys)
        symbols[oov_indices] = _assign_suffix_symbols(
            keys[oov_indices] & _SUFFIX_MASK, len(self.symbol_counts)
        )
        log_shares[oov_indices] = self.single_log_shares[symbols[oov_indices]]
        oov_keys = RaggedArray(
            keys[oov_indices], np.searchsorted(oov_indices, tokens.offsets)
        )
        return RaggedArray(symbols, tokens.offsets), log_shares, oov_keys

    def _places(self, keys: np.ndarray) -> np.ndarray:
        """Like ``searchsorted``. Keys are uniformly distributed, so their high bits locate them within a few probes."""
        indices = self._directory.take(
            (keys >> _DIRECTORY_SHIFT) + len(self._directory) // 2
        ).astype(np.int64)
        pending = np.flatnonzero(self.keys.take(indices) < keys)
        while len(pending):
            indices[pending] += 1
            pending = pending[self.keys.take(indices[pending]) < keys[pending]]
        return indices

    @cached_property
    def _directory(self) -> np.ndarray:
        half_size = 2 ** (63 - _DIRECTORY_SHIFT)
        return np.searchsorted(
            self.keys, np.arange(-half_size, half_size) << _DIRECTORY_SHIFT
        ).astype(np.int32)


def build_lexicon(
    texts: DataFrame,
    n_symbols: int,
    max_vocab_size: int,
    coverage: float = 0.0,
    min_count: int = 1,
) -> tuple[Lexicon, DataFrame]:
    """Count all words, collecting only the ``max_vocab_size`` most frequent and the per-suffix totals to the driver.

    Returns the lexicon and a DataFrame with the ``key`` and count ``n`` of every out-of-vocabulary word.

    The most frequent words that account for a ``coverage`` fraction of the tokens all get dedicated symbols, provided
    they occur at least ``min_count`` times. If needed to fit them, ``n_symbols`` is increased to a larger perfect
    square, and ``max_vocab_size`` is increased too.
    """
    partial_counts = map_batches(texts.select("text"), _count_words, "key long, n long")
    counts = materialize(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))
    histogram = counts.groupBy("n").count().toArrow().sort_by([("n", "descending")])
    n_required = _vocab_size_for_coverage(histogram, coverage, min_count)
    n_symbols = max(n_symbols, math.ceil(math.sqrt(n_required * 4 / 3)) ** 2)
    n_shared = n_symbols // 4
    if n_required:
        max_vocab_size = max(max_vocab_size, n_symbols - n_shared)
    in_vocab = _is_top_word(
        counts, histogram, min(n_symbols - n_shared, max_vocab_size), max_vocab_size
    )
    top_words = (
        counts.where(in_vocab)
        .toArrow()
        .sort_by([("n", "descending"), ("key", "ascending")])
    )
    keys = top_words["key"].to_numpy()
    vocab_counts = top_words["n"].to_numpy()
    suffix_counts = (
        counts.groupBy(F.col("key").bitwiseAND(_SUFFIX_MASK)).agg(F.sum("n")).toArrow()
    )
    suffixes, n_tokens = (column.to_numpy() for column in suffix_counts.columns)

    symbols = _assign_suffix_symbols(keys & _SUFFIX_MASK, n_symbols)
    suffix_symbols = _assign_suffix_symbols(suffixes, n_symbols)
    oov_counts = np.bincount(suffix_symbols, n_tokens, n_symbols) - np.bincount(
        symbols, vocab_counts, n_symbols
    )
    dedicated_symbols = symbols[: n_symbols - n_shared]
    dedicated_symbols[:] = n_shared + np.arange(len(dedicated_symbols))
    # Add a pseudocount of one to each shared symbol, reserved for words not seen in the corpus.
    totals = (
        np.bincount(symbols, vocab_counts, n_symbols)
        + oov_counts
        + (np.arange(n_symbols) < n_shared)
    )
    order = np.argsort(keys)
    log_shares = np.log(vocab_counts / totals[symbols]).astype(np.float32)
    vocab_arrays = (
        np.append(keys[order], _SENTINEL_KEY),
        np.pad(symbols[order], (0, 1)),
        np.pad(log_shares[order], (0, 1)),
    )
    return Lexicon(*vocab_arrays, -np.log(np.maximum(totals, 1)), totals), counts.where(
        ~in_vocab
    )


def _vocab_size_for_coverage(
    histogram: pa.Table, coverage: float, min_count: int
) -> int:
    """Count the words needed to reach ``coverage``, including ties but excluding words rarer than ``min_count``."""
    frequencies = histogram["n"].to_numpy()
    n_words = histogram["count"].to_numpy()
    n_tokens = frequencies * n_words
    return int(
        n_words[
            (np.cumsum(n_tokens) - n_tokens < coverage * n_tokens.sum())
            & (frequencies >= min_count)
        ].sum()
    )


def _is_top_word(
    counts: DataFrame, histogram: pa.Table, min_words: int, max_words: int
) -> Column:
    """Return a predicate for up to ``max_words`` top words. Ties are broken by key only to reach ``min_words``."""
    frequencies = histogram["n"].to_numpy()
    n_words = histogram["count"].to_numpy()
    cutoff = int(frequencies[np.cumsum(n_words) > max_words].max(initial=0))
    is_above = F.col("n") > cutoff
    is_tied = F.col("n") == cutoff
    n_missing = min_words - n_words[frequencies > cutoff].sum()
    if not cutoff or n_missing <= 0:
        return is_above
    [(last_key,)] = (
        counts.where(is_tied)
        .orderBy("key")
        .limit(int(n_missing))
        .agg(F.max("key"))
        .collect()
    )
    return is_above | (is_tied & (F.col("key") <= last_key))


def _tokenize(texts: pa.Array) -> RaggedArray:
    """Return a key for each lowercased word and punctuation mark: a 48-bit hash followed by its last two bytes."""

    def compute_keys(chunk: pa.Array) -> RaggedArray:
        content = lowercase_bytes(chunk)
        starts, lengths = find_words(content, _PUNCTUATION_MARKS)
        last_indices = starts.values + lengths - 1
        suffixes = (content.values.take(last_indices - 1) * (lengths > 1)).astype(
            np.uint16
        ) << 8 | content.values.take(last_indices)
        hashes = hash_words(content.values, starts.values, lengths).view(np.int64)
        return RaggedArray(hashes & ~_SUFFIX_MASK | suffixes, starts.offsets)

    return RaggedArray.concat(
        [
            RaggedArray.of_lists([], np.int64),
            *map(compute_keys, iter_text_slices(texts, CACHE_SLICE_BYTES)),
        ]
    )


def _assign_suffix_symbols(suffixes: np.ndarray, n_symbols: int) -> np.ndarray:
    """Bucket suffixes into the first quarter of the symbols, skipping the boundary symbol 0."""
    return (1 + suffixes % (n_symbols // 4 - 1)).astype(np.int32)


def _count_words(batches: Batches) -> Batches:
    buffer: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        keys = np.concatenate(buffer)
        buffer.clear()
        keys.sort()
        starts = find_run_starts(keys)
        return pa.record_batch(
            {"key": keys[starts], "n": np.diff(starts, append=len(keys))}
        )

    for batch in iter_batch_slices(batches):
        buffer.append(_tokenize(batch["text"]).values)
        if sum(map(len, buffer)) > _TOKENS_PER_FLUSH:
            yield flush()
    if buffer:
        yield flush()

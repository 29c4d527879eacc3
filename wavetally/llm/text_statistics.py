"""Document-level statistics for quality filtering in any language with whitespace-delimited words."""

from __future__ import annotations

import sys
import unicodedata
import uuid
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from wavetally.llm.ragged import RaggedArray, lengths_to_offsets, find_run_starts
from wavetally.llm.slicing import CACHE_SLICE_BYTES, iter_text_slices
from wavetally.tasks import enter_step, ship_package

# Maps each character class to its Unicode categories or literal characters. Later classes take precedence.
_CHARACTER_CLASSES = {
    "symbol": ("P", "S", "C"),
    "letter": ("L", "M"),
    "capital": ("Lu", "Lt"),
    "digit": ("N",),
    "space": ("Z", "\t", "\n", "\r"),
    "punctuation": tuple(".,;:?'\"()-’“”«»。、"),
}

STATISTICS = (
    "n_chars",
    "n_words",
    "n_lines",
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
    "mean_word_length",
    "short_word_share",
    "letterless_word_share",
    "distinct_word_share",
    "top_word_share",
    "doubled_word_share",
    "distinct_bigram_share",
    "distinct_line_share",
    "words_per_line",
)
_SHORT_WORD_LENGTH = 3


def text_statistics(spark: SparkSession, text: Column) -> Column:
    """Return a struct column of ``STATISTICS`` for non-null text. Ratios and means with a zero denominator are 0."""
    ship_package(spark)
    step_id = uuid.uuid4()

    @F.arrow_udf(", ".join(f"{name} double" for name in STATISTICS))
    def compute_statistics(texts: pa.Array) -> pa.Array:
        enter_step(step_id)
        stats = np.hstack(
            [
                np.zeros((len(STATISTICS), 0)),
                *map(measure_texts, iter_text_slices(texts, CACHE_SLICE_BYTES)),
            ]
        )
        return pa.StructArray.from_arrays(list(stats), STATISTICS)

    # Mark the UDF nondeterministic to prevent filter pushdown, which would evaluate it twice for every text.
    return compute_statistics.asNondeterministic()(text)


def measure_texts(texts: pa.Array) -> np.ndarray:
    """Compute a matrix with one row per entry in ``STATISTICS`` and one column per text."""
    n_chars = pc.utf8_length(texts).to_numpy()
    code_points = np.frombuffer(
        RaggedArray.of_binary(texts).values.tobytes().decode().encode("utf-32-le"),
        "<u4",
    )
    class_ids = _character_class_table().take(code_points)
    offsets = lengths_to_offsets(n_chars)
    stats = {
        f"{char_class}_share": _ratio(
            RaggedArray(class_ids == class_id, offsets).sums(np.int32), n_chars
        )
        for class_id, char_class in enumerate(_CHARACTER_CLASSES)
    }

    words, vocabulary = _dictionary_encode(
        pc.utf8_split_whitespace(pc.utf8_lower(texts))
    )
    lines, _ = _dictionary_encode(pc.split_pattern(texts, "\n"))
    word_lengths = pc.utf8_length(vocabulary).to_numpy()
    has_letter = pc.match_substring_regex(vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    previous = np.roll(words.values, 1)
    has_previous = np.diff(words.owners, prepend=-1) == 0
    bigrams = RaggedArray(
        previous.astype(np.int64) * len(vocabulary) + words.values, words.offsets
    ).where(has_previous)
    n_distinct_words, top_word_count = _distinct_and_mode_counts(words)

    def mean_over_words(values: np.ndarray) -> np.ndarray:
        return _ratio(RaggedArray(values, words.offsets).sums(), words.lengths)

    stats |= {
        "n_chars": n_chars,
        "n_words": words.lengths,
        "n_lines": lines.lengths,
        "mean_word_length": mean_over_words(word_lengths[words.values]),
        "short_word_share": mean_over_words(
            (word_lengths <= _SHORT_WORD_LENGTH)[words.values]
        ),
        "letterless_word_share": mean_over_words(~has_letter[words.values]),
        "distinct_word_share": _ratio(n_distinct_words, words.lengths),
        "top_word_share": _ratio(top_word_count, words.lengths),
        "doubled_word_share": mean_over_words(
            has_previous & (previous == words.values)
        ),
        "distinct_bigram_share": _ratio(
            _distinct_and_mode_counts(bigrams)[0], bigrams.lengths
        ),
        "distinct_line_share": _ratio(
            _distinct_and_mode_counts(lines)[0], lines.lengths
        ),
        "words_per_line": _ratio(words.lengths, lines.lengths),
    }
    return np.array([stats[name] for name in STATISTICS], np.float64)


@cache
def _character_class_table() -> np.ndarray:
    """Build a lookup table from code point to character class index."""
    class_ids = {
        member: class_id
        for class_id, members in enumerate(_CHARACTER_CLASSES.values())
        for member in members
    }
    classify_category = cache(
        lambda category: class_ids.get(category, class_ids[category[0]])
    )
    characters = map(chr, range(sys.maxunicode + 1))
    table = np.fromiter(
        map(classify_category, map(unicodedata.category, characters)), np.uint8
    )
    for member, class_id in class_ids.items():
        if not member.isalpha():
            table[ord(member)] = class_id
    return table


def _dictionary_encode(split_texts: pa.ListArray) -> tuple[RaggedArray, pa.Array]:
    """Dictionary-encode lists of strings. Return the indices, excluding empty strings, and the dictionary."""
    encoded = split_texts.flatten().dictionary_encode()
    indices = RaggedArray(
        encoded.indices.to_numpy(),
        lengths_to_offsets(split_texts.value_lengths().to_numpy()),
    )
    empty_index = pc.index(encoded.dictionary, "").as_py()
    return (
        indices.where(indices.values != empty_index) if empty_index >= 0 else indices
    ), encoded.dictionary


def _distinct_and_mode_counts(lists: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's distinct count and the count of its most frequent value."""
    stride = int(lists.values.max(initial=0)) + 1
    keys = np.sort(lists.owners * stride + lists.values)
    run_starts = find_run_starts(keys)
    list_indices = keys[run_starts] // stride
    mode_counts = np.zeros(len(lists), np.int64)
    np.maximum.at(mode_counts, list_indices, np.diff(run_starts, append=len(keys)))
    return np.bincount(list_indices, minlength=len(lists)), mode_counts


def _ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)

"""Null-safe equi-joins, needed because total rows have a null segment in their join key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEYS_PER_WORD = 4
_MAX_FILTER_WORDS = 2**20


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Like ``left.join(right, keys, how)``, but null-safe."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    joined = left.join(right.withColumnsRenamed(aliases), join_condition, how)
    if how in ("full", "right"):
        joined = joined.withColumns(
            {key: F.coalesce(key, alias) for key, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def filter_by_keys(df: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    """Keep (``left_semi``) or drop (``left_anti``) the rows that match ``keys_df`` on all of its columns."""
    return join_on_keys(df, keys_df, keys_df.columns, how)


def prefilter_with_bloom(df: DataFrame, keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Return the rows that match ``keys_df`` on all of its columns, plus some false positives, without shuffling ``df``.

    The keys are broadcast as a Bloom filter of at most about a million 64-bit words, so ``keys_df`` itself may be too
    large to broadcast. The false positive rate is about 1% for up to five million keys. Rows with the same key are
    kept or dropped together.
    """
    n_words = min(2 ** (n_keys // _KEYS_PER_WORD).bit_length(), _MAX_FILTER_WORDS)
    word_index = F.col("_hash").bitwiseAND(n_words - 1)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))"
            for shift in (32, 40, 48, 56)
        )
    )
    # Hashes depend on column types, so cast the keys to match the schema of df.
    cast_keys = [
        F.col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns
    ]
    key_hash = F.xxhash64(*cast_keys).alias("_hash")
    bloom_filter = (
        keys_df.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(F.bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == F.col("_word")) & (
        bitmask.bitwiseAND(F.bitwise_not("_bits")) == 0
    )
    return (
        df.select("*", key_hash)
        .join(F.broadcast(bloom_filter), might_contain)
        .drop("_hash", "_word", "_bits")
    )

"""Builders for small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.llm.tokenizing import ID_TYPE, Tokenizer

Rows = list[tuple[int | None, str | None]]

_SYLLABLES = "ba ko mi ne su ta lo ré di pa fu ge".split()
WORDS = [
    first + second + third
    for first in _SYLLABLES
    for second in _SYLLABLES
    for third in ("", *_SYLLABLES)
]

# Column names that the operators use internally or in their output.
CLASHING_COLUMNS = (
    "key _key score score_statistics count rank digest checksum text_checksum kept keep_id group_size size set block "
    "first draw group start length ids n_tokens n_bytes copy rate document least quality host templates cell part a.b"
).split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of random words."""
    words = random.Random(seed).choices(WORDS, k=n_words)
    return " ".join(
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    )


def make_edge_case_rows() -> Rows:
    """Build rows with null and duplicate ids, null, blank and very long text, ties, duplicates and special characters."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "one"),
        (5, "ONE"),
        (6, generate_text(1, 40)),
        (6, generate_text(1, 40)),
        (6, generate_text(2, 40)),
        (7, generate_text(1, 40)),
        (None, generate_text(3, 30)),
        (None, generate_text(3, 30)),
        (None, generate_text(2, 40)),
        (-(2**63), "Ünï çode 漢字 🙂 \x00 é <|endoftext|> İ ΟΔΟΣ it's"),
        (2**63 - 1, generate_text(4, 60_000)),
        (9, "x" * 20_000),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Sequence], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``doc_id``, ``text`` and ``source``. ``source`` is null for rows without a third value."""
    rows = [dict(zip(("doc_id", "text", "source"), row, strict=False)) for row in rows]
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(
        n_partitions
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns whose names could collide with an operator's internal or output columns."""
    return df.select("*", *(F.lit("extra").alias(name) for name in CLASHING_COLUMNS))


@cache
def _load_reference_tokenizer(name: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_buffer(Tokenizer.load(name).content)


def encode_with_reference(name: str, text: str | None) -> list[int]:
    """Encode the full text directly with the ``tokenizers`` library and return its token ids."""
    return (
        _load_reference_tokenizer(name).encode(text or "", add_special_tokens=False).ids
    )


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    """Deserialise token ids from a binary column value."""
    return np.frombuffer(packed_ids, ID_TYPE).tolist()

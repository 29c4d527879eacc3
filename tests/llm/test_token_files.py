"""Round-trip tests for the rANS entropy coder and token files."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    unpack_token_ids,
    encode_with_reference,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from wavetally.llm import rans
from wavetally.llm.queries import WORD_TOKENIZER
from wavetally.llm.token_files import TokenFiles
from wavetally.llm.tokenizing import Tokenizer

EOS_ID = 2


@pytest.fixture(scope="module")
def coded():
    symbols = np.random.default_rng(0).zipf(1.4, 100_003) % 5000
    table = rans.FrequencyTable.from_counts(np.bincount(symbols))
    return symbols, table, rans.encode(symbols, table, max_lanes=16)


def write_token_files(spark, output_dir, docs, **options):
    token_files = TokenFiles(spark, str(output_dir))
    token_files.write(docs, Tokenizer.load(WORD_TOKENIZER), EOS_ID, **options)
    return token_files


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 1000, 10**15]), min_size=1, max_size=9),
    st.integers(0, 1500),
    st.integers(1, 4),
)
def test_symbols_round_trip_with_any_frequency_table(counts, length, max_lanes):
    table = rans.FrequencyTable.from_counts(np.array(counts))
    symbols = np.random.default_rng(length).integers(len(counts), size=length)
    assert (
        rans.decode(rans.encode(symbols, table, max_lanes), table).tolist()
        == symbols.tolist()
    )


def test_encoded_size_is_close_to_entropy_bound(coded):
    symbols, _, block = coded
    counts = np.unique_counts(symbols).counts
    assert (
        8 * block.words.nbytes < 1.01 * -(counts * np.log2(counts / len(symbols))).sum()
    )


def test_segments_decode_independently_and_detect_corruption(coded):
    symbols, table, block = coded
    # Deliberately flip one bit in the first segment.
    corrupted = replace(block, words=block.words ^ (np.arange(len(block.words)) == 10))
    assert (
        rans.decode(corrupted, table, 50_001, 70_000).tolist()
        == symbols[50_001:70_000].tolist()
    )
    with pytest.raises(rans.CorruptDataError):
        rans.decode(corrupted, table)


def test_rejects_zero_frequency_symbol():
    with pytest.raises(ValueError, match="lacks the symbol 1"):
        rans.encode(
            np.array([0, 1]), rans.FrequencyTable.from_counts(np.array([5, 0, 5]))
        )


def test_edge_case_rows_round_trip_in_doc_id_order(spark, tmp_path):
    rows = make_edge_case_rows() + [
        (doc_id, generate_text(doc_id, doc_id % 90)) for doc_id in range(400, 100, -1)
    ]
    docs = with_clashing_columns(documents(spark, rows))
    token_files = write_token_files(
        spark, tmp_path / "with space", docs, tokens_per_block=3000
    )
    stored = token_files.read().orderBy("start").collect()
    expected = [
        (doc_id, [*encode_with_reference(WORD_TOKENIZER, text), EOS_ID])
        for doc_id, text in rows
    ]
    assert_same_rows(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in stored], expected
    )
    assert [row.doc_id for row in stored] == [None] * 3 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert [row.start for row in stored] == [
        0,
        *np.cumsum([row.n_tokens for row in stored[:-1]]),
    ]
    assert token_files.blocks().count() > len(list(tmp_path.glob("*/*.rans"))) > 1
    for low, high in ((-(2**63), 6), (150, 222), (10, 99)):
        selected = [
            tuple(row)
            for row in stored
            if row.doc_id is not None and low <= row.doc_id <= high
        ]
        assert_same_rows(token_files.read((low, high)), selected)


def test_ignores_orphan_files_from_failed_tasks_but_detects_corruption(spark, tmp_path):
    docs = documents(spark, [(1, generate_text(1, 500))])
    token_files = write_token_files(spark, tmp_path, docs)
    [shard_path] = tmp_path.glob("*.rans")
    (tmp_path / "shard-000000-unfinished.rans").write_bytes(
        shard_path.read_bytes()[:50]
    )
    assert token_files.read().count() == 1
    with pytest.raises(FileExistsError):
        write_token_files(spark, tmp_path, docs)

    # Deliberately corrupt one byte of the file.
    content = bytearray(shard_path.read_bytes())
    content[len(content) // 2] ^= 1
    shard_path.write_bytes(content)
    with pytest.raises(PythonException, match="checksum"):
        token_files.read().collect()


def test_reading_incomplete_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        TokenFiles(spark, str(tmp_path)).read()

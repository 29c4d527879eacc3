"""Tests for first-fit decreasing packing, checked against a linear scan and reference token ids."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    documents,
    unpack_token_ids,
    encode_with_reference,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from wavetally.llm.packing import FirstFit, assemble_sequences, pack_documents
from wavetally.llm.queries import BYTE_TOKENIZER
from wavetally.llm.tokenizing import Tokenizer

EOS_ID = 1


def naive_first_fit(sizes, capacity):
    bin_loads, placements = [], []
    for size in sizes:
        bin_index = next(
            (index for index, load in enumerate(bin_loads) if load + size <= capacity),
            len(bin_loads),
        )
        bin_loads += [0] * (bin_index == len(bin_loads))
        placements.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += size
    return placements


def run_packing(docs, **options):
    return pack_documents(docs, Tokenizer.load(BYTE_TOKENIZER), EOS_ID, **options)


def assert_valid_packing(chunks, rows, sequence_length):
    expected = Counter()
    for doc_id, text in rows:
        ids = [*encode_with_reference(BYTE_TOKENIZER, text), EOS_ID]
        expected.update(
            (doc_id, start, len(ids), *ids[start : start + sequence_length])
            for start in range(0, len(ids), sequence_length)
        )
    assert (
        Counter(
            (chunk.doc_id, chunk.start, chunk.doc_tokens, *unpack_token_ids(chunk.ids))
            for chunk in chunks
        )
        == expected
    )
    tokens_per_sequence = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert (chunk.offset, chunk.length) == (
            tokens_per_sequence[chunk.sequence_id],
            len(unpack_token_ids(chunk.ids)),
        )
        tokens_per_sequence[chunk.sequence_id] += chunk.length
    assert max(tokens_per_sequence.values()) <= sequence_length


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 16), max_size=200))
def test_tournament_tree_matches_naive_first_fit(sizes):
    bins = FirstFit(16)
    assert [bins.place(size) for size in sizes] == naive_first_fit(sizes, 16)


def test_rejects_oversized_item():
    with pytest.raises(ValueError, match="fits no bin"):
        FirstFit(4).place(5)


def test_packs_each_token_of_edge_case_rows_exactly_once(spark):
    chunks_df = run_packing(
        with_clashing_columns(documents(spark, make_edge_case_rows())),
        sequence_length=256,
        docs_per_group=4,
    )
    assert_valid_packing(chunks_df.collect(), make_edge_case_rows(), 256)


def test_single_group_matches_first_fit_decreasing(spark):
    rows = [(doc_id, generate_text(doc_id, 1 + doc_id % 70)) for doc_id in range(300)]
    chunks = run_packing(documents(spark, rows), sequence_length=128).collect()
    sizes = sorted((chunk.length for chunk in chunks), reverse=True)
    expected = [
        (size, *placement)
        for size, placement in zip(sizes, naive_first_fit(sizes, 128), strict=True)
    ]
    assert sorted(
        (chunk.length, chunk.sequence_id, chunk.offset) for chunk in chunks
    ) == sorted(expected)
    assert sum(sizes) > 0.97 * 128 * len({chunk.sequence_id for chunk in chunks})


def test_grouping_depends_on_seed_not_partitioning(spark):
    rows = [(doc_id, generate_text(doc_id, 1 + doc_id % 30)) for doc_id in range(200)]
    options = {"docs_per_group": 9}
    baseline_df = run_packing(documents(spark, rows, 2), **options)
    assert_same_rows(
        baseline_df, run_packing(documents(spark, reversed(rows), 7), **options)
    )
    assert not baseline_df.exceptAll(
        run_packing(documents(spark, rows), seed=1, **options)
    ).isEmpty()


def test_heavily_duplicated_row_is_distributed_across_groups(spark):
    rows = [(5, "again and again")] * 600
    chunks = run_packing(
        documents(spark, rows), sequence_length=64, docs_per_group=100
    ).collect()
    assert_valid_packing(chunks, rows, 64)
    assert max(Counter(chunk.sequence_id % 6 for chunk in chunks).values()) < 150


def test_sequences_are_assembled_and_padded(spark):
    chunks_df = run_packing(
        documents(spark, [(1, "a"), (2, "b c d")]), sequence_length=8
    )
    [sequence] = assemble_sequences(
        chunks_df, pad_id=70_000, sequence_length=8
    ).collect()
    long_ids = encode_with_reference(BYTE_TOKENIZER, "b c d")
    short_ids = encode_with_reference(BYTE_TOKENIZER, "a")
    assert unpack_token_ids(sequence.ids) == [
        *long_ids,
        EOS_ID,
        *short_ids,
        EOS_ID,
        70_000,
        70_000,
    ]
    assert (sequence.n_tokens, sequence.doc_ids, sequence.offsets) == (
        6,
        [2, 1],
        [0, 4],
    )

"""Tests for token counting and the token count cache."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, table_to_rows
from tests.llm.corpora import (
    documents,
    encode_with_reference,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from wavetally.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from wavetally.llm.token_counts import CACHE_TABLE, count_tokens
from wavetally.llm.tokenizing import Tokenizer


def expected_token_counts(rows, tokenizer_name=BYTE_TOKENIZER, cached=()):
    return [
        (
            doc_id,
            len((text or "").encode()),
            len(encode_with_reference(tokenizer_name, text)),
            text in cached,
        )
        for doc_id, text in rows
    ]


def test_counts_edge_case_rows_and_deduplicates_cache_entries(spark, store):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    assert_same_rows(
        count_tokens(docs, Tokenizer.load(BYTE_TOKENIZER), store),
        expected_token_counts(make_edge_case_rows()),
    )
    assert store.read(CACHE_TABLE).count() == len(
        {text or "" for _, text in make_edge_case_rows()}
    )


def test_incremental_run_caches_only_new_texts(spark, store):
    tokenizer = Tokenizer.load(BYTE_TOKENIZER)
    initial_rows = [(doc_id, generate_text(doc_id, 20)) for doc_id in range(10)]
    count_tokens(documents(spark, initial_rows), tokenizer, store)
    all_rows = [
        *initial_rows,
        (10, generate_text(0, 20)),
        (11, "new text"),
        (12, "new text"),
    ]
    counts = count_tokens(documents(spark, all_rows), tokenizer, store)
    assert_same_rows(
        counts,
        expected_token_counts(all_rows, cached={text for _, text in initial_rows}),
    )
    assert store.read(CACHE_TABLE).count() == 11


def test_cached_count_is_not_recomputed(spark, store):
    tokenizer = Tokenizer.load(BYTE_TOKENIZER)
    docs = documents(spark, [(1, "known")])
    cache_entry_df = docs.selectExpr(
        "unhex(sha2(text, 256)) as content_digest", "77L as n_tokens"
    )
    for _ in range(2):
        store.append(
            CACHE_TABLE,
            cache_entry_df.withColumn(
                "tokenizer_digest", F.lit(tokenizer.version_digest)
            ),
        )
    assert table_to_rows(count_tokens(docs, tokenizer, store)) == [(1, 5, 77, True)]


def test_cache_is_keyed_by_tokenizer(spark, store):
    rows = [(1, "Some  TEXT\n\n123")]
    for name in (BYTE_TOKENIZER, WORD_TOKENIZER):
        assert_same_rows(
            count_tokens(documents(spark, rows), Tokenizer.load(name), store),
            expected_token_counts(rows, name),
        )


def test_normalized_texts_share_cache_entry(spark, store):
    docs = documents(spark, [(1, "HELLO"), (2, "hello")])
    counts = count_tokens(docs, Tokenizer.load(BYTE_TOKENIZER), store, F.lower)
    assert_same_rows(counts, [(1, 5, 1, False), (2, 5, 1, False)])
    assert store.read(CACHE_TABLE).count() == 1

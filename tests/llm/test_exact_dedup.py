"""Tests for exact deduplication, comparing the tree merge of digest runs with a dict-based reference."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpora import documents, make_edge_case_rows, with_clashing_columns
from wavetally.llm import exact_dedup
from wavetally.llm.digest_runs import find_duplicate_digests
from wavetally.llm.exact_dedup import DigestCollisionError, ExactDedup, identity_of


def brute_force_dedup(rows, choose):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    for text, doc_ids in ids_by_text.items():
        keep_id = choose(
            (doc_id for doc_id in doc_ids if doc_id is not None), default=None
        )
        yield from (
            (
                doc_id,
                keep_id,
                len(doc_ids),
                doc_id == keep_id,
                hashlib.sha256(text.encode()).hexdigest(),
            )
            for doc_id in doc_ids
        )


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_mark_handles_edge_case_rows(spark, keep, choose):
    rows = [
        *make_edge_case_rows(),
        (None, "edge"),
        (2**63 - 1, "edge"),
        (None, "other edge"),
        (-(2**63), "other edge"),
    ]
    assert_same_rows(
        ExactDedup(keep).mark(with_clashing_columns(documents(spark, rows))),
        brute_force_dedup(rows, choose),
    )


@pytest.mark.parametrize(
    ("fan_in", "n_lanes", "n_partitions"), [(2, 8, 11), (4, 21, 3), (16, 1, 5)]
)
def test_tree_merge_handles_hot_key_for_any_tree_shape(
    spark, set_conf, fan_in, n_lanes, n_partitions
):
    set_conf("spark.sql.shuffle.partitions", n_lanes)
    set_conf("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    rows = [
        (doc_id, "hot" if doc_id % 3 == 0 else f"text {doc_id % 1100}")
        for doc_id in range(3000)
    ]
    assert_same_rows(
        ExactDedup(fan_in=fan_in).mark(documents(spark, rows, n_partitions)),
        brute_force_dedup(rows, min),
    )


def test_drop_keeps_exactly_one_row_per_text(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    deduped_df = ExactDedup().drop(docs)
    assert deduped_df.columns == docs.columns
    expected = {
        (doc_id, digest)
        for doc_id, _, _, is_kept, digest in brute_force_dedup(
            make_edge_case_rows(), min
        )
        if is_kept
    }
    assert_same_rows(
        deduped_df.selectExpr("doc_id", "sha2(coalesce(text, ''), 256)"), expected
    )


def test_deduplicates_on_normalised_text_and_preserves_original(spark):
    docs = documents(spark, [(1, "Same"), (2, "SAME"), (3, "other"), (3, "OTHER")])
    deduped_df = ExactDedup(normalise=F.lower).drop(docs)
    assert_same_rows(
        deduped_df.selectExpr("doc_id", "if(doc_id = 3, lower(text), text)"),
        [(1, "Same"), (3, "other")],
    )


def test_equal_digests_are_not_merged_unless_verified(spark):
    texts_df = spark.range(40).select(
        F.col("id").alias("rank"), (F.col("id") % 4).cast("string").alias("text")
    )
    colliding_df = texts_df.withColumns(
        identity_of(F.col("text")) | {"digest": F.lit(bytes(32))}
    ).drop("text")
    assert_same_rows(
        find_duplicate_digests(colliding_df).select("rank", "n_rows"),
        [(rank, 10) for rank in range(4)],
    )


def test_collision_on_all_identity_columns_raises_instead_of_dropping_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(
        exact_dedup, "identity_of", lambda text: identity_of(F.substring(text, 1, 1))
    )
    with pytest.raises(DigestCollisionError):
        ExactDedup().mark(documents(spark, [(1, "ab"), (2, "ac")]))

"""Tests for the prefix-filtered Jaccard join, checked against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
import re
import tracemalloc
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    WORDS,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from wavetally import bounds
from wavetally.llm import block_join, shingle_census
from wavetally.llm.block_join import BlockJoin
from wavetally.llm.components import connected_components
from wavetally.llm.jaccard_join import JaccardJoin
from wavetally.llm.ragged import RaggedArray
from wavetally.llm.set_tiles import (
    choose_prefixes,
    count_intersections,
    label_components,
)
from wavetally.llm.words import compute_shingle_sets


def shingles(text, width=5):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def find_components(n_nodes, edges):
    components = [{node} for node in range(n_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def brute_force_jaccard_join(rows, width=5, threshold_pct=75):
    sets = [shingles(text, width) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    overlaps = ((a, b, len(sets[a] & sets[b])) for a, b in pairs)
    edges = [
        (a, b)
        for a, b, n in overlaps
        if n and 100 * n >= threshold_pct * (len(sets[a]) + len(sets[b]) - n)
    ]
    degrees = np.bincount(np.array(edges, int).ravel(), minlength=len(rows)).tolist()
    return [
        (
            doc_id,
            len(shingle_set),
            min(
                (rows[node][0] for node in component if rows[node][0] is not None),
                default=None,
            ),
            degree,
        )
        for (doc_id, _), shingle_set, component, degree in zip(
            rows, sets, find_components(len(rows), edges), degrees, strict=True
        )
    ]


def make_near_duplicate_corpus(seed):
    """Build a large near-duplicate cluster, small clusters, a chain, exact duplicates and texts sharing a passage."""
    rng, texts = random.Random(seed), []

    def apply_random_edits(words, n_edits):
        words = list(words)
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = rng.choice(WORDS[:30])
        return words[: len(words) - rng.randrange(3)]

    cluster_base, passage, chain = (
        rng.choices(WORDS, k=length) for length in (90, 60, 300)
    )
    texts += [apply_random_edits(cluster_base, rng.randrange(5)) for _ in range(150)]
    for _ in range(40):
        base = rng.choices(WORDS, k=rng.choice([4, 8, 30, 120, 1500]))
        texts += [
            apply_random_edits(base, rng.randrange(1 + len(base) // 25))
            for _ in range(rng.randrange(1, 5))
        ]
    texts += [chain[start : start + 60] for start in range(0, 240, 6)]
    texts += [passage + rng.choices(WORDS, k=rng.randrange(40)) for _ in range(50)]
    rng.shuffle(texts)
    return list(enumerate(map(" ".join, texts)))


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aAbÉé \t\n\x0b\x0c\r\x1c\x85\xa0", max_size=30), max_size=6),
    st.integers(1, 5),
)
def test_hashed_shingle_intersections_match_unhashed(texts, width):
    hashed = compute_shingle_sets(pa.array(texts, pa.string()), width)
    unhashed = [shingles(text, width) for text in texts]
    assert count_intersections(hashed, hashed).tolist() == [
        [len(a & b) for b in unhashed] for a in unhashed
    ]


def test_count_intersections_handles_rare_and_frequent_elements():
    rng = np.random.default_rng(0)
    sets = [set(rng.zipf(1.3, 40).tolist()) for _ in range(120)]
    left = RaggedArray.of_lists(sets[:50], np.int64)
    right = RaggedArray.of_lists(sets[30:], np.int64)
    assert count_intersections(left, right).tolist() == [
        [len(a & b) for b in sets[30:]] for a in sets[:50]
    ]


def test_prefix_extends_only_over_low_frequency_shingles():
    rare = [2] * 20
    skewed = [2] * 7 + [10_000] * 13
    mostly_private = [2] * 14
    frequencies = RaggedArray.of_lists([rare, skewed, mostly_private], np.int64)
    matches, lengths = choose_prefixes(
        frequencies, np.full(3, 20), Fraction(3, 4), max_matches=8
    )
    assert (matches.tolist(), lengths.tolist()) == ([8, 2, 1], [13, 7, 0])


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(),
        JaccardJoin(sets_per_block=8, max_matches=30),
        JaccardJoin(2, 0.5, 1, sets_per_block=20),
    ],
)
def test_finds_and_counts_each_similar_pair_once(spark, monkeypatch, join):
    monkeypatch.setattr(block_join, "_BLOCKS_PER_SALT", 4)
    rows = make_near_duplicate_corpus(join.max_matches)
    expected = brute_force_jaccard_join(rows, join.width, round(100 * join.threshold))
    assert_same_rows(join.components(documents(spark, rows)), expected)


def test_components_are_complete_without_link_counts(spark):
    rows = make_near_duplicate_corpus(5)
    components_df = JaccardJoin(sets_per_block=3).components(
        documents(spark, rows), count_links=False
    )
    assert_same_rows(components_df, [row[:3] for row in brute_force_jaccard_join(rows)])


def test_large_cluster_is_deduplicated_without_comparing_all_block_pairs(
    spark, monkeypatch
):
    pair_counts = []
    original_compare = BlockJoin._compare
    monkeypatch.setattr(
        BlockJoin,
        "_compare",
        lambda *args: pair_counts.append(args[-1].count()) or original_compare(*args),
    )
    rows = [
        (
            doc_id,
            " ".join(
                [
                    *WORDS[: doc_id % 150],
                    f"edit{doc_id}",
                    *WORDS[doc_id % 150 + 1 : 150],
                ]
            ),
        )
        for doc_id in range(3000)
    ]
    deduped_df = JaccardJoin(sets_per_block=30).drop_near_duplicates(
        documents(spark, rows)
    )
    assert_same_rows(deduped_df.select("doc_id"), [(0,)])
    assert sum(pair_counts) < 300


def test_handles_edge_case_rows_and_threshold_boundary_without_broadcast(
    spark, set_conf, monkeypatch
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(bounds, "MAX_BROADCAST_BYTES", -1)
    at_threshold = [(20, " ".join(WORDS[:104])), (21, " ".join(WORDS[:79]))]
    below_threshold = [(22, " ".join(WORDS[200:304])), (23, " ".join(WORDS[200:278]))]
    rows = make_edge_case_rows() + at_threshold + below_threshold
    components_df = JaccardJoin().components(
        with_clashing_columns(documents(spark, rows))
    )
    assert {(21, 75, 20, 1), (23, 74, 23, 0)} <= set(brute_force_jaccard_join(rows))
    assert_same_rows(components_df, brute_force_jaccard_join(rows))


def test_keeps_one_row_per_component(spark):
    text = generate_text(0, 100)
    rows = [
        (3, text),
        (3, text),
        (3, f"{text} more"),
        (9, text.lower()),
        (None, text),
        (4, None),
        (5, ""),
        (6, "own"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    deduped_df = JaccardJoin().drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df.select("doc_id"), [(3,), (4,), (5,), (6,)])


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((399, leaf) for leaf in range(100, 400)),
    ]
    edges += [(rng.randrange(400, 600), rng.randrange(400, 600)) for _ in range(120)]
    roots = [min(component) for component in find_components(600, edges)]
    assert label_components(600, *np.array(edges).T).tolist() == roots
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert_same_rows(
        components_df, [(node, root) for node, root in enumerate(roots) if node != root]
    )


def test_private_shingle_count_peak_memory_is_under_twice_input_size():
    n_keys = 1_000_000
    keys = np.arange(n_keys) % 900_000
    owners = np.repeat([1, 3], n_keys // 2)
    bucket_table = pa.table(
        shingle_census._pack_by_bucket(np.zeros(n_keys, np.int64), keys, owners)
    )
    tracemalloc.start()
    try:
        partial_counts = shingle_census._count_private_keys(1, bucket_table)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert shingle_census._sum_private_counts(partial_counts)[
        "n_private"
    ].to_pylist() == [400_000, 400_000]
    assert peak_bytes < 2 * bucket_table.nbytes

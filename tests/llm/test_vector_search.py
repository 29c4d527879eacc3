"""Tests for cover trees and dual-tree search, using brute-force search as the reference."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, table_to_rows
from tests.llm.corpora import with_clashing_columns
from wavetally.llm import vector_search
from wavetally.llm.cover_tree import CoverTree, DualTreeSearch
from wavetally.llm.vector_search import quantize, top_inner_products


def brute_force_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector, strict=False)), vec_id)
            for vec_id, vector in candidates
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        )


def make_clustered_vectors(n_vectors, dimension, n_clusters):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(n_clusters, dimension))
    centroids *= 1000 / np.linalg.norm(centroids, axis=1, keepdims=True)
    return rng.normal(centroids[rng.integers(n_clusters, size=n_vectors)], 8).astype(
        int
    )


def table(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>")


def measure_scan_fraction(vectors, k, leaf_size):
    ids = np.arange(len(vectors))
    query_tree = CoverTree.build(ids[::10], vectors[::10], leaf_size)
    search = DualTreeSearch(
        query_tree,
        CoverTree.from_bytes(CoverTree.build(ids, vectors, leaf_size).to_bytes()),
        k,
    )
    positions, neighbor_ids, scores = search.run()
    rows = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_top_k(rows[::10], rows, k)
    ]
    assert sorted(
        zip(
            query_tree.ids[positions].tolist(),
            neighbor_ids.tolist(),
            scores.tolist(),
            strict=True,
        )
    ) == sorted(expected)
    return search.n_products / (len(vectors) * len(query_tree.ids))


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree.build(
        np.arange(600), make_clustered_vectors(600, 5, 7), leaf_size=4
    )
    points = tree.vectors.astype(float)
    assert sorted(tree.ids) == list(range(600))
    for node in tree.nodes:
        node_points = points[node["start"] : node["stop"]]
        assert np.linalg.norm(
            node_points - node_points[0], axis=1
        ).max() == pytest.approx(node["radius"])
        if len(children := tree.nodes[node["first_child"] :][: node["n_children"]]):
            assert [*children["start"], node["stop"]] == [
                node["start"],
                *children["stop"],
            ]
            distances = np.linalg.norm(
                points[children["start"], None] - points[children["start"]], axis=2
            )
            assert (
                distances[np.triu_indices(len(children), 1)].min()
                >= children["radius"].max() - 1e-9
            )


def test_clustered_vectors_are_mostly_pruned():
    assert (
        measure_scan_fraction(make_clustered_vectors(2000, 8, 20), k=5, leaf_size=8)
        < 0.15
    )


@pytest.mark.parametrize(
    "vectors",
    [
        np.random.default_rng(1).integers(-1, 2, (400, 3)),
        np.random.default_rng(2).integers(-30, 30, (300, 64)),
        np.random.default_rng(3).integers(-(2**29), 2**29, (100, 4)),
        np.random.default_rng(4).integers(-129, 129, (100, 1)),
        np.eye(80, dtype=int),
        np.zeros((60, 2), int),
    ],
    ids=["ties", "isotropic", "huge", "line", "equidistant", "zeros"],
)
def test_search_matches_brute_force(vectors):
    measure_scan_fraction(vectors, k=7, leaf_size=5)


def test_forest_prunes_distant_trees_and_splits_skewed_vectors(spark, monkeypatch):
    vectors = make_clustered_vectors(900, 6, 8)
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    searched_fractions = []
    original_search = vector_search._search

    def search_spy(pairs, trees, k):
        searched_fractions.append(
            pairs.count()
            / trees.where("is_query").count()
            / trees.where("not is_query").count()
        )
        return original_search(pairs, trees, k)

    monkeypatch.setattr(vector_search, "_search", search_spy)
    actual_df = top_inner_products(
        table(spark, rows[::4]),
        table(spark, rows),
        4,
        components_per_tree=600,
        leaf_size=8,
    )
    assert_same_rows(actual_df, brute_force_top_k(rows[::4], rows, 4))
    assert sum(searched_fractions) < 0.5


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [1, 2]),
        (3, [-5]),
        (4, []),
        (5, [0, 0, 9]),
        (6, [3, 3]),
        (6, [3, 3]),
        (6, [1, 0]),
    ]
    vectors = with_clashing_columns(
        table(spark, [*valid_rows, (7, None), (8, [1, None]), (None, [9, 9])])
    )
    actual_df = top_inner_products(vectors, vectors, 20, components_per_tree=6)
    assert_same_rows(actual_df, brute_force_top_k(valid_rows, valid_rows, 20))


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [
        [0.5, -0.01, 0.0],
        [],
        None,
        [1.0, None],
        [math.nan],
        [math.inf],
        [-math.inf],
    ]
    df = spark.createDataFrame([(vector,) for vector in vectors], "vector array<float>")
    assert table_to_rows(df.select(quantize(F.col("vector"), 64))) == [
        ([32, -1, 0],),
        ([],),
        *[(None,)] * 5,
    ]

"""Tests for text statistics, lasso optimality conditions and the quality classifier on held-out text."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    WORDS,
    documents,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from wavetally.llm.quality import drop_low_quality, score_quality, train_quality_model
from wavetally.llm.rule_ensemble import (
    Condition,
    Rule,
    RuleEnsemble,
    fit_rule_ensemble,
    fit_lasso_logistic,
)
from wavetally.llm.text_statistics import STATISTICS, measure_texts

LABELS_SCHEMA = "doc_id long, quality int"


def generate_corrupted_text(seed):
    """Generate synthetic text with one of three kinds of deliberate corruption."""
    words = random.Random(seed).choices(WORDS, k=20 + seed % 200)
    return [
        " ".join(words[:1] * len(words)),
        "!! ".join(words).upper(),
        " | 404 ".join(words),
    ][seed % 3]


def test_statistics_match_hand_computed_values():
    statistics = measure_texts(
        pa.array(["", "Éa éa 12 #\nlonger, éa\n\nlonger, éa", "éa"])
    )
    assert not statistics[:, 0].any()
    assert dict(zip(STATISTICS, statistics[:, 1], strict=True)) == pytest.approx(
        {
            "n_chars": 33,
            "n_words": 8,
            "n_lines": 3,
            "symbol_share": 1 / 33,
            "letter_share": 19 / 33,
            "capital_share": 1 / 33,
            "digit_share": 2 / 33,
            "space_share": 8 / 33,
            "punctuation_share": 2 / 33,
            "mean_word_length": 25 / 8,
            "short_word_share": 6 / 8,
            "letterless_word_share": 2 / 8,
            "distinct_word_share": 4 / 8,
            "top_word_share": 4 / 8,
            "doubled_word_share": 1 / 8,
            "distinct_bigram_share": 6 / 7,
            "distinct_line_share": 2 / 3,
            "words_per_line": 8 / 3,
        }
    )


def test_lasso_converges_to_sparse_optimum():
    rng = np.random.default_rng(0)
    features = rng.integers(2, size=(3000, 40), dtype=np.uint8)
    labels = (
        rng.logistic(size=3000) < 3.0 * features[:, 0] - 2.0 * features[:, 1]
    ).astype(np.uint8)
    weights = fit_lasso_logistic(features, labels, np.ones(3000), penalty=0.02)
    residuals = (1 / (1 + np.exp(-weights[0] - features @ weights[1:])) - labels) / 3000
    assert np.flatnonzero(weights[1:]).tolist() == [0, 1]
    assert [residuals.sum(), *residuals @ features[:, :2]] == pytest.approx(
        [0, -0.02, 0.02], abs=1e-4
    )
    assert np.abs(residuals @ features).max() < 0.0201


def test_rule_ensemble_learns_conjunction_and_compiles_to_column(spark):
    statistics = dict(
        zip("abcd", np.random.default_rng(0).random((4, 4000)), strict=True)
    )
    labels = ((statistics["a"] > 0.3) & (statistics["b"] <= 0.6)).astype(int)
    model = fit_rule_ensemble(
        {name: values[:3000] for name, values in statistics.items()}, labels[:3000]
    )
    assert len(model.rules) < 25
    assert {condition.statistic for condition in model.rules[0].conditions} == {
        "a",
        "b",
    }
    assert RuleEnsemble.from_json(model.to_json()) == model

    probabilities_df = spark.createDataFrame(pa.table(statistics)).select(
        model.probability(F.struct(*statistics))
    )
    log_odds = model.intercept + sum(
        rule.weight * rule.holds(statistics) for rule in model.rules
    )
    np.testing.assert_allclose(
        probabilities_df.toArrow()[0], 1 / (1 + np.exp(-log_odds))
    )
    assert np.mean((log_odds > 0)[3000:] == labels[3000:]) > 0.99


def test_drops_only_low_quality_held_out_documents(spark):
    rows = [
        (
            doc_id,
            (
                generate_corrupted_text(doc_id)
                if doc_id % 4 == 0
                else generate_text(doc_id, 5 + doc_id % 200)
            ),
        )
        for doc_id in range(900)
    ]
    docs = with_clashing_columns(documents(spark, rows))
    train_labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(600)]
    labels = spark.createDataFrame(
        [*train_labels, *train_labels[:50], (1, None), (2, 7), (None, 0), (10**6, 0)],
        LABELS_SCHEMA,
    )
    model = train_quality_model(docs, labels, max_examples=400)
    assert train_quality_model(docs.repartition(5), labels, max_examples=400) == model
    filtered_df = drop_low_quality(docs.where("doc_id >= 600"), model, 0.3)
    assert filtered_df.columns == docs.columns
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id in range(600, 900) if doc_id % 4],
    )


def test_scores_all_edge_case_rows_using_only_text(spark):
    model = RuleEnsemble(0.0, (Rule((Condition("n_words", True, 0.5),), 1.0),))
    scored_df = score_quality(
        with_clashing_columns(documents(spark, make_edge_case_rows())), model
    )
    expected = [
        (doc_id, 1 / (1 + np.exp(-1.0)) if (text or "").strip() else 0.5)
        for doc_id, text in make_edge_case_rows()
    ]
    assert_same_rows(
        scored_df.select("doc_id", "score"),
        [(doc_id, float(score)) for doc_id, score in expected],
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(1, 1), (2, 1)], 0.75)])
def test_score_falls_back_to_smoothed_prior_without_both_classes(spark, labels, score):
    docs = documents(spark, [(1, "a"), (2, None)])
    model = train_quality_model(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert_same_rows(score_quality(docs, model).select("score"), [(score,)] * 2)

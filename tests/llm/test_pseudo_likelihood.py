"""Gradient checks for the window network and evaluation of the trained model on held-out text."""

from __future__ import annotations

import math
import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    WORDS,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from wavetally.llm.lexicon import build_lexicon
from wavetally.llm.pseudo_likelihood import LocalSgdTrainer, score_documents
from wavetally.llm.ragged import RaggedArray
from wavetally.llm.window_network import BOUNDARY, Architecture, RmsProp, WindowNetwork

SMALL_ARCHITECTURE = Architecture(n_classes=8)


def generate_markov_text(seed, n_words=80):
    """Generate words from a 40-state Markov chain in which each word has two possible successors."""
    rng = random.Random(seed)
    steps = np.cumsum(
        [rng.randrange(40), *(rng.choice([1, 7]) for _ in range(n_words - 1))]
    )
    return [WORDS[step % 40] for step in steps]


@pytest.fixture(scope="module")
def network():
    untrained = WindowNetwork.untrained(Architecture(2, 3, 4, 5), np.arange(9), seed=0)
    return WindowNetwork(untrained.architecture, 4 * untrained.weights.astype(float))


@pytest.fixture(scope="module")
def forked():
    untrained = WindowNetwork.untrained(
        Architecture(2, 3, 4, 6).with_symbols(40), np.arange(40) ** 2, seed=0
    )
    return replace(
        untrained,
        weights=np.random.default_rng(0).normal(0, 0.5, len(untrained.weights)),
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark,
        [(doc_id, " ".join(generate_markov_text(doc_id))) for doc_id in range(1500)],
        n_partitions=5,
    )
    return LocalSgdTrainer(SMALL_ARCHITECTURE, batch_size=128).fit(docs)


def test_windows_mask_target_symbol_and_stop_at_document_boundaries():
    windows = SMALL_ARCHITECTURE.windows(
        RaggedArray.of_lists([[1, 2, 3], [], [4]], np.int32)
    )
    assert windows.tolist() == [
        [0, 0, 2, 3],
        [0, 1, 3, 0],
        [1, 2, 0, 0],
        [BOUNDARY] * 4,
    ]


@pytest.mark.parametrize("reach", [1, 2, 4])
@pytest.mark.parametrize("lengths", [[0], [1], [3], [0, 1, 2, 0, 9, 3, 1, 0]])
def test_windows_pad_short_documents_for_any_context_size(reach, lengths):
    texts = [list(range(1, length + 1)) for length in lengths]
    padded = [[BOUNDARY] * reach + text + [BOUNDARY] * reach for text in texts]
    spans = [
        text[start : start + 2 * reach + 1]
        for text in padded
        for start in range(len(text) - 2 * reach)
    ]
    windows = Architecture(reach).windows(RaggedArray.of_lists(texts, np.int32))
    assert windows.tolist() == [span[:reach] + span[-reach:] for span in spans]


@pytest.mark.parametrize("scale", [1, 1000])
def test_symbol_probabilities_sum_to_one(network, scale):
    network = WindowNetwork(network.architecture, scale * network.weights)
    assert np.exp(
        network.log_probabilities(np.tile([3, 0, 8, 1], (9, 1)), np.arange(9))
    ).sum() == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    windows = rng.integers(9, size=(30, 4))
    symbols = rng.integers(9, size=30)

    def loss(weights):
        return (
            -WindowNetwork(network.architecture, weights)
            .log_probabilities(windows, symbols)
            .mean()
        )

    steps = 1e-6 * np.eye(len(network.weights))
    expected = [
        (loss(network.weights + step) - loss(network.weights - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(network.gradient(windows, symbols), expected, atol=1e-7)


@pytest.mark.parametrize("scale", [1, 1000])
def test_hierarchical_softmax_probabilities_sum_to_one(forked, scale):
    forked = replace(forked, weights=scale * forked.weights)
    assert np.exp(
        forked.log_probabilities(np.tile([3, 0, 38, 1], (40, 1)), np.arange(40))
    ).sum() == pytest.approx(1)


def test_hierarchical_softmax_gradient_matches_finite_differences(forked):
    rng = np.random.default_rng(1)
    windows = rng.integers(40, size=(60, 4))
    symbols = rng.integers(40, size=60)

    def loss(weights):
        return (
            -replace(forked, weights=weights).log_probabilities(windows, symbols).mean()
        )

    steps = 1e-6 * np.eye(len(forked.weights))
    expected = [
        (loss(forked.weights + step) - loss(forked.weights - step)) / 2e-6
        for step in steps
    ]
    np.testing.assert_allclose(forked.gradient(windows, symbols), expected, atol=1e-7)


def test_sparse_updates_match_dense_updates(forked):
    rng = np.random.default_rng(2)
    optimizer = RmsProp(forked, 0.01)
    squared_grads = 0
    for step in range(1, 30):
        windows = rng.integers(40, size=(3, 4))
        symbols = rng.integers(40, size=3)
        optimizer.step(windows, symbols)
        gradient = forked.gradient(windows, symbols)
        squared_grads = 0.99 * squared_grads + 1e-12 + gradient**2
        forked = replace(
            forked,
            weights=forked.weights
            - 0.1 * gradient * np.sqrt((1 - 0.99**step) / squared_grads),
        )
    np.testing.assert_allclose(optimizer.network.weights, forked.weights, atol=1e-9)


def test_long_minibatch_run_matches_dense_updates(forked):
    rng = np.random.default_rng(3)
    optimizer = RmsProp(forked, 0.001)
    squared_grads = 0
    windows = rng.integers(40, size=(44_007, 4))
    symbols = rng.integers(40, size=44_007)
    order = rng.permutation(len(symbols))
    optimizer.steps(windows, symbols, order, 40)
    for step, batch_indices in enumerate(np.split(order, range(40, len(order), 40)), 1):
        gradient = forked.gradient(windows[batch_indices], symbols[batch_indices])
        squared_grads = 0.99 * squared_grads + 1e-12 + gradient**2
        forked = replace(
            forked,
            weights=forked.weights
            - 0.01 * gradient * np.sqrt((1 - 0.99**step) / squared_grads),
        )
    np.testing.assert_allclose(optimizer.network.weights, forked.weights, atol=1e-9)


@pytest.mark.parametrize("scale", [1, 1000])
def test_large_batch_matches_chunked_computation(forked, scale):
    forked, rng = replace(
        forked, weights=scale * forked.weights
    ), np.random.default_rng(4)
    windows = rng.integers(40, size=(35_000, 4))
    symbols = rng.integers(40, size=35_000)
    chunks = list(zip(np.split(windows, 350), np.split(symbols, 350), strict=True))
    expected = np.concatenate([forked.log_probabilities(*chunk) for chunk in chunks])
    np.testing.assert_allclose(
        forked.log_probabilities(windows, symbols), expected, atol=1e-9
    )
    expected = np.mean([forked.gradient(*chunk) for chunk in chunks], axis=0)
    np.testing.assert_allclose(forked.gradient(windows, symbols), expected, atol=1e-7)


def test_step_does_not_materialize_logits_for_full_batch():
    architecture = Architecture(n_embedding=2, n_hidden=4)
    rng = np.random.default_rng(5)
    optimizer = RmsProp(
        WindowNetwork.untrained(architecture, np.ones(architecture.n_symbols), seed=0),
        0.01,
    )
    windows, symbols = (
        rng.integers(architecture.n_symbols, size=size)
        for size in [(20_000, 4), 20_000]
    )
    tracemalloc.start()
    try:
        optimizer.step(windows, symbols)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert (
        peak_bytes
        < len(symbols) * 2 * architecture.n_classes * optimizer.network.weights.itemsize
    )


def test_larger_vocabulary_does_not_widen_dense_layers(spark):
    trained = (
        LocalSgdTrainer(SMALL_ARCHITECTURE)
        .fit(
            documents(spark, [(doc_id, " ".join(WORDS[:300])) for doc_id in range(100)])
        )
        .network
    )
    assert trained.architecture.n_symbols >= 300
    assert all(
        trained.layers[name].shape == SMALL_ARCHITECTURE.shapes[name]
        for name in ("hidden", "classes", "members")
    )


@pytest.mark.parametrize("max_listed", [0, 100, 10_000])
def test_lexicon_counts_all_words_and_normalizes_shares_per_symbol(spark, max_listed):
    rows = [(doc_id, " ".join(WORDS[: 1 + 3 * doc_id])) for doc_id in range(200)]
    lexicon, unlisted_counts = build_lexicon(
        documents(spark, rows), SMALL_ARCHITECTURE.n_symbols, max_listed
    )
    assert len(lexicon.keys[:-1]) <= max_listed
    assert (
        lexicon.symbol_counts.sum()
        == sum(len(text.split()) for _, text in rows)
        + SMALL_ARCHITECTURE.n_symbols // 4
    )
    symbols, log_shares, unlisted = lexicon.encode(pa.array(rows[-1][1].split()))
    counts = dict(unlisted_counts.collect())
    assert set(counts) == set(unlisted.values)
    log_shares[unlisted.owners] += np.log([counts[key] for key in unlisted.values])
    totals = np.bincount(symbols.values, np.exp(log_shares))
    assert (
        BOUNDARY not in symbols.values
        and 0.85 < totals[totals > 0].min()
        and totals.max() < 1 + 1e-6
    )


@pytest.mark.parametrize("max_listed", [48, 100])
def test_scores_are_independent_of_max_listed_words(spark, max_listed):
    # Words tie on count in groups of five, so the cutoff of 48 words with dedicated symbols falls within a tie.
    rows = [(doc_id, " ".join(WORDS[: 5 + 5 * doc_id])) for doc_id in range(60)]
    edge_cases = [
        (None, rows[40][1]),
        (None, rows[50][1]),
        rows[30],
        (1, f"{WORDS[200]} " * 3),
        (2, "unseen"),
        (3, None),
    ]
    train_df = documents(spark, rows)
    test_df = documents(spark, rows + edge_cases)
    capped_model, full_model = (
        LocalSgdTrainer(SMALL_ARCHITECTURE, max_listed_words=limit).fit(train_df)
        for limit in (max_listed, 10_000)
    )
    assert (
        len(capped_model.lexicon.keys[:-1])
        <= max_listed
        < len(full_model.lexicon.keys[:-1])
    )
    assert_same_rows(
        score_documents(test_df, capped_model),
        score_documents(test_df, full_model),
        tolerance=1e-5,
    )


@pytest.mark.parametrize(("n_copies", "n_own"), [(99, 48), (100, 300)])
def test_vocabulary_grows_to_fit_frequent_words(spark, n_copies, n_own):
    text = " ".join(f"{word}ing" for word in WORDS[:300])
    trained = LocalSgdTrainer(SMALL_ARCHITECTURE).fit(
        documents(spark, [(doc_id, text) for doc_id in range(n_copies)])
    )
    symbols, log_shares, _ = trained.lexicon.encode(pa.array([text]))
    assert len(set(symbols.values[log_shares == 0])) == n_own
    assert (
        score_documents(documents(spark, [(0, text)]), trained)
        .first()
        .pseudo_log_likelihood
        < 0
    )


def test_predicts_held_out_text_from_bidirectional_context(spark, model):
    held_out = [generate_markov_text(seed) for seed in range(5000, 5040)]
    texts = [
        *held_out,
        *(random.Random(0).sample(words, len(words)) for words in held_out),
    ]
    scores = (
        score_documents(documents(spark, enumerate(map(" ".join, texts))), model)
        .orderBy("doc_id")
        .toArrow()
    )
    fluent, shuffled = scores["pseudo_perplexity"].to_numpy().reshape(2, -1)
    # One-sided context leaves two candidates per word, which would give a perplexity of 2.
    assert fluent.max() < 1.7 and shuffled.min() > 40


def test_score_is_sum_of_token_log_probabilities(spark, model):
    def reference_score(text):
        symbols, log_shares, _ = model.lexicon.encode(pa.array([text or ""]))
        padded = [BOUNDARY, BOUNDARY, *symbols.values, BOUNDARY, BOUNDARY]
        windows = np.array(
            [padded[i : i + 2] + padded[i + 3 : i + 5] for i in range(len(log_shares))]
        )
        if not len(windows):
            return 0, 0.0, None
        total = float(
            model.network.log_probabilities(windows, symbols.values).sum(dtype=float)
            + log_shares.sum()
        )
        return len(windows), total, math.exp(-total / len(windows))

    scores = score_documents(
        with_clashing_columns(documents(spark, make_edge_case_rows())), model
    )
    assert_same_rows(
        scores,
        [(doc_id, *reference_score(text)) for doc_id, text in make_edge_case_rows()],
        tolerance=1e-4,
    )

"""Tests for unit score models, using brute-force references, synthetic data with known structure and holdout sets."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import UNIT_SCORES_SCHEMA, frame, make_item_taxonomy, listing
from tests.comparing import assert_same_rows, table_to_rows
from wavetally.models import adjustment, factors, prediction, sheets
from wavetally.queries import inputs
from wavetally.queries.tables_sql import ITEM_TAXONOMY_SQL
from wavetally.spec import DEFAULT_SPEC


def rmse(predicted, actual):
    return float(np.sqrt(np.square(predicted - actual).mean()))


def test_units_without_shared_items_are_adjusted_to_wave_mean(spark):
    scores_df = frame(
        spark,
        [(1, 1, 2024, "A", 90.0), (1, 2, 2024, "B", 30.0), (1, 1, 2022, "A", 0.0)],
        UNIT_SCORES_SCHEMA,
    )
    adjusted_df = adjustment.compute_adjusted_unit_scores(scores_df).select(
        "raw_score", "adjusted_score"
    )
    assert_same_rows(adjusted_df, [(90.0, 60.0), (30.0, 60.0), (0.0, 0.0)])


def test_many_single_unit_items_do_not_change_unit_effect(spark):
    rng = np.random.default_rng(3)
    rows = [
        (1, unit, 2024, item, float(rng.integers(101)))
        for unit in range(20)
        for item in "ABC"[: 1 + unit % 3]
    ]
    # Items unique to one unit carry no information about its effect. Scoring them at the wave mean leaves that mean unchanged.
    single_unit_rows = [
        (1, 5, 2024, f"stray {i}", float(np.mean([row[-1] for row in rows])))
        for i in range(6000)
    ]
    adjusted_dfs = (
        adjustment.compute_adjusted_unit_scores(
            frame(spark, dataset, UNIT_SCORES_SCHEMA)
        )
        for dataset in (rows, rows + single_unit_rows)
    )
    assert_same_rows(
        *(df.select("org2", "adjusted_score") for df in adjusted_dfs), tolerance=1e-7
    )


def test_co_moments_match_numpy_when_items_span_multiple_blocks(spark):
    scores = (
        np.random.default_rng(5)
        .integers(101, size=(4, sheets.ITEMS_PER_BLOCK + 50))
        .astype(float)
    )
    rows = [
        (1, unit, 2024, f"{item:04}", score)
        for (unit, item), score in np.ndenumerate(scores)
    ]
    actual = (
        sheets.compute_item_co_moments(frame(spark, rows, UNIT_SCORES_SCHEMA))
        .orderBy("item_a", "item_b")
        .toArrow()
    )
    expected = 3 * np.cov(scores.T)[np.triu_indices(scores.shape[1], 1)]
    np.testing.assert_allclose(actual["co_moment"], expected, atol=1e-6)


def test_many_single_unit_items_do_not_change_correlations(spark):
    rng = np.random.default_rng(4)
    rows = [
        (1, unit, 2024, item, float(rng.integers(101)))
        for unit in range(600)
        for item in "AB"
    ]
    single_unit_rows = [
        (1, unit, 2024, f"stray {unit} {n}", 1.0)
        for unit in range(600)
        for n in range(5)
    ]
    clean_df, noisy_df = (
        frame(spark, dataset, UNIT_SCORES_SCHEMA)
        for dataset in (rows, rows + single_unit_rows)
    )
    assert_same_rows(
        sheets.compute_cross_unit_item_correlations(noisy_df),
        sheets.compute_cross_unit_item_correlations(clean_df),
    )


def test_factor_model_recovers_latent_structure_and_classifies_subthemes(spark):
    # One (listed subtheme, true latent trait) pair per item.
    ground_truth = [
        *[(1, 0)] * 3,
        *[(2, 1)] * 3,
        (2, 0),
        *[(3, 2)] * 2,
        *[(4, 2)] * 2,
        (5, 1),
    ]
    rng = np.random.default_rng(0)
    traits = rng.normal(size=(1500, 3))
    rows = [
        (
            1,
            unit,
            2019 + unit % 2,
            f"I{n:02}",
            40 + 20 * (unit % 2) + 8 * traits[unit, trait] + rng.normal(0, 6),
        )
        for unit in range(len(traits))
        for n, (_, trait) in enumerate(ground_truth)
        if rng.random() < 0.9
    ]
    items_df = make_item_taxonomy(
        spark,
        [listing(f"I{n:02}", subtheme) for n, (subtheme, _) in enumerate(ground_truth)],
    )
    model_df = factors.fit_item_factor_model(
        frame(spark, rows, UNIT_SCORES_SCHEMA), items_df
    )

    model_pdf = model_df.toPandas().sort_values("item")
    assert (
        len(
            set(
                zip(model_pdf.factor, (trait for _, trait in ground_truth), strict=True)
            )
        )
        == model_pdf.factor.nunique()
        == 3
    )
    np.testing.assert_allclose(model_pdf.loading, 0.8, atol=0.05)
    assert model_pdf.item[~model_pdf.fits_subtheme].tolist() == ["I06"]
    assert model_pdf.converged.all() and (model_pdf.n_factors == 3).all()
    assert (
        model_pdf.held_out_error.max() < 0.07 < 0.2 < model_pdf.one_factor_error.min()
    )
    unconverged_df = factors.fit_item_factor_model(
        frame(spark, rows, UNIT_SCORES_SCHEMA), items_df, n_factors=3, max_steps=2
    )
    assert table_to_rows(
        factors.assess_subtheme_validity(unconverged_df).select("converged").distinct()
    ) == [(False,)]
    verdicts_df = factors.assess_subtheme_validity(model_df).select(
        "subtheme_id", "verdict"
    )
    assert_same_rows(
        verdicts_df,
        enumerate(["distinct", "split", "merged", "merged", "untestable"], 1),
    )


@pytest.mark.parametrize("n_units", [3, 4, 5, 12])
def test_factor_model_is_fitted_on_all_units_regardless_of_holdout_split(
    spark, n_units
):
    rng = np.random.default_rng(2)
    scores = rng.normal(50, 10, (n_units, 1)) + rng.normal(0, 6, (n_units, 2))
    rows = [
        (1, unit, 2024, "AB"[item], score)
        for (unit, item), score in np.ndenumerate(scores)
    ]
    items_df = make_item_taxonomy(spark, [listing(item, 1) for item in "AB"])
    model_df = factors.fit_item_factor_model(
        frame(spark, rows, UNIT_SCORES_SCHEMA), items_df
    )
    loadings = model_df.toPandas().loading
    assert len(loadings) == 2 and loadings.prod() == pytest.approx(
        np.corrcoef(scores.T)[0, 1]
    )
    assert table_to_rows(
        factors.assess_subtheme_validity(model_df).select("n_items", "verdict")
    ) == [(2, "distinct")]


def test_latest_wave_does_not_leak_into_forecasts(spark, odd_dir):
    scores_df = inputs.unit_scores(spark, odd_dir, DEFAULT_SPEC)
    items_df = inputs.items(spark, odd_dir)
    perturbed_df = scores_df.withColumn(
        "score", F.expr("if(wave = 2024, 3 * org2, score)")
    ).where("wave < 2024 OR org1 = 1")
    forecast_dfs = (
        prediction.forecast_latest_wave(df, items_df).drop("actual")
        for df in (scores_df, perturbed_df)
    )
    assert_same_rows(*forecast_dfs, tolerance=0)


def test_forecast_without_history_carries_forward_last_score_clipped_to_scale(spark):
    scores_df = frame(
        spark, [(1, 1, 2022, "A", 104.0), (1, 2, 2022, "A", 40.0)], UNIT_SCORES_SCHEMA
    )
    forecasts_df = prediction.forecast_latest_wave(
        scores_df, make_item_taxonomy(spark, [])
    )
    assert_same_rows(
        forecasts_df.select("actual", "predicted"), [(None, 100.0), (None, 40.0)]
    )


def test_held_out_scores_do_not_leak_into_imputation(spark, odd_dir):
    scores_df = inputs.unit_scores(spark, odd_dir, DEFAULT_SPEC)
    items_df = inputs.items(spark, odd_dir)
    imputed_df = prediction.impute_missing_scores(scores_df, items_df)
    perturbed_rows = [
        (*row[:4], 0.0 if row[5] == "test" else row[4])
        for row in table_to_rows(imputed_df)
        if row[5] != "missing"
    ]
    reimputed_df = prediction.impute_missing_scores(
        frame(spark, perturbed_rows, UNIT_SCORES_SCHEMA), items_df
    )
    assert_same_rows(
        reimputed_df.drop("actual", "item_mean"),
        imputed_df.drop("actual", "item_mean"),
        tolerance=0,
    )

"""Exploratory factor analysis of the items, used to check the construct validity of the published subthemes.

Spark aggregates all unit scores into an item correlation matrix. Factors are extracted from it by iterated
principal axis factoring and rotated with varimax (Kaiser, 1958). The taxonomy is not an input to the fit, so
agreement between factors and subthemes is independent evidence. The number of factors is chosen by two-fold
cross-validation: a model fitted on a random half of the units predicts the correlations in the other half.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavetally.functions.ordering import first_by, round_for_comparison
from wavetally.functions.statistics import correlation
from wavetally.models.batches import model_frame
from wavetally.models.sheets import (
    MIN_UNITS,
    POWER_SUMS,
    centre_power_sums,
    compute_item_power_sums,
)

MAX_ITEM_PAIRS = 2_000_000

# Extraction and rotation both improve a bounded objective monotonically, so the gain per step always falls below this.
_CONVERGENCE_TOLERANCE = 1e-9
# Early stopping: end the search once this many additional factors have failed to lower the held-out error.
_PATIENCE = 3
_MIN_UNIQUENESS = 0.005
_LOADING_COLUMNS = ("factor", "loading", "cross_loading", "communality")
_FIT_COLUMNS = ("n_factors", "held_out_error", "one_factor_error", "converged")


def fit_item_factor_model(
    scores: DataFrame,
    items: DataFrame,
    n_factors: int | None = None,
    max_steps: int | None = None,
) -> DataFrame:
    """Fit a factor model to ``unit_scores`` and return one row per item that varies across units.

    ``factor`` is the item's primary factor and ``loading`` its loading on that factor. ``cross_loading`` is its
    second largest absolute loading, and ``communality`` is the share of its variance explained by all factors.
    ``fits_subtheme`` is true if ``factor`` equals ``subtheme_factor``, the dominant factor of the item's subtheme
    in the ``items`` taxonomy.

    Every row also carries model-level diagnostics: ``n_factors``, ``held_out_error`` (RMSE of the predicted
    correlations), ``one_factor_error`` (the single-factor baseline) and ``converged``, which is false only if
    ``max_steps`` was reached. The errors are null if there are too few units to split into two folds.
    """
    item_codes, (correlations, *folds) = _compute_within_wave_correlations(scores)
    errors = (
        _compute_held_out_errors(folds, n_factors, max_steps)
        if item_codes
        else {1: None}
    )
    n_factors = n_factors or min(errors, key=lambda k: errors[k] or 0)
    loadings, converged = (
        _fit_loadings(correlations, n_factors, max_steps)
        if item_codes
        else (np.empty((0, 1)), True)
    )
    diagnostics = {
        "n_factors": n_factors,
        "held_out_error": errors[n_factors],
        "one_factor_error": errors[1],
        "converged": converged,
    }
    primary_factor = np.abs(loadings).argmax(axis=1)
    sorted_abs_loadings = np.sort(np.abs(np.pad(loadings, [(0, 0), (1, 0)])), axis=1)
    columns = {
        "item": item_codes,
        "factor": primary_factor + 1,
        "loading": loadings[np.arange(len(item_codes)), primary_factor],
        "cross_loading": sorted_abs_loadings[:, -2],
        "communality": np.square(loadings).sum(axis=1),
        **{name: [value] * len(item_codes) for name, value in diagnostics.items()},
    }
    schema = (
        "item string, factor int, loading double, cross_loading double, communality double, "
        "n_factors int, held_out_error double, one_factor_error double, converged boolean"
    )
    fitted = model_frame(scores.sparkSession, schema, columns).join(
        items.select("item", "subtheme_id"), "item"
    )

    sum_squared_loadings = F.sum(F.pow("loading", 2)).over(
        Window.partitionBy("subtheme_id", "factor")
    )
    dominant = first_by([-round_for_comparison("strength"), "factor"], "factor").over(
        Window.partitionBy("subtheme_id")
    )
    return (
        fitted.withColumn("strength", sum_squared_loadings)
        .withColumn(
            "subtheme_factor", F.when(F.isnotnull("subtheme_id"), dominant["factor"])
        )
        .withColumn("fits_subtheme", F.col("factor") == F.col("subtheme_factor"))
        .select(
            "item",
            "subtheme_id",
            *_LOADING_COLUMNS,
            "subtheme_factor",
            "fits_subtheme",
            *_FIT_COLUMNS,
        )
    )


def assess_subtheme_validity(factor_model: DataFrame) -> DataFrame:
    """Classify each subtheme in the output of ``fit_item_factor_model``.

    ``verdict`` is ``untestable`` if the subtheme has a single item, ``split`` if its items load on different
    factors, ``merged`` if it shares its factor with another subtheme, and ``distinct`` otherwise.
    ``variance_extracted`` is the mean squared loading of the items that fit. Model diagnostics are passed through.
    """
    verdict = """CASE
        WHEN n_items = 1 THEN 'untestable'
        WHEN n_fitting < n_items THEN 'split'
        WHEN count_if(n_items > 1) OVER (PARTITION BY factor) > 1 THEN 'merged'
        ELSE 'distinct'
    END"""
    return (
        factor_model.where("subtheme_id IS NOT NULL")
        .groupBy("subtheme_id", F.col("subtheme_factor").alias("factor"))
        .agg(
            F.count("*").alias("n_items"),
            F.count_if("fits_subtheme").alias("n_fitting"),
            F.expr(
                "avg(loading * loading) FILTER (WHERE fits_subtheme) AS variance_extracted"
            ),
            *(F.max(name).alias(name) for name in _FIT_COLUMNS),
        )
        .withColumn("verdict", F.expr(verdict))
    )


def _compute_within_wave_correlations(
    scores: DataFrame,
) -> tuple[list[str], np.ndarray]:
    """Return the item codes and three correlation matrices: one for all units and one for each fold.

    Correlations are pooled within waves, so that a population-wide shift between waves isn't mistaken for a factor.
    """

    def pooled_correlation(condition: str) -> Column:
        return correlation(
            *(
                f"sum(if({condition}, {name}, NULL))"
                for name in ("co_moment", "spread_a", "spread_b")
            )
        )

    # Encode the fold in the lowest bit of the wave key, so that each fold is aggregated separately.
    scores_by_fold = scores.withColumn(
        "wave", F.expr("2L * wave + pmod(xxhash64(org1, org2), 2)")
    )
    # Each fold's sums contribute both to that fold and to the wave total, where `half` is null.
    sums = (
        compute_item_power_sums(scores_by_fold)
        .withColumn("half", F.expr("explode(array(pmod(wave, 2), NULL))"))
        .groupBy(F.shiftright("wave", 1).alias("wave"), "half", "item_a", "item_b")
        .agg(*(F.sum(name).alias(name) for name in ("n_units", *POWER_SUMS)))
    )
    pairs = (
        centre_power_sums(sums)
        .where(F.col("n_units") >= MIN_UNITS)
        .groupBy("item_a", "item_b")
        .agg(
            pooled_correlation("half IS NULL").alias("r"),
            pooled_correlation("half = 0").alias("even"),
            pooled_correlation("half = 1").alias("odd"),
        )
        .where("r IS NOT NULL")
        .limit(MAX_ITEM_PAIRS + 1)
        .toArrow()
    )
    if len(pairs) > MAX_ITEM_PAIRS:
        raise ValueError(
            f"A factor model of more than {MAX_ITEM_PAIRS:,} pairs of items is too large to collect"
        )
    item_codes = sorted(
        {
            code
            for side in ("item_a", "item_b")
            for code in pc.unique(pairs[side]).to_pylist()
        }
    )
    a, b = (
        pc.index_in(pairs[side], pa.array(item_codes, pa.string())).to_numpy()
        for side in ("item_a", "item_b")
    )
    matrices = np.full((3, len(item_codes), len(item_codes)), np.nan)
    matrices[:, a, b] = matrices[:, b, a] = [
        pairs[name].to_numpy() for name in ("r", "even", "odd")
    ]
    return item_codes, matrices


def _compute_held_out_errors(
    folds: Sequence[np.ndarray], n_factors: int | None, max_steps: int | None
) -> dict[int, float | None]:
    """Return the two-fold cross-validated RMSE of the correlations, keyed by number of factors."""
    valid_mask = np.isfinite(folds[0] + folds[1])

    def compute_rmse(k: int) -> float | None:
        if not valid_mask.any():
            return None
        fits = (_extract_factors(fold, k, max_steps)[0] for fold in folds)
        residuals = [
            (fit @ fit.T - held_out)[valid_mask]
            for fit, held_out in zip(fits, reversed(folds), strict=True)
        ]
        return float(np.sqrt(np.square(residuals).mean()))

    errors = {k: compute_rmse(k) for k in {1, n_factors or 1}}
    if n_factors is None and valid_mask.any():
        while len(errors) < min(
            len(valid_mask) // 2, min(errors, key=errors.get) + _PATIENCE
        ):
            errors[len(errors) + 1] = compute_rmse(len(errors) + 1)
    return errors


def _fit_loadings(
    correlations: np.ndarray, n_factors: int, max_steps: int | None
) -> tuple[np.ndarray, bool]:
    """Return the rotated loadings and a convergence flag.

    Factors are sorted by descending explained variance and signed so that their loadings have a non-negative sum.
    """
    extracted, extraction_converged = _extract_factors(
        correlations, n_factors, max_steps
    )
    rotated, rotation_converged = _rotate_varimax(extracted, max_steps)
    ordered = rotated[:, np.argsort(-np.square(rotated).sum(axis=0), kind="stable")]
    return (
        ordered * np.where(ordered.sum(axis=0) < 0, -1, 1),
        extraction_converged and rotation_converged,
    )


def _extract_factors(
    correlations: np.ndarray, n_factors: int, max_steps: int | None
) -> tuple[np.ndarray, bool]:
    """Run iterated principal axis factoring and return the loadings and a convergence flag.

    The diagonal and any pairs of items never asked together are missing. Each iteration imputes them from the model.
    """
    is_missing, loss = np.isnan(correlations), np.inf
    imputed = np.where(is_missing, np.nanmean(correlations), correlations)
    np.fill_diagonal(imputed, np.abs(np.nan_to_num(correlations)).max(axis=1))
    for _ in islice(count(), max_steps):
        eigenvalues, eigenvectors = np.linalg.eigh(imputed)
        loadings = eigenvectors[:, -n_factors:] * np.sqrt(
            eigenvalues[-n_factors:].clip(min=0)
        )
        implied = loadings @ loadings.T
        imputed = np.where(
            is_missing, implied.clip(-1, 1 - _MIN_UNIQUENESS), correlations
        )
        loss, previous_loss = np.square(imputed - implied).sum() / len(imputed), loss
        if converged := bool(previous_loss - loss < _CONVERGENCE_TOLERANCE):
            break
    communality_ratio = np.square(loadings).sum(axis=1, keepdims=True) / (
        1 - _MIN_UNIQUENESS
    )
    return loadings / np.sqrt(communality_ratio.clip(min=1)), converged


def _rotate_varimax(
    loadings: np.ndarray, max_steps: int | None
) -> tuple[np.ndarray, bool]:
    """Return the varimax-rotated loadings and a convergence flag."""
    rotated = loadings
    for _ in islice(count(), max_steps):
        u, _, vt = np.linalg.svd(
            loadings.T @ (rotated**3 - rotated * np.square(rotated).mean(axis=0))
        )
        rotated, previous = loadings @ u @ vt, rotated
        if (
            np.square(rotated).var(axis=0).sum() - np.square(previous).var(axis=0).sum()
            < _CONVERGENCE_TOLERANCE
        ):
            return rotated, True
    return rotated, False

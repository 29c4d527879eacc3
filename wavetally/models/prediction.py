"""Forecast unit scores for the next wave and impute missing ones.

Both models use a score's *deviation* from the item's mean in that wave (the ``level`` column). A single deviation
is mostly sampling noise, but averages over a unit's other items and waves are stable. These averages are window
aggregates within one unit, which has at most one score per item and wave, and are the features of a ridge regression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.models.linear import fit_ridge, compute_moments
from wavetally.models.sheets import build_score_sheets
from wavetally.schema import UNIT_KEYS, UNIT_WAVE_KEYS
from wavetally.session import materialize, repartition_by_keys
from wavetally.spec import DEFAULT_SPEC, SurveySpec

# Equivalent to ten examples with a ten-point deviation: stabilises small fits and is negligible in large ones.
RIDGE_PENALTY = 1000.0
SCALE_MIDPOINT = 50.0

# Window partition keys, in addition to the unit keys, over which deviations are averaged into features.
_FORECAST_POOLS = ((), ("subtheme_id",), ("subtheme_id", "item"))
_IMPUTATION_POOLS = (("subtheme_id", "item"), ("subtheme_id",), (), ("wave",))


def forecast_latest_wave(
    scores: DataFrame, items: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the predicted and actual latest-wave score for each ``unit_scores`` row in the preceding wave.

    The model is trained on changes in deviation between earlier waves; the latest wave is held out.
    With no training examples, it carries the last score forward.
    """
    last_wave, target_wave = spec.latest_pair
    past_scores = materialize(scores.where(F.col("wave") < target_wave))
    item_means = past_scores.groupBy("wave", "item").agg(F.avg("score").alias("level"))
    item_means = materialize(
        item_means.join(items.select("item", "subtheme_id"), "item", "left")
    )
    deviations = past_scores.join(
        broadcast_if_small(item_means), ["wave", "item"]
    ).withColumn("deviation", _deviation_from_level("score"))

    features = {}
    for partition_keys in _FORECAST_POOLS:
        wave_window = Window.partitionBy(*UNIT_KEYS, *partition_keys).orderBy("wave")
        features[f"now_{len(partition_keys)}"] = F.avg("deviation").over(
            wave_window.rangeBetween(0, 0)
        )
        features[f"so_far_{len(partition_keys)}"] = F.avg("deviation").over(wave_window)
    item_window = Window.partitionBy(*UNIT_KEYS, "subtheme_id", "item").orderBy("wave")
    change = F.lead("deviation").over(item_window) - F.col("deviation")
    with_features = repartition_by_keys(deviations, *UNIT_KEYS).withColumns(
        {**features, "change": change}
    )
    examples = materialize(
        with_features.select(*UNIT_WAVE_KEYS, "item", "score", "change", *features)
    )

    predicted = _clip_to_scale(
        F.col("score") + _fit_predict(examples, "change", list(features))
    )
    forecasts = examples.where(F.col("wave") == last_wave).select(
        *UNIT_KEYS, "item", "score", predicted
    )
    actuals = scores.where(F.col("wave") == target_wave).select(
        *UNIT_KEYS, "item", F.col("score").alias("actual")
    )
    return forecasts.join(actuals, [*UNIT_KEYS, "item"], "left").selectExpr(
        *UNIT_KEYS, "item", "score AS last_score", "actual", "predicted"
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row comparing the forecast RMSE with a baseline that carries the last score forward."""
    return _compare_rmse_to_baseline(
        forecasts.where("actual IS NOT NULL"), "last_score"
    )


def impute_missing_scores(
    scores: DataFrame, items: DataFrame, test_fraction: float = 0.1
) -> DataFrame:
    """Estimate a score for every combination of the units and items present in each wave of ``unit_scores``.

    ``role`` is ``missing`` where the unit has no score. A hash of the cell key holds out ``test_fraction`` of the
    known scores as ``test``; these are excluded from all means, features and training. ``item_mean`` is the
    baseline estimate.
    """
    is_test = (
        F.pmod(F.xxhash64(*UNIT_WAVE_KEYS, "item"), F.lit(10_000))
        < test_fraction * 10_000
    )
    train_score = F.when(~is_test, F.col("score"))
    sheets = materialize(build_score_sheets(scores))

    item_means = (
        sheets.select(*UNIT_WAVE_KEYS, F.inline("sheet"))
        .groupBy("wave", "item")
        .agg(F.avg(train_score).alias("level"))
    )
    fallback_means = (
        F.avg("level").over(Window.partitionBy(key)) for key in ("item", "wave")
    )
    item_means = item_means.withColumn(
        "level", F.coalesce("level", *fallback_means, F.lit(SCALE_MIDPOINT))
    )
    item_means = materialize(
        item_means.join(items.select("item", "subtheme_id"), "item", "left")
    )
    grid = _build_unit_item_grid(
        repartition_by_keys(sheets, *UNIT_KEYS), item_means
    ).withColumn("deviation", _deviation_from_level(train_score))

    features = {
        f"pool_{i}": _leave_one_out_mean(partition_keys)
        for i, partition_keys in enumerate(_IMPUTATION_POOLS)
    }
    with_features = grid.withColumns(features)
    examples = materialize(
        with_features.select(
            *UNIT_WAVE_KEYS, "item", "score", "level", "deviation", *features
        )
    )
    role = (
        F.when(F.isnull("score"), "missing")
        .when(is_test, "test")
        .otherwise("train")
        .alias("role")
    )
    predicted = _clip_to_scale(
        _round_to_fixed_point(F.col("level"))
        + _fit_predict(examples, "deviation", list(features))
    )
    return examples.select(
        *UNIT_WAVE_KEYS,
        "item",
        F.col("score").alias("actual"),
        role,
        predicted,
        F.col("level").alias("item_mean"),
    )


def evaluate_imputation(estimates: DataFrame) -> DataFrame:
    """Return one row comparing the imputation RMSE on the held-out scores with the item-mean baseline."""
    return _compare_rmse_to_baseline(estimates.where("role = 'test'"), "item_mean")


def _build_unit_item_grid(sheets: DataFrame, item_means: DataFrame) -> DataFrame:
    """Return one row per sheet and item in its wave, joined to ``item_means``. ``score`` is null where missing."""
    items_by_wave = item_means.groupBy("wave").agg(
        F.collect_list("item").alias("items")
    )
    missing_entries = "transform(array_except(items, sheet.item), item -> struct(item AS item, double(NULL) AS score))"
    return (
        sheets.join(broadcast_if_small(items_by_wave), "wave")
        .selectExpr(*UNIT_WAVE_KEYS, f"inline(concat(sheet, {missing_entries}))")
        .join(broadcast_if_small(item_means), ["wave", "item"])
    )


def _round_to_fixed_point(value: Column) -> Column:
    """Round to the nearest multiple of ``2**-20``, so that sums are exact and independent of row order."""
    return F.rint(value * 2**20) / 2**20


def _deviation_from_level(score: Column | str) -> Column:
    return _round_to_fixed_point(F.try_subtract(score, "level"))


def _leave_one_out_mean(partition_keys: Sequence[str]) -> Column:
    """Average the partition's non-null deviations, excluding the current row and shrunk by one pseudo-observation of 0."""
    window = Window.partitionBy(*UNIT_KEYS, *partition_keys)
    total = F.zeroifnull(F.sum("deviation").over(window)) - F.zeroifnull("deviation")
    return total / (
        F.count("deviation").over(window) + F.isnull("deviation").cast("int")
    )


def _fit_predict(examples: DataFrame, target: str, features: Sequence[str]) -> Column:
    """Fit a ridge regression on the rows with a non-null target and return its prediction as a column expression."""
    vectors = examples.where(F.isnotnull(target)).select(F.array(target, *features))
    model = fit_ridge(compute_moments(vectors, len(features) + 1), RIDGE_PENALTY)
    terms = (
        f"{weight:.6f}d * {name}"
        for weight, name in zip(model.coefficients, features, strict=True)
    )
    return F.expr(" + ".join([f"{model.intercept:.6f}d", *terms]))


def _clip_to_scale(score: Column) -> Column:
    return F.least(F.greatest(score, F.lit(0.0)), F.lit(100.0)).alias("predicted")


def _compare_rmse_to_baseline(
    predictions: DataFrame, baseline_column: str
) -> DataFrame:
    errors = predictions.selectExpr(
        "count(*) AS n_scores",
        "sqrt(avg(pow(predicted - actual, 2))) AS model_error",
        f"sqrt(avg(pow({baseline_column} - actual, 2))) AS baseline_error",
    )
    return errors.withColumn(
        "improvement", 1 - F.try_divide("model_error", "baseline_error")
    )

"""Compute subtheme and theme scores and their changes across waves.

Overall (whole-population) tables include display labels, while group-level tables contain only ids.
``compute_group_wave_changes`` and ``compute_trend_slopes`` reuse the output partitioning of
``compute_group_subtheme_scores``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavetally.functions.ordering import nulls_last, round_for_comparison
from wavetally.functions.waves import (
    consecutive_changes,
    wave_column_name,
    mean_per_wave,
    next_wave,
)
from wavetally.operators.joins import join_on_keys
from wavetally.operators.panel import ItemHistory
from wavetally.schema import GROUP_KEYS, SUBTHEME_ID_COLUMNS, SUBTHEME_LABEL_COLUMNS
from wavetally.spec import DEFAULT_SPEC, SurveySpec


def subtheme_scores(history: ItemHistory) -> DataFrame:
    """Compute the unweighted mean score of each subtheme's panel items per wave, with ids and labels."""
    return _compute_mean_scores(history, SUBTHEME_LABEL_COLUMNS).drop("n_scores")


def compute_group_subtheme_scores(history: ItemHistory) -> DataFrame:
    """Compute the mean score and score count per group, subtheme and wave, excluding items with no theme or subtheme."""
    scores_df = _compute_mean_scores(history, SUBTHEME_ID_COLUMNS)
    return scores_df.where(
        "theme_id IS NOT NULL AND subtheme_id IS NOT NULL AND n_scores > 0"
    )


def _compute_mean_scores(
    history: ItemHistory, subtheme_columns: Sequence[str]
) -> DataFrame:
    group_keys = [*history.by, *subtheme_columns]
    wave_structs = ", ".join(
        f"struct({wave:d} AS wave, sum({wave_column_name('rows', wave)}) AS n_rows, "
        f"sum({wave_column_name('scored', wave)}) AS n_scores, sum({wave_column_name('score_sum', wave)}) AS score_sum)"
        for wave in history.spec.waves
    )
    aggregated_df = (
        history.panel()
        .groupBy(*group_keys)
        .agg(F.expr(f"array({wave_structs}) AS totals"))
    )
    totals_df = (
        aggregated_df.select(*group_keys, F.inline("totals"))
        .where("n_rows > 0")
        .drop("n_rows")
    )
    if history.strays is not None:
        extra_waves_df = join_on_keys(
            history.strays,
            history.panel().select(*group_keys, "item"),
            [*history.by, "item"],
        )
        totals_df = totals_df.union(
            extra_waves_df.groupBy(*group_keys, "wave").sum("scored", "score_sum")
        )
    mean_score = "try_divide(score_sum, n_scores) AS mean_score"
    return totals_df.selectExpr(
        *history.by, "wave", *subtheme_columns, "n_scores", mean_score
    )


def compute_group_theme_trends(
    scores_df: DataFrame, by: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Compute theme scores as the mean of subtheme means, so that all subthemes are weighted equally."""
    return scores_df.groupBy(*by, "wave", "theme_id").agg(
        F.count("*").alias("n_subthemes"), F.avg("mean_score").alias("avg_score")
    )


def wave_changes(scores_df: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Compute the change in points between consecutive waves from the output of ``subtheme_scores``.

    Waves are joined on subtheme id, so an id with two different labels is matched under each label.
    """
    from_df = scores_df.withColumn(
        "wave_to", next_wave("wave", spec)
    ).withColumnsRenamed({"wave": "wave_from", "mean_score": "score_from"})
    to_df = scores_df.selectExpr(
        "subtheme_id", "wave AS wave_to", "mean_score AS score_to"
    )
    return from_df.join(to_df, ["subtheme_id", "wave_to"]).selectExpr(
        "subtheme",
        "theme",
        "wave_from",
        "wave_to",
        "score_from",
        "score_to",
        "score_to - score_from AS delta",
    )


def compute_group_wave_changes(
    scores_df: DataFrame,
    by: Sequence[str] = GROUP_KEYS,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Compute the change in points between consecutive waves from the output of ``compute_group_subtheme_scores``."""
    pivoted_df = scores_df.groupBy(*by, *SUBTHEME_ID_COLUMNS).agg(
        *mean_per_wave("mean_score", spec)
    )
    return pivoted_df.select(
        *by, *SUBTHEME_ID_COLUMNS, consecutive_changes(spec)
    ).where("delta IS NOT NULL")


def filter_latest_changes(
    changes_df: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Filter to the changes between the two most recent waves."""
    wave_from, wave_to = spec.latest_pair
    return changes_df.where(f"wave_from = {wave_from} AND wave_to = {wave_to}")


def rank_declines(
    changes_df: DataFrame,
    partition_by: Sequence[str],
    subtheme_column: str,
    top_n: int = 3,
) -> DataFrame:
    """Return the ``top_n`` subthemes with the lowest delta per partition. Includes gains if too few subthemes declined."""
    rank = F.row_number().over(
        Window.partitionBy(*partition_by).orderBy(
            nulls_last(round_for_comparison("delta"), subtheme_column)
        )
    )
    return changes_df.select(
        *partition_by, rank.alias("rank"), subtheme_column, "delta"
    ).where(F.col("rank") <= top_n)


def compute_trend_slopes(
    scores_df: DataFrame, by: Sequence[str] = GROUP_KEYS
) -> DataFrame:
    """Fit a linear trend to each subtheme with two or more waves in the output of ``compute_group_subtheme_scores``.

    ``slope`` is in points per year, so it accounts for unevenly spaced waves.
    """
    series_keys = (*by, *SUBTHEME_ID_COLUMNS)
    previous_score = F.lag("level").over(
        Window.partitionBy(*series_keys).orderBy("wave")
    )
    return (
        scores_df.withColumn("level", round_for_comparison("mean_score"))
        .withColumn("fell", F.col("level") < previous_score)
        .groupBy(*series_keys)
        .agg(
            F.min_by("mean_score", "wave").alias("score_first"),
            F.max_by("mean_score", "wave").alias("score_last"),
            F.regr_slope("mean_score", "wave").alias("slope"),
            F.bool_and("fell").alias("always_fell"),
        )
        .where("always_fell IS NOT NULL")
    )

"""Select the *panel*: the items whose results can be compared across waves.

Scores, correlations and shift tests all start from ``build_item_history``, which pivots results to one row per
group and item, with columns for each wave. This is their only shuffle of result rows. Partial aggregation runs
before the shuffle, so state is constant for a group or cell of any size, and Catalyst prunes the aggregates and
source columns that a given analysis doesn't use.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.functions.measures import measure_or_null
from wavetally.functions.waves import wave_column_name
from wavetally.operators.cleaning import filter_overall_rows
from wavetally.schema import (
    ANSWER_COLUMNS,
    GROUP_KEYS,
    SHARE_LABELS,
    SUBTHEME_LABEL_COLUMNS,
)
from wavetally.session import materialize
from wavetally.spec import DEFAULT_SPEC, SurveySpec

_COMPARED_MEASURES = ("n_responses", *ANSWER_COLUMNS, *SHARE_LABELS)
_WAVE_AGGREGATES = {
    "rows": ("count", "1"),
    "scored": ("count", "score100"),
    "score_sum": ("sum", "score100"),
}


class WaveStats(NamedTuple):
    """The number of waves in a publication, and whether any row has an unexpected wave (null or not in the spec)."""

    n_waves: int
    has_strays: bool


@dataclass(frozen=True)
class ItemHistory:
    """Results pivoted to one row per group and item. The number of wave columns depends only on the spec.

    Attributes:
        frame: The keys, the item's theme and subtheme, its counts and panel flags, and for each wave of ``spec``
            ``rows_<wave>``, ``scored_<wave>`` and ``score_sum_<wave>``. Also includes respondent counts and
            percentages for the two compared waves, if present in the input.
        by: The grouping columns; empty for the whole population.
        strays: The keys, ``wave``, ``rows``, ``scored`` and ``score_sum`` for any unexpected waves.
        items: The item taxonomy.
        spec: The survey spec used to compute the flags.
    """

    frame: DataFrame
    by: tuple[str, ...]
    strays: DataFrame | None
    items: DataFrame
    spec: SurveySpec

    def panel(self) -> DataFrame:
        """Return the rows for items that are comparable across waves."""
        return self.frame.where("in_panel")

    def materialized(self) -> ItemHistory:
        """Return a copy with ``frame`` materialized, so several analyses can reuse it."""
        return replace(self, frame=materialize(self.frame))


def compute_wave_stats(
    results: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> WaveStats:
    """Count the distinct waves and check for unexpected ones. Triggers a scan of the ``wave`` column."""
    waves = results.select("wave").distinct()
    return WaveStats(
        *waves.select(
            F.count("wave"), F.count_if(_is_unexpected_wave(spec)) > 0
        ).first()
    )


def build_item_history(
    df: DataFrame,
    items: DataFrame,
    wave_stats: WaveStats,
    group_cols: Sequence[str] = (),
    spec: SurveySpec = DEFAULT_SPEC,
    is_labelled: bool = False,
) -> ItemHistory:
    """Aggregate ``df`` by group and item, and flag the items in each group's panel.

    ``wave_stats`` describes the whole publication, of which ``df`` may be a subset. An item is in the panel
    if it is *stable* (has a row in every wave of the publication), has exactly as many scored rows as ``spec``
    has waves, is listed in ``items``, and isn't excluded. The check counts rows, not waves, so an item whose
    score was published twice in one wave is left out rather than averaged. Set ``is_labelled`` if ``df`` is
    already joined with ``items``.
    """
    compared_measures = [name for name in _COMPARED_MEASURES if name in df.columns]
    measures = (
        measure_or_null(name, spec).alias(name)
        for name in ("score100", *compared_measures)
    )
    label_cols = SUBTHEME_LABEL_COLUMNS if is_labelled else ()
    cleaned = df.select(*group_cols, "item", *label_cols, "wave", *measures)
    unexpected_waves = None
    n_unexpected_waves = F.lit(0)
    if wave_stats.has_strays:
        agg_exprs = (
            F.expr(f"{function}({value}) AS `{name}`")
            for name, (function, value) in _WAVE_AGGREGATES.items()
        )
        unexpected_waves = (
            cleaned.where(_is_unexpected_wave(spec))
            .groupBy(*group_cols, "item", "wave")
            .agg(*agg_exprs)
        )
        n_unexpected_waves = F.count_distinct(
            F.when(_is_unexpected_wave(spec), F.col("wave"))
        )
    pivoted = cleaned.groupBy(*group_cols, "item", *label_cols).agg(
        F.count("*").alias("n_rows"),
        F.count("score100").alias("n_scored_rows"),
        n_unexpected_waves.cast("bigint").alias("n_stray_waves"),
        *_build_wave_aggregates(compared_measures, spec),
    )

    if is_labelled:
        labelled = pivoted.withColumn("_listed", F.lit(True))
    else:
        # Without grouping columns, both sides are already partitioned by item, so a broadcast would save nothing.
        item_lookup = items.select(
            "item", *SUBTHEME_LABEL_COLUMNS, F.lit(True).alias("_listed")
        )
        labelled = pivoted.join(
            broadcast_if_small(item_lookup) if group_cols else item_lookup,
            "item",
            "left",
        )

    n_waves_sql = " + ".join(
        [
            "n_stray_waves",
            *(f"int({wave_column_name('rows', wave)} > 0)" for wave in spec.waves),
        ]
    )
    flagged = labelled.withColumns(
        {
            "n_waves": F.expr(n_waves_sql),
            "is_stable": F.expr(f"{n_waves_sql} = {wave_stats.n_waves}"),
            "is_listed": F.isnotnull("_listed"),
            "is_excluded": is_excluded(spec),
        }
    )
    in_panel = F.expr(
        f"is_stable AND is_listed AND NOT is_excluded AND n_scored_rows = {len(spec.waves)}"
    )
    return ItemHistory(
        flagged.withColumn("in_panel", in_panel).drop("_listed"),
        tuple(group_cols),
        unexpected_waves,
        items,
        spec,
    )


def _is_unexpected_wave(spec: SurveySpec) -> Column:
    return F.isnull("wave") | ~F.col("wave").isin(*spec.waves)


def _build_wave_aggregates(
    compared_measures: Sequence[str], spec: SurveySpec
) -> list[Column]:
    def aggregate_wave(name: str, wave: int, function: str, value: str) -> Column:
        return F.expr(
            f"{function}(if(wave = {wave:d}, {value}, NULL)) AS {wave_column_name(name, wave)}"
        )

    return [
        *(
            aggregate_wave(name, wave, *agg_args)
            for wave in spec.waves
            for name, agg_args in _WAVE_AGGREGATES.items()
        ),
        *(
            aggregate_wave(name, wave, "max", name)
            for wave in spec.compared_waves
            for name in compared_measures
        ),
    ]


def is_excluded(spec: SurveySpec) -> Column:
    """Return whether the item code starts with an excluded prefix (case-sensitive)."""
    excluded = F.lit(False)
    for prefix in spec.excluded_prefixes:
        excluded |= F.col("item").startswith(prefix)
    return excluded


def overall_history(
    results: DataFrame, items: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> ItemHistory:
    """Build the item history for the whole population."""
    return build_item_history(
        filter_overall_rows(results),
        items,
        compute_wave_stats(results, spec),
        spec=spec,
    )


def group_history(
    results: DataFrame, items: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> ItemHistory:
    """Build the item history for every agency, unit and segment. Totals are treated as ordinary groups."""
    return build_item_history(
        results, items, compute_wave_stats(results, spec), GROUP_KEYS, spec
    )


def build_analysis_history(
    analysis: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> ItemHistory:
    """Build the whole population's panel from the analysis table alone, whose stable items cover every wave."""
    stable = analysis.where("is_stable")
    items = stable.select("item", *SUBTHEME_LABEL_COLUMNS).distinct()
    return build_item_history(
        stable, items, compute_wave_stats(stable, spec), spec=spec, is_labelled=True
    )


def get_panel_items(history: ItemHistory) -> DataFrame:
    """Return every item with the result of each panel eligibility check."""
    eligibility_cols = (
        "n_waves",
        "n_scored_rows",
        "is_stable",
        "is_listed",
        "is_excluded",
        "in_panel",
    )
    return history.frame.select(*history.by, "item", *eligibility_cols)


def compute_group_coverage(history: ItemHistory) -> DataFrame:
    """Count each group's rows, waves and items, and how many of the items are scored, stable and in the panel."""
    n_waves_sql = " + ".join(
        f"bigint(max({wave_column_name('rows', wave)}) > 0)"
        for wave in history.spec.waves
    )
    df = history.frame
    if history.strays is not None:
        df = df.unionByName(
            history.strays.select(*history.by, "wave").distinct(),
            allowMissingColumns=True,
        )
        n_waves_sql += " + count(wave)"
    return df.groupBy(*history.by).agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr(f"{n_waves_sql} AS n_waves"),
        F.expr("count(item) AS n_items"),
        F.expr("count_if(n_scored_rows > 0) AS n_scored_items"),
        F.expr("count_if(is_stable) AS n_stable_items"),
        F.expr("count_if(in_panel) AS n_panel_items"),
    )

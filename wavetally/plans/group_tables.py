"""Build the analysis tables for every agency, unit and segment in a single pass over the results."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from wavetally.operators import correlations, panel, shifts, trends
from wavetally.session import run_concurrently
from wavetally.sources.store import TableStore
from wavetally.spec import DEFAULT_SPEC, SurveySpec


def build_group_tables(
    store: TableStore,
    results_df: DataFrame,
    items_df: DataFrame,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the group-level tables and return their row counts.

    The item history is written first so that downstream tables read only the columns they need from it,
    instead of each scanning and shuffling the results.
    """
    history = panel.group_history(results_df, items_df, spec)
    history = replace(history, frame=store.keep("group_item_history", history.frame))
    scores_df = store.keep(
        "group_subtheme_scores", trends.compute_group_subtheme_scores(history)
    )
    derived_tables = {
        "group_coverage": panel.compute_group_coverage(history),
        "group_score_vectors": correlations.build_score_vectors(history),
        "group_shift_tests": shifts.shift_tests(history, labels=()),
        "group_theme_trends": trends.compute_group_theme_trends(scores_df),
        "group_wave_changes": trends.compute_group_wave_changes(scores_df, spec=spec),
    }
    run_concurrently(
        store.spark,
        [partial(store.write, name, df) for name, df in derived_tables.items()],
    )
    return store.row_counts(
        ["group_item_history", "group_subtheme_scores", *derived_tables]
    )

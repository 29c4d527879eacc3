"""Population-level tables, each built independently from a typed publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally.operators import cleaning, correlations, panel, shifts, trends
from wavetally.plans.exploration import sample_rows
from wavetally.queries import inputs
from wavetally.schema import ITEM_CORRELATIONS_SCHEMA, SHIFT_TESTS_SCHEMA
from wavetally.sources.publication import read_results
from wavetally.sources.store import TableStore
from wavetally.spec import DEFAULT_SPEC, SurveySpec


def item_taxonomy(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lookup table that maps each item to its text, theme and subtheme."""
    return TableStore(spark, output_dir).keep(
        "item_taxonomy", inputs.load_items_lazily(spark, data_dir)
    )


def subtheme_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the catalog of themes and their subthemes."""
    return TableStore(spark, output_dir).keep(
        "subtheme_catalog", inputs.load_catalog(spark, data_dir)
    )


def overall_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the cleaned population-level results, flagging scored rows and items present in every wave."""
    overall_df = cleaning.overall_results(read_results(spark, data_dir), spec)
    return TableStore(spark, output_dir).keep("overall_results", overall_df)


def segment_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the cleaned results for each staff segment across all agencies."""
    segment_df = cleaning.segment_results(read_results(spark, data_dir), spec)
    return TableStore(spark, output_dir).keep("segment_results", segment_df)


def analysis_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the main analysis table: population-level results joined with each item's text and themes."""
    return TableStore(spark, output_dir).keep(
        "analysis_results", inputs.load_analysis(spark, data_dir, spec)
    )


def analysis_sample(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return five arbitrary rows from the stored analysis table, building it first if it is missing."""
    store = TableStore(spark, output_dir)
    if store.receipt("analysis_results") is None:
        analysis_results(spark, data_dir, store.folder, spec)
    return sample_rows(store)


def panel_items(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Flag the items that are comparable across waves, and show which eligibility checks the others fail."""
    return panel.get_panel_items(inputs.load_overall_history(spark, data_dir, spec))


def subtheme_scores(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the mean score per subtheme and wave, using only items that are comparable across waves."""
    scores_df = trends.subtheme_scores(
        inputs.load_overall_history(spark, data_dir, spec)
    )
    return TableStore(spark, output_dir).keep("subtheme_scores", scores_df)


def wave_changes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the subtheme scores, then each subtheme's wave-over-wave score change."""
    store = TableStore(spark, output_dir)
    scores_df = subtheme_scores(spark, data_dir, store.folder, spec)
    return store.keep("wave_changes", trends.wave_changes(scores_df, spec))


def score_vectors(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Return each comparable item's population-level scores as an array ordered by wave."""
    return correlations.build_score_vectors(
        inputs.load_overall_history(spark, data_dir, spec)
    )


def item_correlations(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the Pearson correlation across waves and its p-value for each pair of comparable items."""
    pairs_df = correlations.item_correlations(
        inputs.load_overall_history(spark, data_dir, spec)
    )
    return TableStore(spark, output_dir).keep(
        "item_correlations", pairs_df.to(ITEM_CORRELATIONS_SCHEMA)
    )


def paired_answer_counts(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the contingency table of answer counts for each shift test, flagging whether it is testable."""
    return shifts.get_paired_answer_counts(
        inputs.load_overall_history(spark, data_dir, spec)
    )


def shift_tests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write chi-square tests comparing each comparable item's answer distribution in the first and last waves."""
    tests_df = shifts.shift_tests(inputs.load_overall_history(spark, data_dir, spec))
    return TableStore(spark, output_dir).keep(
        "shift_tests", tests_df.to(SHIFT_TESTS_SCHEMA)
    )

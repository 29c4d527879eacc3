"""Cross-wave analysis per group (agency, unit or segment), using each group's own panel of comparable items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally.functions.levels import is_at_level
from wavetally.models import item_clusters as clustering
from wavetally.operators import correlations, narratives, panel, shifts, trends
from wavetally.plans import group_tables
from wavetally.queries import inputs
from wavetally.schema import GROUP_KEYS
from wavetally.sources.publication import read_results
from wavetally.sources.store import TableStore
from wavetally.spec import DEFAULT_SPEC, SurveySpec


def build_group_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write the per-group coverage, score, change and shift test tables in one pass and return their row counts."""
    results = read_results(spark, data_dir)
    items = inputs.items(spark, data_dir)
    return group_tables.build_group_tables(
        TableStore(spark, output_dir), results, items, spec
    )


def group_coverage(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Count the items that are comparable across waves, per group."""
    return panel.compute_group_coverage(
        inputs.load_group_history(spark, data_dir, spec)
    )


def group_score_vectors(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Collect each panel item's scores into an array ordered by wave, per group."""
    return correlations.build_score_vectors(
        inputs.load_group_history(spark, data_dir, spec)
    )


def group_subtheme_scores(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the mean score per group, subtheme and wave."""
    return trends.compute_group_subtheme_scores(
        inputs.load_group_history(spark, data_dir, spec)
    )


def group_theme_trends(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the mean subtheme score per group, theme and wave."""
    return trends.compute_group_theme_trends(
        group_subtheme_scores(spark, data_dir, spec)
    )


def group_wave_changes(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the wave-over-wave score change per group and subtheme."""
    return trends.compute_group_wave_changes(
        group_subtheme_scores(spark, data_dir, spec), spec=spec
    )


def group_largest_declines(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Rank the bottom three subthemes by score change in the latest period, per group and theme."""
    latest_changes = trends.filter_latest_changes(
        group_wave_changes(spark, data_dir, spec), spec
    )
    return trends.rank_declines(
        latest_changes, [*GROUP_KEYS, "theme_id"], "subtheme_id"
    )


def group_trend_slopes(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the trend slope in points per year for each group and subtheme, to detect sustained declines."""
    return trends.compute_trend_slopes(group_subtheme_scores(spark, data_dir, spec))


def group_item_correlations(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute pairwise correlations between panel items across waves, per group."""
    return correlations.item_correlations(
        inputs.load_group_history(spark, data_dir, spec)
    )


def item_clusters(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Cluster items whose scores are highly correlated across waves, per group."""
    return clustering.cluster_items(inputs.load_group_history(spark, data_dir, spec))


def group_shift_tests(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Test each panel item for a response distribution shift between the first and last waves, per group."""
    return shifts.shift_tests(
        inputs.load_group_history(spark, data_dir, spec), labels=()
    )


def shift_effect_sizes(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute effect sizes and FDR-adjusted p-values to distinguish large shifts from merely significant ones."""
    return shifts.compute_shift_effect_sizes(
        inputs.load_group_history(spark, data_dir, spec)
    )


def group_response_drilldown(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the before and after response distributions of the item with the largest shift, per group."""
    return shifts.build_response_drilldown(
        inputs.load_group_history(spark, data_dir, spec)
    )


def agency_briefings(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Generate a leadership summary per agency and theme from the agency-level results."""
    results, (items, catalog) = read_results(
        spark, data_dir
    ), inputs.load_items_and_catalog(spark, data_dir)
    wave_stats = panel.compute_wave_stats(results, spec)
    history = panel.build_item_history(
        results.where(is_at_level("agency")), items, wave_stats, ["org1"], spec
    )
    changes = trends.compute_group_wave_changes(
        trends.compute_group_subtheme_scores(history), history.by, spec
    )
    return narratives.build_agency_briefings(changes, catalog, spec)

"""Reports on the overall population, computed directly from a publication's typed source tables.

Reports cover all themes unless filtered by a theme label. To serve many reports, build the tables
once and use ``wavetally.plans.exploration``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wavetally.operators import (
    cleaning,
    narratives,
    panel,
    reports,
    shifts,
    taxonomy,
    trends,
)
from wavetally.plans.build import Publication, run_build
from wavetally.plans.exploration import export_reports
from wavetally.queries import inputs
from wavetally.session import materialize, new_scratch_path
from wavetally.sources.publication import read_results, read_taxonomy
from wavetally.sources.store import TableStore
from wavetally.spec import DEFAULT_SPEC, SurveySpec


def export_exploration_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    theme: str | None = None,
    waves: Sequence[int] | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build all ten tables, export the nine reports from them, and return row counts per report and theme."""
    base_dir = output_dir or new_scratch_path(spark, "exploration")
    publication = Publication(
        lambda: read_results(spark, data_dir, declared=False),
        lambda: read_taxonomy(spark, data_dir),
    )
    run_build(TableStore(spark, f"{base_dir}/tables"), publication, spec=spec)
    return export_reports(
        spark, f"{base_dir}/tables", f"{base_dir}/reports", theme, waves
    )


def list_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available themes and flag the default."""
    return taxonomy.list_themes(inputs.load_catalog(spark, data_dir))


def theme_trends(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the score per theme and wave for the trend overview."""
    return reports.theme_trends(*_load_scores_and_catalog(spark, data_dir, spec))


def subtheme_trends(
    spark: SparkSession,
    data_dir: str,
    theme: str | None = None,
    waves: Sequence[int] | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return each subtheme's score time series for the selected waves (all waves by default)."""
    selected_waves = spec.waves if waves is None else waves
    return reports.subtheme_trends(
        *_load_scores_and_catalog(spark, data_dir, spec), selected_waves, theme
    )


def change_matrix(
    spark: SparkSession,
    data_dir: str,
    theme: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build each theme's matrix of score changes by subtheme and period for the change heatmap."""
    scores, catalog = _load_scores_and_catalog(spark, data_dir, spec)
    return reports.build_change_matrix(
        trends.wave_changes(materialize(scores), spec), catalog, theme
    )


def largest_declines(
    spark: SparkSession,
    data_dir: str,
    theme: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Rank each theme's three subthemes with the worst change up to the latest wave."""
    scores = materialize(
        trends.subtheme_scores(inputs.load_overall_history(spark, data_dir, spec))
    )
    return reports.find_largest_declines(
        trends.wave_changes(scores, spec), theme, spec=spec
    )


def endpoint_scores(
    spark: SparkSession,
    data_dir: str,
    theme: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return each subtheme's scores in the first and latest waves, lowest-scoring subtheme first."""
    return reports.get_endpoint_scores(
        *_load_scores_and_catalog(spark, data_dir, spec), theme, spec
    )


def theme_narrative(
    spark: SparkSession,
    data_dir: str,
    theme: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Generate a short leadership summary for each theme: steepest decline, lowest score and worst changes."""
    return _build_narrative(
        *_load_scores_and_catalog(spark, data_dir, spec), theme, spec
    )


def theme_reading_guidance(
    spark: SparkSession,
    data_dir: str,
    theme: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Generate guidance for leaders on interpreting the scores and changes in each theme's summary."""
    items, catalog = inputs.load_items_and_catalog(spark, data_dir)
    analysis = _load_analysis(spark, data_dir, items, spec)
    history = panel.build_analysis_history(analysis, spec)
    narrative = _build_narrative(trends.subtheme_scores(history), catalog, theme, spec)
    with_guidance = narratives.with_reading_guidance(
        narrative, analysis, shifts.shift_tests(history), spec
    )
    return with_guidance.select("theme", *narratives.GUIDANCE_COLUMNS)


def significance_report(
    spark: SparkSession,
    data_dir: str,
    theme: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return each theme's shift test results with the item text, largest shift first."""
    analysis, shift_tests = _load_analysis_and_tests(spark, data_dir, spec)
    return reports.build_significance_report(shift_tests, analysis, theme, spec)


def significance_display(
    spark: SparkSession,
    data_dir: str,
    theme: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Format the significance report for display: fewer columns, readable headers and a rounded test statistic."""
    return reports.format_significance_report(
        significance_report(spark, data_dir, theme, spec)
    )


def response_distribution(
    spark: SparkSession,
    data_dir: str,
    theme: str | None = None,
    item: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return the response distribution in the compared waves for ``item``, or each theme's most shifted item."""
    analysis, shift_tests = _load_analysis_and_tests(spark, data_dir, spec)
    return reports.get_response_distribution(analysis, shift_tests, theme, item, spec)


def _load_scores_and_catalog(
    spark: SparkSession, data_dir: str, spec: SurveySpec
) -> tuple[DataFrame, DataFrame]:
    items, catalog = inputs.load_items_and_catalog(spark, data_dir)
    return (
        trends.subtheme_scores(
            panel.overall_history(read_results(spark, data_dir), items, spec)
        ),
        catalog,
    )


def _build_narrative(
    scores: DataFrame, catalog: DataFrame, theme: str | None, spec: SurveySpec
) -> DataFrame:
    scores = materialize(scores)
    return narratives.theme_narrative(
        trends.wave_changes(scores, spec), scores, catalog, theme, spec
    )


def _load_analysis(
    spark: SparkSession, data_dir: str, items: DataFrame, spec: SurveySpec
) -> DataFrame:
    """Join the overall results to the item taxonomy and materialize the output.

    Both sides are already partitioned by item, so the taxonomy needs no broadcast size check.
    """
    return materialize(
        cleaning.overall_results(read_results(spark, data_dir), spec).join(
            items, "item"
        )
    )


def _load_analysis_and_tests(
    spark: SparkSession, data_dir: str, spec: SurveySpec
) -> tuple[DataFrame, DataFrame]:
    analysis = _load_analysis(
        spark, data_dir, inputs.load_items_lazily(spark, data_dir), spec
    )
    return analysis, shifts.shift_tests(panel.build_analysis_history(analysis, spec))

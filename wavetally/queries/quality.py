"""Profiling, cleaning and data quality checks to run on a publication before analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally.operators import cleaning, profiling, quality, taxonomy
from wavetally.plans.loading import quarantine_invalid_rows
from wavetally.queries import inputs
from wavetally.schema import CELL_KEYS
from wavetally.sources.publication import read_results, read_taxonomy
from wavetally.sources.store import TableStore
from wavetally.spec import DEFAULT_SPEC, SurveySpec


def raw_column_profile(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the data type, null count and missing-value sentinel count of each results column."""
    return profiling.profile_columns(
        read_results(spark, data_dir, declared=False), spec
    )


def list_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the waves in the results with their row counts."""
    return profiling.list_waves(read_results(spark, data_dir))


def coverage_summary(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Count the rows, scored items and stable items (asked in every wave) in the overall results."""
    return profiling.summarize_coverage(
        cleaning.overall_results(read_results(spark, data_dir), spec)
    )


def taxonomy_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first 15 taxonomy items with truncated item text."""
    return taxonomy.preview_taxonomy(inputs.load_items_lazily(spark, data_dir))


def clean_measures(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Clean the measures and label each row's aggregation level to avoid mixing totals with detail rows."""
    return cleaning.clean_measures(read_results(spark, data_dir), spec)


def estimated_answer_counts(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Estimate each row's respondent count per answer option from the published percentages."""
    return cleaning.estimate_answer_counts(read_results(spark, data_dir), spec)


def validate_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Quarantine rows that fail range or sum checks and return their keys with a violation flag per rule."""
    results = read_results(spark, data_dir, declared=False)
    return quarantine_invalid_rows(TableStore(spark, output_dir), results, spec).select(
        *CELL_KEYS, *quality.VALIDATION_RULES
    )


def repeated_cells(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Find duplicate cell keys, whether the rows are exact duplicates or have conflicting values."""
    return quality.find_duplicate_cells(read_results(spark, data_dir), spec)


def taxonomy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag items that are missing from the taxonomy, move between subthemes, are reworded or have no results."""
    return quality.audit_taxonomy(
        read_results(spark, data_dir), read_taxonomy(spark, data_dir)
    )


def reconcile_totals(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Reconcile each agency's published respondent totals against the sum of its units."""
    return quality.reconcile_totals(read_results(spark, data_dir), spec)


def missing_score_rates(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the rate of withheld or missing scores by agency, level and wave, with rollup subtotals."""
    return quality.compute_missing_score_rates(read_results(spark, data_dir), spec)

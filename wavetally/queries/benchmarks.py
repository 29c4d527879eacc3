"""Queries that benchmark agencies, work units and segments against each other within a wave."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally.operators import benchmarks, segments
from wavetally.queries import inputs
from wavetally.sources.publication import read_results
from wavetally.spec import DEFAULT_SPEC, SurveySpec


def agency_gaps_to_overall(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Benchmark each agency against the overall population by subtheme, using the items they have in common."""
    return benchmarks.compute_agency_gaps_to_overall(
        read_results(spark, data_dir), inputs.load_items_lazily(spark, data_dir), spec
    )


def unit_rankings(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Rank each unit on each item, both within its agency and across all units."""
    return benchmarks.unit_rankings(read_results(spark, data_dir), spec)


def unit_outliers(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Count the items on which each unit's score is an outlier within its agency."""
    return benchmarks.unit_outliers(read_results(spark, data_dir), spec)


def segment_gaps(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Find the highest- and lowest-scoring segments and the gap between them, per item and segment family."""
    return segments.compute_segment_gaps(read_results(spark, data_dir), spec)


def segment_difference_tests(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Test whether an item's answer distribution differs between the segments of a family."""
    return segments.run_segment_difference_tests(read_results(spark, data_dir), spec)


def approx_score_percentiles(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute approximate percentiles of each item's score across the groups at each level, for benchmarking."""
    return benchmarks.compute_score_percentiles(
        read_results(spark, data_dir), spec=spec
    )


def approx_group_counts(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Estimate the number of distinct groups with a score on each item, per wave and across all waves."""
    return benchmarks.estimate_scored_group_counts(
        read_results(spark, data_dir), spec=spec
    )

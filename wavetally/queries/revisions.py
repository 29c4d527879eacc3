"""Apply revisions (corrections, late additions and withdrawals) to stored results and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally.plans.revising import RevisedResults, StoredGroupScores
from wavetally.queries import inputs
from wavetally.sources.publication import read_results, read_revisions
from wavetally.sources.store import TableStore
from wavetally.spec import DEFAULT_SPEC, SurveySpec


def merge_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge revisions into the results table and return it, initializing it from the published results if missing."""
    target = RevisedResults(TableStore(spark, output_dir))
    if not target.table.exists():
        target.publish(read_results(spark, data_dir))
    target.merge(read_revisions(spark, data_dir))
    return target.read()


def refresh_scores_after_revisions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Incrementally refresh the stored subtheme scores for all groups and return the changes."""
    results_df = read_results(spark, data_dir)
    stored_scores = StoredGroupScores(
        TableStore(spark, output_dir), inputs.items(spark, data_dir), spec
    )
    if not stored_scores.table.exists():
        stored_scores.publish(results_df)
    return stored_scores.refresh(results_df, read_revisions(spark, data_dir))

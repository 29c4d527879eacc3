"""Disclosure control queries that detect and prevent recovery of a publication's withheld results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally.operators import disclosure
from wavetally.schema import CELL_KEYS
from wavetally.sources.publication import read_census
from wavetally.sources.store import TableStore
from wavetally.spec import DEFAULT_SPEC, SurveySpec


def withheld_score_disclosures(
    spark: SparkSession, data_dir: str, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Find withheld unit results that can be recovered by subtracting the published units from the agency total."""
    return disclosure.find_withheld_score_disclosures(
        read_census(spark, data_dir), spec
    )


def protect_withheld_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Write a release with secondary suppression applied so that no withheld result can be recovered."""
    protected_df = disclosure.protect_withheld_results(
        read_census(spark, data_dir), spec
    )
    release_df = TableStore(spark, output_dir).keep("release", protected_df)
    return release_df.select(*CELL_KEYS, "score100", "n_responses", "is_suppressed")

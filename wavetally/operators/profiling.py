"""Data profiling helpers for verifying a load."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.functions.ordering import nulls_last
from wavetally.schema import MEASURE_COLUMNS
from wavetally.spec import DEFAULT_SPEC, SurveySpec


def profile_columns(df: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Return each column's name, type and null count and, for measures, the count of missing-value codes."""
    profile_exprs = []
    for position, (name, data_type) in enumerate(df.dtypes, start=1):
        sentinel_count = (
            f"count_if(try_cast(_{position} AS double) = {spec.missing_code})"
            if name in MEASURE_COLUMNS
            else "0L"
        )
        profile_exprs.append(
            f"struct({position} AS position, '{data_type}' AS data_type, "
            f"count(*) - count(_{position}) AS n_null, {sentinel_count} AS n_sentinel)"
        )
    renamed = df.toDF(
        *(f"_{position}" for position in range(1, len(profile_exprs) + 1))
    )
    profile = renamed.selectExpr(
        f"array({', '.join(profile_exprs)}) AS columns"
    ).select(F.inline("columns"))
    name = F.element_at(F.lit(df.columns), F.col("position")).alias("column_name")
    return profile.select("position", name, "data_type", "n_null", "n_sentinel")


def list_waves(results: DataFrame) -> DataFrame:
    """Return the row count per wave, in ascending wave order."""
    return (
        results.groupBy("wave")
        .agg(F.count("*").alias("n_rows"))
        .orderBy(nulls_last("wave"))
    )


def summarize_coverage(overall: DataFrame) -> DataFrame:
    """Count the rows, items scored in any wave and stable items in the output of ``overall_results``."""
    per_item = overall.groupBy("item").agg(
        F.count("*").alias("n_rows"),
        F.bool_or("is_scored").alias("scored"),
        F.bool_or("is_stable").alias("stable"),
    )
    return per_item.selectExpr(
        "coalesce(sum(n_rows), 0) AS n_rows",
        "count(item) FILTER (WHERE scored) AS n_scored_items",
        "count(item) FILTER (WHERE stable) AS n_stable_items",
    )

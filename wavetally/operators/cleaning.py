"""Clean published rows and split them by level."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.functions.levels import is_at_level, level_name
from wavetally.functions.measures import cleaned_measures, estimated_count, is_present
from wavetally.schema import ANSWER_COLUMNS, CELL_KEYS, UNIT_KEYS
from wavetally.spec import DEFAULT_SPEC, SurveySpec


def clean_measures(results: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Add the level name to every row and clean its measures. This is idempotent."""
    return results.select(
        *CELL_KEYS,
        "segment_code",
        level_name(),
        *cleaned_measures(results.schema, spec),
    )


def filter_overall_rows(results: DataFrame) -> DataFrame:
    """Return the rows at the overall (whole-population) level."""
    return results.where(is_at_level("overall"))


def find_stable_items(results: DataFrame, n_waves: int | None = None) -> DataFrame:
    """Return the items with overall rows in all ``n_waves`` waves, by default every wave in ``results``."""
    required_waves = (
        results.agg(F.count_distinct("wave")).scalar() if n_waves is None else n_waves
    )
    wave_counts = (
        filter_overall_rows(results)
        .groupBy("item")
        .agg(F.count_distinct("wave").alias("n_waves"))
    )
    return wave_counts.where(F.col("n_waves") == required_waves).select("item")


def flag_scored(cleaned: DataFrame) -> DataFrame:
    """Add ``is_scored``: whether a cleaned row has a score. It is false for yes/no questions and suppressed rows."""
    return cleaned.withColumn("is_scored", F.isnotnull("score100"))


def flag_stable(df: DataFrame, stable_items: DataFrame) -> DataFrame:
    """Add ``is_stable``: whether a row's item is in ``stable_items``."""
    joined = df.join(stable_items.withColumn("_stable", F.lit(True)), "item", "left")
    return joined.select(*df.columns, F.isnotnull("_stable").alias("is_stable"))


def overall_results(
    results: DataFrame, spec: SurveySpec = DEFAULT_SPEC, n_waves: int | None = None
) -> DataFrame:
    """Return the cleaned overall rows, with ``is_scored`` and ``is_stable`` flags."""
    cleaned = filter_overall_rows(results).select(
        "wave", "item", *cleaned_measures(results.schema, spec)
    )
    return flag_stable(flag_scored(cleaned), find_stable_items(results, n_waves))


def segment_results(results: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Return the cleaned segment-level rows, each covering one staff segment across all agencies."""
    segment_rows = results.where(is_at_level("segment"))
    return segment_rows.select(
        "wave",
        "item",
        "segment",
        "segment_code",
        *cleaned_measures(results.schema, spec),
    )


def estimate_answer_counts(
    results: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Estimate the respondents per answer option, for rows that have a response count and all answer percentages.

    The counts aren't rescaled, so their sum ``n_estimated`` may differ from ``n_responses``.
    """
    for name in ("n_responses", *ANSWER_COLUMNS):
        results = results.where(is_present(name, spec))
    with_counts = results.withColumns(
        {answer: estimated_count(answer, "n_responses") for answer in ANSWER_COLUMNS}
    )
    total = F.expr(" + ".join(ANSWER_COLUMNS))
    return with_counts.select(
        *CELL_KEYS,
        "n_responses",
        F.array(*ANSWER_COLUMNS).alias("counts"),
        total.alias("n_estimated"),
    )


def compute_cell_scores(
    df: DataFrame, group_keys: Sequence[str], spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Return one ``score`` per group, wave and item, dropping unscored rows and averaging duplicates."""
    scored = df.where(is_present("score100", spec))
    return scored.groupBy(*group_keys, "wave", "item").agg(
        F.avg("score100").alias("score")
    )


def unit_scores(results: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Return the cell scores of work units, with columns ``org1, org2, wave, item, score``."""
    unit_rows = results.where(is_at_level("unit")).where(
        "wave IS NOT NULL AND item IS NOT NULL"
    )
    return compute_cell_scores(unit_rows, UNIT_KEYS, spec)

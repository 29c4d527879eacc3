"""Data quality checks for the assumptions the analysis makes about a publication."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.functions.evaluation import evaluate_once
from wavetally.functions.levels import level_name
from wavetally.functions.measures import is_present, measure_or_null
from wavetally.operators.cleaning import filter_overall_rows
from wavetally.operators.taxonomy import filter_central_rows
from wavetally.schema import ANSWER_COLUMNS, CELL_KEYS, MEASURE_COLUMNS, SHARE_LABELS
from wavetally.session import materialize
from wavetally.spec import DEFAULT_SPEC, SurveySpec

VALIDATION_RULES = ("bad_range", "bad_answer_sum", "bad_share_sum")

_VALID_RANGES = dict.fromkeys(MEASURE_COLUMNS, "BETWEEN 0 AND 100") | {
    "n_responses": ">= 1",
    "score5": "BETWEEN 1 AND 5",
}

# Maximum deviation from 100 that rounding can cause in a sum of published percentages.
_ANSWER_SUM_TOLERANCE = 2
_SHARE_SUM_TOLERANCE = 1


def split_by_validity(
    results: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> tuple[DataFrame, DataFrame]:
    """Split results into valid and invalid rows according to ``VALIDATION_RULES``.

    Invalid rows get one flag column per rule. Missing measures never violate a rule.
    """

    def out_of_range_sql(name: str, valid_range: str) -> str:
        return f"({name} <> {spec.missing_code} AND NOT ({name} {valid_range}))"

    def sum_deviation_sql(names: Iterable[str]) -> str:
        return f"abs(100L - {' - '.join(f'nullif({name}, {spec.missing_code})' for name in names)})"

    conditions = (
        " OR ".join(
            out_of_range_sql(name, valid_range)
            for name, valid_range in _VALID_RANGES.items()
        ),
        f"{sum_deviation_sql(ANSWER_COLUMNS)} > {_ANSWER_SUM_TOLERANCE}",
        f"{sum_deviation_sql(SHARE_LABELS)} > {_SHARE_SUM_TOLERANCE}",
    )
    flags = (
        F.expr(f"({condition}) IS TRUE AS {rule}")
        for rule, condition in zip(VALIDATION_RULES, conditions, strict=True)
    )
    flagged = results.select("*", evaluate_once(F.struct(*flags)))
    is_invalid = F.expr(" OR ".join(VALIDATION_RULES))
    return flagged.where(~is_invalid).drop(*VALIDATION_RULES), flagged.where(is_invalid)


def find_duplicate_cells(
    results: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the cells with more than one row. ``n_versions`` is 1 for exact duplicates and higher for conflicts.

    Nearly all cells are unique, so candidates are found by shuffling only a hash of the cell key. Their rows are
    then compared in full, so hash collisions don't affect the result.
    """
    hashed = results.withColumn("_cell", F.xxhash64(*CELL_KEYS))
    candidate_hashes = materialize(
        hashed.groupBy("_cell").count().where("count > 1").select("_cell")
    )
    versions = (
        hashed.join(broadcast_if_small(candidate_hashes), "_cell", "left_semi")
        .groupBy(
            *CELL_KEYS,
            *(measure_or_null(name, spec).alias(name) for name in MEASURE_COLUMNS),
        )
        .count()
    )
    cells = versions.groupBy(*CELL_KEYS).agg(
        F.sum("count").alias("n_rows"),
        F.count("*").alias("n_versions"),
        F.min("score100").alias("min_score"),
        F.max("score100").alias("max_score"),
    )
    return cells.where("n_rows > 1")


def audit_taxonomy(results: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Return the first failed taxonomy check, or ``ok``, for every item in the results or the central taxonomy."""
    result_items = results.groupBy("item").agg(F.count("*").alias("n_result_rows"))
    taxonomy_items = (
        filter_central_rows(taxonomy)
        .groupBy("item")
        .agg(
            F.count_distinct("subtheme_id").alias("n_subthemes"),
            F.count_distinct("item_text").alias("n_wordings"),
        )
    )
    status = """CASE
        WHEN n_subthemes IS NULL THEN 'unlisted'
        WHEN n_result_rows IS NULL THEN 'unused'
        WHEN n_subthemes = 0 THEN 'unthemed'
        WHEN n_subthemes > 1 THEN 'moved'
        WHEN n_wordings > 1 THEN 'reworded'
        ELSE 'ok'
    END"""
    return (
        result_items.join(taxonomy_items, "item", "full")
        .withColumn("status", F.expr(status))
        .fillna(0)
    )


def reconcile_totals(results: DataFrame, spec: SurveySpec = DEFAULT_SPEC) -> DataFrame:
    """Compare each agency's respondent count with the sum over its units, per wave and item.

    The agency total may be larger, since it includes staff outside any published unit, but must never be smaller.
    """
    cells = (
        results.where("org1 <> 0 AND segment IS NULL")
        .where(is_present("n_responses", spec))
        .groupBy("org1", "org2", "wave", "item")
        .agg(F.max("n_responses").alias("n_responses"))
    )
    totals = cells.groupBy("org1", "wave", "item").agg(
        F.expr("count(*) FILTER (WHERE org2 <> 0) AS n_units"),
        F.expr("sum(n_responses) FILTER (WHERE org2 <> 0) AS unit_responses"),
        F.expr("sum(n_responses) FILTER (WHERE org2 = 0) AS agency_responses"),
    )
    status = """CASE
        WHEN agency_responses IS NULL THEN 'no_total'
        WHEN unit_responses > agency_responses THEN 'exceeded'
        ELSE 'ok'
    END"""
    return totals.where("n_units > 0").withColumn("status", F.expr(status))


def compute_missing_score_rates(
    results: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the share of withheld scores by agency, level and wave, with subtotals and a grand total.

    Only items with an overall score in the wave are counted, which excludes yes/no questions.
    """
    is_scored = is_present("score100", spec)
    scored_items = materialize(
        filter_overall_rows(results).where(is_scored).select("wave", "item").distinct()
    )
    # Pre-aggregate because a rollup duplicates each input row once per grouping level.
    counts = (
        results.join(broadcast_if_small(scored_items), ["wave", "item"], "left_semi")
        .groupBy("org1", level_name(), "wave")
        .agg(F.count("*").alias("n_rows"), F.count_if(~is_scored).alias("n_missing"))
    )
    totals = counts.rollup("org1", "level", "wave").agg(
        F.sum("n_rows").alias("n_rows"), F.sum("n_missing").alias("n_missing")
    )
    return totals.where("n_rows > 0").withColumn(
        "missing_share", F.try_divide("n_missing", "n_rows")
    )

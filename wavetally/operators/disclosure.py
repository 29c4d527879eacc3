"""Statistical disclosure control: detect differencing risks and apply complementary suppression.

Results with fewer than ten respondents are withheld. However, subtracting an agency's published units from its total
gives the result for its remaining respondents. If there are fewer than ten, the withheld scores are effectively disclosed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.functions.measures import is_present
from wavetally.schema import MEASURE_COLUMNS
from wavetally.session import materialize
from wavetally.spec import DEFAULT_SPEC, SurveySpec

MIN_RESPONDENTS = 10

_AGENCY_WAVE_ITEM_KEYS = ["org1", "wave", "item"]


def find_withheld_score_disclosures(
    results: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Return withheld unit cells where the agency total exceeds its published units by one to nine respondents.

    Each agency, wave and item is checked separately. ``derived_score`` is the score of the ``n_hidden`` remaining
    respondents, shared by ``n_withheld`` cells. ``margin`` is its maximum error from rounding in the published scores.
    """
    cells = _aggregate_cells(results, spec)
    disclosed = cells.where("is_withheld").join(
        _find_disclosure_risks(cells), _AGENCY_WAVE_ITEM_KEYS
    )
    return disclosed.select(
        "org1",
        "org2",
        "wave",
        "item",
        "n_hidden",
        "n_withheld",
        "derived_score",
        "margin",
    )


def protect_withheld_results(
    results: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Add ``is_suppressed`` to all rows and mask every measure of the suppressed rows with the missing-value code.

    Where a withheld score can be derived, the smallest published units are suppressed until at least ten respondents
    are hidden. If the agency has fewer than ten respondents overall, its total is suppressed instead.
    """
    cells = _aggregate_cells(results, spec)
    published = cells.where("n IS NOT NULL").join(
        _find_disclosure_risks(cells), _AGENCY_WAVE_ITEM_KEYS
    )
    is_small_agency = F.col("n_agency") < MIN_RESPONDENTS
    size_window = Window.partitionBy(*_AGENCY_WAVE_ITEM_KEYS).orderBy("n", "org2")
    # Every published unit has at least one respondent, so only the ten smallest are needed and shuffled.
    suppressed_units = (
        published.where((F.col("org2") != 0) & ~is_small_agency)
        .withColumn("place", F.row_number().over(size_window))
        .where(F.col("place") <= MIN_RESPONDENTS)
        .withColumn(
            "n_before", F.col("n_hidden") + F.sum("n").over(size_window) - F.col("n")
        )
        .where(F.col("n_before") < MIN_RESPONDENTS)
    )
    suppressed_totals = published.where((F.col("org2") == 0) & is_small_agency)
    keys = [*_AGENCY_WAVE_ITEM_KEYS, "org2"]
    suppressed = materialize(
        suppressed_units.select(keys)
        .union(suppressed_totals.select(keys))
        .withColumn("is_suppressed", F.lit(True))
    )

    df = results.drop("is_suppressed")
    is_suppressed = F.isnotnull("is_suppressed") & F.isnull("segment")
    masked_measures = {
        name: F.when(is_suppressed, spec.missing_code).otherwise(F.col(name))
        for name in MEASURE_COLUMNS
    }
    protected = df.join(broadcast_if_small(suppressed), keys, "left").withColumns(
        masked_measures
    )
    return protected.select(*df.columns, is_suppressed.alias("is_suppressed"))


def _aggregate_cells(results: DataFrame, spec: SurveySpec) -> DataFrame:
    """Return one row per agency or unit cell, with ``n`` and ``score`` from the published row with the most respondents."""
    is_scored = is_present("score100", spec)
    is_published = (
        is_scored & is_present("n_responses", spec) & (F.col("n_responses") > 0)
    )
    measures = F.expr(
        "named_struct('n', bigint(n_responses), 'score', bigint(score100))"
    )
    cells = (
        results.where("org1 <> 0 AND segment IS NULL")
        .groupBy(*_AGENCY_WAVE_ITEM_KEYS, "org2")
        .agg(
            F.bool_or(is_scored).alias("is_scored"),
            F.max(F.when(is_published, measures)).alias("largest"),
        )
    )
    return materialize(
        cells.selectExpr(
            *_AGENCY_WAVE_ITEM_KEYS,
            "org2",
            "org2 <> 0 AND NOT is_scored AS is_withheld",
            "largest.*",
        )
    )


def _find_disclosure_risks(cells: DataFrame) -> DataFrame:
    """Return the agency, wave and item combinations where a withheld score can be derived by differencing."""
    totals = cells.groupBy(*_AGENCY_WAVE_ITEM_KEYS).agg(
        F.expr("max(n) FILTER (WHERE org2 = 0) AS n_agency"),
        F.expr("sum(if(org2 = 0, n, -n)) AS n_hidden"),
        F.expr("count_if(is_withheld) AS n_withheld"),
        # This can only overflow when the units far exceed the agency total, in which case no respondents are hidden.
        F.expr("try_sum(if(org2 = 0, n, -n) * score) AS hidden_points"),
        F.expr("sum(n) AS n_rounded"),
    )
    at_risk = totals.where(
        f"n_withheld > 0 AND n_hidden > 0 AND n_hidden < {MIN_RESPONDENTS}"
    )
    derived_exprs = (
        "hidden_points / n_hidden AS derived_score",
        "n_rounded / 2 / n_hidden AS margin",
    )
    return broadcast_if_small(materialize(at_risk.selectExpr("*", *derived_exprs)))

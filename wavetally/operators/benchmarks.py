"""Benchmark agencies and work units against their peers.

Ranks and quantiles are computed from a *histogram*, which stays small because it has one row per distinct score.
This avoids a single-task sort of all units, or of a skewed agency that holds a third of them.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.functions.levels import is_at_level, level_name
from wavetally.functions.measures import is_present
from wavetally.functions.ordering import round_for_comparison
from wavetally.operators.cleaning import (
    compute_cell_scores,
    filter_overall_rows,
    unit_scores,
)
from wavetally.operators.taxonomy import get_item_subthemes
from wavetally.schema import GROUP_KEYS, UNIT_KEYS, UNIT_WAVE_KEYS
from wavetally.session import materialize
from wavetally.spec import DEFAULT_SPEC, SurveySpec

PERCENTILES = (10, 25, 50, 75, 90)
IQR_MULTIPLIER = 1.5
MIN_COMPARED_UNITS = 5
MAX_ROWS_PER_SALT_BUCKET = 2_000_000

_WAVE_ITEM_KEYS = ["wave", "item"]
_SALTED_AGENCY_KEYS = ["org1", "wave", "item", "part"]


def compute_agency_gaps_to_overall(
    results: DataFrame, items: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Compare each agency's subtheme scores with the overall population's, using only the items that both have."""
    overall = compute_cell_scores(
        filter_overall_rows(results), [], spec
    ).withColumnRenamed("score", "overall")
    benchmark = materialize(overall.join(get_item_subthemes(items), "item"))
    return (
        compute_cell_scores(results.where(is_at_level("agency")), ["org1"], spec)
        .join(broadcast_if_small(benchmark), _WAVE_ITEM_KEYS)
        .groupBy("org1", "wave", "subtheme_id")
        .agg(
            F.count("*").alias("n_items"),
            F.avg("score").alias("agency_score"),
            F.avg("overall").alias("overall_score"),
        )
        .withColumn("gap", F.expr("agency_score - overall_score"))
    )


def unit_rankings(
    results: DataFrame,
    spec: SurveySpec = DEFAULT_SPEC,
    part_rows: int = MAX_ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Rank each unit's item score within its agency and compute the share of all units that score lower."""
    scores = materialize(unit_scores(results, spec))
    global_histogram = _add_cumulative_counts(
        _build_histogram(scores, _WAVE_ITEM_KEYS), _WAVE_ITEM_KEYS
    )
    percentile_ranks = materialize(
        global_histogram.selectExpr(
            *_WAVE_ITEM_KEYS, "score", "(n_up_to - n_here) / n_all AS share_below"
        )
    )
    units = _add_agency_cumulative_counts(scores, part_rows).where("org2 IS NOT NULL")
    return units.join(
        broadcast_if_small(percentile_ranks), [*_WAVE_ITEM_KEYS, "score"]
    ).selectExpr(
        *_WAVE_ITEM_KEYS,
        *UNIT_KEYS,
        "score",
        "n_all - n_up_to + 1 AS agency_rank",
        "n_all AS n_agency_units",
        "share_below",
    )


def unit_outliers(
    results: DataFrame,
    spec: SurveySpec = DEFAULT_SPEC,
    part_rows: int = MAX_ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Count each unit's scores per wave that fall outside Tukey's fences for its agency.

    The fences lie ``IQR_MULTIPLIER`` interquartile ranges outside the exact quartiles of the agency's unit scores.
    Items with scores for fewer than ``MIN_COMPARED_UNITS`` of the agency's units are skipped.
    """
    score = F.col("score")
    q1 = F.col("q1")
    q3 = F.col("q3")
    margin = IQR_MULTIPLIER * (q3 - q1)
    is_compared = F.col("n_all") >= MIN_COMPARED_UNITS
    # Rounding is slow, so check the quartiles first to short-circuit it for scores between them.
    is_low = (
        is_compared
        & (score < q1)
        & (round_for_comparison(score) < round_for_comparison(q1 - margin))
    )
    is_high = (
        is_compared
        & (score > q3)
        & (round_for_comparison(score) > round_for_comparison(q3 + margin))
    )
    return (
        _add_agency_cumulative_counts(
            materialize(unit_scores(results, spec)), part_rows
        )
        .withColumns({"q1": _agency_quantile(0.25), "q3": _agency_quantile(0.75)})
        .where("org2 IS NOT NULL")
        .groupBy(*UNIT_WAVE_KEYS)
        .agg(
            F.count_if(is_compared).alias("n_compared"),
            F.count_if(is_low).alias("n_low"),
            F.count_if(is_high).alias("n_high"),
        )
    )


def _add_agency_cumulative_counts(scores: DataFrame, part_rows: int) -> DataFrame:
    """Add ``n_up_to`` and ``n_all`` to the unit scores, counted per agency, wave and item.

    An agency with more than ``part_rows`` scores is salted into buckets. Its unit rows then get a weight of zero,
    and the agency's full histogram is replicated to every bucket instead, as rows with a null ``org2``.
    """
    bucket_counts = (
        scores.groupBy("org1")
        .agg(F.ceil(F.count("*") / part_rows).alias("n_parts"))
        .where("n_parts > 1")
    )
    if bucket_counts.isEmpty():
        return _add_cumulative_counts(
            scores.selectExpr("*", "0 AS part", "1L AS n_here"), _SALTED_AGENCY_KEYS
        )
    skewed_agencies = broadcast_if_small(materialize(bucket_counts))
    salted_units = scores.join(skewed_agencies, "org1", "left").selectExpr(
        "*",
        "pmod(xxhash64(org2), n_parts) AS part",
        "bigint(n_parts IS NULL) AS n_here",
    )
    histograms = _build_histogram(
        scores.join(skewed_agencies, "org1"), ["org1", "n_parts", *_WAVE_ITEM_KEYS]
    )
    replicated = histograms.selectExpr("*", "explode(sequence(0, n_parts - 1)) AS part")
    return _add_cumulative_counts(
        salted_units.unionByName(replicated, allowMissingColumns=True),
        _SALTED_AGENCY_KEYS,
    )


def _build_histogram(scores: DataFrame, keys: list[str]) -> DataFrame:
    return scores.groupBy(*keys, "score").agg(F.count("*").alias("n_here"))


def _add_cumulative_counts(histogram: DataFrame, keys: list[str]) -> DataFrame:
    """Add the running total (``n_up_to``) and partition total (``n_all``) of the score frequency ``n_here``."""
    running_window = Window.partitionBy(*keys).orderBy("score")
    return histogram.withColumns(
        {
            "n_up_to": F.sum("n_here").over(running_window),
            "n_all": F.sum("n_here").over(_full_partition_window(keys)),
        }
    )


def _full_partition_window(keys: list[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy("score")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )


def _agency_quantile(fraction: float) -> Column:
    """Return a linearly interpolated quantile of the agency's scores. Requires ``_add_agency_cumulative_counts`` output."""
    position = fraction * (F.col("n_all") - 1)
    lower, upper = (
        F.min(F.when(F.col("n_up_to") > round_fn(position), F.col("score"))).over(
            _full_partition_window(_SALTED_AGENCY_KEYS)
        )
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position - F.floor(position))


def compute_score_percentiles(
    results: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute benchmark bands: the nearest-rank ``PERCENTILES`` of each item's score per wave and level.

    For integer scores a histogram is smaller and faster than a quantile sketch, and has no rank error.
    """
    keys = ["wave", "item", "level"]
    scored = results.where(is_present("score100", spec)).select(
        "wave", "item", level_name(), F.expr("score100 AS score")
    )
    histogram = _add_cumulative_counts(_build_histogram(scored, keys), keys)
    percentile_exprs = (
        f"min(if(100 * n_up_to >= {percent} * n_all, score, NULL)) AS p{percent}"
        for percent in PERCENTILES
    )
    return histogram.groupBy(*keys).agg(
        F.max("n_all").alias("n_scores"), *map(F.expr, percentile_exprs)
    )


def estimate_scored_group_counts(
    results: DataFrame, register_bits: int = 15, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Estimate the number of distinct groups with a score, per item and wave, per item, and in total.

    Uses HyperLogLog (Flajolet et al., 2007) with one row per register; the standard error is 0.6% for ``2**15`` registers.
    The estimate depends only on the registers, so it is unaffected by duplicates or row order.
    """
    n_registers = 2**register_bits
    n_bits = 62 - register_bits
    group_hash = F.xxhash64(*GROUP_KEYS)
    remaining_bits = F.shiftrightunsigned(group_hash, register_bits).bitwiseOR(
        2 ** (n_bits - 1)
    )
    # 2**-rank, where rank is the position of the lowest set bit, scaled to an integer so that sums are exact in any order.
    harmonic_term = F.call_function(
        "div", F.lit(2 ** (n_bits - 1)), remaining_bits.bitwiseAND(-remaining_bits)
    )
    merge_aggs = F.sum("n_rows").alias("n_rows"), F.min("rarity").alias("rarity")
    registers = (
        results.where(is_present("score100", spec))
        .groupBy(
            "item", "wave", group_hash.bitwiseAND(n_registers - 1).alias("register")
        )
        .agg(F.count("*").alias("n_rows"), F.min(harmonic_term).alias("rarity"))
        .groupingSets(
            [["register", "item", "wave"], ["register", "item"], ["register"]],
            "register",
            "item",
            "wave",
        )
        .agg(*merge_aggs, F.grouping_id().alias("total"))
    )
    n_empty = n_registers - F.count("*")
    linear_count = n_registers * F.log(F.try_divide(F.lit(n_registers), n_empty))
    raw_estimate = (
        n_registers**2 / math.log(4) / (n_empty + F.sum("rarity") / 2**n_bits)
    )
    n_groups = F.round(
        F.when(linear_count < 3 * n_registers, linear_count).otherwise(raw_estimate)
    ).cast("bigint")
    return (
        registers.groupBy("item", "wave", "total")
        .agg(merge_aggs[0], n_groups.alias("n_groups"))
        .drop("total")
    )

"""Compare the segments within a segment family, such as age bands."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.functions.levels import segment_family, has_segment_family
from wavetally.functions.statistics import chi_square_p_value
from wavetally.operators.cleaning import compute_cell_scores, estimate_answer_counts
from wavetally.schema import ANSWER_COLUMNS, GROUP_KEYS
from wavetally.spec import DEFAULT_SPEC, SurveySpec

ROWS_PER_TASK = 500_000

_TABLE = ("org1", "org2", "family", "wave", "item")
_OPTIONS = range(len(ANSWER_COLUMNS))


def compute_segment_gaps(
    results: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the highest- and lowest-scoring segments per family and item, and the gap between them."""
    gaps = (
        compute_cell_scores(results.where(has_segment_family()), GROUP_KEYS, spec)
        .select("*", segment_family())
        .groupBy(*_TABLE)
        .agg(
            F.count("*").alias("n_segments"),
            F.expr("min(struct(-score AS lead, segment)).segment AS top_segment"),
            F.expr("min(struct(score, segment)).segment AS bottom_segment"),
            F.expr("max(score) - min(score) AS gap"),
        )
    )
    return gaps.where("n_segments >= 2")


def run_segment_difference_tests(
    results: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Run a chi-square test per family and item on the contingency table of estimated answer counts by segment.

    With row totals R, column totals C and grand total N, the statistic is the sum over answers of
    ``N / C * (sum(count^2 / R) - C^2 / N)``. This takes one aggregation regardless of the number of segments. The
    two terms nearly cancel, so their integer and fractional parts are summed separately to preserve precision.

    Triggers a count of ``results`` to size the shuffle partitions at no more than about ``ROWS_PER_TASK`` rows each.
    """
    agg_exprs = ["count(*) AS n_segments", "sum(row_total) AS total"]
    for i in _OPTIONS:
        integer_part, fractional_part = _split_squared_ratio(f"count{i}", "row_total")
        agg_exprs += [
            f"sum(count{i}) AS total{i}",
            f"sum({integer_part}) AS whole{i}",
            f"sum({fractional_part}) AS fraction{i}",
        ]
    contingency_totals = (
        _deduplicate_answer_counts(results, spec)
        .groupBy(*_TABLE)
        .agg(*map(F.expr, agg_exprs))
    )

    chi2_terms = []
    for i in _OPTIONS:
        integer_part, fractional_part = _split_squared_ratio(f"total{i}", "total")
        chi2_terms.append(
            f"try_divide(total, total{i}) * ((whole{i} - {integer_part}) + (fraction{i} - {fractional_part}))"
        )
    return (
        contingency_totals.where(
            " AND ".join(["n_segments >= 2", *(f"total{i} > 0" for i in _OPTIONS)])
        )
        .selectExpr(
            *_TABLE,
            "n_segments",
            f"greatest({' + '.join(chi2_terms)}, 0d) AS chi2",
            f"int({len(ANSWER_COLUMNS) - 1} * (n_segments - 1)) AS dof",
        )
        .withColumn("p_value", chi_square_p_value("chi2", "dof"))
        .withColumn("significant", F.col("p_value") < spec.alpha)
    )


def _deduplicate_answer_counts(results: DataFrame, spec: SurveySpec) -> DataFrame:
    """Deduplicate answer counts to one row per segment cell, dropping cells with conflicting counts."""
    counts = estimate_answer_counts(results.where(has_segment_family()), spec)
    min_max_exprs = [
        f"{function}(counts[{i}]) AS {function}{i}"
        for i in _OPTIONS
        for function in ("min", "max")
    ]
    num_partitions = max(
        results.sparkSession.sparkContext.defaultParallelism,
        math.ceil(results.count() / ROWS_PER_TASK),
    )
    return (
        counts.where(
            " AND ".join(["n_estimated > 0", *(f"counts[{i}] >= 0" for i in _OPTIONS)])
        )
        .select("*", segment_family())
        # Duplicates are rare, so partial aggregation before the shuffle would only hold each input split in memory.
        .repartition(num_partitions, *_TABLE)
        .groupBy(*_TABLE, "segment")
        .agg(*map(F.expr, min_max_exprs))
        .where(" AND ".join(f"min{i} = max{i}" for i in _OPTIONS))
        .select("*", *(F.expr(f"double(min{i}) AS count{i}") for i in _OPTIONS))
        .withColumn("row_total", F.expr(" + ".join(f"count{i}" for i in _OPTIONS)))
    )


def _split_squared_ratio(count: str, divisor: str) -> tuple[str, str]:
    """Return SQL expressions for the integer and fractional parts of ``count^2 / divisor``.

    Above about three billion answers the square overflows a bigint, and the second expression holds the entire ratio.
    """
    bigint_count, bigint_divisor = (
        f"try_cast({operand} AS bigint)" for operand in (count, divisor)
    )
    square = f"try_multiply({bigint_count}, {bigint_count})"
    return (
        f"nvl({square} div {bigint_divisor}, 0)",
        f"nvl({square} % {bigint_divisor}, {count} * {count}) / {divisor}",
    )

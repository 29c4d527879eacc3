"""Chi-square tests for a shift in an item's answer distribution between two waves."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.functions.evaluation import evaluate_once
from wavetally.functions.measures import estimated_count
from wavetally.functions.ordering import first_by, round_for_comparison
from wavetally.functions.statistics import chi_square_p_value, two_row_chi_square
from wavetally.functions.waves import wave_column_name
from wavetally.operators.discoveries import with_q_values
from wavetally.operators.panel import ItemHistory
from wavetally.schema import ANSWER_COLUMNS, SHARE_LABELS

DEGREES_OF_FREEDOM = len(ANSWER_COLUMNS) - 1

_BEFORE_COLUMNS = [f"before_{answer}" for answer in ANSWER_COLUMNS]
_AFTER_COLUMNS = [f"after_{answer}" for answer in ANSWER_COLUMNS]


def shift_tests(
    history: ItemHistory, labels: Sequence[str] = ("theme", "subtheme")
) -> DataFrame:
    """Run a chi-square test of homogeneity for each panel item, using answer counts estimated from percentages.

    An item is excluded if a wave or one of its values is missing, a count is negative, a wave has no
    answers, or an answer option has a zero count in both waves.
    """
    return _run_chi_square_tests(history).select(
        *history.by, "item", *labels, "chi2", "p_value", "dof", "significant"
    )


def get_paired_answer_counts(history: ItemHistory) -> DataFrame:
    """Return the contingency tables used by ``shift_tests``, including those of untestable items."""
    count_arrays = (
        F.array(*_BEFORE_COLUMNS).alias("counts_before"),
        F.array(*_AFTER_COLUMNS).alias("counts_after"),
    )
    return _build_contingency_tables(history).select(
        *history.by, "item", *count_arrays, _is_testable().alias("is_testable")
    )


def _build_contingency_tables(history: ItemHistory) -> DataFrame:
    waves = history.spec.compared_waves
    count_exprs = [
        estimated_count(
            wave_column_name(answer, wave), wave_column_name("n_responses", wave)
        ).alias(count_column)
        for wave, count_columns in zip(
            waves, (_BEFORE_COLUMNS, _AFTER_COLUMNS), strict=True
        )
        for answer, count_column in zip(ANSWER_COLUMNS, count_columns, strict=True)
    ]
    return (
        history.panel()
        .where(" AND ".join(f"{wave_column_name('rows', wave)} = 1" for wave in waves))
        .select("*", evaluate_once(F.struct(*count_exprs)))
        .withColumn("n_total", F.expr(" + ".join(_BEFORE_COLUMNS + _AFTER_COLUMNS)))
        .where("n_total IS NOT NULL")
    )


def _is_testable() -> Column:
    marginal_totals = [
        " + ".join(columns)
        for columns in (
            _BEFORE_COLUMNS,
            _AFTER_COLUMNS,
            *zip(_BEFORE_COLUMNS, _AFTER_COLUMNS, strict=True),
        )
    ]
    return F.expr(
        f"least({', '.join(_BEFORE_COLUMNS + _AFTER_COLUMNS)}) >= 0 AND least({', '.join(marginal_totals)}) > 0"
    )


def _run_chi_square_tests(history: ItemHistory) -> DataFrame:
    return (
        _build_contingency_tables(history)
        .where(_is_testable())
        .withColumns(
            {
                "chi2": two_row_chi_square(_BEFORE_COLUMNS, _AFTER_COLUMNS),
                "dof": F.lit(DEGREES_OF_FREEDOM),
            }
        )
        .withColumn("p_value", chi_square_p_value("chi2", DEGREES_OF_FREEDOM))
        .withColumn("significant", F.col("p_value") < history.spec.alpha)
    )


def compute_shift_effect_sizes(history: ItemHistory) -> DataFrame:
    """Compute Cramer's V for each shift test, with q-values that control the false discovery rate across all groups.

    P-values alone are misleading: nearly every shift is significant in a large group, and millions of tests
    produce many false positives.
    """
    cramers_v = "least(sqrt(chi2 / n_total), 1d) AS cramers_v"
    effect_sizes_df = _run_chi_square_tests(history).selectExpr(
        *history.by, "item", "n_total", cramers_v, "p_value"
    )
    adjusted_df = with_q_values(effect_sizes_df, [*history.by, "item"])
    return adjusted_df.withColumn("is_discovery", F.col("q_value") < history.spec.alpha)


def find_most_shifted_items(
    tests_df: DataFrame, by: Sequence[str], extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the item with the largest chi-square statistic per ``by`` group, breaking ties by lowest item code."""
    top_item = first_by([-round_for_comparison("chi2"), "item"], "item", *extra_columns)
    return (
        tests_df.groupBy(*by)
        .agg(top_item.alias("winner"))
        .where("winner IS NOT NULL")
        .select(*by, "winner.*")
    )


def build_response_drilldown(history: ItemHistory) -> DataFrame:
    """Return the positive, neutral and negative shares of each group's most shifted item in both compared waves."""
    wave_shares = [
        (wave, share) for wave in history.spec.compared_waves for share in SHARE_LABELS
    ]
    most_shifted_df = find_most_shifted_items(
        _run_chi_square_tests(history),
        history.by,
        [wave_column_name(share, wave) for wave, share in wave_shares],
    )
    response_structs = ", ".join(
        f"struct({wave} AS wave, '{SHARE_LABELS[share]}' AS response, {wave_column_name(share, wave)} AS pct)"
        for wave, share in wave_shares
    )
    return most_shifted_df.selectExpr(
        *history.by, "item", f"inline(array({response_structs}))"
    )

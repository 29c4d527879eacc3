"""Tests for column expressions, checking p-values against numerical integration and number formatting against Python."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import frame
from tests.comparing import table_to_rows
from wavetally.functions.ordering import first_by
from wavetally.functions.statistics import chi_square_p_value, pearson_p_value
from wavetally.functions.text import (
    format_one_decimal,
    period_label,
    truncate_text,
    format_thousands,
)

NODES, WEIGHTS = np.polynomial.legendre.leggauss(400)


def integrate(density, start, end):
    half_width = (end - start) / 2
    return half_width * WEIGHTS @ density(start + half_width * (NODES + 1))


def integrated_pearson_tail(r, n):
    """Compute the two-sided Pearson p-value by numerical integration.

    Under the null hypothesis of no correlation, angle = asin(r) has a density proportional to cos(angle) ** (n - 3).
    """

    def density(angle):
        return np.exp((n - 3) / 2 * np.log1p(-np.sin(angle) ** 2))

    end = min(math.pi / 2, 40 / math.sqrt(n))
    return (
        integrate(density, min(math.asin(abs(r)), end - 1e-12), end)
        / integrate(density, 0, end)
        if abs(r) < 1
        else 0
    )


def integrated_chi_square_tail(chi2, dof):
    def density(half_chi2):
        return np.exp(
            (dof / 2 - 1) * np.log(half_chi2) - half_chi2 - math.lgamma(dof / 2)
        )

    return integrate(density, chi2 / 2, max(chi2, dof) / 2 + 30 * math.sqrt(dof))


@pytest.mark.parametrize("n", [3, 4, 5, 6, 7, 12, 13])
def test_pearson_p_value_with_constant_sample_size(spark, n):
    correlations = frame(
        spark, [(r,) for r in (-1.0, -0.93, -0.2, 0.0, 0.5, 0.8, 1.0)], "r double"
    )
    for r, p_value in table_to_rows(correlations.select("r", pearson_p_value("r", n))):
        assert p_value == pytest.approx(integrated_pearson_tail(r, n), abs=1e-11)


def test_pearson_p_value_with_sample_sizes_from_three_to_one_billion(spark):
    sample_sizes = (3, 4, 5, 8, 31, 200, 10_001, 10**6, 10**9)
    cases = [
        (t / math.sqrt(n - 2 + t * t), n)
        for n in sample_sizes
        for t in (0, 0.3, -1.5, 1.7, 1.74, 1.8, 2.5, -6)
    ]
    df = frame(spark, [*cases, (1.0, 3), (-1.0, 50)], "r double, n bigint")
    for r, n, p_value in table_to_rows(df.withColumn("p", pearson_p_value("r", "n"))):
        assert p_value == pytest.approx(
            integrated_pearson_tail(r, n), abs=1e-10 if n < 10**9 else 1e-7
        )


def test_p_values_of_null_statistics_are_null(spark):
    p_value_cols = [
        p_value_fn("x", size)
        for p_value_fn in (pearson_p_value, chi_square_p_value)
        for size in (4, "n")
    ]
    assert (
        tuple(frame(spark, [(None, 8)], "x double, n int").select(p_value_cols).first())
        == (None,) * 4
    )


def test_pearson_p_value_requires_at_least_three_points():
    with pytest.raises(ValueError, match="three points"):
        pearson_p_value("r", 2)


def test_chi_square_p_value_is_accurate_when_leading_terms_underflow(spark):
    cases = [
        (ratio * dof, dof)
        for dof in (2, 4, 8, 36, 400, 4000)
        for ratio in (0.5, 1.0, 1.1, 1.6)
    ]
    df = frame(spark, cases, "chi2 double, dof int").withColumn(
        "p", chi_square_p_value("chi2", "dof")
    )
    for chi2, dof, p_value in table_to_rows(df):
        assert p_value == pytest.approx(integrated_chi_square_tail(chi2, dof), rel=1e-8)


def test_tiny_chi_square_p_values_keep_precision_until_flushed_to_zero(spark):
    statistics_df = frame(
        spark, [(0.0,), (1287.45,), (1287.55,), (1470.6,), (9167.5,)], "chi2 double"
    )
    p_values_df = statistics_df.select(chi_square_p_value("chi2", 4))
    p_at_zero, p_above, p_below, p_subnormal, p_underflow = (
        p_value for (p_value,) in table_to_rows(p_values_df)
    )
    assert p_below < 1.7385e-277 < p_above
    assert (p_at_zero, p_subnormal, p_underflow) == (1, 0, 0)


def test_format_one_decimal_matches_python_rounding(spark):
    values = [-3.25, 0.15, 0.25, 2.5, -0.04, 0.0, 1234.56]
    formatted_df = frame(spark, [(v,) for v in [*values, None]], "x double").select(
        format_one_decimal("x"), format_one_decimal("x", True)
    )
    assert table_to_rows(formatted_df) == [
        *((f"{v:.1f}", f"{v:+.1f}") for v in values),
        ("n/a", "n/a"),
    ]


def test_label_formatting(spark):
    df = frame(
        spark,
        [(2022, 2024, 1234567, "é\U0001f600cd")],
        "a int, b int, n bigint, text string",
    )
    labels = df.select(
        period_label("a", "b"),
        format_thousands("n"),
        truncate_text("text", 2),
        truncate_text("text"),
    )
    assert table_to_rows(labels) == [
        ("2022→2024", "1,234,567", "é\U0001f600...", "é\U0001f600cd...")
    ]


def test_first_by_sorts_nulls_last_for_every_key(spark):
    df = frame(
        spark,
        [(None, "a", 1), (2, None, 2), (2, "z", 3), (3, "a", 4)],
        "x int, y string, id int",
    )
    assert df.agg(first_by(["x", F.col("y")], "id")["id"]).first()[0] == 3

"""Expressions for test statistics and p-values. Input columns are passed by name.

Formula numbers refer to Abramowitz and Stegun, *Handbook of Mathematical Functions* (1964).
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# When one shape parameter is 1/2, this many iterations give 12 digits of precision for any value of the other.
_CONTINUED_FRACTION_STEPS = 60


def two_row_chi_square(counts_a: Sequence[str], counts_b: Sequence[str]) -> Column:
    """Compute Pearson's chi-square statistic for a two-row contingency table, without continuity correction.

    The result is null if any row or column of the table is all zero, and exactly 0 for proportional rows.
    """
    total_a, total_b = (f"double({' + '.join(row)})" for row in (counts_a, counts_b))
    terms = " + ".join(
        f"try_divide(pow({a} * {total_b} - {b} * {total_a}, 2), {a} + {b})"
        for a, b in zip(counts_a, counts_b, strict=True)
    )
    return F.expr(f"try_divide({terms}, {total_a} * {total_b})")


def chi_square_p_value(chi2: str, dof: int | str) -> Column:
    """Compute the upper-tail probability of the chi-square distribution (26.4.5).

    ``dof`` is an integer or a column name, and must be even. Subnormal results are flushed to 0.
    """
    half_chi2 = f"({chi2} / 2)"
    if dof == 4:
        upper_tail = f"exp(-{half_chi2}) * (1 + {half_chi2})"
    else:
        # Compute the terms in log space, because exp(-half_chi2) underflows long before their sum does.
        upper_tail = f"""CASE
            WHEN {dof} % 2 = 1 THEN raise_error('The degrees of freedom must be even')
            WHEN {half_chi2} <= 0 THEN 1d
            WHEN {half_chi2} > 0 THEN aggregate(
                sequence(1, {dof} div 2),
                struct(-{half_chi2} AS log_term, 0d AS total),
                (so_far, j) -> struct(
                    so_far.log_term + ln({half_chi2} / j) AS log_term,
                    so_far.total + exp(so_far.log_term) AS total),
                so_far -> least(so_far.total, 1d))
        END"""
    min_normal = f"{sys.float_info.min!r}d"
    return F.expr(
        f"if({chi2} IS NULL, NULL, nvl(nullif(greatest({upper_tail}, {min_normal}), {min_normal}), 0d))"
    )


def correlation(co_moment: str, sum_squares_a: str, sum_squares_b: str) -> Column:
    """Compute Pearson's r from centred sums of products, clamped to [-1, 1]. Null if either series is constant."""
    ratio = f"{co_moment} / sqrt({sum_squares_a} * {sum_squares_b})"
    return F.expr(
        f"if({sum_squares_a} > 0 AND {sum_squares_b} > 0, greatest(-1d, least(1d, {ratio})), NULL)"
    )


def pearson_p_value(r: str, n: int | str) -> Column:
    """Compute the two-sided t-test p-value of a correlation. The sample size ``n`` is an integer or a column name."""
    if isinstance(n, str):
        return F.expr(_t_tail_by_continued_fraction(r, n))
    if n < 3:
        raise ValueError(f"Testing a correlation takes at least three points, got {n}")
    return F.expr(_t_tail_by_series(r, n - 2))


def _t_tail_by_series(r: str, dof: int) -> str:
    """Build SQL for the unrolled finite series 26.7.3 and 26.7.4. For four points it reduces to ``1 - |r|``."""
    unexplained_variance = f"(1 - {r} * {r})"
    series = "0d" if dof == 1 else "1d"
    for step in range(dof - 2, 1, -2):
        series = f"(1 + {(step - 1) / step!r}d * {unexplained_variance} * {series})"
    central_prob = f"abs({r}) * {series}"
    if dof % 2:
        central_prob = f"2 / pi() * (asin(abs({r})) + sqrt({unexplained_variance}) * {central_prob})"
    return f"abs(1 - {central_prob})"


def _t_tail_by_continued_fraction(r: str, n: str) -> str:
    """Build SQL for the incomplete beta function at ``1 - r²`` (26.7.1). Its cost doesn't grow with ``n``."""
    shape = f"({n} / 2d - 1)"
    r_squared = f"({r} * {r})"
    prefactor = f"exp({shape} * log1p(-{r_squared})) * abs({r}) * {_half_step_gamma_ratio(shape)} / sqrt(pi())"
    return f"""CASE
        WHEN abs({r}) >= 1 THEN 0d
        WHEN {r_squared} * ({shape} + 2.5d) > 1.5d
            THEN {prefactor} / {shape} / {_beta_continued_fraction(shape, "0.5d", f"(1 - {r_squared})")}
        ELSE 1 - 2 * {prefactor} / {_beta_continued_fraction("0.5d", shape, r_squared)}
    END"""


def _beta_continued_fraction(a: str, b: str, x: str) -> str:
    """Build SQL for the denominator of the continued fraction 26.5.8, using backward recurrence."""
    odd_term = (
        f"({a} + m) * ({a} + {b} + m) * {x} / (({a} + 2 * m) * ({a} + 2 * m + 1))"
    )
    even_term = (
        f"(m + 1) * ({b} - m - 1) * {x} / (({a} + 2 * m + 1) * ({a} + 2 * m + 2))"
    )
    return f"aggregate(sequence({_CONTINUED_FRACTION_STEPS}, 0), 1d, (rest, m) -> 1 - {odd_term} / (1 + {even_term} / rest))"


def _half_step_gamma_ratio(a: str) -> str:
    """Build SQL for ``Γ(a + 1/2) / Γ(a)``.

    Evaluates Stirling's series at ``a + 8``, where it is accurate, then applies the gamma recurrence down to ``a``.
    """
    z = f"({a} + 8)"
    series = f"-1 / (8 * {z}) + 1 / (192 * pow({z}, 3)) - 1 / (640 * pow({z}, 5)) + 17 / (14336 * pow({z}, 7))"
    recurrence = f"(ratio, i) -> ratio * ({a} + i) / ({a} + i + 0.5d)"
    return f"aggregate(sequence(0, 7), sqrt({z}) * exp({series}), {recurrence})"

"""Deterministic ordering helpers that don't depend on how rows are partitioned."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPARISON_DECIMALS = 6


def round_for_comparison(value: Column | str) -> Column:
    """Round a computed double so that floating-point error doesn't break ties between equal results."""
    return F.round(value, COMPARISON_DECIMALS)


def nulls_last(*columns: Column | str) -> list[Column]:
    """Return ascending sort keys with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def first_by(order_by: Sequence[Column | str], *values: Column | str) -> Column:
    """Aggregate each group to a struct of ``values`` from its first row, sorted by ``order_by`` with nulls last.

    Unlike a ranking window, this uses partial aggregation, so each task shuffles one row per group of any size.
    """
    sort_keys = [key for column in order_by for key in (F.isnull(column), column)]
    return F.min_by(F.struct(*values), F.struct(*sort_keys))

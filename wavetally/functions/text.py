"""Expressions that format labels and numbers for display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def period_label(wave_from: Column | str, wave_to: Column | str) -> Column:
    """Join two years with an arrow, such as ``2022→2024``."""
    return F.concat_ws("→", wave_from, wave_to)


def truncate_text(text: Column | str, length: int = 50) -> Column:
    """Truncate text to ``length`` characters for previews, always appending an ellipsis."""
    return F.concat(F.substring(text, 1, length), F.lit("..."))


def format_one_decimal(value: Column | str, signed: bool = False) -> Column:
    """Format a number to one decimal place, rounded half to even. Null becomes ``n/a``."""
    pattern = "+0.0;-0.0" if signed else "0.0"
    return F.coalesce(
        F.call_function("format_number", value, F.lit(pattern)), F.lit("n/a")
    )


def format_thousands(count: Column | str) -> Column:
    """Format a count with commas as thousands separators."""
    return F.format_number(count, 0)

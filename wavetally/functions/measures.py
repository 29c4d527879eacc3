"""Expressions for published measures: missing-value handling, type casting and estimated answer counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructType

from wavetally.schema import MEASURE_COLUMNS
from wavetally.spec import SurveySpec


def measure_or_null(name: str, spec: SurveySpec) -> Column:
    """Return a measure with the missing-value code replaced by null."""
    return F.expr(f"nullif({name}, {spec.missing_code})")


def is_present(name: str, spec: SurveySpec) -> Column:
    """Check that a measure is neither null nor the missing-value code. Supports predicate pushdown."""
    return F.expr(f"{name} IS NOT NULL AND {name} <> {spec.missing_code}")


def cleaned_measures(schema: StructType, spec: SurveySpec) -> list[Column]:
    """Cast all measures to their target types and replace the missing-value code with null.

    Every measure except ``score5`` is an integer. Fractions are rounded half to even, and a value that
    can't be cast to int fails the job whether or not the session is in ANSI mode.
    """

    def build_cast_sql(name: str) -> str:
        if name == "score5":
            return f"double({name})"
        if schema[name].dataType == IntegerType():
            return name
        int_sql = f"try_cast(rint(try_cast({name} AS double)) AS int)"
        error_sql = f"raise_error(concat('{name} does not fit an int: ', {name}))"
        return f"if({name} IS NULL, NULL, coalesce({int_sql}, {error_sql}))"

    return [
        F.expr(f"nullif({build_cast_sql(name)}, {spec.missing_code}) AS {name}")
        for name in MEASURE_COLUMNS
    ]


def estimated_count(percent_col: str, respondents_col: str) -> Column:
    """Estimate a respondent count from a published percentage, rounded half to even."""
    return F.expr(f"bigint(rint({percent_col} / 100d * {respondents_col}))")

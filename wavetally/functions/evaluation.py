"""Helpers that prevent Spark from evaluating an expression repeatedly."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(struct_col: Column) -> Column:
    """Return a generator expression that expands a struct into columns, evaluating it once per row.

    Predicate pushdown copies a derived column's expression into any filter on that column. This can parse a line
    twice, or push the generated code past the JVM's compilation size limit. Filters on a generator's output are
    never pushed below it.
    """
    return F.inline(F.array(struct_col))

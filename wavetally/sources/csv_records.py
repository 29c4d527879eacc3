"""Parse CSV records, one per row, and report why a record is malformed.

Spark's CSV reader validates only the columns left after column pruning, so the records it drops or
rejects vary by query. This module validates every record in full, regardless of the columns used downstream.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, StructType

from wavetally.functions.evaluation import evaluate_once

DECIMAL_PATTERN = r"^[+-]?([0-9]++\.?[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?\z"

# Matches a quoted span. An escaped (doubled) quote yields two spans, and an unclosed quote matches to the end.
QUOTED_PATTERN = '"[^"]*+"?'

# The default maxColumns limit of Spark's CSV parser.
MAX_FIELDS = 20_480

_CORRUPT_RECORD_COLUMN = "_unparsed"
_CSV_OPTIONS = {
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
}


def field_count(line_col: str = "line_text") -> Column:
    """Count the fields in a line as the number of unquoted commas plus one."""
    unquoted = F.regexp_replace(line_col, QUOTED_PATTERN, "")
    return (
        F.octet_length(unquoted) - F.octet_length(F.replace(unquoted, F.lit(","))) + 1
    )


def split_fields(types: Sequence[str], line_col: str = "line_text") -> Column:
    """Return a Spark generator that splits a line into columns ``_0``, ``_1``, etc. of the given types."""
    ddl = ", ".join(
        [
            *(f"_{position} {dtype}" for position, dtype in enumerate(types)),
            f"{_CORRUPT_RECORD_COLUMN} string",
        ]
    )
    # A line over the column limit would fail the job, so substitute a short line that also has too many fields.
    is_oversized = (F.octet_length(line_col) >= MAX_FIELDS) & (
        field_count(line_col) != len(types)
    )
    safe_line = F.when(is_oversized, "," * len(types)).otherwise(F.col(line_col))
    return evaluate_once(F.from_csv(safe_line, ddl, _CSV_OPTIONS))


def parse_records(lines_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text`` into a ``record`` struct and add a ``reason`` column for malformed lines.

    ``reason`` is null for a valid record, and otherwise the first of ``blank``, ``field_count`` and
    ``bad_value`` that applies. Empty fields become null and strings are never trimmed.
    """
    fields = {f"_{position}": field for position, field in enumerate(schema)}
    # Read doubles as strings and validate them here, since Java accepts "12f", "0x1p3" and "NaN" as numbers.
    doubles = [name for name, field in fields.items() if field.dataType == DoubleType()]
    types = {
        name: "string" if name in doubles else field.dataType.simpleString()
        for name, field in fields.items()
    }
    text = F.concat_ws("", *(name for name in fields if types[name] == "string"))
    record = F.struct(
        *(
            F.col(name).try_cast(field.dataType).alias(field.name)
            for name, field in fields.items()
        )
    )
    return (
        lines_df.select("*", split_fields(list(types.values())))
        .select(
            "*",
            _malformed_reason(
                "line_text",
                len(schema),
                text,
                map(_is_invalid_number, map(F.col, doubles)),
            ),
        )
        .select(*lines_df.columns, "reason", record.alias("record"))
    )


def parse_records_with_layout(
    lines_df: DataFrame, schema: StructType, max_fields: int
) -> DataFrame:
    """Like ``parse_records``, but each row carries its own layout of at most ``max_fields`` fields.

    The layout columns are ``n_fields``, ``places`` (the zero-based index of each schema column, or -1 if absent) and
    ``further`` (the ``name`` and ``place`` of each extra field). Extra fields are collected in the record's ``extras``.
    """
    raw_cols = {
        field: F.col(f"_field_{position}") for position, field in enumerate(schema)
    }
    field_exprs = (
        F.expr(f"get(_texts, places[{position}]) AS _field_{position}")
        for position in range(len(schema))
    )
    type_mismatches = (
        _is_type_mismatch(text, field.dataType) for field, text in raw_cols.items()
    )
    extras = F.expr(
        "sort_array(array_compact(transform(further, x -> x.name || '=' || _texts[x.place]))) AS extras"
    )
    record = F.struct(
        *(
            text.try_cast(field.dataType).alias(field.name)
            for field, text in raw_cols.items()
        ),
        extras,
    )
    # Pad every line to the same field count, because the parser is slow on lines with too few fields.
    padded_line = F.expr(f"line_text || repeat(',', {max_fields} - n_fields)")
    raw_values = F.array(*(f"_{position}" for position in range(max_fields))).alias(
        "_texts"
    )
    # As plain aliases, these columns would let the optimizer infer exponentially many constraints from a filter.
    return (
        lines_df.withColumn("_filled", padded_line)
        .select("*", split_fields(["string"] * max_fields, "_filled"))
        .select("*", evaluate_once(F.struct(raw_values)))
        .select("*", evaluate_once(F.struct(*field_exprs)))
        .select(
            "*",
            _malformed_reason(
                "_filled", max_fields, F.concat_ws("", "_texts"), type_mismatches
            ),
        )
        .select(*lines_df.columns, "reason", record.alias("record"))
    )


def _malformed_reason(
    line_col: str, n_fields: int, text: Column, type_mismatches: Iterable[Column]
) -> Column:
    """Return a Spark generator that yields the ``reason`` a parsed line is malformed, or null if it is valid."""
    # Counting fields is a third of the cost, so skip it where possible. The parser can only have miscounted
    # if it left a quote in a field.
    needs_field_count = F.isnotnull(_CORRUPT_RECORD_COLUMN) | text.contains('"')
    reason = (
        F.when(F.ltrim("line_text") == "", "blank")
        .when(needs_field_count & (field_count(line_col) != n_fields), "field_count")
        .when(
            reduce(or_, type_mismatches, F.isnotnull(_CORRUPT_RECORD_COLUMN)),
            "bad_value",
        )
    )
    return evaluate_once(F.struct(reason.alias("reason")))


def _is_type_mismatch(text: Column, data_type: DataType) -> Column:
    if data_type == DoubleType():
        return _is_invalid_number(text)
    return text.isNotNull() & text.try_cast(data_type).isNull()


def _is_invalid_number(text: Column) -> Column:
    return ~(text.rlike(DECIMAL_PATTERN) & (F.abs(text.try_cast("double")) < math.inf))

"""Helpers for comparing DataFrames with each other and with DuckDB query results."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a query in DuckDB, with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(connection.sql(sql))


def table_to_rows(table: pa.Table | DataFrame) -> list[tuple]:
    """Return a table's rows as tuples, preserving their order."""
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def assert_same_rows(
    actual: DataFrame | Iterable[tuple],
    expected: DataFrame | Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that the rows match, including duplicates and ignoring order. Floats are compared within ``tolerance``."""
    actual, expected = (
        sorted(
            table_to_rows(rows) if isinstance(rows, DataFrame) else rows,
            key=_row_sort_key,
        )
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert actual_row == expected_row or all(
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        ), f"{actual_row} differs from {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows in place of {len(expected)}"


def assert_matches_sql(
    df: DataFrame, sql: str, data_dir: str, tolerance: float = 1e-9
) -> None:
    """Assert that a DataFrame has the same column names, types and rows as the result of a SQL query."""
    actual = df.toArrow()
    expected = run_sql(sql, data_dir)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"{_get_column_types(actual)} differs from {_get_column_types(expected)}"
    assert_same_rows(table_to_rows(actual), table_to_rows(expected), tolerance)


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    def format_type(data_type: pa.DataType) -> str:
        return (
            f"list of {data_type.value_type}"
            if pa.types.is_list(data_type)
            else str(data_type).split(",")[0]
        )

    return [(field.name, format_type(field.type)) for field in table.schema]


def _row_sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]


def _is_close(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (float, int)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b

"""Schema inference for CSV files.

Spark's built-in inference widens a column to string on its first bad value, after which malformed lines can no
longer be detected. Here a type only has to match ``MIN_TYPE_MATCH_PERCENT`` percent of a column's non-null values.
"""

from __future__ import annotations

import csv

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.session import ensure_parallelism
from wavetally.sources.csv_records import DECIMAL_PATTERN, field_count, split_fields

MIN_TYPE_MATCH_PERCENT = 99

_PROFILE_SCHEMA = "position int, column_name string, data_type string, n_values bigint"


def infer_column_types(lines_df: DataFrame) -> DataFrame:
    """Return the position, name, inferred type and non-null count of each column in the first file's header.

    ``lines_df`` has ``file_id, line_no, line_text``. Every data line with as many fields as the header is profiled.
    """
    header = _read_first_header(lines_df)
    if not header:
        return lines_df.sparkSession.createDataFrame([], _PROFILE_SCHEMA)
    fields = F.array(*(f"_{position}" for position in range(len(header))))
    numeric_kind_expr = rf"""CASE
        WHEN col RLIKE r'^[+-]?[0-9]++\z' AND try_cast(col AS bigint) IS NOT NULL THEN 'integer'
        WHEN col RLIKE r'{DECIMAL_PATTERN}' THEN 'decimal'
    END AS kind"""
    counts_df = (
        ensure_parallelism(lines_df.where("line_no <> 1").select("line_text"))
        .where(field_count() == len(header))
        .select(split_fields(["string"] * len(header)))
        .select(F.posexplode(fields))
        .where("col IS NOT NULL")
        .selectExpr("pos", numeric_kind_expr)
        .groupBy("pos")
        .agg(
            F.count("*").alias("n_values"),
            F.count("kind").alias("n_numbers"),
            F.expr("count_if(kind = 'integer') AS n_integers"),
        )
    )
    names_df = lines_df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(F.lit(header))
    )
    data_type_expr = f"""CASE
        WHEN 100 * n_integers >= {MIN_TYPE_MATCH_PERCENT} * n_values THEN 'bigint'
        WHEN 100 * n_numbers >= {MIN_TYPE_MATCH_PERCENT} * n_values THEN 'double'
        ELSE 'string'
    END AS data_type"""
    return names_df.join(counts_df, "pos", "left").selectExpr(
        "pos + 1 AS position",
        "col AS column_name",
        data_type_expr,
        "coalesce(n_values, 0) AS n_values",
    )


def _read_first_header(lines_df: DataFrame) -> list[str]:
    first_row = (
        lines_df.where("line_no = 1").orderBy("file_id").select("line_text").first()
    )
    return (
        next(csv.reader([first_row.line_text.removeprefix("\N{BYTE ORDER MARK}")]))
        if first_row
        else []
    )

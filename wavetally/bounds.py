"""Size checks for DataFrames that are broadcast or collected to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    StringType,
    StructField,
    StructType,
)

MAX_BROADCAST_BYTES = 64 * 1024 * 1024
_ROW_OVERHEAD_BYTES = 32


def broadcast_if_small(
    lookup_df: DataFrame, max_bytes: int | None = None, otherwise: str = "rebalance"
) -> DataFrame:
    """Mark a DataFrame for broadcast if it is within the size limit, or fall back to a shuffle join.

    Spark overestimates the size of a small aggregate of a large table, and only gets accurate statistics after
    shuffling the other side of the join. Measuring the size up front avoids that shuffle. A DataFrame over the
    limit gets the ``otherwise`` hint. The default is ``rebalance``, because adaptive query execution (AQE) only
    splits a skewed key when both sides read directly from their own shuffle.
    """
    return (
        F.broadcast(lookup_df)
        if fits_broadcast(lookup_df, max_bytes)
        else lookup_df.hint(otherwise)
    )


def fits_broadcast(lookup_df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether the estimated size is within ``max_bytes`` (default ``MAX_BROADCAST_BYTES``). Runs a Spark job."""
    row_size_sql = " + ".join(
        [f"{_ROW_OVERHEAD_BYTES}L", *map(_field_size_sql, lookup_df.schema)]
    )
    [(size_bytes,)] = lookup_df.selectExpr(
        f"coalesce(sum({row_size_sql}), 0)"
    ).collect()
    return size_bytes <= (MAX_BROADCAST_BYTES if max_bytes is None else max_bytes)


def _field_size_sql(field: StructField) -> str:
    if isinstance(
        field.dataType, (StringType, BinaryType, ArrayType, MapType, StructType)
    ):
        return f"8 + coalesce(octet_length(string(`{field.name}`)), 0)"
    return "8"


def collect_bounded(frame: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a list of waves, raising ``ValueError`` if it exceeds ``max_rows``."""
    rows = frame.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"Found more than {max_rows:,} {description}; check the input")
    return rows

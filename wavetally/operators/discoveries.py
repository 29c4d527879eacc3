"""Distributed false discovery rate (FDR) control (Benjamini and Hochberg, 1995)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavetally.bounds import collect_bounded
from wavetally.session import materialize

MAX_SLICES = 1_000_000


def with_q_values(
    tests: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Add ``q_value``: for the i-th smallest of m p-values, the minimum of ``p_j * m / j`` over all j >= i.

    A global window would run in a single task. Instead the tests are range-partitioned into sorted slices,
    and only two statistics are exchanged per slice: its row count, which offsets the ranks of later slices,
    and its minimum ratio, which caps the q-values of earlier ones. ``keys`` identify a test and let tied
    p-values span partitions. ``num_partitions`` defaults to the session's shuffle partitions.
    """
    range_keys = ("p_value", F.xxhash64(*keys))
    partitioned = (
        tests.repartitionByRange(num_partitions, *range_keys)
        if num_partitions
        else tests.repartitionByRange(*range_keys)
    )
    sorted_tests = materialize(
        partitioned.sortWithinPartitions("p_value").withColumns(
            {"slice": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )

    n_tests, rank_offsets = 0, {}
    for slice_id, n_rows, first_row_id in _collect_slice_aggregates(
        sorted_tests, F.count("*"), F.min("serial")
    ):
        rank_offsets[slice_id] = n_tests + 1 - first_row_id
        n_tests += n_rows
    rank = F.col("serial") + _lookup_slice_value(rank_offsets, "bigint")
    with_ratios = sorted_tests.withColumn(
        "ratio", F.col("p_value") * (F.lit(n_tests) / rank)
    )

    running_min, upper_bounds = 1.0, {}
    for slice_id, min_ratio in reversed(
        _collect_slice_aggregates(with_ratios, F.min("ratio"))
    ):
        upper_bounds[slice_id] = running_min
        running_min = min(running_min, min_ratio)
    descending_window = (
        Window.partitionBy("slice")
        .orderBy(F.desc("serial"))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    q_value = F.least(
        F.min("ratio").over(descending_window),
        _lookup_slice_value(upper_bounds, "double"),
    )
    repartitioned = with_ratios.repartitionById(
        max(upper_bounds, default=0) + 1, "slice"
    )
    return repartitioned.select(*tests.columns, q_value.alias("q_value"))


def _collect_slice_aggregates(df: DataFrame, *aggregates: Column) -> list[tuple]:
    return sorted(
        collect_bounded(df.groupBy("slice").agg(*aggregates), MAX_SLICES, "partitions")
    )


def _lookup_slice_value(values: dict[int, float], data_type: str) -> Column:
    """Look up the value for a row's slice. Values are passed as one string literal, which Catalyst folds into a constant array."""
    serialized = ",".join(
        repr(values.get(slice_id, 0)) for slice_id in range(max(values, default=0) + 1)
    )
    return F.get(F.split(F.lit(serialized), ",").cast(f"array<{data_type}>"), "slice")

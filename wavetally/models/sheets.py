"""Aggregate item-pair statistics across units without exploding each unit into item pairs.

A *sheet* is the array of one unit's scores in one wave. Each task converts a batch of sheets to a dense matrix and
computes all sums with a few matrix products, so the shuffle has one row per item pair and batch rather than per unit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.functions.statistics import correlation, pearson_p_value
from wavetally.models.linear import ZERO_VARIANCE_TOLERANCE
from wavetally.schema import UNIT_WAVE_KEYS
from wavetally.tasks import map_batches

MIN_UNITS = 3
POWER_SUMS = ("sum_a", "sum_b", "squares_a", "squares_b", "products")

# Maximum number of distinct items in a block of multiple sheets, and the tile width for the matrix products.
ITEMS_PER_BLOCK = 1_000

# Takes a score matrix (0 where missing), its presence mask and two item slices. Returns matrices with one row per item
# in the first slice and one column per item in the second.
PairSums = Callable[[np.ndarray, np.ndarray, slice, slice], Sequence[np.ndarray]]


def build_score_sheets(scores: DataFrame) -> DataFrame:
    """Collect ``unit_scores`` into one ``sheet`` array per unit and wave, with at most one entry per item."""
    return scores.groupBy(*UNIT_WAVE_KEYS).agg(
        F.collect_list(F.struct("item", "score")).alias("sheet")
    )


def sum_item_pairs(
    sheets: DataFrame, sum_columns: Sequence[str], pair_sums_fn: PairSums
) -> DataFrame:
    """Aggregate ``n_units`` and ``sum_columns`` per wave and pair ``item_a <= item_b`` that co-occurs in a unit."""

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for wave, block in _iter_sheet_blocks(batches):
            items, scores, mask = _to_dense_matrix(block)
            tiles = [
                slice(start, start + ITEMS_PER_BLOCK)
                for start in range(0, len(items), ITEMS_PER_BLOCK)
            ]
            for a, b in combinations_with_replacement(tiles, 2):
                n_units = mask[:, a].T @ mask[:, b]
                pairs = np.nonzero(np.triu(n_units, a.start - b.start))
                keys = [
                    pa.repeat(wave, len(pairs[0])),
                    items[a].take(pairs[0]),
                    items[b].take(pairs[1]),
                ]
                sums = [
                    n_units[pairs].astype(np.int64),
                    *(matrix[pairs] for matrix in pair_sums_fn(scores, mask, a, b)),
                ]
                yield pa.record_batch(
                    keys + sums, ["wave", "item_a", "item_b", "n_units", *sum_columns]
                )

    base_schema = f"wave {sheets.schema['wave'].dataType.simpleString()}, item_a string, item_b string, n_units bigint"
    schema = ", ".join([base_schema, *(f"{name} double" for name in sum_columns)])
    partial_sums = map_batches(
        sheets.select("wave", "sheet"), aggregate_batches, schema
    )
    return partial_sums.groupBy("wave", "item_a", "item_b").agg(
        *(F.sum(name).alias(name) for name in ("n_units", *sum_columns))
    )


def _iter_sheet_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Scalar, pa.ListArray]]:
    """Yield single-wave blocks of sheets, bisecting any block whose unexpected item codes make its matrix too wide."""
    for batch in batches:
        for wave in pc.unique(batch["wave"]):
            pending = [batch["sheet"].filter(pc.equal(batch["wave"], wave))]
            while pending:
                block = pending.pop()
                if (
                    len(block) > 1
                    and len(pc.unique(block.flatten().field("item"))) > ITEMS_PER_BLOCK
                ):
                    pending += [block[: len(block) // 2], block[len(block) // 2 :]]
                else:
                    yield wave, block


def _to_dense_matrix(sheets: pa.ListArray) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    item_codes, values = sheets.flatten().flatten()
    items = pc.unique(item_codes).sort()
    indices = (
        pc.list_parent_indices(sheets).to_numpy(),
        pc.index_in(item_codes, items).to_numpy(),
    )
    scores, mask = np.zeros((2, len(sheets), len(items)))
    scores[indices], mask[indices] = values.to_numpy(), 1
    return items, scores, mask


def compute_item_co_moments(scores: DataFrame) -> DataFrame:
    """Compute centred second moments per wave and pair of distinct items, over the units that have both scores.

    ``co_moment`` is the sum of products of deviations; ``spread_a`` and ``spread_b`` are the sums of squared deviations.
    """
    return centre_power_sums(compute_item_power_sums(scores))


def compute_item_power_sums(scores: DataFrame) -> DataFrame:
    """Compute ``n_units`` and the ``POWER_SUMS`` per wave and pair of distinct items. All are additive across units."""

    def compute_tile_sums(
        values: np.ndarray, mask: np.ndarray, a: slice, b: slice
    ) -> list[np.ndarray]:
        x = values[:, a].T
        y = values[:, b]
        has_x = mask[:, a].T
        has_y = mask[:, b]
        return [x @ has_y, has_x @ y, np.square(x) @ has_y, has_x @ np.square(y), x @ y]

    return sum_item_pairs(
        build_score_sheets(scores), POWER_SUMS, compute_tile_sums
    ).where("item_a < item_b")


def centre_power_sums(sums: DataFrame) -> DataFrame:
    """Replace the ``POWER_SUMS`` columns with ``co_moment``, ``spread_a`` and ``spread_b``."""

    def sum_squares_sql(side: str) -> str:
        centred = f"squares_{side} - sum_{side} * sum_{side} / n_units"
        return f"if({centred} > {ZERO_VARIANCE_TOLERANCE} * squares_{side}, {centred}, 0) AS spread_{side}"

    co_moment = "products - sum_a * sum_b / n_units AS co_moment"
    return sums.selectExpr(
        "*", co_moment, sum_squares_sql("a"), sum_squares_sql("b")
    ).drop(*POWER_SUMS)


def compute_cross_unit_item_correlations(scores: DataFrame) -> DataFrame:
    """Compute Pearson's r across units and its two-sided p-value per wave and item pair; null if either item is constant."""
    pearson_r = correlation("co_moment", "spread_a", "spread_b").alias("pearson_r")
    return (
        compute_item_co_moments(scores)
        .where(F.col("n_units") >= MIN_UNITS)
        .select("wave", "item_a", "item_b", "n_units", pearson_r)
        .withColumn("p_value", pearson_p_value("pearson_r", "n_units"))
    )

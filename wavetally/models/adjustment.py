"""Scores per unit and wave, adjusted for which items each unit was asked.

For each wave, ``score = unit effect + item level`` is fitted by least squares with an L2 penalty on the unit
effects. Given the levels, a unit's optimal effect is its sum of residuals divided by ``n_items + 1``. Substituting
this leaves one linear equation per item, whose coefficients are sums over units. The fit is therefore exact after a
single pass, and the remaining system scales with the number of items.

A unit with thousands of spurious item codes would add millions of coefficients. Its contribution to the equations is
an outer product, however, so only its item list is passed to the solver.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.models.sheets import ITEMS_PER_BLOCK, build_score_sheets, sum_item_pairs
from wavetally.schema import UNIT_WAVE_KEYS
from wavetally.session import materialize
from wavetally.tasks import map_groups

_RESIDUAL_TOLERANCE = 1e-14
# Above this many entries in total, long sheets are no longer outliers and are aggregated into coefficients as usual.
_MAX_LISTED_ENTRIES = 5_000_000


def compute_adjusted_unit_scores(scores: DataFrame) -> DataFrame:
    """Compute each unit's raw mean and adjusted score (unit effect plus wave mean) from ``unit_scores``."""
    sheets = materialize(build_score_sheets(scores))
    levels = map_groups(
        _build_normal_equations(sheets),
        ["wave"],
        _solve_item_levels,
        "wave int, item string, level double, mean double",
    )
    return (
        sheets.select(*UNIT_WAVE_KEYS, F.inline("sheet"))
        .join(broadcast_if_small(materialize(levels)), ["wave", "item"])
        .groupBy(*UNIT_WAVE_KEYS)
        .agg(
            F.count("*").alias("n_items"),
            F.avg("score").alias("raw_score"),
            F.expr("sum(score - level) / (count(*) + 1) + max(mean) AS adjusted_score"),
        )
    )


def _build_normal_equations(sheets: DataFrame) -> DataFrame:
    """Return the union of three row types: item totals, item-pair ``overlap``, and long-sheet items by ``sheet_id``."""
    is_long_sheet = F.size("sheet") > ITEMS_PER_BLOCK
    if (
        sheets.where(is_long_sheet).select(F.sum(F.size("sheet"))).first()[0] or 0
    ) > _MAX_LISTED_ENTRIES:
        is_long_sheet = F.lit(False)
    shrunk_mean = F.expr(
        "aggregate(sheet, 0d, (total, entry) -> total + entry.score) / (size(sheet) + 1) AS shrunk"
    )
    totals = (
        sheets.select("wave", "sheet", shrunk_mean)
        .select("wave", "shrunk", F.inline("sheet"))
        .groupBy("wave", F.col("item").alias("item_a"))
        .agg(
            F.expr("count(*) AS n_scores"),
            F.expr("sum(score) AS total"),
            F.expr("sum(score - shrunk) AS constant"),
        )
    )
    overlaps = sum_item_pairs(
        sheets.where(~is_long_sheet), ("overlap",), _compute_item_overlaps
    ).drop("n_units")
    entries = sheets.where(is_long_sheet).selectExpr(
        "wave", "concat(org1, '/', org2) AS sheet_id", "explode(sheet.item) AS item_a"
    )
    return totals.unionByName(overlaps, allowMissingColumns=True).unionByName(
        entries, allowMissingColumns=True
    )


def _compute_item_overlaps(
    _scores: np.ndarray, mask: np.ndarray, a: slice, b: slice
) -> list[np.ndarray]:
    return [(mask[:, a].T / (mask.sum(axis=1) + 1)) @ mask[:, b]]


def _solve_item_levels(equations: pa.Table) -> pa.Table:
    """Solve one wave's sparse symmetric system by conjugate gradients, preconditioned by the score count per item."""
    totals, pairs, entries = (
        equations.filter(equations[col].is_valid())
        for col in ("n_scores", "overlap", "sheet_id")
    )
    items = totals["item_a"]
    counts = totals["n_scores"].to_numpy()
    item_columns = pairs["item_a"], pairs["item_b"], entries["item_a"]
    a, b, entry_items = (
        pc.index_in(column, items).to_numpy() for column in item_columns
    )
    overlaps = pairs["overlap"].to_numpy() / (1 + (a == b))
    entry_sheets = pc.index_in(
        entries["sheet_id"], pc.unique(entries["sheet_id"])
    ).to_numpy()

    def matvec(vector: np.ndarray) -> np.ndarray:
        shrunk_means = np.bincount(entry_sheets, vector[entry_items]) / (
            np.bincount(entry_sheets) + 1
        )
        terms = (
            (a, overlaps * vector[b]),
            (b, overlaps * vector[a]),
            (entry_items, shrunk_means[entry_sheets]),
        )
        return counts * vector - sum(
            np.bincount(rows, values, len(items)) for rows, values in terms
        )

    levels = np.zeros(len(items))
    residual = totals["constant"].to_numpy()
    direction = residual / counts
    error = initial_error = residual @ direction
    while error > _RESIDUAL_TOLERANCE**2 * initial_error:
        product = matvec(direction)
        step = error / (direction @ product)
        levels = levels + step * direction
        residual = residual - step * product
        error, previous_error = residual @ (residual / counts), error
        direction = residual / counts + error / previous_error * direction

    mean = pc.sum(totals["total"]).as_py() / counts.sum()
    return pa.table(
        {
            "wave": totals["wave"],
            "item": items,
            "level": levels,
            "mean": np.full(len(items), mean),
        }
    )

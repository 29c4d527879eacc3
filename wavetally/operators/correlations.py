"""Correlate comparable items across waves.

A few waves make a very small sample, so treat the results as exploratory rather than conclusive.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.functions.statistics import correlation, pearson_p_value
from wavetally.functions.waves import wave_column_name
from wavetally.operators.joins import join_on_keys
from wavetally.operators.panel import ItemHistory

PAIRS_PER_TILE = 1_000_000


def build_score_vectors(history: ItemHistory) -> DataFrame:
    """Return a ``scores`` array in wave order for each panel item that has a score in every wave."""
    waves = history.spec.waves
    complete_items = history.panel().where(
        " AND ".join(f"{wave_column_name('scored', wave)} = 1" for wave in waves)
    )
    scores_sql = ", ".join(
        f"int({wave_column_name('score_sum', wave)})" for wave in waves
    )
    return complete_items.selectExpr(
        *history.by, "item", f"array({scores_sql}) AS scores"
    )


def generate_item_pairs(
    df: DataFrame, group_keys: Sequence[str], n_tiles: int
) -> DataFrame:
    """Self-join ``df`` into one row per group and pair ``item_a < item_b``, suffixing non-key columns ``_a`` and ``_b``.

    ``df`` must have one row per group and item. The join key is salted to spread a group's pairs over ``n_tiles`` tiles.
    """
    value_columns = [name for name in df.columns if name not in group_keys]
    left = df.withColumn("tile", F.expr(f"pmod(hash(item), {n_tiles})"))
    right = df.withColumn("tile", F.explode(F.expr(f"sequence(0, {n_tiles - 1})")))
    pairs = join_on_keys(
        left.withColumnsRenamed({name: f"{name}_a" for name in value_columns}),
        right.withColumnsRenamed({name: f"{name}_b" for name in value_columns}),
        [*group_keys, "tile"],
    )
    return pairs.where("item_a < item_b").drop("tile")


def item_correlations(
    history: ItemHistory, pairs_per_tile: int = PAIRS_PER_TILE
) -> DataFrame:
    """Compute Pearson's r and its two-sided p-value per group and pair of panel items; null if either is constant.

    Every pair is an output row, so all pairs must be generated. Regardless of its row count, a group has no more
    panel items than the questionnaire, so the questionnaire size determines the number of tiles.
    """
    n_waves = len(history.spec.waves)
    wave_indices = range(n_waves)

    # Scale deviations by the number of waves so they stay integral and a constant series has exactly zero variance.
    total_sql = " + ".join(f"double(scores[{i}])" for i in wave_indices)
    deviations = build_score_vectors(history).selectExpr(
        *history.by,
        "item",
        *(f"{n_waves}d * scores[{i}] - ({total_sql}) AS off{i}" for i in wave_indices),
    )
    series = deviations.withColumn(
        "spread", F.expr(" + ".join(f"off{i} * off{i}" for i in wave_indices))
    )

    n_tiles = max(1, math.ceil(history.items.count() ** 2 / pairs_per_tile))
    return (
        generate_item_pairs(series, history.by, n_tiles)
        .withColumn(
            "co_moment",
            F.expr(" + ".join(f"off{i}_a * off{i}_b" for i in wave_indices)),
        )
        .select(
            *history.by,
            "item_a",
            "item_b",
            correlation("co_moment", "spread_a", "spread_b").alias("pearson_r"),
        )
        .withColumn("p_value", pearson_p_value("pearson_r", n_waves))
    )

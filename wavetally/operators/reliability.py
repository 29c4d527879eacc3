"""Internal consistency of each subtheme's items across work units."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavetally.operators.panel import ItemHistory
from wavetally.operators.taxonomy import attach_taxonomy, get_item_subthemes
from wavetally.session import materialize

# Variance caused only by floating-point summation order is far below this threshold.
_ZERO_VARIANCE_THRESHOLD = 1e-18


def compute_subtheme_reliability(
    unit_scores: DataFrame, overall_history: ItemHistory
) -> DataFrame:
    """Compute Cronbach's alpha per wave and subtheme, over the units with a score for all of its panel items.

    ``unit_scores`` has one score per unit, wave and item, and ``overall_history`` defines the panel. Alpha is
    null if all units have the same total.
    """
    n_items = F.count("*").over(Window.partitionBy("subtheme_id"))
    scale_items = materialize(
        get_item_subthemes(overall_history.panel())
        .withColumn("n_items", n_items)
        .where("n_items >= 2")
    )

    # A unit has one score per item, so each window partition is bounded by the number of items in a subtheme.
    scale_window = Window.partitionBy("org1", "org2", "wave", "subtheme_id")
    complete_cases = (
        attach_taxonomy(unit_scores, scale_items)
        .withColumns(
            {
                "n_answered": F.count("*").over(scale_window),
                "total": F.sum("score").over(scale_window),
            }
        )
        .where("n_answered = n_items")
    )
    per_item = complete_cases.groupBy("wave", "subtheme_id", "n_items", "item").agg(
        F.count("*").alias("n_units"),
        F.var_samp("score").alias("item_variance"),
        F.var_samp("total").alias("total_variance"),
    )
    alpha = F.when(
        F.max("total_variance") > _ZERO_VARIANCE_THRESHOLD,
        F.expr(
            "n_items / (n_items - 1) * (1 - sum(item_variance) / max(total_variance))"
        ),
    )
    return (
        per_item.where("n_units >= 2")
        .groupBy("wave", "subtheme_id", "n_items")
        .agg(F.max("n_units").alias("n_units"), alpha.alias("alpha"))
    )

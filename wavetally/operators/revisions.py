"""Apply corrections, late additions and withdrawals to published cells."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wavetally.operators.joins import filter_by_keys, join_on_keys
from wavetally.schema import CELL_KEYS, GROUP_KEYS, SUBTHEME_ID_COLUMNS

SCORE_KEY = (*GROUP_KEYS, "wave", *SUBTHEME_ID_COLUMNS)
SCORE_TOLERANCE = 1e-9


def latest_revision_agg(*value_cols: Column | str) -> Column:
    """Return an aggregate that selects a cell's latest revision as a struct, breaking ties by highest revision id."""
    return F.max(F.struct("revised_at", "revision_id", *value_cols))


def get_latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision for each cell, regardless of out-of-order or duplicate delivery."""
    value_cols = [
        name
        for name in revisions.columns
        if name not in (*CELL_KEYS, "revised_at", "revision_id")
    ]
    latest_revisions = revisions.groupBy(*CELL_KEYS).agg(
        latest_revision_agg(*value_cols).alias("winner")
    )
    return latest_revisions.select(*CELL_KEYS, "winner.*").select(revisions.columns)


def apply_revisions(results: DataFrame, latest_revisions: DataFrame) -> DataFrame:
    """Upsert ``latest_revisions`` into ``results``, replacing all rows of revised cells and deleting withdrawn cells."""
    unrevised = filter_by_keys(
        results, latest_revisions.select(*CELL_KEYS), "left_anti"
    )
    return unrevised.unionByName(
        latest_revisions.where("NOT withdrawn"), allowMissingColumns=True
    ).select(results.columns)


def diff_scores(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the scores added, removed or changed between two outputs of ``compute_group_subtheme_scores``."""
    joined = join_on_keys(
        before.selectExpr(*SCORE_KEY, "mean_score AS score_before"),
        after.selectExpr(*SCORE_KEY, "mean_score AS score_after"),
        SCORE_KEY,
        "full",
    )
    change_type = f"""CASE
        WHEN score_before IS NULL THEN 'added'
        WHEN score_after IS NULL THEN 'removed'
        WHEN abs(score_after - score_before) > {SCORE_TOLERANCE} THEN 'changed'
    END AS change"""
    return joined.selectExpr(
        *SCORE_KEY, change_type, "score_before", "score_after"
    ).where("change IS NOT NULL")

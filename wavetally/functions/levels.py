"""Aggregation levels that separate total rows from detail rows. Aggregating across levels would double-count staff."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LEVELS = {
    "overall": "org1 = 0 AND org2 = 0 AND segment IS NULL",
    "other": "org1 = 0 AND org2 <> 0 AND segment IS NULL",
    "segment": "org1 = 0 AND segment IS NOT NULL",
    "agency": "org1 <> 0 AND org2 = 0 AND segment IS NULL",
    "unit": "org1 <> 0 AND org2 <> 0 AND segment IS NULL",
    "agency_segment": "org1 <> 0 AND segment IS NOT NULL",
}


def is_at_level(name: str) -> Column:
    """Check whether a row belongs to the given level in ``LEVELS``. Supports predicate pushdown."""
    return F.expr(LEVELS[name])


def level_name() -> Column:
    """Return the name of a row's aggregation level."""
    cases = " ".join(
        f"WHEN {condition} THEN '{name}'" for name, condition in LEVELS.items()
    )
    return F.expr(f"CASE {cases} END AS level")


def has_segment_family() -> Column:
    """Check whether a row's segment has the format ``family=value``."""
    return F.expr("contains(segment, '=')")


def segment_family() -> Column:
    """Extract a segment's family (its breakdown dimension), which is the text before the first ``=``."""
    return F.expr("substring_index(segment, '=', 1) AS family")

"""Streaming aggregations over revisions, which may arrive late, duplicated or out of order."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.functions.measures import measure_or_null
from wavetally.operators.revisions import latest_revision_agg
from wavetally.schema import CELL_KEYS
from wavetally.spec import DEFAULT_SPEC, SurveySpec
from wavetally.streaming.runner import StreamingAggregateTable
from wavetally.tasks import map_batches

LATEST_REVISIONS_TABLE = StreamingAggregateTable("latest_revisions", CELL_KEYS)
REVISION_ACTIVITY_TABLE = StreamingAggregateTable(
    "revision_activity", ("org1", "revision_day")
)

_MICROSECONDS_PER_DAY = 86_400_000_000


def first_deliveries(revisions: DataFrame) -> DataFrame:
    """Deduplicate a stream of revisions by ``revision_id``.

    Streaming deduplication has no map-side combine, so a heavily duplicated revision would skew a single task.
    To avoid that, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch["revision_id"], return_index=True)[1])

    return map_batches(revisions, deduplicate_batches, revisions.schema).dropDuplicates(
        ["revision_id"]
    )


def get_latest_revisions(
    revisions: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the latest revision for each cell.

    A withdrawn cell keeps its row as a tombstone, so an older revision cannot restore it.
    """
    measure_cols = ("score100", "n_responses")
    measure_exprs = (
        F.when(~F.col("withdrawn"), measure_or_null(name, spec)).alias(name)
        for name in measure_cols
    )
    return (
        revisions.select(
            *CELL_KEYS, "revision_id", "revised_at", "withdrawn", *measure_exprs
        )
        .transform(first_deliveries)
        .groupBy(*CELL_KEYS)
        .agg(
            latest_revision_agg("withdrawn", *measure_cols).alias("winner"),
            F.count("*").alias("n_revisions"),
        )
        .select(*CELL_KEYS, "winner.*", "n_revisions")
        .select(
            *CELL_KEYS,
            "revision_id",
            "revised_at",
            "withdrawn",
            *measure_cols,
            "n_revisions",
        )
    )


def aggregate_revision_activity(revisions: DataFrame) -> DataFrame:
    """Count revisions and withdrawals per agency and UTC day, regardless of the session time zone."""
    utc_day = F.expr(
        f"date_from_unix_date(int(floor(unix_micros(revised_at) / {_MICROSECONDS_PER_DAY})))"
    )
    return (
        revisions.select(
            "revision_id",
            "org1",
            "revised_at",
            "withdrawn",
            utc_day.alias("revision_day"),
        )
        .transform(first_deliveries)
        .groupBy(*REVISION_ACTIVITY_TABLE.keys)
        .agg(
            F.count("*").alias("n_revisions"),
            F.count(F.when(F.col("withdrawn"), 1)).alias("n_withdrawn"),
            F.max("revised_at").alias("last_revised_at"),
        )
    )

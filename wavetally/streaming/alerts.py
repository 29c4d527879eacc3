"""Alerts for incoming revisions that withdraw a published score or change it substantially."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wavetally.bounds import broadcast_if_small
from wavetally.functions.measures import is_present
from wavetally.operators.cleaning import compute_cell_scores
from wavetally.operators.joins import join_on_keys, prefilter_with_bloom
from wavetally.plans import lineage
from wavetally.schema import CELL_KEYS, GROUP_KEYS
from wavetally.sources.store import TableStore
from wavetally.spec import DEFAULT_SPEC, SurveySpec
from wavetally.streaming.runner import create_stream_writer

ALERTS = "revision_alerts"
ALERT_POINTS = 10
PUBLISHED_SCORES = "published_scores"
ROWS_PER_BUCKET = 4_000_000


def index_published_scores(
    store: TableStore,
    results: DataFrame,
    spec: SurveySpec = DEFAULT_SPEC,
    source_id: str | None = None,
    rows_per_bucket: int = ROWS_PER_BUCKET,
) -> None:
    """Write the published scores, hash-partitioned by group, as a lookup table for ``start_alerts_stream``.

    Duplicate rows for a cell are retained, and averaged only when a revision looks up that cell.
    The write is skipped if the stored scores were built with the same settings and the same ``source_id``.
    """
    scores = results.where(is_present("score100", spec)).select(*CELL_KEYS, "score100")
    fingerprint = [source_id, spec.missing_code, scores.columns]
    marker = store.receipt(PUBLISHED_SCORES)
    if source_id is None or marker is None or marker.notes["basis"] != fingerprint:
        n_buckets = max(1, math.ceil(results.count() / rows_per_bucket))
        bucketed = scores.select("*", _bucket(n_buckets)).hint("rebalance", "_bucket")
        store.write(
            PUBLISHED_SCORES,
            bucketed,
            ["_bucket"],
            {"basis": fingerprint, "n_buckets": n_buckets},
        )


def start_alerts_stream(
    revisions: DataFrame,
    store: TableStore,
    interval: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> StreamingQuery:
    """Start a query that appends alerts for a stream of revisions to the ``revision_alerts`` table.

    Only alerts not already in the table are appended, which handles both duplicate deliveries and replayed batches
    without separate streaming state. Partition pruning limits each batch to the published scores in its groups'
    buckets and the existing alerts for its revisions' months. A Bloom filter drops scores for unrevised cells during
    the scan, so a batch too large to broadcast doesn't shuffle the whole publication.
    """
    lineage.require_current(store, [PUBLISHED_SCORES])
    snapshot = store.pinned()
    bucket = _bucket(snapshot.receipt(PUBLISHED_SCORES).notes["n_buckets"])
    month = F.expr("int(floor(unix_seconds(revised_at) / (30 * 86400))) AS _month")

    def append_alerts(batch: DataFrame, _batch_id: int) -> None:
        # Each bucket covers millions of published rows, so these lists are small enough to collect.
        buckets, months, n_rows = batch.select(
            F.collect_set(bucket), F.collect_set("_month"), F.count("*")
        ).first()
        published = snapshot.read(PUBLISHED_SCORES, F.col("_bucket").isin(buckets))
        scores = compute_cell_scores(
            prefilter_with_bloom(published, batch.select(*CELL_KEYS), n_rows),
            GROUP_KEYS,
            spec,
        )
        alerts = revision_alerts(batch, scores, ["_month"], spec)
        if store.receipt(ALERTS) is None:
            # Create the table, recovering any rows from a writer that failed just before writing the commit marker.
            store.append(ALERTS, alerts.limit(0), ["_month"])
        existing = store.read(ALERTS, F.col("_month").isin(months))
        store.append(
            ALERTS,
            alerts.join(existing, "revision_id", "left_anti").hint(
                "rebalance", "_month"
            ),
            ["_month"],
        )

    return (
        create_stream_writer(revisions.select("*", month), store, ALERTS, interval)
        .foreachBatch(append_alerts)
        .start()
    )


def revision_alerts(
    revisions: DataFrame,
    scores: DataFrame,
    carried: Sequence[str] = (),
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Return one alert per revision that withdraws or clears a score, or changes it by at least ``ALERT_POINTS``.

    ``scores`` is the output of ``compute_cell_scores``, and ``carried`` lists revision columns to pass through.
    """
    kind = (
        F.when(F.col("withdrawn"), "withdrawn")
        .when(~is_present("score100", spec), "unscored")
        .when(F.abs(F.col("score100") - F.col("score")) >= ALERT_POINTS, "moved")
    )
    deduplicated = revisions.select(
        "revision_id", *CELL_KEYS, "withdrawn", "score100", *carried
    ).distinct()
    alerts = (
        join_on_keys(scores, broadcast_if_small(deduplicated), CELL_KEYS)
        .withColumn("kind", kind)
        .where("kind IS NOT NULL")
    )
    score_exprs = (
        "score AS published_score",
        "if(kind = 'moved', score100, NULL) AS revised_score",
    )
    return alerts.selectExpr("revision_id", *CELL_KEYS, "kind", *score_exprs, *carried)


def _bucket(n_buckets: int) -> Column:
    return (
        F.pmod(F.xxhash64(*GROUP_KEYS), F.lit(n_buckets)).cast("int").alias("_bucket")
    )

"""Registry of named streaming jobs, each reading from an input directory and writing to a table store."""

from __future__ import annotations

from pyspark.sql.streaming import StreamingQuery

from wavetally.schema import RESULTS_SCHEMA, REVISIONS_SCHEMA
from wavetally.sources.store import TableStore
from wavetally.spec import SurveySpec
from wavetally.streaming import alerts, ingest, revisions, scores
from wavetally.streaming.runner import read_parquet_stream


def ingest_results(
    store: TableStore, inbox: str, interval: str | None, spec: SurveySpec
) -> StreamingQuery:
    """Load incoming results CSV files into ``raw``."""
    return ingest.start_results_csv_ingest(store, inbox, interval=interval, spec=spec)


def subtheme_scores(
    store: TableStore, inbox: str, interval: str | None, spec: SurveySpec
) -> StreamingQuery:
    """Maintain provisional subtheme scores for incoming results, using the stored ``item_taxonomy`` table."""
    results = read_parquet_stream(store.spark, inbox, RESULTS_SCHEMA)
    return scores.start_subtheme_scores_stream(
        results, store.read("item_taxonomy"), store, interval, spec
    )


def item_changes(
    store: TableStore, inbox: str, interval: str | None, spec: SurveySpec
) -> StreamingQuery:
    """Maintain each agency's wave-over-wave score changes for incoming results."""
    changes = scores.compute_item_changes(
        read_parquet_stream(store.spark, inbox, RESULTS_SCHEMA), spec
    )
    return scores.ITEM_CHANGES_TABLE.follow(changes, store, interval)


def latest_revisions(
    store: TableStore, inbox: str, interval: str | None, spec: SurveySpec
) -> StreamingQuery:
    """Maintain the latest revision for each cell."""
    latest = revisions.get_latest_revisions(
        read_parquet_stream(store.spark, inbox, REVISIONS_SCHEMA), spec
    )
    return revisions.LATEST_REVISIONS_TABLE.follow(latest, store, interval)


def revision_activity(
    store: TableStore, inbox: str, interval: str | None, _spec: SurveySpec
) -> StreamingQuery:
    """Maintain daily counts of incoming revisions."""
    counts = revisions.aggregate_revision_activity(
        read_parquet_stream(store.spark, inbox, REVISIONS_SCHEMA)
    )
    return revisions.REVISION_ACTIVITY_TABLE.follow(counts, store, interval)


def revision_alerts(
    store: TableStore, inbox: str, interval: str | None, spec: SurveySpec
) -> StreamingQuery:
    """Generate alerts by comparing incoming revisions with the scores in the ``raw`` table."""
    alerts.index_published_scores(
        store, store.read("raw"), spec, store.receipt("raw").write_id
    )
    return alerts.start_alerts_stream(
        read_parquet_stream(store.spark, inbox, REVISIONS_SCHEMA), store, interval, spec
    )


JOBS = {
    job.__name__: job
    for job in (
        ingest_results,
        subtheme_scores,
        item_changes,
        latest_revisions,
        revision_activity,
        revision_alerts,
    )
}

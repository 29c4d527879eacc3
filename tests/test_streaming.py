"""Tests for streaming jobs, including restarts between input files and micro-batch replay after a simulated crash."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    format_csv_lines,
    frame,
    make_item_taxonomy,
    listing,
    result,
    make_revision,
    write_csv,
    write_parquet,
)
from tests.comparing import assert_same_rows
from wavetally import bounds
from wavetally.plans.build import run_build
from wavetally.schema import RESULTS_SCHEMA, REVISIONS_SCHEMA
from wavetally.sources.results_csv import STANDARD_LAYOUT
from wavetally.spec import DEFAULT_SPEC
from wavetally.streaming import alerts, ingest, jobs, revisions, scores
from wavetally.streaming.alerts import (
    ALERTS,
    PUBLISHED_SCORES,
    start_alerts_stream,
    index_published_scores,
)
from wavetally.streaming.runner import STATE_STORE_DEFAULTS, read_parquet_stream


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def run(store, inbox):
    """Return a function that writes rows to the inbox and runs a job.

    With ``replay``, it then deletes the last checkpoint commit and reruns that batch to simulate crash recovery.
    """

    def write_and_run(job, rows=(), replay=False):
        if rows:
            schema = REVISIONS_SCHEMA if "revision_id" in rows[0] else RESULTS_SCHEMA
            write_parquet(inbox / f"{len(list(inbox.iterdir()))}.parquet", rows, schema)
        job(store, str(inbox), None, DEFAULT_SPEC).awaitTermination()
        if replay:
            commit_path = max(Path(store.folder).glob("_streams/*/commits/[0-9]"))
            commit_path.unlink()
            commit_path.with_name(f".{commit_path.name}.crc").unlink(missing_ok=True)
            job(store, str(inbox), None, DEFAULT_SPEC).awaitTermination()
            assert commit_path.exists()

    return write_and_run


def test_every_line_is_ingested_exactly_once(spark, store, inbox, run):
    first_batch = [result(), result(), result(score100=9999)]
    second_batch = [result(), result(wave=2020, footnote="a\rb")]
    write_csv(
        inbox / "a.csv",
        [*format_csv_lines(first_batch), "", "made-up junk"],
        "utf-8-sig",
    )
    run(jobs.ingest_results, replay=True)
    write_csv(
        inbox / "b.csv",
        format_csv_lines(second_batch, ["batch", *reversed(RESULTS_SCHEMA.names)]),
    )
    write_csv(inbox / "c.csv", format_csv_lines([]))
    run(jobs.ingest_results, replay=True)

    assert_same_rows(
        store.read("raw").drop("extras"), frame(spark, first_batch + second_batch)
    )
    counts_df = ingest.read_load_log(store).selectExpr(
        "right(file_path, 5)", "n_kept", "n_skipped", "n_scored"
    )
    assert_same_rows(
        counts_df, [("a.csv", 3, 2, 2), ("b.csv", 2, 0, 2), ("c.csv", 0, 0, 0)]
    )
    assert run_build(store, None, ["raw", "overall_results"]) == {
        "raw": "reused",
        "overall_results": "built",
    }


def test_first_line_is_treated_as_header_even_if_valid_record(store, inbox):
    write_csv(
        inbox / "a.csv", [*format_csv_lines([result(), result()])[1:], "made-up junk"]
    )
    ingest.start_results_csv_ingest(
        store, str(inbox), STANDARD_LAYOUT
    ).awaitTermination()
    assert_same_rows(ingest.read_load_log(store).drop("file_path"), [(1, 1, 1)])
    assert store.read("raw").count() == 1


def test_provisional_scores_update_after_each_batch(spark, store, run):
    def read_metrics():
        return scores.read_provisional_scores(store).select(
            "n_scores", "mean_score", "weighted_score"
        )

    store.write(
        "item_taxonomy",
        make_item_taxonomy(
            spark, [listing("A"), listing("B"), listing("unthemed", None)]
        ),
    )
    run(
        jobs.subtheme_scores,
        [
            result(score100=30, n_responses=9999),
            result("unthemed"),
            result(score100=None),
        ],
    )
    assert_same_rows(read_metrics(), [(1, 30.0, None)])
    run(
        jobs.subtheme_scores,
        [result(score100=40), result("B", score100=80, n_responses=300)],
        replay=True,
    )
    assert_same_rows(read_metrics(), [(3, 50.0, 70.0)])


def test_item_change_is_emitted_on_second_wave_and_updated_by_later_rows(store, run):
    run(
        jobs.item_changes,
        [result(wave=2024, org1=1, score100=70), result(org1=1), result(wave=2022)],
    )
    assert scores.ITEM_CHANGES_TABLE.read(store).isEmpty()
    run(jobs.item_changes, [result(wave=2022, org1=1, score100=60)], replay=True)
    assert_same_rows(
        scores.ITEM_CHANGES_TABLE.read(store), [(1, "A", 2022, 2024, 60.0, 70.0, 10.0)]
    )
    run(jobs.item_changes, [result(wave=2022, org1=1, score100=64)])
    assert_same_rows(
        scores.ITEM_CHANGES_TABLE.read(store), [(1, "A", 2022, 2024, 62.0, 70.0, 8.0)]
    )


def test_out_of_order_revision_does_not_restore_withdrawn_cell(store, run):
    withdrawal = make_revision(1, 5000, True)
    run(jobs.latest_revisions, [withdrawal, make_revision(3, 1, item="B")])
    run(
        jobs.latest_revisions,
        [make_revision(2, 1), withdrawal, make_revision(4, 1, item="B", score100=9999)],
        replay=True,
    )
    latest_df = revisions.LATEST_REVISIONS_TABLE.read(store).drop(
        "wave", "org1", "org2", "segment", "revised_at"
    )
    assert_same_rows(
        latest_df, [("A", 1, True, None, None, 2), ("B", 4, False, None, 100, 2)]
    )
    assert (
        "RocksDBStateStoreProvider"
        in Path(store.folder, "_streams/latest_revisions/offsets/0").read_text()
    )
    assert [store.spark.conf.get(name, None) for name in STATE_STORE_DEFAULTS] == [
        None,
        None,
    ]


def test_revision_activity_counts_late_rows_by_utc_day(store, run, set_conf):
    set_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    run(jobs.revision_activity, [make_revision(1, 23.9), make_revision(2, 24 * 100)])
    run(
        jobs.revision_activity,
        [make_revision(1, 23.9), make_revision(3, 0, True)],
        replay=True,
    )
    daily_counts_df = revisions.REVISION_ACTIVITY_TABLE.read(store).select(
        "revision_day", "n_revisions", "n_withdrawn"
    )
    assert_same_rows(
        daily_counts_df, [(date(2025, 3, 1), 2, 1), (date(2025, 6, 9), 1, 0)]
    )


def test_each_alert_is_emitted_exactly_once(spark, store, run):
    store.write(
        "raw",
        frame(
            spark,
            [
                result(score100=48),
                result(score100=52),
                result("unscored", score100=9999),
            ],
        ),
    )
    score_revision = make_revision(1, 0, score100=60)
    run(
        jobs.revision_alerts,
        [
            score_revision,
            score_revision,
            make_revision(2, 1, score100=41),
            make_revision(3, 1, True, item="unscored"),
        ],
    )
    Path(store.path("revision_alerts"), "_receipt.json").unlink()
    run(
        jobs.revision_alerts,
        [
            score_revision,
            make_revision(4, 2, True),
            make_revision(5, -900, score100=None),
        ],
        replay=True,
    )
    alerts_df = store.read("revision_alerts").select(
        "revision_id", "kind", "published_score", "revised_score"
    )
    assert_same_rows(
        alerts_df,
        [
            (1, "moved", 50.0, 60),
            (4, "withdrawn", 50.0, None),
            (5, "unscored", 50.0, None),
        ],
    )


def test_revision_batch_reads_only_buckets_for_its_groups(spark, store, inbox):
    index_published_scores(
        store,
        frame(spark, [result(org1=org1) for org1 in range(600)]),
        rows_per_bucket=100,
    )
    files = Path(store.path(PUBLISHED_SCORES)).glob("*/*.parquet")
    unrelated_files = [
        file
        for file in files
        if 7 not in pq.ParquetFile(file).read()["org1"].to_pylist()
    ]
    assert len(unrelated_files) == 5
    # Deliberately corrupt the other buckets so that the job fails if it reads them.
    for file in unrelated_files:
        file.write_bytes(b"not Parquet")
    write_parquet(
        inbox / "a.parquet", [make_revision(1, 0, True, org1=7)], REVISIONS_SCHEMA
    )
    start_alerts_stream(
        read_parquet_stream(spark, str(inbox), REVISIONS_SCHEMA), store
    ).awaitTermination()
    assert_same_rows(store.read(ALERTS).select("org1", "kind"), [(7, "withdrawn")])


def test_published_scores_are_prefiltered_when_batch_is_too_large_to_broadcast(
    spark, store, run, monkeypatch
):
    def spy_revision_alerts(
        batch_df, published_df, *args, original_fn=alerts.revision_alerts
    ):
        published_counts.append(published_df.count())
        return original_fn(batch_df, published_df, *args)

    published_counts = []
    monkeypatch.setattr(bounds, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(alerts, "revision_alerts", spy_revision_alerts)
    store.write("raw", frame(spark, [result(org1=org1) for org1 in range(2000)]))
    run(
        jobs.revision_alerts,
        [make_revision(org1, 0, True, org1=org1) for org1 in range(20)],
    )
    assert_same_rows(
        store.read(ALERTS).select("org1", "published_score"),
        [(org1, 50.0) for org1 in range(20)],
    )
    assert max(published_counts) < 60

"""Tests for table storage: commit status, atomic overwrites, upserts and running totals."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.builders import frame, write_parquet
from tests.comparing import assert_same_rows
from wavetally.bounds import collect_bounded
from wavetally.session import get_shared_dir
from wavetally.sources.store import MissingTableError, TableStatus
from wavetally.sources.versioned import UpsertTable, TotalsTable


@pytest.fixture
def pairs(spark):
    return lambda *rows: frame(spark, rows, "key string, value bigint")


def with_failing_column(df):
    return df.repartition(2).withColumn(
        "value", F.raise_error("stopped").cast("bigint")
    )


def test_status_distinguishes_missing_empty_and_populated_tables(store, pairs):
    store.write("empty", pairs(), partition_by=["key"])
    store.write("filled", pairs(("01", 1), (None, 2)), partition_by=["key"])
    assert [store.status(name) for name in ("missing", "empty", "filled")] == list(
        TableStatus
    )
    assert store.read("empty").dtypes == pairs().dtypes
    assert_same_rows(store.read("filled"), [("01", 1), (None, 2)])
    assert_same_rows(
        store.row_counts(["missing", "empty", "filled"]),
        [("missing", None), ("empty", 0), ("filled", 2)],
    )


def test_failed_write_does_not_commit_table(store, pairs):
    with pytest.raises(Exception, match="stopped"):
        store.write("table", with_failing_column(pairs(("a", 1))))
    with pytest.raises(MissingTableError, match="table"):
        store.read("table")


def test_failed_overwrite_preserves_table_and_leaves_no_orphan_files(store, pairs):
    store.write("table", pairs(("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        store.write("table", with_failing_column(pairs(("a", 2))))
    assert_same_rows(store.read("table"), [("a", 1)])
    assert store.superseded_folders() == []


def test_staged_tables_commit_atomically_and_snapshots_stay_readable(store, pairs):
    store.write("first", pairs(("a", 1)))
    snapshot = store.pinned()
    with store.replacing() as staging:
        staging.write("first", pairs(("a", 2)))
        staging.write("second", staging.read("first"))
        assert store.receipts() == snapshot.receipts()
    assert_same_rows(store.read("first").union(store.read("second")), [("a", 2)] * 2)
    assert_same_rows(snapshot.read("first"), [("a", 1)])
    assert store.superseded_folders() == [snapshot.path("first")]


def test_table_with_truncated_receipt_is_treated_as_missing(store, pairs):
    store.write("table", pairs(("a", 1)))
    receipt_path = Path(store.path("table"), "_receipt.json")
    receipt_path.write_bytes(receipt_path.read_bytes()[:20])
    receipt_path.with_name("._receipt.json.crc").unlink()
    assert store.status("table") is TableStatus.MISSING


@pytest.mark.parametrize("name", ["", "..", "a/b"])
def test_table_name_validation_prevents_path_traversal(store, name):
    with pytest.raises(ValueError, match="identifier"):
        store.path(name)


def test_write_overwrites_whole_table_even_in_dynamic_overwrite_mode(
    store, pairs, set_conf
):
    set_conf("spark.sql.sources.partitionOverwriteMode", "dynamic")
    store.write("table", pairs(("a", 1)), ["key"])
    store.write("table", pairs(("b", 2)), ["key"])
    assert_same_rows(store.read("table"), [("b", 2)])


def test_write_partitions_preserves_other_partitions_when_receipt_is_missing(
    store, pairs
):
    store.write_partitions("table", pairs(("a", 1), ("b", 2)), ["key"])
    Path(store.path("table"), "_receipt.json").unlink()
    store.write_partitions("table", pairs(("b", 3)), ["key"])
    assert_same_rows(store.read("table"), [("a", 1), ("b", 3)])


def test_append_does_not_commit_temp_files_from_crashed_append(store, pairs):
    store.append("table", pairs(("a", 1)))
    table_dir = Path(store.path("table"))
    data_subdir = next(table_dir.rglob("*.parquet")).parent.relative_to(table_dir)
    write_parquet(
        table_dir
        / "_temporary/0/task_1_0001_m_000000"
        / data_subdir
        / "part-0.parquet",
        [("b", 2)],
        pairs().schema,
    )
    store.append("table", pairs(("b", 2)))
    assert_same_rows(store.read("table"), [("a", 1), ("b", 2)])


def test_write_partitions_rejects_mismatched_partition_columns(store, pairs):
    store.write("table", pairs(("a", 1)), ["key"])
    with pytest.raises(ValueError, match="columns and partitions"):
        store.write_partitions("table", pairs(("b", 2)), ["value"])


def test_upsert_replaces_all_rows_for_key_across_compaction(store, pairs):
    table = UpsertTable(store, "table", ["key"], max_increments=3)
    table.replace(
        pairs(("a", 1), ("a", 1), ("b", 2), (None, 3), ("kept", 0), ("kept", 0))
    )
    table.upsert(
        pairs(("a", 4), (None, 5), ("c", 6)), cleared_keys=pairs(("a", 0), ("b", 0))
    )
    table.upsert(pairs(("b", 7), ("b", 8)), cleared_keys=pairs(("c", 0)))
    expected = [("a", 4), ("b", 7), ("b", 8), (None, 5), ("kept", 0), ("kept", 0)]
    pre_compaction_df = table.read()

    table.upsert(pairs(("d", 9)))
    assert len(table.live_versions()) == 1
    assert_same_rows(table.read(), [*expected, ("d", 9)])
    assert_same_rows(pre_compaction_df, expected)


def test_writer_deletes_own_superseded_versions_after_one_compaction_cycle(
    store, pairs
):
    UpsertTable(store, "table", ["key"]).replace(pairs(("earlier run", 0)))
    table = UpsertTable(store, "table", ["key"], max_increments=1)
    for value in range(3):
        table.upsert(pairs(("a", value)))
    assert sorted(
        int(version_dir.name[1:]) for version_dir in Path(store.path("table")).iterdir()
    ) == [1, 5, 6, 7]
    assert_same_rows(table.read(), [("earlier run", 0), ("a", 2)])


def test_failed_upsert_preserves_previous_version(store, pairs):
    table = UpsertTable(store, "table", ["key"])
    table.upsert(pairs(("a", 1)))
    with pytest.raises(Exception, match="stopped"):
        table.upsert(with_failing_column(pairs(("a", 2))))
    assert_same_rows(table.read(), [("a", 1)])
    table.upsert(pairs(("a", 3)))
    assert_same_rows(table.read(), [("a", 3)])


def test_batch_replay_is_idempotent_across_compaction(store, pairs):
    table = TotalsTable(store, "table", ["key"], max_increments=2)
    for batch_id in (0, 0, 1, 2, 2, 3):
        table.add(pairs(("a", 1), (None, batch_id)), batch_id)
    assert_same_rows(table.read(), [("a", 4), (None, 6)])
    with pytest.raises(ValueError, match="checkpoint"):
        table.add(pairs(), 0)


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="more than 3 numbers"):
        collect_bounded(spark.range(4), 3, "numbers")


def make_stub_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_shared_dir_must_be_configured_unless_session_is_local():
    assert (
        get_shared_dir(
            make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    assert Path(get_shared_dir(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_dir(make_stub_session("yarn", {}))

"""Merge-on-read tables on plain Parquet, updated incrementally by upserts or by adding to running totals."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wavetally.bounds import fits_broadcast
from wavetally.operators.joins import filter_by_keys
from wavetally.sources import files
from wavetally.sources.store import MissingTableError, TableStore

MAX_DELTAS = 12


class VersionedTable(ABC):
    """A table stored as a snapshot plus later deltas, each in its own subdirectory and merged on read.

    Write cost scales with the size of the change rather than the table, and readers still see the previous version
    if a write is interrupted. After ``max_increments`` deltas, the table is compacted into a new snapshot.
    Only one writer is supported at a time.

    With each new snapshot, a long-running writer deletes its own versions that the previous snapshot had already
    superseded. This gives readers a full compaction cycle to finish. Versions from earlier runs are retained.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        max_increments: int = MAX_DELTAS,
    ) -> None:
        self.keys = list(keys)
        self._versions = TableStore(store.spark, store.path(name))
        self._max_increments = max_increments
        self._own_versions: list[str] = []

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.live_versions())

    def live_versions(self) -> list[str]:
        """Return the subdirectories that make up the current table, snapshot first. All others may be deleted."""
        versions: list[str] = []
        for name in reversed(self._all_versions()):
            marker = self._versions.receipt(name)
            if marker:
                versions.insert(0, name)
                if marker.notes["is_snapshot"]:
                    break
        return versions

    def notes(self) -> dict[str, Any]:
        """Return the metadata of the latest version, or an empty dict if the table doesn't exist."""
        versions = self.live_versions()
        return self._versions.receipt(versions[-1]).notes if versions else {}

    def replace(self, rows: DataFrame, notes: Mapping[str, Any] | None = None) -> None:
        """Overwrite the table with ``rows`` as a new snapshot."""
        retained = self.live_versions()
        expired = [name for name in self._own_versions if name not in retained]
        self._write(rows, {**(notes or {}), "is_snapshot": True})
        for name in expired:
            files.remove_owned_dir(self._versions.spark, self._versions.path(name))
            self._own_versions.remove(name)

    def compact(self) -> None:
        """Merge the deltas into a new snapshot, so that reads become a plain scan."""
        self.replace(self.read(), self.notes())

    def read(self) -> DataFrame:
        """Read the current version of the table. Later writes don't affect the returned DataFrame."""
        versions = self.live_versions()
        if not versions:
            raise MissingTableError(
                f"There is no complete table in {self._versions.folder}"
            )
        snapshot, *deltas = map(self._versions.read, versions)
        return self._combine(snapshot, deltas) if deltas else snapshot

    @abstractmethod
    def _combine(self, snapshot: DataFrame, deltas: list[DataFrame]) -> DataFrame:
        """Merge a snapshot with one or more deltas, ordered oldest first."""

    def _append(self, delta: DataFrame, **notes: Any) -> None:
        self._write(delta, {**self.notes(), **notes, "is_snapshot": False})
        if len(self.live_versions()) > self._max_increments:
            self.compact()

    def _write(self, rows: DataFrame, notes: Mapping[str, Any]) -> None:
        last_version = max((int(name[1:]) for name in self._all_versions()), default=0)
        self._own_versions.append(f"v{last_version + 1:010d}")
        self._versions.write(self._own_versions[-1], rows, notes=notes)

    def _all_versions(self) -> list[str]:
        names = files.list_dir(self._versions.spark, self._versions.folder)
        return [name for name in names if name.startswith("v") and name[1:].isdigit()]


class UpsertTable(VersionedTable):
    """A table whose rows are upserted by key. A key may have multiple rows, and key matching is null-safe.

    Reads don't shuffle the snapshot as long as the changed keys can be broadcast. Otherwise, if ``group`` names a
    subset of the key columns and the changed groups can be broadcast, only the rows in those groups are shuffled.
    """

    def __init__(
        self,
        store: TableStore,
        name: str,
        keys: Sequence[str],
        max_increments: int = MAX_DELTAS,
        group: Sequence[str] = (),
    ) -> None:
        super().__init__(store, name, keys, max_increments)
        self._group = list(group)

    def upsert(self, rows: DataFrame, cleared_keys: DataFrame | None = None) -> None:
        """Replace the stored rows for every key in ``rows``, and delete the stored rows for ``cleared_keys``.

        Repeating the latest upsert is idempotent, so a stream can safely replay its last batch.
        """
        if not self.exists():
            self.replace(rows)
            return
        changes = rows.withColumn("_cleared", F.lit(False))
        if cleared_keys is not None:
            tombstones = cleared_keys.select(*self.keys, F.lit(True).alias("_cleared"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._append(changes)

    def _combine(self, snapshot: DataFrame, deltas: list[DataFrame]) -> DataFrame:
        versioned_deltas = [
            delta.withColumn("_version", F.lit(version))
            for version, delta in enumerate(deltas)
        ]
        changes = latest_changes = reduce(DataFrame.unionByName, versioned_deltas)
        if len(deltas) > 1:
            version_rank = F.rank().over(
                Window.partitionBy(*self.keys).orderBy(F.desc("_version"))
            )
            latest_changes = changes.withColumn("_age", version_rank).where("_age = 1")
        unchanged = self._without(snapshot, changes.select(self.keys))
        return unchanged.unionByName(
            latest_changes.where("NOT _cleared").select(snapshot.columns)
        )

    def _without(self, snapshot: DataFrame, changed_keys: DataFrame) -> DataFrame:
        if fits_broadcast(changed_keys):
            return filter_by_keys(snapshot, F.broadcast(changed_keys), "left_anti")
        groups = changed_keys.select(self._group).distinct()
        if not self._group or not fits_broadcast(groups):
            return filter_by_keys(snapshot, changed_keys, "left_anti")
        unaffected, affected = (
            filter_by_keys(snapshot, F.broadcast(groups), how)
            for how in ("left_anti", "left_semi")
        )
        return unaffected.union(filter_by_keys(affected, changed_keys, "left_anti"))


class TotalsTable(VersionedTable):
    """A table of running totals by key. Every non-key column is summed."""

    def add(self, sums: DataFrame, batch_id: int) -> None:
        """Add a batch's sums (one row per key) to the totals. Replaying the last batch is a no-op."""
        last_batch_id = self.notes().get("batch_id")
        if last_batch_id is None:
            self.replace(sums, {"batch_id": batch_id})
        elif batch_id > last_batch_id:
            self._append(sums, batch_id=batch_id)
        elif batch_id < last_batch_id:
            raise ValueError(
                f"Batch {batch_id} comes after batch {last_batch_id}; was the stream's checkpoint lost?"
            )

    def _combine(self, snapshot: DataFrame, deltas: list[DataFrame]) -> DataFrame:
        sum_exprs = (
            F.sum(name).alias(name)
            for name in snapshot.columns
            if name not in self.keys
        )
        return (
            reduce(DataFrame.unionByName, deltas, snapshot)
            .groupBy(*self.keys)
            .agg(*sum_exprs)
        )

"""Storage for named Parquet tables under a root directory."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from copy import copy
from dataclasses import asdict, dataclass, field, replace
from enum import Enum
from functools import reduce
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wavetally.session import default_settings, new_scratch_path
from wavetally.sources import files

# Let each task write this many partitions concurrently. Otherwise Spark first sorts all of the task's rows in memory.
WRITE_DEFAULTS = {"spark.sql.maxConcurrentOutputFileWriters": "48"}

_COMMIT_MARKER_FILE = "_receipt.json"
_LOCATIONS_DIR = "_locations"
_PUBLISH_LOCK = threading.Lock()


class MissingTableError(LookupError):
    """Raised when a table does not exist or its write was never committed."""


class TableStatus(Enum):
    """Whether a table is missing, empty or populated."""

    MISSING = "missing"
    EMPTY = "empty"
    FILLED = "filled"


@dataclass(frozen=True)
class CommitMarker:
    """Metadata saved alongside a table's data files once all of them have been written."""

    write_id: str
    schema: dict[str, Any]
    partition_by: list[str]
    notes: dict[str, Any]
    overlays: dict[str, str] = field(default_factory=dict)


class TableStore:
    """Stores each table in a subdirectory of ``folder``, which defaults to a new shared scratch directory.

    A table is committed once it has a commit marker. The marker distinguishes an empty table from an incomplete
    write, and preserves the schema of a partitioned table that has no data files.

    A table's first version is stored in a subdirectory named after it. A replacement is written alongside it and
    takes effect when a new file in ``_locations`` points to it, so a failed write never loses a table. Replaced files
    are retained for in-flight readers and listed by ``superseded_folders``. Only one application may write to a store
    at a time.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = (
            str(folder).rstrip("/") if folder else new_scratch_path(spark, "tables")
        )
        self._pinned: dict[str, str] | None = None
        self._drafted: dict[str, str] | None = None

    def path(self, name: str) -> str:
        """Return the path of a table's data directory."""
        return (
            f"{self.folder}/{self._locations().get(name, _validate_table_name(name))}"
        )

    def _locations(self) -> dict[str, str]:
        if self._pinned is not None:
            return self._pinned
        log_dir = f"{self.folder}/{_LOCATIONS_DIR}"
        entries = (
            files.read_json(self.spark, f"{log_dir}/{name}")
            for name in reversed(files.list_dir(self.spark, log_dir))
        )
        return next(filter(None, entries), {})

    def pinned(self) -> Self:
        """Return a snapshot of the store for reading related tables consistently, unaffected by later replacements."""
        snapshot = copy(self)
        snapshot._pinned = dict(self._locations())
        return snapshot

    @contextmanager
    def replacing(self) -> Iterator[Self]:
        """Yield a staging store whose writes are committed atomically on exit, or rolled back on error."""
        staging = self.pinned()
        staging._drafted = {}
        try:
            yield staging
        except Exception:
            for subdir in staging._drafted.values():
                files.remove_owned_dir(self.spark, f"{self.folder}/{subdir}")
            raise
        if staging._drafted:
            with _PUBLISH_LOCK:
                log_dir = f"{self.folder}/{_LOCATIONS_DIR}"
                last_version = max(
                    (
                        int(name.removesuffix(".json"))
                        for name in files.list_dir(self.spark, log_dir)
                    ),
                    default=0,
                )
                files.write_json(
                    self.spark,
                    f"{log_dir}/{last_version + 1:010d}.json",
                    self._locations() | staging._drafted,
                )

    def receipt(self, name: str) -> CommitMarker | None:
        """Return a table's commit marker, or ``None`` if the table is missing or uncommitted."""
        content = files.read_json(
            self.spark, f"{self.path(name)}/{_COMMIT_MARKER_FILE}"
        )
        return CommitMarker(**content) if content else None

    def receipts(self) -> dict[str, CommitMarker]:
        """Return the commit markers of all committed tables, keyed by table name."""
        snapshot = self.pinned()
        names = sorted(
            {
                *filter(str.isidentifier, files.list_dir(self.spark, self.folder)),
                *snapshot._locations(),
            }
        )
        return {name: marker for name in names if (marker := snapshot.receipt(name))}

    def folders(self, name: str) -> list[str]:
        """Return the data directories of a committed table, including its overlays."""
        overlays = self._required_receipt(name).overlays.values()
        return [self.path(name), *(f"{self.folder}/{subdir}" for subdir in overlays)]

    def superseded_folders(self) -> list[str]:
        """Return the directories of old or aborted versions of committed tables, safe to delete between runs."""
        tables = self.receipts()
        in_use = {folder for name in tables for folder in self.folders(name)}
        versions = (
            name
            for name in files.list_dir(self.spark, self.folder)
            if name.partition(".")[0] in tables
        )
        return [
            folder
            for name in versions
            if (folder := f"{self.folder}/{name}") not in in_use
        ]

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Write a table, saving ``notes`` in its commit marker. Any previous version stays current until the commit."""
        if self._drafted is not None:
            self._pinned[name] = self._drafted[name] = _new_subdir_name(name)
        elif files.exists(self.spark, self.path(name)):
            with self.replacing() as staging:
                staging.write(name, rows, partition_by, notes)
            return
        with default_settings(rows.sparkSession, WRITE_DEFAULTS):
            rows.write.partitionBy(*partition_by).parquet(self.path(name))
        self._confirm(
            name,
            CommitMarker(
                "", rows.schema.jsonValue(), list(partition_by), dict(notes or {})
            ),
        )

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a table and read it back."""
        self.write(name, rows)
        return self.read(name)

    def replace_where(self, name: str, condition: str, rows: DataFrame) -> None:
        """Atomically replace the rows matching a SQL condition with ``rows``, without rewriting existing data files.

        Conditions used in different calls must be identical or mutually exclusive.
        """
        marker = self._required_receipt(name)
        subdir = _new_subdir_name(name)
        _validate_layout(name, marker, rows, marker.partition_by)
        with default_settings(rows.sparkSession, WRITE_DEFAULTS):
            rows.write.partitionBy(*marker.partition_by).parquet(
                f"{self.folder}/{subdir}"
            )
        self._confirm(
            name, replace(marker, overlays=marker.overlays | {condition: subdir})
        )

    def write_partitions(
        self, name: str, rows: DataFrame, partition_by: Sequence[str]
    ) -> None:
        """Overwrite the partitions present in ``rows``, leaving all other partitions unchanged."""
        marker = self.receipt(name) or CommitMarker(
            "", rows.schema.jsonValue(), list(partition_by), {}
        )
        _validate_layout(name, marker, rows, partition_by)
        writer = rows.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        with default_settings(rows.sparkSession, WRITE_DEFAULTS):
            writer.partitionBy(*partition_by).parquet(self.path(name))
        self._confirm(name, marker)

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        """Append rows to a table, creating it if needed.

        Each append gets its own partition, because Spark's append mode also commits files left by a crashed job.
        """
        self.write_partitions(
            name,
            rows.withColumn("_append", F.lit(uuid.uuid4().hex)),
            [*partition_by, "_append"],
        )

    def _confirm(self, name: str, marker: CommitMarker) -> None:
        content = asdict(replace(marker, write_id=uuid.uuid4().hex))
        files.write_json(
            self.spark, f"{self.path(name)}/{_COMMIT_MARKER_FILE}", content
        )

    def _required_receipt(self, name: str) -> CommitMarker:
        marker = self.receipt(name)
        if marker is None:
            raise MissingTableError(
                f"Table {name} is missing or unfinished in {self.folder}; build it first"
            )
        return marker

    def read(self, name: str, condition: Column | None = None) -> DataFrame:
        """Read a committed table. Partition columns prefixed with ``_`` are visible only to ``condition``."""
        snapshot = self.pinned()
        marker = snapshot._required_receipt(name)
        schema = StructType.fromJson(marker.schema)
        df = self.spark.read.schema(schema).parquet(snapshot.path(name))
        for overlay_condition, subdir in marker.overlays.items():
            overlay = self.spark.read.schema(schema).parquet(f"{self.folder}/{subdir}")
            df = df.where(f"({overlay_condition}) IS NOT TRUE").unionByName(overlay)
        if condition is not None:
            df = df.where(condition)
        if not marker.partition_by:
            return df
        return df.to(schema.toNullable()).drop(
            *(key for key in marker.partition_by if key.startswith("_"))
        )

    def status(self, name: str) -> TableStatus:
        """Return whether a table is missing, committed but empty, or populated."""
        if self.receipt(name) is None:
            return TableStatus.MISSING
        return TableStatus.EMPTY if self.read(name).isEmpty() else TableStatus.FILLED

    def row_counts(self, names: Sequence[str]) -> DataFrame:
        """Return ``table_name`` and ``n_rows`` for each table, in order. The count is null for a missing table."""

        def count_rows(name: str) -> DataFrame:
            if self.receipt(name) is None:
                return self.spark.range(1, numPartitions=1).select(
                    F.lit(name), F.lit(None).cast("bigint")
                )
            return self.read(name).select(F.lit(name), F.count("*"))

        return reduce(DataFrame.union, map(count_rows, names)).toDF(
            "table_name", "n_rows"
        )

    def create_views(self) -> None:
        """Register each committed table as a temporary view of the same name."""
        for name in self.receipts():
            self.read(name).createOrReplaceTempView(name)


def _validate_table_name(name: str) -> str:
    if not name.isidentifier():
        raise ValueError(f"A table name must be an identifier, got {name!r}")
    return name


def _new_subdir_name(name: str) -> str:
    return f"{_validate_table_name(name)}.{uuid.uuid4().hex}"


def _validate_layout(
    name: str, marker: CommitMarker, rows: DataFrame, partition_by: Sequence[str]
) -> None:
    expected = (StructType.fromJson(marker.schema).simpleString(), marker.partition_by)
    actual = (rows.schema.simpleString(), list(partition_by))
    if expected != actual:
        raise ValueError(
            f"Table {name} has the columns and partitions {expected}, not {actual}"
        )

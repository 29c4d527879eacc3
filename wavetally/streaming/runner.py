"""Shared utilities for streaming jobs: file sources, checkpoints, triggers and the upsert sink."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from wavetally.session import default_settings
from wavetally.sources.store import TableStore
from wavetally.sources.versioned import UpsertTable

MAX_BATCH_BYTES = 64 * 1024**3

# Late revisions are never dropped, so state is unbounded. RocksDB keeps it on disk and uploads only each
# batch's changelog.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def create_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataStreamReader:
    """Create a stream reader that processes a backlog of files in micro-batches of bounded size."""
    return spark.readStream.option("maxBytesPerTrigger", max_batch_bytes)


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files arriving in a directory as a streaming DataFrame."""
    return (
        create_file_stream_reader(spark, max_batch_bytes)
        .schema(schema)
        .parquet(input_dir)
    )


def create_stream_writer(
    df: DataFrame, store: TableStore, name: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer that checkpoints alongside its table, so a restart resumes from the last run.

    With an ``interval`` such as ``"5 minutes"`` the query keeps running; otherwise it stops after processing all
    available data.
    """
    writer = df.writeStream.option(
        "checkpointLocation", f"{store.folder}/_streams/{name}"
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )


@dataclass(frozen=True)
class StreamingAggregateTable:
    """A stored table that holds the current result of a streaming aggregation, one row per key."""

    name: str
    keys: tuple[str, ...]

    def follow(
        self, aggregated: DataFrame, store: TableStore, interval: str | None = None
    ) -> StreamingQuery:
        """Start a query that upserts the rows updated by each batch. Replaying a batch is idempotent."""
        table = UpsertTable(store, self.name, self.keys)
        writer = create_stream_writer(
            aggregated, store, self.name, interval
        ).outputMode("update")
        # A streaming query copies the session config at startup, so these settings outlive the block.
        with default_settings(store.spark, STATE_STORE_DEFAULTS):
            return writer.foreachBatch(lambda batch, _: table.upsert(batch)).start()

    def read(self, store: TableStore) -> DataFrame:
        """Read the result as of the last completed batch."""
        return UpsertTable(store, self.name, self.keys).read()

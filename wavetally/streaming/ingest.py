"""Streaming ingestion of results CSV files into the raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wavetally.functions.measures import is_present
from wavetally.plans.raw_table import RAW_TABLE, RAW_PARTITIONS, with_partition_column
from wavetally.sources.lines import scan_lines
from wavetally.sources.results_csv import (
    ANY_LAYOUT,
    ResultsCsvReader,
    filter_valid_records,
)
from wavetally.sources.store import TableStore
from wavetally.spec import DEFAULT_SPEC, SurveySpec
from wavetally.streaming.runner import create_file_stream_reader, create_stream_writer

LOAD_LOG_TABLE = "loaded_files"


def start_results_csv_ingest(
    store: TableStore,
    input_dir: str,
    csv_reader: ResultsCsvReader = ANY_LAYOUT,
    interval: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> StreamingQuery:
    """Start a query that appends valid records from ``input_dir`` to ``raw``, and per-file counts to the load log.

    Each batch writes to its own partitions of both tables. A batch replayed after a failure overwrites them, so
    every record is stored exactly once.
    """

    def load_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = (
            csv_reader.parse_scan(lines).select("file_id", "reason", "record").persist()
        )
        try:
            records = with_partition_column(filter_valid_records(parsed)).withColumn(
                "_batch", F.lit(batch_id)
            )
            store.write_partitions(RAW_TABLE, records, [*RAW_PARTITIONS, "_batch"])
            counts = _count_lines_by_file(parsed, spec).withColumn(
                "_batch", F.lit(batch_id)
            )
            store.write_partitions(LOAD_LOG_TABLE, counts, ["_batch"])
        finally:
            parsed.unpersist()

    lines = scan_lines(
        create_file_stream_reader(store.spark).option("recursiveFileLookup", True),
        input_dir,
        csv_reader.encoding,
    )
    return (
        create_stream_writer(lines, store, RAW_TABLE, interval)
        .foreachBatch(load_batch)
        .start()
    )


def read_load_log(store: TableStore) -> DataFrame:
    """Return the counts of valid lines, rejected lines and valid lines with a score for each file loaded so far."""
    if store.receipt(LOAD_LOG_TABLE) is None:
        return store.spark.createDataFrame(
            [], "file_path string, n_kept bigint, n_skipped bigint, n_scored bigint"
        )
    return store.read(LOAD_LOG_TABLE)


def _count_lines_by_file(parsed: DataFrame, spec: SurveySpec) -> DataFrame:
    # A file never spans batches. Its first line always has a rejection reason, but doesn't count as skipped.
    return parsed.groupBy(F.col("file_id").alias("file_path")).agg(
        F.expr("count_if(reason IS NULL) AS n_kept"),
        F.expr("count(reason) - 1 AS n_skipped"),
        F.count_if(F.isnull("reason") & is_present("record.score100", spec)).alias(
            "n_scored"
        ),
    )

"""Partition layout of the ``raw`` table, which holds every published row.

The table is partitioned by wave and then by level (overall, segment or detail). Most tables are built from the small
overall and segment partitions, so partition pruning lets them skip the much larger detail partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.functions.levels import is_at_level
from wavetally.sources import files
from wavetally.sources.store import TableStore

RAW_TABLE = "raw"
RAW_PARTITIONS = ("wave", "_level")


def with_partition_column(results_df: DataFrame) -> DataFrame:
    """Add the hidden ``_level`` partition column. Rows are written as they arrive, without a shuffle or sort."""
    level = (
        F.when(is_at_level("overall"), "overall")
        .when(is_at_level("segment"), "segment")
        .otherwise("detail")
    )
    return results_df.withColumn("_level", level)


def read_level(store: TableStore, level: str) -> DataFrame:
    """Read the raw rows at the given level, ``overall`` or ``segment``."""
    return store.read(
        RAW_TABLE,
        (
            F.col("_level") == level
            if _has_expected_partitioning(store)
            else is_at_level(level)
        ),
    )


def count_waves(store: TableStore) -> int:
    """Count the distinct waves in the raw table, using partition directory names when possible."""
    if not _has_expected_partitioning(store):
        return store.read(RAW_TABLE).select(F.count_distinct("wave")).first()[0]
    entry_names = {
        name
        for directory in store.folders(RAW_TABLE)
        for name in files.list_dir(store.spark, directory)
    }
    return sum(
        name.removeprefix("wave=").removeprefix("-").isdigit() for name in entry_names
    )


def _has_expected_partitioning(store: TableStore) -> bool:
    commit = store.receipt(RAW_TABLE)
    return (
        commit is not None
        and tuple(commit.partition_by[: len(RAW_PARTITIONS)]) == RAW_PARTITIONS
    )

"""Load the raw table in full or incrementally by wave, and quarantine invalid rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.operators.quality import split_by_validity
from wavetally.plans import lineage
from wavetally.plans.build import run_build
from wavetally.plans.raw_table import RAW_TABLE, RAW_PARTITIONS, with_partition_column
from wavetally.session import run_concurrently
from wavetally.sources.results_csv import ANY_LAYOUT, ResultsCsvReader
from wavetally.sources.store import TableStore
from wavetally.spec import DEFAULT_SPEC, SurveySpec

logger = logging.getLogger(__name__)


def load_results_csv(
    store: TableStore,
    source: str | DataFrame,
    csv_reader: ResultsCsvReader = ANY_LAYOUT,
) -> DataFrame:
    """Overwrite the ``raw`` table with the well-formed records of the results CSV files and return the stored rows."""
    store.write(
        RAW_TABLE,
        with_partition_column(csv_reader.read(store.spark, source)),
        RAW_PARTITIONS,
    )
    raw_df = store.read(RAW_TABLE)
    logger.info("Loaded %s rows into %s", f"{raw_df.count():,}", store.path(RAW_TABLE))
    return raw_df


def load_wave(
    store: TableStore, results_df: DataFrame, wave: int, spec: SurveySpec = DEFAULT_SPEC
) -> None:
    """Load one wave of ``results_df`` into ``raw`` and refresh ``overall_results``.

    Only that wave's partition is overwritten, so reloading is idempotent. If the source has no rows for the wave,
    the partition is left unchanged. ``is_stable`` is recomputed for all waves, since an item missing from the new
    wave is no longer stable in any of them. Tables further downstream are stale until the next build.
    """
    lineage.require_current(store, [RAW_TABLE])
    wave_filter = f"wave = {wave:d}"
    if not results_df.where(wave_filter).isEmpty():
        store.replace_where(
            RAW_TABLE, wave_filter, with_partition_column(results_df.where(wave_filter))
        )
    run_build(store, None, ["overall_results"], spec=spec)


def summarize_waves(store: TableStore) -> DataFrame:
    """Return each wave's row count in ``raw`` and its number of stable items in ``overall_results``."""
    stable_by_wave = store.read("overall_results").where("is_stable").groupBy("wave")
    stable_counts_df = stable_by_wave.agg(
        F.count_distinct("item").alias("n_stable_items")
    )
    row_counts_df = (
        store.read(RAW_TABLE).groupBy("wave").agg(F.count("*").alias("n_rows"))
    )
    return row_counts_df.join(stable_counts_df, "wave", "left").fillna(
        0, "n_stable_items"
    )


def quarantine_invalid_rows(
    store: TableStore, results_df: DataFrame, spec: SurveySpec = DEFAULT_SPEC
) -> DataFrame:
    """Write each full row to either ``valid_results`` or ``quarantined_results`` and return the quarantined rows."""
    valid_df, invalid_df = split_by_validity(results_df, spec)
    run_concurrently(
        store.spark,
        [
            lambda: store.write("valid_results", valid_df),
            lambda: store.write("quarantined_results", invalid_df),
        ],
    )
    return store.read("quarantined_results")

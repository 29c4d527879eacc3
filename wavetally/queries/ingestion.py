"""Ingest a publication's CSV files from the data directory into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally.plans.build import CORE_TABLES, build_tables, summarize_tables
from wavetally.plans.loading import load_results_csv
from wavetally.session import materialize
from wavetally.sources.inference import infer_column_types
from wavetally.sources.publication import read_result_lines, read_taxonomy_files
from wavetally.sources.results_csv import STANDARD_LAYOUT
from wavetally.sources.store import TableStore
from wavetally.sources.taxonomy_csv import read_taxonomy_csv
from wavetally.spec import DEFAULT_SPEC, SurveySpec

_MIXED_RESULTS = "mixed_results_csv_lines"
_MIXED_TAXONOMY = "mixed_taxonomy_csv_files"


def build_all_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rebuild: bool = False,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build all ten tables from the results and taxonomy CSV files and return their row counts."""
    sources = read_result_lines(spark, data_dir), read_taxonomy_files(spark, data_dir)
    return build_tables(
        spark,
        *sources,
        TableStore(spark, output_dir),
        rebuild=rebuild,
        csv=STANDARD_LAYOUT,
        spec=spec,
    )


def build_from_mixed_layouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build all ten tables from CSV files with different column layouts and return the analysis table."""
    store = TableStore(spark, output_dir)
    result_lines = read_result_lines(spark, data_dir, _MIXED_RESULTS)
    build_tables(
        spark,
        result_lines,
        read_taxonomy_files(spark, data_dir, _MIXED_TAXONOMY),
        store,
        spec=spec,
    )
    return store.read("analysis_results")


def ingest_results_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load results files with different column layouts into one raw table, preserving unrecognized columns."""
    return load_results_csv(
        TableStore(spark, output_dir),
        read_result_lines(spark, data_dir, _MIXED_RESULTS),
    )


def build_core_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    spec: SurveySpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build only the five core tables and return their row counts before and after (null for a missing table)."""
    store = TableStore(spark, output_dir)
    counts_before = materialize(
        summarize_tables(store, CORE_TABLES).selectExpr(
            "table_name", "n_rows AS rows_before"
        )
    )
    sources = read_result_lines(spark, data_dir), read_taxonomy_files(spark, data_dir)
    counts_after = build_tables(
        spark, *sources, store, CORE_TABLES, csv=STANDARD_LAYOUT, spec=spec
    )
    return counts_before.join(counts_after.select("table_name", "n_rows"), "table_name")


def ingest_taxonomy_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Strictly parse the Latin-1 taxonomy files and write the records to the raw taxonomy table."""
    records = read_taxonomy_csv(
        spark, read_taxonomy_files(spark, data_dir), by_header=False
    )
    return TableStore(spark, output_dir).keep("raw_taxonomy", records)


def rejected_result_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the lines skipped by the lenient results load, with rejection reasons, to avoid silent data loss."""
    rejected = STANDARD_LAYOUT.rejected_lines(read_result_lines(spark, data_dir))
    return TableStore(spark, output_dir).keep("rejected_lines", rejected)


def infer_results_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column names and types of the results files, tolerating malformed lines."""
    return infer_column_types(read_result_lines(spark, data_dir))

"""Read and write a data directory, which holds one Parquet dataset per input under fixed names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wavetally import schema


def read_results(
    spark: SparkSession, data_dir: str, declared: bool = True
) -> DataFrame:
    """Read the published results. With ``declared=False``, the schema is inferred from the files."""
    return _read_dataset(
        spark, data_dir, "survey_results", schema.RESULTS_SCHEMA if declared else None
    )


def read_taxonomy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all entries of the questionnaire taxonomy."""
    return _read_dataset(spark, data_dir, "survey_taxonomy", schema.TAXONOMY_SCHEMA)


def read_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the revisions to published cells: corrections, late additions and withdrawals."""
    return _read_dataset(spark, data_dir, "result_revisions", schema.REVISIONS_SCHEMA)


def read_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the results of agencies whose units account for nearly all of their totals, inferring the schema."""
    return _read_dataset(spark, data_dir, "census_results", None)


def read_result_lines(
    spark: SparkSession, data_dir: str, name: str = "results_csv_lines"
) -> DataFrame:
    """Read results CSV files that were landed as raw text, one row per line."""
    return _read_dataset(spark, data_dir, name, schema.CSV_LINES_SCHEMA)


def read_taxonomy_files(
    spark: SparkSession, data_dir: str, name: str = "taxonomy_csv_files"
) -> DataFrame:
    """Read taxonomy CSV files that were landed as raw bytes, one row per file."""
    return _read_dataset(spark, data_dir, name, schema.CSV_FILES_SCHEMA)


def write_publication(
    results_df: DataFrame, taxonomy_df: DataFrame, data_dir: str
) -> None:
    """Write typed results and their taxonomy to ``data_dir``. Fails if either dataset already exists."""
    taxonomy_df.write.parquet(f"{data_dir}/survey_taxonomy.parquet")
    results_df.write.parquet(f"{data_dir}/survey_results.parquet")


def _read_dataset(
    spark: SparkSession, data_dir: str, name: str, declared: StructType | None
) -> DataFrame:
    reader = spark.read.schema(declared) if declared else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")

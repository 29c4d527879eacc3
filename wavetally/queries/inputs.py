"""Shared loaders that derive query inputs from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wavetally.models.profiles import Profiles, build_profiles
from wavetally.operators import cleaning, panel, taxonomy
from wavetally.session import materialize
from wavetally.sources.publication import read_results, read_taxonomy
from wavetally.spec import SurveySpec


def load_items_lazily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the item taxonomy without materializing it, for plans that use it only once."""
    return taxonomy.item_taxonomy(read_taxonomy(spark, data_dir))


def items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and materialize the item taxonomy so size checks and joins don't rescan the source."""
    return materialize(load_items_lazily(spark, data_dir))


def load_items_and_catalog(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Load the item taxonomy and the subtheme catalog in a single scan."""
    central_rows = materialize(
        taxonomy.filter_central_rows(read_taxonomy(spark, data_dir))
    )
    return taxonomy.item_taxonomy(central_rows), taxonomy.build_subtheme_catalog(
        central_rows
    )


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the subtheme catalog."""
    return taxonomy.build_subtheme_catalog(read_taxonomy(spark, data_dir))


def load_overall_history(
    spark: SparkSession, data_dir: str, spec: SurveySpec
) -> panel.ItemHistory:
    """Load the item history for the overall population."""
    return panel.overall_history(
        read_results(spark, data_dir), load_items_lazily(spark, data_dir), spec
    )


def load_group_history(
    spark: SparkSession, data_dir: str, spec: SurveySpec
) -> panel.ItemHistory:
    """Load the item history for every group."""
    return panel.group_history(
        read_results(spark, data_dir), items(spark, data_dir), spec
    )


def load_analysis(spark: SparkSession, data_dir: str, spec: SurveySpec) -> DataFrame:
    """Load the cleaned overall results joined to the item taxonomy."""
    overall = cleaning.overall_results(read_results(spark, data_dir), spec)
    return taxonomy.attach_taxonomy(overall, items(spark, data_dir))


def unit_scores(spark: SparkSession, data_dir: str, spec: SurveySpec) -> DataFrame:
    """Load the work unit scores for all items."""
    return cleaning.unit_scores(read_results(spark, data_dir), spec)


def load_listed_unit_scores(
    spark: SparkSession, data_dir: str, spec: SurveySpec
) -> tuple[DataFrame, DataFrame]:
    """Return the work unit scores for items in the taxonomy, along with the item taxonomy."""
    item_taxonomy = items(spark, data_dir)
    matched_results = taxonomy.attach_taxonomy(
        read_results(spark, data_dir), item_taxonomy.select("item")
    )
    return cleaning.unit_scores(matched_results, spec), item_taxonomy


def load_profiles(spark: SparkSession, data_dir: str, spec: SurveySpec) -> Profiles:
    """Load the subtheme score profiles of the work units."""
    return build_profiles(read_results(spark, data_dir), items(spark, data_dir), spec)

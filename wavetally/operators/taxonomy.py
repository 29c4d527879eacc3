"""Build and join the questionnaire taxonomy: items belong to subthemes, and subthemes to themes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.functions.ordering import first_by, nulls_last
from wavetally.functions.text import truncate_text
from wavetally.schema import SUBTHEME_LABEL_COLUMNS

CENTRAL_LISTING = "00"


def filter_central_rows(taxonomy_df: DataFrame) -> DataFrame:
    """Filter to the central listing. Agencies and segments have their own listings, which may conflict with it."""
    return taxonomy_df.where((F.col("org1") == CENTRAL_LISTING) & F.isnull("segment"))


def item_taxonomy(taxonomy_df: DataFrame) -> DataFrame:
    """Deduplicate the central listing to one row per item, with its text, theme and subtheme.

    When rows conflict, keep the one with the lowest ids, then the one whose text sorts first.
    """
    sort_columns = ("theme_id", "subtheme_id", "item_text", "theme", "subtheme")
    first_listing = first_by(sort_columns, "item_text", *SUBTHEME_LABEL_COLUMNS).alias(
        "listing"
    )
    return (
        filter_central_rows(taxonomy_df)
        .groupBy("item")
        .agg(first_listing)
        .select("item", "listing.*")
    )


def build_subtheme_catalog(taxonomy_df: DataFrame) -> DataFrame:
    """Return the distinct combinations of theme and subtheme ids and labels in the central listing."""
    return filter_central_rows(taxonomy_df).select(*SUBTHEME_LABEL_COLUMNS).distinct()


def list_themes(catalog_df: DataFrame) -> DataFrame:
    """Return the themes ordered by id, with the first flagged as the default."""
    themes_df = catalog_df.select("theme", "theme_id").distinct()
    default_theme = themes_df.agg(
        first_by(["theme_id", "theme"], "theme", "theme_id")
    ).scalar()
    flagged_df = themes_df.withColumn(
        "is_default", F.struct("theme", "theme_id").eqNullSafe(default_theme)
    )
    return flagged_df.orderBy(nulls_last("theme_id", "theme"))


def attach_taxonomy(df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Join the columns of ``items_df`` onto ``df`` by item. Rows without a matching item are dropped."""
    taxonomy_columns = [name for name in items_df.columns if name != "item"]
    return df.join(broadcast_if_small(items_df), "item").select(
        *df.columns, *taxonomy_columns
    )


def get_item_subthemes(items_df: DataFrame) -> DataFrame:
    """Return ``item`` and ``subtheme_id`` for the items that have a subtheme."""
    return items_df.where("subtheme_id IS NOT NULL").select("item", "subtheme_id")


def attach_theme(scores_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Replace each score's theme by joining the catalog on subtheme id, producing one row per match."""
    themes_df = catalog_df.select("subtheme_id", "theme_id", "theme")
    return scores_df.drop("theme_id", "theme").join(themes_df, "subtheme_id")


def attach_subtheme_id(changes_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Look up subtheme ids by label. The join key includes the theme, as two themes may share a subtheme label."""
    return changes_df.join(catalog_df.drop("theme_id"), ["theme", "subtheme"])


def preview_taxonomy(items_df: DataFrame, n_items: int = 15) -> DataFrame:
    """Return the first ``n_items`` items in questionnaire order, with their position and truncated text."""
    sort_columns = ("theme_id", "subtheme_id", "item")
    sort_key = F.struct(
        *(key for name in sort_columns for key in (F.isnull(name), name))
    )
    row_struct = F.struct(
        sort_key.alias("place"),
        "item",
        "theme",
        "subtheme",
        truncate_text("item_text").alias("text"),
    )
    preview_df = (
        items_df.orderBy(nulls_last(*sort_columns))
        .limit(n_items)
        .agg(F.sort_array(F.collect_list(row_struct)).alias("lines"))
    )
    return preview_df.select(F.posexplode("lines")).selectExpr(
        "pos + 1 AS position",
        "col.item",
        "col.theme",
        "col.subtheme",
        "col.text AS short_text",
    )

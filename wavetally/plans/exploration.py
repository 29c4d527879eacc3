"""Sample the built tables to sanity-check a build, and generate the full set of reports."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wavetally.operators import narratives, reports, taxonomy
from wavetally.plans import lineage
from wavetally.plans.build import get_build_spec
from wavetally.session import run_concurrently
from wavetally.sources.store import TableStatus, TableStore
from wavetally.spec import DEFAULT_SPEC

REQUIRED_TABLES = (
    "subtheme_catalog",
    "analysis_results",
    "subtheme_scores",
    "wave_changes",
    "shift_tests",
)

logger = logging.getLogger(__name__)


def sample_rows(
    store: TableStore, table: str = "analysis_results", n_rows: int = 5
) -> DataFrame:
    """Return up to ``n_rows`` arbitrary rows of a stored table. Raises if it is missing and logs a warning if it is empty."""
    if store.status(table) is TableStatus.EMPTY:
        logger.warning("Table %s was built but has no rows", store.path(table))
    return store.read(table).limit(n_rows)


def build_exploration_reports(
    store: TableStore, theme: str | None = None, waves: Sequence[int] | None = None
) -> dict[str, DataFrame]:
    """Return all reports keyed by name, using the build's spec. ``waves`` filters only the ``subtheme_trends`` report."""
    store = store.pinned()
    lineage.require_current(store, REQUIRED_TABLES)
    spec = get_build_spec(store) or DEFAULT_SPEC
    catalog_df, analysis_df, scores_df, changes_df, tests_df = map(
        store.read, REQUIRED_TABLES
    )
    narrative_df = narratives.theme_narrative(
        changes_df, scores_df, catalog_df, theme, spec
    )
    return {
        "list_themes": taxonomy.list_themes(catalog_df),
        "theme_trends": reports.theme_trends(scores_df, catalog_df),
        "subtheme_trends": reports.subtheme_trends(
            scores_df, catalog_df, spec.waves if waves is None else waves, theme
        ),
        "change_matrix": reports.build_change_matrix(changes_df, catalog_df, theme),
        "significance_report": reports.build_significance_report(
            tests_df, analysis_df, theme, spec
        ),
        "response_distribution": reports.get_response_distribution(
            analysis_df, tests_df, theme, spec=spec
        ),
        "largest_declines": reports.find_largest_declines(changes_df, theme, spec=spec),
        "endpoint_scores": reports.get_endpoint_scores(
            scores_df, catalog_df, theme, spec
        ),
        "theme_narrative": narratives.with_reading_guidance(
            narrative_df, analysis_df, tests_df, spec
        ),
    }


def export_reports(
    spark: SparkSession,
    table_dir: str,
    report_dir: str,
    theme: str | None = None,
    waves: Sequence[int] | None = None,
) -> DataFrame:
    """Write each report to its own subdirectory of ``report_dir`` and return row counts by report and theme.

    The tables in ``table_dir`` are not modified.
    """
    reports_by_name = build_exploration_reports(
        TableStore(spark, table_dir), theme, waves
    )
    report_store = TableStore(spark, report_dir)
    run_concurrently(
        spark,
        [
            partial(report_store.write, name, report_df)
            for name, report_df in reports_by_name.items()
        ],
    )
    written_dfs = [
        report_store.read(name).select(F.lit(name).alias("report"), "theme")
        for name in reports_by_name
    ]
    return (
        reduce(DataFrame.union, written_dfs)
        .groupBy("report", "theme")
        .agg(F.count("*").alias("n_rows"))
    )

"""Tests for empty input to queries that collect data or fit a model before building their result."""

from __future__ import annotations

import pytest

from tests.builders import write_parquet
from wavetally import schema
from wavetally.queries import (
    benchmarks,
    disclosure,
    groups,
    ingestion,
    reports,
    revisions,
)


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    write_parquet(folder / "survey_results.parquet", [], schema.RESULTS_SCHEMA)
    write_parquet(folder / "survey_taxonomy.parquet", [], schema.TAXONOMY_SCHEMA)
    write_parquet(folder / "result_revisions.parquet", [], schema.REVISIONS_SCHEMA)
    write_parquet(folder / "results_csv_lines.parquet", [], schema.CSV_LINES_SCHEMA)
    write_parquet(folder / "census_results.parquet", [], schema.RESULTS_SCHEMA)
    write_parquet(
        folder / "mixed_results_csv_lines.parquet", [], schema.CSV_LINES_SCHEMA
    )
    write_parquet(
        folder / "mixed_taxonomy_csv_files.parquet", [], schema.CSV_FILES_SCHEMA
    )
    return str(folder)


@pytest.mark.parametrize(
    "query",
    [
        ingestion.infer_results_schema,
        ingestion.build_from_mixed_layouts,
        disclosure.protect_withheld_results,
        reports.export_exploration_reports,
        groups.group_coverage,
        groups.item_clusters,
        groups.shift_effect_sizes,
        benchmarks.approx_group_counts,
        revisions.refresh_scores_after_revisions,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

"""Tests for full, resumed and incremental table builds, rebuilds and report exports."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest

from tests.builders import (
    frame,
    listing,
    result,
    make_wave_series,
    write_csv_publication,
)
from tests.comparing import assert_matches_sql, assert_same_rows, table_to_rows, run_sql
from wavetally.plans import build, exploration, lineage, loading
from wavetally.queries import groups, groups_sql, reports, tables
from wavetally.queries.ingestion_sql import BUILT_TABLES_SQL, CSV_PUBLICATION_CTE
from wavetally.queries.tables_sql import ANALYSIS_RESULTS_SQL
from wavetally.sources.publication import read_result_lines, read_taxonomy_files
from wavetally.sources.results_csv import STANDARD_LAYOUT
from wavetally.sources.store import WRITE_DEFAULTS, MissingTableError, TableStore
from wavetally.spec import SurveySpec

STATISTICS_TABLES = {
    "subtheme_scores",
    "wave_changes",
    "item_correlations",
    "shift_tests",
}


@pytest.fixture(scope="module")
def built(spark, odd_dir, tmp_path_factory):
    store = TableStore(spark, tmp_path_factory.mktemp("built"))
    sources = read_result_lines(spark, odd_dir), read_taxonomy_files(spark, odd_dir)
    build.build_tables(spark, *sources, store.folder, csv=STANDARD_LAYOUT)
    return store


@pytest.fixture
def copy(built, store):
    shutil.copytree(built.folder, store.folder)
    return store


def get_file_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def get_built_tables(outcomes):
    return {name for name, outcome in outcomes.items() if outcome == "built"}


@pytest.mark.parametrize("name", build.TABLES)
def test_stored_table_matches_sql(built, odd_dir, name):
    assert not built.read(name).isEmpty()
    assert_matches_sql(
        built.read(name),
        f"{CSV_PUBLICATION_CTE} FROM ({BUILT_TABLES_SQL[name]})",
        odd_dir,
    )


def test_second_build_skips_source_reads_and_writes_nothing(spark, copy):
    mtimes_before = get_file_mtimes(copy.folder)
    summary = build.build_tables(
        spark, "no/such/results", "no/such/taxonomy", copy.folder
    ).collect()
    assert get_file_mtimes(copy.folder) == mtimes_before
    assert [(row.table_name, row.description) for row in summary] == list(
        build.TABLES.items()
    )
    assert all(row.n_rows == copy.read(row.table_name).count() for row in summary)
    assert all(row.rows_text == f"{row.n_rows:,}" for row in summary)


def test_incomplete_table_is_rebuilt_with_its_downstream_tables(built, copy):
    Path(copy.path("subtheme_scores"), "_receipt.json").unlink()
    assert get_built_tables(build.run_build(copy, None)) == {
        "subtheme_scores",
        "wave_changes",
    }
    assert_same_rows(copy.read("wave_changes"), built.read("wave_changes"))


def test_rebuild_fully_overwrites_previous_publication(spark, built, copy, tmp_path):
    sources = write_csv_publication(tmp_path, [result("new", 2030)], [listing("new")])
    summary = build.build_tables(
        spark, *sources, copy.folder, rebuild=True, csv=STANDARD_LAYOUT
    )
    row_counts = dict(table_to_rows(summary.select("table_name", "n_rows")))
    assert row_counts == {name: int(name in build.CORE_TABLES) for name in build.TABLES}
    assert all(
        copy.read(name).dtypes == built.read(name).dtypes for name in build.TABLES
    )
    assert get_built_tables(build.run_build(copy, None)) == set()


@pytest.mark.parametrize("failure", ["PATH_NOT_FOUND", "Malformed taxonomy record"])
def test_failed_rebuild_preserves_previous_publication(
    spark, built, copy, tmp_path, failure
):
    results_path, taxonomy_path = write_csv_publication(
        tmp_path, make_wave_series("new"), [listing("new", subtheme_id="junk")]
    )
    mtimes_before = get_file_mtimes(copy.folder)
    with pytest.raises(Exception, match=failure):
        build.build_tables(
            spark,
            results_path + "x" * (failure == "PATH_NOT_FOUND"),
            taxonomy_path,
            copy.folder,
            rebuild=True,
        )
    assert get_file_mtimes(copy.folder) == mtimes_before
    assert lineage.find_current_tables(copy) == set(build.TABLES)
    assert_same_rows(
        *(
            exploration.build_exploration_reports(table_store)["theme_narrative"]
            for table_store in (copy, built)
        )
    )


def test_overall_results_build_prunes_detail_partitions(copy):
    expected = table_to_rows(copy.read("overall_results"))
    # Corrupt the detail partitions so that any attempt to read them fails.
    for file in Path(copy.path("raw")).glob("*/_level=detail/*.parquet"):
        file.write_bytes(b"not Parquet")
    build.run_build(copy, None, ["overall_results"], rebuild=True)
    assert_same_rows(copy.read("overall_results"), expected)


def test_core_build_writes_only_core_tables(spark, store, tmp_path):
    sources = write_csv_publication(tmp_path, make_wave_series("A"), [listing("A")])
    build.build_tables(spark, *sources, store.folder, build.CORE_TABLES)
    assert {path.name for path in Path(store.folder).iterdir()} == set(
        build.CORE_TABLES
    )
    with pytest.raises(
        MissingTableError, match="shift_tests, subtheme_scores, wave_changes"
    ):
        exploration.build_exploration_reports(store)


def test_tables_built_with_a_different_spec_are_not_reused(copy):
    outcomes = build.run_build(
        copy, None, ["raw", "segment_results"], spec=SurveySpec(missing_code=50)
    )
    assert outcomes == {"raw": "reused", "segment_results": "built"}
    assert copy.read("segment_results").where("score100 = 50").isEmpty()


def test_build_raises_on_missing_dependency_or_unknown_table(store):
    with pytest.raises(MissingTableError, match="subtheme_scores"):
        build.run_build(store, None, ["wave_changes"])
    with pytest.raises(ValueError, match="Unknown tables: scores"):
        build.run_build(store, None, ["scores"])


def test_load_wave_overwrites_its_partition_and_refreshes_all_stable_flags(
    spark, store, tmp_path
):
    rows = make_wave_series("kept") + make_wave_series("dropped")[:3]
    earlier_waves_path, _ = write_csv_publication(
        tmp_path, [row for row in rows if row["wave"] < 2024], []
    )
    loading.load_results_csv(store, earlier_waves_path, STANDARD_LAYOUT)
    build.run_build(store, None, ["overall_results"])
    assert_same_rows(
        loading.summarize_waves(store), [(wave, 2, 2) for wave in (2019, 2020, 2022)]
    )

    first_wave_mtimes = get_file_mtimes(f"{store.path('raw')}/wave=2019")
    for extra_rows in ([result(wave=2024, org1=1)], []):
        loading.load_wave(store, frame(spark, rows + extra_rows), 2024)
    assert_same_rows(
        loading.summarize_waves(store),
        [(2019, 2, 1), (2020, 2, 1), (2022, 2, 1), (2024, 1, 1)],
    )
    assert_same_rows(store.read("raw"), frame(spark, rows))
    assert get_file_mtimes(f"{store.path('raw')}/wave=2019") == first_wave_mtimes


def test_load_wave_raises_on_incomplete_raw_table(spark, copy):
    Path(copy.path("raw"), "_receipt.json").unlink()
    with pytest.raises(MissingTableError, match="raw"):
        loading.load_wave(copy, frame(spark, [result(wave=2026)]), 2026)


def test_load_wave_makes_downstream_tables_stale(spark, copy):
    loading.load_wave(copy, frame(spark, [result(wave=2026)]), 2026)
    assert set(build.TABLES) - lineage.find_current_tables(copy) == {
        "segment_results",
        "analysis_results",
        *STATISTICS_TABLES,
    }


def test_export_replaces_previous_reports_without_modifying_tables(spark, built, store):
    mtimes_before = get_file_mtimes(built.folder)
    store.write("subtheme_trends", spark.range(3))
    summary = exploration.export_reports(
        spark, built.folder, store.folder, theme="Theme 1", waves=[]
    ).collect()
    assert get_file_mtimes(built.folder) == mtimes_before
    assert len(store.receipts()) == 9
    assert {row.report for row in summary} == set(store.receipts()) - {
        "subtheme_trends"
    }
    assert {
        row.theme
        for row in summary
        if row.report not in ("list_themes", "theme_trends")
    } == {"Theme 1"}
    assert "more than its p-value" in store.read("theme_narrative").first().guidance


def test_group_tables_built_together_match_sql(spark, odd_dir, store):
    groups.build_group_tables(spark, odd_dir, store.folder)
    for name in set(store.receipts()) - {"group_item_history"}:
        assert_matches_sql(
            store.read(name), getattr(groups_sql, f"{name.upper()}_SQL"), odd_dir
        )


def test_sample_returns_five_rows_from_stored_analysis_table(spark, small_dir, store):
    with pytest.raises(MissingTableError):
        exploration.sample_rows(store)
    sample = table_to_rows(tables.analysis_sample(spark, small_dir, store.folder))
    assert len(sample) == 5
    assert set(sample) <= set(table_to_rows(run_sql(ANALYSIS_RESULTS_SQL, small_dir)))

    mtimes_before = get_file_mtimes(store.folder)
    tables.analysis_sample(spark, small_dir, store.folder)
    assert get_file_mtimes(store.folder) == mtimes_before


def test_load_wave_does_not_sort_results(spark, copy, raw_sorts):
    loading.load_wave(
        copy, frame(spark, [result(wave=2030, org1=org1) for org1 in range(3)]), 2030
    )
    assert raw_sorts == [False]
    assert copy.read("raw").where("wave = 2030").count() == 3
    assert all(spark.conf.get(name, None) is None for name in WRITE_DEFAULTS)


def test_report_export_does_not_sort_results(spark, odd_dir, raw_sorts):
    assert not reports.export_exploration_reports(spark, odd_dir).isEmpty()
    assert raw_sorts == [False]


def test_failed_rebuild_does_not_sort_results_and_restores_spark_conf(
    spark, copy, tmp_path, raw_sorts
):
    sources = write_csv_publication(
        tmp_path, make_wave_series("new"), [listing("new", subtheme_id="junk")]
    )
    with pytest.raises(Exception, match="Malformed taxonomy record"):
        build.build_tables(spark, *sources, copy.folder, rebuild=True)
    assert raw_sorts == [False]
    assert all(spark.conf.get(name, None) is None for name in WRITE_DEFAULTS)


def test_rebuild_overwrites_results_without_sorting(spark, copy, tmp_path, raw_sorts):
    sources = write_csv_publication(tmp_path, make_wave_series("new"), [listing("new")])
    build.build_tables(spark, *sources, copy.folder, ["raw"], rebuild=True)
    assert raw_sorts == [False]
    assert copy.read("raw").count() == 4

"""End-to-end CLI tests, from CSV ingestion to report export."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.builders import (
    format_csv_lines,
    listing,
    result,
    make_wave_series,
    write_csv,
    write_csv_publication,
)
from wavetally.cli import main
from wavetally.plans.exploration import build_exploration_reports
from wavetally.queries.catalog import discover_queries, get_query_description
from wavetally.schema import TAXONOMY_SCHEMA


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main([str(arg) for arg in args]) == status
        return "".join(capsys.readouterr())

    return run_cli


def with_extra_column(lines):
    return [
        f"{'REGION' if index == 0 else 'north'},{line}"
        for index, line in enumerate(lines)
    ]


def test_build_reports_and_incremental_load_with_nonstandard_layout(
    run, store, tmp_path
):
    rows = make_wave_series("A", [70, 68, 66, 60]) + make_wave_series(
        "B", [50, 54, 52, 49]
    )
    results_path = write_csv(
        tmp_path / "results.csv",
        [*with_extra_column(format_csv_lines(rows)), "made-up junk"],
    )
    taxonomy_path = write_csv(
        tmp_path / "taxonomy.csv",
        with_extra_column(format_csv_lines(map(listing, "AB"), TAXONOMY_SCHEMA)),
    )
    tables_args = ("--tables", store.folder)

    assert "is missing" in run("status", *tables_args)
    assert "shift_tests" in run(
        "build", "--results", results_path, "--taxonomy", taxonomy_path, *tables_args
    )
    assert "Wording of" in run("status", *tables_args)
    assert "REGION=north" in run("sql", "SELECT DISTINCT extras FROM raw", *tables_args)
    assert "field_count|made-up junk" in run(
        "rejects", "--results", results_path, *tables_args
    )

    run("reports", "--output", tmp_path / "reports", *tables_args)
    narrative = run(
        "sql",
        "SELECT summary FROM theme_narrative",
        "--tables",
        tmp_path / "reports",
        "--width",
        0,
    )
    assert "(-4.5 points)" in narrative

    new_wave_path = write_csv(
        tmp_path / "2026.csv",
        with_extra_column(format_csv_lines([result("A", 2026, score100=61)])),
    )
    assert "no sound record" in run(
        "load-wave", 2025, "--results", new_wave_path, *tables_args, status=1
    )
    run("load-wave", 2026, "--results", new_wave_path, *tables_args)
    assert (
        build_exploration_reports(store)["theme_narrative"]
        .first()
        .summary.startswith("Theme 1, 2024 to 2026.")
    )

    receipts = store.receipts()
    run("build", "--results", results_path, "--taxonomy", taxonomy_path, *tables_args)
    assert store.receipts() == receipts


def test_converted_files_can_be_queried_with_custom_waves(run, tmp_path):
    results_path, taxonomy_path = write_csv_publication(
        tmp_path, make_wave_series("A", [61, 62, 63, 64], org1=5)[:3], [listing("A")]
    )
    run(
        "convert",
        "--results",
        results_path,
        "--taxonomy",
        taxonomy_path,
        "--data",
        tmp_path / "data",
    )
    output = run(
        "query",
        "group_score_vectors",
        "--data",
        tmp_path / "data",
        "--waves",
        "2019,2020,2022",
    )
    assert "[61, 62, 63]" in output


def test_query_runs_by_name_and_writes_filtered_output(run, store, small_dir):
    assert "Rank each theme's three subthemes" in run("list")
    run(
        "query",
        "subtheme_trends",
        "--data",
        small_dir,
        "--show-waves",
        2024,
        "--output",
        store.folder,
    )
    assert {row.wave for row in store.read("result").collect()} == {2024}


def test_stream_processes_available_files_and_stops(run, store, tmp_path):
    write_csv(tmp_path / "inbox" / "a.csv", format_csv_lines(make_wave_series("A")))
    run(
        "stream",
        "ingest_results",
        "--inbox",
        tmp_path / "inbox",
        "--tables",
        store.folder,
    )
    assert store.read("raw").count() == 4


def test_user_errors_print_helpful_messages(run, store, small_dir, tmp_path):
    assert "run a build" in run(
        "reports", "--tables", store.folder, "--output", tmp_path / "reports", status=1
    )
    headerless_path = write_csv(
        tmp_path / "results.csv", format_csv_lines(make_wave_series("A"))[1:]
    )
    assert "required column SURVEYR" in run(
        "rejects", "--results", headerless_path, "--tables", store.folder, status=1
    )
    run(
        "rejects",
        "--results",
        headerless_path,
        "--tables",
        store.folder,
        "--by-position",
    )
    assert "narrowed by theme" in run(
        "query", "list_waves", "--data", small_dir, "--theme", "Pay", status=1
    )


def test_docs_list_every_query_with_its_description():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [
        name
        for name, query in discover_queries().items()
        if f"| `{name}` | {get_query_description(query)} |" not in docs_text
    ] == []

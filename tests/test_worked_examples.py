"""Query tests on small publications with hand-calculated expected results."""

from __future__ import annotations

import math

import pytest

from tests.builders import WAVES, listing, result, make_wave_series, write_parquet
from tests.comparing import assert_same_rows, table_to_rows
from wavetally.queries import benchmarks, groups, quality, reports
from wavetally.schema import GROUP_KEYS, RESULTS_SCHEMA, TAXONOMY_SCHEMA


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, rows, taxonomy_rows=None, **options):
        write_parquet(tmp_path / "survey_results.parquet", rows, RESULTS_SCHEMA)
        write_parquet(
            tmp_path / "survey_taxonomy.parquet",
            taxonomy_rows or map(listing, "ABC"),
            TAXONOMY_SCHEMA,
        )
        return query(spark, str(tmp_path), **options)

    return run_query


def make_shifted_series(item, scores=(50, 51, 52, 53)):
    """Build a series whose answer counts shift from 20 each to (10, 10, 20, 30, 30), giving a chi-square of 32 / 3."""
    latest = result(
        item,
        2024,
        (10, 10, 20, 30, 30),
        score100=scores[-1],
        pct_positive=20,
        pct_negative=60,
    )
    return [*make_wave_series(item, scores)[:-1], latest]


def make_unit_result(org2, item="A", **values):
    return result(item, org1=1, org2=org2, **values)


def test_list_waves(run):
    assert table_to_rows(
        run(
            quality.list_waves,
            [result(wave=2024), make_unit_result(1), make_unit_result(1)],
        )
    ) == [(2019, 2), (2024, 1)]


def test_reconcile_totals(run):
    rows = [
        make_unit_result(0, n_responses=50),
        make_unit_result(1, n_responses=20),
        make_unit_result(1, n_responses=30),
        make_unit_result(2, n_responses=20),
    ]
    rows += [
        make_unit_result(3, n_responses=9999),
        make_unit_result(0, "B", n_responses=99),
        make_unit_result(1, "B"),
        make_unit_result(1, "C"),
        make_unit_result(0, "D"),
    ]
    expected = [
        ("A", 2, 50, 50, "ok"),
        ("B", 1, 100, 99, "exceeded"),
        ("C", 1, 100, None, "no_total"),
    ]
    assert_same_rows(run(quality.reconcile_totals, rows).drop("org1", "wave"), expected)


def test_missing_score_rates(run):
    rows = [
        result(),
        make_unit_result(1),
        make_unit_result(2, score100=9999),
        make_unit_result(0, score100=None),
        make_unit_result(1, "yes or no", score100=None),
    ]
    level_rates = [
        (0, "overall", 1, 0, 0.0),
        (1, "unit", 2, 1, 0.5),
        (1, "agency", 1, 1, 1.0),
    ]
    expected = [
        (org1, level, wave, *metrics)
        for org1, level, *metrics in level_rates
        for wave in (2019, None)
    ]
    expected += [
        (0, None, None, 1, 0, 0.0),
        (1, None, None, 3, 2, 2 / 3),
        (None, None, None, 4, 2, 0.5),
    ]
    assert_same_rows(run(quality.missing_score_rates, rows), expected)


def test_taxonomy_preview(run):
    taxonomy_rows = [
        listing("A", 2),
        listing("B", item_text="x" * 60),
        *(listing(f"Z{n:02}", 3, 2) for n in range(20)),
    ]
    preview = table_to_rows(run(quality.taxonomy_preview, [], taxonomy_rows))
    assert preview[0] == (1, "B", "Theme 1", "Topic 1", "x" * 50 + "...")
    assert preview[1] == (2, "A", "Theme 1", "Topic 2", "Wording of A...")
    assert preview[-1][:2] == (15, "Z12")


def test_agency_gaps_to_overall(run):
    rows = [result("A", score100=60), result("B", score100=80), result("C", score100=0)]
    rows += [
        make_unit_result(0, score100=50),
        make_unit_result(0, score100=54),
        make_unit_result(0, "B", score100=78),
        make_unit_result(0, "C", score100=9999),
    ]
    assert_same_rows(
        run(benchmarks.agency_gaps_to_overall, rows),
        [(1, 2019, 1, 2, 65.0, 70.0, -5.0)],
    )


def test_group_coverage(run):
    rows = [
        *make_wave_series("A"),
        *make_wave_series("B", [None] * 4),
        *make_wave_series("unlisted"),
        result("C"),
        *make_wave_series("A", org1=1)[:2],
    ]
    expected = [(0, 0, None, 13, 4, 4, 3, 3, 1), (1, 0, None, 2, 2, 1, 1, 0, 0)]
    assert_same_rows(run(groups.group_coverage, rows), expected)


def test_group_largest_declines(run):
    deltas = {"A": 5, "B": -3, "C": 1, "D": -3}
    rows = [
        row
        for item, delta in deltas.items()
        for row in make_wave_series(item, (0, 0, 50, 50 + delta), org1=1)
    ]
    declines = run(
        groups.group_largest_declines,
        rows,
        [listing(item, n) for n, item in enumerate(deltas, 1)],
    )
    assert_same_rows(
        declines.select("rank", "subtheme_id", "delta"),
        [(1, 2, -3.0), (2, 4, -3.0), (3, 3, 1.0)],
    )


def test_group_response_drilldown(run):
    shares = {2019: (40, 20, 40), 2024: (20, 20, 60)}
    labels = ("Positive", "Neutral", "Negative")
    expected = [
        ("B", wave, *share)
        for wave in shares
        for share in zip(labels, shares[wave], strict=True)
    ]
    assert_same_rows(
        run(
            groups.group_response_drilldown,
            make_wave_series("A") + make_shifted_series("B"),
        ).drop(*GROUP_KEYS),
        expected,
    )


def test_shift_effect_sizes(run):
    effect_sizes = run(
        groups.shift_effect_sizes, make_wave_series("A") + make_shifted_series("B")
    ).select("item", "n_total", "cramers_v")
    assert_same_rows(
        effect_sizes, [("A", 200, 0.0), ("B", 200, math.sqrt(32 / 3 / 200))]
    )


def test_theme_trends(run):
    rows = (
        make_wave_series("A", [10] * 4)
        + make_wave_series("B", [30] * 4)
        + make_wave_series("C", [80] * 4)
    )
    trends = run(
        reports.theme_trends, rows, [listing("A"), listing("B"), listing("C", 2)]
    )
    assert table_to_rows(trends) == [(wave, 1, "Theme 1", 50.0) for wave in WAVES]


def test_significance_display(run):
    assert run(
        reports.significance_display, make_shifted_series("A")
    ).first().asDict() == {
        "Theme": "Theme 1",
        "Question": "A",
        "Wording": "Wording of A",
        "Subtheme": "Topic 1",
        "Chi-square": 10.7,
        "p-value": pytest.approx(math.exp(-16 / 3) * (1 + 16 / 3)),
        "Significant": True,
    }


def test_theme_reading_guidance(run):
    rows = (
        make_shifted_series("A", (50, 50, 50, 45))
        + make_wave_series("B", (50, 50, 50, 50), n_responses=1234)
        + make_wave_series("C")
    )
    taxonomy_rows = [listing("A"), listing("B"), listing("C", 2, 2)]
    declining_theme, rising_theme = (
        run(reports.theme_reading_guidance, rows, taxonomy_rows)
        .orderBy("theme")
        .collect()
    )
    assert (declining_theme[:5], rising_theme[:5]) == (
        ("Theme 1", 2.5, 1234, 2, 1),
        ("Theme 2", 1.0, 100, 1, 0),
    )
    for phrase in (
        "0 to 100",
        "a decline of 2.5 points",
        "1 of 2 tested",
        "1234 respondents",
        "more than its p-value",
    ):
        assert phrase in declining_theme.guidance
    assert (
        "a rise of 1.0 points" in rising_theme.guidance
        and "decline" not in rising_theme.guidance
    )
    assert run(
        reports.theme_reading_guidance, rows, taxonomy_rows, theme="Theme 2"
    ).collect() == [rising_theme]

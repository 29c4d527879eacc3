"""Tests for taxonomy tables, reports and generated narrative text."""

from __future__ import annotations

import pytest

from tests.builders import (
    frame,
    make_item_history,
    make_item_taxonomy,
    listing,
    make_wave_series,
)
from tests.comparing import assert_same_rows, table_to_rows
from wavetally.operators import cleaning, narratives, reports, shifts, taxonomy, trends
from wavetally.schema import TAXONOMY_SCHEMA
from wavetally.session import materialize

# (item, theme ID, subtheme label, score change in the latest wave). Both themes have a subtheme called Pace.
SCORE_CHANGES = [
    ("A", 1, "Pace", -3),
    ("B", 1, "Kit", -3),
    ("C", 1, "Voice", -9),
    ("D", 1, "Pay", 1),
    ("E", 2, "Pace", -2),
]
LISTINGS = [
    listing(item, n, theme_id, subtheme=label)
    for n, (item, theme_id, label, _) in enumerate(SCORE_CHANGES)
]
ROWS = [
    row
    for item, _, _, delta in SCORE_CHANGES
    for row in make_wave_series(item, [70, 65, 60, 60 + delta], pct_neutral=9999)
]
INTERPRETATION_NOTE = "Higher scores mean more favourable answers, and the size of a change matters more than its p-value."


@pytest.fixture(scope="module")
def catalog(spark):
    return taxonomy.build_subtheme_catalog(frame(spark, LISTINGS, TAXONOMY_SCHEMA))


@pytest.fixture(scope="module")
def scores(spark):
    return materialize(trends.subtheme_scores(make_item_history(spark, ROWS, LISTINGS)))


def test_taxonomy_deduplicates_to_one_listing_and_catalog_keeps_all_subthemes(spark):
    listings = [
        listing("A", 2),
        listing("A", 1, item_text=None),
        listing("A", None),
        listing("A", 0, org1="01"),
    ]
    assert table_to_rows(make_item_taxonomy(spark, listings * 2)) == [
        ("A", None, 1, "Theme 1", 1, "Topic 1")
    ]
    subtheme_ids_df = taxonomy.build_subtheme_catalog(
        frame(spark, listings * 2, TAXONOMY_SCHEMA)
    ).select("subtheme_id")
    assert_same_rows(subtheme_ids_df, [(1,), (2,), (None,)])


def test_single_null_theme_is_default(spark):
    listings_df = frame(
        spark, [listing("A", theme_id=None, theme=None)], TAXONOMY_SCHEMA
    )
    assert table_to_rows(
        taxonomy.list_themes(taxonomy.build_subtheme_catalog(listings_df))
    ) == [(None, None, True)]


def test_subtheme_label_shared_across_themes_does_not_duplicate_rows(scores, catalog):
    matrix_df = reports.build_change_matrix(
        trends.wave_changes(scores), catalog, "Theme 2"
    ).select("period", "subtheme_id")
    assert table_to_rows(matrix_df) == [
        ("2019→2020", 4),
        ("2020→2022", 4),
        ("2022→2024", 4),
    ]


def test_trends_can_be_filtered_by_theme_and_waves(scores, catalog):
    filtered_df = reports.subtheme_trends(
        scores, catalog, [2024, 2019, 1990], "Theme 2"
    )
    assert table_to_rows(filtered_df) == [
        ("Theme 2", 2019, "Pace", 4, 70.0),
        ("Theme 2", 2024, "Pace", 4, 58.0),
    ]
    assert reports.subtheme_trends(scores, catalog, []).isEmpty()
    assert reports.get_endpoint_scores(scores, catalog, "theme 2").isEmpty()


def test_largest_declines_break_ties_by_label(scores):
    declines_df = reports.find_largest_declines(
        trends.wave_changes(scores), "Theme 1"
    ).drop("theme")
    assert_same_rows(
        declines_df, [(1, "Voice", -9.0), (2, "Kit", -3.0), (3, "Pace", -3.0)]
    )


def test_narrative_reports_overall_decline_only_if_all_subthemes_declined(
    scores, catalog
):
    mixed_theme, declining_theme = sorted(
        narratives.theme_narrative(
            trends.wave_changes(scores), scores, catalog
        ).collect()
    )
    assert mixed_theme.bullets.splitlines() == [
        "- Voice: -9.0 points",
        "- Kit: -3.0 points",
        "- Pace: -3.0 points",
    ]
    assert mixed_theme.summary == (
        "Theme 1, 2022 to 2024. The steepest drop was in Voice (-9.0 points). "
        "The lowest score is now in Voice (51.0 out of 100). " + INTERPRETATION_NOTE
    )
    assert (mixed_theme.all_declined, declining_theme.all_declined) == (False, True)
    assert "Every subtheme declined" in declining_theme.summary


def test_briefing_does_not_report_gain_as_drop_and_uses_id_for_null_label(spark):
    listings = [listing("A", 7, subtheme=None), listing("B", 8)]
    rows = make_wave_series("A", [50, 50, 50, 52], org1=3) + make_wave_series(
        "B", [20, 20, 20, 25], org1=3
    )
    changes_df = trends.compute_group_wave_changes(
        trends.compute_group_subtheme_scores(
            make_item_history(spark, rows, listings, grouped=True)
        )
    )
    catalog_df = taxonomy.build_subtheme_catalog(
        frame(spark, listings, TAXONOMY_SCHEMA)
    )
    (briefing,) = narratives.build_agency_briefings(changes_df, catalog_df).collect()
    assert briefing.summary == (
        "Theme 1 in agency 3, 2022 to 2024. The weakest change was in subtheme 7 (+2.0 points). "
        "The lowest score is now in Topic 8 (25.0 out of 100). " + INTERPRETATION_NOTE
    )


@pytest.mark.parametrize(
    ("selection", "item"), [({"item": "C"}, "C"), ({"theme": "Theme 1"}, "A")]
)
def test_response_distribution_keeps_null_percentages(spark, selection, item):
    analysis_df = taxonomy.attach_taxonomy(
        cleaning.overall_results(frame(spark, ROWS)),
        make_item_taxonomy(spark, LISTINGS),
    )
    distribution_df = reports.get_response_distribution(
        analysis_df,
        shifts.shift_tests(make_item_history(spark, ROWS, LISTINGS)),
        **selection,
    )
    responses = {"Positive": 40, "Neutral": None, "Negative": 40}
    expected = [
        (item, wave, *response)
        for wave in (2019, 2024)
        for response in responses.items()
    ]
    assert_same_rows(
        distribution_df.select("item", "wave", "response", "pct"), expected
    )

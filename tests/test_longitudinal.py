"""Tests for panel selection, scores, wave changes, correlations and shift tests, using hand-computed cases."""

from __future__ import annotations

import numpy as np
import pytest

from tests.builders import (
    WAVES,
    frame,
    make_item_history,
    listing,
    result,
    make_wave_series,
)
from tests.comparing import assert_same_rows, table_to_rows
from wavetally.models.item_clusters import cluster_items
from wavetally.operators import correlations, panel, shifts, trends
from wavetally.operators.discoveries import with_q_values
from wavetally.spec import SurveySpec

SCORES_SCHEMA = "wave int, theme_id bigint, theme string, subtheme_id bigint, subtheme string, mean_score double"


def make_shifted_series(item, before, n_before, after, n_after):
    baseline_row = result(item, 2019, before, n_responses=n_before)
    return [
        baseline_row,
        result(item, 2020),
        result(item, 2022),
        result(item, 2024, after, n_responses=n_after),
    ]


@pytest.mark.parametrize(
    "settings",
    [
        {"waves": (2024,)},
        {"waves": (2020, 2019)},
        {"alpha": 0},
        {"compared": (2019, 2021)},
    ],
)
def test_spec_rejects_invalid_settings(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        SurveySpec(**settings)


def test_panel_eligibility_flags(spark):
    rows = [
        *make_wave_series("good"),
        *make_wave_series("late")[1:],
        *make_wave_series("withheld", [1, 2, 9999, 4]),
        *make_wave_series("repeated"),
        result("repeated"),
        *make_wave_series("unlisted"),
        *make_wave_series("Q730"),
        *make_wave_series("q73"),
    ]
    listings = [listing(row["item"]) for row in rows if row["item"] != "unlisted"]
    assert_same_rows(
        panel.get_panel_items(make_item_history(spark, rows, listings)),
        [
            ("good", 4, 4, True, True, False, True),
            ("late", 3, 3, False, True, False, False),
            ("withheld", 4, 3, True, True, False, False),
            ("repeated", 4, 5, True, True, False, False),
            ("unlisted", 4, 4, True, False, False, False),
            ("Q730", 4, 4, True, True, True, False),
            ("q73", 4, 4, True, True, False, True),
        ],
    )


def test_duplicate_row_offsets_suppressed_score_for_means_but_not_score_vectors(spark):
    history = make_item_history(
        spark,
        [*make_wave_series("A", [10, 9999, 30, 40]), result("A", 2019, score100=20)],
    )
    means_df = trends.subtheme_scores(history).select("wave", "mean_score")
    assert_same_rows(means_df, [(2019, 15.0), (2020, None), (2022, 30.0), (2024, 40.0)])
    assert correlations.build_score_vectors(history).isEmpty()


def test_published_wave_outside_spec_counts_toward_panel(spark):
    rows = [
        *make_wave_series("A", [10, None, 30, 40]),
        result("A", 2021, score100=25),
        *make_wave_series("B"),
    ]
    means_df = trends.compute_group_subtheme_scores(
        make_item_history(spark, rows, grouped=True)
    ).select("wave", "mean_score")
    assert_same_rows(means_df, [(2019, 10.0), (2021, 25.0), (2022, 30.0), (2024, 40.0)])


def test_panel_is_per_group_and_theme_score_averages_subtheme_means(spark):
    rows = [
        row
        for item, score in zip("ABC", (60, 80, 40), strict=True)
        for row in make_wave_series(item, [score] * 4)
    ]
    rows += [{**row, "segment": "age=a"} for row in rows[1:]]
    history = make_item_history(
        spark, rows, [listing("A"), listing("B"), listing("C", 2)], grouped=True
    )
    themes_df = trends.compute_group_theme_trends(
        trends.compute_group_subtheme_scores(history)
    ).where("wave = 2024")
    assert_same_rows(
        themes_df.select("segment", "avg_score"), [(None, 55.0), ("age=a", 60.0)]
    )


def test_wave_changes_do_not_span_missing_wave(spark):
    scores_df = frame(
        spark,
        [(wave, 1, "T", 1, "S", wave - 2000.0) for wave in (2019, 2022, 2024)],
        SCORES_SCHEMA,
    )
    assert table_to_rows(trends.wave_changes(scores_df)) == [
        ("S", "T", 2022, 2024, 22.0, 24.0, 2.0)
    ]
    assert table_to_rows(trends.compute_group_wave_changes(scores_df, by=())) == [
        (1, 1, 2022, 2024, 22.0, 24.0, 2.0)
    ]


def test_slopes_are_per_year_and_ties_are_not_declines(spark):
    declining_means = (60.0, 58.0, 54.0, 50.0)
    near_tie_means = (60.0, 59.9999999, 59.0, 58.0)
    rows = [
        (wave, 1, "T", subtheme_id, "S", mean)
        for subtheme_id, means in enumerate((declining_means, near_tie_means))
        for wave, mean in zip(WAVES, means, strict=True)
    ]
    slopes_df = trends.compute_trend_slopes(
        frame(spark, [*rows, (2019, 1, "T", 2, "S", 1.0)], SCORES_SCHEMA), by=()
    )
    declining, near_tie = sorted(slopes_df.collect())
    assert (declining.slope, declining.always_fell, near_tie.always_fell) == (
        pytest.approx(-2),
        True,
        False,
    )


@pytest.mark.parametrize("pairs_per_tile", [1000, 3])
def test_correlations_are_independent_of_tile_size(spark, pairs_per_tile):
    scores = {
        "A": [60, 62, 64, 66],
        "B": [70, 68, 66, 64],
        "C": [50, 54, 52, 56],
        "K": [55] * 4,
    }
    history = make_item_history(
        spark, [row for item in scores for row in make_wave_series(item, scores[item])]
    )
    expected = [("A", "B", -1.0, 0.0), ("A", "C", 0.8, 0.2), ("B", "C", -0.8, 0.2)]
    expected += [(item, "K", None, None) for item in "ABC"]
    assert_same_rows(correlations.item_correlations(history, pairs_per_tile), expected)


def test_correlations_handle_custom_waves_and_extreme_scores(spark):
    spec = SurveySpec(waves=(1, 2, 3, 5, 8))
    scores = {"A": [2**31 - 1, -(2**31), 7, 2**30, 0], "B": [3, 1, 4, 1, 5]}
    rows = [
        result(item, w, score100=s)
        for item in scores
        for w, s in zip(spec.waves, scores[item], strict=True)
    ]
    (pair,) = correlations.item_correlations(
        make_item_history(spark, rows, spec=spec)
    ).collect()
    assert pair.pearson_r == pytest.approx(np.corrcoef(scores["A"], scores["B"])[0, 1])


def test_clusters_include_transitively_connected_items(spark):
    angles = np.random.default_rng(0).permutation(20) * 0.25
    arc_points = [
        [round(500 * trig_fn(angle)) for trig_fn in (np.cos, np.sin)]
        for angle in angles
    ]
    rows = [
        row
        for n, (x, y) in enumerate(arc_points)
        for row in make_wave_series(f"I{n:02}", [x, -x, y, -y])
    ]
    rows += [
        *make_wave_series("flat", [5] * 4),
        *make_wave_series("level", [5] * 4),
        *make_wave_series("I00", org1=1),
        *make_wave_series("J", org1=2),
    ]
    clusters_df = cluster_items(make_item_history(spark, rows, grouped=True)).drop(
        "org2", "segment"
    )
    singletons = [
        (org1, item, item, 1)
        for org1, item in ((0, "flat"), (0, "level"), (1, "I00"), (2, "J"))
    ]
    assert_same_rows(
        clusters_df, [*((0, f"I{n:02}", "I00", 20) for n in range(20)), *singletons]
    )


def test_shift_tests_compute_chi_square_and_skip_untestable_tables(spark):
    uniform_pcts = [20] * 5
    rows = [
        *make_shifted_series(
            "shift", [10, 20, 30, 25, 15], 1000, [15, 25, 30, 20, 10], 1000
        ),
        *make_shifted_series(
            "swapped", [15, 25, 30, 20, 10], 1000, [10, 20, 30, 25, 15], 1000
        ),
        *make_shifted_series("proportional", uniform_pcts, 100, uniform_pcts, 200),
        *make_shifted_series("halves", [5, 15, 25, 25, 30], 10, uniform_pcts, 10),
        *make_shifted_series(
            "unused answer", [50, 50, 0, 0, 0], 100, [40, 60, 0, 0, 0], 100
        ),
        *make_shifted_series("nobody", uniform_pcts, 0, uniform_pcts, 100),
        *make_shifted_series("negative", [-5, 45, 20, 20, 20], 100, uniform_pcts, 100),
        *make_shifted_series("withheld", uniform_pcts, 9999, uniform_pcts, 100),
    ]
    history = make_item_history(spark, rows)
    expected = [
        ("shift", 31.111111, 2.905707e-06, 4, True),
        ("swapped", 31.111111, 2.905707e-06, 4, True),
        ("proportional", 0.0, 1.0, 4, False),
        ("halves", 2.153333, 0.707581, 4, False),
    ]
    assert_same_rows(shifts.shift_tests(history, labels=()), expected, tolerance=1e-6)
    untestable_df = (
        shifts.get_paired_answer_counts(history).where("NOT is_testable").select("item")
    )
    assert_same_rows(untestable_df, [("unused answer",), ("nobody",), ("negative",)])


def test_shift_tests_use_configured_comparison_waves(spark):
    rows = make_shifted_series("A", [60, 10, 10, 10, 10], 100, [20] * 5, 100)
    history = make_item_history(spark, rows, spec=SurveySpec(compared=(2022, 2024)))
    assert shifts.shift_tests(history).first().chi2 == 0


@pytest.mark.parametrize("slices", [1, 7, 40])
def test_q_values_are_independent_of_slice_count(spark, slices):
    rng = np.random.default_rng(3)
    p_values = np.sort(
        np.concatenate(
            [np.zeros(100), rng.random(100) ** 4, rng.random(100).round(1), [1e-290]]
        )
    )
    expected = np.minimum.accumulate(
        (p_values * len(p_values) / np.arange(1, len(p_values) + 1))[::-1]
    )[::-1]
    p_values_df = frame(
        spark, list(enumerate(p_values.tolist())), "id int, p_value double"
    ).repartition(3)
    q_values = [
        q_value
        for _, _, q_value in sorted(
            table_to_rows(with_q_values(p_values_df, ["id"], slices))
        )
    ]
    assert q_values == pytest.approx(expected.tolist(), rel=1e-12, abs=0)

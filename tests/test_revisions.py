"""Tests for merging revisions into stored results and incrementally refreshing stored scores."""

from __future__ import annotations

import pytest

from tests.builders import (
    frame,
    make_item_history,
    make_item_taxonomy,
    listing,
    result,
    make_revision,
    make_wave_series,
)
from tests.comparing import assert_same_rows
from wavetally.operators.trends import compute_group_subtheme_scores
from wavetally.plans.revising import RevisedResults, StoredGroupScores
from wavetally.schema import REVISIONS_SCHEMA
from wavetally.spec import SurveySpec

PUBLISHED_ROWS = [
    *make_wave_series("A"),
    *make_wave_series("A", org1=1),
    *make_wave_series("A", segment="age=a"),
]


@pytest.mark.parametrize("order", [(0, 1), (1, 0, 1, 0)])
def test_merge_is_order_independent_and_idempotent(spark, store, order):
    older_batch = [
        make_revision(9, 1, item="fixed", score100=1),
        make_revision(2, 1, item="gone"),
        make_revision(3, 1, True, item="back"),
    ]
    newer_batch = [
        make_revision(4, 2, item="fixed", score100=None),
        make_revision(5, 1, True, item="gone"),
        make_revision(6, 2, item="back", score100=9999),
        *[make_revision(7, 2, item="added", segment="age=a")] * 2,
    ]
    target = RevisedResults(store)
    target.publish(
        frame(spark, [result(item) for item in ("fixed", "gone", "back", "same")] * 2)
    )
    for batch_index in order:
        target.merge(
            frame(spark, (older_batch, newer_batch)[batch_index], REVISIONS_SCHEMA)
        )
    expected = [
        ("fixed", None, 4),
        ("back", 9999, 6),
        ("added", 50, 7),
        *[("same", 50, None)] * 2,
    ]
    assert_same_rows(target.read().select("item", "score100", "revision_id"), expected)


@pytest.fixture
def scores(spark, store):
    stored_scores = StoredGroupScores(store, make_item_taxonomy(spark, [listing("A")]))
    stored_scores.publish(frame(spark, PUBLISHED_ROWS))
    return stored_scores


def refresh(spark, stored_scores, revisions):
    return stored_scores.refresh(
        frame(spark, PUBLISHED_ROWS), frame(spark, revisions, REVISIONS_SCHEMA)
    )


def test_refresh_rewrites_only_revised_groups_and_matches_full_rebuild(
    spark, store, scores
):
    revisions = [make_revision(1, 0, score100=80), make_revision(2, 0, True, org1=1)]
    change_counts_df = (
        refresh(spark, scores, revisions).groupBy("org1", "change").count()
    )
    assert_same_rows(change_counts_df, [(0, "changed", 1), (1, "removed", 4)])

    revised_rows = [result(score100=80), *PUBLISHED_ROWS[1:4], *PUBLISHED_ROWS[5:]]
    assert_same_rows(
        scores.table.read(),
        compute_group_subtheme_scores(
            make_item_history(spark, revised_rows, grouped=True)
        ),
    )
    latest_version_df = spark.read.parquet(
        f"{store.path('group_scores')}/{scores.table.live_versions()[-1]}"
    )
    assert latest_version_df.where("segment IS NOT NULL").isEmpty()
    assert refresh(spark, scores, revisions).isEmpty()


def test_adding_or_removing_wave_affects_all_groups(spark, scores):
    addition = make_revision(1, 0, wave=2026, org1=9)
    assert_same_rows(
        refresh(spark, scores, [addition]).select("change"), [("removed",)] * 12
    )
    withdrawal = make_revision(2, 1, True, wave=2026, org1=9)
    assert_same_rows(
        refresh(spark, scores, [addition, withdrawal]).select("change"),
        [("added",)] * 12,
    )


@pytest.mark.parametrize(
    ("subtheme_id", "spec"),
    [(2, SurveySpec()), (1, SurveySpec(excluded_prefixes=("A",)))],
)
def test_taxonomy_or_spec_change_recomputes_all_groups(
    spark, store, scores, subtheme_id, spec
):
    listings = [listing("A", subtheme_id)]
    refresh(
        spark,
        StoredGroupScores(store, make_item_taxonomy(spark, listings), spec),
        [make_revision(1, 0, score100=80)],
    )
    rebuilt_history = make_item_history(
        spark,
        [result(score100=80), *PUBLISHED_ROWS[1:]],
        listings,
        grouped=True,
        spec=spec,
    )
    assert_same_rows(
        scores.table.read(), compute_group_subtheme_scores(rebuilt_history)
    )


def test_refresh_without_revisions_is_noop(spark, scores):
    assert refresh(spark, scores, []).isEmpty()
    assert scores.table.read().count() == 12

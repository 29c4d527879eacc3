"""Tests for disclosure detection and secondary suppression of withheld results, using hand-computed cases."""

from __future__ import annotations

import pytest

from tests.builders import frame, result
from tests.comparing import assert_same_rows, table_to_rows
from wavetally.operators.disclosure import (
    protect_withheld_results,
    find_withheld_score_disclosures,
)
from wavetally.queries import disclosure
from wavetally.schema import MEASURE_COLUMNS, RESULTS_SCHEMA


def make_cell(org1, org2, n_responses, score100=50, **values):
    return result(
        org1=org1, org2=org2, n_responses=n_responses, score100=score100, **values
    )


CELLS = [
    *[make_cell(1, 0, 40, 60), make_cell(1, 0, 39, 99)],
    *[
        make_cell(1, 1, 24),
        make_cell(1, 3, 6, 70),
        make_cell(1, 2, 6, 70),
        make_cell(1, 2, None, None),
        make_cell(1, 2, 3, segment="age=a"),
    ],
    *[make_cell(1, 4, 9999, 9999), make_cell(1, 5, 2, None)],
    *[make_cell(2, 0, 9, 80), make_cell(2, 1, 4, 80), make_cell(2, 2, None, None)],
    *[make_cell(3, 0, 30), make_cell(3, 1, 20), make_cell(3, 2, None, None)],
    *[make_cell(4, 0, 30), make_cell(4, 1, 25)],
    *[make_cell(5, 1, 5), make_cell(5, 2, None, None)],
]


def test_detects_disclosure_by_differencing_for_up_to_nine_respondents(spark):
    disclosures_df = find_withheld_score_disclosures(frame(spark, CELLS)).drop(
        "wave", "item"
    )
    assert_same_rows(
        disclosures_df,
        [(1, 4, 4, 2, 90.0, 9.5), (1, 5, 4, 2, 90.0, 9.5), (2, 2, 5, 1, 80.0, 1.3)],
    )


def test_suppresses_smallest_units_or_falls_back_to_total(spark):
    release_df = protect_withheld_results(frame(spark, CELLS))
    suppressed_df = release_df.where("is_suppressed")
    assert_same_rows(
        suppressed_df.select("org1", "org2", "segment"),
        [(1, 2, None), (1, 2, None), (2, 0, None)],
    )
    assert set(table_to_rows(suppressed_df.select(*MEASURE_COLUMNS))) == {
        (9999,) * len(MEASURE_COLUMNS)
    }
    unsuppressed_rows = [
        row
        for row in CELLS
        if (row["org1"], row["org2"]) not in ((1, 2), (2, 0)) or "segment" in row
    ]
    assert_same_rows(
        release_df.where("NOT is_suppressed").drop("is_suppressed"),
        frame(spark, unsuppressed_rows),
    )


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_release_has_no_disclosures_and_needs_no_further_suppression(
    spark, request, store, data
):
    disclosure.protect_withheld_results(
        spark, request.getfixturevalue(data), store.folder
    )
    release_df = store.read("release")
    assert release_df.columns == [*RESULTS_SCHEMA.names, "is_suppressed"]
    assert find_withheld_score_disclosures(release_df).isEmpty()
    assert protect_withheld_results(release_df).where("is_suppressed").isEmpty()

"""Tests for measure cleaning, level classification and data quality checks."""

from __future__ import annotations

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.builders import frame, listing, result, make_wave_series
from tests.comparing import assert_same_rows, table_to_rows
from wavetally.operators import cleaning, profiling, quality
from wavetally.plans.loading import quarantine_invalid_rows
from wavetally.schema import TAXONOMY_SCHEMA
from wavetally.spec import SurveySpec


def test_agree_is_rounded_half_to_even_before_missing_code_is_nulled(spark):
    rows = [
        result(agree=value)
        for value in (9999.0, 9998.6, 9998.0, 0.0, None, 67.6, 40.5, 41.5, -2.5)
    ]
    cleaned_df = cleaning.clean_measures(frame(spark, rows))
    assert [row.agree for row in cleaned_df.collect()] == [
        None,
        None,
        9998,
        0,
        None,
        68,
        40,
        42,
        -2,
    ]
    assert_same_rows(cleaning.clean_measures(cleaned_df), cleaned_df)


@pytest.mark.parametrize("value", [3e9, float("nan"), float("-inf")])
def test_measure_that_cannot_be_cast_to_int_raises(spark, value):
    with pytest.raises(SparkRuntimeException, match="agree does not fit an int"):
        cleaning.clean_measures(frame(spark, [result(agree=value)])).collect()


def test_string_measures_are_cast_and_cleaned(spark):
    df = frame(spark, [result()]).withColumns(
        {"score100": F.lit("67.6"), "n_responses": F.lit("9999")}
    )
    assert table_to_rows(
        cleaning.clean_measures(df).select("score100", "n_responses")
    ) == [(68, None)]


def test_missing_code_is_configurable_and_not_applied_to_key_columns(spark):
    df = frame(spark, [result(wave=9999, org1=-1, score100=9999, n_responses=-1)])
    cleaned_df = cleaning.clean_measures(df, SurveySpec(missing_code=-1))
    assert table_to_rows(
        cleaned_df.select("wave", "org1", "score100", "n_responses")
    ) == [(9999, -1, 9999, None)]


def test_level_is_derived_from_org_and_segment_columns(spark):
    expected = [
        (0, 0, None, "overall"),
        (0, 3, None, "other"),
        (0, 3, " ", "segment"),
        (5, 0, None, "agency"),
        (5, 3, None, "unit"),
        (5, 0, "", "agency_segment"),
    ]
    df = frame(
        spark,
        [
            result(org1=org1, org2=org2, segment=segment)
            for org1, org2, segment, _ in expected
        ],
    )
    assert_same_rows(
        cleaning.clean_measures(df).select("org1", "org2", "segment", "level"), expected
    )


def test_wave_with_only_detail_rows_makes_all_items_unstable(spark):
    def get_stable_flags(rows):
        return {
            row.is_stable
            for row in cleaning.overall_results(frame(spark, rows)).collect()
        }

    assert get_stable_flags(make_wave_series("A", [9999, None, 1, 2])) == {True}
    assert get_stable_flags(
        [*make_wave_series("A"), result(wave=2021, segment="age=a")]
    ) == {False}


def test_answer_counts_are_rounded_half_to_even_and_not_rescaled(spark):
    rows = [
        result(answers=[5, 15, 25, 25, 30], n_responses=10),
        result(pct_3=9999),
        result(n_responses=None),
    ]
    counts = cleaning.estimate_answer_counts(frame(spark, rows)).select(
        "counts", "n_estimated"
    )
    assert table_to_rows(counts) == [([0, 2, 2, 2, 3], 9)]


def test_quarantine_splits_rows_at_validation_bounds_without_data_loss(spark, store):
    valid_rows = [
        result(
            "edge",
            answers=[20, 20, 20, 20, 22],
            pct_neutral=19,
            score100=100,
            score5=1.0,
            n_responses=1,
        ),
        result("withheld", answers=[9999, 0, 0, 0, 0], pct_neutral=None, score5=9999.0),
    ]
    invalid_rows = [
        result("nan", score5=float("nan")),
        result("nobody", n_responses=0),
        result("answers", pct_1=17),
        *[result("shares", pct_neutral=22)] * 2,
        result("huge", answers=[2**31 - 1] * 5),
    ]
    quarantined_df = quarantine_invalid_rows(
        store, frame(spark, valid_rows + invalid_rows)
    )
    assert_same_rows(
        quarantined_df.select("item", *quality.VALIDATION_RULES),
        [
            ("nan", True, False, False),
            ("nobody", True, False, False),
            ("answers", False, True, False),
            *[("shares", False, False, True)] * 2,
            ("huge", True, True, False),
        ],
    )
    assert_same_rows(
        quarantined_df.drop(*quality.VALIDATION_RULES), frame(spark, invalid_rows)
    )
    assert_same_rows(store.read("valid_results"), frame(spark, valid_rows))


def test_duplicate_cells_distinguish_identical_from_conflicting_measures(spark):
    rows = [
        result("once"),
        result("copy", score100=None, footnote="differs"),
        result("copy", score100=9999),
        *[result("conflict", score100=40)] * 2,
        result("conflict", score100=60),
    ]
    duplicates_df = quality.find_duplicate_cells(frame(spark, rows)).drop(
        "wave", "org1", "org2", "segment"
    )
    assert_same_rows(
        duplicates_df, [("copy", 2, 1, None, None), ("conflict", 3, 2, 40, 60)]
    )


def test_taxonomy_audit_returns_first_matching_status(spark):
    statuses = ["unlisted", "unused", "unthemed", "moved", "reworded", "ok"]
    taxonomy_rows = [
        listing("unlisted", org1="07"),
        listing("unused", None),
        listing("unthemed", None),
        *(listing("moved", number, item_text=str(number)) for number in (1, 2)),
        *(listing("reworded", item_text=text) for text in ("one", "One")),
        *(listing("ok", item_text=text) for text in ("one", None)),
    ]
    results_df = frame(spark, [result(item) for item in statuses if item != "unused"])
    audit_df = quality.audit_taxonomy(
        results_df, frame(spark, taxonomy_rows, TAXONOMY_SCHEMA)
    )
    assert_same_rows(
        audit_df.select("item", "status"), [(status, status) for status in statuses]
    )


def test_profiling_empty_table_returns_zero_counts(spark):
    empty_df = frame(spark, [])
    profile = table_to_rows(
        profiling.profile_columns(empty_df.withColumn("it's a.b", F.lit("x")))
    )
    assert (profile[0], profile[-1]) == (
        (1, "wave", "int", 0, 0),
        (23, "it's a.b", "string", 0, 0),
    )
    assert table_to_rows(
        profiling.summarize_coverage(cleaning.overall_results(empty_df))
    ) == [(0, 0, 0)]
    assert quality.compute_missing_score_rates(empty_df).isEmpty()

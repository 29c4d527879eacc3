"""Tests for rankings, outliers, percentiles, distinct counts and segment differences."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.builders import frame, result
from tests.comparing import assert_matches_sql, assert_same_rows, table_to_rows, run_sql
from wavetally.operators import benchmarks, segments
from wavetally.queries.benchmarks import approx_group_counts, approx_score_percentiles
from wavetally.queries.benchmarks_sql import (
    EXACT_GROUP_COUNTS_SQL,
    UNIT_OUTLIERS_SQL,
    UNIT_RANKINGS_SQL,
)
from wavetally.queries.quality_sql import LEVEL
from wavetally.sources.publication import read_results


def make_agency_results(spark, *scores):
    rows = [
        result(org1=org1, org2=org2, score100=score)
        for org1, unit_scores in enumerate(scores, 1)
        for org2, score in enumerate(unit_scores, 1)
    ]
    return frame(spark, rows)


def test_ties_share_a_rank_and_leave_a_gap(spark):
    ranks = benchmarks.unit_rankings(
        make_agency_results(spark, [70, 70, 50], [60])
    ).drop("wave", "item", "org2")
    assert_same_rows(
        ranks,
        [*[(1, 70.0, 1, 3, 0.5)] * 2, (1, 50.0, 3, 3, 0.0), (2, 60.0, 1, 1, 0.25)],
    )


def test_outliers_are_strictly_outside_fences_and_require_five_units(spark):
    scores = make_agency_results(
        spark, [34, 50, 55, 60, 75], [35, 50, 55, 60, 76], [0, 50, 50, 50]
    )
    counts = (
        benchmarks.unit_outliers(scores)
        .groupBy("org1")
        .sum("n_compared", "n_low", "n_high")
    )
    assert_same_rows(counts, [(1, 5, 1, 0), (2, 5, 0, 1), (3, 0, 0, 0)])


@pytest.mark.parametrize(
    ("operator", "sql"),
    [
        (benchmarks.unit_rankings, UNIT_RANKINGS_SQL),
        (benchmarks.unit_outliers, UNIT_OUTLIERS_SQL),
    ],
    ids=["rankings", "outliers"],
)
def test_salting_skewed_agencies_preserves_results(spark, odd_dir, operator, sql):
    assert_matches_sql(
        operator(read_results(spark, odd_dir), part_rows=150), sql, odd_dir
    )


def test_segment_gaps_break_min_and_max_ties_by_segment_name(spark):
    df = frame(
        spark,
        [result(segment=segment) for segment in ("age=b", "age=a=x", "site=a", "age")],
    )
    assert table_to_rows(segments.compute_segment_gaps(df)) == [
        (0, 0, "age", 2019, "A", 2, "age=a=x", "age=a=x", 0.0)
    ]


@pytest.mark.parametrize(
    "sizes", [(30_000_100, 7_000_300, 11_000_700), (2_147_483_300, 1_999_999_900, 100)]
)
def test_proportional_segments_are_not_significant_at_large_sample_sizes(spark, sizes):
    rows = [
        result(segment=f"age={n}", answers=[7, 13, 21, 22, 37], n_responses=n)
        for n in sizes
    ]
    conflicting_rows = [result(segment="age=x", n_responses=n) for n in (100, 200)]
    (row,) = segments.run_segment_difference_tests(
        frame(spark, rows * 2 + conflicting_rows)
    ).collect()
    assert (row.n_segments, row.dof, row.significant) == (3, 8, False)
    assert (row.chi2, row.p_value) == pytest.approx((0, 1), abs=1e-12)


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_approx_percentiles_match_nearest_rank_percentiles(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sql = f"SELECT wave, item, {LEVEL}, list(score100) FROM survey_results WHERE score100 <> 9999 GROUP BY ALL"
    expected = [
        (
            *key,
            len(scores),
            *(
                sorted(scores)[-(-p * len(scores) // 100) - 1]
                for p in benchmarks.PERCENTILES
            ),
        )
        for *key, scores in table_to_rows(run_sql(sql, data_dir))
    ]
    assert_same_rows(approx_score_percentiles(spark, data_dir), expected)


@pytest.mark.parametrize("data", ["medium_dir", "odd_dir"])
def test_approx_group_counts_are_close_to_exact_counts(spark, request, data):
    data_dir = request.getfixturevalue(data)
    estimated = {
        row[:3]: row[3] for row in table_to_rows(approx_group_counts(spark, data_dir))
    }
    exact = {
        row[:3]: row[3]
        for row in table_to_rows(run_sql(EXACT_GROUP_COUNTS_SQL, data_dir))
    }
    assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_group_counts_stay_accurate_when_cardinality_exceeds_sketch_size(spark):
    key_exprs = (
        "2019 + id % 2 AS wave",
        "'A' AS item",
        "id div 4 AS org1",
        "0 AS org2",
        "NULL AS segment",
    )
    counts = benchmarks.estimate_scored_group_counts(
        spark.range(800_000).selectExpr(*key_exprs, "50 AS score100")
    )
    np.testing.assert_allclose(
        [row.n_groups for row in counts.collect()], [200_000] * 4, rtol=0.05
    )


@pytest.mark.parametrize("n_groups", [3_000, 100_000])
def test_group_counts_ignore_duplicates_order_and_partitioning(spark, n_groups):
    key_exprs = (
        "2019 + id % 2 AS wave",
        "string(id % 3) AS item",
        "id div 6 AS org1",
        "0 AS org2",
        "NULL AS segment",
    )
    base_df = spark.range(6 * n_groups).selectExpr(*key_exprs, "50 AS score100")
    duplicated_df = (
        base_df.union(base_df)
        .repartition(5)
        .sortWithinPartitions("item", "org1", ascending=False)
    )
    base_counts, duplicated_counts = (
        benchmarks.estimate_scored_group_counts(df).drop("n_rows").collect()
        for df in (base_df, duplicated_df)
    )
    assert_same_rows(base_counts, duplicated_counts)
    np.testing.assert_allclose(
        [row.n_groups for row in base_counts], [n_groups] * 10, rtol=0.03
    )


def test_segment_tests_scale_partitions_with_row_count_and_shuffle_once(
    spark, monkeypatch, capsys
):
    monkeypatch.setattr(segments, "ROWS_PER_TASK", 100)
    rows = [
        result(org1=org1, segment=f"age={band}")
        for org1 in range(1000)
        for band in range(3)
    ]
    tests_df = segments.run_segment_difference_tests(frame(spark, rows))
    tests_df.explain()
    _, pre_shuffle_plan = capsys.readouterr().out.split("Exchange")
    assert "Aggregate" not in pre_shuffle_plan
    partition_sizes = [
        size
        for _, size in tests_df.groupBy(F.spark_partition_id())
        .sum("n_segments")
        .collect()
    ]
    assert sum(partition_sizes) == 3000 and max(partition_sizes) < 200

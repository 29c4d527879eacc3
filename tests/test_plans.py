"""Tests for the physical plan properties that queries need in order to scale."""

from __future__ import annotations

import re
from unittest.mock import Mock

import pytest

from tests.builders import (
    frame,
    make_item_history,
    result,
    make_revision,
    make_wave_series,
)
from tests.comparing import assert_same_rows
from wavetally import bounds
from wavetally.bounds import broadcast_if_small
from wavetally.operators import cleaning, panel
from wavetally.operators.joins import prefilter_with_bloom
from wavetally.plans.revising import RevisedResults
from wavetally.queries import benchmarks, groups, quality, reports, tables
from wavetally.schema import REVISIONS_SCHEMA


@pytest.fixture
def plan_of(capsys, set_conf):
    """Return a function that captures a physical plan, with auto-broadcast disabled to simulate large inputs."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.maxMetadataStringLength", 1000)

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def find_result_scans(plan):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "survey_results" in line
    ]


def find_scan_ancestors(plan, directory):
    """Yield the chain of operators from the plan root to each file scan of ``directory``."""
    ancestors = {}
    for line in plan.splitlines():
        depth = re.match(r"[ :+-]*", line).end()
        ancestors = {
            level: operator for level, operator in ancestors.items() if level < depth
        } | {depth: line}
        if "FileScan" in line and directory in line:
            yield " ".join(ancestors.values())


def count_group_shuffles(plan):
    return len(re.findall(r"Exchange hashpartitioning\(org1", plan))


@pytest.mark.parametrize(
    ("max_bytes", "join"), [(100_000, "BroadcastHashJoin"), (50_000, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, plan_of, max_bytes, join):
    lookup_df = spark.range(10).selectExpr("id", "repeat('x', 6000) AS wording")
    assert join in plan_of(
        spark.range(100).join(broadcast_if_small(lookup_df, max_bytes), "id")
    )


def test_skew_join_is_used_when_lookup_is_too_large_to_broadcast(
    spark, plan_of, set_conf
):
    set_conf("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    set_conf("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    skewed_df = spark.range(60_000).selectExpr(
        "if(id % 10 > 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = spark.range(5_000).selectExpr("id % 1000 AS key").groupBy("key").count()
    joined_df = skewed_df.join(
        broadcast_if_small(lookup_df, max_bytes=0), "key", "left"
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


def test_bloom_prefilter_keeps_all_matches_without_shuffle(spark, store, plan_of):
    source_df = store.keep(
        "many",
        spark.range(50_000).selectExpr("id", "if(id % 3 = 0, NULL, 'a') AS segment"),
    )
    keys_df = spark.range(0, 50_000, 50).selectExpr(
        "int(id) AS id", "if(id % 3 = 0, NULL, 'a') AS segment"
    )
    filtered_df = prefilter_with_bloom(source_df, keys_df, 1000)
    assert_same_rows(filtered_df.where("id % 50 = 0"), source_df.where("id % 50 = 0"))
    assert filtered_df.count() < 1500
    (operator_chain,) = find_scan_ancestors(plan_of(filtered_df), "many")
    assert "Exchange" not in operator_chain


def test_level_filter_is_pushed_down_to_scan(spark, small_dir, plan_of):
    (scan,) = find_result_scans(plan_of(tables.panel_items(spark, small_dir)))
    assert "EqualTo(org1,0), EqualTo(org2,0), IsNull(segment)" in scan


@pytest.mark.parametrize(
    ("query", "n_shuffles"),
    [
        (groups.group_score_vectors, 1),
        (groups.group_subtheme_scores, 2),
        (groups.group_wave_changes, 2),
        (groups.group_trend_slopes, 2),
    ],
)
def test_group_scores_scan_once_prune_columns_and_reuse_partitioning(
    spark, small_dir, plan_of, query, n_shuffles
):
    plan = plan_of(query(spark, small_dir))
    (scan,) = find_result_scans(plan)
    assert scan.endswith(
        "struct<wave:int,item:string,org1:bigint,org2:bigint,segment:string,score100:int>"
    )
    assert count_group_shuffles(plan) == n_shuffles


@pytest.mark.parametrize(
    "query",
    [
        quality.coverage_summary,
        quality.missing_score_rates,
        reports.significance_report,
        groups.group_item_correlations,
        groups.group_shift_tests,
        groups.group_largest_declines,
        groups.group_response_drilldown,
        benchmarks.unit_rankings,
        benchmarks.unit_outliers,
        benchmarks.segment_gaps,
        benchmarks.segment_difference_tests,
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_collect_aggregates(
    spark, small_dir, plan_of, query
):
    plan = plan_of(query(spark, small_dir))
    assert not re.search(
        "Python|MapInArrow|CartesianProduct|BroadcastNestedLoopJoin|collect_(list|set)",
        plan,
    )


def test_rankings_aggregate_once_and_broadcast_histogram_if_small(
    spark, small_dir, plan_of, monkeypatch
):
    unit_scores_spy = Mock(wraps=cleaning.unit_scores)
    monkeypatch.setattr("wavetally.operators.benchmarks.unit_scores", unit_scores_spy)
    plan = plan_of(benchmarks.unit_rankings(spark, small_dir))
    assert unit_scores_spy.call_count == 1 and not find_result_scans(plan)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    monkeypatch.setattr(bounds, "MAX_BROADCAST_BYTES", 0)
    assert "BroadcastHashJoin" not in plan_of(
        benchmarks.unit_rankings(spark, small_dir)
    )


@pytest.mark.parametrize(
    ("max_bytes", "n_filtered_shuffles"), [(100_000, 0), (1_000, 1)]
)
def test_reading_revised_results_does_not_shuffle_unrevised_groups(
    spark, store, plan_of, monkeypatch, max_bytes, n_filtered_shuffles
):
    monkeypatch.setattr(bounds, "MAX_BROADCAST_BYTES", max_bytes)
    table = RevisedResults(store)
    table.publish(
        frame(
            spark,
            [result(str(item), org1=org1) for org1 in range(3) for item in range(60)],
        )
    )
    table.merge(
        frame(
            spark,
            [
                make_revision(item, 0, True, item=str(item), org1=1)
                for item in range(50)
            ],
            REVISIONS_SCHEMA,
        )
    )
    assert_same_rows(table.read().groupBy("org1").count(), [(0, 60), (1, 10), (2, 60)])

    operator_chains = list(find_scan_ancestors(plan_of(table.read()), "v0000000001"))
    shuffled_chains = [
        chain for chain in operator_chains if "Exchange hashpartitioning" in chain
    ]
    assert (len(operator_chains), len(shuffled_chains)) == (
        1 + n_filtered_shuffles,
        n_filtered_shuffles,
    )
    assert all(
        re.search("Exchange hashpartitioning.*BroadcastHashJoin.*LeftSemi", chain)
        for chain in shuffled_chains
    )


def test_many_unexpected_waves_are_counted_without_widening_history_schema(spark):
    extra_wave_rows = [result("stray", wave, org1=1) for wave in range(3000, 5000)]
    clean_history, noisy_history = (
        make_item_history(spark, rows, grouped=True)
        for rows in (make_wave_series("A"), make_wave_series("A") + extra_wave_rows)
    )
    assert noisy_history.frame.columns == clean_history.frame.columns
    flags_df = panel.get_panel_items(noisy_history).select(
        "item", "n_waves", "n_scored_rows", "is_stable", "in_panel"
    )
    assert_same_rows(
        flags_df, [("A", 4, 4, False, False), ("stray", 2000, 2000, False, False)]
    )
    coverage_df = panel.compute_group_coverage(noisy_history).drop("org2", "segment")
    assert_same_rows(coverage_df, [(0, 4, 4, 1, 1, 0, 0), (1, 2000, 2000, 1, 1, 0, 0)])

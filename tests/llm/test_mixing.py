"""Tests for Poisson resampling: sampling rates, copy count distribution and shuffle order."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_same_rows, table_to_rows
from tests.llm.corpora import documents, make_edge_case_rows, with_clashing_columns
from wavetally.llm.mixing import (
    COPIES_PER_TASK,
    mix_sources,
    poisson_distribution,
    compute_source_rates,
)


def poisson_pmf(rate, count):
    return math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))


@pytest.fixture
def skewed(spark):
    source_expr = (
        "case when id % 10 < 7 then 'web' when id % 10 < 9 then 'books' end as source"
    )
    return spark.range(0, 30_000, numPartitions=4).selectExpr(
        "id as doc_id", "'ten bytes.' as text", source_expr
    )


@pytest.mark.parametrize("rate", [1e-6, 0.3, 1, 40, 1e6])
def test_poisson_distribution_matches_reference_cdf(rate):
    min_count, cdf = poisson_distribution(rate)
    expected = np.cumsum(
        [poisson_pmf(rate, min_count + offset) for offset in range(len(cdf))]
    )
    np.testing.assert_allclose(cdf, expected, atol=1e-8)


def test_source_rates_match_hand_computed_values(spark):
    docs = documents(
        spark,
        [(1, "x" * 90, "a"), (2, "x" * 10, "b"), (3, None, "b"), (4, "", "hollow")],
    )
    empty_source_row = ("hollow", 0, 0.0, 0.0)
    assert_same_rows(
        compute_source_rates(docs),
        [("a", 90, 0.75, 75 / 90), ("b", 10, 0.25, 2.5), empty_source_row],
    )
    weighted_rates_df = compute_source_rates(
        docs, {"b": 3, "hollow": 1, "absent": 1}, epochs=2
    )
    assert_same_rows(
        weighted_rates_df, [("a", 90, 0.0, 0.0), ("b", 10, 1.0, 20.0), empty_source_row]
    )
    with pytest.raises(ValueError, match="negative"):
        compute_source_rates(docs, {"a": -1})


def test_mix_matches_target_weights_and_poisson_counts(skewed):
    weights = {"web": 0.2, "books": 0.5, None: 0.3}
    mixed_rows = mix_sources(skewed, compute_source_rates(skewed, weights)).collect()
    for source, n_rows in Counter(row.source for row in mixed_rows).items():
        assert n_rows == pytest.approx(30_000 * weights[source], rel=0.04)
    copy_counts = Counter(row.doc_id for row in mixed_rows if row.source == "books")
    assert all(
        row.copy < row.n_copies == copy_counts[row.doc_id]
        for row in mixed_rows
        if row.source == "books"
    )
    histogram = Counter(copy_counts.values()) | Counter({0: 6000 - len(copy_counts)})
    for count in range(7):
        assert histogram[count] / 6000 == pytest.approx(
            poisson_pmf(2.5, count), abs=0.02
        )


def test_shuffle_order_is_global_and_depends_only_on_seed(skewed, set_conf):
    rates_df = compute_source_rates(skewed)
    mixed_table = mix_sources(skewed, rates_df).toArrow()
    assert mixed_table["shuffle_key"].to_pylist() == sorted(
        mixed_table["shuffle_key"].to_pylist()
    )
    assert (
        abs(np.corrcoef(mixed_table["doc_id"], np.arange(len(mixed_table)))[0, 1])
        < 0.03
    )
    set_conf("spark.sql.shuffle.partitions", 3)
    assert table_to_rows(mix_sources(skewed.repartition(7), rates_df)) == table_to_rows(
        mixed_table
    )
    assert table_to_rows(mix_sources(skewed, rates_df, seed=1)) != table_to_rows(
        mixed_table
    )


def test_small_source_with_large_weight_is_fully_upsampled(spark):
    docs = documents(
        spark,
        [(0, "t", "tiny"), *((doc_id, "t", "large") for doc_id in range(1, 10_000))],
    )
    rates_df = compute_source_rates(docs, {"tiny": 1, "large": 1}, size=F.lit(1))
    copy_indices = [
        row.copy
        for row in mix_sources(docs, rates_df).where("source = 'tiny'").collect()
    ]
    assert (
        len(copy_indices) == pytest.approx(5000, rel=0.06)
        and len(copy_indices) > COPIES_PER_TASK
    )
    assert sorted(copy_indices) == list(range(len(copy_indices)))


def test_preserves_columns_of_edge_case_rows(spark):
    docs = with_clashing_columns(documents(spark, make_edge_case_rows()))
    rates_df = compute_source_rates(docs, epochs=25)
    assert set(table_to_rows(mix_sources(docs, rates_df, describe=False))) == set(
        table_to_rows(docs)
    )
    annotated_df = mix_sources(docs, rates_df)
    assert len(set(annotated_df.columns)) == len(annotated_df.columns)
    assert table_to_rows(annotated_df.select("rate", "`a.b`").distinct()) == [
        (25.0, "extra")
    ]

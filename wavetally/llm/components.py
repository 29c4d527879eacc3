"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its connected component.

    ``edges`` has two node columns, in either order. The number of iterations is O(log^2 n) in the component size.
    No step collects a node's adjacency list, so nodes can have any degree.
    """
    oriented_edges = materialize(_orient_edges(edges))
    while not _is_star_forest(oriented_edges):
        oriented_edges = materialize(_small_star(_large_star(oriented_edges)))
    return oriented_edges


def _orient_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.toDF("a", "b").where("a != b")
    return non_loop_edges.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    # Give this side its own shuffle so that AQE can split the skewed partition of a high-degree node.
    return (
        edges.groupBy(F.col("node").alias("centre"))
        .agg(F.min("root").alias("lowest"))
        .hint("rebalance")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = edges.join(
        _min_neighbours(edges), F.col("root") == F.col("centre"), "left"
    )
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    joined = edges.join(_min_neighbours(edges), F.col("node") == F.col("centre"))
    return _orient_edges(joined.select(F.explode(F.array("node", "root")), "lowest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: no node has more than one root, and no root points to another node."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) as (node, is_upper)"
    )
    degrees = endpoints.groupBy("node").agg(
        F.bool_or("is_upper").alias("has_root"), F.count("*").alias("degree")
    )
    return degrees.where("has_root and degree > 1").count() == 0

"""Exact top-k inner-product search over a forest of cover trees.

Vectors are partitioned into cells by nearest pivot. Each cell's query and data vectors are indexed in trees of bounded
size, so a skewed cell or a heavily duplicated vector just produces more trees. Each query tree first searches one data
tree in its own cell, which gives a lower bound on each query's k-th best score. It then searches the remaining data
trees, pruning those whose root upper bound is below the smallest of these lower bounds. Pruning depends on the data:
vectors spread uniformly over many dimensions allow little of it, and the search then costs as much as blocked matrix
multiplication.
"""

from __future__ import annotations

import math
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wavetally.bounds import broadcast_if_small
from wavetally.llm.cover_tree import (
    LEAF_SIZE,
    NO_SCORE,
    CoverTree,
    DualTreeSearch,
    greedy_net,
    score_upper_bounds,
)
from wavetally.llm.ragged import RaggedArray, concat_ranges
from wavetally.llm.slicing import iter_batch_slices
from wavetally.session import materialize, ensure_parallelism
from wavetally.tasks import Batches, map_batches, map_groups

# Pivots are chosen from a sample and only affect how vectors are grouped into trees. Fewer cells mean more trees each.
MAX_PIVOTS = 1024
_SAMPLES_PER_PIVOT = 16
_TREE_SCHEMA = (
    "is_query boolean, cell long, part long, n_vectors long, centre array<double>, radius double, "
    "centre_norm double, max_norm double, tree binary"
)
_FLOOR_SCHEMA = "number long, floors binary, n_known long, worst long"
_MATCH_SCHEMA = "query_tree long, position long, query_id long, vec_id long, score long"


def quantize(vector: Column, scale: int) -> Column:
    """Quantize each component ``x`` to ``floor(scale * x)``. Return null if any component is null or not finite."""
    doubles = vector.cast("array<double>")
    is_valid = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_valid, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    components_per_tree: int = 2**20,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` inner products.

    Both inputs must have ``vec_id`` and an integer ``vector``. A query never matches its own id. Ties are broken by
    smallest id, and a query with fewer than ``k`` candidates returns all of them. Each tree holds about
    ``components_per_tree`` components. Rows with a null id, vector or component are dropped, and shorter vectors are
    zero-padded. Rows with duplicate ids are treated as separate queries and candidates. Other columns are ignored.
    """
    if k < 1:
        raise ValueError(f"k must be positive, got {k}")
    rows = _filter_valid_vectors(queries, is_query=True).union(
        _filter_valid_vectors(data, is_query=False)
    )
    trees = materialize(
        _build_trees(
            materialize(ensure_parallelism(rows)), components_per_tree, leaf_size
        )
    )
    roots = trees.select(
        "is_query", F.struct(*trees.drop("tree").columns).alias("root")
    )
    pairs = _cross_join_trees(
        roots.where("is_query").select("root"),
        roots.where("not is_query").select("root"),
    )

    is_initial_pair = F.expr("group.cell = cell.cell and cell.part = 0")
    initial_matches = materialize(
        _search(
            pairs.where(is_initial_pair),
            trees.withColumn("floors", F.lit(None).cast("binary")),
            k,
        )
    )
    lower_bounds = materialize(
        map_groups(initial_matches, ["query_tree"], partial(_floors, k), _FLOOR_SCHEMA)
    )

    centre_product = F.expr(
        "aggregate(zip_with(group.centre, cell.centre, (a, b) -> a * b), 0d, (a, b) -> a + b)"
    )
    upper_bound = F.least(
        *score_upper_bounds(centre_product, F.col("group"), F.col("cell"))
    )
    remaining_pairs = pairs.where(~is_initial_pair).join(
        lower_bounds.drop("floors"), F.expr("group.number = number"), "left"
    )
    is_prunable = F.expr("n_known <=> group.n_vectors") & (upper_bound < F.col("worst"))
    remaining_matches = _search(
        remaining_pairs.where(~is_prunable),
        trees.join(lower_bounds, "number", "left"),
        k,
    )

    rank_window = Window.partitionBy("query_tree", "position").orderBy(
        F.desc("score"), "vec_id"
    )
    ranked = initial_matches.union(remaining_matches).withColumn(
        "rank", F.row_number().over(rank_window)
    )
    return ranked.where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame, is_query: bool) -> DataFrame:
    typed = vectors.selectExpr(
        f"{is_query} as is_query", "bigint(vec_id)", "cast(vector as array<long>)"
    )
    return typed.where("vec_id is not null and forall(vector, x -> x is not null)")


def _build_trees(
    rows: DataFrame, components_per_tree: int, leaf_size: int
) -> DataFrame:
    """Build the cover trees and return one row per tree, with a unique id (``number``) and root node metadata."""
    n_rows, dimension = rows.select(
        F.count("*"), F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()
    rows_per_tree = max(1, components_per_tree // dimension)
    n_pivots = min(MAX_PIVOTS, max(1, math.ceil(2 * n_rows / rows_per_tree)))
    sample = (
        rows.orderBy(F.xxhash64("vec_id"))
        .select("vector")
        .limit(_SAMPLES_PER_PIVOT * n_pivots)
        .toArrow()
    )
    points = (
        _to_matrix(sample["vector"], dimension).astype(float)
        if n_rows
        else np.zeros((1, dimension))
    )
    pivots = points[greedy_net(points, 0.0, n_pivots)[0]]

    def assign_cells(batches: Batches) -> Batches:
        for batch in iter_batch_slices(batches, "vector"):
            pivot_scores = (
                _to_matrix(batch["vector"], dimension) @ pivots.T
                - (pivots**2).sum(axis=1) / 2
            )
            yield batch.append_column("cell", pa.array(pivot_scores.argmax(axis=1)))

    assigned = materialize(
        map_batches(
            rows,
            assign_cells,
            "is_query boolean, vec_id long, vector array<long>, cell long",
        )
    )
    part_counts = assigned.groupBy("is_query", "cell").agg(
        F.ceil(F.count("*") / rows_per_tree).alias("n_parts")
    )
    salted = assigned.join(
        broadcast_if_small(materialize(part_counts)), ["is_query", "cell"]
    )
    salted = salted.withColumn(
        "part", F.pmod(F.xxhash64("vec_id", "vector"), "n_parts")
    )
    trees = map_groups(
        salted,
        ["is_query", "cell", "part"],
        partial(_build_tree, dimension, leaf_size),
        _TREE_SCHEMA,
    )
    return trees.withColumn(
        "number", F.expr(f"(part * {MAX_PIVOTS} + cell) * 2 + int(is_query)")
    )


def _to_matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    vectors = RaggedArray.of_list_column(column)
    matrix = np.zeros((len(vectors), dimension), np.int64)
    matrix.ravel()[
        concat_ranges(dimension * np.arange(len(vectors)), vectors.lengths)
    ] = vectors.values
    return matrix


def _build_tree(dimension: int, leaf_size: int, rows: pa.Table) -> pa.Table:
    vectors = _to_matrix(rows["vector"], dimension)
    tree = CoverTree.build(rows["vec_id"].to_numpy(), vectors, leaf_size)
    return pa.table(
        {
            **{name: rows[name][:1] for name in ("is_query", "cell", "part")},
            "n_vectors": [len(vectors)],
            "centre": [tree.vectors[0].astype(float)],
            **{
                name: [tree.nodes[name][0]]
                for name in ("radius", "centre_norm", "max_norm")
            },
            "tree": [tree.to_bytes()],
        }
    )


def _cross_join_trees(query_roots: DataFrame, data_roots: DataFrame) -> DataFrame:
    """Pair every query tree root (``group``) with every data tree root (``cell``)."""
    cell_ids = [row[0] for row in data_roots.select("root.cell").distinct().collect()]
    exploded_roots = query_roots.select(
        "root", F.explode(F.lit(cell_ids).cast("array<long>"))
    ).toDF("group", "visited")
    return exploded_roots.join(data_roots.toDF("cell"), F.expr("visited = cell.cell"))


def _search(pairs: DataFrame, trees: DataFrame, k: int) -> DataFrame:
    """Co-locate the query tree and data tree of each pair in one task and run the dual-tree search."""
    pair_ids = pairs.selectExpr(
        "group.number as query_tree", "cell.number as data_tree"
    )
    tree_keys = pair_ids.withColumn(
        "number", F.explode(F.array("query_tree", "data_tree"))
    )
    paired_trees = trees.select("number", "is_query", "tree", "floors").join(
        tree_keys.hint("shuffle_hash"), "number"
    )
    return map_groups(
        paired_trees,
        ["query_tree", "data_tree"],
        partial(_search_tree_pair, k),
        _MATCH_SCHEMA,
    )


def _search_tree_pair(k: int, pair: pa.Table) -> pa.Table:
    data_row, query_row = pair.sort_by("is_query").to_pylist()
    query_tree = CoverTree.from_bytes(query_row["tree"])
    data_tree = CoverTree.from_bytes(data_row["tree"])
    known_bounds = np.frombuffer(query_row["floors"] or b"", np.int64)
    lower_bounds = np.append(
        known_bounds, np.full(len(query_tree.ids) - len(known_bounds), NO_SCORE)
    )
    positions, ids, scores = DualTreeSearch(
        query_tree, data_tree, k, lower_bounds
    ).run()
    columns = [
        np.full(len(ids), query_row["number"]),
        positions,
        query_tree.ids[positions],
        ids,
        scores,
    ]
    return pa.table(columns, ["query_tree", "position", "query_id", "vec_id", "score"])


def _floors(k: int, matches: pa.Table) -> pa.Table:
    """Compute a query tree's lower bounds by position: each query's ``k``-th best score, or ``NO_SCORE`` if none."""
    positions = matches["position"].to_numpy()
    lower_bounds = np.full(positions.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(lower_bounds, positions, matches["score"].to_numpy())
    has_k_matches = np.bincount(positions) == k
    lower_bounds[~has_k_matches] = NO_SCORE
    summary = {
        "floors": [lower_bounds.tobytes()],
        "n_known": [has_k_matches.sum()],
        "worst": [lower_bounds.min()],
    }
    return pa.table({"number": matches["query_tree"][:1], **summary})

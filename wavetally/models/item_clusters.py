"""Cluster the items within each group by the correlation of their scores across waves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.models.batches import as_matrix
from wavetally.operators.correlations import build_score_vectors
from wavetally.operators.panel import ItemHistory
from wavetally.tasks import map_batches

_COMPARISON_DECIMALS = 9


def cluster_items(history: ItemHistory, min_correlation: float = 0.95) -> DataFrame:
    """Label each panel item with its cluster's lowest item code and the cluster size.

    Clusters are the connected components of the graph that links items correlated above ``min_correlation``.
    A group has at most one short series per questionnaire item, regardless of its number of input rows, so its
    components are computed exactly within a single task and item pairs are never shuffled.
    """
    group_keys = list(history.by)
    vectors = build_score_vectors(history)
    groups = vectors.groupBy(*group_keys).agg(
        F.sort_array(F.collect_list(F.struct("item", "scores"))).alias("series")
    )

    def cluster_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            items, scores = batch["series"].flatten().flatten()
            group_ids = pc.list_parent_indices(batch["series"]).to_numpy()
            labels = _find_connected_components(
                as_matrix(scores), group_ids, min_correlation
            )
            columns = {
                "item": items,
                "cluster_item": items.take(labels),
                "cluster_size": np.bincount(labels)[labels],
            }
            yield pa.record_batch(
                {name: batch[name].take(group_ids) for name in group_keys} | columns
            )

    schema = vectors.select(
        *group_keys,
        "item",
        F.col("item").alias("cluster_item"),
        F.expr("0L AS cluster_size"),
    ).schema
    return map_batches(
        groups.where("size(series) > 0"), cluster_batches, schema.toNullable()
    )


def _find_connected_components(
    series: np.ndarray, group_ids: np.ndarray, min_correlation: float
) -> np.ndarray:
    """Label each series with the lowest index in its connected component. Rows must be sorted by ``group_ids``."""
    centred = series.shape[1] * series - series.sum(axis=1, keepdims=True)
    norms = np.linalg.norm(centred, axis=1, keepdims=True)
    unit_vectors = np.divide(
        centred, norms, out=np.full_like(centred, np.nan), where=norms > 0
    )

    labels = np.arange(len(series))
    n_following = np.searchsorted(group_ids, group_ids, side="right") - 1 - labels
    for offset in range(1, n_following.max() + 1):
        rows = np.flatnonzero(n_following >= offset)
        r = np.einsum("ij,ij->i", unit_vectors[rows], unit_vectors[rows + offset])
        linked = rows[r.round(_COMPARISON_DECIMALS) > min_correlation]
        labels = _merge(labels, linked, linked + offset)
    return labels


def _merge(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Union the components of each edge ``(a, b)``: attach the higher root to the lower, then compress paths."""
    while (parents[a] != parents[b]).any():
        np.minimum.at(
            parents,
            np.maximum(parents[a], parents[b]),
            np.minimum(parents[a], parents[b]),
        )
        while ((grandparents := parents[parents]) != parents).any():
            parents = grandparents
    return parents

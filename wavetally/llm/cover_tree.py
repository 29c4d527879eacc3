"""Cover trees (Beygelzimer, Kakade and Langford, 2006) and dual-tree inner-product search (Curtin and Ram, 2014)."""

from __future__ import annotations

import io
from dataclasses import dataclass, fields
from typing import TypeVar

import numpy as np
from pyspark.sql import Column

from wavetally.llm.ragged import find_run_starts

Numbers = TypeVar("Numbers", np.ndarray, Column)

LEAF_SIZE = 384
# Sentinel score for an empty top-k slot.
NO_SCORE = np.iinfo(np.int64).min

_SCALE_RATIO = 1.3
_MAX_CHILDREN = 16
# Bounds are computed in floating point, so widen them by this relative margin to avoid pruning on rounding errors.
_ROUNDING_MARGIN = 1e-9
_NODE_DTYPE = np.dtype(
    [
        ("start", "i8"),
        ("stop", "i8"),
        ("first_child", "i8"),
        ("n_children", "i8"),
        ("radius", "f8"),
        ("centre_norm", "f8"),
        ("max_norm", "f8"),
    ]
)


@dataclass(frozen=True)
class CoverTree:
    """A cover tree over integer vectors. Each node spans a contiguous range of vectors, with the first as its centre.

    A node's radius covers all its vectors. The child centres form a greedy net seeded with the node's centre: they are
    further from each other than any vector is from its child centre. The net grows until its scale is 1.3 times finer
    than the node's. In high dimensions that would select nearly every vector, so it is also capped at 16 children.
    """

    ids: np.ndarray
    vectors: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(
        cls, ids: np.ndarray, vectors: np.ndarray, leaf_size: int = LEAF_SIZE
    ) -> CoverTree:
        """Build a tree from one or more vectors. A leaf exceeds ``leaf_size`` only if its vectors are identical."""
        points = vectors.astype(np.float64)
        order = np.argsort(ids, kind="stable")
        norms = np.linalg.norm(points, axis=1)
        centre_index = _euclidean_distances(points[order], points.mean(axis=0)).argmin()
        order[: centre_index + 1] = np.roll(order[: centre_index + 1], 1)
        spans, nodes = [(0, len(order))], []
        for start, stop in spans:
            members = order[start:stop]
            node_points = points[members]
            radius = _euclidean_distances(node_points, node_points[0]).max()
            node_stats, sizes = (radius, norms[members[0]], norms[members].max()), []
            if len(members) > leaf_size and radius > 0:
                n_children = min(_MAX_CHILDREN, len(members) // leaf_size + 2)
                _, labels = greedy_net(node_points, radius / _SCALE_RATIO, n_children)
                order[start:stop], sizes = members[
                    np.argsort(labels, kind="stable")
                ], np.bincount(labels // 2)
            nodes.append((start, stop, len(spans), len(sizes), *node_stats))
            spans.extend(
                (end - size, end)
                for end, size in zip(start + np.cumsum(sizes), sizes, strict=True)
            )
        storage_dtype = np.min_scalar_type(-int(np.abs(vectors).max(initial=0)) - 1)
        return cls(
            ids[order],
            vectors[order].astype(storage_dtype),
            np.array(nodes, _NODE_DTYPE),
        )

    def to_bytes(self) -> bytes:
        """Serialize the tree for transfer between tasks."""
        stream = io.BytesIO()
        for field in fields(self):
            np.save(stream, getattr(self, field.name))
        return stream.getvalue()

    @classmethod
    def from_bytes(cls, payload: bytes) -> CoverTree:
        """Deserialize a tree written by ``to_bytes``."""
        stream = io.BytesIO(payload)
        return cls(*(np.load(stream) for _ in fields(cls)))


def greedy_net(
    points: np.ndarray, scale: float, max_size: int
) -> tuple[list[int], np.ndarray]:
    """Select up to ``max_size`` centres by farthest-first traversal, until every point is within ``scale`` of one.

    The first point is the first centre. Returns the centres' indices and a label for each point: ``2 * i`` for the
    ``i``-th centre itself, and ``2 * i + 1`` for the other points nearest to it.
    """
    centres = [0]
    labels = np.ones(len(points), np.int64)
    min_distances = _euclidean_distances(points, points[0])
    while len(centres) < max_size and min_distances.max() > scale:
        centres.append(int(min_distances.argmax()))
        distances = _euclidean_distances(points, points[centres[-1]])
        # Spread ties across centres; otherwise equidistant points would be split off one at a time.
        closer = (distances < min_distances) | (
            (distances == min_distances) & (np.arange(len(points)) % len(centres) == 0)
        )
        labels[closer], min_distances[closer] = 2 * len(centres) - 1, distances[closer]
    labels[centres] -= 1
    return centres, labels


class DualTreeSearch:
    """Finds the top ``k`` data vectors by inner product for each query, excluding vectors with the query's id.

    Node pairs are traversed depth-first, most promising first. A pair is pruned if its upper bound, derived from the
    covering radii, is below the lowest ``k``-th score among the query node's queries. ``floors`` are per-query lower
    bounds known from other searches; scores below them are not returned.
    """

    def __init__(
        self,
        queries: CoverTree,
        data: CoverTree,
        k: int,
        floors: np.ndarray | None = None,
    ) -> None:
        self._queries = queries
        self._data = data
        self._k = k
        self._floors = (
            np.full(len(queries.ids), NO_SCORE) if floors is None else floors.copy()
        )
        self._scores = np.full((len(queries.ids), k), NO_SCORE)
        self._ids = np.zeros((len(queries.ids), k), np.int64)
        self.n_products = 0
        max_product = queries.nodes["max_norm"][0] * data.nodes["max_norm"][0]
        if max_product >= 2**62:
            raise OverflowError(
                "Inner products of these vectors may not fit in 64 bits"
            )
        # Floating point is much faster, and is exact as long as every partial sum is a representable integer.
        self._exact_type = (
            np.float32
            if max_product < 2**23
            else np.float64 if max_product < 2**52 else np.int64
        )

    def run(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query's position in its tree, the data vector's id and the score for each match."""
        stack = [(0, 0, np.inf)]
        while stack:
            query_index, data_index, bound = stack.pop()
            query_node = self._queries.nodes[query_index]
            data_node = self._data.nodes[data_index]
            if bound < self._floors[query_node["start"] : query_node["stop"]].min():
                continue
            if data_node["n_children"] and (
                data_node["radius"] >= query_node["radius"]
                or not query_node["n_children"]
            ):
                stack += self._bounded(
                    np.array([query_index]), _child_indices(data_node)
                )
            elif query_node["n_children"]:
                stack += self._bounded(
                    _child_indices(query_node), np.array([data_index])
                )
            else:
                self._score_leaves(query_node, data_node)
        positions, slots = np.nonzero(self._scores != NO_SCORE)
        return positions, self._ids[positions, slots], self._scores[positions, slots]

    def _bounded(
        self, query_indices: np.ndarray, data_indices: np.ndarray
    ) -> list[tuple[int, int, float]]:
        """Return the node pairs with their score upper bounds, sorted with the most promising last."""
        query_indices, data_indices = np.broadcast_arrays(query_indices, data_indices)
        query_nodes = self._queries.nodes[query_indices]
        data_nodes = self._data.nodes[data_indices]
        centre_products = np.vecdot(
            self._queries.vectors[query_nodes["start"]],
            self._data.vectors[data_nodes["start"]],
            dtype=float,
        )
        bounds = np.minimum(
            *score_upper_bounds(centre_products, query_nodes, data_nodes)
        )
        order = np.argsort(bounds + centre_products)
        return list(
            zip(query_indices[order], data_indices[order], bounds[order], strict=True)
        )

    def _score_leaves(self, query_node: np.void, data_node: np.void) -> None:
        rows = slice(query_node["start"], query_node["stop"])
        columns = np.arange(data_node["start"], data_node["stop"])
        columns = columns[np.argsort(self._data.ids[columns], kind="stable")]
        if data_node["radius"] == 0:
            # Identical vectors tie, so only the smallest ids can make the top k. Keep extras to allow for self-matches.
            columns = columns[
                : self._k + np.unique_counts(self._data.ids[columns]).counts.max()
            ]
        ids = self._data.ids[columns]
        vectors = self._data.vectors[columns].astype(self._exact_type)
        scores = (
            self._queries.vectors[rows].astype(self._exact_type) @ vectors.T
        ).astype(np.int64)
        self.n_products += scores.size
        scores[self._queries.ids[rows, None] == ids] = NO_SCORE
        is_candidate = scores >= self._floors[rows, None]
        if len(ids) > self._k and np.count_nonzero(is_candidate) > self._k * len(
            scores
        ):
            is_candidate &= (
                scores >= np.partition(scores, -self._k, axis=1)[:, -self._k, None]
            )
        query_offsets, data_offsets = np.nonzero(is_candidate)
        self._admit(
            query_node["start"] + query_offsets,
            ids[data_offsets],
            scores[query_offsets, data_offsets],
        )

    def _admit(
        self, positions: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge new matches into each query's top k, breaking ties by smaller id."""
        updated = positions[find_run_starts(positions)]
        positions = np.append(positions, np.repeat(updated, self._k))
        ids = np.append(ids, self._ids[updated])
        scores = np.append(scores, self._scores[updated])
        order = np.lexsort((ids, ~scores, positions))
        top_k = order[find_run_starts(positions[order])[:, None] + np.arange(self._k)]
        self._ids[updated], self._scores[updated] = ids[top_k], scores[top_k]
        self._floors[updated] = np.maximum(
            self._floors[updated], self._scores[updated, -1]
        )


def score_upper_bounds(
    centre_product: Numbers, query_node: Numbers, data_node: Numbers
) -> tuple[Numbers, Numbers]:
    """Return two upper bounds on the inner product of any query in ``query_node`` with any vector in ``data_node``.

    The nodes are NumPy records or Spark struct columns with ``radius``, ``centre_norm`` and ``max_norm`` fields.
    """
    scale = (query_node["centre_norm"] + query_node["radius"]) * (
        data_node["centre_norm"] + data_node["radius"]
    )
    radius_bound = (
        centre_product + scale - query_node["centre_norm"] * data_node["centre_norm"]
    )
    return (
        radius_bound + _ROUNDING_MARGIN * scale,
        query_node["max_norm"] * data_node["max_norm"] + _ROUNDING_MARGIN * scale,
    )


def _child_indices(node: np.void) -> np.ndarray:
    return node["first_child"] + np.arange(node["n_children"])


def _euclidean_distances(points: np.ndarray, origin: np.ndarray) -> np.ndarray:
    differences = points - origin
    return np.sqrt(np.einsum("ij,ij->i", differences, differences))

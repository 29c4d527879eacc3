"""Types of workplace: k-means over unit profiles, in a handful of passes.

One pass condenses all profiles into a few hundred weighted means. Restarts of k-means on these are free, and
the best one starts the passes over the full data close to their end. Unlike MLlib's sampling, the start
doesn't depend on how the rows are partitioned, so reruns on any cluster give the same types.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavetally.models.batches import (
    as_matrix,
    model_frame,
    squared_distances,
    sum_over_batches,
)
from wavetally.models.profiles import Profiles
from wavetally.schema import UNIT_WAVE_KEYS
from wavetally.tasks import map_batches

N_SEEDS = 512
N_RESTARTS = 20

# Profiles that lie closer together than this differ only by rounding.
_SAME_PROFILE_TOLERANCE = 1e-5


@dataclass(frozen=True)
class Clustering:
    """A profile belongs to the nearest of ``centers``; ``means`` and ``sizes`` describe these clusters."""

    centers: np.ndarray
    means: np.ndarray
    sizes: np.ndarray


def fit_clusters(
    profiles: Profiles, n_clusters: int = 5, tolerance: float = 0.02
) -> Clustering:
    """Refine clusters until at most ``tolerance`` of the profiles are nearer to another cluster's mean.

    Every pass that moves a profile lowers the sum of squares, so this always ends.
    """
    vectors = profiles.frame.select("scores")
    seeds = (
        vectors.distinct()
        .orderBy(F.xxhash64(F.col("scores").cast("array<float>")), "scores")
        .take(N_SEEDS)
    )
    if not seeds:
        nothing = np.empty((0, len(profiles.subthemes)))
        return Clustering(nothing, nothing, np.empty(0))
    condensed, _ = _run_assignment_pass(
        vectors, np.unique(np.round([row.scores for row in seeds], 4), axis=0)
    )
    filled = condensed.sizes > 0
    centers = _select_initial_centers(
        condensed.means[filled], condensed.sizes[filled], n_clusters
    )

    current, _ = _run_assignment_pass(vectors, centers)
    while True:
        centers = current.means.copy()
        if not current.sizes.all():
            farthest = (
                _assign_profiles(profiles, current)
                .orderBy(F.desc("distance"), *UNIT_WAVE_KEYS)
                .first()
            )
            centers[current.sizes.argmin()] = farthest.scores
            if farthest.distance < _SAME_PROFILE_TOLERANCE:
                centers = centers[current.sizes > 0]
        refined, n_moved = _run_assignment_pass(vectors, centers, current.centers)
        if current.sizes.all() and n_moved <= tolerance * current.sizes.sum():
            return current
        current = refined


def assign_clusters(profiles: Profiles, clustering: Clustering) -> DataFrame:
    """Each profile's ``cluster_id`` and its ``distance`` from that cluster's mean."""
    return _assign_profiles(profiles, clustering).drop("scores")


def compute_cluster_profiles(profiles: Profiles, clustering: Clustering) -> DataFrame:
    """The mean profile of each cluster, with one row per subtheme."""
    cluster_id = np.repeat(np.arange(len(clustering.sizes)), len(profiles.subthemes))
    columns = {
        "cluster_id": cluster_id,
        "n_profiles": clustering.sizes[cluster_id].astype(np.int64),
        "subtheme_id": np.tile(profiles.subthemes, len(clustering.sizes)).astype(
            np.int64
        ),
        "mean_score": clustering.means.ravel(),
    }
    schema = "cluster_id int, n_profiles bigint, subtheme_id bigint, mean_score double"
    return model_frame(profiles.frame.sparkSession, schema, columns)


def _find_nearest_centers(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return squared_distances(points, centers).argmin(axis=1)


def _sum_by_label(values: np.ndarray, labels: np.ndarray, n_labels: int) -> np.ndarray:
    return np.column_stack(
        [np.bincount(labels, column, n_labels) for column in values.T]
    )


def _run_assignment_pass(
    vectors: DataFrame, centers: np.ndarray, earlier_centers: np.ndarray | None = None
) -> tuple[Clustering, int]:
    """Assign all profiles to ``centers``, and count those that ``earlier_centers`` placed elsewhere."""

    def summarize(points: np.ndarray) -> np.ndarray:
        labels = _find_nearest_centers(points, centers)
        earlier = (
            labels
            if earlier_centers is None
            else _find_nearest_centers(points, earlier_centers)
        )
        values = np.column_stack([np.ones(len(points)), labels != earlier, points])
        return _sum_by_label(values, labels, len(centers))

    totals = sum_over_batches(vectors, (len(centers), centers.shape[1] + 2), summarize)
    sizes = totals[:, 0]
    means = np.divide(
        totals[:, 2:], sizes[:, None], out=centers.copy(), where=sizes[:, None] > 0
    )
    return Clustering(centers, means, sizes), int(totals[:, 1].sum())


def _select_initial_centers(
    points: np.ndarray, weights: np.ndarray, n_clusters: int
) -> np.ndarray:
    """The best of several weighted k-means++ runs, ordered from the lowest scores to the highest."""

    def costs(centers: np.ndarray) -> np.ndarray:
        return weights * np.square(points[:, None] - centers).sum(axis=2).min(axis=1)

    def run(random: np.random.Generator) -> np.ndarray:
        centers = points[random.choice(len(points), 1, p=weights / weights.sum())]
        while len(centers) < n_clusters and (cost := costs(centers)).any():
            centers = np.vstack(
                [centers, points[random.choice(len(points), p=cost / cost.sum())]]
            )
        while True:
            shares = weights * (
                _find_nearest_centers(points, centers)
                == np.arange(len(centers))[:, None]
            )
            sizes = shares.sum(axis=1, keepdims=True)
            means = np.divide(
                shares @ points, sizes, out=centers.copy(), where=sizes > 0
            )
            if costs(means).sum() >= costs(centers).sum():
                return centers
            centers = means

    runs = (run(np.random.default_rng(seed)) for seed in range(N_RESTARTS))
    best = min(runs, key=lambda centers: costs(centers).sum())
    return best[best.sum(axis=1).argsort(kind="stable")]


def _assign_profiles(profiles: Profiles, clustering: Clustering) -> DataFrame:
    centers = clustering.centers
    means = clustering.means

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch["scores"])
            labels = _find_nearest_centers(points, centers)
            labelled = batch.append_column("cluster_id", pa.array(labels, pa.int32()))
            yield labelled.append_column(
                "distance", pa.array(np.linalg.norm(points - means[labels], axis=1))
            )

    schema = "org1 bigint, org2 bigint, wave int, scores array<double>, cluster_id int, distance double"
    return map_batches(profiles.frame.select(*UNIT_WAVE_KEYS, "scores"), assign, schema)

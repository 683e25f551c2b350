"""K-means clustering on the three RFM scores.

Buyers with equal scores always share a cluster, so Spark first aggregates them into at most 125
weighted points. Clustering these loses no information and is cheap enough to run with many
initializations.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepline.functions.literals import create_literal_df
from keepline.functions.rules import SCORE_COLUMNS

NUM_INITIALIZATIONS = 50
CLUSTER_SCHEMA = "r_score int, f_score int, m_score int, cluster_no int, center_r double, center_f double, center_m double"


def _squared_distances(points: np.ndarray, centers: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centers[None, :, :]) ** 2).sum(axis=2)


def _init_centers(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centers using k-means++ (Arthur and Vassilvitskii, 2007)."""
    center_indices, sampling_weights = [], weights
    for _ in range(k):
        center_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[center_indices]
        ).min(axis=1)
    return points[center_indices]


def _run_lloyd(
    points: np.ndarray, weights: np.ndarray, centers: np.ndarray
) -> tuple[float, np.ndarray]:
    """Run Lloyd's algorithm to convergence and return the cost and each point's center."""
    cluster_ids = np.arange(len(centers))
    point_indices = np.arange(len(points))
    labels = _squared_distances(points, centers).argmin(axis=1)
    while True:
        centers = np.array(
            [
                np.average(points[labels == c], 0, weights[labels == c])
                for c in cluster_ids
            ]
        )
        distances = _squared_distances(points, centers)
        assigned_distances = distances[point_indices, labels]
        has_closer_center = distances.min(axis=1) < assigned_distances
        if not has_closer_center.any():
            return float(weights @ assigned_distances), centers[labels]
        labels = np.where(has_closer_center, distances.argmin(axis=1), labels)
        for empty_cluster in np.setdiff1d(cluster_ids, labels):
            can_reassign = np.bincount(labels)[labels] > 1
            labels[
                np.where(can_reassign, distances[point_indices, labels], -1).argmax()
            ] = empty_cluster


def cluster_buyers(buyers: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Return each buyer's scores, cluster and cluster center. Clusters are numbered by ascending center."""
    score_counts = sorted(buyers.groupBy(*SCORE_COLUMNS).count().collect())
    assignments = []
    if score_counts:
        weighted_points = np.array(score_counts, dtype=float)
        points = weighted_points[:, :-1]
        weights = weighted_points[:, -1]
        rng = np.random.default_rng(seed)
        k = min(num_clusters, len(points))
        runs = (
            _run_lloyd(points, weights, _init_centers(points, weights, k, rng))
            for _ in range(NUM_INITIALIZATIONS)
        )
        centers = [
            tuple(center) for center in min(runs, key=lambda run: run[0])[1].tolist()
        ]
        cluster_ids = {
            center: cluster_id
            for cluster_id, center in enumerate(sorted(set(centers)), start=1)
        }
        assignments = [
            (*row[:-1], cluster_ids[center], *center)
            for row, center in zip(score_counts, centers)
        ]

    lookup = create_literal_df(buyers.sparkSession, assignments, CLUSTER_SCHEMA)
    return buyers.join(F.broadcast(lookup), list(SCORE_COLUMNS), "left").select(
        "customer_id", *lookup.columns
    )

"""Naive single-machine reference implementations, used to verify the library's results."""

import numpy as np


def pairwise_auc(labels, scores) -> float:
    """Return the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    diffs = scores[labels == 1][:, None] - scores[labels == 0][None, :]
    return float(np.mean((diffs > 0) + 0.5 * (diffs == 0)))


def fit_balanced_logistic(
    features: np.ndarray, labels: np.ndarray, c: float
) -> np.ndarray:
    """Fit the intercept and L2-penalised coefficients using Newton's method."""
    design = np.column_stack([np.ones(len(labels)), features])
    weights = c * len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([0.0] + [1.0] * features.shape[1])
    params = np.zeros(design.shape[1])
    for _ in range(60):
        probs = 1 / (1 + np.exp(-design @ params))
        gradient = design.T @ (weights * (probs - labels)) + penalty @ params
        hessian = (design.T * (weights * probs * (1 - probs))) @ design + penalty
        params -= np.linalg.solve(hessian, gradient)
    return params


def standardise(points: np.ndarray) -> np.ndarray:
    stddevs = points.std(axis=0)
    return (points - points.mean(axis=0)) / np.where(stddevs > 0, stddevs, 1)


def assign_nearest_centroid(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    """Assign each point to the cluster with the nearest centroid."""
    cluster_ids = np.unique(clusters)
    centroids = np.array(
        [points[clusters == cluster_id].mean(axis=0) for cluster_id in cluster_ids]
    )
    return cluster_ids[
        ((points[:, None] - centroids[None]) ** 2).sum(axis=2).argmin(axis=1)
    ]


def run_lloyd(points: np.ndarray, clusters: np.ndarray) -> np.ndarray:
    while ((reassigned := assign_nearest_centroid(points, clusters)) != clusters).any():
        clusters = reassigned
    return clusters


def inertia(points: np.ndarray, clusters: np.ndarray) -> float:
    groups = (points[clusters == cluster_id] for cluster_id in np.unique(clusters))
    return float(sum(((group - group.mean(axis=0)) ** 2).sum() for group in groups))


def min_inertia(points: np.ndarray, k: int, n_init: int = 40) -> float:
    """Return the lowest inertia over `n_init` k-means runs with k-means++ initialisation."""
    rng = np.random.default_rng(0)

    def init_clusters() -> np.ndarray:
        distances = ((points - points[rng.integers(len(points))]) ** 2).sum(axis=1)[
            None
        ]
        for _ in range(k - 1):
            min_distances = distances.min(axis=0)
            centroid = points[
                rng.choice(len(points), p=min_distances / min_distances.sum())
            ]
            distances = np.vstack([distances, ((points - centroid) ** 2).sum(axis=1)])
        return distances.argmin(axis=0)

    return min(
        inertia(points, run_lloyd(points, init_clusters())) for _ in range(n_init)
    )

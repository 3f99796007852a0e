"""Individual k-means runs on bounded input. Each produces candidate centres that are later evaluated on all points."""

import math

import numpy as np

from gatelens.models.cells import Cells, squared_distances

_SEED_TRIALS = 4


def cluster_cells(cells: Cells, clusters: int, rng: np.random.Generator) -> np.ndarray:
    """Run k-means once on weighted cells, with k-means++ initialisation, until the inertia stops decreasing."""
    centres = _init_kmeans_plus_plus(cells.positions, cells.weights, clusters, rng)
    inertia = math.inf
    while True:
        weights, offset_sums, new_inertia = _compute_cluster_stats(
            cells.positions, cells.weights, centres
        )
        if not new_inertia < inertia:
            return centres
        centres = centres + offset_sums / np.maximum(weights, 1)
        inertia = new_inertia


class MiniBatchKMeansRun:
    """A mini-batch k-means run initialised from weighted cells. Each centre is the running mean of its assigned points.

    ``idle`` counts consecutive batches with no improvement on the lowest smoothed cost.
    """

    def __init__(self, cells: Cells, clusters: int, rng: np.random.Generator) -> None:
        self.centres = _init_kmeans_plus_plus(
            cells.positions, cells.weights, clusters, rng
        )
        self.idle = 0
        self._absorbed = np.zeros((len(self.centres), 1))
        self._costs: list[float] = []

    def learn(self, batch: np.ndarray) -> None:
        """Update the centres with a batch of points."""
        counts, offset_sums, inertia = _compute_cluster_stats(
            batch, np.ones(len(batch)), self.centres
        )
        self._absorbed += counts
        self.centres = self.centres + offset_sums / np.maximum(self._absorbed, 1)
        cost = inertia / len(batch)
        if self._costs:
            cost = 0.9 * self._costs[-1] + 0.1 * cost
            # Without a tolerance, the moving average decaying after one bad batch would keep counting as improvement.
            self.idle = (
                0
                if cost < min(self._costs) - 1e-4 * max(self._costs)
                else self.idle + 1
            )
        self._costs.append(cost)


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with greedy k-means++.

    Each step samples a few candidates by weighted squared distance and keeps the one that reduces inertia the most.
    """
    centre_indices = [rng.choice(len(points), p=weights / weights.sum())]
    min_sq_dists = squared_distances(points, points[centre_indices])
    while len(centre_indices) < clusters and min_sq_dists.any():
        cost = weights * min_sq_dists[:, 0]
        candidates = rng.choice(len(points), _SEED_TRIALS, p=cost / cost.sum())
        candidate_sq_dists = np.minimum(
            min_sq_dists, squared_distances(points, points[candidates])
        )
        best = np.argmin(weights @ candidate_sq_dists)
        centre_indices.append(candidates[best])
        min_sq_dists = candidate_sq_dists[:, [best]]
    return points[centre_indices]


def _compute_cluster_stats(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return each cluster's total weight and weighted sum of offsets from its centre, plus the overall inertia."""
    sq_dists = squared_distances(points, centres)
    labels = sq_dists.argmin(axis=1)
    membership = np.eye(len(centres))[labels].T * weights
    return (
        membership.sum(axis=1, keepdims=True),
        membership @ (points - centres[labels]),
        weights @ sq_dists.min(axis=1),
    )

"""K-means clustering of standardized scores.

Several initializations are evaluated on a bounded-size histogram built in a single pass. The best
one is then refined on the exact scores, one pass per iteration, until the centroids converge.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Histogram bins per standard deviation, and its range in standard deviations on either side of the mean.
STEPS_PER_DEVIATION = 20
MAX_DEVIATIONS = 6
N_STARTS = 8
# The centroids have converged once no coordinate changes by more than this.
TOLERANCE = 1e-4


def assign_cluster(centroids: np.ndarray, score_cols: Sequence[str]) -> Column:
    """Return the 1-based index of the centroid nearest to each row's scores."""
    distance_exprs = [
        " + ".join(
            f"pow({name} - {float(coord)!r}D, 2)"
            for name, coord in zip(score_cols, centroid)
        )
        for centroid in centroids
    ]
    distances = F.expr(f"array({', '.join(distance_exprs)})")
    return F.array_position(distances, F.array_min(distances)).cast("int")


def fit_centroids(
    df: DataFrame, score_cols: Sequence[str], n_clusters: int
) -> np.ndarray:
    """Fit centroids, sorted ascending. Returns fewer than ``n_clusters`` if there are too few distinct scores."""
    bin_exprs = [
        f"least(greatest({name}, -{MAX_DEVIATIONS}), {MAX_DEVIATIONS}) * {STEPS_PER_DEVIATION}"
        for name in score_cols
    ]
    histogram = _compute_group_means(
        df, score_cols, *map(F.rint, map(F.expr, bin_exprs))
    )
    if not len(histogram):
        return np.zeros((1, len(score_cols)))
    runs = [
        _cluster_histogram(histogram[:, :-1], histogram[:, -1], n_clusters, seed)
        for seed in range(N_STARTS)
    ]
    _, initial_centroids = min(runs, key=lambda run: round(run[0], 9))
    return _iterate_until_converged(
        initial_centroids,
        lambda centroids: _compute_group_means(
            df, score_cols, assign_cluster(centroids, score_cols)
        )[:, :-1],
    )


def _compute_group_means(
    df: DataFrame, score_cols: Sequence[str], *group_cols: Column
) -> np.ndarray:
    """Return each group's mean scores followed by its row count, sorted ascending."""
    groups = (
        df.groupBy(*group_cols).agg(*map(F.avg, score_cols), F.count("*")).collect()
    )
    return np.array(sorted(group[len(group_cols) :] for group in groups))


def _iterate_until_converged(
    centroids: np.ndarray, update: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Run Lloyd's algorithm to convergence. It terminates because every centroid move reduces the squared error."""
    while True:
        centroids, prev_centroids = update(centroids), centroids
        if (
            centroids.shape == prev_centroids.shape
            and np.abs(centroids - prev_centroids).max() <= TOLERANCE
        ):
            return centroids


def _cluster_histogram(
    points: np.ndarray, weights: np.ndarray, n_clusters: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means from one k-means++ initialization and return the mean squared distance and centroids."""

    def squared_distances(centroids: np.ndarray) -> np.ndarray:
        return sum(
            (coords[:, None] - centroid_coords) ** 2
            for coords, centroid_coords in zip(points.T, centroids.T)
        )

    def update_centroids(centroids: np.ndarray) -> np.ndarray:
        labels = squared_distances(centroids).argmin(axis=1)
        sizes = np.bincount(labels, weights)
        sums = np.column_stack(
            [np.bincount(labels, weights * coords) for coords in points.T]
        )
        return sums[sizes > 0] / sizes[sizes > 0, None]

    rng = np.random.default_rng(seed)
    initial_indices = []
    sampling_weights = weights
    while len(initial_indices) < min(n_clusters, len(points)):
        initial_indices.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * squared_distances(points[initial_indices]).min(
            axis=1
        )
    centroids = _iterate_until_converged(points[initial_indices], update_centroids)
    return (
        np.average(squared_distances(centroids).min(axis=1), weights=weights),
        centroids,
    )

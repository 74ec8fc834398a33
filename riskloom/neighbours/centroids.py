"""Centroids of an inverted-file (IVF) index, fitted on a bounded sample and used by tasks to select inverted lists."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from riskloom.neighbours.cells import Cells, approximate_median
from riskloom.neighbours.distances import Euclidean, CoordinateFrame, Minkowski

LLOYD_STEPS = 5
# k-means runs separately on sample cells with about this many centroids each, so runtime is linear in the centroid count.
CENTROID_BATCH_SIZE = 256
# Number of point-centroid pairs compared per batch.
COMPARISON_BATCH_SIZE = 1 << 19


@dataclass
class Centroids:
    """IVF centroids, ordered so that nearby lists have nearby IDs.

    During assignment, missing features are filled with ``absent``, a sentinel one interdecile range below the first
    decile. Where the feature matters, such points get their own lists, whose centroids are also missing it.
    """

    placed: np.ndarray
    points: np.ndarray
    absent: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_lists: int) -> "Centroids":
        """Fit approximately ``n_lists`` centroids with Lloyd's k-means.

        The sample is deduplicated first so that repeated points cannot attract all the centroids.
        """
        low, high = _interdecile_range(sample)
        fill_values = low - (high - low)
        filled = np.clip(np.where(np.isnan(sample), fill_values, sample), -1e100, 1e100)
        distinct = np.sort(np.unique(filled, axis=0, return_index=True)[1])
        filled = filled[distinct]
        sample = sample[distinct]
        list_size = max(1, len(distinct) // n_lists)
        cells = Cells.around(filled, list_size * CENTROID_BATCH_SIZE).locate(filled)
        labels = np.zeros(len(filled), int)
        for cell in np.unique(cells):
            labels[cells == cell] = cell * len(filled) + _fit_k_means(
                filled[cells == cell], list_size
            )
        labels = np.unique(labels, return_inverse=True)[1]

        means = _cluster_means(filled, labels)
        present_fraction = _cluster_means(~np.isnan(sample), labels)
        zero_filled_means = _cluster_means(
            np.where(np.isnan(sample), 0, filled), labels
        )
        points = zero_filled_means / np.where(
            present_fraction > 0.5, present_fraction, np.nan
        )
        tree = Cells.around(means, 8)
        order = np.argsort(tree.leaf_order()[tree.locate(means)], kind="stable")
        return cls(means[order], points[order], fill_values)

    def assign(self, points: np.ndarray) -> np.ndarray:
        """Return the inverted list ID of each point."""
        return _nearest(np.where(np.isnan(points), self.absent, points), self.placed)

    def gaps(
        self, queries: np.ndarray, distance: Minkowski
    ) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield ``(query slice, scores)`` batches, where a list's score increases with the distance to its centroid."""
        return _iter_centroid_distances(queries, self.points, distance.numeric)


def _interdecile_range(sample: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the 10th and 90th percentiles of each feature, or 0 for a feature that is entirely missing."""
    sorted_sample = np.sort(sample, axis=0)
    counts = np.count_nonzero(~np.isnan(sample), axis=0)
    return tuple(
        np.nan_to_num(sorted_sample[counts * decile // 10, np.arange(len(counts))])
        for decile in (1, 9)
    )


def _fit_k_means(points: np.ndarray, list_size: int) -> np.ndarray:
    centroids = points[::list_size]
    for _ in range(LLOYD_STEPS):
        labels = np.unique(_nearest(points, centroids), return_inverse=True)[1]
        centroids = _cluster_means(points, labels)
    return labels


def _cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return (
        np.column_stack([np.bincount(labels, column) for column in points.T])
        / np.bincount(labels)[:, None]
    )


def _nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    labels = np.zeros(len(points), np.int32)
    for rows, scores in _iter_centroid_distances(points, centroids, Euclidean()):
        labels[rows] = scores.argmin(axis=1)
    return labels


def _iter_centroid_distances(
    points: np.ndarray, centroids: np.ndarray, distance: Minkowski
) -> Iterator[tuple[slice, np.ndarray]]:
    axes = np.eye(points.shape[1])
    batch_size = max(1, COMPARISON_BATCH_SIZE // len(centroids))
    frame = CoordinateFrame(approximate_median(centroids), axes, axes[:, :0])
    queries = distance.operands(points, frame, as_queries=True)
    targets = distance.operands(centroids, frame, False)
    for start in range(0, len(points), batch_size):
        with np.errstate(all="ignore"):
            scores = distance.floor(queries[start : start + batch_size], targets)
        yield slice(start, start + batch_size), scores

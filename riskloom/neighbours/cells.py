"""A k-d tree that partitions space into cells and finds the cells that may contain a query's neighbours.

The search uses it at two levels: to partition a large table into regions for Spark to shuffle, and to prune most of
a region within a task.
"""

import io
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

SPREAD_SAMPLE_SIZE = 512


@dataclass
class Cells:
    """An array-backed k-d tree whose leaves are cells.

    Node i routes a point to ``child[i]`` if feature ``dimension[i]`` is at most ``threshold[i]``, and otherwise to
    ``child[i] + 1``. In a leaf, ``dimension`` is -1 and ``child`` is the cell ID. An infinite threshold splits off the
    points that are missing the feature. After ``measure``, ``span`` is the range of a node's points along its parent's
    split dimension, and ``has_item`` flags the features present in at least one of them.
    """

    dimension: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    span: np.ndarray | None = None
    has_item: np.ndarray | None = None

    @classmethod
    def around(cls, points: np.ndarray, cell_size: int) -> "Cells":
        """Build a tree by repeatedly splitting at the mean of the feature with the largest spread.

        Splitting stops when a cell has at most ``cell_size`` points or holds only duplicates of one point.
        """
        nodes = []
        node_rows = [np.arange(len(points))]
        n_cells = 0
        while len(nodes) < len(node_rows):
            rows, node_rows[len(nodes)] = node_rows[len(nodes)], None
            split = None
            if len(rows) > cell_size:
                sample_rows = rows[:: 1 + len(rows) // SPREAD_SAMPLE_SIZE]
                split = _find_widest_split(
                    points, sample_rows, rows
                ) or _find_widest_split(points, rows, rows)
            if split is None:
                nodes.append((-1, np.nan, n_cells))
                n_cells += 1
            else:
                nodes.append((*split, len(node_rows)))
                is_left = points[rows, split[0]] <= split[1]
                node_rows += [rows[is_left], rows[~is_left]]
        return cls(*map(np.array, zip(*nodes)))

    @property
    def count(self) -> int:
        return int(np.count_nonzero(self.dimension < 0))

    def leaf_order(self) -> np.ndarray:
        """Return each cell's left-to-right rank. The cells of any subtree are contiguous in this order."""
        leaves, stack = [], [0]
        while stack:
            node = stack.pop()
            if self.dimension[node] < 0:
                leaves.append(self.child[node])
            else:
                stack += [self.child[node] + 1, self.child[node]]
        return np.argsort(leaves)

    def to_bytes(self) -> bytes:
        arrays = {
            name: value for name, value in vars(self).items() if value is not None
        }
        np.savez(buffer := io.BytesIO(), **arrays)
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, data: bytes) -> "Cells":
        return cls(**np.load(io.BytesIO(data)))

    def locate(self, points: np.ndarray) -> np.ndarray:
        """Return the cell ID of each point."""
        node = np.zeros(len(points), dtype=np.int64)
        rows = np.arange(len(points))
        while len(rows := rows[self.dimension[node[rows]] >= 0]):
            current = node[rows]
            node[rows] = self.child[current] + ~(
                points[rows, self.dimension[current]] <= self.threshold[current]
            )
        return self.child[node]

    def measure(
        self, low: np.ndarray, high: np.ndarray, has_feature: np.ndarray
    ) -> None:
        """Record each cell's bounding box. A box is unbounded (NaN) along any feature with missing values."""
        leaf_cell = np.where(self.dimension < 0, self.child, 0)
        low = np.where(np.isnan(low), -np.inf, low)[leaf_cell]
        high = np.where(np.isnan(high), np.inf, high)[leaf_cell]
        self.has_item, self.span = has_feature[leaf_cell], np.zeros((len(leaf_cell), 2))
        for node in np.flatnonzero(self.dimension >= 0)[::-1]:
            pair = slice(self.child[node], self.child[node] + 2)
            low[node], high[node] = low[pair].min(axis=0), high[pair].max(axis=0)
            self.has_item[node] = self.has_item[pair].any(axis=0)
            self.span[pair, 0], self.span[pair, 1] = (
                low[pair, self.dimension[node]],
                high[pair, self.dimension[node]],
            )

    def reachable(
        self,
        queries: np.ndarray,
        max_box_distance: np.ndarray,
        power: float,
        required_feature: np.ndarray | None,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(cell ID, query rows, box distances)`` for the queries within ``max_box_distance`` of each cell.

        A box distance is the sum of the per-axis distances to the cell, each raised to ``power``. The caller may lower
        ``max_box_distance`` in place between cells. ``required_feature`` gives, for each query, the index of a feature
        that must be present in the cell.
        """

        def axis_distance(values, span):
            return np.fmax(np.fmax(span[0] - values, values - span[1]), 0) ** power

        stack = [(0, np.arange(len(queries)), np.zeros(len(queries)), {})]
        while stack:
            node, rows, box_distances, spans = stack.pop()
            in_range = box_distances <= max_box_distance[rows]
            if required_feature is not None:
                in_range &= self.has_item[node, required_feature[rows]]
            if not in_range.any():
                continue
            rows = rows[in_range]
            box_distances = box_distances[in_range]
            dimension = self.dimension[node]
            if dimension < 0:
                yield self.child[node], rows, box_distances
                continue
            values = queries[rows, dimension]
            previous_distance = (
                axis_distance(values, spans[dimension]) if dimension in spans else 0
            )
            for child in (self.child[node] + 1, self.child[node]):
                increment = np.fmax(
                    axis_distance(values, self.span[child]) - previous_distance, 0
                )
                stack.append(
                    (
                        child,
                        rows,
                        box_distances + increment,
                        spans | {dimension: self.span[child]},
                    )
                )


def _find_widest_split(
    points: np.ndarray, sample_rows: np.ndarray, rows: np.ndarray
) -> tuple[int, float] | None:
    """Choose a split dimension and threshold from a sample, or return None if all sampled points are identical."""
    sample = points[sample_rows]
    is_present = ~np.isnan(sample)
    low = np.fmin.reduce(sample)
    high = np.fmax.reduce(sample)
    is_splittable = (low < high) | (is_present.any(axis=0) & ~is_present.all(axis=0))
    if not is_splittable.any():
        return None
    mean = np.nansum(sample, axis=0) / np.maximum(is_present.sum(axis=0), 1)
    dimension = int(
        np.argmax(np.where(is_splittable, np.nansum((sample - mean) ** 2, axis=0), -1))
    )
    if np.isnan(points[rows, dimension]).any():
        return dimension, np.inf
    return dimension, (
        mean[dimension]
        if low[dimension] <= mean[dimension] < high[dimension]
        else low[dimension]
    )


def approximate_median(points: np.ndarray) -> np.ndarray:
    """Estimate each feature's median from a sample, using 0 for features missing from every sampled point."""
    sorted_sample = np.sort(points[:: 1 + len(points) // SPREAD_SAMPLE_SIZE], axis=0)
    if not len(sorted_sample):
        return np.zeros(points.shape[1])
    median_idx = np.count_nonzero(~np.isnan(sorted_sample), axis=0) // 2
    return np.nan_to_num(sorted_sample[median_idx, np.arange(points.shape[1])])

"""Distance metrics for task-level neighbour search.

Each metric has a cheap lower bound (``floor``) for whole blocks, which never exceeds the distance raised to ``power``
and so can prune pairs safely, and an ``exact`` distance for the few pairs that remain.
"""

from dataclasses import dataclass

import numpy as np

from riskloom.neighbours.cells import approximate_median

PCA_SAMPLE_SIZE = 2048
# The Euclidean lower bound keeps the principal axes that explain this fraction of the variance between nearby points.
RETAINED_VARIANCE_RATIO = 0.98


@dataclass(frozen=True)
class CoordinateFrame:
    """Coordinate system for lower bounds: an origin within the data to limit cancellation error, and optional axes."""

    centre: np.ndarray
    main_axes: np.ndarray | None = None
    minor_axes: np.ndarray | None = None


@dataclass(frozen=True)
class Minkowski:
    """Minkowski (Lp) distance with p = ``power``. A power of 1 gives Manhattan distance."""

    power: float

    @property
    def numeric(self) -> "Minkowski":
        """The variant of this metric that treats all features as numeric, and so also applies to centroids."""
        return self

    def exact(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        return (np.abs(a - b) ** self.power).sum(axis=-1) ** (1 / self.power)

    def n_averaged(self, queries: np.ndarray) -> np.ndarray:
        """Return the largest divisor that may be used to average each query's sum of powers."""
        return np.ones(len(queries))

    def frame(self, points: np.ndarray) -> CoordinateFrame:
        """Fit a coordinate frame to the points, assuming that consecutive points are close together."""
        return CoordinateFrame(approximate_median(points))

    def operands(
        self, points: np.ndarray, frame: CoordinateFrame, as_queries: bool
    ) -> np.ndarray:
        """Transform points into the representation that ``floor`` expects."""
        return points

    def floor(self, queries: np.ndarray, points: np.ndarray) -> np.ndarray:
        total = np.zeros((len(queries), len(points)))
        for query_column, point_column in zip(
            queries.T, np.ascontiguousarray(points.T)
        ):
            abs_diff = np.abs(query_column[:, None] - point_column)
            # NumPy has fast paths for exponents up to 2.
            total += (
                abs_diff if self.power == 1 else abs_diff * abs_diff ** (self.power - 1)
            )
        return total


@dataclass(frozen=True)
class Euclidean(Minkowski):
    """Euclidean distance. The lower bound is one float32 matrix product, minus its worst-case rounding error.

    Engineered features are often redundant, so the bound uses the principal components plus the norm of the residual.
    Like clipping, this can only reduce distances.
    """

    power: float = 2

    def exact(self, a, b):
        differences = a - b
        return np.sqrt(np.einsum("...i,...i->...", differences, differences))

    def frame(self, points):
        rows = np.arange(0, len(points) - 1, 1 + len(points) // PCA_SAMPLE_SIZE)
        deltas = np.clip(points[rows + 1] - points[rows], -1e100, 1e100)
        directions = deltas / np.maximum(
            np.linalg.norm(deltas, axis=1, keepdims=True), 1e-100
        )
        eigenvalues, axes = np.linalg.eigh(directions.T @ directions)
        n_minor = np.searchsorted(
            np.cumsum(eigenvalues), (1 - RETAINED_VARIANCE_RATIO) * eigenvalues.sum()
        )
        return CoordinateFrame(
            approximate_median(points), axes[:, n_minor:], axes[:, :n_minor]
        )

    def operands(self, points, frame, as_queries):
        points = np.clip(points - frame.centre, -1e16, 1e16)
        points = np.column_stack(
            [
                points @ frame.main_axes,
                np.linalg.norm(points @ frame.minor_axes, axis=1),
            ]
        )
        norms = np.einsum("ij,ij->i", points, points) * (
            1 - (points.shape[1] + 4) * 2.0**-22
        )
        ones = np.ones(len(points))
        return np.column_stack(
            [points, ones, norms] if as_queries else [-2 * points, norms, ones]
        ).astype(np.float32)

    def floor(self, queries, points):
        return queries @ points.T


@dataclass(frozen=True)
class NanEuclidean(Minkowski):
    """Root mean square difference over the features present in both points, or NaN if they share none."""

    power: float = 2

    def exact(self, a, b):
        squares = (a - b) ** 2
        return np.sqrt(
            np.nansum(squares, axis=-1) / np.count_nonzero(~np.isnan(squares), axis=-1)
        )

    def n_averaged(self, queries):
        return np.count_nonzero(~np.isnan(queries), axis=1)

    def operands(self, points, frame, as_queries):
        is_present = ~np.isnan(points)
        values = np.where(
            is_present, np.clip(points - frame.centre, -1e150, 1e150), 0.0
        )
        squares = values**2 * (1 - (points.shape[1] + 4) * 2.0**-49)
        return np.hstack(
            [is_present, squares, values]
            if as_queries
            else [squares, is_present, -2 * values]
        )

    def floor(self, queries, points):
        n_features = queries.shape[1] // 3
        return (queries @ points.T) / (
            queries[:, :n_features] @ points[:, n_features : 2 * n_features].T
        )


@dataclass(frozen=True)
class OneHotDistance(Minkowski):
    """Distance between one-hot encoded rows, from points whose last ``level_items`` features are category codes.

    Each code represents one categorical column: 0 if no indicator is set, otherwise a value up to 1 that identifies the
    active one. Distinct codes are at most 1 apart but differ in one or two indicators, so bounding boxes still give
    valid lower bounds.
    """

    level_items: int

    @property
    def numeric(self):
        return get_distance_metric("minkowski", self.power)

    def exact(self, a, b):
        split = a.shape[-1] - self.level_items
        powers = (np.abs(a[..., :split] - b[..., :split]) ** self.power).sum(axis=-1)
        return (
            powers
            + _count_differing_indicators(a[..., split:], b[..., split:]).sum(axis=-1)
        ) ** (1 / self.power)

    def frame(self, points):
        return self.numeric.frame(self._without_levels(points))

    def operands(self, points, frame, as_queries):
        numeric_operands = self.numeric.operands(
            self._without_levels(points), frame, as_queries
        )
        # Two category codes may collide in float32, which only loosens the lower bound.
        return np.hstack(
            [numeric_operands, points[:, -self.level_items :]],
            dtype=numeric_operands.dtype,
        )

    def floor(self, queries, points):
        split = queries.shape[1] - self.level_items
        n_differing = np.zeros((len(queries), len(points)), queries.dtype)
        for query_codes, point_codes in zip(
            queries.T[split:], np.ascontiguousarray(points.T[split:])
        ):
            n_differing += _count_differing_indicators(
                query_codes[:, None], point_codes
            )
        # Scale down slightly because the sum may round up, including in float32.
        return (
            self.numeric.floor(queries[:, :split], points[:, :split]) + n_differing
        ) * (1 - 2.0**-22)

    def _without_levels(self, points: np.ndarray) -> np.ndarray:
        return np.pad(points[:, : -self.level_items], [(0, 0), (0, self.level_items)])


def _count_differing_indicators(
    left_codes: np.ndarray, right_codes: np.ndarray
) -> np.ndarray:
    return (left_codes != right_codes) * np.add(
        left_codes != 0, right_codes != 0, dtype=np.int8
    )


def get_distance_metric(metric: str, p: float = 2, level_items: int = 0) -> Minkowski:
    """Return the metric named 'euclidean', 'manhattan' or 'minkowski' (with power ``p``).

    The last ``level_items`` features of a point are treated as category codes; see ``OneHotDistance``.
    """
    powers = {"euclidean": 2, "manhattan": 1, "minkowski": p}
    if metric not in powers or powers[metric] < 1:
        raise ValueError(
            f"Use 'euclidean', 'manhattan' or 'minkowski' with p >= 1, not {metric!r} with p = {p}."
        )
    if level_items < 0:
        raise ValueError("The number of level items cannot be negative.")
    if level_items:
        return OneHotDistance(powers[metric], level_items)
    return Euclidean() if powers[metric] == 2 else Minkowski(powers[metric])

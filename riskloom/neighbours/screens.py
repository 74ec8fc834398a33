"""Prefilters whose lower bounds are slightly looser than a distance's own, but much cheaper to compute.

A search uses them only to prune pairs and computes exact distances for the rest, so they never affect its results.
"""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np

from riskloom.neighbours.cells import SPREAD_SAMPLE_SIZE, approximate_median
from riskloom.neighbours.distances import CoordinateFrame, Minkowski, NanEuclidean

# In standardised feature units: the squared differences at which the polynomial is exact, and the clipping threshold.
TANGENT_POINTS = (0.7, 7.0)
MAX_SCALED_COORDINATE = 3.0
# Above this many dimensions, 16-bit sums leave too few quantization levels per feature.
MAX_GRID_DIMENSIONS = 512
# The NaN-Euclidean prefilter keeps the features that explain this fraction of the differences between nearby points.
RETAINED_VARIANCE_RATIO = 0.995


def select_prefilter(distance: Minkowski, width: int) -> Minkowski:
    """Return the prefilter that provides ``frame``, ``operands`` and ``floor``, falling back to the distance itself."""
    if distance == Minkowski(1) and 0 < width <= MAX_GRID_DIMENSIONS:
        return _QuantizedManhattanPrefilter(1)
    if distance == Minkowski(distance.power) and 2 < distance.power <= 4:
        return _PolynomialPrefilter(distance.power)
    return _NanEuclideanPrefilter() if distance == NanEuclidean() else distance


@dataclass(frozen=True)
class _FeatureSubsetFrame(CoordinateFrame):
    items: np.ndarray | None = None


@dataclass(frozen=True)
class _NanEuclideanPrefilter(NanEuclidean):
    """Lower bound on the NaN-Euclidean distance, computed with one single-precision matrix product.

    Squared differences are summed over shared features and divided by the number of features present in the query.
    Unscaled features vary widely in spread, so those that contribute little are dropped, which only lowers the bound.
    """

    def frame(self, points):
        rows = np.arange(0, len(points) - 1, 1 + len(points) // SPREAD_SAMPLE_SIZE)
        squares = (
            np.clip(np.nan_to_num(points[rows + 1] - points[rows]), -1e100, 1e100) ** 2
        )
        contributions = (
            squares / np.maximum(squares.sum(axis=1, keepdims=True), 1e-200)
        ).sum(axis=0)
        n_dropped = np.searchsorted(
            np.cumsum(np.sort(contributions)),
            (1 - RETAINED_VARIANCE_RATIO) * contributions.sum(),
        )
        return _FeatureSubsetFrame(
            approximate_median(points), items=np.argsort(contributions)[n_dropped:]
        )

    def operands(self, points, frame, as_queries):
        selected = points[:, frame.items]
        is_present = ~np.isnan(selected)
        values = np.where(
            is_present, np.clip(selected - frame.centre[frame.items], -1e16, 1e16), 0.0
        )
        squares = values**2 * (1 - (3 * points.shape[1] + 4) * 2.0**-22)
        if as_queries:
            n_present = np.maximum(self.n_averaged(points), 1)
            return (
                np.hstack([is_present, squares, values]) / n_present[:, None]
            ).astype(np.float32)
        return np.hstack([squares, is_present, -2 * values], dtype=np.float32)

    def floor(self, queries, points):
        return queries @ points.T


@dataclass(frozen=True)
class _ScaledFrame(CoordinateFrame):
    low: np.ndarray | None = None
    step: np.ndarray | float = 1.0


@dataclass(frozen=True)
class _QuantizedManhattanPrefilter(Minkowski):
    """Manhattan distance quantized to a grid and summed in 16 bits, minus one step per feature for rounding error.

    Points outside the grid are clipped to its boundary, which can only reduce their distance to other points.
    """

    def frame(self, points):
        low, high = _quantile_range(points, 0.005)
        step = max((high - low).max() / _count_grid_steps(points), 1e-30)
        return _ScaledFrame(approximate_median(points), low=low, step=step)

    def operands(self, points, frame, as_queries):
        quantized = np.floor(
            np.clip(
                np.nan_to_num((points - frame.low) / frame.step),
                0,
                _count_grid_steps(points),
            )
        )
        step_sizes = np.full(len(points), frame.step * (1 - 2.0**-20))
        return np.column_stack(
            [
                quantized,
                quantized.sum(axis=1) - as_queries * points.shape[1],
                step_sizes,
            ]
        ).astype(np.float32)

    def floor(self, queries, points):
        # Use the identity |a - b| = a + b - 2 * min(a, b).
        min_sums, minima = np.zeros((2, len(queries), len(points)), np.uint16)
        for query_values, point_values in zip(
            *(
                operand.T[:-2].astype(np.uint16, order="C")
                for operand in (queries, points)
            )
        ):
            minima[:] = query_values[:, None]
            min_sums += np.minimum(minima, point_values, out=minima)
        total = min_sums * np.float32(-2)
        total += queries[:, -2:-1]
        total += points[:, -2].copy()
        total *= queries[0, -1]
        return total


def _count_grid_steps(points: np.ndarray) -> int:
    return np.iinfo(np.uint16).max // points.shape[1]


@dataclass(frozen=True)
class _PolynomialPrefilter(Minkowski):
    """Polynomial lower bound for Minkowski powers from 2 to 4, summed over features with one matrix product.

    The polynomial is the cubic in the squared difference that is tangent to the power function at two points. That
    function's fourth derivative with respect to the square is non-negative, so the cubic never exceeds it.
    """

    def frame(self, points):
        low, high = _quantile_range(points, 0.16)
        return _ScaledFrame(
            approximate_median(points), step=np.clip((high - low) / 2, 1e-6, 1e6)
        )

    def operands(self, points, frame, as_queries):
        scaled = np.clip(
            (points - frame.centre) / frame.step,
            -MAX_SCALED_COORDINATE,
            MAX_SCALED_COORDINATE,
        )
        powers = np.stack(
            list(accumulate([scaled] * 6, np.multiply, initial=np.ones_like(scaled))),
            axis=1,
        )
        weights = frame.step**self.power
        coeffs = self._terms()
        ones = np.ones(len(points))
        if as_queries:
            max_powers = MAX_SCALED_COORDINATE ** np.arange(7)
            rounding_error = (
                (5 * points.shape[1] + 4)
                * 2.0**-23
                * (max_powers @ np.abs(coeffs) @ max_powers)
                * weights.sum()
            )
            powers = coeffs @ powers * weights
            bias_columns = [powers[:, 0].sum(axis=1) - rounding_error, ones]
        else:
            bias_columns = [ones, coeffs[0, 6] * powers[:, 6] @ weights]
        return np.column_stack([*powers.transpose(1, 0, 2)[1:6], *bias_columns]).astype(
            np.float32
        )

    def floor(self, queries, points):
        return queries @ points.T

    def _terms(self) -> np.ndarray:
        """Return the coefficient of each ``x**m * y**n`` term in the expanded polynomial of ``x - y``."""
        nodes = np.array(TANGENT_POINTS)[:, None]
        degrees = np.arange(4)
        exponent = self.power / 2
        values_and_slopes = np.vstack(
            [nodes**degrees, degrees * nodes ** (degrees - 1.0)]
        )
        cubic = np.linalg.solve(
            values_and_slopes,
            np.vstack([nodes**exponent, exponent * nodes ** (exponent - 1)]),
        )[:, 0]
        coeffs = np.zeros((7, 7))
        for degree, coeff in zip(2 * degrees, cubic):
            for n in range(degree + 1):
                coeffs[degree - n, n] = coeff * math.comb(degree, n) * (-1) ** n
        return coeffs


def _quantile_range(points: np.ndarray, tail: float) -> np.ndarray:
    sample = np.clip(
        np.nan_to_num(points[:: 1 + len(points) // SPREAD_SAMPLE_SIZE]), -1e30, 1e30
    )
    return np.quantile(sample, [tail, 1 - tail], axis=0, method="nearest")

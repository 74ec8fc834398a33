"""Prefilter lower bounds never prune a true neighbour and leave few pairs for exact distance computation."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.neighbours.block import CandidateBlock, Queries
from riskloom.neighbours.distances import Minkowski, NanEuclidean
from riskloom.neighbours.screens import select_prefilter


def lower_bounds_and_powered_distances(
    distance, queries: np.ndarray, points: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    prefilter = select_prefilter(distance, points.shape[1])
    frame = prefilter.frame(points)
    with np.errstate(all="ignore"):
        bounds = prefilter.floor(
            prefilter.operands(queries, frame, True),
            prefilter.operands(points, frame, False),
        )
        return bounds, distance.exact(queries[:, None], points) ** distance.power


@pytest.mark.parametrize("power", [1, 2.5, 3, 4])
@pytest.mark.parametrize("width", [1, 3, 64])
@pytest.mark.parametrize(
    "scale, offset", [(1, 0), (1e-6, 0), (1, 1e9), (1e20, 0), (1e50, 0), (0, 5)]
)
def test_lower_bound_never_exceeds_exact_distance(power, width, scale, offset):
    points = offset + scale * np.random.default_rng(0).standard_cauchy((120, width))
    bounds, powered_distances = lower_bounds_and_powered_distances(
        Minkowski(power), points, points[20:]
    )
    assert np.all(bounds <= powered_distances)


@pytest.mark.parametrize("power, most_left", [(1, 0.005), (3, 0.01)])
def test_float32_prefilter_prunes_most_dense_vector_pairs(power, most_left):
    points = np.random.default_rng(0).normal(size=(5_020, 64))
    bounds, powered_distances = lower_bounds_and_powered_distances(
        Minkowski(power), points[:20], points[20:]
    )
    assert bounds.dtype == np.float32
    assert np.mean(bounds <= np.sort(powered_distances, axis=1)[:, 4:5]) < most_left


@pytest.mark.parametrize("scale, offset", [(1, 0), (1e-6, 0), (1, 1e9), (1e50, 0)])
def test_points_with_missing_values_are_prefiltered_in_float32(scale, offset):
    rng = np.random.default_rng(0)
    points = offset + scale * rng.standard_cauchy((120, 6))
    points[rng.random(points.shape) < 0.3] = np.nan
    bounds, powered_distances = lower_bounds_and_powered_distances(
        NanEuclidean(), points, points[20:]
    )
    assert bounds.dtype == np.float32 and np.all(
        (bounds <= powered_distances) | np.isnan(powered_distances)
    )


def test_probed_lists_beyond_kth_distance_are_skipped(monkeypatch):
    keys = np.arange(40)
    data = {
        "key": keys,
        "point": list(keys[:, None] * 1.0),
        "value": keys * 0.0,
        "group": keys,
        "cell": keys // 10,
    }
    block = CandidateBlock(pa.table(data), 1, NanEuclidean())
    calls = []
    original_floor = type(block.screen).floor
    monkeypatch.setattr(
        type(block.screen),
        "floor",
        lambda *args: calls.append(1) or original_floor(*args),
    )
    queries = Queries(np.array([[8.9]]), None, None, np.array([np.inf]))
    (neighbours,) = block.nearest_in(queries, pa.array([[0, 1, 2, 3]]), 3).to_pylist()
    assert [neighbour["key"] for neighbour in neighbours] == [9, 8, 10] and len(
        calls
    ) == 2


def test_nan_euclidean_prefilter_drops_low_variance_features():
    points = np.random.default_rng(0).normal(size=(300, 6)) * [
        900,
        0.1,
        0.1,
        800,
        0.1,
        0.1,
    ]
    points[::7, 1] = np.nan
    prefilter = select_prefilter(NanEuclidean(), 6)
    assert prefilter.operands(
        points, prefilter.frame(points), as_queries=False
    ).shape == (300, 3 * 2)
    bounds, powered_distances = lower_bounds_and_powered_distances(
        NanEuclidean(), points, points
    )
    complete = ~np.isnan(points[:, 1])
    assert (
        np.all(bounds <= powered_distances)
        and bounds[:, complete].sum() > 0.99 * powered_distances[:, complete].sum()
    )

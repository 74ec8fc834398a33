"""Ranking the regions for a query's next search wave uses memory independent of the region count."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.functions.arrays import to_list_array
from riskloom.neighbours.cells import Cells
from riskloom.neighbours.distances import Euclidean, NanEuclidean
from riskloom.neighbours.search import _PartitionSearcher
from tests.test_bounded_work import measure_peak_bytes

WIDTH = 4


def regions(count: int) -> Cells:
    points = np.random.default_rng(0).normal(size=(16 * count, WIDTH))
    cells = Cells.around(points, 24)
    cell_ids = cells.locate(points)
    points_by_cell = [points[cell_ids == cell_id] for cell_id in range(cells.count)]
    low, high = (
        np.array([agg(cell_points, axis=0) for cell_points in points_by_cell])
        for agg in (np.min, np.max)
    )
    cells.measure(low, high, np.ones(low.shape, bool))
    return cells


def queries(count: int) -> tuple[np.ndarray, pa.Table]:
    """Generate query points without a search radius.

    The first feature is always present; NaNs in the others make many regions tie.
    """
    rng = np.random.default_rng(1)
    points = rng.normal(size=(count, WIDTH))
    points[:, 1:][rng.random((count, WIDTH - 1)) < 0.5] = np.nan
    return points, pa.table(
        {"features": to_list_array(points.ravel(), np.full(count, WIDTH))}
    )


def test_peak_memory_stays_bounded_as_region_count_grows():
    searcher, (_, table) = _PartitionSearcher(
        WIDTH, NanEuclidean(), 5, 1.0, np.zeros(WIDTH)
    ), queries(4_000)
    layouts = regions(40), regions(400)
    base_peak, peak = (
        measure_peak_bytes(
            lambda cells=cells: searcher.cells_in_reach(table, cells, 0, 9)
        )
        for cells in layouts
    )
    assert peak < 1.5 * base_peak


@pytest.mark.parametrize("distance", [Euclidean(), NanEuclidean()])
@pytest.mark.parametrize(("skipped", "most"), [(0, 9), (8, 33), (0, np.inf)])
def test_wave_is_slice_of_regions_sorted_by_lower_bound_and_id(distance, skipped, most):
    cells, (points, table) = regions(200), queries(1_500)
    lower_bounds = np.empty((len(points), cells.count))
    for cell_id, rows, cell_bounds in cells.reachable(
        points, np.full(len(points), np.inf), distance.power, None
    ):
        lower_bounds[rows, cell_id] = cell_bounds
    expected = np.argsort(lower_bounds, axis=1, kind="stable")[
        :, skipped : min(cells.count, skipped + most)
    ]
    rows, cell_ids = _PartitionSearcher(
        WIDTH, distance, 5, 1.0, np.zeros(WIDTH)
    ).cells_in_reach(table, cells, skipped, most)
    np.testing.assert_array_equal(
        rows, np.repeat(np.arange(len(points)), expected.shape[1])
    )
    np.testing.assert_array_equal(cell_ids, expected.ravel())

"""Within a task, pruning limits distance computations to few candidates beyond the neighbours returned."""

import numpy as np
import pyarrow as pa

from riskloom.neighbours.block import CandidateBlock, Queries, build_cell_index
from riskloom.neighbours.distances import Euclidean
from tests import brute_force


def make_block(points: np.ndarray) -> CandidateBlock:
    keys = np.arange(len(points))
    width = points.shape[1]
    candidates = pa.table(
        {"key": keys, "point": list(points), "value": keys * 0.0, "group": keys * 0}
    )
    return CandidateBlock(build_cell_index(candidates, width, 5), width, Euclidean())


def test_cells_are_pruned_on_unsplit_dimension(monkeypatch):
    points = np.random.default_rng(0).random((4000, 3)) * [1, 1, 0]
    block = make_block(points)
    calls = []
    original_floor = Euclidean.floor
    monkeypatch.setattr(
        Euclidean, "floor", lambda *args: calls.append(1) or original_floor(*args)
    )
    actual = block.nearest(
        Queries(points[:10] + [0, 0, 1], None, None, np.full(10, 0.9)), 5, slack=1
    )
    assert actual.to_pylist() == [[]] * 10 and not calls


def test_large_radius_is_tightened_before_computing_exact_distances(monkeypatch):
    points, queries = np.split(np.random.default_rng(0).random((1010, 3)), [1000])
    block = make_block(points)
    pair_counts = []
    original_exact = Euclidean.exact
    monkeypatch.setattr(
        Euclidean,
        "exact",
        lambda self, a, b: pair_counts.append(b.size // 3)
        or original_exact(self, a, b),
    )
    actual = block.nearest(
        Queries(queries, None, None, np.full(10, 9.0)), 5, slack=1
    ).to_pylist()
    assert [[neighbour["key"] for neighbour in row] for row in actual] == [
        [key for key, _ in brute_force.nearest(query, points, np.arange(1000), 5)]
        for query in queries
    ]
    assert sum(pair_counts) <= 3 * 5 * len(queries)

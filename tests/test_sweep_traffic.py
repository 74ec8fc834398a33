"""Each region scan task receives its queries once, regardless of how many regions it searches."""

import numpy as np

from riskloom.neighbours.distances import Euclidean
from riskloom.neighbours.search import build_neighbour_index
from riskloom.neighbours.sweep import RegionScanner
from tests.frames import make_points_df


def test_scan_sends_queries_to_python_once_per_task_and_returns_exact_neighbours(
    spark, limits, monkeypatch
):
    n_tasks, n_regions, n_query_copies = (
        spark.sparkContext.accumulator(0) for _ in range(3)
    )
    original_scan = RegionScanner.abroad

    def scan_with_counters(scanner, batches):
        batches = list(batches)
        n_tasks.add(int(bool(batches)))
        n_regions.add(sum(map(len, batches)))
        n_query_copies.add(
            sum(
                len(packed_queries) > 0
                for batch in batches
                for packed_queries in batch["packs"]
            )
        )
        return original_scan(scanner, iter(batches))

    monkeypatch.setattr(RegionScanner, "abroad", scan_with_counters)
    limits(neighbourBroadcastBytes=0, neighbourTaskBytes=200 * (8 * 12 + 512))
    points, queries = np.random.default_rng(0).normal(size=(2, 1_500, 12))
    neighbours_df = build_neighbour_index(
        make_points_df(spark, points), Euclidean(), 3
    ).search(make_points_df(spark, queries))
    actual = [
        keys
        for _, keys in sorted(neighbours_df.select("id", "neighbours.key").collect())
    ]
    assert actual == [
        np.argsort(((points - query) ** 2).sum(axis=1))[:3].tolist()
        for query in queries
    ]
    assert 0 < n_query_copies.value == n_tasks.value < n_regions.value

"""Each search wave reads the regions it probes, so the wave count must stay low regardless of the region count."""

import numpy as np

from riskloom.neighbours import search
from riskloom.neighbours.distances import NanEuclidean
from tests import brute_force
from tests.frames import column, make_points_df


def test_single_query_probing_all_regions_needs_few_waves(spark, limits, monkeypatch):
    limits(neighbourBroadcastBytes=0, neighbourTaskBytes=45_000)
    monkeypatch.setattr(search, "FIRST_WAVE", 2)
    monkeypatch.setattr(search, "LARGEST_WAVE", 2)
    waves = []
    original_after_wave = search.RegionIndex._after_wave
    monkeypatch.setattr(
        search.RegionIndex,
        "_after_wave",
        lambda *args: waves.append(1) or original_after_wave(*args),
    )
    points, queries = np.split(
        np.random.default_rng(0).random((840, 2)) * [1000, 1], [800]
    )
    queries[0, 0] = np.nan
    index = search.build_neighbour_index(
        make_points_df(spark, points), NanEuclidean(), 3
    )
    neighbours_df = index.search(make_points_df(spark, queries)).selectExpr(
        "id", "neighbours.key"
    )
    assert column(neighbours_df, "key") == [
        [
            key
            for key, _ in brute_force.nearest(
                query, points, np.arange(800), 3, shared_only=True
            )
        ]
        for query in queries
    ]
    assert index.regions.first_cut.count > 12 and len(waves) == 3

import re

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.neighbours import block, regions, search, sweep
from riskloom.neighbours.distances import Euclidean, NanEuclidean, get_distance_metric
from riskloom.neighbours.inverted import Probing
from riskloom.neighbours.search import (
    BroadcastIndex,
    RegionIndex,
    build_neighbour_index,
)
from riskloom.sources import buckets
from tests import brute_force
from tests.frames import column, make_points_df, read, table


@pytest.fixture(params=[BroadcastIndex, RegionIndex])
def plan(request, limits):
    if request.param is RegionIndex:
        limits(neighbourBroadcastBytes=0, neighbourTaskBytes=80_000)
    return request.param


def make_edge_case_points(rng, n_rows: int, n_dims: int = 4) -> np.ndarray:
    """Generate points on a coarse grid to force distance ties. A third are duplicates and one is an outlier."""
    points = rng.integers(0, 9, (n_rows, n_dims)) / 7
    points[::3] = 1 / 7
    # Scale each outlier coordinate differently: at this magnitude, mathematically equal distances differ by rounding.
    points[1] *= 1e9 * (1 + np.arange(n_dims) / np.pi)
    return points


def keys_and_distances(neighbours) -> list[list[tuple]]:
    return [
        [(hit["key"], pytest.approx(hit["distance"], rel=1e-12)) for hit in row]
        for row in neighbours
    ]


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10_000),
    n_rows=st.integers(1, 300),
    k=st.integers(1, 12),
    power=st.sampled_from([1, 2, 2.5, 3]),
    offset=st.sampled_from([0, 1e9]),
    gaps=st.booleans(),
)
def test_block_search_matches_brute_force(seed, n_rows, k, power, offset, gaps):
    rng = np.random.default_rng(seed)
    points = offset + make_edge_case_points(rng, n_rows + 1)[1:]
    queries = offset + make_edge_case_points(rng, 20)
    if gaps:
        power = 2
        (
            points[rng.random(points.shape) < 0.3],
            queries[rng.random(queries.shape) < 0.4],
        ) = (np.nan, np.nan)
    keys = rng.permutation(n_rows)
    groups = rng.integers(0, 3, n_rows)
    excluded_groups = rng.integers(0, 3, 20)
    candidates = pa.table(
        {"key": keys, "point": list(points), "value": np.zeros(n_rows), "group": groups}
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(block, "CELL_SIZE", 16)
        cell_index = block.build_cell_index(candidates, 4, k)
    candidate_block = block.CandidateBlock(
        cell_index,
        4,
        NanEuclidean() if gaps else get_distance_metric("minkowski", power),
    )
    actual = candidate_block.nearest(
        block.Queries(queries, excluded_groups, None, np.full(20, np.inf)), k, slack=1
    ).to_pylist()
    ranked = (
        brute_force.top_k_with_tiebreak(
            [(hit["key"], hit["distance"]) for hit in row], k
        )
        for row in actual
    )
    assert [
        [(key, pytest.approx(distance, rel=1e-12)) for key, distance in row]
        for row in ranked
    ] == [
        brute_force.nearest(
            query,
            points[groups != group],
            keys[groups != group],
            k,
            power,
            shared_only=gaps,
        )
        for query, group in zip(queries, excluded_groups)
    ]


@pytest.mark.parametrize("power", [1, 2])
def test_broadcast_and_region_indexes_match_brute_force(spark, plan, power):
    rng = np.random.default_rng(power)
    points = make_edge_case_points(rng, 2000)
    queries = make_edge_case_points(rng, 400)
    keys = rng.permutation(2000)
    index = build_neighbour_index(
        make_points_df(spark, points, id=keys),
        get_distance_metric("minkowski", power),
        5,
    )
    assert isinstance(index, plan)
    actual = column(index.search(make_points_df(spark, queries)), "neighbours")
    assert keys_and_distances(actual) == [
        brute_force.nearest(query, points, keys, 5, power) for query in queries
    ]


def test_oversized_regions_are_split_again(spark, limits, monkeypatch):
    limits(neighbourBroadcastBytes=0, neighbourTaskBytes=80_000)
    monkeypatch.setattr(regions, "SAMPLE_BYTES", 2_400)
    rng = np.random.default_rng(0)
    points = make_edge_case_points(rng, 2000)
    queries = make_edge_case_points(rng, 200)
    index = build_neighbour_index(make_points_df(spark, points), Euclidean(), 5)
    region_sizes = (
        index.regions.candidates.rows.groupBy("_region").count().toPandas()["count"]
    )
    assert (
        len(region_sizes) > index.regions.first_cut.count
        and region_sizes.max() <= index.regions.task_rows
    )
    actual = column(index.search(make_points_df(spark, queries)), "neighbours")
    assert keys_and_distances(actual) == [
        brute_force.nearest(query, points, np.arange(2000), 5) for query in queries
    ]


def test_dense_vector_search_uses_bounded_rounds_without_shuffling_candidates(
    spark, limits, monkeypatch, capsys
):
    limits(neighbourBroadcastBytes=0, neighbourTaskBytes=100_000)
    monkeypatch.setattr(search, "FIRST_WAVE", 2)
    monkeypatch.setattr(search, "LARGEST_WAVE", 4)
    rounds = []
    plans = []
    original_visit = regions.Regions.visit

    def recording_visit(self, queries_df, *args):
        rounds.append(queries_df.toPandas())
        result_df = original_visit(self, queries_df, *args)
        result_df.collect()
        result_df.explain()
        plans.append(capsys.readouterr().out.partition("== Initial Plan ==")[0])
        return result_df

    monkeypatch.setattr(regions.Regions, "visit", recording_visit)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(640, 32))
    queries = rng.normal(size=(50, 32))
    index = build_neighbour_index(make_points_df(spark, points), Euclidean(), 5)
    actual = column(index.search(make_points_df(spark, queries)), "neighbours")
    assert keys_and_distances(actual) == [
        brute_force.nearest(query, points, np.arange(640), 5) for query in queries
    ]
    assert len(rounds) > 3 and max(map(len, rounds)) <= 4 * len(queries)
    assert (
        rounds[1]["_radius"].mean()
        > rounds[2]["_radius"].mean()
        > rounds[3]["_radius"].mean()
    )
    for plan in plans:
        # The plan lists the stored candidates first, so a shuffle on that side would appear before its scan.
        before_scan, scan, _ = plan.partition("FileScan parquet")
        assert (
            scan
            and "Exchange" not in before_scan
            and len(re.findall("Exchange hashpartitioning", plan)) == 1
        ), plan


def test_high_fanout_queries_are_not_replicated_per_region(spark, limits, monkeypatch):
    limits(neighbourBroadcastBytes=0, neighbourTaskBytes=100_000)
    monkeypatch.setattr(sweep, "REGIONS_PER_SHELF", 3)
    monkeypatch.setattr(sweep, "PACKS_PER_CROWD", 4)
    query_counts = []
    original_visit = regions.Regions.visit

    def counting_visit(self, queries_df, *args):
        query_counts.append(queries_df.count())
        return original_visit(self, queries_df, *args)

    monkeypatch.setattr(regions.Regions, "visit", counting_visit)
    points = np.random.default_rng(0).integers(0, 3, (800, 24)) / 7
    keys = np.arange(800)
    points[::9], folds = points[0], keys % 4
    df = make_points_df(spark, points, fold=folds)
    result_df = build_neighbour_index(df, Euclidean(), 5, group="fold").search(
        df, barred_group="fold"
    )
    assert keys_and_distances(column(result_df, "neighbours")) == [
        brute_force.nearest(query, points[folds != fold], keys[folds != fold], 5)
        for query, fold in zip(points, folds)
    ]
    assert sum(query_counts) <= 2 * len(points)


def test_full_scan_finds_imputation_donors_for_points_with_missing_values(
    spark, limits, monkeypatch
):
    limits(neighbourBroadcastBytes=0, neighbourTaskBytes=80_000)
    monkeypatch.setattr(search, "MOST_TRIPS_PER_ROW", 0)
    rng = np.random.default_rng(0)
    keys = np.arange(400)
    points = rng.integers(0, 9, (400, 4)) / 7
    queries = rng.integers(0, 9, (60, 4)) / 7
    points[rng.random(points.shape) < 0.3] = queries[
        rng.random(queries.shape) < 0.3
    ] = np.nan
    queries[0] = queries[:, 2] = np.nan
    index = build_neighbour_index(make_points_df(spark, points), NanEuclidean(), 5)
    actual = column(
        index.search(make_points_df(spark, queries), needs="2"), "neighbours"
    )
    is_donor = ~np.isnan(points[:, 2])
    assert keys_and_distances(actual) == [
        brute_force.nearest(
            query, points[is_donor], keys[is_donor], 5, shared_only=True
        )
        for query in queries
    ]


def test_skewed_queries_are_distributed_across_region_replicas(
    spark, limits, monkeypatch
):
    limits(neighbourBroadcastBytes=0, neighbourTaskBytes=80_000)
    monkeypatch.setattr(buckets, "SMALLEST_CROWD", 10)
    candidates = build_neighbour_index(
        make_points_df(spark, np.arange(500.0)[:, None]), Euclidean(), 5
    ).regions.candidates

    def make_batch_handler(region_rows):
        return lambda batch: pa.table(
            {"n_residents": [len(region_rows)], "served": [batch["id"].to_pylist()]}
        )

    queries_df = spark.range(900).selectExpr(
        "id", "IF(id % 3 = 0, id % 4, 0) AS _region"
    )
    batches = candidates.visit(
        queries_df, make_batch_handler, "n_residents long, served array<long>", 10, "id"
    ).collect()
    region_sizes = dict(candidates.rows.groupBy("_region").count().collect())
    assert sorted(
        (query_id, row.n_residents) for row in batches for query_id in row.served
    ) == [
        (query_id, region_sizes[0 if query_id % 3 else query_id % 4])
        for query_id in range(900)
    ]
    assert max(len(row.served) for row in batches) < 300


def test_distances_within_tolerance_tie_regardless_of_rounding(spark, plan):
    # The second row is on the opposite side of a boundary from the first and third.
    near_ties = [-0.5 - 6e-13, 0.5 + 4e-13, -0.5 - 25e-13]
    points = np.concatenate(
        [near_ties, np.linspace(1, 2, 100), np.linspace(-1, -2, 100)]
    )[:, None]
    index = build_neighbour_index(
        make_points_df(spark, points, id=[1, 2, 0, *range(3, 203)]), Euclidean(), 3
    )
    assert index.search(make_points_df(spark, np.zeros((1, 1)))).selectExpr(
        "neighbours.key"
    ).first()[0] == [1, 2, 0]


def test_chained_near_ties_rank_consistently_across_index_types(spark, plan):
    # Consecutive distances are within the tie tolerance, signs alternate, and farther points have lower keys.
    near_ties = (0.5 + np.arange(12) * 4e-13) * (-1) ** np.arange(12)
    points = np.concatenate(
        [near_ties, np.linspace(1, 2, 100), np.linspace(-1, -2, 100)]
    )[:, None]
    index = build_neighbour_index(
        make_points_df(spark, points, id=[*range(11, -1, -1), *range(12, 212)]),
        Euclidean(),
        4,
    )
    result_df = index.search(make_points_df(spark, np.zeros((1, 1))))
    assert result_df.selectExpr("neighbours.key").first()[0] == [9, 10, 11, 6]


def test_ivf_probing_all_lists_is_exact_even_when_lists_span_shards(spark, limits):
    limits(neighbourTaskBytes=80_000)
    rng = np.random.default_rng(0)
    points = make_edge_case_points(rng, 2000)
    queries = make_edge_case_points(rng, 200)
    index = build_neighbour_index(
        make_points_df(spark, points),
        Euclidean(),
        5,
        probing=Probing(probes=99, n_lists=8),
    )
    assert index.directory.n_shelves.max() > 1 and index.shelves.rows.count() < 1500
    actual = column(index.search(make_points_df(spark, queries)), "neighbours")
    assert keys_and_distances(actual) == [
        brute_force.nearest(query, points, np.arange(2000), 5) for query in queries
    ]


def test_ivf_calibrated_probe_count_reaches_target_recall(spark, limits):
    limits(neighbourTaskBytes=400_000)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(6000, 6))
    queries = rng.normal(size=(300, 6))
    index = build_neighbour_index(
        make_points_df(spark, points),
        get_distance_metric("manhattan"),
        5,
        probing=Probing(0.95),
    )
    actual = column(
        index.search(make_points_df(spark, queries)).selectExpr("id", "neighbours.key"),
        "key",
    )
    expected = (
        dict(brute_force.nearest(query, points, np.arange(6000), 5, power=1))
        for query in queries
    )
    assert np.mean(
        [len(exact.keys() & keys) for exact, keys in zip(expected, actual)]
    ) / 5 == pytest.approx(0.95, abs=0.03)
    assert index.probes < len(index.directory.n_shelves) / 8


def test_ivf_probes_more_lists_until_k_neighbours_are_found(spark):
    points = np.arange(400.0)[:, None]
    folds = np.arange(400) >= 390
    candidates_df = make_points_df(spark, points, fold=folds.astype(int))
    index = build_neighbour_index(
        candidates_df, Euclidean(), 3, group="fold", probing=Probing(probes=1)
    )
    result_df = index.search(
        make_points_df(spark, np.array([[0.0], [0.0]]), fold=[0, 1]),
        barred_group="fold",
    )
    assert column(result_df.selectExpr("id", "neighbours.key"), "key") == [
        [390, 391, 392],
        [0, 1, 2],
    ]


def test_search_handles_fewer_than_k_candidates_and_empty_inputs(spark, plan):
    df = make_points_df(spark, np.array([[3.0], [1.0]]))
    index = build_neighbour_index(df, Euclidean(), 5)
    assert column(index.search(df).selectExpr("id", "neighbours.key"), "key") == [
        [0, 1],
        [1, 0],
    ]
    assert index.search(df.limit(0)).count() == 0
    assert column(
        build_neighbour_index(df.limit(0), Euclidean(), 5).search(df), "neighbours"
    ) == [[], []]


def test_distances_stay_within_approximation_factor(spark, plan):
    rng = np.random.default_rng(0)
    points = rng.random((3000, 3))
    queries = rng.random((200, 3))
    index = build_neighbour_index(make_points_df(spark, points), Euclidean(), 5)
    actual = column(index.search(make_points_df(spark, queries), slack=2), "neighbours")
    for query, row in zip(queries, actual):
        exact_distances = [
            distance
            for _, distance in brute_force.nearest(query, points, np.arange(3000), 5)
        ]
        assert all(
            hit.distance <= 2 * distance
            for hit, distance in zip(row, exact_distances, strict=True)
        )

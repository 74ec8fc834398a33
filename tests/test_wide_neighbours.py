"""Nearest-neighbour search on categorical columns with too many levels to one-hot encode."""

from dataclasses import replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.neighbours import block
from riskloom.neighbours.distances import get_distance_metric
from riskloom.neighbours.search import RegionIndex
from riskloom.plans import neighbour_jobs
from riskloom.sources.outputs import Output
from tests import brute_force
from tests.frames import collect_sorted_by_id, column, table, read_csv_output


def compact_and_one_hot(
    numeric: np.ndarray, levels: np.ndarray, n_levels: int
) -> tuple[np.ndarray, np.ndarray]:
    indicators = np.eye(n_levels)[:, 1:][levels].reshape(len(levels), -1)
    return np.hstack([numeric, levels / n_levels]), np.hstack([numeric, indicators])


def approx_neighbours(neighbours) -> list[tuple]:
    return [(key, pytest.approx(distance, rel=1e-12)) for key, distance in neighbours]


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    seed=st.integers(0, 10_000),
    n_rows=st.integers(1, 300),
    n_numbers=st.integers(0, 3),
    n_levels=st.sampled_from([2, 5, 90]),
    k=st.integers(1, 12),
    power=st.sampled_from([1, 2, 3]),
)
def test_index_encoding_gives_same_neighbours_as_one_hot(
    seed, n_rows, n_numbers, n_levels, k, power
):
    rng = np.random.default_rng(seed)
    size = n_rows + 20
    numeric = rng.integers(0, 9, (size, n_numbers)) / 7
    levels = rng.integers(0, n_levels, (size, 2))
    levels[::3, 0] = 1
    (compact, one_hot), keys = compact_and_one_hot(
        numeric, levels, n_levels
    ), rng.permutation(n_rows)
    candidates = pa.table(
        {
            "key": keys,
            "point": list(compact[20:]),
            "value": 0.0 * keys,
            "group": 0 * keys,
        }
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(block, "CELL_SIZE", 16)
        cell_index = block.build_cell_index(candidates, n_numbers + 2, k)
    candidate_block = block.CandidateBlock(
        cell_index,
        n_numbers + 2,
        get_distance_metric("minkowski", power, level_items=2),
    )
    actual = candidate_block.nearest(
        block.Queries(compact[:20], None, None, np.full(20, np.inf)), k, slack=1
    ).to_pylist()
    for query, row in zip(one_hot[:20], actual, strict=True):
        ranked = brute_force.top_k_with_tiebreak(
            [(neighbour["key"], neighbour["distance"]) for neighbour in row], k
        )
        assert approx_neighbours(ranked) == brute_force.nearest(
            query, one_hot[20:], keys, k, power
        )


@pytest.mark.parametrize("power", [1, 2, 3])
def test_lower_bound_never_exceeds_exact_distance_despite_rounding(power):
    rng = np.random.default_rng(0)
    distance = get_distance_metric("minkowski", power, level_items=1)
    points, _ = compact_and_one_hot(
        rng.random((200, 2)) / 100, rng.integers(0, 50, (200, 1)), 50
    )
    frame = distance.frame(points)
    lower_bounds = distance.floor(
        *(distance.operands(points, frame, as_queries) for as_queries in (True, False))
    )
    exact = distance.exact(points[:, None], points[None]) ** power
    assert (lower_bounds <= exact).all() and (lower_bounds >= exact - 1e-3).all()


def test_job_predictions_match_one_hot_knn_on_high_cardinality_column(spark, tmp_path):
    """A third of the rows share one shop and the rest have unique shops. Some test shops are unseen in training."""
    shop = "'shop ' || IF(id % 3 = 0, 99999, id) AS shop"
    label = "int(pmod(xxhash64(id), 100) < 40) AS is_fraud"
    columns = (
        "id",
        "sin(id) AS age",
        "IF(id % 5 = 0, NULL, string(id % 2)) AS gender",
        shop,
        label,
    )
    train = spark.range(0, 30_000, 1, 4).selectExpr(*columns)
    test = spark.range(29_900, 30_100).selectExpr(*columns)
    result = collect_sorted_by_id(
        neighbour_jobs.tune_and_predict(
            train, test.drop("is_fraud"), Output(spark, str(tmp_path))
        )
    )
    holdout = collect_sorted_by_id(result, "holdout")
    test_result = collect_sorted_by_id(result, "test")
    assert (len(holdout), len(read_csv_output(tmp_path / "submission"))) == (6_000, 200)

    train_pdf = collect_sorted_by_id(train)
    age_range = np.ptp(train_pdf.age)
    encoded_shops = set(train_pdf.shop) - {train_pdf.shop.min()}
    candidates = train_pdf.drop(holdout.id)
    has_indicator = candidates.shop.isin(encoded_shops).astype(int)
    queries = pd.concat([train_pdf.loc[holdout.id[::60]], collect_sorted_by_id(test)])
    for row, prediction in zip(
        queries.itertuples(),
        [*holdout.prediction[::60], *test_result.prediction],
        strict=True,
    ):
        shop_term = (candidates.shop != row.shop) * (
            has_indicator + (row.shop in encoded_shops)
        )
        squared_distances = (
            ((candidates.age - row.age) / age_range) ** 2
            + ((candidates.gender == "1") != (row.gender == "1"))
            + shop_term
        )
        nearest = brute_force.top_k_with_tiebreak(
            np.sqrt(squared_distances).sort_values().items(), result.k[0]
        )
        vote_weights = 1 / (pd.Series(dict(nearest)) + 1e-8)
        assert (
            prediction
            == vote_weights.groupby(candidates.is_fraud[vote_weights.index])
            .sum()
            .idxmax()
        )

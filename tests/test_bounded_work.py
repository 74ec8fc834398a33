"""Tests that task memory, task input size and job disk usage stay bounded as tables grow."""

import threading
import tracemalloc
from dataclasses import dataclass, replace
from pathlib import Path
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pytest

from riskloom.evaluation.validation import RefittedFoldModels
from riskloom.functions.arrays import to_list_array
from riskloom.logistic import blocks
from riskloom.neighbours.block import CandidateBlock, build_cell_index
from riskloom.neighbours.distances import Euclidean, NanEuclidean
from riskloom.stages import ChainModel, Estimator
from riskloom.workspace import relay
from tests.frames import column


def labelled_vectors(spark, n_rows: int, n_features: int):
    columns = (
        "id AS key",
        f"array_repeat(double(id % 7), {n_features}) AS features",
        "int(id % 2) AS label",
        "-1 AS fold",
    )
    return spark.range(n_rows).selectExpr(*columns)


def measure_peak_bytes(func) -> int:
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_large_table_folds_are_refitted_sequentially(spark):
    fit_lock = threading.Lock()

    @dataclass
    class NonConcurrentEstimator(Estimator):
        def _fit(self, df):
            assert fit_lock.acquire(blocking=False)
            assert df.count() == 800_000
            fit_lock.release()
            return ChainModel([])

    assert (
        RefittedFoldModels.of(
            NonConcurrentEstimator(),
            spark.range(1_000_000).selectExpr("id", "id % 5 AS fold"),
            5,
        ).n_folds
        == 5
    )


def test_cached_training_blocks_are_smaller_than_raw_matrices(spark):
    with blocks.training_blocks(
        labelled_vectors(spark, 5_000, 50), 5_000, 50, None
    ) as cache:
        assert cache.table.selectExpr("sum(length(signed))").first()[0] < 5_000 * 50
        (total,) = cache.sums([lambda block: np.abs(block.signed).sum(axis=0)])
    assert total.tolist() == [sum(row % 7 for row in range(5_000))] * 50 + [5_000]


def test_relay_retains_only_latest_checkpoint(spark):
    df, files = spark.range(3), []
    with relay(spark) as checkpoint:
        for _ in range(3):
            df = checkpoint(df.selectExpr("id + 1 AS id"))
            files.append(Path(urlparse(df.inputFiles()[0]).path))
        assert [file.exists() for file in files] == [False, False, True]
        assert sorted(row.id for row in df.collect()) == [3, 4, 5]
    assert not files[-1].exists()


@pytest.mark.parametrize("distance", [Euclidean(), NanEuclidean()])
def test_building_candidate_block_has_bounded_memory_overhead(distance):
    points = np.random.default_rng(0).normal(size=(60_000, 20))
    keys = np.arange(60_000)
    candidate_blocks = []
    vectors = to_list_array(points.ravel(), np.full(60_000, 20))
    cell_index = build_cell_index(
        pa.table(
            {"key": keys, "point": vectors, "value": keys * 0.0, "group": keys * 0}
        ),
        20,
        5,
    )
    peak_bytes = measure_peak_bytes(
        lambda: candidate_blocks.append(CandidateBlock(cell_index, 20, distance))
    )
    assert (
        peak_bytes
        - candidate_blocks[0].points.nbytes
        - candidate_blocks[0].operands.nbytes
        < 0.75 * points.nbytes
    )


def test_oversized_input_splits_are_cached_in_bounded_partitions(spark, monkeypatch):
    n_splits = spark.sparkContext.defaultParallelism
    n_rows = 60_000 * n_splits
    monkeypatch.setattr(blocks, "PARTITION_BYTES", 20_000 * 8 * 4)
    with blocks.training_blocks(
        labelled_vectors(spark, n_rows, 2), n_rows, 2, None
    ) as cache:
        assert cache.n_partitions == cache.table.rdd.getNumPartitions() == 3 * n_splits
        assert cache.sums([lambda block: np.abs(block.signed[:, -1:]).sum(axis=0)]) == [
            n_rows
        ]


def test_sharded_cache_has_one_block_per_partition(spark, monkeypatch):
    n_blocks = 2 * spark.sparkContext.defaultParallelism
    n_rows = 500 * n_blocks
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 500 * 8 * 4)
    with blocks.training_blocks(
        labelled_vectors(spark, n_rows, 2), n_rows, 2, n_shards=5 * n_blocks
    ) as cache:
        partition_ids = [
            partition_id
            for (partition_id,) in cache.table.selectExpr(
                "spark_partition_id()"
            ).collect()
        ]
    assert sorted(partition_ids) == list(range(n_blocks))

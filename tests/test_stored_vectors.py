"""Stored vector partitions stay bounded in size, even when the input partitions are skewed."""

from riskloom.operators.vectors import FeatureSpec, VectorModel
from riskloom.plans import preparation
from riskloom.stages import Chain


def test_vectors_from_skewed_input_are_stored_in_bounded_partitions(spark, monkeypatch):
    n_small_partitions = spark.sparkContext.defaultParallelism
    ids = spark.range(0, 4_000, 1, 1).union(
        spark.range(4_000, 4_000 + n_small_partitions, 1, n_small_partitions)
    )
    train = ids.selectExpr("id", "double(id) AS amount", "int(id % 2) AS is_fraud")
    monkeypatch.setattr(preparation, "STORED_PARTITION_BYTES", 1_000 * 8, raising=False)
    stored_df = preparation.prepare_features(
        Chain([VectorModel([FeatureSpec("amount", "amount")])]), train
    ).train
    partition_sizes = (
        stored_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(size for _, size in partition_sizes.collect()) <= 1_000
    assert sorted(map(tuple, stored_df.collect())) == [
        (key, [key], key % 2) for key in range(4_000 + n_small_partitions)
    ]

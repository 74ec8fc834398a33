"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from riskloom.schema import LABELLED_TRANSACTION_SCHEMA, SCORE_LOG_SCHEMA
from riskloom.sources.tables import read_table
from riskloom.streaming import monitors
from riskloom.streaming.lookups import RangePartitionedLookup
from riskloom.streaming.sinks import read_parquet_stream


def build_confusion_monitor(spark, data_dir, input_dir, output_dir):
    stream = read_parquet_stream(spark, input_dir, SCORE_LOG_SCHEMA, files_per_batch=1)
    return monitors.daily_confusion(
        stream, read_table(spark, data_dir, "txn_train"), output_dir
    )


def build_scaler_monitor(spark, data_dir, input_dir, output_dir):
    return monitors.scaler_state(
        read_parquet_stream(
            spark, input_dir, LABELLED_TRANSACTION_SCHEMA, files_per_batch=1
        ),
        output_dir,
    )


def test_lookup_join_prunes_label_partitions(spark, limits, capsys):
    limits(lookupBytes=0)
    labels = RangePartitionedLookup(
        spark.range(20_000).selectExpr("id", "id % 2 AS y"), "id"
    )
    joined_df = labels.join(spark.range(19_990, 20_010))
    joined_df.explain("formatted")
    assert re.search(
        rf"PartitionFilters: .*_range#\d+ = {len(labels.edges)}\)",
        capsys.readouterr().out,
    )
    assert len(labels.edges) > 10 and sorted(joined_df.collect()) == [
        (key, key % 2) for key in range(19_990, 20_000)
    ]
    assert labels.join(spark.range(0)).count() == 0


def test_state_store_is_rocksdb_and_only_latest_snapshot_is_read(
    spark, awkward_dir, tmp_path
):
    rows = pq.read_table(f"{awkward_dir}/txn_train.parquet")
    input_dir = tmp_path / "arrivals"
    input_dir.mkdir()
    for file_index in range(2):
        pq.write_table(rows[file_index::2], input_dir / f"{file_index}.parquet")
    monitor = build_scaler_monitor(
        spark, awkward_dir, str(input_dir), str(tmp_path / "output")
    )
    query = monitor.start()
    query.awaitTermination()
    assert any(
        name.startswith("rocksdb")
        for name in query.lastProgress.stateOperators[0].customMetrics
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    assert {path.split("/")[-2] for path in monitor.current().inputFiles()} == {
        "batch_id=1"
    }

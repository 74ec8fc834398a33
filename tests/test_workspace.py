"""Scratch tables are deleted when their scope exits, and cleanup never deletes anything else."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from riskloom import cli
from riskloom.workspace import (
    run_concurrently,
    new_scratch_folder,
    scratch_scope,
    get_shared_folder,
    store,
    materialize_and_clean_up,
)


def list_scratch_paths(spark) -> set[Path]:
    return set(Path(get_shared_folder(spark)).glob("scratch/*"))


def test_scope_deletes_only_its_own_tables(spark):
    existing_df = store(spark.range(3))
    initial_paths = list_scratch_paths(spark)
    with scratch_scope(spark):
        outer_df = store(existing_df)
        with scratch_scope(spark):
            run_concurrently(spark, lambda: store(outer_df), lambda: store(existing_df))
            new_scratch_folder(spark, "never-written")
            assert len(list_scratch_paths(spark) - initial_paths) == 3
        assert (
            len(list_scratch_paths(spark) - initial_paths) == 1
            and outer_df.count() == 3
        )
    assert list_scratch_paths(spark) == initial_paths and existing_df.count() == 3


def test_scope_cleans_up_on_exception(spark):
    initial_paths = list_scratch_paths(spark)
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        store(spark.range(3)).count() / 0
    assert list_scratch_paths(spark) == initial_paths


def test_scope_preserves_tables_from_unrelated_thread(spark):
    with ThreadPoolExecutor(1) as pool, scratch_scope(spark):
        other_thread_df = pool.submit(store, spark.range(3)).result()
    assert other_thread_df.count() == 3


def test_materialize_keeps_only_final_result(spark):
    initial_paths = list_scratch_paths(spark)
    result = materialize_and_clean_up(
        spark, lambda: store(store(spark.range(5)).filter("id > 0")).filter("id < 4")
    )
    assert len(list_scratch_paths(spark) - initial_paths) == 1 and sorted(
        row.id for row in result.collect()
    ) == [1, 2, 3]


def test_batch_command_keeps_outputs_and_deletes_scratch_tables(spark, tmp_path):
    df = spark.range(0, 60, 1, 1).selectExpr(
        "id", "sin(id) AS age", "int(id % 2) AS is_fraud"
    )
    df.write.parquet(f"{tmp_path}/t")
    initial_paths = list_scratch_paths(spark)
    cli_args = [f"--train={tmp_path}/t", f"--test={tmp_path}/t", "--optimizer=lbfgs"]
    cli.main(["train-logistic", *cli_args, f"--output={tmp_path}/out"])
    assert list_scratch_paths(spark) == initial_paths
    cli.main(
        [
            "score",
            f"--trained={tmp_path}/out",
            f"--test={tmp_path}/t",
            f"--output={tmp_path}/again",
        ]
    )
    assert spark.read.csv(f"{tmp_path}/again/probabilities", header=True).count() == 60

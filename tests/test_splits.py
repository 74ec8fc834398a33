from collections import Counter

import numpy as np
import pandas as pd
import pytest

from riskloom.operators.splits import (
    sample_rows,
    sample_fraction,
    split,
    with_folds,
    with_split,
)
from riskloom.queries import splits
from tests.frames import collect_sorted_by_id, column, read, table


def test_small_class_has_no_holdout_rows(spark):
    train_df, holdout_df = split(
        table(spark, "y int", *[0] * 9, *[1] * 4), stratify="y"
    )
    assert column(holdout_df, "y") == [0]
    assert sorted(column(train_df, "id") + column(holdout_df, "id")) == list(range(13))


def test_last_unstratified_fold_gets_remainder(spark):
    assert Counter(column(with_folds(spark.range(11), 3), "fold")) == {0: 3, 1: 3, 2: 5}
    assert column(with_folds(spark.range(2), 3), "fold") == [2, 2]


def test_stratification_supports_strings_and_nulls(spark):
    df = table(spark, "y string", *["it's"] * 7, *[None] * 2)
    sizes = Counter(
        map(tuple, with_folds(df, 3, stratify="y").select("y", "fold").collect())
    )
    assert sizes == {
        ("it's", 0): 3,
        ("it's", 1): 2,
        ("it's", 2): 2,
        (None, 0): 1,
        (None, 1): 1,
    }


@pytest.mark.parametrize(("share", "size"), [(0, 0), (0.29, 29), (1, 100)])
def test_sample_fraction_size_is_unaffected_by_float_rounding(spark, share, size):
    assert sample_fraction(spark.range(100), share).count() == size


def test_sample_larger_than_table_returns_all_rows(spark):
    assert sample_rows(spark.range(5), 9).count() == 5
    assert sample_rows(spark.range(0), 9).count() == 0


def test_split_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = spark.range(2000)
    assignments = column(with_split(df), "split_name")
    assert (
        column(with_split(df.orderBy(df.id.desc()).repartition(5)), "split_name")
        == assignments
    )
    assert column(with_split(df, seed=1), "split_name") != assignments


def test_folds_are_uncorrelated_with_key(spark):
    folds = np.array(column(with_folds(spark.range(20_000)), "fold"))
    for covariate in (
        np.arange(len(folds)),
        np.arange(len(folds)) % 5,
        np.roll(folds, 1),
    ):
        assert abs(np.corrcoef(folds, covariate)[0, 1]) < 0.03


def test_split_queries_have_exact_sizes_and_write_both_sets(spark, small_dir, tmp_path):
    train = read(small_dir, "txn_train")
    unstratified = collect_sorted_by_id(
        splits.split_random(spark, small_dir, str(tmp_path))
    )
    assert (unstratified.split_name == "holdout").sum() == len(train) // 5
    for name in ("train", "holdout"):
        expected = train[unstratified.split_name == name].reset_index(drop=True)
        pd.testing.assert_frame_equal(
            collect_sorted_by_id(pd.read_parquet(tmp_path / name)),
            expected,
            check_dtype=False,
        )

    stratified = collect_sorted_by_id(splits.split_stratified(spark, small_dir))
    holdout = stratified[stratified.split_name == "holdout"]
    assert holdout.is_fraud.value_counts().equals(train.is_fraud.value_counts() // 5)


def test_fold_queries_have_exact_sizes(spark, small_dir):
    unstratified = collect_sorted_by_id(splits.kfold(spark, small_dir))
    assert list(np.bincount(unstratified.fold)[:4]) == [len(unstratified) // 5] * 4
    for _, rows in collect_sorted_by_id(
        splits.kfold_stratified(spark, small_dir)
    ).groupby("is_fraud"):
        assert list(np.bincount(rows.fold)) == list(
            np.bincount(np.arange(len(rows)) % 5)
        )


def test_sampling_preserves_row_values(spark, medium_dir):
    train = read(medium_dir, "txn_train")
    sample = collect_sorted_by_id(splits.sample_n(spark, medium_dir))
    assert len(sample) == 3000
    pd.testing.assert_frame_equal(
        sample, train[train.id.isin(sample.id)].reset_index(drop=True)
    )
    stratified_sample = collect_sorted_by_id(
        splits.sample_stratified(spark, medium_dir)
    )
    assert stratified_sample.is_fraud.value_counts().equals(
        train.is_fraud.value_counts() // 100
    )

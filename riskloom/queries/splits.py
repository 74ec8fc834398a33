"""Holdout splits, folds and samples of the training table. All are deterministic regardless of input partitioning."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.cleaning import nan_to_null
from riskloom.operators.splits import (
    sample_rows,
    sample_fraction,
    with_folds,
    with_split,
)
from riskloom.queries._tables import read_train
from riskloom.schema import KEY, LABEL
from riskloom.sources.outputs import Output
from riskloom.workspace import run_concurrently


def split_random(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hold out exactly 20% of the rows, write both splits in full and return each row's split assignment."""
    return _written(with_split(read_train(spark, data_dir)), Output(spark, output))


def split_stratified(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Hold out exactly 20% of each class, write both splits in full and return each row's split assignment."""
    return _written(
        with_split(read_train(spark, data_dir), stratify=LABEL), Output(spark, output)
    )


def _written(split_df: DataFrame, writer: Output) -> DataFrame:
    run_concurrently(
        writer.spark,
        lambda: writer.table(
            "train", split_df.filter("split_name = 'train'").drop("split_name")
        ),
        lambda: writer.table(
            "holdout", split_df.filter("split_name = 'holdout'").drop("split_name")
        ),
    )
    return split_df.select(KEY, LABEL, "split_name")


def kfold(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Assign rows to equal-sized cross-validation folds, with any remainder in the last fold."""
    return with_folds(read_train(spark, data_dir), n_folds).select(KEY, LABEL, "fold")


def kfold_stratified(spark: SparkSession, data_dir: str, n_folds: int = 5) -> DataFrame:
    """Assign rows to cross-validation folds, stratified by label to preserve the fraud rate in each fold."""
    return with_folds(read_train(spark, data_dir), n_folds, stratify=LABEL).select(
        KEY, LABEL, "fold"
    )


def sample_n(spark: SparkSession, data_dir: str, n_rows: int = 3000) -> DataFrame:
    """Return a fixed-size uniform sample for manual inspection or local experiments."""
    return nan_to_null(sample_rows(read_train(spark, data_dir), n_rows))


def sample_stratified(
    spark: SparkSession, data_dir: str, share: float = 0.01, seed: int = 182
) -> DataFrame:
    """Sample an exact fraction of each class for quick experiments, preserving the fraud rate."""
    return nan_to_null(
        sample_fraction(read_train(spark, data_dir), share, stratify=LABEL, seed=seed)
    )

"""Readers for the standard tables and SQL helpers for the DuckDB reference queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import union_with_source
from riskloom.operators.vectors import filter_complete_vectors
from riskloom.schema import CATEGORICAL, LABEL, NUMERIC
from riskloom.sources.tables import read_table

EMBEDDING_WIDTH = 64


def read_train(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_train")


def read_test(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "txn_test")


def read_train_and_combined(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return the training set for fitting and the train/test union, tagged by ``source``, for transforming."""
    train_df = read_train(spark, data_dir)
    return train_df, union_with_source(
        {"train": train_df.drop(LABEL), "test": read_test(spark, data_dir)}
    )


def read_labelled_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled_df = read_table(spark, data_dir, "embeddings").filter("label IS NOT NULL")
    return filter_complete_vectors(labelled_df, "embedding", EMBEDDING_WIDTH).select(
        "vec_id", "features", "label"
    )


def format_per_column(
    template: str, columns: Sequence[str] = NUMERIC, separator: str = ", "
) -> str:
    """Render the template for each column, substituting its name for ``{c}``, and join the results."""
    return separator.join(template.format(c=name) for name in columns)


def quantile(sorted_list: str, numerator: str | int, denominator: int) -> str:
    """Build SQL for the interpolated quantile of a sorted list, using integer arithmetic for an exact position."""
    scaled_index = f"({numerator} * (len({sorted_list}) - 1))"
    low, high = (
        f"{sorted_list}[({scaled_index} + {offset}) // {denominator} + 1]"
        for offset in (0, denominator - 1)
    )
    return f"({low} + ({high} - {low}) * (({scaled_index} % {denominator}) / {denominator}))"


_NAN_TO_NULL_SQL = format_per_column("IF(isnan({c}), NULL, {c}) AS {c}")

# train, test and both_tables replace NaN with null. cells and levels unpivot the training set's numeric and
# categorical columns respectively.
BASE_CTES = f"""
WITH RECURSIVE
train AS (SELECT * REPLACE ({_NAN_TO_NULL_SQL}) FROM txn_train),
test AS (SELECT * REPLACE ({_NAN_TO_NULL_SQL}) FROM txn_test),
both_tables AS (SELECT 'train' AS source, * EXCLUDE (is_fraud) FROM train UNION ALL SELECT 'test', * FROM test),
cells AS (SELECT id, is_fraud, feature, x FROM train UNPIVOT (x FOR feature IN ({format_per_column("{c}")}))),
levels AS (SELECT feature, level, is_fraud FROM train UNPIVOT (level FOR feature IN ({format_per_column("{c}", CATEGORICAL)})))"""

"""Readers for Parquet tables, catalog tables and CSV files with headers."""

import re
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType

from riskloom.functions import sql
from riskloom.schema import CSV_KEY, KEY, LABEL, LABELLED_TRANSACTION_SCHEMA
from riskloom.session import get_parallelism
from riskloom.sources.csv_fields import infer_column_types, null_if_missing

_CATALOG_NAME = re.compile(r"\w+(\.\w+)*")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_csv(
    spark: SparkSession, path: str, types: Mapping[str, DataType] | None = None
) -> DataFrame:
    """Read CSV files that share the same header. For mixed schemas, use ``riskloom.sources.deliveries``.

    Common missing value markers become null. Types of columns not listed in ``types`` are inferred from all
    their values. A value that cannot be cast to its declared type raises an error.
    """
    raw_df = spark.read.csv(
        path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )
    column_types = {
        name: data_type.simpleString() for name, data_type in (types or {}).items()
    }
    column_types |= infer_column_types(
        raw_df, [name for name in raw_df.columns if name not in column_types]
    )
    return sql.with_expressions(
        raw_df,
        {
            name: f"CAST({null_if_missing(sql.quote(name))} AS {column_types[name]})"
            for name in raw_df.columns
        },
    )


def read_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Read transactions from a catalog table, or from a file or folder of Parquet or CSV with headers."""
    is_file = location.endswith((".csv", ".parquet"))
    if (
        not is_file
        and _CATALOG_NAME.fullmatch(location)
        and spark.catalog.tableExists(location)
    ):
        df = spark.table(location)
    elif any(
        ".csv" in path.rpartition("/")[2].lower()
        for path in spark.read.text(location).inputFiles()
    ):
        types = {field.name: field.dataType for field in LABELLED_TRANSACTION_SCHEMA}
        df = read_csv(spark, location, types | {CSV_KEY: types[KEY]})
    else:
        df = spark.read.parquet(location)
    return df.withColumnRenamed(CSV_KEY, KEY)


def repartition_if_needed(df: DataFrame, key: str = KEY) -> DataFrame:
    """Repartition a newly read table if it has too few partitions to use all cores. Large tables are unchanged."""
    min_partitions = get_parallelism(df.sparkSession)
    return (
        df.repartition(min_partitions, key)
        if df.rdd.getNumPartitions() < min_partitions
        else df
    )


def get_valid_scores(score_log: DataFrame) -> DataFrame:
    """Drop missing scores and deduplicate by transaction and model. Duplicates are combined before the shuffle."""
    return score_log.filter(f"{sql.number('score')} IS NOT NULL").dropDuplicates(
        [KEY, "model_name"]
    )


def join_scores_with_labels(score_log: DataFrame, labelled_df: DataFrame) -> DataFrame:
    """Inner join valid scores with their transaction labels."""
    return get_valid_scores(score_log).join(labelled_df.select(KEY, LABEL), KEY)

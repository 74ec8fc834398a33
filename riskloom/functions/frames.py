"""Helpers for reshaping DataFrames and moving small tables between the driver and Spark."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.functions import sql

# Arrays much larger than this generate too much code for whole-stage codegen with the surrounding operators.
MAX_CODEGEN_ITEMS = 24

_FEATURE_NAMES_KEY = "feature_names"


def stack(df: DataFrame, values: Sequence[str], keep: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per input row and expression in ``values``, with ``keep``, ``column_no`` and ``value``.

    Aggregating this long format takes one scan and a small query plan, regardless of the number of columns.
    """
    keep, array_sql = [sql.quote(name) for name in keep], sql.array(values)
    if len(values) <= MAX_CODEGEN_ITEMS:
        return df.selectExpr(*keep, f"posexplode({array_sql}) AS (column_no, value)")
    isolated_df = df.selectExpr(*keep, f"{sql.isolate_codegen(array_sql)} AS _items")
    return isolated_df.selectExpr(
        *keep, "posexplode_outer(_items) AS (column_no, value)"
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns to long format, dropping missing values."""
    long_df = stack(
        df, [sql.number(name) for name in columns] or [sql.double(None)], keep
    )
    return long_df.where("value IS NOT NULL")


def unpivot_categorical(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot categorical columns to long format as strings. Nulls are kept."""
    return stack(df, [category_level_sql(df, name) for name in columns], keep)


def explode_vector(
    df: DataFrame, vector_column: str = "features", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode a column of non-empty arrays to long format.

    For a plain ``posexplode`` the optimiser would add a size filter that builds every array a second time.
    """
    return df.selectExpr(
        *map(sql.quote, keep),
        f"posexplode_outer({sql.quote(vector_column)}) AS (column_no, value)",
    )


def with_feature_names(
    df: DataFrame, vector_column: str, names: Sequence[str]
) -> DataFrame:
    """Store feature names in an array column's metadata, which Parquet preserves with no per-row overhead.

    Features can't be separate columns, since category level names may differ only by case.
    """
    return df.withMetadata(vector_column, {_FEATURE_NAMES_KEY: list(names)})


def get_feature_names(df: DataFrame) -> dict[str, list[str]]:
    """Return the feature names of each array column annotated by ``with_feature_names``."""
    return {
        field.name: field.metadata[_FEATURE_NAMES_KEY]
        for field in df.schema
        if _FEATURE_NAMES_KEY in field.metadata
    }


def category_level_sql(df: DataFrame, column: str) -> str:
    """Build the SQL for a categorical column's level, cast to string regardless of the column's type."""
    return f"CAST({sql.present(df.schema[column])} AS STRING)"


def value_by_column_sql(values: Iterable[str], column_no: str = "column_no") -> str:
    """Build the SQL that looks up each long-format row's entry in ``values`` by its column index."""
    return f"get({sql.array(values)}, {column_no})"


def column_name(columns: Sequence[str], column_no: str = "column_no") -> str:
    """Build the SQL that maps each long-format row's column index to its column name."""
    return (
        f"CAST({value_by_column_sql(map(sql.literal, columns), column_no)} AS STRING)"
    )


def where_wide(df: DataFrame, condition: str) -> DataFrame:
    """Filter on a condition over many columns without triggering constraint propagation.

    With a regular filter, the optimiser derives a constraint for every subset of the columns aliased downstream,
    which exhausts memory at around twenty columns. A generator drops the same rows without adding constraints.
    """
    return df.selectExpr(
        "*", f"explode(IF({condition}, array(0), NULL)) AS _kept"
    ).drop("_kept")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_source(
    dfs_by_name: Mapping[str, DataFrame], source_column: str = "source"
) -> DataFrame:
    """Union named DataFrames, prepending a column that identifies each row's source."""
    return union_all(
        df.selectExpr(f"{sql.literal(name)} AS {sql.quote(source_column)}", "*")
        for name, df in dfs_by_name.items()
    )


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from fitted state or a short report. Uses Arrow, so reading it starts no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def collect_bounded(df: DataFrame, max_rows: int, what: str) -> pa.Table:
    """Collect a DataFrame as an Arrow table. Raise ``ValueError`` instead of truncating if it exceeds ``max_rows``."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {what}.")
    return table


def max_partition_rows(df: DataFrame) -> int:
    """Return the row count of the largest partition, without evaluating any data columns."""
    partition_counts_df = (
        df.selectExpr("spark_partition_id() AS part").groupBy("part").count()
    )
    return partition_counts_df.selectExpr("coalesce(max(count), 0)").first()[0]

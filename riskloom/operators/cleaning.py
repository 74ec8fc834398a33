"""Feature column selection and row deduplication."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType

from riskloom.functions import sql


def get_feature_columns(
    df: DataFrame, exclude: Sequence[str] = ()
) -> tuple[list[str], list[str]]:
    """Return the numeric and categorical (string) column names, omitting ``exclude`` (e.g. keys and labels)."""
    fields = [field for field in df.schema if field.name not in exclude]
    numeric = [
        field.name
        for field in fields
        if isinstance(field.dataType, NumericType | BooleanType)
    ]
    return numeric, [
        field.name for field in fields if isinstance(field.dataType, StringType)
    ]


def select_features(
    df: DataFrame, exclude: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and the features, casting numeric features to double and replacing NaN with null."""
    numeric, categorical = get_feature_columns(df, [*exclude, *keep])
    numeric_exprs = (f"{sql.number(name)} AS {sql.quote(name)}" for name in numeric)
    return df.selectExpr(*map(sql.quote, [*keep, *categorical]), *numeric_exprs)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null so that missing values have a single representation."""
    return sql.with_expressions(
        df, {field.name: sql.present(field) for field in df.schema}
    )


def drop_duplicates(
    df: DataFrame, columns: Sequence[str], key: str = "id"
) -> DataFrame:
    """Deduplicate on ``columns``, keeping the row with the lowest key. NaN is converted to null first.

    Uses an aggregation, so any number of duplicates is combined map-side before the shuffle.
    """
    dedup_columns = [sql.quote(name) for name in columns]
    other_columns = [
        sql.quote(name) for name in df.columns if name not in (key, *columns)
    ]
    # The leading hash lets the aggregation's sort resolve nearly every comparison on a single value.
    grouped = nan_to_null(df).groupBy(F.xxhash64(*dedup_columns), *dedup_columns)
    deduplicated = grouped.agg(
        F.min(F.struct(sql.quote(key), *other_columns)).alias("_first")
    )
    return deduplicated.select(*dedup_columns, "_first.*").select(
        *map(sql.quote, df.columns)
    )

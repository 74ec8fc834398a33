"""Data profiling from a single table of value counts, so that a dozen reports share one scan of the input.

Exact distinct counts must shuffle each column's distinct values anyway. Persisting those with their per-class counts
is enough to compute every univariate statistic. Only cross-column statistics still scan the input rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.frames import (
    column_name,
    category_level_sql,
    value_by_column_sql,
    stack,
)
from riskloom.operators.cleaning import get_feature_columns
from riskloom.operators.statistics import FREQUENCY_COLUMN
from riskloom.profiling.distributions import Profile
from riskloom.profiling.tables import class_balance, top_categories_from_counts
from riskloom.workspace import store


class ValueCountProfile(Profile):
    """A ``Profile`` backed by value counts, with a few extra reports. For a single report, ``Profile`` is cheaper."""

    def __init__(
        self, df: DataFrame, identifiers: Sequence[str] = (), label: str | None = None
    ):
        numeric_columns = get_feature_columns(df, identifiers)[0]
        # Casting bigint or decimal to double can lose precision, so those are also grouped by their string value.
        lossless_columns = [
            name
            for name, dtype in df.dtypes
            if name in numeric_columns and not dtype.startswith(("bigint", "decimal"))
        ]
        value_exprs = [
            f"struct({sql.number(name) if name in numeric_columns else sql.double(None)} AS number, "
            f"{'string(NULL)' if name in lossless_columns else category_level_sql(df, name)} AS text)"
            for name in df.columns
        ]
        labelled_df = sql.with_expressions(
            df, {"_class": sql.quote(label) if label else "0"}
        )
        grouped_values = stack(labelled_df, value_exprs, ["_class"]).groupBy(
            "column_no", "value.number", "value.text", "_class"
        )
        self.counts = store(grouped_values.agg(F.count("*").alias(FREQUENCY_COLUMN)))
        super().__init__(df, identifiers, label)

    def overview(self, column_stats: DataFrame) -> DataFrame:
        """Build the same report as ``riskloom.profiling.tables.overview`` from the result of ``columns()``."""
        names, types = (
            sql.array(map(sql.literal, values)) for values in zip(*self.df.dtypes)
        )
        indexed_df = column_stats.selectExpr(
            "*", f"int(array_position({names}, column_name)) - 1 AS column_no"
        )
        summary_exprs = (
            f"{types}[column_no] AS data_type",
            "n_present + n_missing AS n_rows",
            "n_present",
        )
        return indexed_df.selectExpr(
            "column_no", "column_name", *summary_exprs
        ).orderBy("column_no")

    def class_balance(self) -> DataFrame:
        """Return each class's row count, proportion and balanced class weight."""
        class_counts = self.counts.filter("column_no = 0").select(
            F.col("_class").alias(self.label), FREQUENCY_COLUMN
        )
        return class_balance(class_counts, self.label, copies=FREQUENCY_COLUMN)

    def top_categories(self, top_n: int = 10) -> DataFrame:
        columns = [
            *self.categorical,
            *(name for name in self.binary if name != self.label),
        ]
        levels = (
            self._of(columns)
            .selectExpr("*", "coalesce(string(int(number)), text) AS value")
            .dropna(subset="value")
        )
        agg_exprs = F.expr(f"sum({FREQUENCY_COLUMN}) AS n_rows"), F.expr(
            f"sum(IF(_class = 1, {FREQUENCY_COLUMN}, 0)) AS positives"
        )
        return top_categories_from_counts(
            levels.groupBy("column_no", "value").agg(*agg_exprs),
            columns,
            top_n,
            bool(self.label),
        )

    def _of(self, columns: Sequence[str]) -> DataFrame:
        """Return the value counts for ``columns``, with ``column_no`` remapped to the index in that list."""
        indices = [
            sql.literal(columns.index(name) if name in columns else None)
            for name in self.df.columns
        ]
        return sql.with_expressions(
            self.counts, {"column_no": f"int({value_by_column_sql(indices)})"}
        ).filter("column_no >= 0")

    def _cells(self, columns, by=()):
        class_exprs = (f"_class AS {sql.quote(name)}" for name in by)
        non_null_counts = self._of(columns).filter("number IS NOT NULL")
        return non_null_counts.selectExpr(
            "column_no", "number AS value", FREQUENCY_COLUMN, *class_exprs
        )

    def _distinct_counts(self):
        value_counts = self.counts.groupBy("column_no", "number", "text").agg(
            F.sum(FREQUENCY_COLUMN).alias("n")
        )
        is_present = "(number IS NOT NULL OR text IS NOT NULL)"
        return value_counts.groupBy(
            F.expr(f"{column_name(self.df.columns)} AS column_name")
        ).agg(
            F.expr(f"sum(IF({is_present}, n, 0)) AS n_present"),
            F.expr(f"sum(IF({is_present}, 0, n)) AS n_missing"),
            F.expr(f"count_if({is_present}) AS n_distinct"),
        )

    def _shapes(self, numeric_columns):
        """Compute distribution statistics in two passes (means, then central moments), as Spark has no weighted moments."""
        value_counts = self._cells(numeric_columns)
        n = f"sum({FREQUENCY_COLUMN})"
        mean = f"IF(min(value) = max(value), min(value), sum({FREQUENCY_COLUMN} * value) / {n})"
        means = dict(value_counts.groupBy("column_no").agg(F.expr(mean)).collect())
        centre = value_by_column_sql(
            sql.double(means.get(column_no))
            for column_no in range(len(numeric_columns))
        )
        m1, m2, m3 = (
            f"(sum({' * '.join([FREQUENCY_COLUMN, *['offset'] * power])}) / {n})"
            for power in (1, 2, 3)
        )
        variance = f"({m2} - pow({m1}, 2))"
        skewness = f"try_divide({m3} - 3 * {m1} * {m2} + 2 * pow({m1}, 3), pow({variance}, 1.5))"
        agg_exprs = [
            "bool_and(value IN (0D, 1D))",
            skewness,
            n,
            f"min(centre) + {m1}",
            variance,
        ]
        centred_df = value_counts.selectExpr(
            "*", f"double({centre}) AS centre"
        ).selectExpr("*", "value - centre AS offset")
        return centred_df.groupBy("column_no").agg(
            *map(F.expr, agg_exprs), F.min("value"), F.max("value")
        )

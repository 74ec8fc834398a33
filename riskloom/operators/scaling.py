"""Clipping, scaling and binning of numeric columns. Missing values are preserved."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import sql
from riskloom.functions.frames import (
    get_feature_names,
    create_local_df,
    with_feature_names,
)
from riskloom.operators.statistics import moments, compute_quantiles
from riskloom.stages import Estimator, Transformer


@dataclass
class Winsorizer(Estimator):
    """Computes exact lower and upper quantiles of each column to use as clipping bounds."""

    columns: Sequence[str]
    lower_share: float = 0.01
    upper_share: float = 0.99

    def _fit(self, df):
        if self.lower_share > self.upper_share:
            raise ValueError("The lower share exceeds the upper one.")
        return WinsorizerModel(
            compute_quantiles(df, self.columns, [self.lower_share, self.upper_share])
        )


@dataclass
class WinsorizerModel(Transformer):
    """Clips each column to its fitted bounds. Columns with no training values are left unchanged."""

    bounds: dict[str, Sequence[float | None]]

    def _transform(self, df):
        clip_exprs = {
            name: f"IF({sql.number(name)} IS NULL, NULL, {sql.clip(sql.number(name), low, high)})"
            for name, (low, high) in self.bounds.items()
        }
        return sql.with_expressions(df, clip_exprs)

    def state(self, spark: SparkSession) -> DataFrame:
        rows = [(name, *bounds) for name, bounds in self.bounds.items()]
        return create_local_df(
            spark, rows, "feature string, clip_low double, clip_high double"
        )


@dataclass
class StandardScaler(Estimator):
    """Subtracts the mean and divides by the population standard deviation, or by 1 for a constant column.

    MLlib's ``StandardScaler`` uses the sample standard deviation and cannot skip missing values.
    """

    columns: Sequence[str]

    def _fit(self, df):
        return ScalerModel(
            {
                name: [stats.mean, stats.scale]
                for name, stats in moments(df, self.columns).items()
            }
        )


@dataclass
class MinMaxScaler(Estimator):
    """Rescales the training range to ``[low, high]``. Constant columns map to ``low``; new values are not clipped."""

    columns: Sequence[str]
    low: float = 0.0
    high: float = 1.0

    def _fit(self, df):
        if self.low >= self.high:
            raise ValueError("The target range is empty.")
        scaling_params = {
            name: [stats.min, (stats.max - stats.min or 1.0) if stats.count else None]
            for name, stats in moments(df, self.columns).items()
        }
        return ScalerModel(scaling_params, self.low, self.high - self.low)


@dataclass
class ScalerModel(Transformer):
    """Scales each column as ``(x - origin) / unit * target_unit + target_origin`` using its fitted parameters.

    Columns with no training values become null.
    """

    origin_and_unit: dict[str, Sequence[float | None]]
    target_origin: float = 0.0
    target_unit: float = 1.0

    def _transform(self, df):
        target = (self.target_origin, self.target_unit)
        exprs = {
            name: _rescale_sql(sql.number(name), source, target)
            for name, source in self.origin_and_unit.items()
        }
        return sql.with_expressions(df, exprs)

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        """Restore the original scale, accurate to about 1e-15 of the column's largest magnitude."""
        return sql.with_expressions(
            df,
            {
                name: self._restored(name, sql.number(name))
                for name in self.origin_and_unit
            },
        )

    def inverse_transform_vector(
        self, df: DataFrame, vector_col: str, output_col: str
    ) -> DataFrame:
        """Inverse-transform an array column by feature name, and copy its feature names to ``output_col``."""
        names = get_feature_names(df)[vector_col]
        if unknown_features := [
            name for name in names if name not in self.origin_and_unit
        ]:
            raise ValueError(
                f"The scaler doesn't know the features {unknown_features}."
            )
        array_expr = sql.array(
            self._restored(name, f"{sql.quote(vector_col)}[{i}]")
            for i, name in enumerate(names)
        )
        return with_feature_names(
            sql.with_expressions(
                df, {output_col: f"CAST({array_expr} AS ARRAY<DOUBLE>)"}
            ),
            output_col,
            names,
        )

    def _restored(self, name: str, value_expr: str) -> str:
        return _rescale_sql(
            value_expr,
            (self.target_origin, self.target_unit),
            self.origin_and_unit[name],
        )

    def state(self, spark: SparkSession) -> DataFrame:
        rows = [(name, *params) for name, params in self.origin_and_unit.items()]
        return create_local_df(
            spark, rows, "feature string, origin double, unit double"
        )


def _rescale_sql(
    value_expr: str, source: Sequence[float | None], target: Sequence[float | None]
) -> str:
    origin, unit, target_origin, target_unit = map(sql.double, (*source, *target))
    return f"({value_expr} - {origin}) / {unit} * {target_unit} + {target_origin}"


@dataclass
class Binner(Estimator):
    """Computes equal-frequency ('quantile') or equal-width ('uniform') bin edges. Duplicate edges are dropped."""

    columns: Sequence[str]
    n_bins: int = 5
    strategy: str = "quantile"

    def _fit(self, df):
        if self.strategy == "quantile":
            edges = compute_quantiles(
                df,
                self.columns,
                [Fraction(i, self.n_bins) for i in range(self.n_bins + 1)],
            )
        elif self.strategy == "uniform":
            stats = moments(df, self.columns)
            edges = {
                name: equal_width_edges(m.min, m.max, self.n_bins) if m.count else []
                for name, m in stats.items()
            }
        else:
            raise ValueError(
                f"Unknown strategy {self.strategy!r}; use 'quantile' or 'uniform'."
            )
        return BinnerModel(
            {name: sorted(set(values) - {None}) for name, values in edges.items()}
        )


def equal_width_edges(low: float, high: float, n_bins: int) -> list[float]:
    """Return equal-width bin edges. The last edge is exactly ``high``."""
    width = (high - low) / n_bins
    return [low + i * width for i in range(n_bins)] + [high]


@dataclass
class BinnerModel(Transformer):
    """Adds a 0-based ``<column>_bin`` index. Values outside the training range go in the first or last bin."""

    edges: dict[str, Sequence[float]]

    def _transform(self, df):
        bin_exprs = {}
        for name, edges in self.edges.items():
            value_expr = sql.number(name)
            index_expr = sql.total(
                [
                    sql.flag(f"{value_expr} >= {sql.double(edge)}")
                    for edge in edges[1:-1]
                ]
            )
            bin_exprs[f"{name}_bin"] = (
                f"IF({value_expr} IS NULL, NULL, {index_expr})"
                if edges
                else "CAST(NULL AS INT)"
            )
        return sql.with_expressions(df, bin_exprs)

    def state(self, spark: SparkSession) -> DataFrame:
        rows = [
            (name, edge_no, edge)
            for name, edges in self.edges.items()
            for edge_no, edge in enumerate(edges)
        ]
        return create_local_df(spark, rows, "feature string, edge_no int, edge double")

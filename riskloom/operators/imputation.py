"""Missing value imputation with one fill value per column. For KNN imputation, see ``riskloom.neighbours``."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import sql
from riskloom.functions.frames import create_local_df, stack
from riskloom.operators.statistics import compute_modes, moments, compute_quantiles
from riskloom.stages import Estimator, Transformer
from riskloom.workspace import run_concurrently

DEFAULT_NUMBER = 0.0
DEFAULT_LEVEL = "unknown"


@dataclass
class Imputer(Estimator):
    """Learns a fill value for every column, even complete ones, since new data may have missing values anywhere.

    Numeric columns use the 'mean', the exact 'median' or, with 'constant', 0. Categorical columns use the mode.
    A column whose values are all missing falls back to 0 or 'unknown'.
    """

    numeric: Sequence[str] = ()
    categorical: Sequence[str] = ()
    strategy: str = "mean"

    def _fit(self, df):
        numeric_fills, modes = run_concurrently(
            df.sparkSession, lambda: self._numbers(df), lambda: self._levels(df)
        )
        return ImputerModel(
            {
                name: (
                    DEFAULT_NUMBER
                    if numeric_fills[name] is None
                    else numeric_fills[name]
                )
                for name in self.numeric
            },
            {
                name: DEFAULT_LEVEL if modes[name] is None else modes[name]
                for name in self.categorical
            },
        )

    def _levels(self, df):
        return compute_modes(df, self.categorical) if self.categorical else {}

    def _numbers(self, df):
        if self.strategy == "constant" or not self.numeric:
            return dict.fromkeys(self.numeric)
        if self.strategy == "mean":
            return {
                name: stats.mean for name, stats in moments(df, self.numeric).items()
            }
        if self.strategy == "median":
            return {
                name: median
                for name, (median,) in compute_quantiles(
                    df, self.numeric, [0.5]
                ).items()
            }
        raise ValueError(
            f"Unknown strategy {self.strategy!r}; use 'mean', 'median' or 'constant'."
        )


@dataclass
class ImputerModel(Transformer):
    """Replaces null and NaN with the fitted fill values, leaving other values unchanged."""

    numbers: dict[str, float]
    levels: dict[str, str]

    def _transform(self, df):
        numeric = {
            name: f"coalesce({sql.number(name)}, {sql.double(fill)})"
            for name, fill in self.numbers.items()
        }
        categorical = {
            name: f"coalesce({sql.quote(name)}, {sql.literal(fill)})"
            for name, fill in self.levels.items()
        }
        return sql.with_expressions(df, numeric | categorical)

    def state(self, spark: SparkSession) -> DataFrame:
        """Return the fill values, one row per column."""
        rows = [(name, fill, None) for name, fill in self.numbers.items()]
        rows += [(name, None, fill) for name, fill in self.levels.items()]
        return create_local_df(
            spark, rows, "feature string, fill_number double, fill_level string"
        )


def require_complete(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise ``ValueError`` if any of the columns contains a missing value."""
    missing = stack(
        df, [f"{sql.present(df.schema[name])} IS NULL" for name in columns]
    ).filter("value")
    incomplete = sorted(
        columns[row.column_no]
        for row in missing.select("column_no").distinct().collect()
    )
    if incomplete:
        raise ValueError(f"Values are still missing in {', '.join(incomplete)}.")

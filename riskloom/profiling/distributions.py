"""Distribution statistics for plotting a table's numeric columns."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.frames import (
    column_name,
    create_local_df,
    value_by_column_sql,
    unpivot_numeric,
)
from riskloom.operators.cleaning import get_feature_columns
from riskloom.operators.scaling import equal_width_edges
from riskloom.operators.statistics import (
    FREQUENCY_COLUMN,
    MOMENT_AGGREGATES,
    Moments,
    compute_grouped_quantiles,
)
from riskloom.profiling.correlation import correlations
from riskloom.profiling.tables import count_distinct_values, top_categories

QUARTILES = (0.25, 0.5, 0.75)
WHISKER_IQR_MULTIPLIER = 1.5
# At ten bandwidths, a Gaussian kernel is 2e-22 of its peak, far below double precision.
KERNEL_CUTOFF = 10


class Profile:
    """Profiling reports for one table, sharing statistics to avoid repeated scans.

    A column's role is 'identifier' if it is listed in ``identifiers``, 'categorical' for strings, 'binary' for
    numeric columns containing only 0 and 1, and otherwise 'numeric'. Distribution reports cover 'numeric' columns.
    """

    def __init__(
        self, df: DataFrame, identifiers: Sequence[str] = (), label: str | None = None
    ):
        self.df = df
        self.identifiers = identifiers
        self.label = label
        numeric_columns, self.categorical = get_feature_columns(df, identifiers)
        self.moments: dict[str, Moments] = {}
        self._skewness: dict[str, float | None] = {}
        for column_no, is_binary, skewness, *moment_values in sorted(
            self._shapes(numeric_columns).collect()
        ):
            if not is_binary:
                moments = self.moments[numeric_columns[column_no]] = Moments(
                    *moment_values
                )
                self._skewness[numeric_columns[column_no]] = (
                    skewness if moments.varies else None
                )
        self.numeric = list(self.moments)
        self.binary = [name for name in numeric_columns if name not in self.moments]

    def _cells(
        self, columns: Sequence[str], group_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Unpivot non-missing values to long format, with a frequency column and any grouping columns."""
        return unpivot_numeric(self.df, columns, group_columns).withColumn(
            FREQUENCY_COLUMN, F.lit(1)
        )

    def _shapes(self, numeric_columns: Sequence[str]) -> DataFrame:
        """Compute the is-binary flag, skewness and ``Moments`` of each column that has non-missing values."""
        aggregates = [
            "bool_and(value IN (0D, 1D))",
            "skewness(value)",
            *MOMENT_AGGREGATES,
        ]
        return (
            self._cells(numeric_columns)
            .groupBy("column_no")
            .agg(*map(F.expr, aggregates))
        )

    def _distinct_counts(self) -> DataFrame:
        return count_distinct_values(self.df)

    @cached_property
    def quartiles(self) -> dict[str, list[float]]:
        quartiles_by_column = compute_grouped_quantiles(
            self._cells(self.numeric), ["column_no"], QUARTILES
        )
        return {
            name: quartiles_by_column[(column_no,)]
            for column_no, name in enumerate(self.numeric)
        }

    def role(self, column: str) -> str:
        if column in self.identifiers:
            return "identifier"
        return (
            "numeric"
            if column in self.numeric
            else "binary" if column in self.binary else "categorical"
        )

    def columns(self) -> DataFrame:
        """Return each column's role and counts, plus mean, sample standard deviation, range and quartiles if numeric."""
        stat_names = ["mean", "std", "min_value", "p25", "p50", "p75", "max_value"]
        rows = []
        for name in self.df.columns:
            stats = [None] * len(stat_names)
            if moments := self.moments.get(name):
                std = (moments.sample_std or 0.0) if moments.count > 1 else None
                stats = [
                    moments.mean,
                    std,
                    moments.min,
                    *self.quartiles[name],
                    moments.max,
                ]
            rows.append((name, self.role(name), *stats))
        schema = "column_name string, column_role string, " + ", ".join(
            f"{name} double" for name in stat_names
        )
        summary_df = self._distinct_counts().join(
            F.broadcast(self._table(rows, schema)), "column_name"
        )
        return summary_df.select(
            "column_name",
            "column_role",
            "n_present",
            "n_missing",
            "n_distinct",
            *stat_names,
        )

    def boxes(self) -> DataFrame:
        """Return box plot quartiles, whiskers and outlier counts, ranking columns with outliers by outlier count."""
        quartiles = {
            (column_no,): self.quartiles[name]
            for column_no, name in enumerate(self.numeric)
        }
        rank = "IF(n_outliers > 0, row_number() OVER (ORDER BY n_outliers DESC, feature), NULL)"
        return self._boxes([], quartiles).selectExpr("*", f"{rank} AS outlier_rank")

    def boxes_by_label(self) -> DataFrame:
        """Return box plot quartiles, whiskers and outlier counts for each class."""
        long_df = self._cells(self.numeric, [self.label])
        return self._boxes(
            [self.label],
            compute_grouped_quantiles(long_df, ["column_no", self.label], QUARTILES),
        )

    def _boxes(
        self, group_columns: Sequence[str], quartiles: dict[tuple, list[float]]
    ) -> DataFrame:
        """Compute box plot statistics.

        Outliers lie strictly more than 1.5 IQR outside the quartiles. Whiskers end at the most extreme non-outliers.
        """
        keys = ["column_no", *group_columns]
        long_df = self._cells(self.numeric, group_columns)
        schema = f"{long_df.select(*map(sql.quote, keys)).schema.toDDL()}, p25 double, p50 double, p75 double"
        quartiles_df = self._table(
            [(*group, *values) for group, values in quartiles.items()], schema
        )
        iqr_margin = f"{sql.double(WHISKER_IQR_MULTIPLIER)} * (p75 - p25)"
        inlier_value = f"IF(value >= p25 - {iqr_margin} AND value <= p75 + {iqr_margin}, value, NULL)"
        grouped = long_df.join(F.broadcast(quartiles_df), keys).groupBy(
            *map(sql.quote, keys)
        )
        stats_df = grouped.agg(
            F.sum(FREQUENCY_COLUMN).alias("n_values"),
            *(F.min(name).alias(name) for name in ("p25", "p50", "p75")),
            F.expr(f"min({inlier_value}) AS whisker_low"),
            F.expr(f"max({inlier_value}) AS whisker_high"),
            F.expr(
                f"sum(IF({inlier_value} IS NULL, {FREQUENCY_COLUMN}, 0)) AS n_outliers"
            ),
        )
        return stats_df.selectExpr(f"{column_name(self.numeric)} AS feature", "*").drop(
            "column_no"
        )

    def histograms(self, n_bins: int = 50) -> DataFrame:
        """Count values in equal-width bins, including empty bins. The last bin includes the maximum."""
        ranges = [
            (m.min, m.max) if m.varies else (m.min - 0.5, m.max + 0.5)
            for m in self.moments.values()
        ]
        low = value_by_column_sql(sql.double(low) for low, _ in ranges)
        width = value_by_column_sql(
            sql.double((high - low) / n_bins) for low, high in ranges
        )
        # Floating-point division can be off by one bin for a value on an edge, so correct it against the edges.
        estimated_bin = f"floor({sql.share(f'value - {low}', width)})"
        is_below = f"value < {low} + guess * {width}"
        is_above = f"value >= {low} + (guess + 1) * {width}"
        corrected_bin = f"int(least(guess - {sql.flag(is_below)} + {sql.flag(is_above)}, {n_bins - 1}))"
        long_df = self._cells(self.numeric).selectExpr("*", f"{estimated_bin} AS guess")
        counts_df = long_df.groupBy(
            "column_no", F.expr(f"{corrected_bin} AS bin_no")
        ).agg(F.sum(FREQUENCY_COLUMN).alias("count"))

        rows = []
        for column_no, name in enumerate(self.numeric):
            edges = equal_width_edges(*ranges[column_no], n_bins)
            rows += [
                (column_no, name, bin_no, *edges[bin_no : bin_no + 2])
                for bin_no in range(n_bins)
            ]
        bins_df = self._table(
            rows,
            "column_no int, feature string, bin_no int, bin_low double, bin_high double",
        )
        return bins_df.join(
            F.broadcast(counts_df), ["column_no", "bin_no"], "left"
        ).selectExpr(
            "feature", "bin_no", "bin_low", "bin_high", "coalesce(count, 0) AS n_values"
        )

    def densities(self, n_points: int = 200) -> DataFrame:
        """Compute a Gaussian KDE on a uniform grid for each non-constant column, using Scott's rule for bandwidth.

        Duplicate values are aggregated first, and each contributes only to grid points within the kernel cutoff.
        The bandwidth shrinks as the table grows, which reduces the work per value.
        """
        non_constant = {name: m for name, m in self.moments.items() if m.varies}
        kernels_df = self._table(
            [
                (
                    column_no,
                    name,
                    m.count,
                    m.min,
                    m.max - m.min,
                    m.sample_std * m.count**-0.2,
                )
                for column_no, (name, m) in enumerate(non_constant.items())
            ],
            "column_no int, feature string, n bigint, low double, span double, bandwidth double",
        )
        last_index = n_points - 1
        grid_value = f"low + point_no * span / {last_index}"
        first_point = f"greatest(floor((value - {KERNEL_CUTOFF} * bandwidth - low) / span * {last_index}), 0)"
        last_point = f"least(ceil((value + {KERNEL_CUTOFF} * bandwidth - low) / span * {last_index}), {last_index})"
        kernel_sums_df = (
            self._cells(list(non_constant))
            .groupBy("column_no", "value")
            .agg(F.sum(FREQUENCY_COLUMN).alias("count"))
            .join(F.broadcast(kernels_df), "column_no")
            .selectExpr(
                "*",
                f"explode(sequence(int({first_point}), int({last_point}))) AS point_no",
            )
            .selectExpr(
                "column_no",
                "point_no",
                "count",
                f"({grid_value} - value) / bandwidth AS z",
            )
            .groupBy("column_no", "point_no")
            .agg(F.expr("sum(count * exp(-z * z / 2)) AS mass"))
        )
        grid_df = kernels_df.selectExpr(
            "*", f"explode(sequence(0, {last_index})) AS point_no"
        )
        density = (
            f"coalesce(mass, 0) / (n * bandwidth * {sql.double(math.sqrt(math.tau))})"
        )
        return grid_df.join(
            F.broadcast(kernel_sums_df), ["column_no", "point_no"], "left"
        ).selectExpr(
            "feature",
            "point_no",
            f"{grid_value} AS grid_value",
            f"{density} AS density",
        )

    def skewness(self) -> DataFrame:
        """Return population skewness with its grade, direction and rank by magnitude; all null for constant columns."""
        return self._table(
            self._skewness.items(), "feature string, skewness double"
        ).selectExpr(
            "*",
            """CASE WHEN abs(skewness) > 1 THEN 'Highly Skewed'
                    WHEN abs(skewness) > 0.5 THEN 'Moderately Skewed'
                    WHEN skewness IS NOT NULL THEN 'Fairly Symmetric' END AS grade""",
            "CASE WHEN skewness > 0 THEN 'Right (+)' WHEN skewness <= 0 THEN 'Left (-)' END AS direction",
            "IF(skewness IS NULL, NULL, row_number() OVER (ORDER BY abs(skewness) DESC, feature)) AS skew_rank",
        )

    def correlations(self, top_n: int = 10) -> DataFrame:
        """Return pairwise correlations of the numeric columns, ranking the highest and lowest."""
        return correlations(
            self.df,
            {name: median for name, (_, median, _) in self.quartiles.items()},
            top_n,
        )

    def top_categories(self, top_n: int = 10) -> DataFrame:
        """Return the most frequent categories of the categorical and binary features, with class percentages."""
        binary_columns = [name for name in self.binary if name != self.label]
        return top_categories(
            self.df, self.categorical, binary_columns, self.label, top_n
        )

    def _table(self, rows, schema: str) -> DataFrame:
        return create_local_df(self.df.sparkSession, rows, schema)

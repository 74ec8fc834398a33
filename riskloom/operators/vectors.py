"""Final preprocessing step: assemble columns into one imputed, clipped and scaled feature vector.

The three estimators compute different statistics. Each returns a ``VectorModel``, which holds one ``FeatureSpec`` per
element and builds the vector in a single projection, so it also supports streaming. Regardless of a column's
cardinality, only its frequent levels need a vector element. Rare levels are kept in a lookup table.
"""

import math
from collections.abc import Sequence
from dataclasses import astuple, dataclass, fields, replace
from itertools import groupby

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import sparse, sql
from riskloom.functions.frames import (
    MAX_CODEGEN_ITEMS,
    collect_bounded,
    create_local_df,
    value_by_column_sql,
    explode_vector,
)
from riskloom.operators.cleaning import get_feature_columns
from riskloom.operators.imputation import DEFAULT_NUMBER, Imputer
from riskloom.operators.indicators import Vocabulary, indicator_name
from riskloom.operators.ordering import with_global_row_number
from riskloom.operators.statistics import (
    MAX_DENSE_LEVELS,
    group_counts_by_column,
    compute_clipped_moments,
    collect_level_table,
    to_exact_fraction,
    count_levels,
    moments,
    compute_quantiles,
    sorted_levels,
)
from riskloom.session import limit
from riskloom.stages import Estimator, Transformer
from riskloom.workspace import run_concurrently, materialize

# Up to this many indicators per column are unrolled into separate expressions. More use a loop over the levels.
MAX_UNROLLED_LEVELS = 32
CENTRING_TOLERANCE = 1e-6
RARE_LEVELS = "rare_levels"
STATE_SCHEMA = (
    "feature string, source_column string, category string, "
    "fill_value double, clip_low double, clip_high double, mean double, std double"
)


@dataclass(frozen=True)
class FeatureSpec:
    """Defines one vector element: a numeric value, or an indicator that a categorical column equals ``category``.

    Missing values are imputed with ``fill_value``. The result is clipped, then scaled as ``(x - mean) / std``.
    """

    feature: str
    source_column: str
    category: str | None = None
    fill_value: float = 0.0
    clip_low: float | None = None
    clip_high: float | None = None
    mean: float = 0.0
    std: float = 1.0

    def expression(self, is_categorical: bool) -> str:
        source = sql.quote(self.source_column)
        if is_categorical:
            missing, matching, other = map(sql.double, self.outcomes)
            return f"IF({source} IS NULL, {missing}, IF({source} = {sql.literal(self.category)}, {matching}, {other}))"
        imputed = (
            f"coalesce({sql.number(self.source_column)}, {sql.double(self.fill_value)})"
        )
        return f"({sql.clip(imputed, self.clip_low, self.clip_high)} - {sql.double(self.mean)}) / {sql.double(self.std)}"

    @property
    def outcomes(self) -> list[float]:
        """The indicator's output values for a null, a matching category and any other category."""
        return [self._finish(value) for value in (self.fill_value, 1.0, 0.0)]

    def _finish(self, value: float) -> float:
        if self.clip_low is not None:
            value = max(value, self.clip_low)
        if self.clip_high is not None:
            value = min(value, self.clip_high)
        return (value - self.mean) / self.std


@dataclass
class VectorModel(Transformer):
    """Adds a non-null ``features`` vector with one element per spec, sorted by feature name in code-point order.

    The ``rare`` levels are additional features that are clipped to 0 in every row; ``widened`` adds them to the vector.
    If ``keeps_rare`` is set, they are instead output unclipped and unscaled as sparse indicators in ``rare_levels``.
    """

    specs: Sequence[FeatureSpec]
    output: str = "features"
    rare: Vocabulary | None = None
    keeps_rare: bool = False
    key: str = "id"

    def __post_init__(self):
        super().__post_init__()
        self.specs = sorted(self.specs, key=lambda spec: spec.feature)

    @classmethod
    def from_state(cls, state_df: DataFrame) -> "VectorModel":
        """Rebuild the model from a DataFrame with the schema returned by ``state``."""
        specs_df = state_df.select(*(field.name for field in fields(FeatureSpec)))
        table = collect_bounded(specs_df, MAX_DENSE_LEVELS, "items in a dense vector")
        return cls([FeatureSpec(**row) for row in table.to_pylist()])

    @property
    def names(self) -> list[str]:
        return [spec.feature for spec in self.specs]

    @property
    def n_features(self) -> int:
        return len(self.specs) + (self.rare.size if self.rare else 0)

    @property
    def outputs(self) -> list[str]:
        return [self.output, RARE_LEVELS] if self.keeps_rare else [self.output]

    def state(self, spark: SparkSession) -> DataFrame:
        """Return one row per feature, including rare levels, sorted by feature name."""
        specs_df = create_local_df(spark, map(astuple, self.specs), STATE_SCHEMA)
        if not self.rare:
            return specs_df
        rare_params = map(sql.double, (0, 0, self.keeps_rare, 0, 1))
        return specs_df.union(
            self.rare.items().selectExpr("name", "feature", "level", *rare_params)
        ).orderBy("feature")

    def widened(self, transformed_df: DataFrame) -> DataFrame:
        """Insert a 0 for each clipped rare level, so that vector elements align with the rows of ``state``."""
        if not self.rare or self.keeps_rare:
            return transformed_df
        names_df = create_local_df(
            transformed_df.sparkSession,
            ((name, True) for name in self.names),
            "name string, own boolean",
        )
        indexed_df = with_global_row_number(
            names_df.union(self.rare.items().selectExpr("name", "false")),
            "(name, NOT own)",
            "position",
        )
        indices_expr = sql.array_literal(
            sorted(row.position for row in indexed_df.filter("own").collect()), "int"
        )
        dense_expr = sparse.dense(indices_expr, sql.quote(self.output), self.n_features)
        return sql.with_expressions(transformed_df, {self.output: dense_expr})

    def _transform(self, df):
        categorical_cols = set(get_feature_columns(df)[1])
        array_exprs, element_exprs = [], []
        for source, spec_group in groupby(self.specs, lambda spec: spec.source_column):
            specs = list(spec_group)
            if source in categorical_cols and len(specs) > MAX_UNROLLED_LEVELS:
                array_exprs += [
                    sql.array(element_exprs),
                    _indicator_array_sql(source, specs),
                ]
                element_exprs = []
            else:
                element_exprs += [
                    spec.expression(source in categorical_cols) for spec in specs
                ]
        vector_expr = " || ".join([*array_exprs, sql.array(element_exprs)])
        if len(self.specs) > MAX_CODEGEN_ITEMS:
            vector_expr = sql.isolate_codegen(vector_expr)
        if self.keeps_rare and self.rare:
            df = self.rare.indicate(df, RARE_LEVELS, self.key)
        elif self.keeps_rare:
            df = sparse.with_sparse_size(
                df.withColumn(RARE_LEVELS, F.array().cast("array<int>")), RARE_LEVELS, 0
            )
        return sql.with_expressions(
            df, {self.output: f"CAST({vector_expr} AS ARRAY<DOUBLE>)"}
        )


def _indicator_array_sql(column: str, specs: Sequence[FeatureSpec]) -> str:
    source = sql.quote(column)
    levels = sql.array_literal([spec.category for spec in specs], "string")
    missing, matching, other = (
        sql.array_literal(values, "double")
        for values in zip(*(spec.outcomes for spec in specs))
    )
    non_null_expr = f"transform({levels}, (_level, _at) -> IF({source} = _level, {matching}[_at], {other}[_at]))"
    return f"IF({source} IS NULL, {missing}, {non_null_expr})"


@dataclass
class StandardVectorizer(Estimator):
    """Mean-imputes and standardises numeric columns, fitting in one scan. Constant and empty columns become 0."""

    numeric: Sequence[str]

    def _fit(self, df):
        # Add a constant column to get the row count from the same scan.
        stats_by_column = moments(
            df.withColumn("_row", F.lit(0)), ["_row", *self.numeric]
        )
        n_rows = stats_by_column.pop("_row").count
        specs = []
        for name, stats in stats_by_column.items():
            mean = stats.mean if stats.count else DEFAULT_NUMBER
            if stats.varies:
                # Imputed values equal the mean, so they add to the count but not to the squared deviations.
                specs.append(
                    FeatureSpec(
                        name,
                        name,
                        None,
                        mean,
                        mean=mean,
                        std=stats.scale * math.sqrt(stats.count / n_rows),
                    )
                )
            else:
                specs.append(
                    FeatureSpec(
                        name, name, None, mean, clip_low=mean, clip_high=mean, mean=mean
                    )
                )
        return VectorModel(specs)


@dataclass
class UnitRangeVectorizer(Estimator):
    """Median-imputes numeric columns and min-max scales each one's training range to [0, 1]."""

    numeric: Sequence[str]

    def _fit(self, df):
        specs = []
        for name, quantiles in compute_quantiles(df, self.numeric, [0, 0.5, 1]).items():
            low, median, high = (
                DEFAULT_NUMBER if value is None else value for value in quantiles
            )
            specs.append(
                FeatureSpec(name, name, None, median, mean=low, std=high - low or 1.0)
            )
        return VectorModel(specs)


@dataclass
class ClippedVectorizer(Estimator):
    """Imputes, one-hot encodes, clips and standardises the numeric and categorical columns not in ``exclude``.

    Numeric columns use the ``Imputer`` strategy ``fill``, and categorical columns use their mode. Indicators are
    clipped like numeric features, which zeroes out levels rarer than ``1 - upper_share``. Their statistics are
    derived from the level counts, so fitting never materialises the wide indicator matrix.

    With ``keep_rare``, rare levels are neither clipped nor scaled, and go in a separate column of sparse indicators.
    """

    exclude: Sequence[str]
    fill: str = "mean"
    lower_share: float = 0.01
    upper_share: float = 0.99
    keep_rare: bool = False
    key: str = "id"

    def _fit(self, df):
        numeric_cols, categorical_cols = get_feature_columns(df, self.exclude)
        numeric_specs, (indicator_specs, rare_vocab) = run_concurrently(
            df.sparkSession,
            lambda: self._number_specs(df, numeric_cols),
            lambda: self._levels(df, categorical_cols),
        )
        return VectorModel(
            numeric_specs + indicator_specs,
            rare=rare_vocab,
            keeps_rare=self.keep_rare,
            key=self.key,
        )

    def _levels(
        self, df: DataFrame, columns: Sequence[str]
    ) -> tuple[list[FeatureSpec], Vocabulary | None]:
        """Build indicator specs, moving rare levels to a vocabulary if cardinality is high or ``keep_rare`` is set."""
        if not columns:
            return [], None
        counts_df = count_levels(df, columns)
        max_levels = limit(df.sparkSession, "collectedLevels")
        rare_vocab = None
        first_rows = counts_df.limit(max_levels + 1).toArrow()
        if len(first_rows) <= max_levels and not self.keep_rare:
            level_counts = group_counts_by_column(first_rows.to_pylist(), columns)
            n_rows = sum(level_counts[columns[0]].values())
        else:
            counts_df = materialize(counts_df)
            n_rows = (
                counts_df.filter("column_no = 0")
                .selectExpr("coalesce(sum(count), 0)")
                .first()[0]
            )
            level_counts, rare_vocab = self._common_and_rare(counts_df, columns, n_rows)
        return [
            spec
            for name in columns
            for spec in self._indicator_specs(name, level_counts[name], n_rows)
        ], rare_vocab

    def _common_and_rare(
        self, counts_df: DataFrame, columns: Sequence[str], n_rows: int
    ) -> tuple[dict, Vocabulary]:
        """Return the counts of frequent levels and a vocabulary of rare levels.

        Only levels in over ``1 - upper_share`` of the rows stay nonzero after clipping, which bounds the collect.
        """
        is_rare = f"value IS NOT NULL AND count <= {math.floor((1 - to_exact_fraction(self.upper_share)) * (n_rows - 1))}"
        modes_df = (
            counts_df.dropna()
            .groupBy("column_no")
            .agg(F.expr("min((-count, value)).value"), F.max("count"))
        )
        level_counts = collect_level_table(
            counts_df.filter(f"NOT ({is_rare})").union(modes_df), columns
        )
        mode_expr = value_by_column_sql(
            sql.literal(_most_frequent_level(counts))
            for counts in level_counts.values()
        )
        return level_counts, Vocabulary.of(
            columns, counts_df.filter(f"{is_rare} AND value != {mode_expr}")
        )

    def _number_specs(
        self, df: DataFrame, numeric_cols: Sequence[str]
    ) -> list[FeatureSpec]:
        fill_values = Imputer(numeric_cols, strategy=self.fill).fit(df).numbers
        specs = []
        for name, (low, high, stats) in compute_clipped_moments(
            df, fill_values, self.lower_share, self.upper_share
        ).items():
            spec = FeatureSpec(name, name, None, fill_values[name], low, high)
            specs.append(
                replace(spec, mean=stats.mean, std=stats.scale) if stats.count else spec
            )
        return specs

    def _indicator_specs(
        self, column: str, counts: dict[str | None, int], n_rows: int
    ) -> list[FeatureSpec]:
        mode, specs = _most_frequent_level(counts), []
        for level in sorted_levels(counts):
            n_ones = counts[level] + (counts.get(None, 0) if level == mode else 0)
            low, high = (
                _indicator_quantile(n_ones, n_rows, prob)
                for prob in (self.lower_share, self.upper_share)
            )
            # Clipping maps zeros to the lower bound and ones to the upper bound.
            rate = n_ones / n_rows
            scaling_params = (
                low + (high - low) * rate,
                (high - low) * math.sqrt(rate * (1 - rate)) or 1.0,
            )
            name = indicator_name(column, level)
            fill_value = float(level == mode)
            specs.append(
                FeatureSpec(name, column, level, fill_value, low, high, *scaling_params)
            )
        return specs


def _most_frequent_level(counts: dict[str | None, int]) -> str | None:
    return max(sorted_levels(counts), key=counts.get, default=None)


def _indicator_quantile(n_ones: int, n_rows: int, prob: float) -> float:
    """Return the interpolated quantile of a 0/1 column: its position's offset from the last zero, clipped to [0, 1]."""
    offset = to_exact_fraction(prob) * (n_rows - 1) - (n_rows - n_ones - 1)
    return float(min(max(offset, 0), 1))


def require_complete_and_centred(
    df: DataFrame, vector_col: str = "features", tolerance: float = CENTRING_TOLERANCE
) -> None:
    """Raise ``ValueError`` if any training feature has missing values or a mean more than ``tolerance`` from 0."""
    means_df = (
        explode_vector(df, vector_col)
        .groupBy("column_no")
        .agg(F.expr("avg(coalesce(value, double('NaN'))) AS mean"))
    )
    # Spark treats NaN as greater than any number, so this also catches features with missing values.
    invalid_indices = sorted(
        row.column_no
        for row in means_df.filter(f"abs(mean) > {sql.double(tolerance)}").collect()
    )
    if invalid_indices:
        raise ValueError(
            f"The features at positions {invalid_indices} have gaps or are not centred."
        )


def filter_complete_vectors(
    df: DataFrame, vector_col: str, width: int, output_col: str = "features"
) -> DataFrame:
    """Keep rows whose array has exactly ``width`` elements, all finite, and cast it to doubles as ``output_col``."""
    vector_expr = sql.quote(vector_col)
    all_finite = (
        f"forall({vector_expr}, item -> coalesce(abs(item) < double('inf'), false))"
    )
    valid_df = df.filter(f"size({vector_expr}) = {width} AND {all_finite}")
    return sql.with_expressions(
        valid_df, {output_col: f"CAST({vector_expr} AS ARRAY<DOUBLE>)"}
    )

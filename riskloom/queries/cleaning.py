"""Deduplication, imputation, winsorization, scaling and binning queries. All models are fitted on the training set."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import cleaning
from riskloom.operators.imputation import Imputer, require_complete
from riskloom.operators.scaling import (
    Binner,
    MinMaxScaler,
    ScalerModel,
    StandardScaler,
    Winsorizer,
)
from riskloom.plans import table_jobs
from riskloom.queries._tables import (
    BASE_CTES,
    format_per_column,
    quantile,
    read_train,
    read_train_and_combined,
)
from riskloom.schema import CATEGORICAL, FEATURES, IDENTIFIERS, KEY, LABEL, NUMERIC
from riskloom.sources.outputs import Output
from riskloom.workspace import run_concurrently


def _fit_transform_sql(
    stats_template: str, transform_template: str, suffix: str = ""
) -> str:
    """Build SQL that transforms every numeric feature in train and test using training set statistics."""
    return f"""{BASE_CTES}, fitted AS (SELECT {format_per_column(stats_template)} FROM train)
SELECT source, id, {format_per_column(transform_template + " AS {c}" + suffix)} FROM both_tables, fitted"""


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the key, label and 27 features from the training set, normalising missing values to null."""
    return cleaning.select_features(
        read_train(spark, data_dir), IDENTIFIERS, keep=[KEY, LABEL]
    )


SELECTED_FEATURES_SQL = (
    f"{BASE_CTES} SELECT id, is_fraud, {format_per_column('{c}', FEATURES)} FROM train"
)


def drop_duplicates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate the training set on all features to remove resubmissions, keeping the first row of each group."""
    train_df = read_train(spark, data_dir)
    writer = Output(spark, output)
    deduplicated_df = writer.table(
        "distinct_rows", cleaning.drop_duplicates(train_df, FEATURES)
    )
    writer.reports(
        row_counts=deduplicated_df.selectExpr(
            f"{train_df.count()}L AS n_before", "count(*) AS n_after"
        )
    )
    return deduplicated_df


DISTINCT_ROWS_SQL = f"""{BASE_CTES}
FROM train QUALIFY row_number() OVER (PARTITION BY {format_per_column("{c}", FEATURES)} ORDER BY id) = 1"""


def impute_mean_mode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute train and test with the mean for numeric features and the mode for categorical features."""
    train_df, combined_df = read_train_and_combined(spark, data_dir)
    model = Imputer(NUMERIC, CATEGORICAL).fit(train_df)
    imputed_df = model.transform(combined_df).select("source", KEY, *FEATURES)
    run_concurrently(
        spark,
        lambda: require_complete(imputed_df, FEATURES),
        lambda: Output(spark, output).reports(fill_values=model.state(spark)),
    )
    return imputed_df


_MODE_SQL = "(SELECT level FROM levels WHERE feature = '{c}' GROUP BY level ORDER BY count(*) DESC, level LIMIT 1)"
_MODE_FILL_SQL = format_per_column(
    "coalesce({c}, " + _MODE_SQL + ", 'unknown') AS {c}", CATEGORICAL
)
MEAN_MODE_FILL_SQL = f"""{BASE_CTES}
SELECT source, id, {_MODE_FILL_SQL}, {format_per_column("coalesce({c}, (SELECT avg({c}) FROM train), 0) AS {c}")} FROM both_tables"""


def impute_median(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute numeric features in train and test with the exact median, which is robust to long tails."""
    train_df, combined_df = read_train_and_combined(spark, data_dir)
    model = Imputer(NUMERIC, strategy="median").fit(train_df)
    Output(spark, output).reports(medians=model.state(spark).drop("fill_level"))
    return model.transform(combined_df).select("source", KEY, *NUMERIC)


MEDIAN_FILL_SQL = _fit_transform_sql(
    "median({c}) AS {c}_median", "coalesce({c}, {c}_median, 0)"
)


def impute_constant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric features in train and test with 0, for features where a missing value means no activity."""
    train_df, combined_df = read_train_and_combined(spark, data_dir)
    return (
        Imputer(NUMERIC, CATEGORICAL, "constant")
        .fit(train_df)
        .transform(combined_df)
        .select("source", KEY, *FEATURES)
    )


ZERO_FILL_SQL = f"{BASE_CTES} SELECT source, id, {_MODE_FILL_SQL}, {format_per_column('coalesce({c}, 0) AS {c}')} FROM both_tables"


def winsorize(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Clip numeric features in train and test to their exact 1st and 99th percentiles."""
    train_df, combined_df = read_train_and_combined(spark, data_dir)
    model = Winsorizer(NUMERIC).fit(train_df)
    Output(spark, output).reports(clip_bounds=model.state(spark))
    return model.transform(combined_df).select("source", KEY, *NUMERIC)


CLIPPED_SQL = _fit_transform_sql(
    "quantile_cont({c}, 0.01) AS {c}_low, quantile_cont({c}, 0.99) AS {c}_high",
    "CASE WHEN {c} < {c}_low THEN {c}_low WHEN {c} > {c}_high THEN {c}_high ELSE {c} END",
)


def standard_scale(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Standardise train and test. The scaler is saved and reloaded first, to match how a later run would apply it."""
    train_df, combined_df = read_train_and_combined(spark, data_dir)
    saved_model = Output(spark, output).model(
        "scaler", StandardScaler(NUMERIC).fit(train_df)
    )
    return (
        ScalerModel.load(saved_model)
        .transform(combined_df)
        .select("source", KEY, *NUMERIC)
    )


STANDARDISED_SQL = _fit_transform_sql(
    "avg({c}) AS {c}_mean, IF(min({c}) = max({c}), 1, stddev_pop({c})) AS {c}_std",
    "({c} - {c}_mean) / {c}_std",
)


def minmax_scale(
    spark: SparkSession, data_dir: str, low: float = 0.0, high: float = 1.0
) -> DataFrame:
    """Min-max scale train and test, mapping each numeric feature's training range to ``[low, high]``."""
    train_df, combined_df = read_train_and_combined(spark, data_dir)
    return (
        MinMaxScaler(NUMERIC, low, high)
        .fit(train_df)
        .transform(combined_df)
        .select("source", KEY, *NUMERIC)
    )


UNIT_RANGE_SQL = _fit_transform_sql(
    "min({c}) AS {c}_min, IF(min({c}) = max({c}), 1, max({c}) - min({c})) AS {c}_range",
    "({c} - {c}_min) / {c}_range",
)


def standard_unscale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a standardised table, then inverse-transform it to the original units with the saved scaler."""
    return _round_trip_scale(StandardScaler(NUMERIC), spark, data_dir)


def minmax_unscale(
    spark: SparkSession, data_dir: str, low: float = -1.0, high: float = 1.0
) -> DataFrame:
    """Write a table scaled to ``[low, high]``, then inverse-transform it to the original units with the saved scaler."""
    return _round_trip_scale(MinMaxScaler(NUMERIC, low, high), spark, data_dir)


def _round_trip_scale(
    scaler: StandardScaler | MinMaxScaler, spark: SparkSession, data_dir: str
) -> DataFrame:
    train_df, combined_df = read_train_and_combined(spark, data_dir)
    writer = Output(spark)
    scaled_df = table_jobs.scale(
        scaler.fit(train_df), combined_df.select("source", KEY, *NUMERIC), writer
    )
    return table_jobs.unscale(writer.folder, scaled_df)


ORIGINAL_UNITS_SQL = _fit_transform_sql(
    "count({c}) AS {c}_count", "IF({c}_count > 0, {c}, NULL)"
)


def bin_quantile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bin each numeric feature in train and test into at most five equal-frequency bins."""
    return _apply_binning("quantile", spark, data_dir, output)


def bin_uniform(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bin each numeric feature in train and test into five equal-width bins."""
    return _apply_binning("uniform", spark, data_dir, output)


def _apply_binning(
    strategy: str, spark: SparkSession, data_dir: str, output: str | None
) -> DataFrame:
    train_df, combined_df = read_train_and_combined(spark, data_dir)
    model = Binner(NUMERIC, strategy=strategy).fit(train_df)
    Output(spark, output).reports(bin_edges=model.state(spark))
    return model.transform(combined_df).select(
        "source", KEY, *(f"{name}_bin" for name in NUMERIC)
    )


def _bins_sql(edge_sql: str) -> str:
    bin_template = "IF({c} IS NULL, NULL, len([edge FOR edge IN {c}_edges[2:-2] IF edge <= {c}]))::INT AS {c}_bin"
    return f"""{BASE_CTES},
edges AS (
    SELECT DISTINCT feature, {edge_sql} AS edge
    FROM (SELECT feature, list(x ORDER BY x) AS xs FROM cells GROUP BY feature), range(6) numbers(i)),
fitted AS (SELECT {format_per_column("list(edge ORDER BY edge) FILTER (feature = '{c}') AS {c}_edges")} FROM edges)
SELECT source, id, {format_per_column(bin_template)} FROM both_tables, fitted"""


QUANTILE_BINS_SQL = _bins_sql(quantile("xs", "i", 5))
UNIFORM_BINS_SQL = _bins_sql("IF(i = 5, xs[-1], xs[1] + i * ((xs[-1] - xs[1]) / 5))")

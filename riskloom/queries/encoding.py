"""Categorical encoding and percentile rank queries. Encoders are fitted on the training set unless noted."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.frames import union_with_source
from riskloom.operators.encoding import FrequencyEncoder, LabelEncoder, TargetEncoder
from riskloom.operators.indicators import OneHotEncoder, align_vectors
from riskloom.operators.ranks import PercentileRanker
from riskloom.operators.splits import with_folds
from riskloom.plans.features import RANKED_COLUMNS
from riskloom.queries._tables import (
    BASE_CTES,
    format_per_column,
    read_test,
    read_train,
    read_train_and_combined,
)
from riskloom.schema import CATEGORICAL, KEY, LABEL, NUMERIC
from riskloom.sources.outputs import Output
from riskloom.stages import ParallelStages
from riskloom.workspace import run_concurrently

_TARGET_ENCODED_COLUMNS = [f"{name}_te" for name in CATEGORICAL]
_PERCENTILE_COLUMNS = [f"{name}_percentile" for name in RANKED_COLUMNS]

_HAS_LEVEL_SQL = f"coalesce(level = CASE feature {format_per_column("WHEN '{c}' THEN {c}", CATEGORICAL, ' ')} END, false)::INT"
_SMOOTHING_WEIGHT_SQL = (
    "count(*) * any_value(v) / nullif(count(*) * any_value(v) + var_pop(is_fraud), 0)"
)
_SMOOTHED_TARGET_MEAN_SQL = f"{_SMOOTHING_WEIGHT_SQL} * avg(is_fraud) + (1 - {_SMOOTHING_WEIGHT_SQL}) * any_value(m)"
_TARGET_PRIOR_CTES = f"{BASE_CTES}, overall AS (SELECT avg(is_fraud) AS m, var_pop(is_fraud) AS v FROM train)"


def one_hot(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """One-hot encode train and test as 0/1 arrays, both with and without each feature's first category."""
    train_df, combined_df = read_train_and_combined(spark, data_dir)
    model = OneHotEncoder(CATEGORICAL).fit(train_df)
    drop_first_model = replace(model, drop_first=True, output="indicators_drop_first")
    Output(spark, output).listing(
        "indicator_names", model.state().orderBy("position"), model.vocabulary.size
    )
    return drop_first_model.dense(model.dense(combined_df)).select(
        "source", KEY, model.output, drop_first_model.output
    )


ONE_HOT_ENCODING_SQL = f"""{BASE_CTES},
vocabulary AS (
    SELECT *, row_number() OVER (PARTITION BY feature ORDER BY level) AS place
    FROM (SELECT DISTINCT feature, level FROM levels))
SELECT source, id, list({_HAS_LEVEL_SQL} ORDER BY feature, level) AS indicators,
       coalesce(list({_HAS_LEVEL_SQL} ORDER BY feature, level) FILTER (place > 1), []) AS indicators_drop_first
FROM both_tables, vocabulary GROUP BY source, id"""


def align_columns(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """One-hot encode train and test independently, then align them to the same columns in the same order."""

    def encode(df):
        return OneHotEncoder(CATEGORICAL).fit(df).vectors(df, NUMERIC)

    train_vectors, test_vectors = run_concurrently(
        spark,
        lambda: encode(read_train(spark, data_dir)),
        lambda: encode(read_test(spark, data_dir)),
    )
    aligned = align_vectors({"train": train_vectors, "test": test_vectors})
    names_df = aligned["train"].names.select(
        "position", "name", "added_to_train", "added_to_test"
    )
    Output(spark, output).listing(
        "aligned_columns", names_df.orderBy("position"), aligned["train"].size
    )
    return union_with_source(
        {source: vectors.dense() for source, vectors in aligned.items()}
    )


ALIGNED_FEATURES_SQL = f"""{BASE_CTES},
items AS (
    SELECT DISTINCT feature || '_' || level AS name, feature, level
    FROM both_tables UNPIVOT (level FOR feature IN ({format_per_column("{c}", CATEGORICAL)}))
    UNION ALL SELECT name, name, NULL FROM unnest({list(NUMERIC)}) numbers(name))
SELECT source, id,
       list(CASE feature {format_per_column("WHEN '{c}' THEN {c}", NUMERIC, " ")} ELSE {_HAS_LEVEL_SQL} END ORDER BY name) AS features
FROM both_tables, items GROUP BY source, id"""


def label_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Label encode train and test, mapping each category to its index in the sorted training categories."""
    train_df, combined_df = read_train_and_combined(spark, data_dir)
    model = LabelEncoder(CATEGORICAL).fit(train_df)
    Output(spark, output).table("level_codes", model.state())
    return model.transform(combined_df).select(
        "source", KEY, *(f"{name}_code" for name in CATEGORICAL)
    )


_LEVEL_INDEX_SQL = "IF({c} IS NULL, NULL, coalesce(list_position({c}_levels, {c}) - 1, len({c}_levels)))::INT AS {c}_code"
LABEL_ENCODING_SQL = f"""{BASE_CTES},
fitted AS (SELECT {format_per_column("list_sort(list_distinct(list({c}))) AS {c}_levels", CATEGORICAL)} FROM train)
SELECT source, id, {format_per_column(_LEVEL_INDEX_SQL, CATEGORICAL)} FROM both_tables, fitted"""


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each transaction's device type as its training set frequency, and flag rare device types."""
    train_df, combined_df = read_train_and_combined(spark, data_dir)
    encoded_df = FrequencyEncoder(["device_type"]).fit(train_df).transform(combined_df)
    return encoded_df.select(
        "source", KEY, "device_type_frequency", "device_type_is_rare"
    )


DEVICE_FREQUENCY_SQL = f"""{BASE_CTES},
shares AS (SELECT device_type, count(*) / (SELECT count(device_type) FROM train) AS share FROM train GROUP BY 1)
SELECT source, id, coalesce(share, 0) AS device_type_frequency, (coalesce(share, 0) < 0.05)::INT AS device_type_is_rare
FROM both_tables LEFT JOIN shares USING (device_type)"""


def target_encode(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Target encode the test set's categorical features with smoothed fraud rates from the training set."""
    model = TargetEncoder(CATEGORICAL, LABEL).fit(read_train(spark, data_dir))
    Output(spark, output).table("level_codes", model.state())
    return model.transform(read_test(spark, data_dir)).select(
        KEY, *_TARGET_ENCODED_COLUMNS
    )


_TARGET_ENCODING_JOIN_SQL = (
    f"LEFT JOIN (SELECT {{c}} AS level, {_SMOOTHED_TARGET_MEAN_SQL} AS code FROM train, overall GROUP BY 1) {{c}}_codes"
    " ON {c} IS NOT DISTINCT FROM {c}_codes.level"
)
TARGET_ENCODING_SQL = f"""{_TARGET_PRIOR_CTES}
SELECT id, {format_per_column("coalesce({c}_codes.code, m) AS {c}_te", CATEGORICAL)}
FROM overall, test {format_per_column(_TARGET_ENCODING_JOIN_SQL, CATEGORICAL, " ")}"""


def target_encode_crossfit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target encode the training set with smoothed out-of-fold fraud rates to prevent target leakage."""
    folds_df = with_folds(read_train(spark, data_dir), stratify=LABEL)
    _, encoded_df = TargetEncoder(CATEGORICAL, LABEL, fold_column="fold").fit_transform(
        folds_df
    )
    return encoded_df.select(KEY, LABEL, "fold", *_TARGET_ENCODED_COLUMNS)


def encode_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each test transaction's ``user_id`` as its training set count, frequency and smoothed fraud rate."""
    encoders = ParallelStages(
        [
            FrequencyEncoder(["user_id"]),
            TargetEncoder(["user_id"], LABEL, null_is_level=False),
        ]
    )
    encoded_df = encoders.fit(read_train(spark, data_dir)).transform(
        read_test(spark, data_dir)
    )
    return encoded_df.selectExpr(
        KEY,
        "user_id_count AS n_train",
        "user_id_frequency AS user_frequency",
        "user_id_te AS user_te",
    )


ACCOUNT_TARGET_ENCODING_SQL = f"""{_TARGET_PRIOR_CTES},
accounts AS (SELECT user_id, count(*) AS n, {_SMOOTHED_TARGET_MEAN_SQL} AS code FROM train, overall GROUP BY user_id)
SELECT id, coalesce(n, 0) AS n_train, coalesce(n / (SELECT count(user_id) FROM train), 0) AS user_frequency,
       coalesce(code, m) AS user_te
FROM overall, test LEFT JOIN accounts USING (user_id)"""


def percentile_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training transaction's exact percentile rank in the six ``RANKED_COLUMNS``."""
    _, ranked_df = PercentileRanker(RANKED_COLUMNS).fit_transform(
        read_train(spark, data_dir)
    )
    return ranked_df.select(KEY, *_PERCENTILE_COLUMNS)


_FRACTIONAL_RANK_SQL = "(rank() OVER (ORDER BY {c}) + (count(*) OVER (PARTITION BY {c}) - 1) / 2) / count({c}) OVER ()"
PERCENTILE_RANKS_SQL = f"""{BASE_CTES}
SELECT id, {format_per_column("IF({c} IS NULL, NULL, " + _FRACTIONAL_RANK_SQL + ") AS {c}_percentile", RANKED_COLUMNS)} FROM train"""


def percentile_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each test transaction's percentile in the exact training distribution of the six ``RANKED_COLUMNS``."""
    model = PercentileRanker(RANKED_COLUMNS).fit(read_train(spark, data_dir))
    return model.transform(read_test(spark, data_dir)).select(KEY, *_PERCENTILE_COLUMNS)


_CDF_ASOF_JOIN_SQL = (
    "ASOF LEFT JOIN (SELECT DISTINCT x, cume_dist() OVER (ORDER BY x) AS share FROM cells WHERE feature = '{c}')"
    " {c}_below ON {c} > {c}_below.x"
)
_PERCENTILE_VALUE_SQL = "IF({c} IS NULL OR (SELECT count({c}) FROM train) = 0, 0.5, coalesce({c}_below.share, 0)) AS {c}_percentile"
PERCENTILE_LOOKUP_SQL = f"""{BASE_CTES}
SELECT id, {format_per_column(_PERCENTILE_VALUE_SQL, RANKED_COLUMNS)} FROM test {format_per_column(_CDF_ASOF_JOIN_SQL, RANKED_COLUMNS, " ")}"""

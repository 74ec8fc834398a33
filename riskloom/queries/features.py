"""Feature engineering queries for the train and test tables, one per feature group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions import sql
from riskloom.functions.frames import create_local_df
from riskloom.operators.formulas import Formula, FormulaEstimator, PolynomialFeatures
from riskloom.plans import features
from riskloom.queries._tables import (
    BASE_CTES,
    format_per_column,
    read_train,
    read_train_and_combined,
)
from riskloom.schema import KEY, NUMERIC
from riskloom.sources.outputs import Output

_HIGH_AMOUNT_SQL = "transaction_amount > (SELECT median(transaction_amount) FROM train)"
_IS_NIGHT_SQL = "IF(time_of_day BETWEEN 0 AND 6 OR time_of_day >= 22, 1, 0)"
_MEAN_RISK_SCORE_SQL = "list_avg([ip_risk_score, merchant_risk, country_risk])"


def _derive_features(
    spark: SparkSession,
    data_dir: str,
    formulas: Sequence[Formula],
    built_on: Sequence[Formula] = (),
) -> DataFrame:
    train_df, combined_df = read_train_and_combined(spark, data_dir)
    model = FormulaEstimator([*built_on, *formulas], keep_unmet=True).fit(train_df)
    derived_columns = [
        formula.name for formula in formulas if formula.name in model.names
    ]
    return model.transform(combined_df).select("source", KEY, *derived_columns)


def _derived_features_sql(columns: str) -> str:
    return f"{BASE_CTES} SELECT source, id, {columns} FROM both_tables"


def ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive five ratio features from account history, recent activity and IP and device sharing."""
    return _derive_features(spark, data_dir, features.build_ratio_formulas())


RATIOS_SQL = _derived_features_sql(
    """transaction_amount / IF(avg_transaction_amount = 0, 1e-10, avg_transaction_amount) AS amount_vs_avg_ratio,
    transaction_amount / IF(std_transaction_amount = 0, 1e-10, std_transaction_amount) AS amount_vs_std_ratio,
    transactions_last_1h / IF(transactions_last_24h = 0, 1e-10, transactions_last_24h) AS hourly_vs_daily_ratio,
    failed_login_attempts / IF(num_prev_transactions = 0, 1e-10, num_prev_transactions) AS failed_vs_total_ratio,
    shared_ip_users / IF(shared_device_users = 0, 1e-10, shared_device_users) AS ip_vs_device_shared_ratio"""
)


def log_features(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    base_columns_only: bool = False,
) -> DataFrame:
    """Compute ``ln(1 + x)`` for all numeric features, or only the long-tailed ones.

    The result is null for any feature with negative values in the training data.
    """
    columns = features.BASE_LOG_COLUMNS if base_columns_only else NUMERIC
    train_df, combined_df = read_train_and_combined(spark, data_dir)
    model = FormulaEstimator(features.build_log_formulas(columns)).fit(train_df)
    log_flags = [(name, f"{name}_log" in model.names) for name in columns]
    Output(spark, output).reports(
        logarithms=create_local_df(
            spark, log_flags, "feature string, has_logarithm boolean"
        )
    )
    log_exprs = (
        f"{name}_log" if has_log else f"{sql.double(None)} AS {name}_log"
        for name, has_log in log_flags
    )
    return model.transform(combined_df).selectExpr("source", KEY, *log_exprs)


LOGARITHMS_SQL = _derived_features_sql(
    format_per_column(
        "CASE WHEN (SELECT min({c}) FROM train) >= 0 AND {c} > -1 THEN ln(1 + {c}) END AS {c}_log"
    )
)


def polynomial_features(
    spark: SparkSession,
    data_dir: str,
    degree: int = 2,
    interaction_only: bool = False,
    include_bias: bool = False,
) -> DataFrame:
    """Expand the numeric training features into polynomial and interaction terms for a linear model."""
    transformer = PolynomialFeatures(NUMERIC, degree, interaction_only, include_bias)
    return transformer.transform(read_train(spark, data_dir)).select(
        KEY, transformer.output
    )


POLYNOMIAL_TERMS_SQL = f"""{BASE_CTES}
SELECT id, xs || flatten([[xs[i] * x FOR x IN xs[i:]] FOR i IN range(1, len(xs) + 1)]) AS terms
FROM (SELECT id, [{format_per_column("{c}")}] AS xs FROM train)"""


def interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive 19 interaction features (products, squares, smoothed ratios, flags) from risk, amount, activity and time."""
    return _derive_features(spark, data_dir, features.INTERACTION_FORMULAS)


INTERACTIONS_SQL = _derived_features_sql(
    f"""ip_risk_score * (1 - device_trust_score / 100) AS risk_interaction,
    merchant_risk * country_risk AS merchant_country_risk,
    CASE WHEN (SELECT avg(std_transaction_amount) FROM train) > 0
         THEN (transaction_amount - avg_transaction_amount) / nullif(std_transaction_amount + 1e-6, 0)
    END AS amount_zscore,
    transactions_last_1h / nullif(transactions_last_24h + 1, 0) AS hourly_concentration,
    num_prev_transactions / nullif(account_age_days + 1, 0) AS tx_per_day_age,
    is_new_country * distance_from_home AS new_location_distance,
    failed_login_attempts * transaction_amount AS failed_login_amount,
    shared_ip_users + shared_device_users AS total_shared_users,
    shared_ip_users * shared_device_users AS shared_resource_product,
    {_IS_NIGHT_SQL} AS is_night_time,
    IF(day_of_week >= 5, 1, 0) AS is_weekend,
    has_chargeback_history * IF({_HIGH_AMOUNT_SQL}, 1, 0) AS chargeback_high_amount,
    ip_risk_score * transaction_amount AS high_risk_high_amount,
    failed_login_attempts * ip_risk_score AS failed_login_risk,
    is_new_country * transaction_amount AS new_country_amount,
    pow(ip_risk_score, 2) AS ip_risk_squared,
    pow(merchant_risk, 2) AS merchant_risk_squared,
    pow(country_risk, 2) AS country_risk_squared,
    {_MEAN_RISK_SCORE_SQL} AS combined_risk"""
)


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag transactions with an absolute z-score above 2 for amount, distance, velocity or failed logins."""
    return _derive_features(spark, data_dir, features.build_outlier_formulas())


_ZSCORE_SQL = "({c} - (SELECT avg({c}) FROM train)) / (SELECT stddev_samp({c}) FROM train HAVING min({c}) < max({c}))"
OUTLIERS_SQL = _derived_features_sql(
    f"""{format_per_column(_ZSCORE_SQL + " AS {c}_zscore", features.OUTLIER_COLUMNS)},
    {format_per_column("IF(abs(" + _ZSCORE_SQL + ") > 2, 1, 0) AS {c}_is_outlier", features.OUTLIER_COLUMNS)},
    {format_per_column("IF(abs(" + _ZSCORE_SQL + ") > 2, 1, 0)", features.OUTLIER_COLUMNS, " + ")} AS total_outlier_count"""
)


def risk_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the IP, merchant and country risk scores into five one-hot encoded bins each."""
    return _derive_features(spark, data_dir, features.build_risk_band_formulas())


RISK_BANDS_SQL = _derived_features_sql(
    format_per_column(
        """IF({c} >= 0 AND {c} <= 0.2, 1, 0) AS {c}_bin_very_low, IF({c} > 0.2 AND {c} <= 0.4, 1, 0) AS {c}_bin_low,
        IF({c} > 0.4 AND {c} <= 0.6, 1, 0) AS {c}_bin_medium, IF({c} > 0.6 AND {c} <= 0.8, 1, 0) AS {c}_bin_high,
        IF({c} > 0.8 AND {c} <= 1, 1, 0) AS {c}_bin_very_high""",
        features.RISK_SCORE_COLUMNS,
    )
)


def composite_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive transaction burst and unusual amount features, a risk flag count and amount-weighted risk."""
    return _derive_features(
        spark,
        data_dir,
        [*features.VELOCITY_FORMULAS, *features.COMPOSITE_FORMULAS],
        built_on=features.COMPOSITE_INPUTS,
    )


COMPOSITE_RISK_SQL = _derived_features_sql(
    f"""transactions_last_1h / nullif(transactions_last_24h / 24 + 0.1, 0) AS tx_burst_ratio,
    IF(tx_burst_ratio > 3, 1, 0) AS is_tx_burst,
    transaction_amount / nullif(avg_transaction_amount + 1, 0) AS amount_deviation_ratio,
    IF(amount_deviation_ratio > 3, 1, 0) AS is_unusual_amount,
    IF(failed_login_attempts > 0, 1, 0) AS has_failed_logins,
    list_sum([is_tx_burst, is_unusual_amount, has_failed_logins, is_new_country, has_chargeback_history, {_IS_NIGHT_SQL}])
        AS risk_flag_count,
    {_MEAN_RISK_SCORE_SQL} * transaction_amount / (SELECT nullif(max(transaction_amount), 0) FROM train)
        AS weighted_risk_impact"""
)


def device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive device and IP sharing features, and the discrepancy between IP risk and device trust."""
    return _derive_features(spark, data_dir, features.DEVICE_FORMULAS)


DEVICE_FEATURES_SQL = _derived_features_sql(
    """greatest(shared_ip_users, shared_device_users) AS max_shared_users,
    IF(shared_ip_users > 1 OR shared_device_users > 1, 1, 0) AS is_shared_resource,
    ip_risk_score - (1 - device_trust_score / 100) AS trust_risk_discrepancy"""
)


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode hour and weekday cyclically, so that 23:00 is close to midnight, and add time-of-day flags."""
    return _derive_features(spark, data_dir, features.TIME_FORMULAS)


TIME_FEATURES_SQL = _derived_features_sql(
    """sin(2 * pi() * time_of_day / 24) AS time_sin, cos(2 * pi() * time_of_day / 24) AS time_cos,
    sin(2 * pi() * day_of_week / 7) AS day_sin, cos(2 * pi() * day_of_week / 7) AS day_cos,
    IF(time_of_day >= 6 AND time_of_day < 12, 1, 0) AS time_morning,
    IF(time_of_day >= 12 AND time_of_day < 18, 1, 0) AS time_afternoon,
    IF(time_of_day >= 18 AND time_of_day < 22, 1, 0) AS time_evening,
    IF(time_of_day < 6 OR time_of_day >= 22, 1, 0) AS time_night"""
)


def account_age_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket accounts by age and flag new-account transactions above the median amount."""
    return _derive_features(spark, data_dir, features.ACCOUNT_AGE_FORMULAS)


ACCOUNT_AGE_SQL = _derived_features_sql(
    f"""IF(account_age_days < 7, 1, 0) AS account_very_new,
    IF(account_age_days >= 7 AND account_age_days < 30, 1, 0) AS account_new,
    IF(account_age_days >= 30 AND account_age_days < 90, 1, 0) AS account_established,
    IF(account_age_days >= 90 AND account_age_days < 365, 1, 0) AS account_mature,
    IF(account_age_days >= 365, 1, 0) AS account_veteran,
    IF(account_age_days < 30, 1, 0) AS is_new_account,
    IF(account_age_days < 30 AND {_HIGH_AMOUNT_SQL}, 1, 0) AS new_account_high_tx"""
)

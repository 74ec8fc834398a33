"""Column names and schemas for the transaction tables and the score log."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

KEY = "id"
CSV_KEY = "ID"
LABEL = "is_fraud"
IDENTIFIERS = (KEY, "transaction_id", "user_id")

CATEGORICAL = (
    "country",
    "device_os",
    "device_type",
    "gender",
    "merchant_category",
    "transaction_type",
)
NUMERIC = (
    "account_age_days",
    "age",
    "avg_transaction_amount",
    "country_risk",
    "day_of_week",
    "device_trust_score",
    "distance_from_home",
    "failed_login_attempts",
    "has_chargeback_history",
    "ip_risk_score",
    "is_new_country",
    "merchant_risk",
    "num_prev_transactions",
    "shared_device_users",
    "shared_ip_users",
    "std_transaction_amount",
    "time_of_day",
    "transaction_amount",
    "transaction_duration",
    "transactions_last_1h",
    "transactions_last_24h",
)
FEATURES = CATEGORICAL + NUMERIC

TRANSACTION_SCHEMA = StructType(
    [
        StructField(KEY, LongType()),
        StructField("transaction_id", StringType()),
        StructField("user_id", LongType()),
        *(StructField(name, StringType()) for name in CATEGORICAL),
        *(StructField(name, DoubleType()) for name in NUMERIC),
    ]
)
LABELLED_TRANSACTION_SCHEMA = StructType(
    [*TRANSACTION_SCHEMA, StructField(LABEL, IntegerType())]
)

SCORE_LOG_SCHEMA = StructType(
    [
        StructField(KEY, LongType()),
        StructField("model_name", StringType()),
        StructField("fold", IntegerType()),
        StructField("score", DoubleType()),
        StructField("scored_at", TimestampNTZType()),
    ]
)

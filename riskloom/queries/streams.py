"""Streaming jobs that process all available input. Pass the same ``output`` again to resume a job."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.queries._tables import BASE_CTES, read_train
from riskloom.queries.evaluation import SCORE_CTES, confusion_metrics_sql
from riskloom.queries.saved_models import read_saved_linear_models, with_saved_scores
from riskloom.schema import (
    LABELLED_TRANSACTION_SCHEMA,
    NUMERIC,
    SCORE_LOG_SCHEMA,
    TRANSACTION_SCHEMA,
)
from riskloom.sources.outputs import Output
from riskloom.streaming import monitors
from riskloom.streaming.sinks import read_parquet_stream


def _read_table_stream(
    spark: SparkSession, data_dir: str, table: str, schema: StructType
) -> DataFrame:
    # Use a glob pattern so the path matches whether the table is a single file or a directory.
    return read_parquet_stream(spark, f"{data_dir}/{{{table}.parquet}}", schema)


def stream_fraud_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert for every incoming transaction flagged by a saved logistic model."""
    transactions_stream = _read_table_stream(
        spark, data_dir, "txn_test", TRANSACTION_SCHEMA
    )
    saved_models = read_saved_linear_models(spark, data_dir)
    return monitors.fraud_alerts(
        transactions_stream, saved_models, Output(spark, output).folder
    ).catch_up()


FRAUD_ALERTS_SQL = f"{with_saved_scores('test')} SELECT model_name, id, user_id, score FROM scored WHERE score >= 0.5"


def stream_daily_confusion(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each model's daily confusion counts and F1, handling late and duplicate log rows."""
    score_log_stream = _read_table_stream(
        spark, data_dir, "score_log", SCORE_LOG_SCHEMA
    )
    return monitors.daily_confusion(
        score_log_stream, read_train(spark, data_dir), Output(spark, output).folder
    ).catch_up()


DAILY_CONFUSION_SQL = f"""{SCORE_CTES}
SELECT * EXCLUDE (accuracy) FROM ({confusion_metrics_sql("model_name, scored_at::DATE AS score_date")})"""


def stream_scaler_state(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Update the statistics for mean imputation, standard scaling and min-max scaling as labelled transactions arrive."""
    train_stream = _read_table_stream(
        spark, data_dir, "txn_train", LABELLED_TRANSACTION_SCHEMA
    )
    return monitors.scaler_state(train_stream, Output(spark, output).folder).catch_up()


SCALER_STATE_SQL = f"""{BASE_CTES}
SELECT feature, count(x) AS n_present, (SELECT count(*) FROM train) - count(x) AS n_missing, avg(x) AS mean,
       IF(min(x) = max(x), 1, stddev_pop(x)) AS std, min(x) AS min_value, max(x) AS max_value
FROM unnest({list(NUMERIC)}) numbers(feature) LEFT JOIN cells USING (feature) GROUP BY feature"""

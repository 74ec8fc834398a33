"""Streaming jobs for fraud alerts, daily model quality and feature statistics."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.evaluation.metrics import (
    DEFAULT_THRESHOLD,
    OUTCOMES,
    RATES,
    confusion_metrics,
)
from riskloom.functions import sql
from riskloom.functions.frames import column_name, stack
from riskloom.operators.statistics import MOMENT_AGGREGATES
from riskloom.schema import KEY, LABEL, NUMERIC
from riskloom.sources.saved_models import SavedLinearModels
from riskloom.sources.tables import get_valid_scores
from riskloom.streaming.lookups import RangePartitionedLookup
from riskloom.streaming.sinks import AppendSink, IncrementalSnapshotSink, SnapshotSink

_DAILY_SCHEMA = (
    "model_name string, score_date date, tp bigint, fp bigint, fn bigint, tn bigint, "
    "precision_score double, recall_score double, f1_score double"
)


def fraud_alerts(
    transactions: DataFrame,
    models: SavedLinearModels,
    folder: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> AppendSink:
    """Emit one alert per incoming transaction and model that flags it. The query is stateless and has no shuffle."""
    scores = models.score(transactions, [KEY, "user_id"], threshold)
    return AppendSink(scores.filter("prediction = 1").drop("prediction"), folder)


def daily_confusion(
    score_log: DataFrame, labelled_df: DataFrame, folder: str
) -> SnapshotSink:
    """Maintain confusion counts, precision, recall and F1 per model and scoring date.

    Late rows are always counted and duplicates never are, so there is no watermark: the state holds one key
    per scored transaction and model. Each micro-batch reads only the label partitions that cover its keys.
    """
    dated_df = score_log.selectExpr(
        KEY, "model_name", "score", "to_date(scored_at) AS score_date"
    )
    # Streaming deduplication has no map-side step, so add one to keep a burst of duplicates from overloading one task.
    deduplicated_df = dated_df.mapInArrow(_deduplicate_per_batch, dated_df.schema)
    keys = ["model_name", "score_date"]
    labels = RangePartitionedLookup(labelled_df.select(KEY, LABEL), KEY)

    def merge_batch(snapshot_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        combined_df = snapshot_df.unionByName(
            confusion_metrics(labels.join(batch_df), LABEL, keys).drop("accuracy")
        )
        totals = combined_df.groupBy(keys).agg(
            *(F.sum(name).alias(name) for name in OUTCOMES)
        )
        return sql.with_expressions(totals, RATES).drop("accuracy")

    return IncrementalSnapshotSink(
        get_valid_scores(deduplicated_df), folder, keys, _DAILY_SCHEMA, merge_batch
    )


def _deduplicate_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def scaler_state(
    transactions: DataFrame, folder: str, columns: Sequence[str] = NUMERIC
) -> SnapshotSink:
    """Maintain running statistics for mean imputation and both scalers. The state holds one row per column."""
    cells = stack(transactions, [sql.number(name) for name in columns])
    column_stats = cells.groupBy("column_no").agg(
        F.count("*").alias("n_rows"), *map(F.expr, MOMENT_AGGREGATES)
    )
    state = column_stats.selectExpr(
        f"{column_name(columns)} AS feature",
        "count AS n_present",
        "n_rows - count AS n_missing",
        "mean",
        "IF(variance = 0, 1D, sqrt(variance)) AS std",
        "min AS min_value",
        "max AS max_value",
    )
    return SnapshotSink(state, folder, ["feature"])

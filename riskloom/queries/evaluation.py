"""Model evaluation queries over a trial's score log. Duplicate log rows are counted once."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.evaluation import metrics, scores
from riskloom.functions import sql
from riskloom.queries._tables import format_per_column, read_train
from riskloom.schema import LABEL
from riskloom.sources.tables import (
    join_scores_with_labels,
    read_table,
    get_valid_scores,
)

_MODEL_KEYS = ["model_name"]

SCORE_CTES = """
WITH usable AS (SELECT DISTINCT * FROM score_log WHERE NOT isnan(score)),
scored AS (SELECT usable.*, is_fraud FROM usable JOIN txn_train USING (id))"""
_CANDIDATE_THRESHOLDS_SQL = (
    "(SELECT (5 + 2 * i) / 100 AS threshold FROM range(45) numbers(i))"
)


def confusion_metrics_sql(
    keys: str, source: str = "scored", threshold: str = "0.5"
) -> str:
    """Build SQL for the confusion counts, accuracy, precision, recall and F1 of each group."""
    return f"""
SELECT *, (tp + tn) / (tp + fp + fn + tn) AS accuracy, IF(tp = 0, 0, tp / (tp + fp)) AS precision_score,
       IF(tp = 0, 0, tp / (tp + fn)) AS recall_score, IF(tp = 0, 0, 2 * tp / (2 * tp + fp + fn)) AS f1_score
FROM (SELECT {keys}, count(*) FILTER (score >= {threshold} AND is_fraud = 1) AS tp,
             count(*) FILTER (score >= {threshold} AND is_fraud = 0) AS fp,
             count(*) FILTER (score < {threshold} AND is_fraud = 1) AS fn,
             count(*) FILTER (score < {threshold} AND is_fraud = 0) AS tn
      FROM {source} GROUP BY ALL)"""


def roc_auc_sql(keys: str) -> str:
    """Build SQL for the ROC AUC of each group, using the rank-sum formula."""
    return f"""
SELECT {keys}, IF(p * n = 0, 0.5, (ranks - p * (p + 1) / 2) / (p * n)) AS roc_auc
FROM (SELECT {keys}, sum(is_fraud) AS p, sum(1 - is_fraud) AS n, sum(is_fraud * place) AS ranks
      FROM (SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY score)
                      + (count(*) OVER (PARTITION BY {keys}, score) - 1) / 2 AS place FROM scored)
      GROUP BY ALL)"""


def _read_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_valid_scores(read_table(spark, data_dir, "score_log"))


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_scores_with_labels(
        read_table(spark, data_dir, "score_log"), read_train(spark, data_dir)
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank models by exact ROC AUC and include their confusion metrics at threshold 0.5."""
    return metrics.Evaluation(
        _read_labelled_scores(spark, data_dir), LABEL, _MODEL_KEYS
    ).leaderboard()


LEADERBOARD_SQL = f"""{SCORE_CTES}
SELECT *, row_number() OVER (ORDER BY roc_auc DESC, model_name)::INT AS model_rank
FROM ({confusion_metrics_sql("model_name")}) JOIN ({roc_auc_sql("model_name")}) USING (model_name)"""


def confusion_matrix(
    spark: SparkSession, data_dir: str, threshold: float = metrics.DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 per model and fold, without the cost of a sort."""
    return metrics.confusion_metrics(
        _read_labelled_scores(spark, data_dir), LABEL, [*_MODEL_KEYS, "fold"], threshold
    )


CONFUSION_BY_FOLD_SQL = f"{SCORE_CTES} {confusion_metrics_sql('model_name, fold')}"


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's false and true positive rates at 100 evenly spaced thresholds."""
    return metrics.roc_curve(_read_labelled_scores(spark, data_dir), LABEL, _MODEL_KEYS)


ROC_CURVE_SQL = f"""{SCORE_CTES}
SELECT model_name, i::INT AS point_no, i / 99 AS threshold,
       coalesce(avg((score >= i / 99)::INT) FILTER (is_fraud = 0), 0) AS fpr,
       coalesce(avg((score >= i / 99)::INT) FILTER (is_fraud = 1), 0) AS tpr
FROM scored, range(100) numbers(i) GROUP BY model_name, i"""


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall, F1 and support per model and class at threshold 0.5, plus macro and weighted averages."""
    prediction_expr = sql.flag(f"score >= {sql.double(metrics.DEFAULT_THRESHOLD)}")
    predictions_df = sql.with_expressions(
        _read_labelled_scores(spark, data_dir), {"prediction": prediction_expr}
    )
    return metrics.classification_report(predictions_df, LABEL, _MODEL_KEYS)


_CLASS_METRIC_COLUMNS = ["precision_score", "recall_score", "f1_score"]
CLASSIFICATION_REPORT_SQL = f"""{SCORE_CTES},
predicted AS (SELECT *, (score >= 0.5)::INT AS prediction, (prediction = is_fraud)::INT AS hit FROM scored),
classes AS (
    SELECT model_name, class::VARCHAR AS entry, coalesce(avg(hit) FILTER (prediction = class), 0) AS precision_score,
           coalesce(avg(hit) FILTER (is_fraud = class), 0) AS recall_score,
           IF(recall_score = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score)) AS f1_score,
           count(*) FILTER (is_fraud = class) AS support, avg(hit) AS accuracy
    FROM predicted, range(2) numbers(class) GROUP BY model_name, class HAVING bool_or(class IN (prediction, is_fraud)))
FROM classes
UNION ALL SELECT model_name, 'macro', {format_per_column("avg({c})", _CLASS_METRIC_COLUMNS)}, sum(support)::BIGINT, min(accuracy)
          FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted', {format_per_column("sum({c} * support) / sum(support)", _CLASS_METRIC_COLUMNS)},
                 sum(support)::BIGINT, min(accuracy)
          FROM classes GROUP BY model_name"""


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's cross-entropy and focal loss, both unweighted and class-balanced."""
    return metrics.log_losses(
        _read_labelled_scores(spark, data_dir), LABEL, _MODEL_KEYS
    )


LOG_LOSSES_SQL = f"""{SCORE_CTES},
losses AS (
    SELECT model_name, least(greatest(score, 1e-15), 1 - 1e-15) AS p, IF(is_fraud = 1, p, 1 - p) AS q,
           -ln(q) AS plain, -pow(1 - q, 2) * ln(q) AS focal, 1 / count(*) OVER (PARTITION BY model_name, is_fraud) AS w
    FROM scored)
SELECT model_name, count(*) AS n_rows, avg(plain) AS cross_entropy, avg(focal) AS focal_loss,
       sum(w * plain) / sum(w) AS balanced_cross_entropy, sum(w * focal) / sum(w) AS balanced_focal_loss
FROM losses GROUP BY model_name"""


def best_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's top ten of 45 thresholds by F1. With imbalanced classes the optimum is seldom 0.5."""
    return metrics.find_best_thresholds(
        _read_labelled_scores(spark, data_dir), LABEL, _MODEL_KEYS
    )


BEST_THRESHOLDS_SQL = f"""{SCORE_CTES}
SELECT model_name, row_number() OVER best::INT AS f1_rank, threshold, precision_score, recall_score, f1_score,
       first_value(IF(f1_score = 0, 0.5, threshold)) OVER best AS chosen_threshold
FROM ({confusion_metrics_sql("model_name, threshold", f"scored, {_CANDIDATE_THRESHOLDS_SQL}", "threshold")})
WINDOW best AS (PARTITION BY model_name ORDER BY f1_score DESC, threshold) QUALIFY f1_rank <= 10"""


def fold_metrics_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's metrics at each fold's best threshold, plus their mean and standard deviation across folds."""
    fold_metrics_df = metrics.Evaluation(
        _read_labelled_scores(spark, data_dir), LABEL, [*_MODEL_KEYS, "fold"]
    ).at_best_threshold()
    return metrics.with_fold_summary(fold_metrics_df, _MODEL_KEYS)


TUNED_FOLD_METRICS_SQL = f"""{SCORE_CTES},
folds AS (
    SELECT model_name, fold::VARCHAR AS fold_name, * EXCLUDE (model_name, fold)
    FROM ({confusion_metrics_sql("model_name, fold, threshold", f"scored, {_CANDIDATE_THRESHOLDS_SQL}", "threshold")})
    JOIN ({roc_auc_sql("model_name, fold")}) USING (model_name, fold)
    QUALIFY row_number() OVER (PARTITION BY model_name, fold ORDER BY f1_score DESC, threshold) = 1)
FROM folds
UNION ALL BY NAME SELECT model_name, 'mean' AS fold_name, {format_per_column("avg({c}) AS {c}", metrics.METRICS)}
                  FROM folds GROUP BY model_name
UNION ALL BY NAME SELECT model_name, 'std' AS fold_name, {format_per_column("stddev_pop({c}) AS {c}", metrics.METRICS)}
                  FROM folds GROUP BY model_name"""


def score_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min, max, mean, exact median and standard deviation of each model's scores."""
    return scores.ScoreDistribution(
        _read_scores(spark, data_dir), _MODEL_KEYS
    ).summary()


SCORE_SUMMARY_SQL = f"""{SCORE_CTES}
SELECT model_name, count(*) AS n_scores, min(score) AS min_score, max(score) AS max_score, avg(score) AS mean_score,
       median(score) AS median_score, stddev_pop(score) AS std_score
FROM usable GROUP BY model_name"""


def flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions each model would flag for fraud review at seven thresholds."""
    return scores.flag_counts(_read_scores(spark, data_dir), _MODEL_KEYS)


FLAG_COUNTS_SQL = f"""{SCORE_CTES}
SELECT model_name, threshold_pct, count(*) FILTER (score >= threshold_pct / 100) AS n_flagged,
       100 * n_flagged / count(*) AS pct_flagged
FROM usable, unnest([30, 40, 50, 55, 60, 65, 70]) percents(threshold_pct) GROUP BY model_name, threshold_pct"""


def threshold_for_rate(
    spark: SparkSession, data_dir: str, rate: float = 0.14
) -> DataFrame:
    """Find the exact score threshold at which each model's flag rate approximates the expected fraud rate."""
    return scores.ScoreDistribution(
        _read_scores(spark, data_dir), _MODEL_KEYS
    ).threshold_for_rate(rate)


RATE_THRESHOLD_SQL = f"""{SCORE_CTES}
SELECT model_name, len(ordered) AS n_scores, threshold, len([s FOR s IN ordered IF s >= threshold]) AS n_flagged
FROM (SELECT model_name, list(score ORDER BY score DESC) AS ordered, ordered[count(*) * 14 // 100 + 1] AS threshold
      FROM usable GROUP BY model_name)"""

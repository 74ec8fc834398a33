"""Metrics for scores against a binary label. A row is predicted positive when ``score`` is at or above the threshold."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.frames import union_all
from riskloom.operators.ordering import (
    over,
    estimate_range_edges,
    with_running_totals,
    with_bucket,
)
from riskloom.workspace import materialize

OUTCOMES = ("tp", "fp", "fn", "tn")
RATES = {
    "accuracy": sql.share("tp + tn", "tp + fp + fn + tn"),
    "precision_score": sql.share("tp", "tp + fp"),
    "recall_score": sql.share("tp", "tp + fn"),
    "f1_score": sql.share("2 * tp", "2 * tp + fp + fn"),
}
METRICS = (*RATES, "roc_auc")
DEFAULT_THRESHOLD = 0.5
# Candidates for threshold tuning: 0.05, 0.07, ..., 0.93.
TUNING_THRESHOLDS = tuple(percent / 100 for percent in range(5, 95, 2))
MIN_PROBABILITY = 1e-15

# The fraction of correctly ranked positive-negative pairs, with ties counting half; 0.5 if either class is missing.
_ROC_AUC = """coalesce(try_divide(sum(positives * (negatives_through - negatives / 2)),
                                  double(sum(positives)) * sum(negatives)), 0.5D) AS roc_auc"""


@dataclass
class Evaluation:
    """Evaluates labelled scores from their class counts per group and distinct score.

    All metrics are derived from these materialized counts, so the scores are computed only once.
    """

    scored: DataFrame
    label: str
    by: Sequence[str] = ()

    @cached_property
    def counts(self) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("positives", "negatives"))
        return materialize(
            _select_class_indicators(self.scored, self.label, self.by)
            .groupBy(*self.by, "score")
            .agg(*sums)
        )

    @cached_property
    def _ranked(self) -> DataFrame:
        return with_running_totals(
            self.counts,
            self.by,
            "score",
            ["negatives"],
            estimate_range_edges(self.counts, "score"),
        )

    def at(
        self, threshold: float = DEFAULT_THRESHOLD, focal_gamma: str | None = None
    ) -> DataFrame:
        """Return each group's confusion counts, accuracy, precision, recall and F1 at ``threshold``, and exact ROC AUC.

        If ``focal_gamma`` (a SQL expression over the grouping columns) is given, add the mean focal loss as ``loss``;
        a gamma of 0 gives the cross-entropy.
        """
        aggregates = [
            *_confusion_count_columns(f"score >= {sql.double(threshold)}"),
            F.expr(_ROC_AUC),
        ]
        if focal_gamma is not None:
            loss_sql = f"positives * {_focal_loss_sql('true', focal_gamma)} + negatives * {_focal_loss_sql('false', focal_gamma)}"
            aggregates.append(
                F.expr(f"sum({loss_sql}) / sum(positives + negatives) AS loss")
            )
        metrics_df = sql.with_expressions(
            self._ranked.groupBy(*self.by).agg(*aggregates), RATES
        )
        return metrics_df.select(
            *self.by,
            *OUTCOMES,
            *METRICS,
            *(["loss"] if focal_gamma is not None else []),
        )

    def leaderboard(self, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
        """Rank the groups (usually models) by ROC AUC, breaking ties by name."""
        order_by = ", ".join(["roc_auc DESC", *map(sql.quote, self.by)])
        return self.at(threshold).selectExpr(
            "*", f"row_number() OVER (ORDER BY {order_by}) AS model_rank"
        )

    def at_best_threshold(
        self, thresholds: Sequence[float] = TUNING_THRESHOLDS
    ) -> DataFrame:
        """Return each group's metrics at the threshold that maximises its F1, choosing the lowest on ties.

        The threshold is tuned and evaluated on the same rows, so all metrics except AUC are slightly optimistic.
        """
        best_df = _rank_by_f1(
            _sweep_thresholds(self.counts, self.by, thresholds), self.by
        ).filter("f1_rank = 1")
        auc_df = self._ranked.groupBy(*self.by).agg(F.expr(_ROC_AUC))
        columns = ["threshold", *OUTCOMES, *METRICS]
        return (
            union_all([best_df, auc_df])
            .groupBy(*self.by)
            .agg(*(F.max(name).alias(name) for name in columns))
        )


def confusion_metrics(
    scored_df: DataFrame,
    label: str,
    by: Sequence[str] = (),
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute confusion counts, accuracy, precision, recall and F1 in one aggregation. Supports streaming input."""
    counts_df = (
        _select_class_indicators(scored_df, label, by)
        .groupBy(*by)
        .agg(*_confusion_count_columns(f"score >= {sql.double(threshold)}"))
    )
    return sql.with_expressions(counts_df, RATES)


def find_best_thresholds(
    scored_df: DataFrame,
    label: str,
    by: Sequence[str] = (),
    thresholds: Sequence[float] = TUNING_THRESHOLDS,
    top_n: int = 10,
) -> DataFrame:
    """Return the top thresholds by F1, lowest first on ties. ``chosen_threshold`` is the best, or 0.5 if every F1 is 0."""
    top_df = _rank_by_f1(
        _sweep_thresholds(
            _select_class_indicators(scored_df, label, by), by, thresholds
        ),
        by,
    ).filter(f"f1_rank <= {top_n}")
    chosen_threshold_sql = f"first(IF(f1_score > 0, threshold, {sql.double(DEFAULT_THRESHOLD)})) {over(by, 'f1_rank')}"
    return top_df.selectExpr(
        *by,
        "f1_rank",
        "threshold",
        "precision_score",
        "recall_score",
        "f1_score",
        f"{chosen_threshold_sql} AS chosen_threshold",
    )


def roc_curve(
    scored_df: DataFrame, label: str, by: Sequence[str] = (), n_points: int = 100
) -> DataFrame:
    """Compute FPR and TPR at evenly spaced thresholds from 0 to 1. The rate for a missing class is 0."""
    thresholds = [point / (n_points - 1) for point in range(n_points)]
    return _sweep_thresholds(
        _select_class_indicators(scored_df, label, by), by, thresholds
    ).selectExpr(
        *by,
        "point_no",
        "threshold",
        f"{sql.share('fp', 'fp + tn')} AS fpr",
        "recall_score AS tpr",
    )


def log_losses(
    scored_df: DataFrame, label: str, by: Sequence[str] = (), focal_gamma: float = 2.0
) -> DataFrame:
    """Compute mean cross-entropy and focal loss, both over all rows and macro-averaged over the classes."""
    is_positive_sql = f"{sql.quote(label)} = 1"
    gammas = {"cross_entropy": "0", "focal_loss": sql.double(focal_gamma)}
    loss_sums = (
        F.expr(f"sum({_focal_loss_sql(is_positive_sql, gamma)}) AS {name}")
        for name, gamma in gammas.items()
    )
    per_class_df = scored_df.groupBy(
        *by, F.expr(f"{is_positive_sql} AS _positive")
    ).agg(F.expr("count(*) AS n"), *loss_sums)
    return per_class_df.groupBy(*by).agg(
        F.expr("sum(n) AS n_rows"),
        *(F.expr(f"sum({name}) / sum(n) AS {name}") for name in gammas),
        *(F.expr(f"avg({name} / n) AS balanced_{name}") for name in gammas),
    )


def classification_report(
    predictions_df: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute precision, recall, F1 and support for a ``prediction`` column with any number of classes.

    Returns one row per class, plus 'macro' and 'weighted' averages. Every row includes the overall accuracy.
    """
    confusion_df = predictions_df.groupBy(
        *by, F.col(sql.quote(label)).alias("actual"), "prediction"
    ).count()
    class_counts_df = confusion_df.selectExpr(
        *by,
        """inline(array(
            struct(string(actual) AS entry, count AS support, 0L AS called, IF(actual = prediction, count, 0) AS hits),
            struct(string(prediction) AS entry, 0L AS support, count AS called, 0L AS hits)))""",
    )
    metrics = {
        "precision_score": sql.share("sum(hits)", "sum(called)"),
        "recall_score": sql.share("sum(hits)", "sum(support)"),
        "f1_score": sql.share("2 * sum(hits)", "sum(called) + sum(support)"),
    }
    per_class_df = class_counts_df.groupBy(*by, "entry").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in metrics.items()),
        F.expr("sum(support) AS support"),
        F.expr("sum(hits) AS hits"),
    )

    def average_sql(entry, weight):
        means_sql = ", ".join(
            f"sum({name} * {weight}) / sum({weight}) AS {name}" for name in metrics
        )
        return f"struct('{entry}' AS entry, {means_sql}, sum(support) AS support)"

    per_class_sql = (
        f"array_sort(collect_list(struct(entry, {', '.join(metrics)}, support)))"
    )
    report_df = per_class_df.groupBy(*by).agg(
        F.expr(
            f"concat({per_class_sql}, array({average_sql('macro', '1')}, {average_sql('weighted', 'support')})) AS entries"
        ),
        F.expr("sum(hits) / sum(support) AS accuracy"),
    )
    return report_df.filter("accuracy IS NOT NULL").selectExpr(
        *by, "inline(entries)", "accuracy"
    )


def with_fold_summary(fold_metrics_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Replace ``fold`` with ``fold_name`` and add per-group 'mean' and 'std' (population) rows for the five metrics."""
    value_columns = [
        name for name in fold_metrics_df.columns if name not in ("fold", *by)
    ]
    dtypes = dict(fold_metrics_df.dtypes)

    def summary_sql(fold_name, aggregate):
        exprs = (
            (
                f"{aggregate}({name})"
                if name in METRICS
                else f"CAST(NULL AS {dtypes[name]})"
            )
            for name in value_columns
        )
        fields_sql = ", ".join(
            f"{expr} AS {name}" for expr, name in zip(exprs, value_columns)
        )
        return f"struct('{fold_name}' AS fold_name, {fields_sql})"

    per_fold_sql = f"array_sort(collect_list(struct(string(fold) AS fold_name, {', '.join(value_columns)})))"
    entries_sql = f"concat({per_fold_sql}, array({summary_sql('mean', 'avg')}, {summary_sql('std', 'stddev_pop')}))"
    return (
        fold_metrics_df.groupBy(*by)
        .agg(F.expr(f"{entries_sql} AS entries"))
        .selectExpr(*by, "inline(entries)")
    )


def _select_class_indicators(
    scored_df: DataFrame, label: str, by: Sequence[str]
) -> DataFrame:
    positives_sql = sql.flag(f"{sql.quote(label)} = 1")
    return scored_df.selectExpr(
        *by,
        "score",
        f"{positives_sql} AS positives",
        f"1 - {positives_sql} AS negatives",
    )


def _confusion_count_columns(is_flagged_sql: str) -> list[Column]:
    branches_by_outcome = {
        "tp": "positives, 0",
        "fp": "negatives, 0",
        "fn": "0, positives",
        "tn": "0, negatives",
    }
    return [
        F.expr(f"coalesce(sum(IF({is_flagged_sql}, {branches})), 0) AS {name}")
        for name, branches in branches_by_outcome.items()
    ]


def _sweep_thresholds(
    counts_df: DataFrame, by: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute confusion counts and rates at every threshold in one scan, by first bucketing scores between thresholds."""
    thresholds = sorted(set(thresholds))
    buckets = with_bucket(counts_df, "score", thresholds, "passed").groupBy(
        *by, "passed"
    )
    buckets = buckets.agg(
        F.sum("positives").alias("positives"), F.sum("negatives").alias("negatives")
    )
    exploded_df = buckets.selectExpr(
        "*",
        f"posexplode({sql.array(map(sql.double, thresholds))}) AS (point_no, threshold)",
    )
    confusion_df = exploded_df.groupBy(*by, "point_no", "threshold").agg(
        *_confusion_count_columns("passed > point_no")
    )
    return sql.with_expressions(confusion_df, RATES)


def _rank_by_f1(sweep_df: DataFrame, by: Sequence[str]) -> DataFrame:
    return sweep_df.selectExpr(
        "*", f"row_number() {over(by, 'f1_score DESC, threshold')} AS f1_rank"
    )


def _focal_loss_sql(is_positive_sql: str, gamma: str) -> str:
    """Build the SQL for per-row focal loss (Lin et al., 2017). Clipping keeps it finite for scores of 0 and 1."""
    clipped_score = sql.clip("score", MIN_PROBABILITY, 1 - MIN_PROBABILITY)
    true_class_prob = f"IF({is_positive_sql}, {clipped_score}, 1 - {clipped_score})"
    return f"-power(1 - {true_class_prob}, {gamma}) * ln({true_class_prob})"

import numpy as np
import pytest

from riskloom.evaluation.metrics import (
    Evaluation,
    find_best_thresholds,
    classification_report,
    confusion_metrics,
)
from riskloom.evaluation.scores import ScoreDistribution
from riskloom.evaluation.validation import RefittedFoldModels
from riskloom.operators.formulas import Formula, FormulaEstimator
from tests.frames import column, table


def test_roc_auc_gives_half_credit_for_ties(spark):
    scored = table(spark, "y int, score double", (0, 0.1), (0, 0.4), (1, 0.4), (1, 0.8))
    metrics = Evaluation(scored, "y").at(0.4).first()
    assert (metrics.tp, metrics.fp, metrics.fn, metrics.tn, metrics.roc_auc) == (
        2,
        1,
        0,
        1,
        0.875,
    )


def test_metrics_without_positive_labels(spark):
    scored = table(spark, "y int, score double", (0, 0.1), (0, 0.9))
    metrics = Evaluation(scored, "y").at_best_threshold().first()
    assert (
        metrics.threshold,
        metrics.precision_score,
        metrics.f1_score,
        metrics.roc_auc,
    ) == (0.05, 0, 0, 0.5)
    assert {
        row.chosen_threshold for row in find_best_thresholds(scored, "y").collect()
    } == {0.5}


def test_metrics_on_empty_input(spark):
    assert set(confusion_metrics(table(spark, "y int, score double"), "y").first()) == {
        0
    }


def test_classification_report_includes_classes_seen_only_in_predictions(spark):
    predictions = table(spark, "y int, prediction int", (1, 1), (1, 2), (2, 2), (2, 7))
    report = {
        entry: metrics
        for entry, *metrics in classification_report(predictions, "y").collect()
    }
    assert report == {
        "1": pytest.approx([1, 0.5, 2 / 3, 2, 0.5]),
        "2": pytest.approx([0.5, 0.5, 0.5, 2, 0.5]),
        "7": pytest.approx([0, 0, 0, 0, 0.5]),
        "macro": pytest.approx([0.5, 1 / 3, 7 / 18, 4, 0.5]),
        "weighted": pytest.approx([0.75, 0.5, 7 / 12, 4, 0.5]),
    }


def test_flag_rate_can_exceed_target_with_tied_scores(spark):
    scores = [0.9, *[0.5] * 6, 0.2, 0.1, 0.0]
    distribution = ScoreDistribution(table(spark, "score double", *scores))
    assert tuple(distribution.threshold_for_rate(0.14).first()) == (10, 0.5, 7)
    assert tuple(distribution.summary().first()) == pytest.approx(
        (10, 0, 0.9, 0.42, 0.5, np.std(scores))
    )


def test_refitted_fold_models_exclude_holdout_fold_from_training(spark):
    df = table(spark, "x int, fold int", (1, 0), (3, 0), (10, 1))
    models = RefittedFoldModels.of(
        FormulaEstimator([Formula("score", "{x.mean}")]), df, n_folds=2
    )
    assert column(models.out_of_fold(df), "score") == [10, 10, 2]
    assert column(models.ensemble(df, "id"), "score") == [6, 6, 6]

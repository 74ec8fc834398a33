"""Jobs that train a logistic regression model and score new transactions with it."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.evaluation.metrics import (
    DEFAULT_THRESHOLD,
    Evaluation,
    find_best_thresholds,
    with_fold_summary,
)
from riskloom.evaluation.scores import ScoreDistribution, flag_counts
from riskloom.functions.frames import union_with_source
from riskloom.logistic.classifier import (
    LogisticFoldModels,
    LogisticModel,
    LogisticRegression,
    fit_models,
)
from riskloom.operators.splits import fold_number_sql, split_name
from riskloom.plans import settings
from riskloom.plans.preparation import (
    PreparedData,
    base_recipe,
    extended_recipe,
    prepare_features,
)
from riskloom.plans.reports import input_sizes
from riskloom.schema import KEY, LABEL
from riskloom.sources.outputs import Output
from riskloom.workspace import run_concurrently, materialize


def train_and_submit(
    train: DataFrame,
    test: DataFrame,
    output: Output,
    estimator: LogisticRegression = settings.MAIN_MODEL,
    n_donors: int | None = settings.MAIN_JOB_IMPUTER_K,
) -> DataFrame:
    """Run the main job: tune the decision threshold on a holdout set, refit on all rows, and score the test set.

    Returns the holdout rows, scored by the model trained without them, and the test rows, scored by the refitted model.
    Numeric columns are imputed from ``n_donors`` neighbours, or with the mean if that is None. An estimator with
    'rare_levels' as its ``indicators`` also learns a weight for each rare level that clipping would zero out.
    """
    prepared, split_sql = run_concurrently(
        output.spark,
        lambda: prepare_features(
            base_recipe(train, n_donors, bool(estimator.indicators)), train, test
        ),
        lambda: split_name(train, settings.HOLDOUT_FRACTION, LABEL),
    )
    train_vectors = prepared.train.withColumn("split_name", F.expr(split_sql))
    train_vectors = train_vectors.withColumn(
        "fold", F.expr("int(split_name = 'holdout')")
    )
    tuning_model, refit_model = _fit_while_saving_preparation(
        prepared,
        output,
        lambda: fit_models([estimator] * 2, train_vectors, held_out=[1, None]),
    )
    tuning_scores, test_scores = run_concurrently(
        output.spark,
        lambda: materialize(
            tuning_model.transform(train_vectors).select(
                KEY, "split_name", LABEL, "score"
            )
        ),
        lambda: materialize(refit_model.transform(prepared.test).select(KEY, "score")),
    )
    holdout = tuning_scores.filter("split_name = 'holdout'")

    def tune_threshold_and_save():
        thresholds = materialize(find_best_thresholds(holdout, LABEL))
        best_row = thresholds.first()
        best_threshold = best_row.chosen_threshold if best_row else DEFAULT_THRESHOLD
        output.reports(
            thresholds=thresholds,
            metrics=Evaluation(tuning_scores, LABEL, ["split_name"]).at(best_threshold),
        )
        output.model("model", replace(refit_model, threshold=best_threshold))
        return best_threshold

    def write_score_reports():
        distribution = ScoreDistribution(test_scores)
        output.reports(
            test_scores=distribution.summary(),
            test_flag_counts=flag_counts(test_scores),
            test_threshold_for_expected_rate=distribution.threshold_for_rate(
                settings.EXPECTED_FRAUD_RATE
            ),
        )

    threshold, *_ = run_concurrently(
        output.spark,
        tune_threshold_and_save,
        write_score_reports,
        lambda: output.submission("submission", test_scores, "score"),
    )
    scores = union_with_source(
        {"holdout": holdout.select(KEY, "score"), "test": test_scores}
    )
    return scores.withColumn("threshold", F.lit(threshold))


def cross_validate_and_submit(
    train: DataFrame,
    test: DataFrame,
    output: Output,
    estimator: LogisticRegression = settings.FINAL_MODEL,
    n_donors: int | None = None,
) -> DataFrame:
    """Run the final job: cross-validate on the extended features with per-fold thresholds, refit, and score the test set.

    Returns the training rows with their out-of-fold score and their fold's threshold, and the scored test rows.
    Numeric columns are imputed with the mean, or from ``n_donors`` neighbours if given.
    """
    prepared, fold_sql = run_concurrently(
        output.spark,
        lambda: prepare_features(
            extended_recipe(train, n_donors, bool(estimator.indicators)), train, test
        ),
        lambda: fold_number_sql(
            train, settings.N_FOLDS, LABEL, settings.FOLD_SEED, KEY
        ),
    )
    train_vectors = prepared.train.withColumn("fold", F.expr(fold_sql))
    held_out_folds = [*range(settings.N_FOLDS), None]
    *fold_models, refit_model = _fit_while_saving_preparation(
        prepared,
        output,
        lambda: fit_models(
            [estimator] * len(held_out_folds),
            train_vectors,
            held_out_folds,
            require_centred=True,
        ),
    )
    fold_scores, test_scores = run_concurrently(
        output.spark,
        lambda: materialize(
            LogisticFoldModels(fold_models)
            .out_of_fold(train_vectors)
            .select(KEY, "fold", LABEL, "score")
        ),
        lambda: materialize(refit_model.transform(prepared.test).select(KEY, "score")),
    )

    def tune_fold_thresholds():
        fold_metrics = materialize(
            Evaluation(fold_scores, LABEL, ["fold"]).at_best_threshold()
        )
        output.reports(fold_metrics=with_fold_summary(fold_metrics))
        return fold_metrics.select("fold", "threshold")

    thresholds, *_ = run_concurrently(
        output.spark,
        tune_fold_thresholds,
        lambda: output.submission("submission", test_scores, "score"),
        lambda: output.model("model", refit_model),
    )
    train_scores = fold_scores.join(F.broadcast(thresholds), "fold").select(
        KEY, "fold", "score", "threshold"
    )
    return union_with_source({"train": train_scores, "test": test_scores})


def train_final_model(
    train: DataFrame,
    output: Output,
    estimator: LogisticRegression = settings.FINAL_MODEL,
) -> None:
    """Fit the extended feature pipeline and the final model on all rows, without validation, and save both."""
    prepared = prepare_features(
        extended_recipe(train, keep_rare=bool(estimator.indicators)), train
    )
    output.model(
        "model",
        _fit_while_saving_preparation(
            prepared, output, lambda: fit_models([estimator], prepared.train)
        )[0],
    )


def _fit_while_saving_preparation(
    prepared: PreparedData, output: Output, fit: Callable[[], list[LogisticModel]]
) -> list[LogisticModel]:
    """Fit the models, using idle time between training passes to save the feature pipeline and report input sizes."""
    return run_concurrently(
        output.spark,
        fit,
        lambda: prepared.save(output),
        lambda: output.reports(inputs=input_sizes(prepared)),
    )[0]

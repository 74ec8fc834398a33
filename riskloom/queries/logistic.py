"""Logistic regression fraud models trained on the 21 numeric features, mean-imputed and standardised."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.evaluation.metrics import METRICS, OUTCOMES, Evaluation, with_fold_summary
from riskloom.evaluation.validation import Comparison, RefittedFoldModels
from riskloom.functions import sql
from riskloom.functions.frames import union_with_source
from riskloom.logistic.classifier import (
    LogisticModel,
    LogisticRegression,
    fit_fold_models,
    fit_models,
)
from riskloom.logistic.descent import SCHEDULES, DescentConfig
from riskloom.operators.splits import split
from riskloom.operators.vectors import ClippedVectorizer, StandardVectorizer
from riskloom.plans import settings
from riskloom.plans.comparison_jobs import scores_side_by_side
from riskloom.plans.preparation import NON_FEATURE_COLUMNS
from riskloom.queries._tables import read_test, read_train
from riskloom.schema import KEY, LABEL, NUMERIC
from riskloom.sources.outputs import Output
from riskloom.stages import Chain

_FEATURE_NAMES = sorted(NUMERIC)


def _fit_variants(
    spark: SparkSession, data_dir: str, variants: Mapping[str, LogisticRegression]
) -> dict[str, LogisticModel]:
    _, features_df = StandardVectorizer(NUMERIC).fit_transform(
        read_train(spark, data_dir)
    )
    return dict(zip(variants, fit_models(list(variants.values()), features_df)))


def _terms(
    spark: SparkSession,
    data_dir: str,
    estimator: LogisticRegression,
    output: Output | None = None,
) -> DataFrame:
    """Fit the estimator and return its weights.

    If ``output`` is given, also save the model with its preprocessing, hyperparameters and training history.
    """
    model = Chain([StandardVectorizer(NUMERIC), estimator]).fit(
        read_train(spark, data_dir)
    )
    if output:
        output.model("model", model)
    return model.stages[-1].terms(spark, _FEATURE_NAMES)


def logreg_batch(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    learning_rate: float = 0.01,
    max_iterations: int = 1000,
    patience: int = 10,
    tolerance: float = 1e-5,
) -> DataFrame:
    """Train with full-batch gradient descent and early stopping, and return the weights."""
    estimator = LogisticRegression(
        LABEL,
        "batch",
        descent=DescentConfig(learning_rate, max_iterations, patience, tolerance),
    )
    return _terms(spark, data_dir, estimator, Output(spark, output)).drop("objective")


def logreg_history(
    spark: SparkSession, data_dir: str, learning_rate: float = 0.1, patience: int = 10
) -> DataFrame:
    """Return each iteration's learning rate and loss until early stopping, flagging the one whose weights were kept."""
    estimator = LogisticRegression(
        LABEL, "batch", descent=DescentConfig(learning_rate, patience=patience)
    )
    (model,) = _fit_variants(spark, data_dir, {"batch": estimator}).values()
    return model.history(spark).selectExpr(
        "*", f"loss = {sql.double(model.objective)} AS is_kept"
    )


def logreg_momentum(
    spark: SparkSession, data_dir: str, momentum: float = 0.9
) -> DataFrame:
    """Train with classic and Nesterov momentum, and return each variant's weights and iteration count."""
    variants = {
        name: LogisticRegression(
            LABEL, "batch", descent=DescentConfig(momentum=momentum, nesterov=nesterov)
        )
        for name, nesterov in (("classic", False), ("nesterov", True))
    }
    weights_by_variant = {
        name: model.terms(spark, _FEATURE_NAMES)
        for name, model in _fit_variants(spark, data_dir, variants).items()
    }
    return union_with_source(weights_by_variant, "variant").drop("objective")


def logreg_scheduled(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the learning rate and loss over 1,000 iterations of each schedule, and write the weight history."""
    models = _fit_variants(
        spark,
        data_dir,
        {
            name: LogisticRegression(
                LABEL, "batch", descent=DescentConfig(schedule=name, patience=None)
            )
            for name in SCHEDULES
        },
    )
    weight_history_df = union_with_source(
        {
            name: model.weight_history(spark, _FEATURE_NAMES)
            for name, model in models.items()
        },
        "schedule",
    )
    Output(spark, output).reports(weight_history=weight_history_df)
    return union_with_source(
        {name: model.history(spark) for name, model in models.items()}, "schedule"
    )


def logreg_minibatch(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train with mini-batch gradient descent (batch size 32) and return the best epoch's weights."""
    weights_df = _terms(
        spark, data_dir, LogisticRegression(LABEL, "mini-batch"), Output(spark, output)
    )
    return weights_df.toDF("term", "weight", "loss", "n_epochs")


def logreg_sgd(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train with stochastic gradient descent (one row per step) and return the best epoch's weights."""
    estimator = LogisticRegression(LABEL, "sgd", descent=settings.SGD_CONFIG)
    return _terms(spark, data_dir, estimator, Output(spark, output)).toDF(
        "term", "weight", "loss", "n_epochs"
    )


def logreg_adam(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train with Adam on the main job's class-balanced, regularised objective and return the best epoch's weights."""
    weights_df = _terms(
        spark,
        data_dir,
        replace(settings.MAIN_MODEL, optimizer="adam"),
        Output(spark, output),
    )
    return weights_df.withColumnRenamed("n_iterations", "n_epochs")


def logreg_elastic_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weights that minimise the main job's class-balanced, elastic-net objective."""
    return _terms(spark, data_dir, settings.MAIN_MODEL).drop("n_iterations")


def logreg_focal(
    spark: SparkSession, data_dir: str, focal_gamma: float = 2.0
) -> DataFrame:
    """Return the weights that minimise focal loss, which emphasises hard-to-classify transactions."""
    weights_df = _terms(
        spark, data_dir, LogisticRegression(LABEL, focal_gamma=focal_gamma)
    )
    return weights_df.selectExpr("term", "weight", "objective AS loss")


def logreg_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return converged ridge, lasso and elastic-net weights as baselines for the other optimisers."""
    weights_by_penalty = {
        name: model.terms(spark, _FEATURE_NAMES)
        for name, model in _fit_variants(
            spark, data_dir, settings.MODELS_BY_PENALTY
        ).items()
    }
    return union_with_source(weights_by_penalty, "penalty").drop("n_iterations")


def logreg_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test transaction's fraud probability and label with a lightweight, numeric-only model."""
    model = Chain([StandardVectorizer(NUMERIC), settings.MAIN_MODEL]).fit(
        read_train(spark, data_dir)
    )
    return model.transform(read_test(spark, data_dir)).select(
        KEY, "score", "prediction"
    )


def evaluate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the best decision threshold and its metrics on the holdout set.

    The scaler is also fitted on the training split only, to avoid data leakage. The threshold is tuned on the holdout
    set, though, so the metrics that depend on it are slightly optimistic and are prefixed with ``tuned_``.
    """
    train_df, holdout_df = split(
        read_train(spark, data_dir), settings.HOLDOUT_FRACTION, stratify=LABEL
    )
    model = Chain([StandardVectorizer(NUMERIC), settings.MAIN_MODEL]).fit(train_df)
    metrics_df = Evaluation(model.transform(holdout_df), LABEL).at_best_threshold()
    return metrics_df.withColumnsRenamed(
        {name: f"tuned_{name}" for name in (*OUTCOMES, *METRICS) if name != "roc_auc"}
    )


def logreg_cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main model's metrics on each of five stratified folds, plus their mean and standard deviation."""
    _, features_df = StandardVectorizer(NUMERIC).fit_transform(
        settings.with_validation_folds(read_train(spark, data_dir))
    )
    scored_df = settings.MAIN_MODEL.fit_folds(
        features_df, settings.N_FOLDS
    ).out_of_fold(features_df)
    fold_metrics_df = Evaluation(scored_df, LABEL, ["fold"]).at()
    metrics_with_counts_df = fold_metrics_df.selectExpr(
        "fold", "tp + fp + fn + tn AS n_rows", "tp + fn AS n_fraud", *OUTCOMES, *METRICS
    )
    return with_fold_summary(metrics_with_counts_df)


def out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold scores using all 27 features, refitting imputation, clipping and scaling for each fold."""
    train_df = settings.with_validation_folds(read_train(spark, data_dir))
    estimator = Chain([ClippedVectorizer(NON_FEATURE_COLUMNS), settings.MAIN_MODEL])
    models = RefittedFoldModels.of(estimator, train_df, settings.N_FOLDS)
    return models.out_of_fold(train_df).select(KEY, "fold", LABEL, "score")


def compare_penalties(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return out-of-fold training scores and fold-ensemble test scores for ridge, lasso and elastic-net models."""
    train_df = settings.with_validation_folds(read_train(spark, data_dir))
    preprocessor, features_df = StandardVectorizer(NUMERIC).fit_transform(train_df)
    models = fit_fold_models(
        list(settings.MODELS_BY_PENALTY.values()), features_df, settings.N_FOLDS
    )
    comparison = Comparison.of_models(
        dict(zip(settings.MODELS_BY_PENALTY, models)), features_df, LABEL
    )
    Output(spark, output).reports(pooled_metrics=comparison.pooled())
    return scores_side_by_side(
        comparison, preprocessor.transform(read_test(spark, data_dir))
    )

"""Logistic regression estimator and fitted models."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from riskloom.evaluation.metrics import DEFAULT_THRESHOLD
from riskloom.evaluation.validation import Classifier, FoldModels
from riskloom.functions import sparse, sql
from riskloom.functions.frames import create_local_df, value_by_column_sql
from riskloom.logistic.batch import gradient_descent
from riskloom.logistic.blocks import DenseBlock, Optimiser, training_blocks
from riskloom.logistic.descent import DescentConfig, Trace
from riskloom.logistic.newton import newton
from riskloom.logistic.objective import MAX_MARGIN, Objective
from riskloom.logistic.orthant import minimise_together
from riskloom.logistic.stochastic import train_with_model_averaging
from riskloom.logistic.wide import quasi_newton, sparse_rows
from riskloom.operators.statistics import ClassCounts, collect_class_counts
from riskloom.operators.vectors import CENTRING_TOLERANCE, require_complete_and_centred
from riskloom.session import limit
from riskloom.stages import Transformer
from riskloom.workspace import run_concurrently

STOCHASTIC_OPTIMIZERS = ("mini-batch", "sgd", "adam")
OPTIMIZERS = ("newton", "lbfgs", "batch", *STOCHASTIC_OPTIMIZERS)
BIAS = "bias"
# Dot products with up to this many terms are unrolled in SQL. Longer ones use aggregate().
UNROLLED_TERMS = 1_000


@dataclass
class LogisticRegression(Classifier):
    """Logistic regression estimator for a binary (0/1) label.

    Minimises the mean cross-entropy, or the focal loss if ``focal_gamma`` is positive, plus ``regularization``
    times the sum of ``l1_ratio * |w| + (1 - l1_ratio) * w**2 / 2``. ``balanced`` gives both classes the same
    total weight. 'newton' converges in a few passes. 'batch', 'mini-batch', 'sgd' and 'adam' are gradient descent
    variants configured by ``descent``. All start from zero, or from ``initial_weights`` with the bias last.

    'lbfgs' is matrix-free and always starts from zero. It replaces 'newton' when there are too many features, or
    when ``indicators`` names a column of sparse indicators, each of which then gets its own weight.
    """

    label: str
    optimizer: str = "newton"
    regularization: float = 0.0
    l1_ratio: float = 0.0
    balanced: bool = False
    focal_gamma: float = 0.0
    # Apply the penalty to the summed loss instead of the mean, so its effect shrinks as the row count grows.
    penalize_total: bool = False
    descent: DescentConfig = DescentConfig()
    initial_weights: Sequence[float] | None = None
    key: str = "id"
    indicators: str | None = None

    def __post_init__(self):
        super().__post_init__()
        self.optimizer = self.optimizer.replace("_", "-")
        if self.optimizer not in OPTIMIZERS:
            raise ValueError(
                f"Unknown optimizer {self.optimizer!r}; use one of {', '.join(OPTIMIZERS)}."
            )
        if self.regularization < 0 or not 0 <= self.l1_ratio <= 1:
            raise ValueError(
                "The regularization must not be negative, and its L1 share must lie between 0 and 1."
            )
        if self.indicators and self.optimizer not in ("newton", "lbfgs"):
            raise ValueError("Sparse indicators can only be trained by 'lbfgs'.")

    def _fit(self, df):
        return fit_models([self], df)[0]

    def fit_folds(self, df, n_folds):
        return fit_fold_models([self], df, n_folds)[0]

    def _is_matrix_free(self, is_wide: bool) -> bool:
        falls_back_to_lbfgs = self.optimizer == "newton" and is_wide
        return falls_back_to_lbfgs or self.optimizer == "lbfgs" or bool(self.indicators)

    def _objective(self, counts: ClassCounts, held_out: int | None) -> Objective:
        class_sizes = {
            label: size
            for label, size in zip(counts.classes, counts.without_fold(held_out))
            if size
        }
        n_rows = sum(class_sizes.values())
        weights = {
            label: n_rows / (len(class_sizes) * size)
            for label, size in class_sizes.items()
            if self.balanced
        }
        strength = self.regularization / (max(n_rows, 1) if self.penalize_total else 1)
        return Objective(
            n_rows,
            held_out,
            class_weights=(weights.get(0, 1.0), weights.get(1, 1.0)),
            focal_gamma=self.focal_gamma,
            l1=strength * self.l1_ratio,
            l2=strength * (1 - self.l1_ratio),
        )

    def _optimiser(self, objective: Objective, trace: Trace) -> Optimiser:
        if self.optimizer == "newton":
            return newton(objective, trace)
        if self.optimizer == "batch":
            return gradient_descent(objective, self.descent, trace)
        descent = (
            replace(self.descent, batch_size=1)
            if self.optimizer == "sgd"
            else self.descent
        )
        return train_with_model_averaging(
            objective, descent, self.optimizer == "adam", trace
        )


def fit_models(
    estimators: Sequence[LogisticRegression],
    df: DataFrame,
    held_out: Sequence[int | None] | None = None,
    require_centred: bool = False,
) -> list["LogisticModel"]:
    """Fit several models for the same label in shared passes, each excluding its ``held_out`` fold, if any.

    Feature vectors are computed once. The first pass checks for missing values and, optionally, for zero mean.
    """
    shard_sizes = {
        est.descent.shard_rows
        for est in estimators
        if est.optimizer in STOCHASTIC_OPTIMIZERS
    }
    if (
        len({(est.label, est.key, est.indicators) for est in estimators}) != 1
        or len(shard_sizes) > 1
    ):
        raise ValueError(
            "Models that are fitted together must share their label, key, indicators and shard size."
        )
    spark = df.sparkSession
    indicators = estimators[0].indicators
    columns = (
        f"{sql.quote(estimators[0].key)} AS key",
        "features",
        f"int({sql.quote(estimators[0].label)}) AS label",
        "-1 AS fold" if held_out is None else "fold",
    )
    train_df = df.selectExpr(*columns)
    counts = collect_class_counts(train_df, read_features=False)
    if not set(counts.classes) <= {0, 1}:
        raise ValueError(
            f"The label must be 0 or 1, but takes the values {counts.classes}."
        )
    traces = [
        Trace(np.array(est.initial_weights or [0.0] * (counts.width + 1), float))
        for est in estimators
    ]
    if any(len(trace.weights) != counts.width + 1 for trace in traces):
        raise ValueError(
            f"Initial weights need {counts.width} items for the features and one for the bias."
        )

    optimisers = []
    matrix_free = []
    is_wide = counts.width > limit(spark, "newtonFeatures")
    for estimator, fold, trace in zip(
        estimators, held_out or [None] * len(estimators), traces, strict=True
    ):
        objective = estimator._objective(counts, fold)
        if estimator._is_matrix_free(is_wide):
            matrix_free.append((objective, trace))
        else:
            optimisers.append(estimator._optimiser(objective, trace))
    if optimisers:
        n_shards = math.ceil(counts.n_rows / shard_sizes.pop()) if shard_sizes else None
        with training_blocks(train_df, counts.n_rows, counts.width, n_shards) as blocks:
            blocks.run([_check_features(require_centred), *optimisers])
    if matrix_free:
        require_complete_and_centred(
            train_df, tolerance=CENTRING_TOLERANCE if require_centred else math.inf
        )
        wide_df = df.selectExpr(
            *columns,
            f"{sql.quote(indicators) if indicators else 'array_repeat(0, 0)'} indicators",
        )
        n_indicators = sparse.get_sparse_size(df, indicators) if indicators else 0
        sparse_df = sparse_rows(wide_df, counts.width, n_indicators)
        solvers = [
            partial(quasi_newton, sparse_df, obj, trace)
            for obj, trace in matrix_free
            if not obj.focal_gamma
        ]
        if focal_runs := [
            (obj, trace) for obj, trace in matrix_free if obj.focal_gamma
        ]:
            solvers.append(
                partial(
                    minimise_together,
                    sparse_df,
                    counts.width + n_indicators,
                    focal_runs,
                )
            )
        run_concurrently(spark, *solvers)
    return [
        LogisticModel.from_trace(estimator, trace, counts.width)
        for estimator, trace in zip(estimators, traces)
    ]


def _check_features(require_centred: bool) -> Optimiser:
    *sums, n_rows = yield _feature_sums
    if invalid := np.flatnonzero(np.isnan(sums)).tolist():
        raise ValueError(
            f"The features at positions {invalid} must not be missing; fill the gaps before fitting."
        )
    if require_centred and (
        invalid := np.flatnonzero(np.abs(sums) > CENTRING_TOLERANCE * n_rows).tolist()
    ):
        raise ValueError(f"The features at positions {invalid} are not centred.")


def _feature_sums(block: DenseBlock) -> np.ndarray:
    return np.where(block.positive, 1.0, -1.0) @ block.signed


def fit_fold_models(
    estimators: Sequence[LogisticRegression], df: DataFrame, n_folds: int
) -> list["LogisticFoldModels"]:
    """Fit one model per estimator and fold, sharing passes over the data."""
    fold_estimators = [estimator for estimator in estimators for _ in range(n_folds)]
    models = fit_models(fold_estimators, df, list(range(n_folds)) * len(estimators))
    return [
        LogisticFoldModels(models[start : start + n_folds])
        for start in range(0, len(models), n_folds)
    ]


@dataclass
class LogisticModel(Transformer):
    """Adds ``score``, the probability of label 1, and ``prediction``, which is 1 when ``score >= threshold``.

    ``objective`` is the training loss at these weights, including the penalty. ``losses`` and ``rates`` have one
    entry per iteration, and ``snapshots`` holds the weights, with the bias last, after every tenth update.
    ``indicator_weights`` is indexed by sparse indicator position, if the model was trained with indicators.
    """

    settings: LogisticRegression
    weights: Sequence[float]
    bias: float
    threshold: float = DEFAULT_THRESHOLD
    objective: float | None = None
    losses: Sequence[float] = ()
    rates: Sequence[float] = ()
    snapshots: dict[int, Sequence[float]] = field(default_factory=dict)
    indicator_weights: Sequence[float] = ()

    @classmethod
    def from_trace(
        cls, settings: LogisticRegression, trace: Trace, n_features: int
    ) -> "LogisticModel":
        *weights, bias = trace.weights.tolist()
        snapshots = {
            n_updates: vector.tolist() for n_updates, vector in trace.snapshots.items()
        }
        history = trace.objective, trace.losses, trace.rates, snapshots
        return cls(
            settings,
            weights[:n_features],
            bias,
            DEFAULT_THRESHOLD,
            *history,
            weights[n_features:],
        )

    def _transform(self, df):
        log_odds = margin_sql(self.weights, self.bias)
        if self.indicator_weights:
            log_odds += f" + {_sparse_dot_sql(self.settings.indicators, sql.array_literal(self.indicator_weights, 'double'))}"
        scored_df = sql.with_expressions(df, {"score": probability(log_odds)})
        return sql.with_expressions(
            scored_df,
            {"prediction": sql.flag(f"score >= {sql.double(self.threshold)}")},
        )

    def terms(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Return one row per feature weight and one for the bias, each with the objective and iteration count."""
        term_weights = zip([*names, BIAS], [*self.weights, self.bias], strict=True)
        rows = [
            (term, weight, self.objective, len(self.losses))
            for term, weight in term_weights
        ]
        return create_local_df(
            spark,
            rows,
            "term string, weight double, objective double, n_iterations int",
        )

    def history(self, spark: SparkSession) -> DataFrame:
        """Return the learning rate and loss of each iteration."""
        rows = [
            (iteration, *entry)
            for iteration, entry in enumerate(zip(self.rates, self.losses))
        ]
        return create_local_df(spark, rows, "iteration int, rate double, loss double")

    def weight_history(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """Return the weights at the start, after every tenth update, and at the end (``is_final``)."""
        snapshots = [
            (n_updates, False, vector) for n_updates, vector in self.snapshots.items()
        ]
        snapshots.append((len(self.losses), True, [*self.weights, self.bias]))
        rows = [
            (*meta, *pair)
            for *meta, vector in snapshots
            for pair in zip([*names, BIAS], vector, strict=True)
        ]
        return create_local_df(
            spark, rows, "iteration int, is_final boolean, term string, weight double"
        )


def margin_sql(weights: Sequence[float], bias: float) -> str:
    """Build a SQL expression that computes the log-odds from the ``features`` array column."""
    terms = [
        f"features[{i}] * {sql.double(weight)}"
        for i, weight in enumerate(weights)
        if weight
    ]
    dot_sql = (
        sql.total(terms)
        if len(terms) <= UNROLLED_TERMS
        else _dense_dot_sql(sql.array_literal(weights, "double"))
    )
    return f"({sql.double(bias)} + {dot_sql})"


def _dense_dot_sql(weights: str) -> str:
    return f"aggregate(transform(features, (item, at) -> item * {weights}[at]), 0D, (so_far, term) -> so_far + term)"


def _sparse_dot_sql(indicators: str, weights: str, first: int = 0) -> str:
    """Build SQL that sums the weights of a row's active indicators, stored in ``weights`` from offset ``first``."""
    return f"aggregate({sql.quote(indicators)}, 0D, (so_far, at) -> so_far + {weights}[{first} + at])"


def probability(log_odds: str) -> str:
    """Build a SQL expression for the sigmoid of ``log_odds``, clipping the input to prevent overflow."""
    non_null_margin = f"coalesce({log_odds}, raise_error('A feature is missing; fill the gaps before scoring.'))"
    return f"1 / (1 + exp(-{sql.clip(non_null_margin, -MAX_MARGIN, MAX_MARGIN)}))"


@dataclass
class LogisticFoldModels(FoldModels):
    """Per-fold models, scored in a single projection with one dot product expression for any number of folds."""

    models: Sequence[LogisticModel]

    @property
    def n_folds(self) -> int:
        return len(self.models)

    def model(self, fold):
        return self.models[fold]

    def out_of_fold(self, df):
        with_weights_df = sql.with_expressions(
            df, {"_weights": value_by_column_sql(self._weight_arrays, "fold")}
        )
        return sql.with_expressions(with_weights_df, {"score": self._score}).drop(
            "_weights"
        )

    def ensemble(self, df, key):
        score_sum = f"aggregate({sql.array(self._weight_arrays)}, 0D, (total, _weights) -> total + {self._score})"
        return df.selectExpr(sql.quote(key), f"{score_sum} / {self.n_folds} AS score")

    @property
    def _weight_arrays(self) -> list[str]:
        return [
            sql.array_literal([*m.weights, m.bias, *m.indicator_weights], "double")
            for m in self.models
        ]

    @property
    def _score(self) -> str:
        width = len(self.models[0].weights)
        indicators = self.models[0].settings.indicators
        products = [f"features[{i}] * _weights[{i}]" for i in range(width)]
        terms = [
            f"_weights[{width}]",
            (
                sql.total(products)
                if width <= UNROLLED_TERMS
                else _dense_dot_sql("_weights")
            ),
        ]
        if indicators:
            terms.append(_sparse_dot_sql(indicators, "_weights", first=width + 1))
        return probability(" + ".join(terms))

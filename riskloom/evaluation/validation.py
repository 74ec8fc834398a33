"""Cross-validation on shared folds.

Fold assignments are stored in a column, so the table is not copied. Each classifier fits all its fold models in
shared passes over the data and returns them as ``FoldModels``.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.evaluation.metrics import Evaluation
from riskloom.functions import sql
from riskloom.functions.frames import union_with_source, union_all
from riskloom.session import limit
from riskloom.stages import Estimator, Transformer
from riskloom.workspace import run_concurrently, materialize


class FoldModels(ABC):
    """One model per fold, each fitted on all the other folds."""

    n_folds: int

    @abstractmethod
    def model(self, fold: int) -> Transformer:
        """Return the model trained with this fold held out."""

    @abstractmethod
    def out_of_fold(self, df: DataFrame) -> DataFrame:
        """Add each row's ``score`` from the model trained with its ``fold`` held out."""

    def kept_scores(self, df: DataFrame, *keep: str) -> DataFrame:
        """Materialize the ``keep`` columns together with the out-of-fold ``score``."""
        return materialize(self.out_of_fold(df).select(*keep, "score"))

    def ensemble(self, df: DataFrame, key: str) -> DataFrame:
        """Return each row's key and its mean ``score`` across all fold models."""
        replicated_df = df.selectExpr(
            sql.quote(key),
            "features",
            f"explode(sequence(0, {self.n_folds - 1})) AS fold",
        )
        return (
            self.out_of_fold(replicated_df)
            .groupBy(sql.quote(key))
            .agg(F.avg("score").alias("score"))
        )


class Classifier(Estimator):
    """Learns an integer label from the array column ``features``. Its model adds ``score`` and ``prediction``."""

    @abstractmethod
    def fit_folds(self, df: DataFrame, n_folds: int) -> FoldModels:
        """Fit one model for each value of the ``fold`` column, holding out that fold's rows."""


@dataclass
class RefittedFoldModels(FoldModels):
    """Fold models built by refitting any estimator, such as a whole ``Chain``, with each fold held out.

    This costs one fit per fold, but prevents data leakage even in preprocessing.
    Each fit may cache its own copy of the data, so fits run sequentially on large tables.
    """

    models: Sequence[Transformer]

    @classmethod
    def of(
        cls, estimator: Estimator, df: DataFrame, n_folds: int
    ) -> "RefittedFoldModels":
        fit_tasks = (
            partial(estimator.fit, df.filter(f"fold != {fold}").drop("fold"))
            for fold in range(n_folds)
        )
        if df.count() > limit(df.sparkSession, "concurrentFitRows"):
            return cls([fit() for fit in fit_tasks])
        return cls(run_concurrently(df.sparkSession, *fit_tasks))

    @property
    def n_folds(self) -> int:
        return len(self.models)

    def model(self, fold):
        return self.models[fold]

    def out_of_fold(self, df):
        scored_dfs = (
            model.transform(df.filter(f"fold = {fold}"))
            for fold, model in enumerate(self.models)
        )
        return union_all(
            fold_df.select(*map(sql.quote, df.columns), "score")
            for fold_df in scored_dfs
        )

    def ensemble(self, df, key):
        scores_df = union_all(
            model.transform(df).select(sql.quote(key), "score") for model in self.models
        )
        return scores_df.groupBy(sql.quote(key)).agg(F.avg("score").alias("score"))


@dataclass
class Comparison:
    """Named fold models and their out-of-fold scores on the labelled data."""

    models: Mapping[str, FoldModels]
    scores: DataFrame
    label: str
    key: str

    @classmethod
    def of_classifiers(
        cls,
        classifiers: Mapping[str, Classifier],
        df: DataFrame,
        label: str,
        n_folds: int,
        key: str = "id",
    ) -> "Comparison":
        fit_tasks = (
            partial(classifier.fit_folds, df, n_folds)
            for classifier in classifiers.values()
        )
        return cls.of_models(
            dict(zip(classifiers, run_concurrently(df.sparkSession, *fit_tasks))),
            df,
            label,
            key,
        )

    @classmethod
    def of_models(
        cls,
        models: Mapping[str, FoldModels],
        df: DataFrame,
        label: str,
        key: str = "id",
    ) -> "Comparison":
        scoring_tasks = (
            partial(fold_models.kept_scores, df, key, "fold", label)
            for fold_models in models.values()
        )
        scored_dfs = run_concurrently(df.sparkSession, *scoring_tasks)
        return cls(
            models,
            union_with_source(dict(zip(models, scored_dfs)), "model_name"),
            label,
            key,
        )

    def pooled(self) -> DataFrame:
        """Return each model's pooled out-of-fold metrics at threshold 0.5, ranked by AUC and then by input order."""
        model_order_sql = (
            f"array_position({sql.array(map(sql.literal, self.models))}, model_name)"
        )
        metrics_df = Evaluation(self.scores, self.label, ["model_name"]).at()
        return metrics_df.selectExpr(
            "*",
            f"row_number() OVER (ORDER BY roc_auc DESC, {model_order_sql}) AS model_rank",
        )

    def ensembles(self, df: DataFrame) -> DataFrame:
        """Return one row per model and input row, with the score averaged over that model's folds."""
        return union_with_source(
            {
                name: models.ensemble(df, self.key)
                for name, models in self.models.items()
            },
            "model_name",
        )

    def side_by_side(self, scores_df: DataFrame, *keys: str) -> DataFrame:
        """Pivot the scores from one row per model to one ``<model>_score`` column per model."""
        columns = (
            F.expr(f"max(IF(model_name = {sql.literal(name)}, score, NULL))").alias(
                f"{name}_score"
            )
            for name in self.models
        )
        return scores_df.groupBy(*keys).agg(*columns)

"""Scoring with models stored as table rows."""

from collections.abc import Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

from riskloom.evaluation.metrics import DEFAULT_THRESHOLD, Evaluation
from riskloom.functions import sql
from riskloom.functions.frames import collect_bounded
from riskloom.logistic.classifier import margin_sql, probability
from riskloom.operators.vectors import VectorModel
from riskloom.trees.routing import Router

MAX_MODELS = 10_000


@dataclass(frozen=True)
class SavedLinearModel:
    """A logistic model loaded from one table row. It may use any subset of the preprocessed features."""

    model_name: str
    feature_names: Sequence[str]
    weights: Sequence[float]
    bias: float
    regularization: float
    l1_ratio: float
    use_focal_loss: bool
    focal_gamma: float

    @property
    def penalty(self) -> float:
        return self.regularization * sum(
            self.l1_ratio * abs(w) + (1 - self.l1_ratio) * w * w / 2
            for w in self.weights
        )

    def score(self, input_features: Sequence[str]) -> str:
        """Build SQL for the predicted probability, given the feature names in vector order."""
        aligned_weights = dict.fromkeys(input_features, 0.0)
        for name, weight in zip(self.feature_names, self.weights, strict=True):
            if name not in aligned_weights:
                raise ValueError(
                    f"Model {self.model_name} uses {name}, which the preparation state lacks."
                )
            aligned_weights[name] += weight
        return probability(margin_sql(list(aligned_weights.values()), self.bias))


@dataclass
class SavedLinearModels:
    """Logistic models that share the same fitted preprocessing state."""

    preparation: VectorModel
    models: Sequence[SavedLinearModel]

    @classmethod
    def from_tables(cls, state: DataFrame, models: DataFrame) -> "SavedLinearModels":
        rows = collect_bounded(
            models.select(*(field.name for field in fields(SavedLinearModel))),
            MAX_MODELS,
            "models",
        )
        return cls(
            VectorModel.from_state(state),
            [SavedLinearModel(**row) for row in rows.to_pylist()],
        )

    def score(
        self,
        df: DataFrame,
        keep_cols: Sequence[str],
        threshold: float = DEFAULT_THRESHOLD,
    ) -> DataFrame:
        """Return one row per model and input row with ``model_name``, ``keep_cols``, ``score`` and ``prediction``.

        This is a single projection with no joins, so it also works on streaming DataFrames.
        """
        names = self.preparation.names
        scores = sql.array(
            f"struct({sql.literal(model.model_name)}, {model.score(names)})"
            for model in self.models
        )
        scores_expr = f"CAST({scores} AS ARRAY<STRUCT<model_name: STRING, score: DOUBLE>>) AS _scores"
        # Use inline_outer: with plain inline, the optimiser adds a size filter that recomputes the scores.
        rows = (
            self.preparation.transform(df)
            .selectExpr(*keep_cols, scores_expr)
            .selectExpr(*keep_cols, "inline_outer(_scores)")
        )
        prediction = sql.flag(f"score >= {sql.double(threshold)}")
        scored_df = rows.selectExpr(
            "model_name", *keep_cols, "score", f"{prediction} AS prediction"
        )
        return scored_df.filter("model_name IS NOT NULL")

    def evaluate(self, df: DataFrame, label: str) -> DataFrame:
        """Compute each model's confusion counts, metrics and the penalised loss it was trained to minimise."""

        def lookup_by_model(values):
            names = (sql.literal(model.model_name) for model in self.models)
            pairs = (
                f"{name}, {sql.double(value)}" for name, value in zip(names, values)
            )
            return f"CAST(map({', '.join(pairs)}) AS MAP<STRING, DOUBLE>)[model_name]"

        gamma = lookup_by_model(
            model.focal_gamma if model.use_focal_loss else 0.0 for model in self.models
        )
        metrics = Evaluation(self.score(df, [label]), label, ["model_name"]).at(
            focal_gamma=gamma
        )
        return sql.with_expressions(
            metrics,
            {
                "loss": f"loss + {lookup_by_model(model.penalty for model in self.models)}"
            },
        )


def score_with_saved_trees(
    df: DataFrame, nodes: DataFrame, numeric_cols: Sequence[str], key: str = "id"
) -> DataFrame:
    """Return one row per tree and input row with the ``leaf_id`` reached, its fraud rate and its majority class.

    Splits reference the unscaled ``numeric_cols`` by name. Missing values and unknown features take the right branch.
    """
    roots = collect_bounded(
        nodes.filter("node_depth = 0").select("model_name"), MAX_MODELS, "trees"
    )
    # Unknown feature names map to index 0, which is null in every vector.
    feature_index = (
        f"int(array_position({sql.array(map(sql.literal, numeric_cols))}, feature))"
    )
    leaf = f"node_id AS leaf_id, n_fraud / (n_legit + n_fraud) AS score, {sql.flag('n_fraud > n_legit')} AS prediction"
    routing_nodes = nodes.selectExpr(
        "node_id",
        "IF(node_depth = 0, model_name, NULL) AS root_of",
        f"{feature_index} AS feature_no",
        "threshold",
        "left_id",
        "right_id",
        f"struct({leaf}) AS leaf",
    )
    model_names = f"CAST({sql.array(map(sql.literal, roots['model_name'].to_pylist()))} AS ARRAY<STRING>)"
    vector = sql.array([sql.double(None), *map(sql.number, numeric_cols)])
    rows = df.selectExpr(
        sql.quote(key), f"{vector} AS features", f"explode({model_names}) AS model_name"
    )
    routed_df = Router(routing_nodes, len(numeric_cols) + 1).route(rows, "model_name")
    return routed_df.select("model_name", sql.quote(key), "leaf.*")

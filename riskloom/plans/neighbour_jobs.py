"""Job that classifies new transactions with k-nearest neighbours (KNN)."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from riskloom.evaluation.metrics import confusion_metrics
from riskloom.functions import sql
from riskloom.functions.frames import union_with_source
from riskloom.neighbours.classifier import NeighbourClassifier, winning_label
from riskloom.operators.splits import split
from riskloom.plans import settings
from riskloom.plans.preparation import prepare_features, build_minmax_pipeline
from riskloom.schema import KEY, LABEL
from riskloom.sources.outputs import Output
from riskloom.workspace import run_concurrently, materialize


def predict_for_each_k(
    train: DataFrame,
    test: DataFrame | None = None,
    k_values: Sequence[int] = settings.K_VALUES,
    estimator: NeighbourClassifier = settings.WEIGHTED_KNN,
) -> DataFrame:
    """Return the ``prediction`` at each ``k`` for a random holdout set and the optional test set.

    Neighbours come from the remaining training rows. A single search at the largest k is reused for every k.
    """
    prepared = prepare_features(build_minmax_pipeline(train), train, test)
    candidates, holdout = split(prepared.train, settings.HOLDOUT_FRACTION)
    queries = union_with_source(
        {"holdout": holdout}
        if test is None
        else {"holdout": holdout, "test": prepared.test}
    )
    max_k_estimator = replace(
        estimator, k=max(k_values), level_items=prepared.vectors.level_items
    )
    neighbours_df = max_k_estimator.fit(candidates).with_neighbours(queries)
    predictions_sql = sql.array(
        f"struct({k} AS k, {winning_label(f'slice(neighbours, 1, {k})', weighted=True)} AS prediction)"
        for k in k_values
    )
    return neighbours_df.selectExpr("source", KEY, LABEL, f"inline({predictions_sql})")


def rank_k_values(predictions: DataFrame) -> DataFrame:
    """Return the holdout metrics for each k, ranked by F1 with the smaller k first on ties."""
    metrics = confusion_metrics(
        predictions.filter("source = 'holdout'").withColumnRenamed(
            "prediction", "score"
        ),
        LABEL,
        ["k"],
    )
    return metrics.selectExpr(
        "*", "row_number() OVER (ORDER BY f1_score DESC, k) AS k_rank"
    )


def tune_and_predict(
    train: DataFrame,
    test: DataFrame,
    output: Output,
    k_values: Sequence[int] = settings.K_VALUES,
    estimator: NeighbourClassifier = settings.WEIGHTED_KNN,
) -> DataFrame:
    """Tune k on the holdout set and classify the test set. Returns the predictions for both sets at the best k."""
    predictions = materialize(predict_for_each_k(train, test, k_values, estimator))
    ranking = materialize(rank_k_values(predictions))
    best_row = ranking.filter("k_rank = 1").first()
    best_predictions = predictions.filter(
        f"k = {best_row.k if best_row else min(k_values)}"
    ).drop(LABEL)
    run_concurrently(
        output.spark,
        lambda: output.reports(neighbour_counts=ranking),
        lambda: output.submission(
            "submission", best_predictions.filter("source = 'test'"), "prediction"
        ),
    )
    return best_predictions

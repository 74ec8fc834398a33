"""High-cardinality columns: levels stay in a table, rows stay sparse, and training needs no Hessian matrix."""

from dataclasses import replace

import numpy as np
import pytest

from riskloom.functions import sparse
from riskloom.logistic import classifier, orthant
from riskloom.logistic.classifier import LogisticRegression
from riskloom.operators.indicators import OneHotEncoder
from riskloom.operators.vectors import RARE_LEVELS, ClippedVectorizer
from riskloom.plans import logistic_jobs, settings, table_jobs
from riskloom.sources.outputs import Output
from riskloom.stages import ChainModel
from tests import brute_force
from tests.frames import (
    collect_sorted_by_id,
    column,
    make_points_df,
    table,
    read_csv_output,
)


def test_levels_clipped_to_zero_are_omitted_until_vector_is_expanded(spark, limits):
    rows = [
        (float(n), f"k{n}" if n % 3 else "common" if n % 2 else None, f"u{n}")
        for n in range(300)
    ]
    df = table(spark, "kind_k5x double, kind string, unique string", *rows)
    vectorizer = ClippedVectorizer(["id"])
    full = vectorizer.fit(df)
    limits(collectedLevels=10)
    compact = vectorizer.fit(df)
    assert (
        compact.names == ["kind_common", "kind_k5x", "unique_u0"]
        and compact.n_features == len(full.names) == 502
    )
    assert column(compact.widened(compact.transform(df)), "features") == column(
        full.transform(df), "features"
    )


@pytest.mark.parametrize("focal_gamma", [0.0, 2.0])
def test_sparse_indicator_weights_match_dense_newton_weights(
    spark, monkeypatch, focal_gamma
):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(900, 3))
    levels = rng.integers(0, 12, 900)
    labels = (rng.logistic(size=900) < points[:, 0] + levels % 3 - 2).astype(int)
    df = make_points_df(
        spark, points, y=labels, level=levels, fold=np.arange(900) % 2
    ).coalesce(1)
    encoder = OneHotEncoder(["level"]).fit(df)
    sparse_df = encoder.transform(df)
    dense_df = encoder.dense(df).selectExpr(
        "id", "y", "fold", "features || indicators AS features"
    )
    estimator = LogisticRegression(
        "y", regularization=0.01, l1_ratio=0.5, balanced=True, focal_gamma=focal_gamma
    )
    expected = estimator.fit_folds(dense_df, 2)
    actual = replace(estimator, indicators="indicators").fit_folds(sparse_df, 2)
    for sparse_model, dense_model in zip(actual.models, expected.models):
        assert [
            *sparse_model.weights,
            *sparse_model.indicator_weights,
        ] == pytest.approx(dense_model.weights, abs=2e-3)
        assert sparse_model.objective == pytest.approx(dense_model.objective, rel=1e-6)
    scores = column(expected.out_of_fold(dense_df), "score")
    monkeypatch.setattr(classifier, "UNROLLED_TERMS", 0)
    assert column(actual.out_of_fold(sparse_df), "score") == pytest.approx(
        scores, abs=1e-3
    )
    assert column(actual.model(0).transform(sparse_df), "score")[::2] == pytest.approx(
        scores[::2], abs=1e-3
    )


def test_high_dimensional_dense_features_fit_without_hessian(
    spark, limits, monkeypatch
):
    limits(newtonFeatures=2)
    monkeypatch.delattr(classifier, "newton")
    rng = np.random.default_rng(1)
    points = rng.normal(size=(500, 4))
    labels = (rng.logistic(size=500) < points.sum(axis=1)).astype(int)
    df = make_points_df(spark, points, y=labels).coalesce(1)
    expected = brute_force.probabilities(
        brute_force.fit_logistic(points, labels), points
    )
    assert column(
        LogisticRegression("y").fit(df).transform(df), "score"
    ) == pytest.approx(expected, abs=1e-3)


def test_focal_loss_fits_high_dimensional_dense_features_without_hessian(
    spark, limits, monkeypatch
):
    rng = np.random.default_rng(2)
    points = rng.normal(size=(500, 4)) * [0.01, 1, 100, 0]
    df = make_points_df(
        spark, points, y=(rng.logistic(size=500) < points[:, 1] - 1).astype(int)
    ).coalesce(1)
    estimator = LogisticRegression("y", focal_gamma=2.0)
    expected = column(estimator.fit(df).transform(df), "score")
    limits(newtonFeatures=2)
    monkeypatch.delattr(classifier, "newton")
    monkeypatch.setattr(orthant, "MERGED_BYTES", 0)
    assert column(
        estimator.fit(df.repartition(3)).transform(df), "score"
    ) == pytest.approx(expected, abs=1e-4)


def test_focal_loss_converges_on_high_cardinality_column(spark):
    shop = "IF(id % 2 = 0, id DIV 2, id % 200)"
    label = "IF(id % 2 = 1, id % 200 < 60, pmod(xxhash64(id), 100) < 30)"
    columns = (
        "id",
        "array(sin(id)) AS features",
        f"array(int({shop})) AS shops",
        f"int({label}) AS y",
    )
    df = sparse.with_sparse_size(
        spark.range(0, 40_000, 1, 2).selectExpr(*columns), "shops", 20_000
    )
    model = LogisticRegression(
        "y", regularization=1e-4, focal_gamma=2.0, indicators="shops"
    ).fit(df)
    age, shops, y = (
        df.selectExpr("features[0]", "shops[0]", "y").toPandas().to_numpy().T
    )

    def objective(weights: np.ndarray) -> float:
        p_true = 1 / (
            1
            + np.exp(
                (1 - 2 * y)
                * (weights[0] * age + weights[1 + shops.astype(int)] + weights[-1])
            )
        )
        return (
            np.mean(-((1 - p_true) ** 2) * np.log(p_true))
            + 1e-4 / 2 * weights[:-1] @ weights[:-1]
        )

    fitted_weights = np.array([*model.weights, *model.indicator_weights, model.bias])
    assert (
        model.objective == pytest.approx(objective(fitted_weights))
        and len(model.losses) < 40
    )
    for index in (0, 2, 150, 7_000, 20_001):
        step = 1e-4 * (np.arange(len(fitted_weights)) == index)
        assert (
            abs(objective(fitted_weights + step) - objective(fitted_weights - step))
            / 2e-4
            < 1e-5
        )


@pytest.mark.parametrize("choice", [{"optimizer": "adam"}, {"optimizer": "batch"}])
def test_sparse_training_rejects_unsupported_optimizers(choice):
    with pytest.raises(ValueError, match="lbfgs"):
        LogisticRegression("y", indicators="indicators", **choice)


@pytest.mark.parametrize("indicators", [None, RARE_LEVELS])
def test_main_job_trains_on_high_cardinality_column(spark, tmp_path, indicators):
    """Half the rows have a unique shop. The rest share 100 shops, each so rare that clipping zeroes its indicator."""
    shop = "IF(id % 2 = 0, id, id % 200)"
    noise = "pmod(xxhash64(id), 100)"
    label = f"int(IF(id % 2 = 1, id % 200 < 60, {noise} < 30)) AS is_fraud"
    train = spark.range(0, 39_800, 1, 8).selectExpr(
        "id", "sin(id) AS age", f"'shop ' || {shop} AS shop", label
    )
    estimator = replace(settings.MAIN_MODEL, indicators=indicators)
    test = train.where("id < 300").drop("is_fraud")
    result = collect_sorted_by_id(
        logistic_jobs.train_and_submit(
            train, test, Output(spark, str(tmp_path)), estimator, n_donors=None
        )
    )

    assert read_csv_output(tmp_path / "reports/inputs").n_features[0] == 20_001
    assert len(read_csv_output(tmp_path / "reports/feature_state")) == 20_001
    assert len(ChainModel.load(str(tmp_path / "preparation")).stages[-1].specs) == 2
    holdout = collect_sorted_by_id(result, "holdout")
    auc = brute_force.roc_auc(
        collect_sorted_by_id(train).is_fraud[holdout.id], holdout.score
    )
    assert auc > 0.8 if indicators else auc < 0.55
    rescored_df = table_jobs.score_with_trained_model(
        str(tmp_path), test, Output(spark, str(tmp_path / "again"))
    )
    assert column(rescored_df, "score") == list(
        collect_sorted_by_id(result, "test").score
    )

from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression as MLlibLogisticRegression
from pyspark.ml.functions import array_to_vector

from riskloom.logistic import blocks, newton
from riskloom.logistic.classifier import (
    LogisticFoldModels,
    LogisticModel,
    LogisticRegression,
    fit_models,
)
from riskloom.logistic.descent import SCHEDULES, DescentConfig
from riskloom.logistic.objective import Objective
from riskloom.logistic.stochastic import shuffled_batches
from riskloom.queries import logistic
from riskloom.schema import NUMERIC
from riskloom.stages import ChainModel
from tests import brute_force
from tests.frames import (
    collect_sorted_by_id,
    column,
    make_points_df,
    read,
    read_csv_output,
)

MAIN_PARAMS = {"strength": 0.0006, "l1_ratio": 0.5, "balanced": True}


@pytest.fixture(scope="module")
def toy(spark):
    """Return a dataset with correlated features, an outlier, a duplicate column and a constant column."""
    rng = np.random.default_rng(0)
    x = rng.normal(size=(400, 3)) @ [[1, 0.5, 0], [0, 1, 0], [0, 0, 1]]
    x[0, 0] = 20
    y = (
        rng.random(400) < brute_force.probabilities(np.array([1, -0.5, 0, -1.5]), x)
    ).astype(int)
    x = np.column_stack([x, x[:, 1], np.zeros(400)])
    return x, y, make_points_df(spark, x, y=y)


@pytest.fixture(scope="module")
def fraud(medium_dir):
    train = read(medium_dir, "txn_train")
    return brute_force.standardise(train), train.is_fraud.to_numpy()


@pytest.fixture
def passes(monkeypatch) -> list:
    """Return a list that records one entry per pass over the training table."""
    calls = []
    original_sums = blocks.CachedBlocks.sums
    monkeypatch.setattr(
        blocks.CachedBlocks,
        "sums",
        lambda self, requests: calls.append(1) or original_sums(self, requests),
    )
    return calls


def vector(model) -> np.ndarray:
    return np.array([*model.weights, model.bias])


def extract_weights(terms) -> np.ndarray:
    return terms.set_index("term").weight[[*NUMERIC, "bias"]].to_numpy()


def test_single_step_matches_manual_calculation(spark):
    df = make_points_df(spark, np.array([[1.0], [-1.0]]), y=[1, 0])
    model = LogisticRegression(
        "y", "batch", descent=DescentConfig(learning_rate=0.1, max_iterations=1)
    ).fit(df)
    assert (model.losses, model.weights, model.bias) == (
        [pytest.approx(np.log(2))],
        [pytest.approx(0.05)],
        0,
    )


@pytest.mark.parametrize("gamma", [0, 0.5, 2])
def test_derivatives_match_finite_differences(gamma):
    objective = Objective(1, None, (1, 1), gamma, 0, 0)
    margins = np.linspace(-6, 6, 25)
    h = 1e-6
    p_plus, p, p_minus = (
        objective.own_probability(margins + shift) for shift in (h, 0, -h)
    )
    for function, derivative in (
        (objective.losses, objective.slopes),
        (objective.slopes, objective.curvatures),
    ):
        np.testing.assert_allclose(
            (function(p_plus) - function(p_minus)) / (2 * h), derivative(p), atol=1e-7
        )


@pytest.mark.parametrize(
    ("descent", "penalty"),
    [
        (DescentConfig(), {}),
        (DescentConfig(momentum=0.9, nesterov=True), {}),
        (
            DescentConfig(
                learning_rate=0.1,
                max_iterations=200,
                schedule="step",
                decay_steps=7,
                decay=0.9,
            ),
            MAIN_PARAMS,
        ),
        (
            DescentConfig(learning_rate=0.5, max_iterations=60, patience=None),
            {"strength": 0.05, "l1_ratio": 1.0},
        ),
        (DescentConfig(learning_rate=12.0, max_iterations=15, patience=None), {}),
    ],
    ids=[
        "plain",
        "nesterov",
        "penalised",
        "weights that hover around zero",
        "unstable",
    ],
)
def test_lookahead_matches_reference_gradient_descent(toy, descent, penalty):
    x, y, df = toy
    options = {
        "regularization" if name == "strength" else name: value
        for name, value in penalty.items()
    }
    model = LogisticRegression("y", "batch", descent=descent, **options).fit(df)
    weights, losses = brute_force.descend(x, y, descent, **penalty)
    np.testing.assert_allclose(model.losses, losses, rtol=0, atol=1e-9)
    np.testing.assert_allclose(vector(model), weights, rtol=0, atol=1e-9)


def test_batch_descent_runs_1000_iterations_in_few_passes(toy, passes):
    model = LogisticRegression("y", "batch", descent=DescentConfig(patience=None)).fit(
        toy[2]
    )
    assert len(model.losses) == 1000 and len(passes) <= 15
    assert list(model.snapshots) == list(range(0, 1000, 10))


def test_newton_converges_in_few_shared_passes(toy, passes):
    x, y, df = toy
    penalties = [(0.0, 0.0), (0.01, 0.0), (0.01, 0.5), (0.03, 1.0), (9.0, 1.0)]
    models = fit_models(
        [
            LogisticRegression("y", "newton", *penalty, balanced=True)
            for penalty in penalties
        ],
        df,
    )
    assert len(passes) <= 10
    for penalty, model in zip(penalties, models):
        minimum = brute_force.objective(
            brute_force.fit_logistic(x, y, *penalty, balanced=True),
            x,
            y,
            *penalty,
            True,
        )
        assert model.objective == pytest.approx(
            brute_force.objective(vector(model), x, y, *penalty, True), rel=1e-12
        )
        assert model.objective == pytest.approx(minimum, rel=1e-8)
    assert not any(models[-1].weights)


def test_warm_start_at_optimum_takes_one_pass(toy, passes):
    estimator = LogisticRegression("y", regularization=0.01, l1_ratio=0.5)
    optimum = list(vector(estimator.fit(toy[2])))
    passes.clear()
    assert (
        list(vector(replace(estimator, initial_weights=optimum).fit(toy[2]))) == optimum
        and len(passes) == 1
    )


def test_newton_converges_with_extreme_misclassified_outlier(spark):
    rng = np.random.default_rng(0)
    x = np.append(rng.normal(size=3000), 100.0)[:, None]
    y = np.append(
        rng.random(3000) < brute_force.probabilities(np.array([2.0, 0.0]), x[:-1]), 0
    )
    model = LogisticRegression("y").fit(make_points_df(spark, x, y=y))
    assert model.weights[0] * 100 > 50
    np.testing.assert_allclose(brute_force.gradient(vector(model), x, y), 0, atol=1e-5)


def test_newton_matches_mllib(toy):
    df = toy[2]
    mllib_lr = MLlibLogisticRegression(
        labelCol="y",
        regParam=0.01,
        elasticNetParam=0.3,
        standardization=False,
        tol=1e-12,
    )
    mllib_lr = mllib_lr.fit(
        df.withColumn("features", array_to_vector("features")).coalesce(1)
    )
    model = LogisticRegression("y", regularization=0.01, l1_ratio=0.3).fit(df)
    np.testing.assert_allclose(
        vector(model), [*mllib_lr.coefficients, mllib_lr.intercept], atol=1e-3
    )


@pytest.mark.parametrize(
    "labels", [[0, 0, 1, 1], [0, 0, 0, 0]], ids=["separable", "one class"]
)
def test_weights_stay_finite_when_no_finite_optimum_exists(spark, labels):
    df = make_points_df(spark, np.array([[-2.0], [-1.0], [1.0], [2.0]]), y=labels)
    scored = collect_sorted_by_id(
        LogisticRegression("y", balanced=True).fit(df).transform(df)
    )
    np.testing.assert_allclose(scored.score, labels, atol=1e-6)


def test_per_partition_packing_and_tree_aggregation_match_default_fit(toy, monkeypatch):
    df = toy[2]
    expected = LogisticRegression("y", regularization=0.01).fit(df)
    monkeypatch.setattr(blocks, "PARTITION_BYTES", 10)
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    model = LogisticRegression("y", regularization=0.01).fit(df.repartition(10))
    np.testing.assert_allclose(vector(model), vector(expected), atol=1e-10)


@pytest.mark.parametrize(
    ("sizes", "batch_size"),
    [([1], 32), ([100], 32), ([900, 1100, 3], 1), ([1024, 1025], 2)],
)
def test_epoch_uses_every_row_once(sizes, batch_size):
    shards = np.repeat(np.arange(len(sizes)), sizes)
    batches = shuffled_batches(shards, DescentConfig(batch_size=batch_size), epoch=0)
    assert sorted(batches[batches >= 0]) == list(range(sum(sizes)))
    assert all(
        len(set(shards[rows[rows >= 0]])) == 1 for rows in batches.transpose(1, 0, 2)
    )


@pytest.mark.parametrize(("optimizer", "batch_size"), [("sgd", 1), ("mini-batch", 32)])
def test_single_shard_matches_sequential_sgd(spark, optimizer, batch_size):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(1500, 3))
    y = (
        rng.random(1500) < brute_force.probabilities(np.array([1, -0.5, 0, -1.5]), x)
    ).astype(int)
    descent = DescentConfig(max_iterations=3, patience=None, shard_rows=1500)
    weights = np.zeros(4)
    for epoch in range(3):
        order = np.random.default_rng([descent.seed, epoch, 0]).permutation(1500)
        for rows in np.split(order, range(batch_size, 1500, batch_size)):
            weights -= descent.learning_rate * brute_force.gradient(
                weights, x[rows], y[rows]
            )
    model = LogisticRegression("y", optimizer, descent=descent).fit(
        make_points_df(spark, x, y=y)
    )
    np.testing.assert_allclose(vector(model), weights, atol=1e-12)


def test_newton_raises_when_not_converged(toy, monkeypatch):
    monkeypatch.setattr(newton, "MAX_STEPS", 2)
    with pytest.raises(ArithmeticError, match="No minimum"):
        LogisticRegression("y").fit(toy[2])


def test_first_pass_validates_features(spark):
    with pytest.raises(ValueError, match=r"positions \[1\] must not be missing"):
        LogisticRegression("y").fit(
            make_points_df(spark, np.array([[1.0, 1.0], [-1.0, np.nan]]), y=[0, 1])
        )
    with pytest.raises(ValueError, match=r"positions \[1\] are not centred"):
        df = make_points_df(spark, np.array([[1.0, 1.0], [-1.0, 0.0]]), y=[0, 1])
        fit_models([LogisticRegression("y")], df, require_centred=True)


def test_wide_fold_models_compile_without_codegen_fallback(spark):
    rng = np.random.default_rng(0)
    folds = np.arange(20) % 5
    x = rng.normal(size=(20, 178))
    weights = rng.normal(0, 0.1, (5, 179))
    models = LogisticFoldModels(
        [
            LogisticModel(LogisticRegression("y"), w[:-1], w[-1])
            for w in weights.tolist()
        ]
    )
    df = make_points_df(spark, x, fold=folds).repartition(2)
    scores = [brute_force.probabilities(w, x) for w in weights]
    spark.conf.set("spark.sql.codegen.fallback", "false")
    try:
        assert column(models.out_of_fold(df), "score") == pytest.approx(
            np.choose(folds, scores)
        )
        assert column(models.ensemble(df, "id"), "score") == pytest.approx(
            np.mean(scores, axis=0)
        )
    finally:
        spark.conf.unset("spark.sql.codegen.fallback")


def test_single_batch_epochs_match_full_batch_updates(toy):
    x, y, df = toy
    descent = DescentConfig(
        0.2,
        4,
        patience=None,
        momentum=0.5,
        nesterov=True,
        batch_size=1000,
        schedule="decay",
    )
    mini_batch, adam = fit_models(
        [
            LogisticRegression("y", name, 0.0006, 0.5, True, descent=descent)
            for name in ("mini_batch", "adam")
        ],
        df,
    )
    np.testing.assert_allclose(
        vector(mini_batch),
        brute_force.descend(x, y, descent, **MAIN_PARAMS)[0],
        atol=1e-12,
    )

    weights, first_moment, second_moment = np.zeros((3, x.shape[1] + 1))
    for step in range(1, 5):
        gradient = brute_force.gradient(
            weights, x, y, brute_force.balanced_class_weights(y)
        )
        gradient[:-1] += 0.0003 * (np.sign(weights[:-1]) + weights[:-1])
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.999 * second_moment + 0.001 * gradient**2
        denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
        weights = (
            weights
            - descent.rate(step - 1) * first_moment / (1 - 0.9**step) / denominator
        )
    np.testing.assert_allclose(vector(adam), weights, atol=1e-10)


def test_shard_averaging_converges_and_is_independent_of_partitioning(toy, monkeypatch):
    x, y, df = toy
    estimator = LogisticRegression(
        "y",
        "sgd",
        descent=DescentConfig(learning_rate=0.05, max_iterations=8, shard_rows=100),
    )
    model = estimator.fit(df)
    assert model.objective <= 1.03 * brute_force.objective(
        brute_force.fit_logistic(x, y), x, y
    )
    assert (
        estimator.fit(df.orderBy(df.id.desc()).repartition(3)).weights == model.weights
    )
    monkeypatch.setattr(blocks, "FEWEST_BLOCK_ROWS", 130)
    np.testing.assert_allclose(estimator.fit(df).weights, model.weights, atol=1e-12)


def test_rejects_invalid_settings_and_labels(spark):
    with pytest.raises(ValueError, match="Unknown optimizer"):
        LogisticRegression("y", "saga")
    with pytest.raises(ValueError, match="Unknown schedule"):
        DescentConfig(schedule="linear")
    with pytest.raises(ValueError, match="must be 0 or 1"):
        LogisticRegression("y").fit(make_points_df(spark, np.ones((2, 1)), y=[1, 2]))


def test_gradient_descent_queries_match_brute_force(spark, medium_dir, fraud, tmp_path):
    results = {
        "plain": logistic.logreg_batch(spark, medium_dir, str(tmp_path)).toPandas()
    }
    results |= dict(
        list(logistic.logreg_momentum(spark, medium_dir).toPandas().groupby("variant"))
    )
    configs = {
        "plain": DescentConfig(),
        "classic": DescentConfig(momentum=0.9),
        "nesterov": DescentConfig(momentum=0.9, nesterov=True),
    }
    for name, descent in configs.items():
        weights, losses = brute_force.descend(*fraud, descent)
        np.testing.assert_allclose(
            extract_weights(results[name]), weights, rtol=0, atol=1e-10
        )
        assert set(results[name].n_iterations) == {len(losses)}
    saved = ChainModel.load(str(tmp_path / "model")).stages[-1]
    assert (
        len(saved.losses) == len(saved.rates) == results["plain"].n_iterations[0]
        and saved.snapshots
    )


def test_learning_rate_schedules_match_brute_force(spark, awkward_dir, tmp_path):
    train = read(awkward_dir, "txn_train")
    t = np.arange(1000)
    factors = [
        1 + 0 * t,
        0.1 ** (t // 100),
        0.1 ** (t / 1000),
        (1 + np.cos(np.pi * t / 1000)) / 2,
    ]
    factors += [np.minimum(1, (t + 1) / 100), 1 / (1 + 0.01 * t)]
    result = (
        logistic.logreg_scheduled(spark, awkward_dir, str(tmp_path))
        .toPandas()
        .sort_values("iteration")
    )
    history = read_csv_output(tmp_path / "reports/weight_history")
    for schedule, factor in zip(SCHEDULES, factors, strict=True):
        descent = DescentConfig(schedule=schedule, patience=None)
        weights, losses = brute_force.descend(
            brute_force.standardise(train), train.is_fraud.to_numpy(), descent
        )
        np.testing.assert_allclose(
            result[result.schedule == schedule].rate, 0.01 * factor, rtol=1e-9
        )
        np.testing.assert_allclose(
            result[result.schedule == schedule].loss, losses, rtol=0, atol=1e-10
        )
        final_terms = history[(history.schedule == schedule) & history.is_final]
        np.testing.assert_allclose(extract_weights(final_terms), weights, atol=1e-9)


@pytest.mark.parametrize(
    ("query", "penalty", "excess"),
    [
        (logistic.logreg_elastic_net, MAIN_PARAMS, 1e-6),
        (logistic.logreg_adam, MAIN_PARAMS, 0.005),
        (logistic.logreg_minibatch, {}, 0.01),
        (logistic.logreg_sgd, {}, 0.03),
    ],
    ids=["newton", "adam", "mini-batch", "sgd"],
)
def test_optimizers_reach_minimum_within_tolerance(
    spark, medium_dir, fraud, query, penalty, excess
):
    terms = query(spark, medium_dir).toPandas()
    objective = brute_force.objective(extract_weights(terms), *fraud, **penalty)
    np.testing.assert_allclose(terms.iloc[:, 2], objective, rtol=1e-10)
    assert objective <= (1 + excess) * brute_force.objective(
        brute_force.fit_logistic(*fraud, **penalty), *fraud, **penalty
    )


def test_converged_baselines_reach_minimum(spark, small_dir):
    train = read(small_dir, "txn_train")
    x = brute_force.standardise(train)
    y = train.is_fraud.to_numpy()
    result = logistic.logreg_converged(spark, small_dir).toPandas()
    for name, l1_ratio in {"ridge": 0, "lasso": 1, "elastic": 0.5}.items():
        terms = result[result.penalty == name]
        penalty = (1 / len(y), l1_ratio)
        objective = brute_force.objective(extract_weights(terms), x, y, *penalty)
        np.testing.assert_allclose(terms.objective, objective, rtol=1e-10)
        assert objective <= (1 + 1e-8) * brute_force.objective(
            brute_force.fit_logistic(x, y, *penalty), x, y, *penalty
        )


def test_focal_loss_model_reaches_local_minimum(spark, medium_dir, fraud):
    terms = logistic.logreg_focal(spark, medium_dir).toPandas()
    weights = extract_weights(terms)
    loss = terms.loss[0]
    assert loss == pytest.approx(
        brute_force.objective(weights, *fraud, gamma=2), rel=1e-10
    )
    perturbations = 1e-3 * np.vstack([np.eye(len(weights)), -np.eye(len(weights))])
    assert all(
        brute_force.objective(weights + delta, *fraud, gamma=2) > loss
        for delta in perturbations
    )


def test_compare_penalties_matches_brute_force_on_returned_folds(spark, small_dir):
    result = logistic.compare_penalties(spark, small_dir).toPandas()
    train = read(small_dir, "txn_train")
    scored_train = collect_sorted_by_id(result, "train")
    scored_test = collect_sorted_by_id(result, "test")
    x = brute_force.standardise(train)
    y = train.is_fraud.to_numpy()
    folds = scored_train.fold.to_numpy(int)
    for name, l1_ratio in {"ridge": 0, "lasso": 1, "elastic": 0.5}.items():
        models = [
            brute_force.fit_logistic(
                x[folds != f], y[folds != f], 1 / sum(folds != f), l1_ratio
            )
            for f in range(5)
        ]
        scores = np.array([brute_force.probabilities(weights, x) for weights in models])
        np.testing.assert_allclose(
            scored_train[f"{name}_score"], scores[folds, np.arange(len(y))], atol=1e-3
        )
        x_test = brute_force.standardise(train, read(small_dir, "txn_test"))
        ensemble = np.mean(
            [brute_force.probabilities(weights, x_test) for weights in models], axis=0
        )
        np.testing.assert_allclose(scored_test[f"{name}_score"], ensemble, atol=1e-3)


def test_validation_metrics_and_scores_are_close_to_full_data_fit(
    spark, medium_dir, fraud
):
    x, y = fraud
    weights = brute_force.fit_logistic(x, y, **MAIN_PARAMS)
    scores = brute_force.probabilities(weights, x)
    metrics = (
        logistic.logreg_cross_validate(spark, medium_dir)
        .toPandas()
        .set_index("fold_name")
    )
    assert (metrics.n_rows.sum(), metrics.n_fraud.sum()) == (len(y), y.sum())
    assert metrics.roc_auc["mean"] == pytest.approx(
        brute_force.roc_auc(y, scores), abs=0.02
    )
    assert metrics.f1_score["mean"] == pytest.approx(
        brute_force.f1(y, scores >= 0.5), abs=0.02
    )
    assert metrics.roc_auc["std"] == pytest.approx(
        metrics.roc_auc[list("01234")].std(ddof=0)
    )
    assert logistic.evaluate_model(spark, medium_dir).first().roc_auc == pytest.approx(
        metrics.roc_auc["mean"], abs=0.04
    )

    x_test = brute_force.standardise(
        read(medium_dir, "txn_train"), read(medium_dir, "txn_test")
    )
    scored_test = collect_sorted_by_id(logistic.logreg_score(spark, medium_dir))
    np.testing.assert_allclose(
        scored_test.score, brute_force.probabilities(weights, x_test), atol=1e-3
    )


def test_history_flags_iteration_selected_by_early_stopping(spark, small_dir):
    train = read(small_dir, "txn_train")
    history = logistic.logreg_history(spark, small_dir).toPandas()
    _, losses = brute_force.descend(
        brute_force.standardise(train), train.is_fraud.to_numpy(), DescentConfig(0.1)
    )
    np.testing.assert_allclose(
        history.sort_values("iteration").loss, losses, rtol=0, atol=1e-9
    )
    assert list(history.iteration[history.is_kept]) == [len(losses) - 11]


def test_out_of_fold_auc_with_per_fold_preprocessing_is_close_to_full_data_fit(
    spark, medium_dir, fraud
):
    scored = collect_sorted_by_id(logistic.out_of_fold_scores(spark, medium_dir))
    full_fit_scores = brute_force.probabilities(
        brute_force.fit_logistic(*fraud, **MAIN_PARAMS), fraud[0]
    )
    assert (
        brute_force.roc_auc(scored.is_fraud, scored.score)
        >= brute_force.roc_auc(fraud[1], full_fit_scores) - 0.02
    )

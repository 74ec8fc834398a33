"""Tests for comparing imputation methods, with a reference built on pandas and many gradient descent steps."""

import numpy as np
import pandas as pd
import pytest

from riskloom import cli
from riskloom.operators.imputation import ImputerModel
from riskloom.plans import logistic_jobs, settings
from riskloom.schema import NUMERIC
from riskloom.sources.outputs import Output
from riskloom.sources.tables import read_table
from riskloom.stages import ChainModel
from tests import brute_force
from tests.frames import collect_sorted_by_id, read, table, read_csv_output
from tests.plain_features import impute_mode


def reference_scores(
    train: pd.DataFrame, is_holdout: pd.Series, k: int | None
) -> np.ndarray:
    fit_df = train[~is_holdout]
    if k:
        points, donors = (df[list(NUMERIC)].to_numpy() for df in (train, fit_df))
        numeric_df = pd.DataFrame(
            brute_force.impute_knn(points, donors, k), columns=NUMERIC
        )
    else:
        numeric_df = brute_force.impute_mean(fit_df, train)
    x = numeric_df.join(pd.get_dummies(impute_mode(fit_df, train), dtype=float))
    x = x.clip(x[~is_holdout].quantile(0.01), x[~is_holdout].quantile(0.99), axis=1)
    x = (x - x[~is_holdout].mean()) / x[~is_holdout].std(ddof=0).where(
        x[~is_holdout].nunique() > 1, 1
    )
    # A feature's one-hot columns sum to a constant, and this collinearity makes gradient descent converge slowly.
    points = x[~is_holdout].to_numpy()
    labels = fit_df.is_fraud.to_numpy()
    weights = brute_force.fit_logistic(
        points, labels, 0.0006, 0.5, balanced=True, steps=30_000
    )
    return brute_force.probabilities(weights, x[is_holdout].to_numpy())


def test_selects_first_method_when_no_values_are_missing(spark, small_dir, tmp_path):
    train = read(small_dir, "txn_train")[
        ["id", "ip_risk_score", "age", "is_fraud"]
    ].dropna()
    train.rename(columns={"id": "ID"}).to_csv(tmp_path / "train.csv", index=False)
    paths = [f"--train={tmp_path}/train.csv", f"--output={tmp_path}/out"]
    cli.main(["compare-fills", *paths, "--methods", "knn4", "mean"])
    assert read_csv_output(tmp_path / "out/reports/fill_methods").roc_auc.nunique() == 1
    assert read_csv_output(tmp_path / "out/reports/best_fill")[
        ["fill", "donors"]
    ].values.tolist() == [["knn4", 4]]


@pytest.mark.parametrize(
    ("command", "job"),
    [
        ("train-logistic", "train_and_submit"),
        ("cross-validate-logistic", "cross_validate_and_submit"),
    ],
)
def test_logistic_commands_accept_imputation_method_by_name(
    spark, small_dir, tmp_path, monkeypatch, command, job
):
    captured_n_donors = []
    monkeypatch.setattr(
        logistic_jobs, job, lambda *args: captured_n_donors.append(args[-1])
    )
    inputs = [f"--{name}={small_dir}/txn_{name}.parquet" for name in ("train", "test")]
    for method in ("mean", "knn7"):
        cli.main([command, *inputs, f"--fill={method}", f"--output={tmp_path}"])
    assert captured_n_donors == [None, 7]


def test_logistic_job_supports_mean_imputation(spark, small_dir, tmp_path):
    train = read_table(spark, small_dir, "txn_train").select(
        "id", "transaction_amount", "gender", "is_fraud"
    )
    scores = logistic_jobs.train_and_submit(
        train, train.drop("is_fraud"), Output(spark, str(tmp_path)), n_donors=None
    )
    imputer = ChainModel.load(str(tmp_path / "preparation")).stages[0]
    mean = read(small_dir, "txn_train").transaction_amount.mean()
    assert isinstance(imputer, ImputerModel) and imputer.numbers == pytest.approx(
        {"transaction_amount": mean}
    )
    assert collect_sorted_by_id(scores).score.between(0, 1).all()

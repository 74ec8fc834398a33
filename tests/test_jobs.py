"""End-to-end job tests covering output files, holdout quality and agreement with brute-force references."""

import numpy as np
import pandas as pd
import pytest

from riskloom import cli
from riskloom.logistic.classifier import LogisticModel
from riskloom.plans import preparation, settings
from riskloom.schema import CATEGORICAL, NUMERIC
from riskloom.sources.outputs import Output
from riskloom.sources.tables import read_table
from riskloom.stages import ChainModel
from riskloom.workspace import new_scratch_folder
from tests import brute_force
from tests.frames import collect_sorted_by_id, read, read_csv_output
from tests.plain_features import impute_mode


def indicators(
    train: pd.DataFrame, df: pd.DataFrame, n_dropped_levels: int = 0
) -> pd.DataFrame:
    levels = [
        (name, level)
        for name in CATEGORICAL
        for level in sorted(train[name].dropna().unique())[n_dropped_levels:]
    ]
    return pd.DataFrame(
        {f"{name}_{level}": (df[name] == level).astype(float) for name, level in levels}
    )


def clipped_reference_features(
    train: pd.DataFrame, test: pd.DataFrame
) -> list[pd.DataFrame]:
    donors = train[list(NUMERIC)].to_numpy()
    feature_dfs = []
    for df in (train, test):
        numeric_df = pd.DataFrame(
            brute_force.impute_knn(df[list(NUMERIC)].to_numpy(), donors, 5),
            columns=NUMERIC,
        )
        feature_dfs.append(
            numeric_df.join(indicators(train, impute_mode(train, df))).sort_index(
                axis=1
            )
        )
    return [
        df.clip(feature_dfs[0].quantile(0.01), feature_dfs[0].quantile(0.99), axis=1)
        for df in feature_dfs
    ]


@pytest.fixture(scope="module")
def baseline(medium_dir) -> tuple[pd.DataFrame, pd.Series]:
    """Return scored training rows and test scores from an unregularised logistic model on the numeric features."""
    train = read(medium_dir, "txn_train")
    test = read(medium_dir, "txn_test")
    weights = brute_force.fit_logistic(
        brute_force.standardise(train), train.is_fraud.to_numpy()
    )
    train_scores, test_scores = (
        brute_force.probabilities(weights, brute_force.standardise(train, df))
        for df in (train, test)
    )
    return train.assign(score=train_scores).set_index("id"), pd.Series(test_scores)


def assert_submission_matches(submission_dir, expected: pd.DataFrame, column: str):
    submission = read_csv_output(submission_dir).sort_values("ID")
    assert list(submission.columns) == ["ID", "is_fraud"] and list(
        submission.ID
    ) == list(expected.id)
    np.testing.assert_allclose(submission.is_fraud, expected[column], rtol=1e-12)


def assert_saved_model_reproduces_submission(
    model_dir, data_dir, expected: pd.DataFrame, output_name: str, column: str
):
    cli.main(
        [
            "score",
            f"--trained={model_dir}",
            f"--test={data_dir}/txn_test.parquet",
            f"--output={model_dir}/again",
        ]
    )
    assert_submission_matches(model_dir / "again" / output_name, expected, column)


@pytest.fixture
def narrow_inputs(small_dir, tmp_path) -> list[str]:
    """Write train and test tables with a subset of columns and return the CLI options to run a job on them."""
    train = read(small_dir, "txn_train")[
        ["id", "ip_risk_score", "transaction_amount", "gender", "is_fraud"]
    ]
    train.to_parquet(tmp_path / "train.parquet")
    train.drop(columns="is_fraud")[:50].to_parquet(tmp_path / "test.parquet")
    return [
        f"--train={tmp_path}/train.parquet",
        f"--test={tmp_path}/test.parquet",
        f"--output={tmp_path}/out",
    ]


@pytest.mark.parametrize("command", ["train-logistic", "cross-validate-logistic"])
def test_logistic_settings_and_donor_count_are_saved_with_model(
    spark, narrow_inputs, tmp_path, command
):
    options = "--optimizer=sgd --learning-rate=0.02 --regularization=0.1 --max-iterations=2 --shard-rows=300 --donors=3"
    cli.main([command, *narrow_inputs, *options.split()])
    model = LogisticModel.load(str(tmp_path / "out/model"))
    assert (
        model.rates,
        model.settings.regularization,
        model.settings.descent.shard_rows,
    ) == ([0.02, 0.02], 0.1, 300)
    assert ChainModel.load(str(tmp_path / "out/preparation")).stages[0].stages[0].k == 3


def test_unscale_command_restores_table_with_saved_scaler(
    spark, narrow_inputs, tmp_path
):
    scale_dir = tmp_path / "there"
    cli.main(["scale", narrow_inputs[0], "--scaler=minmax", f"--output={scale_dir}"])
    cli.main(
        [
            "unscale",
            f"--trained={scale_dir}",
            f"--scaled={scale_dir}/scaled",
            f"--output={tmp_path}/back",
        ]
    )
    assert list(
        pd.read_parquet(scale_dir / "scaled").transaction_amount.agg(["min", "max"])
    ) == [0, 1]
    pd.testing.assert_frame_equal(
        collect_sorted_by_id(pd.read_parquet(tmp_path / "back/unscaled")),
        read(tmp_path, "train"),
    )


def test_default_output_and_scratch_directories_are_separate(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Output(spark).folder.startswith(f"{checkpoint_dir}/outputs/")
    assert new_scratch_folder(spark, "table").startswith(f"{checkpoint_dir}/scratch/")


def test_tree_job_runs_on_csv_with_custom_schema_and_no_test_input(
    spark, small_dir, tmp_path
):
    train = read(small_dir, "txn_train")[["id", "ip_risk_score", "age", "is_fraud"]]
    train.rename(columns={"id": "ID", "age": "years"}).to_csv(
        tmp_path / "train.csv", index=False
    )
    cli.main(
        ["validate-tree", f"--train={tmp_path}/train.csv", f"--output={tmp_path}/out"]
    )
    assert read_csv_output(tmp_path / "out/reports/inputs").n_features[0] == 2
    assert (
        len(read_csv_output(tmp_path / "out/holdout_predictions"))
        == (train.is_fraud.value_counts() // 5).sum()
    )
    assert not (tmp_path / "out/submission").exists()


def test_profile_command_writes_all_reports(spark, awkward_dir, tmp_path):
    cli.main(
        ["profile", f"--train={awkward_dir}/txn_train.parquet", f"--output={tmp_path}"]
    )
    row_counts = {
        report_dir.name: len(read_csv_output(report_dir))
        for report_dir in (tmp_path / "reports").iterdir()
    }
    assert len(row_counts) == 12 and (
        row_counts["columns"],
        row_counts["preview"],
        row_counts["class_balance"],
    ) == (31, 5, 2)


def test_profile_command_supports_unlabelled_table(spark, awkward_dir, tmp_path):
    cli.main(
        ["profile", f"--train={awkward_dir}/txn_test.parquet", f"--output={tmp_path}"]
    )
    assert (
        len(read_csv_output(tmp_path / "reports/columns")) == 30
        and not (tmp_path / "reports/class_balance").exists()
    )


def test_score_saved_command_writes_probabilities_and_labels_per_model(
    spark, awkward_dir, tmp_path
):
    tables = {
        "state": "saved_features",
        "models": "saved_linear_models",
        "test": "txn_test",
    }
    options = [
        f"--{option}={awkward_dir}/{name}.parquet" for option, name in tables.items()
    ]
    cli.main(["score-saved", *options, "--threshold=0.3", f"--output={tmp_path}"])
    model_names = [
        model_dir.name for model_dir in (tmp_path / "probabilities").iterdir()
    ]
    assert len(model_names) == len(read(awkward_dir, "saved_linear_models"))
    for name in model_names:
        scores, labels = (
            read_csv_output(tmp_path / kind / name).sort_values("ID")
            for kind in ("probabilities", "labels")
        )
        assert list(labels.is_fraud) == list(scores.is_fraud >= 0.3)


def test_logistic_job_supports_adam_optimizer(spark, medium_dir, baseline, tmp_path):
    inputs = [f"--{name}={medium_dir}/txn_{name}.parquet" for name in ("train", "test")]
    cli.main(["train-logistic", *inputs, "--optimizer=adam", f"--output={tmp_path}"])
    model = LogisticModel.load(str(tmp_path / "model"))
    assert (
        model.settings.optimizer == "adam"
        and model.objective == min(model.losses) < model.losses[0]
    )
    submission = read_csv_output(tmp_path / "submission").sort_values(
        "ID", ignore_index=True
    )
    assert submission.is_fraud.rank().corr(baseline[1].rank()) > 0.8


def test_extended_recipe_supports_column_subset_and_knn_imputation(spark, small_dir):
    train = read_table(spark, small_dir, "txn_train").select(
        "id", "transaction_amount", "age", "gender", "is_fraud"
    )
    prepared = preparation.prepare_features(
        preparation.extended_recipe(train, k=3), train
    )
    assert {
        "gender_te",
        "age_log",
        "transaction_amount_percentile",
        "total_outlier_count",
    } <= set(prepared.names)
    assert not {"amount_vs_avg_ratio", "combined_risk", "risk_flag_count"} & set(
        prepared.names
    )
    np.testing.assert_allclose(
        np.stack(collect_sorted_by_id(prepared.train).features).mean(axis=0),
        0,
        atol=1e-9,
    )

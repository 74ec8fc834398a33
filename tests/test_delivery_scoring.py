"""Tests for scoring raw delivery files with a saved model."""

import numpy as np
import pandas as pd
import pytest

from riskloom import cli
from riskloom.queries import deliveries
from riskloom.schema import FEATURES
from tests import brute_force
from tests.comparison import connect_duckdb
from tests.frames import read, read_csv_output


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("deliveries")


@pytest.fixture(scope="module")
def scored(spark, medium_dir, folder) -> pd.DataFrame:
    """Return the scoring output outer-joined with the same lines as parsed by DuckDB."""
    actual = deliveries.score_deliveries(spark, medium_dir, str(folder)).toPandas()
    parsed = connect_duckdb(medium_dir).sql(deliveries.INGESTED_LINES_SQL).df()
    return parsed.merge(
        actual,
        "outer",
        ["file_name", "line_no"],
        suffixes=("", "_found"),
        validate="1:1",
    )


def test_scores_valid_lines_and_quarantines_invalid_lines(scored, folder):
    is_ok = scored.status == "ok"
    assert scored.status.equals(scored.status_found) and set(scored.status) == {
        "ok",
        "bad_shape",
        "bad_value",
    }
    assert scored.score.notna().equals(is_ok) and scored.id_found.notna().equals(is_ok)
    assert list(scored.id_found[is_ok]) == list(scored.id[is_ok])
    assert sorted(read_csv_output(folder / "probabilities").is_fraud) == sorted(
        scored.score[is_ok]
    )
    assert pd.read_parquet(folder / "quarantine").shape == ((~is_ok).sum(), 4)
    summary = read_csv_output(folder / "reports/scores").iloc[0]
    assert list(summary) == pytest.approx(
        list(scored.score.agg(["count", "min", "max", "mean"]))
    )


def test_scores_depend_only_on_features_and_agree_with_baseline(scored, medium_dir):
    train = read(medium_dir, "txn_train")
    valid_df = scored[scored.status == "ok"].reset_index()
    scores_by_features = valid_df.groupby(list(FEATURES), dropna=False).score
    assert (
        scores_by_features.size().max() > 1
        and (scores_by_features.max() - scores_by_features.min()).max() < 1e-9
    )
    weights = brute_force.fit_logistic(
        brute_force.standardise(train), train.is_fraud.to_numpy()
    )
    baseline = pd.Series(
        brute_force.probabilities(weights, brute_force.standardise(train, valid_df))
    )
    assert (
        valid_df.score.rank().corr(baseline.rank()) > 0.8
        and np.abs(valid_df.score - baseline).mean() < 0.08
    )
    has_label = valid_df.is_fraud.notna()
    auc, baseline_auc = (
        brute_force.roc_auc(valid_df.is_fraud[has_label].astype(int), scores[has_label])
        for scores in (valid_df.score, baseline)
    )
    assert auc >= baseline_auc - 0.03


def test_cli_scores_files_with_any_column_order(scored, folder, tmp_path):
    # Synthetic delivery files with one duplicate key and one truncated line.
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text("ID,age,country\n1,30,nowhere\n1,70,US\n2,30\n")
    (tmp_path / "in/b.csv").write_text("is_fraud,country,age,id\n1,nowhere,30,3\n")
    options = [
        f"--trained={folder}/trained",
        f"--deliveries={tmp_path}/in",
        f"--output={tmp_path}/out",
    ]
    cli.main(["score-deliveries", *options])
    scores = (
        read_csv_output(tmp_path / "out/probabilities").groupby("ID").is_fraud.agg(set)
    )
    assert (
        list(scores.index) == [1, 3] and len(scores[1]) == 2 and scores[3] < scores[1]
    )
    assert list(pd.read_parquet(tmp_path / "out/quarantine").line_text) == ["2,30"]

"""Tests of queries against hand-computed results for five synthetic transactions."""

from math import exp, log, pi, sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.queries import cleaning, evaluation, features, profiling
from riskloom.schema import (
    CATEGORICAL,
    LABELLED_TRANSACTION_SCHEMA,
    NUMERIC,
    SCORE_LOG_SCHEMA,
)

TRANSACTIONS = {
    "id": [0, 1, 2, 3, 4],
    "transaction_id": list("abcde"),
    "user_id": [7] * 5,
    **dict.fromkeys(CATEGORICAL, ["x"] * 5),
    **dict.fromkeys(NUMERIC, [0.0] * 5),
    "gender": ["m", "f", "f", None, "f"],
    "transaction_amount": [0.0, 1.0, 2.0, 3.0, 100.0],
    "account_age_days": [-1.0, 30.0, 365.0, 7.0, None],
    "ip_risk_score": [0.0, 0.2, 0.61, 1.0, 1.01],
    "device_trust_score": [50.0, 0.0, 100.0, None, 1.0],
    "shared_ip_users": [1.0, 3.0, 0.0, None, None],
    "shared_device_users": [0.0, 1.0, 2.0, 4.0, None],
    "time_of_day": [6.0, 12.0, 18.0, 24.0, None],
    "is_fraud": [0, 0, 0, 1, 1],
}
# Transaction 3 has a duplicate row, and transaction 9 has no label.
SCORES = [(0, 0.1), (1, 0.5), (2, 0.5), (3, 0.5), (3, 0.5), (4, 0.9), (9, 0.65)]


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    """Return a function that runs a query and collects the selected columns of matching rows in sorted order."""
    data_dir = tmp_path_factory.mktemp("by-hand")
    train = pa.table(TRANSACTIONS, to_arrow_schema(LABELLED_TRANSACTION_SCHEMA))
    score_log = [
        {"id": key, "model_name": "m", "fold": 0, "score": score}
        for key, score in SCORES
    ]
    pq.write_table(train, data_dir / "txn_train.parquet")
    pq.write_table(train.drop_columns("is_fraud")[:0], data_dir / "txn_test.parquet")
    pq.write_table(
        pa.Table.from_pylist(score_log, to_arrow_schema(SCORE_LOG_SCHEMA)),
        data_dir / "score_log.parquet",
    )

    def run_query(query, columns: str, where: str = "true"):
        rows = (
            query(spark, str(data_dir)).where(where).select(*columns.split()).collect()
        )
        return [pytest.approx(tuple(row)) for row in sorted(rows)]

    return run_query


AMOUNT_FILTER = "feature = 'transaction_amount'"


def test_box_stats(result):
    columns = "n_values p25 p50 p75 whisker_low whisker_high n_outliers"
    assert result(profiling.box_stats, columns, AMOUNT_FILTER) == [
        (5, 1, 2, 3, 0, 3, 1)
    ]
    by_label = result(
        profiling.box_stats_by_label, f"is_fraud {columns}", AMOUNT_FILTER
    )
    assert by_label == [
        (0, 3, 0.5, 1, 1.5, 0, 2, 0),
        (1, 2, 27.25, 51.5, 75.75, 3, 100, 0),
    ]


def test_histograms(result):
    actual = result(
        profiling.feature_histograms,
        "bin_no bin_low bin_high n_values",
        f"{AMOUNT_FILTER} AND n_values > 0",
    )
    assert actual == [(0, 0, 2, 2), (1, 2, 4, 2), (49, 98, 100, 1)]


def test_kde_curve(result):
    # The hours 6, 12, 18 and 24 have a sample variance of 60.
    bandwidth = sqrt(60) * 4**-0.2
    density = sum(
        exp(-((distance / bandwidth) ** 2) / 2) for distance in (0, 6, 12, 18)
    ) / (4 * bandwidth * sqrt(2 * pi))
    actual = result(
        profiling.kde_curve,
        "grid_value density",
        "feature = 'time_of_day' AND point_no IN (0, 199)",
    )
    assert actual == [(6, density), (24, density)]


def test_skewness(result):
    # The values 0, 1 and 3 deviate from their mean by -4/3, -1/3 and 5/3.
    actual = result(
        profiling.skewness_report,
        "skewness grade direction",
        "feature = 'shared_ip_users'",
    )
    assert actual == [(20 / 27 / (14 / 9) ** 1.5, "Fairly Symmetric", "Right (+)")]


def test_crosstab(result):
    columns = "category_rank category n_rows n_levels pct_legit pct_fraud"
    actual = result(profiling.category_label_crosstab, columns, "feature = 'gender'")
    assert actual == [(1, "f", 3, 2, 200 / 3, 100 / 3), (2, "m", 1, 2, 100, 0)]


def test_missing_values(result):
    columns = (
        "missing_rank column_name n_missing pct_missing missing_cells incomplete_rows"
    )
    actual = result(profiling.missing_value_report, columns, "missing_rank <= 2")
    assert actual == [
        (1, "shared_ip_users", 2, 40, 7, 2),
        (2, "account_age_days", 1, 20, 7, 2),
    ]


def test_uniform_bins(result):
    # The inner bin edges for time_of_day are 9.6, 13.2, 16.8 and 20.4.
    actual = result(
        cleaning.bin_uniform, "id time_of_day_bin transaction_amount_bin age_bin"
    )
    assert actual == [
        (0, 0, 0, 0),
        (1, 1, 0, 0),
        (2, 3, 0, 0),
        (3, 4, 0, 0),
        (4, None, 4, 0),
    ]


def test_z_scores(result):
    # The amounts have mean 21.2 and sample variance 1941.7. With only five values, no z-score can reach 2.
    columns = "transaction_amount_zscore distance_from_home_zscore total_outlier_count"
    assert result(features.zscore_outliers, columns, "id = 4") == [
        (78.8 / sqrt(1941.7), None, 0)
    ]


def test_risk_bins(result):
    columns = " ".join(
        f"ip_risk_score_bin_{label}"
        for label in ("very_low", "low", "medium", "high", "very_high")
    )
    actual = result(features.risk_bins, f"id {columns}")
    assert actual == [
        (0, 1, 0, 0, 0, 0),
        (1, 1, 0, 0, 0, 0),
        (2, 0, 0, 0, 1, 0),
        (3, 0, 0, 0, 0, 1),
        (4, 0, 0, 0, 0, 0),
    ]


def test_device_features(result):
    actual = result(
        features.device_features,
        "id max_shared_users is_shared_resource trust_risk_discrepancy",
    )
    assert actual == [
        (0, 1, 0, -0.5),
        (1, 3, 1, -0.8),
        (2, 2, 1, 0.61),
        (3, 4, 1, None),
        (4, None, 0, 0.02),
    ]


def test_time_features(result):
    actual = result(
        features.time_features,
        "id time_sin time_cos time_morning time_afternoon time_evening time_night",
    )
    assert actual == [
        (0, 1, 0, 1, 0, 0, 0),
        (1, 0, -1, 0, 1, 0, 0),
        (2, -1, 0, 0, 0, 1, 0),
        (3, 0, 1, 0, 0, 0, 1),
        (4, None, None, 0, 0, 0, 0),
    ]


def test_account_age(result):
    columns = "id account_very_new account_new account_established account_veteran is_new_account new_account_high_tx"
    assert result(features.account_age_features, columns) == [
        (0, 1, 0, 0, 0, 1, 0),
        (1, 0, 0, 1, 0, 0, 0),
        (2, 0, 0, 0, 1, 0, 0),
        (3, 0, 1, 0, 0, 1, 1),
        (4, 0, 0, 0, 0, 0, 0),
    ]


def test_roc_curve(result):
    actual = result(
        evaluation.roc_curve, "point_no fpr tpr", "point_no IN (9, 10, 49, 50, 89, 90)"
    )
    assert actual == [
        (9, 1, 1),
        (10, 2 / 3, 1),
        (49, 2 / 3, 1),
        (50, 0, 0.5),
        (89, 0, 0.5),
        (90, 0, 0),
    ]


def test_losses(result):
    confident_loss, uncertain_loss = -log(0.9), log(2)
    actual = result(
        evaluation.log_loss, "n_rows cross_entropy focal_loss balanced_cross_entropy"
    )
    balanced_loss = (
        (confident_loss + 2 * uncertain_loss) / 3
        + (confident_loss + uncertain_loss) / 2
    ) / 2
    assert actual == [
        (
            5,
            (2 * confident_loss + 3 * uncertain_loss) / 5,
            (0.02 * confident_loss + 0.75 * uncertain_loss) / 5,
            balanced_loss,
        )
    ]


def test_flag_counts(result):
    actual = result(
        evaluation.flag_counts,
        "threshold_pct n_flagged pct_flagged",
        "threshold_pct IN (50, 55, 65, 70)",
    )
    assert actual == [
        (50, 5, 500 / 6),
        (55, 2, 200 / 6),
        (65, 2, 200 / 6),
        (70, 1, 100 / 6),
    ]

import numpy as np
import pytest

from riskloom.plans import table_jobs
from riskloom.profiling import sketches
from riskloom.profiling.counts import ValueCountProfile
from riskloom.profiling.distributions import Profile
from riskloom.profiling.tables import class_balance, overview, with_class_weights
from riskloom.queries import profiling
from riskloom.schema import IDENTIFIERS, LABEL
from riskloom.sources.outputs import Output
from riskloom.sources.tables import read_table
from tests.comparison import assert_same_rows
from tests.frames import column, with_read_counter, read, table


def test_class_weights_balance_classes(spark):
    weighted_df = with_class_weights(table(spark, "y int", *[0] * 8, 1, 1), "y")
    assert column(weighted_df, "class_weight") == [0.625] * 8 + [2.5] * 2


def test_correlation_uses_pairwise_complete_rows(spark):
    offset = 1e12
    rows = [
        (offset + 1, 2.0, 7.0, None),
        (offset + 2, 4.0, 7.0, None),
        (offset + 3, 5.0, None, 2.0),
        (None, None, 9.0, None),
    ]
    actual = (
        Profile(table(spark, "a double, b double, c double, d double", *rows), ["id"])
        .correlations()
        .collect()
    )
    assert {
        row.feature_a + row.feature_b: (row.n_pairs, row.correlation, row.low_rank)
        for row in actual
    } == {
        "ab": (3, pytest.approx(np.corrcoef([1, 2, 3], [2, 4, 5])[0, 1], abs=1e-12), 1),
        "ac": (2, None, None),
        "ad": (1, None, None),
        "bc": (2, None, None),
        "bd": (1, None, None),
        "cd": (0, None, None),
    }


def test_binary_only_table_has_empty_distribution_reports(spark):
    profile = Profile(
        table(spark, "flag double, y int", (1.0, 0), (None, 1)), ["id"], "y"
    )
    reports = (
        profile.boxes,
        profile.boxes_by_label,
        profile.histograms,
        profile.densities,
        profile.correlations,
    )
    assert [report().count() for report in reports] == [0] * len(reports)
    assert {
        row.column_name: row.column_role for row in profile.columns().collect()
    } == {
        "id": "identifier",
        "flag": "binary",
        "y": "binary",
    }


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_estimates_stay_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    train = read(data_dir, "txn_train")
    counts = (
        profiling.distinct_counts_approx(spark, data_dir)
        .toPandas()
        .set_index("column_name")
        .loc[train.columns]
    )
    assert list(counts.n_present) == list(train.count())
    assert (
        (counts.n_distinct - train.nunique()).abs()
        <= np.maximum(0.05 * train.nunique(), 2)
    ).all()

    estimates = profiling.quantiles_approx(spark, data_dir).collect()
    assert len(estimates) == 21 * 5
    for feature, percent, n_values, estimate in estimates:
        values = train[feature].dropna()
        assert n_values == len(values) and (estimate is None) == (n_values == 0)
        if n_values:
            assert (values < estimate).sum() <= (percent / 100 + 0.001) * n_values + 1
            assert (values <= estimate).sum() >= (percent / 100 - 0.001) * n_values - 1


def test_tree_merged_sketches_stay_within_error_bounds(spark, monkeypatch):
    monkeypatch.setattr(sketches, "MERGED_TOGETHER", 3)
    columns = {
        "rising": "double(id)",
        "lumpy": "IF(id % 3 = 0, 7, id * id % 1009)",
        "late": "IF(id > 50000, id, NULL)",
    }
    df = spark.range(0, 60_000, 1, 11).selectExpr(
        *(f"{expr} AS {name}" for name, expr in columns.items())
    )
    df, pdf = df.selectExpr("*", "double(NULL) AS empty"), df.toPandas().assign(
        empty=np.nan
    )
    counts = sketches.approximate_distinct_counts(df).collect()
    expected = [
        (name, values.count(), pytest.approx(values.nunique(), 0.03))
        for name, values in pdf.items()
    ]
    assert sorted(counts) == sorted(expected)
    estimates = sketches.approximate_quantiles(
        df, df.columns, [1, 50, 99], rank_error=0.005
    ).collect()
    assert len(estimates) == 12
    for feature, percent, n_values, estimate in estimates:
        assert n_values == pdf[feature].count() and (estimate is None) == (
            feature == "empty"
        )
        if n_values:
            assert (pdf[feature] < estimate).sum() <= (
                percent / 100 + 0.005
            ) * n_values + 1
            assert (pdf[feature] <= estimate).sum() >= (
                percent / 100 - 0.005
            ) * n_values - 1


def test_value_count_profile_matches_row_based_profile(spark, awkward_dir):
    train = read_table(spark, awkward_dir, "txn_train")
    row_profile, count_profile = (
        cls(train, IDENTIFIERS, LABEL) for cls in (Profile, ValueCountProfile)
    )
    for report in (
        "boxes",
        "boxes_by_label",
        "histograms",
        "densities",
        "skewness",
        "top_categories",
    ):
        assert_same_rows(
            getattr(count_profile, report)().toArrow(),
            getattr(row_profile, report)().toArrow(),
        )
    assert_same_rows(
        count_profile.class_balance().toArrow(), class_balance(train, LABEL).toArrow()
    )
    assert_same_rows(
        count_profile.overview(count_profile.columns()).toArrow(),
        overview(train).toArrow(),
    )


def test_full_profile_scans_input_four_times(spark, tmp_path):
    df = spark.range(0, 300, 1, spark.sparkContext.defaultParallelism)
    columns = (
        "sqrt(id) AS amount",
        "sin(id) AS risk",
        "string(id % 3) AS kind",
        "int(id % 2) AS is_fraud",
    )
    instrumented_df, n_rows_read = with_read_counter(df.selectExpr("id", *columns))
    table_jobs.profile(instrumented_df, Output(spark, str(tmp_path)))
    assert n_rows_read.value == 4 * 300


def test_overview_counts_non_null_values(spark, small_dir):
    train = read(small_dir, "txn_train")
    actual = profiling.table_overview(spark, small_dir).toPandas()
    assert dict(zip(actual.column_name, actual.n_present)) == train.count().to_dict()
    assert set(actual.n_rows) == {len(train)} and set(actual.data_type) == {
        "bigint",
        "string",
        "double",
        "int",
    }

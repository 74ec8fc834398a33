from dataclasses import replace

import numpy as np
import pytest

from riskloom.operators.cleaning import drop_duplicates
from riskloom.operators.formulas import FormulaEstimator, PolynomialFeatures
from riskloom.operators.imputation import Imputer, require_complete
from riskloom.operators.indicators import NamedVectors
from riskloom.operators.scaling import Binner, MinMaxScaler, StandardScaler, Winsorizer
from riskloom.operators.vectors import StandardVectorizer, require_complete_and_centred
from riskloom.plans import features
from riskloom.queries import encoding
from riskloom.queries.features import log_features
from riskloom.schema import CATEGORICAL
from tests.frames import collect_sorted_by_id, column, read, table

NAN = float("nan")


def fit_transform_output(estimator, df):
    return estimator.fit_transform(df)[1]


def test_deduplication_keeps_lowest_key_and_its_label(spark):
    df = table(
        spark, "x double, y int", (NAN, 1), (None, 0), (0.0, 0), (-0.0, 1), (1.0, 1)
    )
    deduplicated_df = drop_duplicates(df, ["x"])
    assert sorted(map(tuple, deduplicated_df.collect())) == [
        (0, None, 1),
        (2, 0.0, 0),
        (4, 1.0, 1),
    ]
    assert drop_duplicates(deduplicated_df, ["x"]).count() == 3


@pytest.mark.parametrize(
    ("strategy", "fill"), [("mean", 4.0), ("median", 2.5), ("constant", 0.0)]
)
def test_imputer_fills_columns_with_no_missing_training_values(spark, strategy, fill):
    train_df = table(
        spark, "x double, c string", *[(x, None) for x in (1.0, 2.0, 3.0, 10.0)]
    )
    test_df = table(spark, "x double, c string", (NAN, None), (7.0, ""))
    imputed_df = Imputer(["x"], ["c"], strategy).fit(train_df).transform(test_df)
    assert (column(imputed_df, "x"), column(imputed_df, "c")) == (
        [fill, 7.0],
        ["unknown", ""],
    )
    require_complete(imputed_df, ["x", "c"])


def test_validation_errors_identify_invalid_columns_and_positions(spark):
    with pytest.raises(ValueError, match="missing in x"):
        require_complete(table(spark, "x double, c string", (NAN, "a")), ["x", "c"])
    with pytest.raises(ValueError, match=r"positions \[1, 2\]"):
        require_complete_and_centred(
            table(spark, "features array<double>", [1.0, 1.0, None], [-1.0, 0.0, 0.0])
        )


def test_winsorizer_preserves_nulls(spark):
    clipped_df = fit_transform_output(
        Winsorizer(["x"], 0.25, 0.75),
        table(spark, "x double", 1.0, 2.0, 3.0, 10.0, None),
    )
    assert column(clipped_df, "x") == [1.75, 2.0, 3.0, 4.75, None]


@pytest.mark.parametrize("scaler", [StandardScaler(["x"]), MinMaxScaler(["x"])])
def test_constant_column_is_shifted_but_not_scaled(spark, scaler):
    model = scaler.fit(table(spark, "x double", 5.0, 5.0))
    assert column(model.transform(table(spark, "x double", 5.0, 7.0)), "x") == [
        0.0,
        2.0,
    ]


def test_min_max_scaler_round_trips_with_custom_range(spark):
    model, scaled_df = MinMaxScaler(["odd.name"], -1, 3).fit_transform(
        table(spark, "`odd.name` int", 10, 15, 30)
    )
    assert column(scaled_df, "odd.name") == [-1.0, 0.0, 3.0]
    assert column(model.inverse_transform(scaled_df), "odd.name") == [10.0, 15.0, 30.0]


def test_binner_deduplicates_bin_edges(spark):
    model, binned_df = Binner(["x"], n_bins=4).fit_transform(
        table(spark, "x double", 1.0, 1.0, 1.0, 2.0, 3.0)
    )
    assert (model.edges["x"], column(binned_df, "x_bin")) == (
        [1.0, 2.0, 3.0],
        [0, 0, 0, 1, 1],
    )


def test_named_vectors_align_to_target_columns(spark):
    source_names, target_names = (
        table(spark, "name string", *names).withColumnRenamed("id", "position")
        for names in ("ab", "bc")
    )
    vectors = NamedVectors(
        table(spark, "positions array<int>, items array<double>", ([0, 1], [1.0, 2.0])),
        source_names,
        2,
    )
    assert column(vectors.conformed(target_names, 2).dense(), "features") == [
        [2.0, 0.0]
    ]


def test_cross_fitted_target_encoding_uses_out_of_fold_labels(spark, awkward_dir):
    encoded = collect_sorted_by_id(encoding.target_encode_crossfit(spark, awkward_dir))
    train = read(awkward_dir, "txn_train")
    for name in CATEGORICAL:
        levels = train[name].map(repr)
        for (fold, level), rows in encoded.groupby([encoded.fold, levels]):
            oof_labels = train.is_fraud[encoded.fold != fold]
            level_labels = oof_labels[levels == level]
            scaled_variance = len(level_labels) * oof_labels.var(ddof=0)
            weight = scaled_variance / (scaled_variance + level_labels.var(ddof=0))
            expected = (
                weight * level_labels.mean() + (1 - weight) * oof_labels.mean()
                if len(level_labels)
                else oof_labels.mean()
            )
            np.testing.assert_allclose(rows[f"{name}_te"], expected, atol=1e-12)


@pytest.mark.parametrize(
    ("options", "terms"),
    [
        ({"degree": 1}, [2, 3]),
        ({"degree": 3}, [2, 3, 4, 6, 9, 8, 27]),
        ({"include_bias": True}, [1, 2, 3, 4, 6, 9]),
        ({"degree": 3, "interaction_only": True}, [2, 3, 6]),
    ],
)
def test_polynomial_options(spark, options, terms):
    df = table(spark, "a int, b int", (2, 3))
    assert column(PolynomialFeatures(["a", "b"], **options).transform(df), "terms") == [
        terms
    ]


def test_skips_features_with_missing_input_columns(spark):
    df = table(
        spark,
        "transaction_amount double, avg_transaction_amount double, merchant_risk double",
        (3.0, 0.0, 0.5),
    )
    formulas = [
        *features.build_ratio_formulas(),
        *features.INTERACTION_FORMULAS,
        *features.VELOCITY_FORMULAS,
        *features.COMPOSITE_FORMULAS,
        *features.TIME_FORMULAS,
    ]
    model, derived_df = FormulaEstimator(formulas).fit_transform(df)
    assert derived_df.select(*model.names).first().asDict() == {
        "amount_vs_avg_ratio": 3e10,
        "merchant_risk_squared": 0.25,
        "combined_risk": 0.5,
        "amount_deviation_ratio": 3.0,
        "is_unusual_amount": 0,
        "risk_flag_count": 0.0,
        "weighted_risk_impact": 0.5,
    }


def test_log_features_can_be_limited_to_base_columns(spark, small_dir):
    columns = log_features(spark, small_dir, base_columns_only=True).columns
    assert columns[2:] == [f"{name}_log" for name in features.BASE_LOG_COLUMNS]


def test_constant_and_all_null_columns_stay_zero_for_unseen_rows(spark):
    schema = "a double, b double, c double"
    model = StandardVectorizer(["a", "b", "c"]).fit(
        table(spark, schema, (1.0, 5.0, None), (3.0, 5.0, None))
    )
    assert column(
        model.transform(table(spark, schema, (4.0, 9.0, 9.0))), "features"
    ) == [[2.0, 0.0, 0.0]]

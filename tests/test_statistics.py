from statistics import mean, pvariance

import numpy as np
import pyarrow as pa
import pytest

from riskloom.operators import statistics
from riskloom.operators.statistics import (
    collect_level_counts,
    compute_modes,
    moments,
    compute_order_statistics,
    compute_quantiles,
)
from tests.frames import table

QUANTILES = [0, 0.01, 0.25, 0.5, 0.777, 0.99, 1]


def test_quantiles_interpolate(spark):
    actual = compute_quantiles(
        table(spark, "x int", 1, 2, 3, 10, None), ["x"], [0.25, 0.5, 0.75]
    )
    assert actual == {"x": [1.75, 2.5, 4.75]}


def test_quantiles_are_exact_for_any_distribution(spark):
    rng, n = np.random.default_rng(0), 30_000
    columns = {
        "wide": rng.normal(size=n) * 10.0 ** rng.integers(-200, 200, n),
        "narrow": 1e9 + rng.random(n) * 1e-3,
        "clustered": np.where(
            np.arange(n) < 5, 1.01, 1 + rng.integers(0, 9000, n) * 2.0**-52
        ),
        "hot": np.where(rng.random(n) < 0.4, 5.0, rng.normal(5, 0.01, n)),
        "zeros": rng.choice([-0.0, 0.0, -5e-324, 5e-324], n),
        "gaps": np.where(rng.random(n) < 0.5, np.nan, rng.exponential(size=n)),
    }
    actual = compute_quantiles(
        spark.createDataFrame(pa.table(columns)), list(columns), QUANTILES
    )
    for name, values in columns.items():
        sorted_values = np.sort(values[~np.isnan(values)])
        positions = np.array(QUANTILES) * (len(sorted_values) - 1)
        assert np.all(
            sorted_values[np.floor(positions).astype(int)] <= actual[name]
        ), name
        assert np.all(
            actual[name] <= sorted_values[np.ceil(positions).astype(int)]
        ), name
        np.testing.assert_allclose(
            actual[name], np.quantile(sorted_values, QUANTILES), rtol=1e-9, err_msg=name
        )


def test_order_statistics_preserve_large_integer_precision(spark):
    values = np.concatenate([2**62 + np.arange(10_000), [-(2**63), 2**63 - 1]])
    df = spark.createDataFrame(pa.table({"value": values})).selectExpr(
        "CAST(NULL AS STRING) AS part", "value"
    )
    actual = compute_order_statistics(
        df, ["part"], lambda count: [0, 4321, count - 1, count]
    )[(None,)]
    assert actual.values == {0: -(2**63), 4321: 2**62 + 4320, 10_001: 2**63 - 1}


def test_all_missing_column_has_no_statistics(spark):
    df = table(spark, "x double", None, float("nan"))
    assert compute_quantiles(df, ["x"], [0.5]) == {"x": [None]}
    assert moments(df, ["x"])["x"] == statistics.Moments()


def test_constant_column_has_exactly_zero_variance(spark):
    actual = moments(table(spark, "x double", *[0.1] * 37), ["x"])["x"]
    assert (actual.mean, actual.variance, actual.scale, actual.sample_std) == (
        0.1,
        0.0,
        1.0,
        None,
    )


def test_mode_breaks_ties_by_sort_order(spark):
    df = table(
        spark,
        "c string, empty string",
        *[(level, None) for level in ["b", "b", "a", "a", None, None, None]],
    )
    assert compute_modes(df, ["c", "empty"]) == {"c": "a", "empty": None}


def test_moments_are_correctly_rounded_regardless_of_row_order(spark):
    rng, n = np.random.default_rng(0), 3_000
    columns = {
        "cents": rng.integers(-500, 100_000, n) / 100,
        "narrow": 1e9 + rng.random(n) * 1e-3,
        "wide": rng.normal(size=n) * 10.0 ** rng.integers(-150, 150, n),
        "powers": np.nextafter(
            2.0 ** rng.integers(-70, 70, n), rng.choice([0, np.inf], n)
        ),
        "tiny": rng.choice([-0.0, 0.0, -5e-324, 1.5e-323, 2.0**-1022], n),
    }
    expected = {
        name: statistics.Moments(n, mean(x), pvariance(x), x.min(), x.max())
        for name, x in columns.items()
    }
    df = spark.createDataFrame(pa.table(columns))
    assert (
        moments(df, list(columns))
        == moments(df.orderBy("wide").repartition(3), list(columns))
        == expected
    )


def test_moments_handle_overflow_and_infinity(spark):
    actual = moments(
        table(spark, "huge double, endless double", (1e308, 1.0), (-1e308, np.inf)),
        ["huge", "endless"],
    )
    assert (actual["huge"].mean, actual["huge"].variance, actual["endless"].mean) == (
        0,
        np.inf,
        np.inf,
    )


def test_level_counts_support_high_cardinality(spark):
    assert (
        len(
            collect_level_counts(
                spark.range(120_000).selectExpr("string(id) AS c"), ["c"]
            )["c"]
        )
        == 120_000
    )


def test_quantile_outside_unit_interval_raises(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        compute_quantiles(table(spark, "x int", 1), ["x"], [50])


def test_clipped_moments_are_exact_and_scan_low_cardinality_columns_once(
    spark, monkeypatch
):
    rng = np.random.default_rng(0)
    stack_sizes = []
    original_stack = statistics.stack
    columns = {
        "flag": (rng.random(3000) < 0.3) * 1.0,
        "smooth": np.where(rng.random(3000) < 0.1, np.nan, rng.normal(100, 1, 3000)),
        "tenths": rng.poisson(3, 3000) / 10 - 0.2,
        "absent": np.full(3000, np.nan),
    }
    df = table(
        spark, ", ".join(f"{name} double" for name in columns), *zip(*columns.values())
    )
    monkeypatch.setattr(
        statistics,
        "stack",
        lambda rows, values: stack_sizes.append(len(values))
        or original_stack(rows, values),
    )
    for name, (low, high, actual) in statistics.compute_clipped_moments(
        df, dict.fromkeys(columns, 99.5), 0.01, 0.99
    ).items():
        imputed = np.nan_to_num(columns[name], nan=99.5)
        assert [low, high] == pytest.approx(
            np.quantile(imputed, [0.01, 0.99]), rel=1e-12
        )
        clipped = imputed.clip(low, high).tolist()
        assert (actual.count, actual.mean, actual.variance) == (
            3000,
            mean(clipped),
            pvariance(clipped),
        )
    assert stack_sizes == [4, 1, 1]
    assert statistics.compute_clipped_moments(df.limit(0), {"flag": 0.0}, 0, 1) == {
        "flag": (None, None, statistics.Moments())
    }

"""Tests that queries expressible in plain SQL match their DuckDB reference definitions."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from riskloom.queries import (
    cleaning,
    features,
)
from riskloom.schema import NUMERIC
from tests.comparison import connect_duckdb


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected queries, run concurrently because each leaves most cores idle on small tables."""

    def run_query(query, data_dir):
        return query(spark, data_dir).toArrow()

    selected_cases = [
        test.callspec.params
        for test in request.session.items
        if "results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["query"], case["tables"]): pool.submit(
            run_query, case["query"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "awkward_dir"])
@pytest.mark.parametrize("query", [cleaning.standard_unscale, cleaning.minmax_unscale])
def test_unscaling_restores_values_within_float_precision(
    spark, request, tables, query
):
    data_dir = request.getfixturevalue(tables)
    restored = (
        query(spark, data_dir).toArrow().to_pandas().sort_values(["source", "id"])
    )
    original = (
        connect_duckdb(data_dir)
        .sql(cleaning.ORIGINAL_UNITS_SQL)
        .df()
        .sort_values(["source", "id"])
    )
    assert list(restored.columns) == list(original.columns)
    for name in NUMERIC:
        tolerance = 1e-15 * original[name].abs().fillna(0).max()
        np.testing.assert_allclose(
            restored[name], original[name], rtol=0, atol=tolerance, err_msg=name
        )

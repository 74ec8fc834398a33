"""Helpers for comparing a query's result with its DuckDB reference implementation."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    """Open an in-process database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
    return connection


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert equal column names, types and rows, in any row order. Floats may differ by 1e-9, but null is not NaN."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        field.name
        for field in actual.schema
        if field.type != pa.float64() and not field.type.num_fields
    ]
    if sort_keys:
        actual, expected = (
            table.sort_by([(name, "ascending") for name in sort_keys])
            for table in (actual, expected)
        )
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if left.type.num_fields:
            assert (
                pc.list_value_length(left).to_pylist()
                == pc.list_value_length(right).to_pylist()
            ), name
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.type == right.type, f"{name}: {left.type} is not {right.type}"
        assert left.is_null().equals(
            right.is_null()
        ), f"{name} is null in different rows"
        if pa.types.is_floating(left.type):
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert left.equals(
                right
            ), f"{name} differs in {pc.sum(pc.not_equal(left, right))} rows"

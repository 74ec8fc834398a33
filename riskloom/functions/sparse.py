"""Sparse vectors stored as plain arrays: the sorted indices of the non-zero elements and their values.

Indicator vectors need only the indices. The vector size is stored in the column metadata.
"""

from pyspark.sql import DataFrame

_SPARSE_SIZE_KEY = "sparse_size"


def with_sparse_size(df: DataFrame, indicator_col: str, size: int) -> DataFrame:
    """Store the vector size in the metadata of a sparse indicator column."""
    return df.withMetadata(indicator_col, {_SPARSE_SIZE_KEY: size})


def get_sparse_size(df: DataFrame, indicator_col: str) -> int:
    """Return the vector size stored by ``with_sparse_size``."""
    if _SPARSE_SIZE_KEY not in df.schema[indicator_col].metadata:
        raise ValueError(f"{indicator_col} is not a column of sparse indicators.")
    return df.schema[indicator_col].metadata[_SPARSE_SIZE_KEY]


def sparse_vector_sql(
    numeric_values: str, width: int, indicators: str
) -> tuple[str, str]:
    """Return SQL for the indices and values of a vector of ``width`` numeric values followed by the indicators."""
    numeric_indices = f"slice(sequence(0, {width}), 1, {width})"
    return (
        f"{numeric_indices} || transform({indicators}, at -> at + {width})",
        f"{numeric_values} || array_repeat(1D, size({indicators}))",
    )


def dense(indices: str, values: str, size: int, zero: str = "0D") -> str:
    """Return SQL for the dense array. It is built from runs of zeros, so the per-row cost barely grows with size."""
    prev_indices = f"array(-1) || {indices}"
    next_indices = f"{indices} || array({size})"
    zero_runs = f"zip_with({prev_indices}, {next_indices}, (previous, next) -> array_repeat({zero}, next - previous - 1))"
    return f"slice(flatten(zip_with({zero_runs}, {values}, (zeros, item) -> zeros || array(item))), 1, {size})"

"""Random splits, folds and samples of exact size.

Rows are ranked by a seeded hash of their key, so results don't depend on input order or partitioning. Only the
hashes at the split boundaries are looked up. Row assignment is then a projection, so the DataFrame is never
shuffled and task retries are deterministic. The key must be unique.
"""

import math
from collections.abc import Callable
from itertools import accumulate

from pyspark.sql import DataFrame

from riskloom.functions import sql
from riskloom.operators.statistics import to_exact_fraction, compute_order_statistics


def with_split(
    df: DataFrame,
    holdout_fraction: float = 0.2,
    stratify: str | None = None,
    seed: int = 42,
    key_col: str = "id",
    output_col: str = "split_name",
) -> DataFrame:
    """Label exactly ``floor(n * holdout_fraction)`` rows 'holdout' and the rest 'train', per class if stratified."""
    return sql.with_expressions(
        df, {output_col: split_name(df, holdout_fraction, stratify, seed, key_col)}
    )


def split_name(
    df: DataFrame,
    holdout_fraction: float,
    stratify: str | None,
    seed: int = 42,
    key_col: str = "id",
) -> str:
    """Build the SQL expression that ``with_split`` uses to label each row."""
    return f"IF({_split_number_sql(df, _make_split_sizer(holdout_fraction), stratify, seed, key_col)} = 0, 'holdout', 'train')"


def split(
    df: DataFrame,
    holdout_fraction: float = 0.2,
    stratify: str | None = None,
    seed: int = 42,
    key_col: str = "id",
) -> tuple[DataFrame, DataFrame]:
    """Return the train and holdout DataFrames with all input columns, assigning rows as ``with_split`` does."""
    split_expr = _split_number_sql(
        df, _make_split_sizer(holdout_fraction), stratify, seed, key_col
    )
    return df.filter(f"{split_expr} > 0"), df.filter(f"{split_expr} = 0")


def with_folds(
    df: DataFrame,
    n_folds: int = 5,
    stratify: str | None = None,
    seed: int = 42,
    key_col: str = "id",
    output_col: str = "fold",
) -> DataFrame:
    """Add a 0-based fold number.

    Without stratification, each fold has ``n // n_folds`` rows and the last also gets the remainder. With it, each
    class is distributed evenly, and any remainder adds one row to each of the lowest-numbered folds.
    """
    return sql.with_expressions(
        df, {output_col: fold_number_sql(df, n_folds, stratify, seed, key_col)}
    )


def fold_number_sql(
    df: DataFrame, n_folds: int, stratify: str | None, seed: int, key_col: str
) -> str:
    """Build the SQL expression that ``with_folds`` uses to assign each row to a fold."""
    if n_folds < 2:
        raise ValueError("Cross-validation needs at least two folds.")

    def get_fold_sizes(count):
        remainder = count % n_folds if stratify else 0
        return [count // n_folds + (fold < remainder) for fold in range(n_folds - 1)]

    return _split_number_sql(df, get_fold_sizes, stratify, seed, key_col)


def sample_rows(
    df: DataFrame, n_rows: int, seed: int = 42, key_col: str = "id"
) -> DataFrame:
    """Sample exactly ``n_rows`` rows without replacement, or return all rows if there are fewer."""
    return df.filter(
        f"{_split_number_sql(df, lambda count: [n_rows], None, seed, key_col)} = 0"
    )


def sample_fraction(
    df: DataFrame,
    fraction: float,
    stratify: str | None = None,
    seed: int = 42,
    key_col: str = "id",
) -> DataFrame:
    """Sample exactly ``floor(n * fraction)`` rows without replacement, per class if stratified."""
    return split(df, fraction, stratify, seed, key_col)[1]


def _make_split_sizer(fraction: float) -> Callable[[int], list[int]]:
    exact_fraction = to_exact_fraction(fraction)
    return lambda count: [math.floor(count * exact_fraction)]


def _split_number_sql(
    df: DataFrame,
    size_fn: Callable[[int], list[int]],
    stratify: str | None,
    seed: int,
    key_col: str,
) -> str:
    """Build the SQL for each row's split number. ``size_fn`` maps a stratum's size to all split sizes but the last."""
    hash_expr = f"xxhash64({int(seed)}L, {sql.quote(key_col)})"
    stratum_expr = sql.quote(stratify) if stratify else "0"
    hashes_df = df.selectExpr(f"{stratum_expr} AS stratum", f"{hash_expr} AS value")
    stats_by_stratum = compute_order_statistics(
        hashes_df, ["stratum"], lambda count: accumulate(size_fn(count))
    )

    cases = []
    for (stratum,), stats in stats_by_stratum.items():
        boundaries = [
            stats.values[start]
            for start in accumulate(size_fn(stats.count))
            if start < stats.count
        ]
        split_expr = sql.total(
            [sql.flag(f"{hash_expr} >= {boundary}L") for boundary in boundaries]
        )
        cases.append(
            f"WHEN {stratum_expr} <=> {sql.literal(stratum)} THEN {split_expr}"
        )
    return f"CASE {' '.join(cases)} ELSE 0 END" if cases else "0"

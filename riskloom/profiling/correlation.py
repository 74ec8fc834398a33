"""Pearson correlations over pairwise-complete rows, which MLlib's ``Correlation`` does not support."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.frames import column_name

_SUM_COLUMNS = ("n", "sum_a", "sum_b", "squares_a", "squares_b", "products")
_MIN_COLUMNS = ("low_a", "low_b")
_MAX_COLUMNS = ("high_a", "high_b")


def correlations(
    df: DataFrame, centres: dict[str, float], top_n: int = 10
) -> DataFrame:
    """Return the correlation of each pair of columns in ``centres``, with ranks for the ``top_n`` highest and lowest.

    Each partition is reduced to one row of partial sums per pair using matrix products. Values are first centred
    on ``centres``, ideally the medians, to avoid catastrophic cancellation. The correlation is null if either
    column is constant over the rows where both are present.
    """
    columns = sorted(centres)
    centred_df = df.selectExpr(
        *(
            f"{sql.number(name)} - {sql.double(centres[name])} AS {sql.quote(name)}"
            for name in columns
        )
    )
    schema = "a int, b int, " + ", ".join(
        f"{name} double" for name in (*_SUM_COLUMNS, *_MIN_COLUMNS, *_MAX_COLUMNS)
    )
    partial_stats = centred_df.filter(F.lit(len(columns) > 1)).mapInArrow(
        partial(_compute_pairwise_sums, len(columns)), schema
    )
    pair_stats = partial_stats.groupBy("a", "b").agg(
        *(F.sum(name).alias(name) for name in _SUM_COLUMNS),
        *(F.min(name).alias(name) for name in _MIN_COLUMNS),
        *(F.max(name).alias(name) for name in _MAX_COLUMNS),
    )
    norm_a, norm_b = (
        f"sqrt(greatest(squares_{side} - sum_{side} * sum_{side} / n, 0D))"
        for side in "ab"
    )
    pearson = f"try_divide(products - sum_a * sum_b / n, {norm_a} * {norm_b})"
    is_defined = f"low_a < high_a AND low_b < high_b AND {pearson} IS NOT NULL"
    correlations_df = pair_stats.selectExpr(
        f"{column_name(columns, 'a')} AS feature_a",
        f"{column_name(columns, 'b')} AS feature_b",
        "CAST(n AS BIGINT) AS n_pairs",
        f"IF({is_defined}, {sql.clip(pearson, -1, 1)}, NULL) AS correlation",
    )

    def build_rank_sql(direction):
        row_number = f"row_number() OVER (ORDER BY correlation {direction} NULLS LAST, feature_a, feature_b)"
        return f"IF(correlation IS NOT NULL AND {row_number} <= {top_n}, {row_number}, NULL)"

    return sql.with_expressions(
        correlations_df,
        {"high_rank": build_rank_sql("DESC"), "low_rank": build_rank_sql("ASC")},
    )


def _compute_pairwise_sums(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Aggregate a partition by column pair. Matrix entry [i, j] covers column i over rows where j is also present."""
    n, sums, squares, products = np.zeros((4, width, width))
    mins = np.full((width, width), np.inf)
    maxs = np.full((width, width), -np.inf)
    for batch in batches:
        values = np.array(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        is_present = ~np.isnan(values)
        filled = np.where(is_present, values, 0.0)
        weights = is_present.astype(np.float64)
        n += weights @ weights.T
        sums += filled @ weights.T
        squares += filled**2 @ weights.T
        products += filled @ filled.T
        # Min and max are only used to detect constant columns, so stop updating them once all are known to vary.
        for j in np.flatnonzero((mins >= maxs).any(axis=0)):
            mins[:, j] = np.fmin(
                mins[:, j],
                np.fmin.reduce(values[:, is_present[j]], axis=1, initial=np.inf),
            )
            maxs[:, j] = np.fmax(
                maxs[:, j],
                np.fmax.reduce(values[:, is_present[j]], axis=1, initial=-np.inf),
            )

    a, b = (indices.astype(np.int32) for indices in np.triu_indices(width, 1))
    stats = (n, sums, sums.T, squares, squares.T, products, mins, mins.T, maxs, maxs.T)
    yield pa.record_batch(
        [a, b, *(matrix[a, b] for matrix in stats)],
        ["a", "b", *_SUM_COLUMNS, *_MIN_COLUMNS, *_MAX_COLUMNS],
    )

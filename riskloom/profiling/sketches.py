"""Approximate distinct counts and quantiles in a single scan. Only sketches are shuffled.

The scan preserves input partitioning. Sketches are merged by tree aggregation, which bounds the fan-in per column.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.frames import column_name, stack

MERGED_TOGETHER = 64


def approximate_distinct_counts(df: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Return each column's exact non-missing count and approximate distinct count.

    A theta sketch keeps the ``2 ** sketch_bits`` smallest hashes, so it is independent of row order. It is exact
    up to that many distinct values, and has a relative error of about ``2 ** (-sketch_bits / 2)`` above that.
    """
    hashes = [
        f"IF({sql.present(field)} IS NULL, NULL, xxhash64({sql.quote(field.name)}))"
        for field in df.schema
    ]
    sketch = F.theta_sketch_agg("value", sketch_bits).alias("sketch")
    sketches_df = _group_for_merge(_cells(df, hashes)).agg(
        F.count("value").alias("n"), sketch
    )
    for _ in range(_count_extra_merge_rounds(df)):
        sketches_df = _group_for_merge(sketches_df).agg(
            F.sum("n").alias("n"),
            F.theta_union_agg("sketch", sketch_bits).alias("sketch"),
        )
    estimate = "least(theta_sketch_estimate(sketch), n) AS n_distinct"
    return sketches_df.selectExpr(
        f"{column_name(df.columns)} AS column_name", "n AS n_present", estimate
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int],
    rank_error: float = 0.001,
) -> DataFrame:
    """Estimate percentiles to within ``rank_error`` of their true rank; null if a column has only missing values.

    Half of the error budget goes to the partition sketches. At each merge level, a group of partitions is summarised
    by enough evenly spaced quantiles to keep the total error across all levels within the other half.
    """
    n_merges = _count_extra_merge_rounds(df)
    n_points = max(1, math.ceil(n_merges / rank_error))
    probs = [[(point + 0.5) / n_points for point in range(n_points)]] * n_merges + [
        [pct / 100 for pct in percentiles]
    ]
    initial_probs, *merge_probs = (
        sql.array(map(sql.double, level_probs)) for level_probs in probs
    )
    quantiles_df = _group_for_merge(
        _cells(df, [sql.number(name) for name in columns])
    ).agg(
        F.expr("count(value) AS n"),
        F.expr(
            f"percentile_approx(value, {initial_probs}, {math.ceil(4 / rank_error)}) AS points"
        ),
    )
    for probs_sql in merge_probs:
        quantiles_df = _group_for_merge(
            quantiles_df.selectExpr(
                "column_no", "part", "n", "explode_outer(points) AS value"
            )
        ).agg(
            F.expr(f"sum(n) DIV {n_points} AS n"),
            F.expr(f"percentile(value, {probs_sql}, n) AS points"),
        )
    return quantiles_df.selectExpr(
        "*", f"posexplode({sql.array(map(str, percentiles))}) AS (position, pct)"
    ).selectExpr(
        f"{column_name(columns)} AS feature",
        "pct",
        "n AS n_values",
        "points[position] AS estimate",
    )


def _cells(df: DataFrame, expressions: Sequence[str]) -> DataFrame:
    return stack(df, expressions).withColumn("part", F.spark_partition_id())


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.groupBy("column_no", F.expr(f"part DIV {MERGED_TOGETHER} AS part"))


def _count_extra_merge_rounds(df: DataFrame) -> int:
    """Return the number of merge rounds needed after the first to reduce each column to a single sketch."""
    n_partitions = df.rdd.getNumPartitions()
    n_merges = 0
    while MERGED_TOGETHER ** (n_merges + 1) < n_partitions:
        n_merges += 1
    return n_merges

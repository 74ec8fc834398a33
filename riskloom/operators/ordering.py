"""Running totals and row numbers over groups of any size.

A plain window function processes a whole group in one task. Here each group is range-partitioned on its sort column,
each range is processed by its own task, and the totals of the preceding ranges are added as offsets. The result is
exact regardless of the range boundaries.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.frames import union_all
from riskloom.session import get_shuffle_partitions
from riskloom.workspace import materialize

RANGES_PER_TASK = 4
ROWS_PER_RANGE = 4_000_000
MAX_RANGES = 250_000
SAMPLES_PER_RANGE = 20
CUMULATIVE_WINDOW_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def over(by: Sequence[str], order: str = "", frame: str = "") -> str:
    """Build an ``OVER`` clause from partition column names, a SQL ordering and a window frame."""
    partition = f"PARTITION BY {', '.join(map(sql.quote, by))} " if by else ""
    return f"OVER ({partition}{'ORDER BY ' + order if order else ''} {frame})"


def with_bucket(
    df: DataFrame, column: str, edges: Sequence[float], output: str
) -> DataFrame:
    """Add a bucket index: the number of ``edges`` less than or equal to the column's value.

    ``edges`` must be distinct, finite and ascending.
    """
    if not edges:
        return sql.with_expressions(df, {output: "0"})
    bucketizer = Bucketizer(
        splits=[-math.inf, *edges, math.inf], inputCol="_searched", outputCol=output
    )
    # Adding 0 normalizes -0.0 to 0.0; the binary search would otherwise treat them as different values.
    bucketed = bucketizer.transform(
        sql.with_expressions(df, {"_searched": f"{sql.quote(column)} + 0D"})
    )
    return sql.with_expressions(
        bucketed.drop("_searched"), {output: f"CAST({sql.quote(output)} AS INT)"}
    )


def estimate_range_edges(df: DataFrame, column: str) -> list[float]:
    """Estimate boundaries that split the column into ranges with roughly equal row counts.

    Targets a few ranges per task, or more if they would be too large. Boundaries come from a sample of a few rows per
    range, because quantile sketches precise enough for thousands of ranges would all have to be merged in one task.
    """
    n_rows = max(1, df.count())
    n_ranges = max(
        RANGES_PER_TASK * get_shuffle_partitions(df.sparkSession),
        min(n_rows // ROWS_PER_RANGE, MAX_RANGES),
    )
    sample = df.select(sql.quote(column)).sample(
        min(1.0, SAMPLES_PER_RANGE * n_ranges / n_rows), seed=0
    )
    edges = np.sort(sample.toArrow().column(0).to_numpy())[
        SAMPLES_PER_RANGE::SAMPLES_PER_RANGE
    ]
    return np.unique(edges[np.isfinite(edges)] + 0.0).tolist()


def with_running_totals(
    counts: DataFrame,
    by: Sequence[str],
    order: str,
    measures: Sequence[str],
    edges: Sequence[float],
) -> DataFrame:
    """Add ``<measure>_through`` (inclusive running total), ``<measure>_total`` and ``<order>_next``.

    ``counts`` holds ``by``, ``order`` and the measures, with one row per group and value, so a hot value is a single
    row. ``edges`` normally come from ``estimate_range_edges``; leave them empty only for groups known to be small.
    """
    sort_key = sql.quote(order)
    if not edges:
        totals = {f"{order}_next": f"lead({sort_key}) {over(by, sort_key)}"}
        for name in measures:
            totals[f"{name}_through"] = (
                f"sum({sql.quote(name)}) {over(by, sort_key, CUMULATIVE_WINDOW_FRAME)}"
            )
            full_window = over(
                by, sort_key, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
            )
            totals[f"{name}_total"] = f"sum({sql.quote(name)}) {full_window}"
        return sql.with_expressions(counts, totals)

    bucketed = with_bucket(counts, order, edges, "_range")
    ranges = bucketed.groupBy(*map(sql.quote, by), "_range").agg(
        F.min(sort_key).alias(order),
        *(F.sum(sql.quote(name)).alias(name) for name in measures),
    )
    # Each range gets a sentinel row that sorts first and carries its offsets, group totals and next range's minimum.
    sentinels = with_running_totals(ranges, by, order, measures, edges=()).selectExpr(
        *map(sql.quote, by),
        "_range",
        f"{sql.quote(order + '_next')} AS _following",
        *(
            f"{sql.quote(name + '_through')} - {sql.quote(name)} AS {sql.quote(name)}"
            for name in measures
        ),
        *(
            f"{sql.quote(name + '_total')} AS _total_{i}"
            for i, name in enumerate(measures)
        ),
    )
    range_keys = [*by, "_range"]
    window = over(range_keys, sort_key, CUMULATIVE_WINDOW_FRAME)
    totals = {
        f"{order}_next": f"coalesce(lead({sort_key}) {over(range_keys, sort_key)}, first(_following) {window})"
    }
    for i, name in enumerate(measures):
        totals[f"{name}_through"] = f"sum({sql.quote(name)}) {window}"
        totals[f"{name}_total"] = f"first(_total_{i}) {window}"
    result = sql.with_expressions(union_all([bucketed, sentinels]), totals).filter(
        f"{sort_key} IS NOT NULL"
    )
    return result.select(*map(sql.quote, [*counts.columns, *totals]))


def with_presorted_row_number(
    df: DataFrame, by: str, run: str, output: str
) -> DataFrame:
    """Add a zero-based row number per group in the existing row order, without shuffling the rows.

    A run is a contiguous block of one group's rows within a partition; the ``run`` column orders a group's runs.
    """
    indexed = materialize(df.withColumn("_serial", F.monotonically_increasing_id()))
    runs = indexed.groupBy(by, run).agg(
        F.count("*").alias("_size"), F.min("_serial").alias("_first")
    )
    offset_expr = f"sum(_size) {over([by], sql.quote(run), CUMULATIVE_WINDOW_FRAME)} - _size - _first AS _shift"
    joined = indexed.join(
        runs.selectExpr(sql.quote(by), sql.quote(run), offset_expr), [by, run]
    )
    return joined.withColumn(output, F.expr("_serial + _shift")).drop(
        "_serial", "_shift", run
    )


def with_group_row_number(df: DataFrame, by: str, order: str, output: str) -> DataFrame:
    """Add a zero-based row number per group, in ascending order of a column of any type."""
    sorted_df = df.orderBy(by, order).withColumn("_run", F.spark_partition_id())
    return with_presorted_row_number(sorted_df, by, "_run", output)


def with_global_row_number(df: DataFrame, order: str, output: str) -> DataFrame:
    """Add a zero-based global row number, in ascending order of a SQL expression."""
    keyed = sql.with_expressions(df, {"_all": "0", "_order": order})
    return with_group_row_number(keyed, "_all", "_order", output).drop("_all", "_order")

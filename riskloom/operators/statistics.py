"""Exact per-column statistics, small enough to store as model state.

Quantiles are computed by iterative histogram refinement rather than by sorting. Each pass uses map-side aggregation
and shuffles only bucket counts, so the input rows are never shuffled and skewed values add no cost.
"""

import math
import sys
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.frames import (
    collect_bounded,
    create_local_df,
    value_by_column_sql,
    stack,
    unpivot_categorical,
    unpivot_numeric,
)

BUCKETS_PER_LOG_UNIT = 48
BUCKETS_PER_RANGE = 4096
# Up to this many ranges are matched with a CASE expression; more use a broadcast join.
MAX_TESTED_RANGES = 8
MAX_BUCKETS = 8_000_000
MAX_CLASSES = 10_000
# Each level adds one element to every row's dense vector, which takes 2 MB at this limit.
MAX_DENSE_LEVELS = 250_000
# Optional column for pre-aggregated input: the number of observations each row represents.
FREQUENCY_COLUMN = "_copies"
_DIGIT_BITS = 18


@dataclass(frozen=True)
class Moments:
    """Summary statistics of a column's non-missing values. All fields but ``count`` are None if there are none."""

    count: int = 0
    mean: float | None = None
    variance: float | None = None
    min: float | None = None
    max: float | None = None

    @property
    def varies(self) -> bool:
        return self.min != self.max

    @property
    def scale(self) -> float | None:
        """The population standard deviation, or 1 for a constant column to avoid division by zero."""
        return (math.sqrt(self.variance) or 1.0) if self.count else None

    @property
    def sample_std(self) -> float | None:
        """The sample standard deviation, or None if there are fewer than two distinct values."""
        return (
            math.sqrt(self.variance * self.count / (self.count - 1))
            if self.varies
            else None
        )


# For reports and streaming, where rounding differences caused by row order are acceptable.
# Constant columns are special-cased so that rounding cannot shift the mean or produce a nonzero variance.
MOMENT_AGGREGATES = (
    "count(value) AS count",
    "IF(min(value) = max(value), min(value), avg(value)) AS mean",
    "IF(min(value) = max(value), 0D, var_pop(value)) AS variance",
    "min(value) AS min",
    "max(value) AS max",
)


def moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Compute the count, mean, population variance, min and max of each column in a single scan."""
    return dict(
        zip(
            columns,
            compute_long_form_moments(unpivot_numeric(df, columns), len(columns)),
        )
    )


def compute_long_form_moments(cells: DataFrame, n_columns: int) -> list[Moments]:
    """Compute correctly rounded per-column moments from long-format data, bit-identical for any row order.

    A double is an integer of at most 55 bits divided by a power of two. For each exponent, Spark sums those integers
    and their squares exactly, split into digits small enough that a trillion rows cannot overflow a sum.
    """
    is_finite_nonzero = "value != 0 AND abs(value) < double('inf')"
    shifts_df = cells.selectExpr(
        "column_no",
        "value",
        f"IF({is_finite_nonzero}, 53 - int(floor(log2(abs(value)))), 0) AS shift",
    )
    fallback_expr = "abs(value) * pow(2, shift DIV 2) * pow(2, shift - shift DIV 2)"
    mantissa = f"IF({is_finite_nonzero}, bigint(IF(shift BETWEEN 0 AND 62, abs(value) * shiftleft(1L, shift), {fallback_expr})), 0L)"
    a = _low_digit_sql("whole")
    b = _low_digit_sql(_carry_sql("whole"))
    c = _carry_sql(_carry_sql("whole"))
    products = [
        f"{a} * {a}",
        f"2 * {a} * {b}",
        f"2 * {a} * {c} + {b} * {b}",
        f"2 * {b} * {c}",
        f"{c} * {c}",
    ]
    square_sums = (
        f"sum({_low_digit_sql(curr)} + {_carry_sql(prev)})"
        for prev, curr in pairwise(["0L", *products, "0L"])
    )
    agg_exprs = [
        "count(value) AS n",
        "min(value) AS low",
        "max(value) AS high",
        f"{sql.array(f'sum(IF(value < 0, -{digit}, {digit}))' for digit in (a, b, c))} AS digits",
        f"{sql.array(square_sums)} AS squares",
    ]
    grouped = (
        shifts_df.filter("value IS NOT NULL")
        .selectExpr("*", f"{mantissa} AS whole")
        .groupBy("column_no", "shift")
    )
    partial_sums = [[] for _ in range(n_columns)]
    for row in grouped.agg(*map(F.expr, agg_exprs)).collect() if n_columns else []:
        partial_sums[row.column_no].append(row)
    return [
        _moments_from_partial_sums(rows) if rows else Moments() for rows in partial_sums
    ]


def _low_digit_sql(expr: str) -> str:
    return f"(({expr}) & {2**_DIGIT_BITS - 1})"


def _carry_sql(expr: str) -> str:
    return f"shiftright({expr}, {_DIGIT_BITS})"


def _moments_from_partial_sums(rows: Sequence[Row]) -> Moments:
    def combine_digits(digits: Sequence[int], shift: int) -> Fraction:
        return (
            sum(digit << _DIGIT_BITS * i for i, digit in enumerate(digits))
            / Fraction(2) ** shift
        )

    count = sum(row.n for row in rows)
    low = min(row.low for row in rows)
    high = max(row.high for row in rows)
    if math.isinf(low) or math.isinf(high):
        return Moments(count, low + high, 0.0 if low == high else math.nan, low, high)
    total = sum(combine_digits(row.digits, row.shift) for row in rows)
    return _moments_from_totals(
        count,
        total,
        sum(combine_digits(row.squares, 2 * row.shift) for row in rows),
        low,
        high,
    )


def _moments_from_value_counts(value_counts: Sequence[tuple[float, int]]) -> Moments:
    values, counts = zip(*value_counts)
    total, sum_of_squares = (
        sum(Fraction(value) ** power * n for value, n in value_counts)
        for power in (1, 2)
    )
    return _moments_from_totals(
        sum(counts), total, sum_of_squares, min(values), max(values)
    )


def _moments_from_totals(
    count: int, total: Fraction, sum_of_squares: Fraction, low: float, high: float
) -> Moments:
    mean = total / count
    variance = sum_of_squares / count - mean**2
    return Moments(
        count,
        float(mean),
        float(variance) if variance <= sys.float_info.max else math.inf,
        low,
        high,
    )


@dataclass
class OrderStatistics:
    """A group's size and its values at selected 0-based positions in sort order.

    ``tally`` holds the full value counts when all values are finite and well separated, as with flags or small counts.
    """

    count: int = 0
    values: dict[int, float] = field(default_factory=dict)
    tally: list[tuple[float, int]] | None = None

    def quantile(self, prob: float | Fraction) -> float | None:
        """Interpolate linearly at position ``prob * (count - 1)``. The result is exact between equal values."""
        if not self.count:
            return None
        position = to_exact_fraction(prob) * (self.count - 1)
        low = self.values[math.floor(position)]
        high = self.values[math.ceil(position)]
        return low if low == high else low + (high - low) * float(position % 1)


def to_exact_fraction(fraction: float | Fraction) -> Fraction:
    """Parse a value in [0, 1] from its decimal representation, so that 0.29 * 100 is 29 rather than 28.999..."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"A share must lie between 0 and 1, not {fraction}.")
    return Fraction(str(fraction))


def compute_quantiles(
    df: DataFrame, columns: Sequence[str], probs: Sequence[float | Fraction]
) -> dict[str, list[float | None]]:
    """Compute exact interpolated quantiles of each column's non-missing values. Empty columns get None values."""
    quantiles = (
        compute_grouped_quantiles(unpivot_numeric(df, columns), ["column_no"], probs)
        if columns
        else {}
    )
    return {
        name: quantiles.get((column_no,), [None] * len(probs))
        for column_no, name in enumerate(columns)
    }


def compute_grouped_quantiles(
    cells: DataFrame, group_cols: Sequence[str], probs: Sequence[float | Fraction]
) -> dict[tuple, list[float]]:
    """Compute exact interpolated quantiles of ``value`` per group. The number of groups must be small."""
    stats_by_group = compute_order_statistics(
        cells, group_cols, _make_quantile_position_fn(probs)
    )
    return {
        group: [stats.quantile(prob) for prob in probs]
        for group, stats in stats_by_group.items()
    }


def _make_quantile_position_fn(
    probs: Sequence[float | Fraction],
) -> Callable[[int], set[int]]:
    exact_probs = [to_exact_fraction(prob) for prob in probs]
    return lambda count: {
        round_fn(prob * (count - 1))
        for prob in exact_probs
        for round_fn in (math.floor, math.ceil)
    }


def compute_clipped_moments(
    df: DataFrame, fill_values: dict[str, float], lower_prob: float, upper_prob: float
) -> dict[str, tuple[float | None, float | None, Moments]]:
    """Compute each imputed column's exact lower and upper quantiles, and its moments after clipping to them.

    Only the first pass scans every column. It resolves low-cardinality columns; later passes scan only unresolved ones.
    """
    columns = list(fill_values)
    probs = (lower_prob, upper_prob)
    impute_expr = f"coalesce(value, {value_by_column_sql(map(sql.double, fill_values.values()))}) AS value"

    def unpivot_and_impute(groups: Iterable[tuple]) -> DataFrame:
        column_nos = sorted(column_no for (column_no,) in groups)
        cells = stack(df, [sql.number(columns[column_no]) for column_no in column_nos])
        cells = cells.selectExpr(
            f"{value_by_column_sql(map(str, column_nos))} AS column_no", "value"
        )
        return cells.selectExpr("column_no", impute_expr)

    groups = [(column_no,) for column_no in range(len(columns))]
    stats_by_group = (
        compute_order_statistics(
            unpivot_and_impute(groups),
            ["column_no"],
            _make_quantile_position_fn(probs),
            unpivot_and_impute,
        )
        if groups
        else {}
    )
    bounds = [
        [stats_by_group.get(group, OrderStatistics()).quantile(prob) for prob in probs]
        for group in groups
    ]
    clipped_moments = [Moments()] * len(columns)
    if unresolved_groups := [
        group for group, stats in stats_by_group.items() if not stats.tally
    ]:
        low_expr, high_expr = (
            value_by_column_sql(map(sql.double, values)) for values in zip(*bounds)
        )
        clipped_df = unpivot_and_impute(unresolved_groups).selectExpr(
            "column_no", f"least(greatest(value, {low_expr}), {high_expr}) AS value"
        )
        clipped_moments = compute_long_form_moments(clipped_df, len(columns))
    for (column_no,), stats in stats_by_group.items():
        if stats.tally:
            low, high = bounds[column_no]
            clipped_moments[column_no] = _moments_from_value_counts(
                [(min(max(value, low), high), n) for value, n in stats.tally]
            )
    return {
        name: (*col_bounds, col_moments)
        for name, col_bounds, col_moments in zip(columns, bounds, clipped_moments)
    }


@dataclass
class _SearchRange:
    """A contiguous range of a group's sorted values that contains unresolved target positions."""

    group: tuple
    low: float
    high: float
    start: int
    count: int
    wanted: list[int]


def compute_order_statistics(
    cells: DataFrame,
    group_cols: Sequence[str],
    positions: Callable[[int], Iterable[int]],
    select_groups: Callable[[set[tuple]], DataFrame] | None = None,
) -> dict[tuple, OrderStatistics]:
    """Find the values at given positions of each group's sorted ``value`` column (double or bigint, never missing).

    ``positions`` maps a group's size to its target positions. The first pass builds a log-scale histogram. Each
    later pass splits the buckets containing a target position into 4,096, so 100,000 rows take two passes and a
    trillion about four. The grouping must have low cardinality, such as columns or classes. The optional
    ``select_groups`` callback gives later passes a cheaper DataFrame containing only the unresolved groups.
    """
    # The logarithm of a finite double is within 745 of 0, so positive and negative buckets never overlap.
    log_bucket_expr = f"int((least(ln(abs(double(value))), 1000) + 1000) * {BUCKETS_PER_LOG_UNIT} * sign(value))"
    stats_by_group: dict[tuple, OrderStatistics] = {}
    pending: list[_SearchRange] = []
    for group, buckets in _collect_histograms(cells, group_cols, log_bucket_expr):
        stats = stats_by_group[group] = OrderStatistics(int(buckets["count"].sum()))
        if (
            np.array_equal(buckets["low"], buckets["high"])
            and np.isfinite(buckets["low"]).all()
        ):
            stats.tally = list(zip(buckets["low"].tolist(), buckets["count"].tolist()))
        targets = [
            position for position in positions(stats.count) if position < stats.count
        ]
        pending += _resolve_positions(
            stats,
            _SearchRange(group, -math.inf, math.inf, 0, stats.count, targets),
            buckets,
        )
    while pending:
        ranges, pending = pending, []
        sub_bucket_expr = f"IF(_few, value, floor((value - _low) / (_high - _low) * {BUCKETS_PER_RANGE}))"
        source_df = select_groups({r.group for r in ranges}) if select_groups else cells
        for (range_no,), buckets in _collect_histograms(
            _filter_to_ranges(source_df, group_cols, ranges),
            ["_range"],
            sub_bucket_expr,
        ):
            pending += _resolve_positions(
                stats_by_group[ranges[range_no].group], ranges[range_no], buckets
            )
    return stats_by_group


def _collect_histograms(
    cells: DataFrame, group_cols: Sequence[str], bucket_expr: str
) -> Iterable[tuple[tuple, dict[str, np.ndarray]]]:
    """Yield each group's sorted buckets as count, min and max arrays. ``bucket_expr`` must increase with ``value``."""
    keys = [f"key_{i}" for i in range(len(group_cols))]
    grouped = cells.groupBy(*map(sql.quote, group_cols), F.expr(bucket_expr))
    histogram_df = grouped.agg(
        F.sum(FREQUENCY_COLUMN) if FREQUENCY_COLUMN in cells.columns else F.count("*"),
        F.min("value"),
        F.max("value"),
    )
    table = collect_bounded(histogram_df, MAX_BUCKETS, "histogram buckets")
    table = table.rename_columns([*keys, "bucket", "count", "low", "high"]).sort_by(
        "low"
    )
    histograms = table.group_by(keys, use_threads=False).aggregate(
        [(name, "list") for name in ("count", "low", "high")]
    )
    for i in range(histograms.num_rows):
        buckets = {
            name: histograms[f"{name}_list"][i].values.to_numpy()
            for name in ("count", "low", "high")
        }
        yield tuple(histograms[key][i].as_py() for key in keys), buckets


def _resolve_positions(
    stats: OrderStatistics, parent: _SearchRange, buckets: dict[str, np.ndarray]
) -> list[_SearchRange]:
    """Store the target values given by a bucket's min or max in ``stats``, and return the ranges left to refine."""
    ends = parent.start + np.cumsum(buckets["count"])
    unresolved: dict[int, _SearchRange] = {}
    for position in parent.wanted:
        bucket = int(np.searchsorted(ends, position, side="right"))
        low, high, count = (
            buckets[name][bucket].item() for name in ("low", "high", "count")
        )
        start = int(ends[bucket]) - count
        if low == high or position in (start, start + count - 1):
            stats.values[position] = low if position == start else high
        else:
            unresolved.setdefault(
                bucket, _SearchRange(parent.group, low, high, start, count, [])
            ).wanted.append(position)
    return list(unresolved.values())


def _filter_to_ranges(
    cells: DataFrame, group_cols: Sequence[str], ranges: list[_SearchRange]
) -> DataFrame:
    """Filter to rows within ``ranges``, adding each range's index, bounds and whether it is small enough to collect."""
    dtypes = dict(cells.dtypes)
    range_rows = [
        (range_no, r.low, r.high, r.count <= BUCKETS_PER_RANGE)
        for range_no, r in enumerate(ranges)
    ]
    schema = (
        f"_range int, _low {dtypes['value']}, _high {dtypes['value']}, _few boolean"
    )
    # Null-safe equality makes a join several times slower, so use it only when a group key contains a null.
    eq_op = "<=>" if any(None in r.group for r in ranges) else "="

    def build_predicate(group, low, high):
        key_conditions = (
            f"{sql.quote(name)} {eq_op} {key}" for name, key in zip(group_cols, group)
        )
        return " AND ".join([*key_conditions, f"value >= {low}", f"value <= {high}"])

    if len(ranges) <= MAX_TESTED_RANGES or len({r.group for r in ranges}) == 1:
        cases = " ".join(
            f"WHEN {build_predicate(map(sql.literal, r.group), sql.literal(r.low), sql.literal(r.high))}"
            f" THEN CAST(struct({', '.join(map(sql.literal, row))}) AS STRUCT<{schema}>)"
            for r, row in zip(ranges, range_rows)
        )
        return (
            cells.selectExpr("*", f"CASE {cases} END AS _in")
            .filter("_in IS NOT NULL")
            .select("*", "_in.*")
        )

    join_keys = [f"_key_{i}" for i in range(len(group_cols))]
    schema += "".join(
        f", {key} {dtypes[name]}" for key, name in zip(join_keys, group_cols)
    )
    bounds_df = create_local_df(
        cells.sparkSession,
        [(*row, *r.group) for row, r in zip(range_rows, ranges)],
        schema,
    )
    return cells.join(
        F.broadcast(bounds_df), F.expr(build_predicate(join_keys, "_low", "_high"))
    )


def count_levels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows by ``column_no`` and ``value``, including nulls."""
    return unpivot_categorical(df, columns).groupBy("column_no", "value").count()


def collect_level_counts(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str | None, int]]:
    """Collect each column's row count per level to the driver, with nulls keyed by None.

    Intended for dense one-hot encoding, so it raises if there are more than ``MAX_DENSE_LEVELS`` levels.
    For high-cardinality columns, use sparse indicators or the encoders in ``riskloom.operators.encoding``.
    """
    return collect_level_table(count_levels(df, columns), columns) if columns else {}


def collect_level_table(
    table: DataFrame, columns: Sequence[str]
) -> dict[str, dict[str | None, int]]:
    """Collect a ``count_levels`` DataFrame into the format returned by ``collect_level_counts``."""
    return group_counts_by_column(
        collect_bounded(
            table, MAX_DENSE_LEVELS, "levels in a dense vector"
        ).to_pylist(),
        columns,
    )


def group_counts_by_column(
    rows: Iterable[dict], columns: Sequence[str]
) -> dict[str, dict[str | None, int]]:
    counts: dict[str, dict] = {name: {} for name in columns}
    for row in rows:
        counts[columns[row["column_no"]]][row["value"]] = row["count"]
    return counts


def sorted_levels(counts: dict[str | None, int]) -> list[str]:
    """Return a column's non-null levels in code-point order."""
    return sorted(level for level in counts if level is not None)


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Compute each column's mode, breaking ties by code-point order. Columns with no non-null values get None."""
    counts_df = (
        unpivot_categorical(df, columns)
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .count()
    )
    modes = (
        counts_df.groupBy("column_no")
        .agg(F.expr("min(struct(-count, value)).value"))
        .collect()
    )
    return dict.fromkeys(columns) | {
        columns[column_no]: level for column_no, level in modes
    }


@dataclass
class ClassCounts:
    """A training set's row counts by fold and class, and its feature vector length."""

    counts: dict[tuple[int, int], int]
    width: int

    @property
    def classes(self) -> list[int]:
        return sorted({label for _, label in self.counts})

    @property
    def n_rows(self) -> int:
        return sum(self.counts.values())

    def without_fold(self, held_out: int | None) -> list[int]:
        """Return the row count per class, excluding the ``held_out`` fold."""
        train_counts = dict.fromkeys(self.classes, 0)
        for (fold, label), count in self.counts.items():
            train_counts[label] += count if fold != held_out else 0
        return list(train_counts.values())


def collect_class_counts(df: DataFrame, read_features: bool = True) -> ClassCounts:
    """Count rows by ``fold`` and ``label``, and validate those columns and ``features`` for training.

    If ``read_features`` is False, only one vector is evaluated, for its length, and the caller must validate the rest.
    """
    # array_contains returns true for an array containing NaN, and null for one containing a null element.
    check_exprs = [
        "size(features) AS width",
        "coalesce(array_contains(features, double('NaN')), true) AS has_gap",
    ]
    if not read_features:
        first_row = df.selectExpr(*check_exprs).first()
        check_exprs = [
            f"int({sql.literal(first_row and first_row.width)}) AS width",
            f"{bool(first_row and first_row.has_gap)} AS has_gap",
        ]
    counts_df = (
        df.selectExpr("fold", "label", *check_exprs)
        .groupBy("fold", "label", "width", "has_gap")
        .count()
    )
    rows = collect_bounded(
        counts_df, MAX_CLASSES, "combinations of fold and class"
    ).to_pylist()
    if not rows:
        raise ValueError("There are no rows to fit on.")
    if any(
        row["label"] is None or row["fold"] is None or row["has_gap"] for row in rows
    ):
        raise ValueError(
            "Labels, folds and features must not be missing; fill the gaps before fitting."
        )
    if len({row["width"] for row in rows}) > 1:
        raise ValueError("All feature vectors must have the same length.")
    return ClassCounts(
        {(row["fold"], row["label"]): row["count"] for row in rows}, rows[0]["width"]
    )

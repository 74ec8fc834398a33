"""Profiling reports for columns of any type: missing values, distinct counts and label distributions."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.frames import (
    collect_bounded,
    column_name,
    category_level_sql,
    value_by_column_sql,
    stack,
    union_all,
)
from riskloom.operators.ordering import over
from riskloom.operators.statistics import MAX_CLASSES


def overview(df: DataFrame) -> DataFrame:
    """Return one row per column with its position, data type, total row count and non-missing count."""
    counts = sql.array(f"count({sql.present(field)})" for field in df.schema)
    types = value_by_column_sql(sql.literal(data_type) for _, data_type in df.dtypes)
    return (
        df.selectExpr("count(*) AS n_rows", f"{counts} AS counts")
        .selectExpr("n_rows", "posexplode(counts) AS (column_no, n_present)")
        .selectExpr(
            "column_no",
            f"{column_name(df.columns)} AS column_name",
            f"{types} AS data_type",
            "n_rows",
            "n_present",
        )
    )


def summarise_missing_values(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return one row per column with missing values, ranked by descending missing count.

    Every row also includes the table's total missing count and the number of rows missing any of ``features``.
    """
    null_checks = {field.name: f"{sql.present(field)} IS NULL" for field in df.schema}
    # Negate the counts so a single ascending sort orders by missing count descending, then by name.
    missing_counts = sql.array(
        f"struct(-count_if({check}) AS negated, {sql.literal(name)} AS name)"
        for name, check in null_checks.items()
    )
    is_incomplete = " OR ".join(null_checks[name] for name in features) or "false"
    totals_df = df.selectExpr(
        "count(*) AS n_rows",
        f"{missing_counts} AS tallies",
        f"count_if({is_incomplete}) AS incomplete_rows",
    )
    ranked_df = totals_df.selectExpr(
        "*", "posexplode(array_sort(tallies)) AS (position, tally)"
    ).filter("tally.negated < 0")
    return ranked_df.selectExpr(
        "tally.name AS column_name",
        "-tally.negated AS n_missing",
        "round(-100D * tally.negated / n_rows, 2) AS pct_missing",
        "position + 1 AS missing_rank",
        "aggregate(tallies, 0L, (cells, item) -> cells - item.negated) AS missing_cells",
        "incomplete_rows",
    )


def count_distinct_values(df: DataFrame) -> DataFrame:
    """Return exact counts of non-missing, missing and distinct non-missing values for each column."""
    columns_by_type = defaultdict(list)
    for field in df.schema:
        columns_by_type[field.dataType].append(field)

    def count_values(fields):
        counts_df = (
            stack(df, [sql.present(field) for field in fields])
            .groupBy("column_no", "value")
            .count()
        )
        return counts_df.groupBy(
            F.expr(f"{column_name([field.name for field in fields])} AS column_name")
        ).agg(
            F.expr("sum(IF(value IS NULL, 0, count)) AS n_present"),
            F.expr("sum(IF(value IS NULL, count, 0)) AS n_missing"),
            F.expr("count(value) AS n_distinct"),
        )

    return union_all(map(count_values, columns_by_type.values()))


def class_balance(df: DataFrame, label: str, copies: str = "1") -> DataFrame:
    """Return each class's count, proportion and balanced weight, plus the majority-to-minority imbalance ratio.

    ``copies`` is an SQL expression for each row's frequency weight.
    """
    counts_df = df.groupBy(sql.quote(label)).agg(F.expr(f"sum({copies}) AS n_rows"))
    return counts_df.selectExpr(
        "*",
        "n_rows / sum(n_rows) OVER () AS class_share",
        "sum(n_rows) OVER () / (count(*) OVER () * n_rows) AS class_weight",
        "max(n_rows) OVER () / min(n_rows) OVER () AS imbalance",
    )


def with_class_weights(
    df: DataFrame, label: str, output_column: str = "class_weight"
) -> DataFrame:
    """Add a class weight column that gives every class the same total weight."""
    weights = collect_bounded(
        class_balance(df, label), MAX_CLASSES, "classes"
    ).to_pylist()
    cases = [
        f"WHEN {sql.literal(row[label])} THEN {sql.double(row['class_weight'])}"
        for row in weights
    ]
    weight_sql = (
        f"CASE {sql.quote(label)} {' '.join(cases)} END" if cases else sql.double(None)
    )
    return sql.with_expressions(df, {output_column: weight_sql})


def top_categories(
    df: DataFrame,
    categorical: Sequence[str],
    binary: Sequence[str] = (),
    label: str | None = None,
    top_n: int = 10,
) -> DataFrame:
    """Return each column's most frequent categories and its cardinality. ``binary`` values are cast to '0' and '1'.

    Given a 0/1 ``label``, ``pct_negative`` and ``pct_positive`` report the class distribution of each category.
    """
    category_exprs = [category_level_sql(df, name) for name in categorical]
    category_exprs += [
        f"CAST(CAST({sql.number(name)} AS INT) AS STRING)" for name in binary
    ]
    flagged_df = sql.with_expressions(
        df, {"_positive": f"{sql.quote(label)} = 1" if label else "false"}
    )
    counts_df = (
        stack(flagged_df, category_exprs or ["CAST(NULL AS STRING)"], ["_positive"])
        .filter("value IS NOT NULL")
        .groupBy("column_no", "value")
        .agg(F.count("*").alias("n_rows"), F.count_if("_positive").alias("positives"))
    )
    return top_categories_from_counts(
        counts_df, [*categorical, *binary], top_n, with_shares=bool(label)
    )


def top_categories_from_counts(
    counts_df: DataFrame, columns: Sequence[str], top_n: int, with_shares: bool
) -> DataFrame:
    """Build the ``top_categories`` report from ``n_rows`` and ``positives`` per ``column_no`` and ``value``."""
    # Filtering on rank alone lets Spark keep only each partition's top N before the shuffle, at any cardinality.
    ranked_df = counts_df.selectExpr(
        "*",
        f"row_number() {over(['column_no'], 'n_rows DESC, value')} AS category_rank",
    )
    cardinality_df = counts_df.groupBy("column_no").agg(F.count("*").alias("n_levels"))
    pct_exprs = [
        "100D * (n_rows - positives) / n_rows AS pct_negative",
        "100D * positives / n_rows AS pct_positive",
    ]
    return (
        ranked_df.filter(f"category_rank <= {top_n}")
        .join(F.broadcast(cardinality_df), "column_no")
        .selectExpr(
            f"{column_name(columns)} AS feature",
            "value AS category",
            "category_rank",
            "n_rows",
            "n_levels",
            *(pct_exprs if with_shares else ()),
        )
    )

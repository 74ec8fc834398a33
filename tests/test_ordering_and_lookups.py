import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators.lookups import join_lookup
from riskloom.operators.ordering import (
    with_group_row_number,
    estimate_range_edges,
    with_running_totals,
    with_bucket,
)
from riskloom.queries import deliveries, encoding
from tests.comparison import assert_same_rows, connect_duckdb
from tests.frames import column, table


@pytest.mark.parametrize("edges", [[], [-99.0, 0.0, 0.5, 7.0, 99.0], None])
def test_running_totals_are_independent_of_range_edges(spark, edges):
    rng = np.random.default_rng(0)
    rows = [
        (g, float(x), int(rng.integers(9)))
        for g in ("a", "b", None)
        for x in rng.permutation(20)[:15]
    ]
    counts_df = table(spark, "g string, x double, n bigint", *rows).drop("id")
    result_df = with_running_totals(
        counts_df,
        ["g"],
        "x",
        ["n"],
        estimate_range_edges(counts_df, "x") if edges is None else edges,
    )

    expected = pd.DataFrame(rows, columns=["g", "x", "n"]).sort_values(
        ["g", "x"], ignore_index=True
    )
    groups = expected.groupby("g", dropna=False)
    expected = expected.assign(
        x_next=groups.x.shift(-1),
        n_through=groups.n.cumsum(),
        n_total=groups.n.transform("sum"),
    )
    pd.testing.assert_frame_equal(
        result_df.toPandas().sort_values(["g", "x"], ignore_index=True), expected
    )


def test_bucket_lower_bound_is_inclusive(spark):
    df = table(spark, "x double", -1.0, -0.0, 0.0, 0.5, 1.0, 2.0)
    assert column(with_bucket(df, "x", [0.0, 1.0], "bucket"), "bucket") == [
        0,
        1,
        1,
        1,
        2,
        2,
    ]


def test_rows_are_numbered_across_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        words_df = spark.range(500).selectExpr(
            "id % 3 AS part", "md5(string(id)) AS word"
        )
        numbered = with_group_row_number(words_df, "part", "word", "number").toPandas()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (numbered.number == numbered.groupby("part").word.rank() - 1).all()


def test_large_lookup_join_distributes_hot_key_across_partitions(spark, limits):
    limits(lookupBytes=0)
    df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, NULL, id) AS account")
    lookup_df = spark.range(20_000).selectExpr(
        "nullif(id, 0) AS name", "id + 1 AS found"
    )
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined_df = join_lookup(
            df, lookup_df, {"name": "account"}, n_bytes=1, spread_by="id"
        )
        result = (
            joined_df.withColumn("task", F.spark_partition_id())
            .toPandas()
            .sort_values("id")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    expected = np.where(
        result.id % 3 == 0, 1, np.where(result.id < 20_000, result.id + 1, np.nan)
    )
    np.testing.assert_array_equal(result.found, expected)
    assert len(result) == 30_000
    assert result[result.account.isna()].task.nunique() > 2
    assert result.task.value_counts().max() < len(result) / 3


@pytest.mark.parametrize(
    ("query", "definition"),
    [
        (encoding.encode_users, encoding.ACCOUNT_TARGET_ENCODING_SQL),
        (encoding.percentile_rank, encoding.PERCENTILE_RANKS_SQL),
        (encoding.target_encode, encoding.TARGET_ENCODING_SQL),
        (deliveries.csv_infer_schema, deliveries.INFERRED_SCHEMAS_SQL),
    ],
    ids=["accounts", "ranks", "levels", "headers"],
)
def test_results_match_reference_sql_without_broadcast(
    spark, limits, awkward_dir, query, definition
):
    limits(lookupBytes=0)
    assert_same_rows(
        query(spark, awkward_dir).toArrow(),
        connect_duckdb(awkward_dir).sql(definition).to_arrow_table(),
    )

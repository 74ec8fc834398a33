"""Lookup joins that handle large lookup tables and heavily skewed join keys."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.session import limit, get_shuffle_partitions
from riskloom.workspace import materialize

ROW_OVERHEAD_BYTES = 32
# Approximate number of rows to sample per shuffle task when detecting hot keys.
SAMPLES_PER_TASK = 200


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Mapping[str, str],
    n_bytes: int,
    spread_by: str,
    same_keys: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``df`` to ``lookup``, which has one row per key, adding the lookup's non-key columns.

    ``on`` maps each lookup key column to a SQL expression over ``df``; the comparison is null-safe. The lookup is
    broadcast if its measured size ``n_bytes`` is within the session's limit. Otherwise both sides are shuffled, and
    hot keys are salted by the ``spread_by`` column to distribute their rows over several tasks.
    ``same_keys`` is an optional cheaper DataFrame with the same keys as ``df``, used to detect hot keys.
    """
    types = dict(lookup.dtypes)
    value_columns = [sql.quote(name) for name in lookup.columns if name not in on]
    key_exprs = [f"CAST({expr} AS {types[name]})" for name, expr in on.items()]
    keys = [f"_key_{i}" for i in range(len(on))]
    entries = lookup.selectExpr(
        *(f"{sql.quote(name)} AS {key}" for name, key in zip(on, keys)), *value_columns
    )
    condition = " AND ".join(f"{expr} <=> {key}" for expr, key in zip(key_exprs, keys))
    if n_bytes <= limit(df.sparkSession, "lookupBytes"):
        return df.join(F.broadcast(entries), F.expr(condition), "left").drop(*keys)

    hot_keys = F.broadcast(_hot_keys(df if same_keys is None else same_keys, key_exprs))

    def with_salts(input_df, join_keys, salt_expr):
        flagged = input_df.join(
            hot_keys, F.expr(f"xxhash64({', '.join(join_keys)}) = _hot"), "left"
        )
        return flagged.selectExpr("*", salt_expr).drop("_hot", "_salts")

    salted = with_salts(
        df,
        key_exprs,
        f"pmod(xxhash64({sql.quote(spread_by)}), coalesce(_salts, 1)) AS _salt",
    )
    replicated = with_salts(
        entries, keys, "explode(sequence(0L, coalesce(_salts, 1) - 1)) AS _copy"
    )
    joined = salted.join(
        replicated.hint("merge"), F.expr(f"{condition} AND _salt = _copy"), "left"
    )
    return joined.drop(*keys, "_salt", "_copy")


def join_lookup_on_columns(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], n_bytes: int
) -> DataFrame:
    """Run ``join_lookup`` on shared columns, salting by partition ID because a hot key's rows may be identical."""
    tagged = df.withColumn("_split", F.spark_partition_id())
    return join_lookup(
        tagged, lookup, dict(zip(keys, keys)), n_bytes, "_split", same_keys=df
    ).drop("_split")


def _hot_keys(df: DataFrame, key_exprs: Sequence[str]) -> DataFrame:
    """Return the hash and salt count of each key that exceeds half the average number of rows per task.

    There are at most about two such keys per task.
    """
    n_rows = max(1, df.count())
    n_tasks = get_shuffle_partitions(df.sparkSession)
    fraction = min(1.0, SAMPLES_PER_TASK * n_tasks / n_rows)
    threshold = max(1, int(fraction * n_rows / (2 * n_tasks)))
    counts = (
        df.selectExpr(f"xxhash64({', '.join(key_exprs)}) AS _hot")
        .sample(fraction, seed=0)
        .groupBy("_hot")
        .count()
    )
    return materialize(
        counts.filter(f"count > {threshold}").selectExpr(
            "_hot", f"ceil(count / {threshold}) AS _salts"
        )
    )


@dataclass
class ColumnLookups:
    """Per-column lookup tables stored together in long format: ``column_no``, ``value`` and the mapped values."""

    columns: Sequence[str]
    table: DataFrame
    n_entries: Sequence[int]
    n_bytes: Sequence[int]

    @classmethod
    def store(cls, columns: Sequence[str], table: DataFrame) -> "ColumnLookups":
        """Materialize the table and compute each column's entry count and estimated size in bytes."""
        table = materialize(table)
        text_bytes = (
            "coalesce(octet_length(value), 0)"
            if dict(table.dtypes)["value"] == "string"
            else "0"
        )
        row_bytes = f"{ROW_OVERHEAD_BYTES + 8 * len(table.columns)} + {text_bytes}"
        n_entries = [0] * len(columns)
        n_bytes = [0] * len(columns)
        for column_no, *sizes in (
            table.groupBy("column_no")
            .agg(F.count("*"), F.expr(f"sum({row_bytes})"))
            .collect()
        ):
            n_entries[column_no], n_bytes[column_no] = sizes
        return cls(list(columns), table, n_entries, n_bytes)

    def attach(
        self,
        df: DataFrame,
        on: Callable[[str], Mapping[str, str]],
        measure: str,
        spread_by: str,
    ) -> DataFrame:
        """Add ``<column>_<measure>`` for every column, null if unmatched. ``on`` returns a column's join keys.

        Small lookups are broadcast. ``df`` itself is shuffled only once, regardless of the number of large lookups.
        """
        outputs = [sql.quote(f"{name}_{measure}") for name in self.columns]
        large_indices = [
            i
            for i, size in enumerate(self.n_bytes)
            if size > limit(df.sparkSession, "lookupBytes")
        ]
        stacked_keys = {
            i: on(self.columns[i]) for i in large_indices if len(large_indices) > 1
        }
        joined = (
            self._attach_stacked(df, stacked_keys, measure, outputs, spread_by)
            if stacked_keys
            else df
        )
        for column_no, name in enumerate(self.columns):
            if column_no not in stacked_keys:
                lookup = self.table.filter(f"column_no = {column_no}")
                lookup = lookup.selectExpr(
                    *on(name), f"{measure} AS {outputs[column_no]}"
                )
                joined = join_lookup(
                    joined,
                    lookup,
                    on(name),
                    self.n_bytes[column_no],
                    spread_by,
                    same_keys=df,
                )
        return joined.select(*map(sql.quote, df.columns), *outputs)

    def _attach_stacked(
        self,
        df: DataFrame,
        on: Mapping[int, Mapping[str, str]],
        measure: str,
        outputs: Sequence[str],
        key: str,
    ) -> DataFrame:
        """Unpivot several columns, look them up in one join, then pivot the results and join them back.

        Rows are identified by a 128-bit hash of ``key`` and all their join keys, so ``key`` need not be unique.
        Heavily duplicated rows are split into salt buckets and looked up once per bucket.
        """
        key_exprs = [
            f"{expr} AS _{i}_{name}"
            for i, keys in on.items()
            for name, expr in keys.items()
        ]
        hashed = df.selectExpr(
            "*",
            f"unhex(md5(to_json(struct({sql.quote(key)}, {', '.join(key_exprs)})))) AS _row",
        )
        join_keys = ["column_no", *next(iter(on.values()))]
        entries = (
            ", ".join(
                f"{expr} AS {name}"
                for expr, name in zip([i, *on[i].values()], join_keys)
            )
            for i in on
        )
        hashed = hashed.join(
            F.broadcast(_hot_keys(hashed, ["_row"])),
            F.expr("xxhash64(_row) = _hot"),
            "left",
        )
        probes = hashed.selectExpr(
            "_row",
            "_salts",
            f"{sql.array(f'struct({entry})' for entry in entries)} AS _cells",
        )
        hot_probes = materialize(
            probes.filter("_salts IS NOT NULL").dropDuplicates(["_row"])
        )
        salts = F.expr("explode(sequence(0L, coalesce(_salts, 1) - 1))")
        probes = (
            probes.filter("_salts IS NULL")
            .unionByName(hot_probes)
            .withColumn("_share", salts)
        )
        entries = probes.selectExpr("_row", "_share", "inline(_cells)")
        lookup = self.table.filter(F.col("column_no").isin(*on)).select(
            *join_keys, measure
        )
        joined = join_lookup_on_columns(
            entries, lookup, join_keys, sum(self.n_bytes[i] for i in on)
        )
        pivot_exprs = (
            F.expr(f"max(IF(column_no = {i}, {measure}, NULL)) AS {outputs[i]}")
            for i in on
        )
        pivoted = joined.groupBy("_row", "_share").agg(*pivot_exprs)
        salted = hashed.withColumn(
            "_share",
            F.expr("pmod(xxhash64(spark_partition_id()), coalesce(_salts, 1))"),
        )
        return salted.drop("_hot", "_salts").join(
            pivoted.hint("merge"), ["_row", "_share"], "left"
        )

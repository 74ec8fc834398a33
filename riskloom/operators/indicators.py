"""One-hot encoding, and feature alignment across separately encoded tables.

The vocabulary is stored as a DataFrame and each row holds only its active positions, so a column's cardinality can be
as high as the row count. Feature names are stored as a DataFrame too: levels such as 'phone' and 'Phone' would collide
as column names in a case-insensitive session. Use ``dense`` to convert any of these vectors to dense form.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sparse, sql
from riskloom.functions.frames import (
    column_name,
    category_level_sql,
    create_local_df,
    value_by_column_sql,
    unpivot_categorical,
    union_all,
)
from riskloom.operators.lookups import ROW_OVERHEAD_BYTES, ColumnLookups, join_lookup
from riskloom.operators.ordering import with_global_row_number
from riskloom.session import limit
from riskloom.stages import Estimator, Transformer
from riskloom.workspace import materialize


def indicator_name(column: str, level: str) -> str:
    return f"{column}_{level}"


@dataclass
class Vocabulary:
    """Categorical levels indexed from 0, ordered by column and then by code point."""

    levels: ColumnLookups

    @classmethod
    def of(cls, columns: Sequence[str], levels: DataFrame) -> "Vocabulary":
        """Build a vocabulary from distinct (``column_no``, ``value``) pairs."""
        indexed = with_global_row_number(
            levels.select("column_no", "value"), "(column_no, value)", "position"
        )
        return cls(
            ColumnLookups.store(
                columns, indexed.withColumn("position", F.col("position").cast("int"))
            )
        )

    @property
    def size(self) -> int:
        return sum(self.levels.n_entries)

    def items(self) -> DataFrame:
        """Return the ``position``, ``name``, ``column_no``, ``feature`` and ``level`` of each entry."""
        feature = column_name(self.levels.columns)
        return self.levels.table.selectExpr(
            "position",
            f"concat({feature}, '_', value) AS name",
            "column_no",
            f"{feature} AS feature",
            "value AS level",
        )

    def locate(self, df: DataFrame, key: str) -> tuple[DataFrame, list[str]]:
        """Return a DataFrame and one SQL expression per column for its level's position (null if unseen).

        Small vocabularies are inlined into the query plan; larger ones are joined.
        """
        if sum(self.levels.n_bytes) <= limit(df.sparkSession, "inlinedBytes"):
            return df, [
                self._searched(df, column_no)
                for column_no in range(len(self.levels.columns))
            ]
        joined = self.levels.attach(
            df, lambda name: {"value": category_level_sql(df, name)}, "position", key
        )
        return joined, [sql.quote(f"{name}_position") for name in self.levels.columns]

    def indicate(
        self, df: DataFrame, output: str, key: str, drop_first: bool = False
    ) -> DataFrame:
        """Add a column of sparse one-hot indicators."""
        indexed, positions = self.locate(df, key)
        if drop_first:
            positions = [
                self.without_firsts(position, str(column_no))
                for column_no, position in enumerate(positions)
            ]
        encoded = sql.with_expressions(
            indexed,
            {output: f"CAST(array_compact({sql.array(positions)}) AS ARRAY<INT>)"},
        )
        size = self.size - drop_first * sum(map(bool, self.levels.n_entries))
        return sparse.with_sparse_size(
            encoded.select(*map(sql.quote, dict.fromkeys([*df.columns, output]))),
            output,
            size,
        )

    def without_firsts(self, position: str, column_no: str) -> str:
        """Return SQL for the position after dropping each column's first level. Dropped levels map to null."""
        n_dropped = accumulate(int(count > 0) for count in self.levels.n_entries)
        start, shift = (
            value_by_column_sql(map(str, values), column_no)
            for values in (self.firsts, n_dropped)
        )
        return f"nullif({position}, {start}) - {shift}"

    @property
    def firsts(self) -> list[int]:
        """The start offset of each column's levels, followed by the total number of levels."""
        return [0, *accumulate(self.levels.n_entries)]

    @cached_property
    def _in_order(self) -> list[str]:
        return self.levels.table.toArrow().sort_by("position")["value"].to_pylist()

    def _searched(self, df: DataFrame, column_no: int) -> str:
        start, end = self.firsts[column_no : column_no + 2]
        levels = sql.array_literal(self._in_order[start:end], "string")
        level = category_level_sql(df, self.levels.columns[column_no])
        return f"nullif(int(array_position({levels}, {level})), 0) + {start} - 1"


@dataclass
class OneHotEncoder(Estimator):
    """Learns each column's non-null levels, with no limit on cardinality."""

    columns: Sequence[str]
    drop_first: bool = False
    output: str = "indicators"
    key: str = "id"

    def _fit(self, df):
        levels = (
            unpivot_categorical(df, self.columns).filter("value IS NOT NULL").distinct()
        )
        return OneHotModel(
            Vocabulary.of(self.columns, levels), self.drop_first, self.output, self.key
        )


@dataclass
class OneHotModel(Transformer):
    """Adds the positions of each row's levels in ascending order. Null and unseen values are omitted."""

    vocabulary: Vocabulary
    drop_first: bool = False
    output: str = "indicators"
    key: str = "id"

    def _transform(self, df):
        return self.vocabulary.indicate(df, self.output, self.key, self.drop_first)

    def dense(self, df: DataFrame) -> DataFrame:
        """Encode like ``transform``, but as a dense array with one 0/1 element per level."""
        encoded = self.transform(df)
        positions = sql.quote(self.output)
        vector = sparse.dense(
            positions,
            f"array_repeat(1, size({positions}))",
            sparse.get_sparse_size(encoded, self.output),
            "0",
        )
        return sql.with_expressions(encoded, {self.output: vector})

    def state(self) -> DataFrame:
        """Return each indicator's ``position`` and ``name``, and the ``feature`` and ``level`` it encodes."""
        position = (
            self.vocabulary.without_firsts("position", "column_no")
            if self.drop_first
            else "position"
        )
        indicators = self.vocabulary.items().selectExpr(
            f"{position} AS position", "name", "feature", "level"
        )
        return indicators.filter("position IS NOT NULL")

    def vectors(self, df: DataFrame, numeric: Sequence[str]) -> "NamedVectors":
        """Return each row's key and a vector of its numeric features (null if missing) followed by its indicators."""
        numeric_array = sql.array(map(sql.number, numeric))
        n_numeric = len(numeric)
        positions, values = sparse.sparse_vector_sql(
            numeric_array, n_numeric, sql.quote(self.output)
        )
        numeric_names = create_local_df(
            df.sparkSession, enumerate(numeric), "position int, name string"
        )
        names = numeric_names.union(
            self.state().selectExpr(f"position + {n_numeric}", "name")
        )
        encoded = self.transform(df)
        vectors = encoded.selectExpr(
            sql.quote(self.key), f"{positions} AS positions", f"{values} AS items"
        )
        return NamedVectors(
            vectors,
            names,
            n_numeric + sparse.get_sparse_size(encoded, self.output),
            self.key,
        )


@dataclass
class NamedVectors:
    """Rows with a unique ``key`` and a sparse vector stored in ``positions`` and ``items``.

    ``names`` maps each of the vector's ``size`` positions to a feature ``name``.
    """

    rows: DataFrame
    names: DataFrame
    size: int
    key: str = "id"

    def dense(self, output: str = "features") -> DataFrame:
        """Return the rows with their sparse vectors converted to dense arrays."""
        dense_df = sql.with_expressions(
            self.rows, {output: sparse.dense("positions", "items", self.size)}
        )
        return dense_df.drop("positions", "items")

    def conformed(self, names: DataFrame, size: int) -> "NamedVectors":
        """Reindex the vectors to exactly the features in ``names``. Added features default to 0."""
        old_positions = self.names.groupBy("name").agg(F.max("position").alias("old"))
        mapping = old_positions.join(
            names.selectExpr("name", "int(position) AS new"), "name"
        ).drop("name")
        remapped = self._with_moves(mapping).withColumn(
            "_moved", F.expr("sort_array(filter(_moved, one -> one.new >= 0))")
        )
        rows = sql.with_expressions(
            remapped, {"positions": "_moved.new", "items": "_moved.item"}
        ).drop("_moved")
        return NamedVectors(rows, names, size, self.key)

    def _with_moves(self, mapping: DataFrame) -> DataFrame:
        """Add ``_moved``, an array pairing each stored ``item`` with its ``new`` position."""
        n_bytes = self.size * ROW_OVERHEAD_BYTES
        key = sql.quote(self.key)
        if n_bytes <= limit(mapping.sparkSession, "inlinedBytes"):
            new_positions = sql.array_literal(
                list(map(dict(mapping.collect()).get, range(self.size))), "int"
            )
            remapped = f"zip_with(positions, items, (old, item) -> struct({new_positions}[old] AS new, item AS item))"
            return sql.with_expressions(self.rows, {"_moved": remapped})
        exploded = self.rows.selectExpr(
            key, "inline(arrays_zip(positions, items)) AS (old, item)"
        )
        exploded = join_lookup(
            exploded, mapping, {"old": "old"}, n_bytes, spread_by=self.key
        )
        joined = self.rows.join(
            exploded.groupBy(key).agg(F.expr("collect_list((new, item)) _moved")),
            self.key,
            "left",
        )
        return sql.with_expressions(joined, {"_moved": "coalesce(_moved, array())"})


def align_vectors(tables: Mapping[str, NamedVectors]) -> dict[str, NamedVectors]:
    """Align all tables to the union of their features, sorted by name in code-point order.

    The resulting ``names`` has an ``added_to_<table>`` flag per table, marking the features it was missing.
    """
    all_names = union_all(
        table.names.select("name", F.lit(source).alias("source"))
        for source, table in tables.items()
    )
    added_flags = (
        (~F.bool_or(F.col("source") == source)).alias(f"added_to_{source}")
        for source in tables
    )
    names = materialize(
        with_global_row_number(
            all_names.groupBy("name").agg(*added_flags), "name", "position"
        )
    )
    size = names.count()
    return {source: table.conformed(names, size) for source, table in tables.items()}

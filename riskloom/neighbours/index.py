"""Shared logic for neighbour indexes: the search interface, tie-breaking, and merging of partial results."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.arrays import broadcast_object
from riskloom.neighbours.block import QUERY_COLUMNS, TIE_TOLERANCE
from riskloom.neighbours.distances import Minkowski
from riskloom.session import get_parallelism, limit

# To use every core, candidates are partitioned more finely than memory requires, but not below this many rows per task.
SMALL_TASK_ROWS = 32_768
_TOLERANCE = sql.double(TIE_TOLERANCE)


@dataclass(frozen=True)
class SearchSpace:
    """Candidate set metadata: row count, feature count, key type, distance metric and maximum k."""

    n_rows: int
    width: int
    key_type: str
    distance: Minkowski
    max_k: int

    @property
    def row_bytes(self) -> int:
        """Estimated working memory per point, covering its features, operands and candidate lists."""
        return 8 * self.width + 512

    @property
    def neighbours_type(self) -> str:
        return f"array<struct<distance: double, key: {self.key_type}, value: double, group: int>>"

    @property
    def answer_schema(self) -> str:
        """Schema of the partial result that a task returns for a query."""
        return f"_row long, neighbours {self.neighbours_type}"

    def task_rows(self, spark: SparkSession) -> int:
        """Return the number of query or candidate rows that one task holds in memory at a time."""
        max_rows = limit(spark, "neighbourTaskBytes") // self.row_bytes
        return max(
            self.max_k,
            min(max_rows, max(SMALL_TASK_ROWS, self.n_rows // get_parallelism(spark))),
        )


@dataclass
class NeighbourIndex(ABC):
    """Base class for searchable candidate indexes. Models persist the full index, so it is not rebuilt on load."""

    space: SearchSpace

    def search(
        self,
        df: DataFrame,
        k: int | None = None,
        barred_group: str | None = None,
        needs: str | None = None,
        slack: float = 1.0,
    ) -> DataFrame:
        """Add a ``neighbours`` column with the k candidates nearest to each row's ``features``.

        Each neighbour has ``distance``, ``key``, ``value`` and ``group``, and ties are broken by ascending key.
        ``barred_group`` is a group to exclude from a row's neighbours. ``needs`` is the index of a feature that
        neighbours must have, which is then returned as their ``value``. Both are SQL expressions.

        With a ``slack`` of 1, an exact index returns the true neighbours. Larger values prune cells that could only
        improve the result slightly (Arya et al., 1998): no distance exceeds ``slack`` times the true one at its rank.
        """
        k = k or self.space.max_k
        if not 1 <= k <= self.space.max_k or slack < 1:
            raise ValueError(
                f"k must lie between 1 and {self.space.max_k}, and the slack must be at least 1."
            )
        if not self.space.n_rows:
            return df.withColumn(
                "neighbours", F.array().cast(self.space.neighbours_type)
            )
        constraints = {"_barred_group": barred_group, "_needs": needs}
        queries = sql.with_expressions(
            df, {name: f"int({expr})" for name, expr in constraints.items() if expr}
        )
        results = self._contenders(queries, k, slack)
        return results.selectExpr(
            *map(sql.quote, df.columns),
            f"slice({_ranked('neighbours')}, 1, {k}) AS neighbours",
        )

    @abstractmethod
    def _contenders(self, df: DataFrame, k: int, slack: float) -> DataFrame:
        """Add ``neighbours`` to rows with ``QUERY_COLUMNS``: the k nearest, then any that could win a tie-break."""


def get_query_columns(df: DataFrame) -> list[str]:
    return [name for name in QUERY_COLUMNS if name in df.columns]


def lazy_broadcast(
    factory: Callable[[], object],
) -> Callable[[SparkSession], Broadcast]:
    """Return a cached function that builds and broadcasts a size-checked value on first use."""
    return cache(lambda spark: broadcast_object(spark, factory()))


def build_partial_results(queries: pa.Table, neighbours: pa.ListArray) -> pa.Table:
    """Build a task's partial results, omitting queries with no neighbours."""
    results = pa.table({"_row": queries["_row"], "neighbours": neighbours})
    return results.filter(pc.greater(pc.list_value_length(neighbours), 0))


def merge_partial_results(
    queries: DataFrame, partial_results: DataFrame, k: int
) -> DataFrame:
    """Merge partial results into each query's ``neighbours``, keeping the top k and any that may tie with the k-th."""
    aggregated = partial_results.groupBy("_row").agg(
        F.flatten(F.collect_list("neighbours")).alias("_found")
    )
    merged = queries.join(aggregated.hint("merge"), "_row", "left")
    merged = merged.withColumn(
        "_known", F.expr("sort_array(neighbours || coalesce(_found, array()))")
    )
    may_tie = f"one.distance - _known[{k - 1}].distance <= {_TOLERANCE} AND one.distance > _known[i - {k}].distance"
    top_k_with_ties = f"filter(_known, (one, i) -> IF(i < {k}, true, {may_tie}))"
    return sql.with_expressions(merged, {"neighbours": top_k_with_ties}).drop(
        "_found", "_known"
    )


def _ranked(sorted_col: str) -> str:
    """Build a SQL expression that breaks near-ties by key in a distance-sorted array of neighbours.

    The nearest candidate forms a tie group with all those within the tolerance of it, then the nearest remaining one
    starts the next group, and so on. This is applied once, to all candidates, so the order does not depend on how they
    were partitioned across tasks.
    """
    delta = f"one.distance - get({sorted_col}, i - 1).distance"
    has_near_tie = f"size(filter({sorted_col}, (one, i) -> {delta} > 0 AND {delta} <= {_TOLERANCE})) > 0"
    prev = "try_element_at(levels, -1)"
    tie_groups = f"""aggregate({sorted_col}.distance, CAST(array() AS ARRAY<DOUBLE>),
                           (levels, own) -> levels || array(IF(own - {prev} <= {_TOLERANCE}, {prev}, own)))"""
    keyed = f"zip_with({tie_groups}, {sorted_col}, (level, one) -> struct(level AS level, one.key AS key, one AS one))"
    return f"IF({has_near_tie}, sort_array({keyed}).one, {sorted_col})"

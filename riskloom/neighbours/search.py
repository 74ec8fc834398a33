"""The nearest-neighbour join.

Candidates that fit the broadcast limit are broadcast. Larger sets are spatially partitioned and written once, by
region. After that only queries are shuffled: each searches its home region, then any others that could hold a closer
neighbour. These are searched in rounds, nearest first, and the query's k-th distance shrinks with each round.

With many dense features, few regions can be pruned and an exact search approaches brute force. The rounds would then
shuffle every query once per region, so the search falls back to ``riskloom.neighbours.sweep``, which does not
replicate queries. ``riskloom.neighbours.inverted`` also avoids the comparisons, at the cost of approximate results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions import sql
from riskloom.functions.arrays import arrow_batch_udf, to_list_array, to_matrix
from riskloom.functions.frames import union_all
from riskloom.neighbours.block import CandidateBlock, Queries, build_cell_index, padded
from riskloom.neighbours.cells import Cells
from riskloom.neighbours.distances import Minkowski
from riskloom.neighbours.index import (
    NeighbourIndex,
    SearchSpace,
    build_partial_results,
    lazy_broadcast,
    get_query_columns,
    merge_partial_results,
)
from riskloom.neighbours.inverted import InvertedIndex, Probing
from riskloom.neighbours.regions import MIN_ROWS_PER_TASK, Regions
from riskloom.neighbours.sweep import (
    RegionScanner,
    search_home_regions,
    search_all_regions,
)
from riskloom.session import limit, choose_task_count
from riskloom.workspace import scratch_checkpoint, scratch_scope

MAX_QUERIES_PER_TASK = 200_000
# Regions searched per query in one round (wave). The count quadruples each round, up to LARGEST_WAVE.
# When few queries remain, they may exceed that cap by sharing the first round's total probe budget.
FIRST_WAVE = 8
LARGEST_WAVE = 64
# Number of (query, region) pairs a task ranks per batch.
RANKING_BATCH_SIZE = 1 << 22
# Once this many pairs are buffered, those beyond each query's next round are pruned.
PRUNING_BATCH_SIZE = 1 << 16
# Search in rounds only if a query sample predicts at most this many region probes per row of both tables combined.
MOST_TRIPS_PER_ROW = 2
N_TRIAL_QUERIES = 1_024


def build_neighbour_index(
    df: DataFrame,
    distance: Minkowski,
    max_k: int,
    key: str = "id",
    value: str = "0",
    group: str = "0",
    probing: Probing | None = None,
) -> NeighbourIndex:
    """Index the ``features`` column of ``df`` for searches of up to ``max_k`` neighbours.

    ``value`` (a number returned with each neighbour, such as its label) and ``group`` (a low-cardinality integer
    that a query can exclude, such as a fold) are SQL expressions. The index is exact unless ``probing`` is given.
    """
    candidates = df.selectExpr(
        f"{sql.quote(key)} AS key",
        "features AS point",
        f"double({value}) AS value",
        f"int({group}) AS group",
    )
    n_rows, width = candidates.selectExpr(
        "count(*)", "coalesce(max(size(point)), 0)"
    ).first()
    space = SearchSpace(n_rows, width, dict(candidates.dtypes)["key"], distance, max_k)
    if not n_rows:
        return BroadcastIndex(space, None)
    if probing:
        return InvertedIndex.of(candidates, space, probing)
    if n_rows * space.row_bytes <= limit(df.sparkSession, "neighbourBroadcastBytes"):
        return BroadcastIndex(
            space, build_cell_index(candidates.toArrow(), width, max_k)
        )
    return RegionIndex(space, Regions.of(candidates, space))


@dataclass
class BroadcastIndex(NeighbourIndex):
    """Exact index for candidates that fit within the session's broadcast limit."""

    candidates: pa.Table | None

    def __post_init__(self):
        self._block = lazy_broadcast(
            lambda: CandidateBlock(
                self.candidates, self.space.width, self.space.distance
            )
        )

    def _contenders(self, df, k, slack):
        block_bc = self._block(df.sparkSession)
        width = self.space.width

        def find_nearest(queries: pa.StructArray) -> pa.ListArray:
            return block_bc.value.nearest(
                Queries.read(pa.Table.from_struct_array(queries), width), k, slack
            )

        neighbours = arrow_batch_udf(find_nearest, self.space.neighbours_type)(
            F.struct(*get_query_columns(df))
        )
        # Searching costs far more than shuffling, so repartition the queries evenly first.
        n_tasks = choose_task_count(
            df.sparkSession, df.count(), MIN_ROWS_PER_TASK, MAX_QUERIES_PER_TASK
        )
        return df.repartition(n_tasks).withColumn("neighbours", neighbours)


@dataclass(frozen=True)
class _PartitionSearcher:
    """Executor-side logic for routing a task's queries through a split or searching a region's candidates."""

    width: int
    distance: Minkowski
    k: int
    slack: float
    centre: np.ndarray

    def own_cells(
        self, queries: pa.Table, cells: Cells
    ) -> tuple[np.ndarray, np.ndarray]:
        points = to_matrix(queries["features"], self.width)
        return np.arange(len(points)), cells.locate(
            np.where(np.isnan(points), self.centre, points)
        )

    def cells_in_reach(
        self, table: pa.Table, cells: Cells, offset: int = 0, max_cells: float = np.inf
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pair each query with the cells within its radius, nearest first. A smaller radius only truncates the list."""
        pairs = [np.empty((2, 0), np.int64)]
        batch_size = max(1, RANKING_BATCH_SIZE // cells.count)
        for start in range(0, len(table), batch_size):
            queries = Queries.read(table[start : start + batch_size], self.width)
            with np.errstate(all="ignore"):
                radius_bound = padded(queries.radius / self.slack, self.distance.power)
                thresholds = radius_bound * self.distance.n_averaged(queries.points)
                reachable = cells.reachable(
                    queries.points, thresholds, self.distance.power, queries.needs
                )
                rows, cell_ids = _find_nearest_cells(
                    reachable, thresholds, offset + max_cells
                )
            pairs.append(
                np.stack([start + rows, cell_ids])[
                    :, _positions_within_group(rows) >= offset
                ]
            )
        return tuple(np.hstack(pairs))

    def at_home(self, candidates: pa.Table) -> Callable[[pa.Table], pa.Table]:
        find_nearest = self._nearest_in(candidates)
        return lambda queries: queries.append_column(
            "neighbours", find_nearest(queries)
        )

    def abroad(self, candidates: pa.Table) -> Callable[[pa.Table], pa.Table]:
        find_nearest = self._nearest_in(candidates)
        return lambda queries: build_partial_results(queries, find_nearest(queries))

    def _nearest_in(self, candidates: pa.Table) -> Callable[[pa.Table], pa.ListArray]:
        block = CandidateBlock(candidates, self.width, self.distance)
        return lambda queries: block.nearest(
            Queries.read(queries, self.width), self.k, self.slack
        )


def _find_nearest_cells(
    found: Iterator[tuple[int, np.ndarray, np.ndarray]],
    thresholds: np.ndarray,
    count: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each query with its nearest ``count`` cells from ``Cells.reachable``, ordered by distance and then cell ID.

    Other cells are pruned incrementally, so memory use is independent of the number of cells. Once a query has enough
    cells, its entry in ``thresholds`` is lowered in place to the distance of the last one.
    """

    def prune(chunks: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        rows, cell_ids, dists = map(np.concatenate, zip(*chunks))
        order = np.lexsort([cell_ids, dists, rows])
        ranks = _positions_within_group(rows[order])
        last = order[ranks == count - 1]
        selected = order[ranks < count]
        thresholds[rows[last]] = dists[last]
        return rows[selected], cell_ids[selected], dists[selected]

    chunks, n_buffered = [
        (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
    ], 0
    for cell_id, rows, dists in found:
        chunks.append((rows, np.full(len(rows), cell_id), dists))
        n_buffered += len(rows)
        if n_buffered >= max(PRUNING_BATCH_SIZE, len(chunks[0][0])):
            chunks, n_buffered = [prune(chunks)], 0
    return prune(chunks)[:2]


def _positions_within_group(sorted_ids: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position among equal values. The input must be in ascending order."""
    return np.arange(len(sorted_ids)) - np.searchsorted(sorted_ids, sorted_ids)


@dataclass
class RegionIndex(NeighbourIndex):
    """Exact index for any number of candidates. Each task holds a bounded part of both sides, regardless of skew."""

    regions: Regions

    def __post_init__(self):
        self._first_cut = lazy_broadcast(lambda: self.regions.first_cut)

    def _contenders(self, df, k, slack):
        regions = self.regions
        top_split_bc = self._first_cut(df.sparkSession)
        searcher = _PartitionSearcher(
            self.space.width, self.space.distance, k, slack, regions.centre
        )

        def find_home_region(points: pa.Array) -> pa.Array:
            return pa.array(
                searcher.own_cells(pa.table({"features": points}), top_split_bc.value)[
                    1
                ]
            )

        routing_columns = {
            "_region": arrow_batch_udf(find_home_region, "bigint")("features"),
            "_row": F.monotonically_increasing_id(),
        }
        with scratch_scope(df.sparkSession) as checkpoint_result:
            queries_df = regions.descend(
                scratch_checkpoint(df.withColumns(routing_columns)), searcher.own_cells
            )
            schema = StructType(
                [
                    *queries_df.schema,
                    *StructType.fromDDL(f"neighbours {self.space.neighbours_type}"),
                ]
            )
            schema, n_queries = schema.toNullable(), queries_df.count()
            if self._reach_far(queries_df, n_queries, searcher, schema):
                scanner = RegionScanner(self.space, k, slack)
                return search_all_regions(
                    scanner,
                    regions,
                    checkpoint_result(
                        search_home_regions(scanner, regions, queries_df)
                    ),
                    n_queries,
                    schema,
                )

            home_results_df = regions.visit(
                queries_df, searcher.at_home, schema
            ).withColumnRenamed("_region", "_home")
            # List one extra region to detect whether a query needs another round.
            planned_df = checkpoint_result(
                self._with_next_regions(home_results_df, searcher, 0, FIRST_WAVE + 1)
            )

        completed_dfs = []
        n_visited = 0
        round_size = FIRST_WAVE
        while True:
            completed_dfs.append(planned_df.filter("size(_next) = 0"))
            updated_df = self._after_wave(
                planned_df.filter("size(_next) > 0"), searcher, round_size
            )
            if not (
                n_pending := planned_df.filter(f"size(_next) > {round_size}").count()
            ):
                return union_all([*completed_dfs, updated_df])
            n_visited = n_visited + round_size
            round_size = _next_round_size(round_size, n_pending, n_queries)
            planned_df = scratch_checkpoint(
                self._with_next_regions(updated_df, searcher, n_visited, round_size + 1)
            )

    def _reach_far(
        self,
        queries_df: DataFrame,
        n_queries: int,
        searcher: _PartitionSearcher,
        schema: StructType,
    ) -> bool:
        """Estimate whether searching in rounds would exceed the probe budget. This affects the plan, not the results."""
        n_regions = max(
            self.regions.first_cut.count, self.space.n_rows / self.regions.task_rows
        )
        max_probes = MOST_TRIPS_PER_ROW * (n_queries + self.space.n_rows)
        if n_queries * n_regions <= max_probes:
            return False
        sample_df = queries_df.sample(min(1.0, N_TRIAL_QUERIES / n_queries), seed=0)
        sample_df = self.regions.visit(
            sample_df, searcher.at_home, schema
        ).withColumnRenamed("_region", "_home")
        planned_df = self._with_next_regions(
            sample_df, searcher, 0, self.regions.first_cut.count
        )
        probed_fraction = (
            planned_df.selectExpr("avg(size(_next))").first()[0] or 0
        ) / self.regions.first_cut.count
        return probed_fraction * n_queries * n_regions > max_probes

    def _with_next_regions(
        self,
        pending_df: DataFrame,
        searcher: _PartitionSearcher,
        offset: int,
        max_regions: int,
    ) -> DataFrame:
        top_split_bc = self._first_cut(pending_df.sparkSession)

        def find_next_regions(queries: pa.StructArray) -> pa.ListArray:
            rows, cell_ids = searcher.cells_in_reach(
                pa.Table.from_struct_array(queries),
                top_split_bc.value,
                offset,
                max_regions,
            )
            return to_list_array(cell_ids, np.bincount(rows, minlength=len(queries)))

        radius_expr = (
            f"coalesce(get(neighbours, {searcher.k - 1}).distance, double('inf'))"
        )
        bounded_df = sql.with_expressions(pending_df, {"_radius": radius_expr})
        next_regions = arrow_batch_udf(find_next_regions, "array<bigint>")(
            F.struct(*get_query_columns(bounded_df))
        )
        empty_if_home_only = "IF(_next = array(_home), array(), _next)"
        return sql.with_expressions(
            bounded_df.withColumn("_next", next_regions), {"_next": empty_if_home_only}
        )

    def _after_wave(
        self, pending_df: DataFrame, searcher: _PartitionSearcher, round_size: int
    ) -> DataFrame:
        target_regions = F.explode(F.slice("_next", 1, round_size)).alias("_region")
        routed_df = pending_df.select(
            "_row", "_home", *get_query_columns(pending_df), target_regions
        )
        routed_df = (
            self.regions.descend(routed_df, searcher.cells_in_reach)
            .filter("_region != _home")
            .drop("_home")
        )
        return merge_partial_results(
            pending_df,
            self.regions.visit(routed_df, searcher.abroad, self.space.answer_schema),
            searcher.k,
        )


def _next_round_size(round_size: int, n_pending: int, n_queries: int) -> int:
    """Grow the round size to limit the number of rounds, since even a few queries can make a round read every region."""
    return min(4 * round_size, max(LARGEST_WAVE, FIRST_WAVE * n_queries // n_pending))


def explode_neighbours(found: DataFrame, *keep: str) -> DataFrame:
    """Return one row per neighbour: ``keep`` columns, 1-based ``neighbour_rank``, ``neighbour_key`` and ``distance``."""
    keep = [sql.quote(name) for name in keep]
    ranked_df = found.selectExpr(
        *keep, "posexplode_outer(neighbours) AS (_position, _found)"
    ).filter("_position >= 0")
    return ranked_df.selectExpr(
        *keep,
        "_position + 1 AS neighbour_rank",
        "_found.key AS neighbour_key",
        "_found.distance",
    )

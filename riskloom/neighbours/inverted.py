"""Approximate nearest-neighbour search with an inverted-file (IVF) index (Sivic and Zisserman, 2003; Jégou et al., 2011).

Each candidate is assigned to the inverted list of its nearest centroid. Adjacent lists are packed into task-sized
shards and written once. A query probes the same number of lists regardless of its location and is sent once to each
shard holding any of them, so its shuffle cost is bounded for any number of candidates. Distances within the probed
lists are exact.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.arrays import (
    arrow_batch_udf,
    broadcast_object,
    to_list_array,
    to_matrix,
)
from riskloom.functions.frames import union_all
from riskloom.neighbours.block import CELL_SIZE, CandidateBlock, Queries
from riskloom.neighbours.centroids import Centroids
from riskloom.neighbours.distances import Minkowski, NanEuclidean
from riskloom.neighbours.index import (
    NeighbourIndex,
    SearchSpace,
    build_partial_results,
    lazy_broadcast,
    get_query_columns,
    merge_partial_results,
)
from riskloom.neighbours.regions import SAMPLE_BYTES, drop_excess_duplicates
from riskloom.operators.ordering import over
from riskloom.sources.buckets import BucketedTable, choose_bucket_count
from riskloom.sources.tables import repartition_if_needed
from riskloom.workspace import run_concurrently, materialize, new_scratch_folder

# Probe count multiplier for retrying a query whose lists held too few eligible candidates.
PROBE_EXPANSION_FACTOR = 8
TRIALS_PER_MISSING_FEATURE = 48
# Number of (query, probed list) pairs a task sorts per batch.
PLANNING_BATCH_SIZE = 1 << 18

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Probing:
    """Configuration for an approximate IVF index.

    The index has about ``n_lists`` lists, by default twice the square root of the row count. Centroids are fitted on
    ``sampled_per_list`` rows per list, sampled by key hash and capped at 128 MB in total. All rows are indexed.

    If ``probes`` is not set, it is tuned by a brute-force search for ``n_trials`` sampled rows: it is the smallest
    probe count that reaches the target ``recall``. A query missing a high-variance feature must search that feature's
    whole range, so if the distance supports missing values, a probe count is also tuned for each missing feature.
    """

    recall: float = 0.96
    probes: int | None = None
    n_lists: int | None = None
    sampled_per_list: int = 32
    n_trials: int = 512

    def __post_init__(self):
        counts = (self.probes, self.n_lists, self.sampled_per_list, self.n_trials)
        if not 0 < self.recall <= 1 or any(
            count is not None and count < 1 for count in counts
        ):
            raise ValueError(
                "The recall must lie above 0 and at most at 1, and all counts must be positive."
            )


@dataclass
class InvertedListDirectory:
    """Per-list metadata: the centroid, the features present in any member, and the contiguous range of shards."""

    centroids: Centroids
    has_item: np.ndarray
    first_shelf: np.ndarray
    n_shelves: np.ndarray

    def nearest_lists(
        self, queries: Queries, distance: Minkowski, n_probes: int
    ) -> np.ndarray:
        """Return each query's nearest eligible lists in distance order, padded with -1 if there are too few."""
        n_probes = min(n_probes, len(self.n_shelves))
        nearest = np.full((len(queries.points), n_probes), -1)
        for rows, dists in self.centroids.gaps(queries.points, distance):
            np.fmin(dists, np.finfo(dists.dtype).max, out=dists)
            dists[:, self.n_shelves == 0] = dists[
                np.isnan(queries.points[rows]).all(axis=1)
            ] = np.inf
            if queries.needs is not None:
                dists[~self.has_item.T[queries.needs[rows]]] = np.inf
            list_ids = np.argpartition(dists, n_probes - 1, axis=1)[:, :n_probes]
            list_ids = np.take_along_axis(
                list_ids,
                np.lexsort([list_ids, np.take_along_axis(dists, list_ids, 1)]),
                1,
            )
            nearest[rows] = np.where(
                np.take_along_axis(dists, list_ids, 1) < np.inf, list_ids, -1
            )
        return nearest

    def plans(
        self, queries: Queries, distance: Minkowski, n_probes: np.ndarray
    ) -> pa.ListArray:
        """Build probe plans in bounded batches, given a probe count for each query."""
        max_probes = n_probes.max(initial=1)
        batch_size = max(1, PLANNING_BATCH_SIZE // min(max_probes, len(self.n_shelves)))
        plans = []
        for rows in (
            slice(start, start + batch_size)
            for start in range(0, max(1, len(n_probes)), batch_size)
        ):
            nearest = self.nearest_lists(queries[rows], distance, max_probes)
            plans.append(
                self.itineraries(
                    np.where(
                        np.arange(nearest.shape[1]) < n_probes[rows, None], nearest, -1
                    )
                )
            )
        return pa.concat_arrays(plans)

    def itineraries(self, nearest: np.ndarray) -> pa.ListArray:
        """Group each query's probed lists by shard, preserving their order within each shard."""
        rows = np.nonzero(nearest >= 0)[0]
        list_ids = nearest[nearest >= 0]
        spans = self.n_shelves[list_ids]
        shards = np.repeat(
            self.first_shelf[list_ids] + spans - np.cumsum(spans), spans
        ) + np.arange(spans.sum())
        rows = np.repeat(rows, spans)
        list_ids = np.repeat(list_ids, spans)
        order = np.lexsort([shards, rows])
        rows = rows[order]
        list_ids = list_ids[order].astype(np.int32)
        shards = shards[order]
        starts = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(shards, prepend=-1))
        probes = {
            "_shelf": pa.array(shards[starts]),
            "_lists": to_list_array(list_ids, np.diff(starts, append=len(rows))),
        }
        probes = pa.StructArray.from_arrays(list(probes.values()), list(probes))
        return to_list_array(probes, np.bincount(rows[starts], minlength=len(nearest)))


@dataclass
class InvertedIndex(NeighbourIndex):
    """IVF index that searches each query's ``probes`` nearest lists and always returns k neighbours if k exist.

    A query with missing features uses the largest probe count that any of them requires, per ``probes_without``.
    """

    directory: InvertedListDirectory
    shelves: BucketedTable
    probes: int
    probes_without: np.ndarray

    def __post_init__(self):
        self._directory = lazy_broadcast(lambda: self.directory)

    @classmethod
    def of(
        cls, candidates: DataFrame, space: SearchSpace, config: Probing
    ) -> "InvertedIndex":
        spark = candidates.sparkSession
        task_rows = space.task_rows(candidates.sparkSession)
        max_lists = max(1, SAMPLE_BYTES // (8 * space.width * config.sampled_per_list))
        n_lists = min(
            config.n_lists or math.ceil(2 * math.sqrt(space.n_rows)), max_lists
        )
        sample = _sample_by_key_hash(
            candidates, space.n_rows, n_lists * config.sampled_per_list
        )
        centroids = Centroids.fit(to_matrix(sample["point"], space.width), n_lists)
        df = materialize(
            repartition_if_needed(candidates, "key").withColumn(
                "cell", _assign_list_id(spark, centroids, space.width)
            )
        )
        trials = _build_trial_queries(sample, space, config.n_trials)

        def build_shards() -> tuple[InvertedListDirectory, BucketedTable]:
            indexed_df, (sizes, has_feature) = df, _collect_list_stats(
                df, centroids.points.shape
            )
            if sizes.max() > task_rows:
                is_oversized = F.expr(
                    f"{sql.array_literal(sizes.tolist(), 'long')}[cell] > {task_rows}"
                )
                indexed_df = df.filter(~is_oversized).unionByName(
                    drop_excess_duplicates(df.filter(is_oversized), space.max_k)
                )
                sizes, has_feature = _collect_list_stats(
                    indexed_df, centroids.points.shape
                )
            directory = InvertedListDirectory(
                centroids, has_feature, *_assign_lists_to_shards(sizes, task_rows)
            )
            return directory, _write_shards(indexed_df, directory)

        (directory, shards), ground_truth = run_concurrently(
            spark,
            build_shards,
            lambda: (
                None if config.probes else _find_exact_neighbours(df, trials, space)
            ),
        )
        if config.probes:
            return cls(
                space, directory, shards, config.probes, np.zeros(space.width, int)
            )
        required_probes, masked_features = _count_required_probes(
            directory, trials, sample["key"], ground_truth, space.distance
        )
        n_probes, *probes_if_missing = (
            (
                int(np.quantile(counts, config.recall, method="higher"))
                if len(counts)
                else 1
            )
            for counts in [
                required_probes,
                *(
                    required_probes[masked_features == feature]
                    for feature in range(space.width)
                ),
            ]
        )
        _log.info("A query probes %d of %d lists.", n_probes, len(centroids.points))
        return cls(space, directory, shards, n_probes, np.array(probes_if_missing))

    def _contenders(self, df, k, slack):
        spark = df.sparkSession
        width = self.space.width
        distance = self.space.distance

        def make_shard_searcher(shard: pa.Table):
            block = CandidateBlock(shard, width, distance)
            return lambda batch: build_partial_results(
                batch, block.nearest_in(Queries.read(batch, width), batch["_lists"], k)
            )

        initial_columns = {
            "_row": F.monotonically_increasing_id(),
            "neighbours": F.array().cast(self.space.neighbours_type),
        }
        pending_df = repartition_if_needed(df, "features").withColumns(initial_columns)
        completed_dfs = []
        factor = 1
        while True:
            planned_df = materialize(
                pending_df.withColumn("_stops", self._stops(df, factor))
            )
            n_probes = factor * self.probes
            routed_df = planned_df.select(
                "_row", *get_query_columns(df), F.inline("_stops")
            )
            partial_df = self.shelves.visit(
                routed_df,
                make_shard_searcher,
                self.space.answer_schema,
                self.space.task_rows(spark),
                "_row",
            )
            counted_df = planned_df.withColumn(
                "_n_probed", F.size(F.flatten("_stops._lists"))
            ).drop("_stops")
            result_df = materialize(merge_partial_results(counted_df, partial_df, k))
            needs_retry = F.expr(f"size(neighbours) < {k} AND _n_probed >= {n_probes}")
            if (
                n_probes >= len(self.directory.n_shelves)
                or result_df.filter(needs_retry).isEmpty()
            ):
                return union_all([*completed_dfs, result_df])
            completed_dfs.append(result_df.filter(~needs_retry))
            pending_df = result_df.filter(needs_retry).withColumn(
                "neighbours", initial_columns["neighbours"]
            )
            factor = PROBE_EXPANSION_FACTOR * factor

    def _stops(self, df: DataFrame, factor: int) -> Column:
        """Return a column of probe plans, with each query's probe count multiplied by ``factor``."""
        directory = self._directory(df.sparkSession)
        width = self.space.width
        distance = self.space.distance
        n_probes = factor * self.probes
        probes_if_missing = factor * self.probes_without

        def plan_probes(batch: pa.StructArray) -> pa.ListArray:
            queries = Queries.read(pa.Table.from_struct_array(batch), width)
            probe_counts = (np.isnan(queries.points) * probes_if_missing).max(
                axis=1, initial=n_probes
            )
            return directory.value.plans(queries, distance, probe_counts)

        return arrow_batch_udf(
            plan_probes, "array<struct<_shelf: long, _lists: array<int>>>"
        )(F.struct(*get_query_columns(df)))


def _sample_by_key_hash(candidates: DataFrame, n_rows: int, size: int) -> pa.Table:
    """Collect the rows with the lowest key hashes, in hash order. Most other rows are filtered out before the sort."""
    hashed_df = candidates.selectExpr(
        "key", "point", "shiftrightunsigned(xxhash64(key), 11) / pow(2, 53) AS draw"
    )
    filtered_df = hashed_df.filter(
        F.col("draw") < (size + 10 * math.sqrt(size) + 20) / n_rows
    )
    return filtered_df.orderBy("draw", "key").limit(size).toArrow()


def _assign_list_id(spark: SparkSession, centroids: Centroids, width: int) -> Column:
    centroids_bc = broadcast_object(spark, centroids)
    return arrow_batch_udf(
        lambda points: pa.array(centroids_bc.value.assign(to_matrix(points, width))),
        "int",
    )("point")


def _collect_list_stats(
    df: DataFrame, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's size and a mask of the features present in any of its members.

    Collects at most one missing-value count per list and feature.
    """
    n_lists, width = shape
    missing_indices = (
        f"filter(sequence(0, {width}), item -> nanvl(get(point, item), NULL) IS NULL)"
    )
    feature = F.expr(
        f"explode(IF(coalesce(array_contains(point, double('NaN')), true), {missing_indices}, array({width})))"
    )
    stats = (
        df.select("cell", feature.alias("item"))
        .groupBy("cell", "item")
        .count()
        .toArrow()
    )
    counts = np.zeros((n_lists, width + 1), np.int64)
    counts[stats["cell"].to_numpy(), stats["item"].to_numpy()] = stats[
        "count"
    ].to_numpy()
    return counts[:, -1], counts[:, :-1] < counts[:, -1:]


def _assign_lists_to_shards(
    sizes: np.ndarray, task_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each list's first shard and shard count. An oversized list is split across dedicated shards."""
    n_shards = -(-sizes // task_rows)
    first_shard = np.zeros_like(sizes)
    n_used = 0
    capacity = 0
    for list_id, size in enumerate(sizes):
        if size > capacity:
            n_used = n_used + n_shards[list_id]
            capacity = task_rows
        first_shard[list_id], capacity = n_used - n_shards[list_id], max(
            0, capacity - size
        )
    return first_shard, n_shards


def _write_shards(df: DataFrame, directory: InvertedListDirectory) -> BucketedTable:
    spark = df.sparkSession
    shard_ranges = (directory.first_shelf, directory.n_shelves)
    first_shard, n_shards = (
        f"{sql.array_literal(values.tolist(), 'long')}[cell]" for values in shard_ranges
    )
    n_buckets = choose_bucket_count(spark, int(sum(shard_ranges).max()))
    sharded_df = df.selectExpr(
        "*", f"{first_shard} + pmod(xxhash64(key), {n_shards}) AS _shelf"
    ).repartition(n_buckets, "_shelf")
    return BucketedTable.write(
        sharded_df, new_scratch_folder(spark, "shelves"), "_shelf", n_buckets
    )


def _build_trial_queries(
    sample: pa.Table, space: SearchSpace, n_trials: int
) -> Queries:
    """Build queries from the first sampled rows. If missing values are supported, mask one feature each, round-robin."""
    allows_missing = isinstance(space.distance, NanEuclidean)
    masked_features = None
    points = to_matrix(
        sample["point"][
            : max(n_trials, allows_missing * TRIALS_PER_MISSING_FEATURE * space.width)
        ],
        space.width,
    ).copy()
    if allows_missing:
        masked_features = np.arange(len(points)) % space.width
        points[np.arange(len(points)), masked_features] = np.nan
    return Queries(points, None, masked_features, np.full(len(points), np.inf))


def _find_exact_neighbours(
    df: DataFrame, trials: Queries, space: SearchSpace
) -> pa.Table:
    """Return the ``key`` and ``cell`` of each ``trial``'s exact neighbours, plus one extra to allow for a self-match."""
    width = space.width
    distance = space.distance
    k = space.max_k + 1

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = replace(trials, radius=trials.radius.copy())
        trial_ids = np.arange(len(trials.radius))
        for batch in batches:
            chunk_ids = np.arange(len(batch)) // CELL_SIZE
            # Results include each neighbour's group, so pass the list ID in that column and search the batch in chunks.
            table = (
                pa.table(batch).drop_columns("group").rename_columns({"cell": "group"})
            )
            all_chunks = to_list_array(
                np.tile(np.unique(chunk_ids), len(trial_ids)),
                np.full(len(trial_ids), chunk_ids[-1] + 1),
            )
            neighbours = CandidateBlock(
                table.append_column("cell", [chunk_ids]), width, distance
            ).nearest_in(queries, all_chunks, k)
            has_k = neighbours.value_lengths().to_numpy() >= k
            kth_distance = neighbours.values.field("distance").to_numpy()[
                neighbours.offsets.to_numpy()[:-1][has_k] + k - 1
            ]
            queries.radius[has_k] = np.minimum(queries.radius[has_k], kth_distance)
            yield from build_partial_results(
                pa.table({"_row": trial_ids}), neighbours
            ).to_batches()

    neighbours_df = df.mapInArrow(search_batches, space.answer_schema).selectExpr(
        "_row AS trial", "inline(neighbours)"
    )
    ranked_df = neighbours_df.selectExpr(
        "trial",
        "key",
        "group AS cell",
        f"row_number() {over(['trial'], 'distance, key')} place",
    )
    return ranked_df.filter(f"place <= {k}").toArrow()


def _count_required_probes(
    directory: InvertedListDirectory,
    trials: Queries,
    trial_keys: pa.ChunkedArray,
    ground_truth: pa.Table,
    distance: Minkowski,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the probe count needed to find each true neighbour, and its trial's masked feature (-1 if none)."""
    ground_truth = ground_truth.filter(
        pc.not_equal(ground_truth["key"], trial_keys.take(ground_truth["trial"]))
    )
    probe_order = directory.nearest_lists(trials, distance, len(directory.n_shelves))
    trial_ids = ground_truth["trial"].to_numpy()
    required_probes = [
        1 + np.argmax(probe_order[trial] == cell)
        for trial, cell in zip(trial_ids, ground_truth["cell"].to_numpy())
    ]
    return np.array(required_probes, int), (
        np.full(len(trial_ids), -1) if trials.needs is None else trials.needs[trial_ids]
    )

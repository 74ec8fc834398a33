"""Exact k-nearest-neighbour search for queries that span many regions, without replicating queries per region.

After searching their home region, queries are serialized into batches and hashed into query groups (``_crowd``), and
the regions are split into partitions. Each side is written once. A task then reads one query group and one region
partition, and emits only candidates that improve on the best distances so far. The number of such pairs is quadratic
in the table size, like the number of comparisons, but the pairs are never materialized.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.arrays import packed, to_list_array, to_matrix, unpack_tables
from riskloom.neighbours.block import CandidateBlock, Queries, padded
from riskloom.neighbours.index import SearchSpace
from riskloom.neighbours.regions import MIN_ROWS_PER_TASK, Regions
from riskloom.session import get_parallelism, choose_task_count

# Batches are assigned to query groups by hash, so each group needs many batches to avoid skew.
PACKS_PER_CROWD = 128
# Candidates read per task, as a multiple of the number it holds in memory at once.
REGIONS_PER_SHELF = 12

_QUERY_BATCH_SCHEMA = "_pack long, queries binary, found binary"


@dataclass(frozen=True)
class RegionScanner:
    """Executor-side search logic.

    A query batch is identified by its first ``_row``. In ``found``, ``place`` is the query's index within its batch.
    """

    space: SearchSpace
    k: int
    slack: float

    def at_home(
        self, region: pa.Table, batch_size: int
    ) -> Callable[[pa.Table], pa.Table]:
        block = CandidateBlock(region, self.space.width, self.space.distance)

        def serialize_batch(queries: pa.Table, neighbours: pa.ListArray) -> dict:
            # Single precision, rounded up, is sufficient for pruning candidates.
            with np.errstate(over="ignore"):
                top_k = np.nextafter(
                    _top_k_distances(neighbours, self.k).astype(np.float32), np.inf
                )
            queries = queries.append_column(
                "_known", to_list_array(top_k.ravel(), np.full(len(top_k), self.k))
            )
            results = _flatten_neighbours(neighbours, np.arange(len(queries)))
            return {
                "_pack": queries["_row"][0].as_py(),
                "queries": packed(queries),
                "found": packed(results),
            }

        def search(queries: pa.Table) -> pa.Table:
            neighbours = block.nearest(
                Queries.read(queries, self.space.width), self.k, self.slack
            )
            slices = (
                slice(start, start + batch_size)
                for start in range(0, len(queries), batch_size)
            )
            return pa.Table.from_pylist(
                [serialize_batch(queries[rows], neighbours[rows]) for rows in slices]
            )

        return search

    def abroad(
        self, record_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        pairs = (
            pair
            for batch in record_batches
            for pair in zip(batch["_crowd"], batch["packs"], batch["region"])
        )
        for _, group in groupby(pairs, lambda pair: pair[0].as_py()):
            _, query_batches, region = next(group)
            query_batches = [
                unpack_tables([payload]) for payload in query_batches.values
            ]
            results = self._improvements(
                pa.concat_tables(query_batches),
                chain([region], (pair[2] for pair in group)),
            )
            yield from _split_results_by_batch(results.sort_by("place"), query_batches)

    def _improvements(
        self, query_group: pa.Table, regions: Iterable[pa.BinaryScalar]
    ) -> pa.Table:
        """Return the candidates in a region partition that are in a query's current top k, including possible ties."""
        top_k = to_matrix(query_group["_known"], self.k)
        home_ids = query_group["_region"].to_numpy()
        queries = Queries.read(query_group, self.space.width)
        queries.radius, results = top_k[:, -1], []
        for region in regions:
            rows, neighbours = self._nearest_in(region, queries, home_ids)
            top_k[rows] = np.sort(
                np.hstack([top_k[rows], _top_k_distances(neighbours, self.k)]), axis=1
            )[:, : self.k]
            candidates = pa.concat_tables(
                [*results, _flatten_neighbours(neighbours, rows)]
            )
            radius = padded(queries.radius, 1)[candidates["place"].to_numpy()]
            results = [candidates.filter(candidates["distance"].to_numpy() <= radius)]
        return results[0]

    def _nearest_in(
        self, pack: pa.BinaryScalar, queries: Queries, home_ids: np.ndarray
    ) -> tuple[np.ndarray, pa.ListArray]:
        """Search one region and return the indices and neighbours of the in-range queries from other regions.

        The region's data is not retained.
        """
        region = unpack_tables([pack])
        region_id = region["_region"][0].as_py()
        block = CandidateBlock(region, self.space.width, self.space.distance)
        del region
        rows = np.flatnonzero(
            block.in_reach(queries, self.slack) & (home_ids != region_id)
        )
        return rows, block.nearest(queries[rows], self.k, self.slack)

    def merged(self, partial_results: pa.Table) -> pa.Table:
        """Merge a batch's partial results into each query's top k neighbours, including possible ties with the k-th."""
        queries = unpack_tables(partial_results["queries"].drop_null()).drop_columns(
            "_known"
        )
        candidates = unpack_tables(partial_results["found"])
        candidates = candidates.sort_by(
            [(name, "ascending") for name in candidates.column_names]
        )
        indices = candidates["place"].to_numpy()
        distances = candidates["distance"].to_numpy()
        kth = (
            np.minimum(
                np.searchsorted(indices, indices) + self.k,
                np.searchsorted(indices, indices, "right"),
            )
            - 1
        )
        in_top_k = distances <= padded(distances[kth], 1)
        top_k = candidates.filter(in_top_k).drop_columns("place")
        neighbours = pa.StructArray.from_arrays(
            [col.combine_chunks() for col in top_k.columns], top_k.column_names
        )
        lengths = np.bincount(indices[in_top_k], minlength=len(queries))
        return queries.append_column("neighbours", to_list_array(neighbours, lengths))


def search_home_regions(
    scanner: RegionScanner, regions: Regions, queries: DataFrame
) -> DataFrame:
    """Search each query's own ``_region`` and return batches of queries and results. Queries must have a ``_row``."""
    batch_size = math.ceil(regions.task_rows / PACKS_PER_CROWD)
    return regions.visit(
        queries, lambda region: scanner.at_home(region, batch_size), _QUERY_BATCH_SCHEMA
    )


def search_all_regions(
    scanner: RegionScanner,
    regions: Regions,
    query_batches: DataFrame,
    n_queries: int,
    schema: StructType,
) -> DataFrame:
    """Return the queries with their ``neighbours`` from all regions, given a checkpoint of ``search_home_regions``."""
    spark = query_batches.sparkSession
    n_region_partitions = math.ceil(
        scanner.space.n_rows / (REGIONS_PER_SHELF * regions.task_rows)
    )
    n_groups = choose_task_count(spark, n_queries, MIN_ROWS_PER_TASK, regions.task_rows)
    if n_groups > get_parallelism(spark):
        n_groups += -n_groups % get_parallelism(spark)

    query_groups = query_batches.selectExpr(
        "queries", f"int(pmod(xxhash64(_pack), {n_groups})) AS _crowd"
    )
    query_groups = query_groups.repartitionById(n_groups, "_crowd").groupBy("_crowd")
    query_groups = query_groups.agg(F.collect_list("queries").alias("packs"))
    pairs = query_groups.crossJoin(
        _partition_regions(regions, n_region_partitions).hint("shuffle_replicate_nl")
    )
    # A query group is paired with a partition's regions in order, so send its queries to Python only with the first.
    pairs = pairs.selectExpr(
        "_crowd", "IF(is_first, packs, array()) AS packs", "region"
    )
    results = pairs.mapInArrow(
        lambda batches: scanner.abroad(batches), _QUERY_BATCH_SCHEMA
    )
    by_batch = query_batches.unionByName(results).repartition(n_groups, "_pack")
    return by_batch.groupBy("_pack").applyInArrow(
        lambda partial_results: scanner.merged(partial_results), schema
    )


def _partition_regions(regions: Regions, n_partitions: int) -> DataFrame:
    """Return one row per ``region`` in ``n_partitions`` partitions, flagging each one's first row as ``is_first``."""
    regions_df = regions.candidates.packs.rows.withColumnRenamed("pack", "region")
    partitioned = regions_df.repartitionById(
        n_partitions, F.expr(f"int(pmod(_region, {n_partitions}))")
    )
    # The lower 33 bits of the ID hold the row number within the partition.
    return partitioned.selectExpr(
        "region", f"monotonically_increasing_id() % {1 << 33} = 0 AS is_first"
    )


def _top_k_distances(neighbours: pa.ListArray, k: int) -> np.ndarray:
    """Return the first k distances for each query, padded with infinity."""
    offsets = neighbours.offsets.to_numpy()
    distances = np.full((len(neighbours), k), np.inf)
    rows, ranks = np.nonzero(np.arange(k) < np.diff(offsets)[:, None])
    distances[rows, ranks] = neighbours.values.field("distance").to_numpy()[
        offsets[rows] + ranks
    ]
    return distances


def _flatten_neighbours(neighbours: pa.ListArray, places: np.ndarray) -> pa.Table:
    query_indices = np.repeat(places, neighbours.value_lengths().to_numpy())
    return pa.Table.from_struct_array(neighbours.flatten()).add_column(
        0, "place", [query_indices]
    )


def _split_results_by_batch(
    found: pa.Table, query_batches: list[pa.Table]
) -> Iterator[pa.RecordBatch]:
    """Split a query group's results, which must be sorted by ``place``, into one row per batch that has results."""
    offsets = np.cumsum([0, *map(len, query_batches)])
    boundaries = np.searchsorted(found["place"].to_numpy(), offsets)
    for batch, offset, start, end in zip(
        query_batches, offsets, boundaries, boundaries[1:]
    ):
        if start < end:
            batch_results = found[start:end].set_column(
                0, "place", pc.subtract(found["place"][start:end], offset)
            )
            batch_id = [batch["_row"][0].as_py()]
            null_queries = pa.nulls(1, pa.binary())
            yield pa.record_batch(
                {
                    "_pack": batch_id,
                    "queries": null_queries,
                    "found": [packed(batch_results)],
                }
            )

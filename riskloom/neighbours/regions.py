"""Spatial partitioning of any number of candidates into task-sized regions.

The top-level split is fitted on a bounded sample and broadcast. Oversized regions are split recursively, with each
further split fitted in a task and stored as a table row. Only the top-level split is ever held outside Spark.

Candidates are shuffled once and written by region, with each region already indexed into cells.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from riskloom.functions import sql
from riskloom.functions.arrays import arrow_batch_udf, broadcast_object, to_matrix
from riskloom.functions.frames import explode_vector, union_all
from riskloom.neighbours.block import build_cell_index
from riskloom.neighbours.cells import Cells, approximate_median
from riskloom.neighbours.index import SearchSpace
from riskloom.operators.lookups import join_lookup
from riskloom.operators.ordering import over
from riskloom.session import get_parallelism, choose_partition_count
from riskloom.sources.buckets import (
    BucketedTable,
    Host,
    PackedTable,
    choose_bucket_count,
)
from riskloom.workspace import (
    materialize,
    new_scratch_folder,
    scratch_checkpoint,
    scratch_scope,
)

SAMPLE_BYTES = 128 << 20
SAMPLES_PER_REGION = 512
MIN_SAMPLES_PER_REGION = 16
REGION_FILL_FACTOR = 0.8
MIN_ROWS_PER_TASK = 128
LOOKUP_ROW_BYTES = 64

# Routes a task's rows through a split. Returns row indices, repeated once per target cell, and the matching cell IDs.
Route = Callable[[pa.Table, Cells], tuple[np.ndarray, np.ndarray]]


@dataclass
class RegionSplits:
    """The ``cells`` of the ``count`` regions that were split further at one level, keyed by ``_region``."""

    table: DataFrame
    count: int


@dataclass
class Regions:
    """Candidates partitioned by ``_region``. The cells of ``first_cut`` are the top-level regions, numbered from 0.

    In an oversized region, duplicate points are first reduced to the ``max_k`` lowest keys per group, since a search
    can never return the others.
    """

    first_cut: Cells
    further_cuts: Sequence[RegionSplits]
    centre: np.ndarray
    task_rows: int
    candidates: PackedTable

    def __post_init__(self):
        # A saved model may store its candidates unpacked, one per row.
        if isinstance(saved := self.candidates, BucketedTable):
            write_args = (
                new_scratch_folder(saved.rows.sparkSession, "regions"),
                saved.column,
                saved.n_buckets,
            )
            self.candidates = PackedTable.write(
                saved.rows, *write_args, lambda region: region, saved.rows.schema
            )

    @classmethod
    def of(cls, candidates: DataFrame, space: SearchSpace) -> "Regions":
        folder = new_scratch_folder(candidates.sparkSession, "regions")
        with scratch_scope(candidates.sparkSession):
            return cls._written(candidates, space, folder)

    @classmethod
    def _written(
        cls, candidates: DataFrame, space: SearchSpace, folder: str
    ) -> "Regions":
        spark = candidates.sparkSession
        n_rows = space.n_rows
        width = space.width
        task_rows = space.task_rows(spark)
        fraction = min(
            1.0,
            SAMPLES_PER_REGION / min(n_rows, task_rows),
            SAMPLE_BYTES / (8 * width * n_rows),
        )
        sample = to_matrix(
            candidates.select("point").sample(fraction, seed=0).toArrow()["point"],
            width,
        )
        cells = _split_into_cells(sample, fraction * task_rows)
        cells_bc = broadcast_object(spark, cells)
        region_udf = arrow_batch_udf(
            lambda points: pa.array(cells_bc.value.locate(to_matrix(points, width))),
            "bigint",
        )
        df = scratch_checkpoint(candidates.withColumn("_region", region_udf("point")))
        cells_bc.destroy()
        boxes = _boxes(df, ["_region"]).toArrow()

        completed_dfs = []
        split_levels = []
        max_size = boxes["size"].to_numpy().max()
        while max_size > task_rows:
            sizes_df = materialize(
                df.groupBy("_region").count().filter(f"count > {task_rows}")
            )
            n_oversized, max_size = sizes_df.selectExpr(
                "count(*)", "coalesce(max(count), 0)"
            ).first()
            if n_oversized:
                flagged_df = _join_region_lookup(df, sizes_df, n_oversized, "key")
                oversized_df = flagged_df.filter("count IS NOT NULL")
                is_deduplicated = bool(completed_dfs)
                completed_dfs.append(flagged_df.filter("count IS NULL").drop("count"))
                if is_deduplicated:
                    splits, flagged_df = _split_oversized_regions(
                        oversized_df, n_oversized, width, task_rows
                    )
                    split_levels.append(splits)
                    completed_dfs.append(flagged_df.filter("is_whole").drop("is_whole"))
                    df = flagged_df.filter("NOT is_whole").drop("is_whole")
                else:
                    df = drop_excess_duplicates(oversized_df.drop("count"), space.max_k)
        packed_table = _write_regions(
            union_all([*completed_dfs, df]),
            space,
            max(cells.count, n_rows // task_rows),
            folder,
        )
        return cls(
            _attach_bounding_boxes(cells, boxes, "_region"),
            split_levels,
            approximate_median(sample),
            task_rows,
            packed_table,
        )

    def descend(self, df: DataFrame, route: Route) -> DataFrame:
        """Route rows, identified by ``_row``, from their top-level ``_region`` to the leaf regions holding candidates."""
        for splits in self.further_cuts:
            flagged_df = _join_region_lookup(
                df,
                splits.table.selectExpr("_region", "true AS _is_cut"),
                splits.count,
                "_row",
            )
            routed_df = _through(
                flagged_df.filter("_is_cut").drop("_is_cut"),
                splits.table,
                route,
                "_row",
                self.task_rows,
            )
            unsplit_df = flagged_df.filter("_is_cut IS NULL").drop("_is_cut")
            df = scratch_checkpoint(
                unsplit_df.unionByName(routed_df.drop("_parent", "_cell"))
            )
        return df

    def visit(
        self, queries: DataFrame, make_searcher: Host, schema: StructType | str
    ) -> DataFrame:
        """Run queries, identified by ``_row``, against their ``_region`` without shuffling its candidates."""
        return self.candidates.visit(
            queries, make_searcher, schema, self.task_rows, "_row"
        )


def _write_regions(
    df: DataFrame, space: SearchSpace, n_regions: int, folder: str
) -> PackedTable:
    n_buckets = choose_bucket_count(df.sparkSession, n_regions)
    width = space.width
    max_k = space.max_k
    schema = StructType([*df.schema, *StructType.fromDDL("cell int, cells binary")])
    return PackedTable.write(
        df,
        folder,
        "_region",
        n_buckets,
        lambda region: build_cell_index(region, width, max_k),
        schema,
    )


def _through(
    df: DataFrame, splits_df: DataFrame, route: Route, key: str, task_rows: int
) -> DataFrame:
    """Route rows to their child regions, each identified by a hash of ``_parent`` and ``_cell``.

    Large regions are salted by ``key`` across several tasks, and the region's split is replicated to each task.
    """
    spark = df.sparkSession
    counts_df = materialize(df.groupBy("_region").count())
    n_regions, n_rows = counts_df.selectExpr(
        "count(*)", "coalesce(sum(count), 0)"
    ).first()
    rows_per_task = min(
        task_rows, max(MIN_ROWS_PER_TASK, math.ceil(n_rows / get_parallelism(spark)))
    )
    task_counts_df = counts_df.selectExpr(
        "_region", f"int(ceil(count / {rows_per_task})) AS _n_tasks"
    )
    n_partitions = choose_partition_count(spark, n_regions + n_rows // rows_per_task)

    def group_by_task(input_df: DataFrame, task_expr: str, spread_by: str):
        joined_df = _join_region_lookup(input_df, task_counts_df, n_regions, spread_by)
        salted_df = joined_df.selectExpr(
            *map(sql.quote, input_df.columns), f"{task_expr} AS _task"
        )
        return salted_df.repartition(n_partitions, "_region", "_task").groupBy(
            "_region", "_task"
        )

    def route_group(rows: pa.Table, split: pa.Table) -> pa.Table:
        indices, cell_ids = route(rows, Cells.from_bytes(split["cells"][0].as_py()))
        return (
            rows.drop_columns("_task")
            .take(indices)
            .append_column("_cell", pa.array(cell_ids, pa.int64()))
        )

    salted_rows = group_by_task(df, f"int(pmod(xxhash64({key}), _n_tasks))", key)
    replicated_splits = group_by_task(
        splits_df, "explode(sequence(0, _n_tasks - 1))", "_region"
    )
    schema = StructType([*df.schema, StructField("_cell", LongType())])
    routed_df = salted_rows.cogroup(replicated_splits).applyInArrow(route_group, schema)
    return routed_df.withColumns(
        {"_parent": F.col("_region"), "_region": F.xxhash64("_region", "_cell")}
    )


def _split_oversized_regions(
    oversized_df: DataFrame, n_oversized: int, width: int, task_rows: int
) -> tuple[RegionSplits, DataFrame]:
    """Split oversized regions and return the splits and reassigned rows. ``is_whole`` flags unsplittable regions."""

    def fit_split(sample: pa.Table) -> pa.Table:
        cells = _split_into_cells(
            to_matrix(sample["point"], width),
            sample["share"][0].as_py() * task_rows,
            must_divide=True,
        )
        return pa.table({"_region": sample["_region"][:1], "cells": [cells.to_bytes()]})

    def assign_cells(rows: pa.Table, cells: Cells) -> tuple[np.ndarray, np.ndarray]:
        return np.arange(len(rows)), cells.locate(to_matrix(rows["point"], width))

    def attach_boxes(boxes: pa.Table, split: pa.Table) -> pa.Table:
        cells = _attach_bounding_boxes(
            Cells.from_bytes(split["cells"][0].as_py()), boxes, "_cell"
        )
        return pa.table(
            {
                "_region": split["_region"],
                "cells": [cells.to_bytes()],
                "is_whole": [cells.count == 1],
            }
        )

    fraction_expr = f"least(1, {SAMPLES_PER_REGION / task_rows}D, {SAMPLE_BYTES / (8 * width)}D / count) AS share"
    uniform = F.shiftrightunsigned(F.xxhash64("key", "_region"), 11) / 2.0**53
    sample_df = oversized_df.selectExpr("*", fraction_expr).filter(
        uniform < F.col("share")
    )
    splits_df = materialize(
        sample_df.groupBy("_region").applyInArrow(
            fit_split, "_region long, cells binary"
        )
    )
    routed_df = scratch_checkpoint(
        _through(oversized_df.drop("count"), splits_df, assign_cells, "key", task_rows)
    )
    cogrouped = (
        _boxes(routed_df, ["_parent", "_cell"])
        .groupBy("_parent")
        .cogroup(splits_df.groupBy("_region"))
    )
    splits_df = materialize(
        cogrouped.applyInArrow(
            attach_boxes, "_region long, cells binary, is_whole boolean"
        )
    )
    flagged_df = join_lookup(
        routed_df,
        splits_df.drop("cells"),
        {"_region": "_parent"},
        n_oversized * LOOKUP_ROW_BYTES,
        "key",
    )
    return RegionSplits(splits_df, n_oversized), flagged_df.drop("_parent", "_cell")


def _join_region_lookup(
    df: DataFrame, lookup_df: DataFrame, n_regions: int, spread_by: str
) -> DataFrame:
    return join_lookup(
        df, lookup_df, {"_region": "_region"}, n_regions * LOOKUP_ROW_BYTES, spread_by
    )


def _split_into_cells(
    sample: np.ndarray, samples_per_task: float, must_divide: bool = False
) -> Cells:
    cell_size = max(MIN_SAMPLES_PER_REGION, int(REGION_FILL_FACTOR * samples_per_task))
    return Cells.around(
        sample, min(cell_size, len(sample) - 1) if must_divide else cell_size
    )


def drop_excess_duplicates(candidates: DataFrame, max_k: int) -> DataFrame:
    """Keep the ``max_k`` lowest keys per point and group, since a search can never return the other duplicates."""
    # Sort by the hash first so that full vectors rarely need to be compared.
    hashed_df = candidates.selectExpr("*", "xxhash64(point) AS _hash")
    ranked_df = hashed_df.selectExpr(
        "*", f"row_number() {over(['_hash', 'point', 'group'], 'key')} AS _copy"
    )
    return materialize(ranked_df.filter(f"_copy <= {max_k}").drop("_hash", "_copy"))


def _boxes(df: DataFrame, group_columns: list[str]) -> DataFrame:
    is_complete = "count(nanvl(value, NULL)) = count(*)"
    return (
        explode_vector(df, "point", group_columns)
        .groupBy(*group_columns, "column_no")
        .agg(
            F.expr(f"IF({is_complete}, min(value), NULL) AS low"),
            F.expr(f"IF({is_complete}, max(value), NULL) AS high"),
            F.expr("count(nanvl(value, NULL)) > 0 AS has_item"),
            F.expr("count(*) AS size"),
        )
    )


def _attach_bounding_boxes(cells: Cells, boxes: pa.Table, cell: str) -> Cells:
    """Set each cell's bounding box to cover all of its candidates."""
    boxes = boxes.sort_by([(cell, "ascending"), ("column_no", "ascending")])
    cells.measure(
        *(
            boxes[name].to_numpy().reshape(cells.count, -1)
            for name in ("low", "high", "has_item")
        )
    )
    return cells

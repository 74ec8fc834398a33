"""Cache the training table as matrix blocks of bounded size, and sum functions over those blocks."""

import math
from collections.abc import Callable, Generator, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import to_matrix
from riskloom.functions.frames import max_partition_rows
from riskloom.session import get_parallelism, choose_task_count
from riskloom.workspace import cached

BLOCK_BYTES = 16 << 20
FEWEST_BLOCK_ROWS = 1_024
PARTITION_BYTES = 128 << 20
# Packed blocks are repartitioned only if a partition would exceed PARTITION_BYTES by this factor.
OVERFILL = 2
# Maximum number of partial sums merged by a single task or collected to the driver.
FAN_IN = 64

# Indicators, flags and counts have low cardinality, so blocks compress several-fold.
_CODEC = "zstd"
_BLOCK_SCHEMA = "signed binary, positive binary, fold binary, shard binary"
_SUM_SCHEMA = "request int, total binary"


@dataclass
class DenseBlock:
    """Rows for one task. ``signed`` holds the features and a 1 for the bias, negated in the rows of class 0.

    ``signed @ weights`` is therefore the log-odds of each row's true class.
    """

    signed: np.ndarray
    positive: np.ndarray
    fold: np.ndarray
    shard: np.ndarray


# An optimiser is a generator that yields a per-block function and receives that function's sum over all blocks.
Request = Callable[[DenseBlock], np.ndarray]
Optimiser = Generator[Request, np.ndarray, None]


@dataclass
class CachedBlocks:
    """A cached table whose record batches are deserialised into blocks by ``unpack``."""

    table: DataFrame
    n_partitions: int
    unpack: Callable[[pa.RecordBatch], Iterator]
    fan_in: int

    def run(self, optimisers: Sequence[Optimiser]) -> None:
        """Run the optimisers to completion, batching their pending requests into one pass per round."""
        results = dict.fromkeys(optimisers)
        while True:
            requests = {}
            for optimiser, result in results.items():
                try:
                    requests[optimiser] = optimiser.send(result)
                except StopIteration:
                    continue
            if not requests:
                return
            results = dict(zip(requests, self.sums(list(requests.values()))))

    def sums(self, requests: Sequence[Request]) -> list[np.ndarray]:
        """Sum each function over all blocks in one Spark job, using tree aggregation if there are many partitions."""
        unpack = self.unpack

        def sum_blocks(batches):
            blocks = (block for batch in batches for block in unpack(batch))
            yield _merge_partial_sums(
                (i, request(block))
                for block in blocks
                for i, request in enumerate(requests)
            )

        def sum_partials(batches):
            yield _merge_partial_sums(
                partial_sum
                for batch in batches
                for partial_sum in _read_partial_sums(batch)
            )

        partials = self.table.mapInArrow(sum_blocks, _SUM_SCHEMA)
        n_partitions = self.n_partitions
        while n_partitions > self.fan_in:
            n_partitions = math.ceil(n_partitions / self.fan_in)
            partials = partials.repartition(n_partitions).mapInArrow(
                sum_partials, _SUM_SCHEMA
            )
        totals = [0.0] * len(requests)
        for request_id, total in partials.collect():
            totals[request_id] = totals[request_id] + np.frombuffer(total)
        return totals


@contextmanager
def training_blocks(
    rows: DataFrame, n_rows: int, width: int, n_shards: int | None
) -> Iterator[CachedBlocks]:
    """Pack rows of ``key``, ``features``, ``label`` and ``fold`` once, into a cache that spills to disk.

    A large table is packed without a shuffle. Rows are hash-partitioned by key only if ``n_shards`` is set, or if the
    table is so small that cores would be idle. Shards never span blocks, and block boundaries don't affect results.
    Vectors can be much wider than the columns used to size input splits; the packed blocks are then repartitioned.
    """
    spark = rows.sparkSession

    def pack_group(group: pa.Table) -> pa.Table:
        order = pc.sort_indices(group, [("shard", "ascending"), ("key", "ascending")])
        return pa.table(_pack(group, width, order.to_numpy()))

    def pack_batches(batches):
        return (_pack(pa.table(batch), width) for batch in batches)

    row_bytes = 8 * (width + 2)
    n_partitions = math.ceil(n_rows * row_bytes / PARTITION_BYTES)
    is_tiny = n_rows < FEWEST_BLOCK_ROWS * get_parallelism(spark)
    if n_shards or (
        n_partitions < get_parallelism(spark)
        and (is_tiny or rows.rdd.getNumPartitions() < get_parallelism(spark))
    ):
        n_blocks = min(
            n_shards or math.inf,
            choose_task_count(
                spark, n_rows, FEWEST_BLOCK_ROWS, BLOCK_BYTES // row_bytes
            ),
        )
        # Arrow would pass all of a task's blocks in a single batch, so use one partition per block.
        n_partitions = n_blocks
        sharded_df = rows.withColumn(
            "shard", F.expr(f"int(pmod(xxhash64(key), {n_shards or n_blocks}))")
        )
        sharded_df = sharded_df.withColumn(
            "block", F.col("shard") % n_blocks
        ).repartitionById(n_partitions, "block")
        blocks = sharded_df.groupBy("block").applyInArrow(pack_group, _BLOCK_SCHEMA)
    else:
        blocks = (
            rows.drop("key")
            .withColumn("shard", F.lit(0))
            .mapInArrow(pack_batches, _BLOCK_SCHEMA)
        )
        if (
            n_partitions > OVERFILL
            and max_partition_rows(rows) * row_bytes > OVERFILL * PARTITION_BYTES
        ):
            blocks = blocks.repartition(n_partitions)
        else:
            n_partitions = rows.rdd.getNumPartitions()
    with cached(blocks):
        yield CachedBlocks(blocks, n_partitions, partial(_unpack, width), FAN_IN)


def _pack(
    rows: pa.Table, width: int, order: np.ndarray | slice = slice(None)
) -> pa.RecordBatch:
    """Serialise the rows in ``order`` as one block, copying each batch into position to allocate only one matrix."""
    positions = np.empty(len(rows), np.int64)
    signed = np.ones((len(rows), width + 1))
    offset = 0
    positions[order] = np.arange(len(rows))
    for vectors in rows["features"].chunks:
        signed[positions[offset : offset + len(vectors)], :width] = to_matrix(
            vectors, width
        )
        offset += len(vectors)
    positive = rows["label"].to_numpy()[order] == 1
    signed *= np.where(positive, 1.0, -1.0)[:, None]
    with pa.CompressedOutputStream(
        compressed := pa.BufferOutputStream(), _CODEC
    ) as stream:
        stream.write(signed)
    int_columns = {
        name: rows[name].to_numpy()[order].astype(np.int32)
        for name in ("fold", "shard")
    }
    binary_columns = {
        name: [array.tobytes()]
        for name, array in {"positive": positive, **int_columns}.items()
    }
    return pa.record_batch(
        {"signed": [compressed.getvalue().to_pybytes()], **binary_columns}
    )


def _unpack(width: int, batch: pa.RecordBatch) -> Iterator[DenseBlock]:
    for signed, positive, *int_columns in zip(*batch.columns):
        positive = np.frombuffer(positive.as_buffer(), bool)
        signed = pa.decompress(
            signed.as_buffer(), 8 * (width + 1) * len(positive), _CODEC
        )
        signed = np.frombuffer(signed).reshape(len(positive), -1)
        yield DenseBlock(
            signed,
            positive,
            *(np.frombuffer(column.as_buffer(), np.int32) for column in int_columns),
        )


def _read_partial_sums(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
    return (
        (request_id.as_py(), np.frombuffer(total.as_buffer()))
        for request_id, total in zip(*batch.columns)
    )


def _merge_partial_sums(
    partial_sums: Iterable[tuple[int, np.ndarray]],
) -> pa.RecordBatch:
    totals = {}
    for request_id, partial_sum in partial_sums:
        totals[request_id] = totals.get(request_id, 0.0) + partial_sum
    packed = pa.array([total.tobytes() for total in totals.values()], pa.binary())
    return pa.record_batch(
        [pa.array(list(totals), pa.int32()), packed], ["request", "total"]
    )

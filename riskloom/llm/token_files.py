"""Token id storage, entropy-coded in independent blocks and sorted by ``doc_id`` ascending.

A folder holds three Parquet tables, so it works on any file system that Spark can write to:

    frequencies   token_id, frequency: the frequency table, computed over all documents and shared by every block
    blocks        whole documents, about a million tokens per block: their ids, lengths and ``riskloom.llm.rans`` bytes
    shards        the token count and global start offset of each block file; written last
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.arrays import arrow_batch_udf, broadcast_object, to_list_array
from riskloom.llm.batches import (
    bounded_slices,
    from_binary_array,
    start_offsets,
    to_binary_array,
)
from riskloom.llm.columns import join_numeric_lookup
from riskloom.llm.rans import PRECISION, FrequencyTable
from riskloom.session import choose_task_count
from riskloom.workspace import new_scratch_folder, scratch_scope

BLOCK_SCHEMA = "shard int, offset long, n_tokens long, doc_ids array<long>, lengths array<long>, block binary"
# Encoded blocks are incompressible, and large enough that the row group size must be checked after every row.
_BLOCK_FILE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
}


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for a folder of entropy-coded token ids."""

    spark: SparkSession
    folder: str

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        ids: Column | str,
        n_ids: int,
        folder: str,
        block_tokens: int = 1 << 20,
        shard_tokens: int = 1 << 24,
    ) -> "TokenFiles":
        """Write each row's ``ids``, an array of integers below ``n_ids``, to a folder with no existing token files.

        A null or empty array is written as an empty document. Documents are never split, so a block can exceed
        ``block_tokens``. Rows with a null ``doc_id`` sort last. Rows with a duplicate ``doc_id`` are all written,
        ordered by a hash of their ids. Empty input produces a folder that reads as empty. Other columns are dropped.
        """
        if not 0 < n_ids <= 1 << PRECISION:
            raise ValueError(
                f"A vocabulary must have between 1 and {1 << PRECISION:,} ids."
            )
        spark = docs.sparkSession
        dtype = "<u2" if n_ids <= 1 << 16 else "<u4"
        with scratch_scope(spark):
            staged_df = _stage_token_ids(docs, ids, n_ids, dtype)
            counts = _count_ids(staged_df, n_ids, dtype)
            freq_table = FrequencyTable.from_counts(counts)
            frequencies = pa.table(
                {
                    "token_id": np.arange(n_ids),
                    "frequency": freq_table.frequencies.astype(np.int64),
                }
            )
            spark.createDataFrame(frequencies).coalesce(1).write.parquet(
                f"{folder}/frequencies"
            )

            sort_keys = [F.asc_nulls_last("doc_id"), "content", "serial"]
            n_shards = choose_task_count(
                spark, int(counts.sum()), block_tokens, shard_tokens
            )
            sorted_df = staged_df.repartitionByRange(
                n_shards, *sort_keys
            ).sortWithinPartitions(*sort_keys)
            freq_broadcast = broadcast_object(spark, freq_table)
            blocks = sorted_df.select(
                F.spark_partition_id().alias("shard"), "doc_id", "packed"
            ).mapInArrow(
                lambda batches: _encode_shard(
                    batches, freq_broadcast.value, dtype, block_tokens
                ),
                BLOCK_SCHEMA,
            )
            blocks.write.options(**_BLOCK_FILE_OPTIONS).parquet(f"{folder}/blocks")

        files = cls(spark, folder)
        shard_sizes = (
            files._table("blocks")
            .groupBy("shard")
            .agg(F.sum("n_tokens").alias("n_tokens"))
        )
        shards = shard_sizes.selectExpr(
            "*", "sum(n_tokens) OVER (ORDER BY shard) - n_tokens AS shard_start"
        )
        shards.write.parquet(f"{folder}/shards")
        return files

    def documents(self, packed: bool = False) -> DataFrame:
        """Decode all blocks in parallel into ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

        ``ids`` is an array, or little-endian 32-bit integers as binary if ``packed`` is set. A corrupt or missing
        block raises an error.
        """
        freq_broadcast = self._frequency_table()

        def decode(batches):
            for batch in batches:
                for start, doc_ids, lengths, block in zip(*batch.columns):
                    ids = freq_broadcast.value.decode(block.as_py())
                    lengths = lengths.values.to_numpy()
                    ids = (
                        to_binary_array(ids.astype("<u4"), lengths)
                        if packed
                        else to_list_array(ids, lengths)
                    )
                    columns = [
                        doc_ids.values,
                        start.as_py() + start_offsets(lengths),
                        lengths,
                        ids,
                    ]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "ids"]
                    )

        schema = f"doc_id long, start long, n_tokens long, ids {'binary' if packed else 'array<int>'}"
        return (
            self._blocks()
            .select("start", "doc_ids", "lengths", "block")
            .mapInArrow(decode, schema)
        )

    def tokens(self, start: int, end: int) -> DataFrame:
        """Decode tokens in ``[start, end)`` from the nearest checkpoints, returning ``start`` and ``ids`` per block."""
        freq_broadcast = self._frequency_table()

        def decode(batches):
            for batch in batches:
                for block_start, block in zip(
                    batch["start"].to_pylist(), batch["block"]
                ):
                    ids = freq_broadcast.value.decode(
                        block.as_py(), max(0, start - block_start), end - block_start
                    )
                    yield pa.record_batch(
                        {
                            "start": [max(start, block_start)],
                            "ids": to_list_array(ids, [len(ids)]),
                        }
                    )

        shards = self._table("shards").filter(
            f"shard_start < {end} AND shard_start + n_tokens > {start}"
        )
        shard_filter = F.col("shard").between(
            *shards.agg(F.min("shard"), F.max("shard")).first()
        )
        blocks = (
            self._blocks()
            .filter(shard_filter)
            .filter(f"start < {end} AND start + n_tokens > {start}")
        )
        return blocks.select("start", "block").mapInArrow(
            decode, "start long, ids array<int>"
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.folder}/{name}")

    def _frequency_table(self) -> Broadcast:
        frequencies = self._table("frequencies").toArrow().sort_by("token_id")
        return broadcast_object(
            self.spark, FrequencyTable(frequencies["frequency"].to_numpy())
        )

    def _blocks(self) -> DataFrame:
        blocks = self._table("blocks")
        shards = self._table("shards")
        n_shards, n_tokens = shards.agg(F.count("*"), F.sum("n_tokens")).first()
        if blocks.agg(F.sum("n_tokens")).first()[0] != n_tokens:
            raise ValueError(
                f"The blocks in {self.folder} don't hold the {n_tokens} tokens that were written."
            )
        joined_df = join_numeric_lookup(
            blocks, shards.drop("n_tokens"), "shard", n_shards, spread_by="offset"
        )
        return joined_df.withColumn("start", F.col("shard_start") + F.col("offset"))


def _stage_token_ids(
    docs: DataFrame, ids: Column | str, n_ids: int, dtype: str
) -> DataFrame:
    """Materialise the ids once, packed as ``dtype``. ``serial`` is a tiebreaker that lets duplicates span shards."""

    def pack_ids(id_lists: pa.ListArray) -> pa.Array:
        values = id_lists.flatten().fill_null(-1).to_numpy()
        if len(values) and not 0 <= values.min() <= values.max() < n_ids:
            raise ValueError(f"Every token id must lie between 0 and {n_ids - 1}.")
        return to_binary_array(
            values.astype(dtype), id_lists.value_lengths().fill_null(0).to_numpy()
        )

    packed = docs.select(
        F.col("doc_id").cast("long"),
        arrow_batch_udf(pack_ids, "binary")(ids).alias("packed"),
    )
    keyed_df = packed.withColumns(
        {"content": F.xxhash64("packed"), "serial": F.monotonically_increasing_id()}
    )
    folder = new_scratch_folder(docs.sparkSession, "tokens")
    keyed_df.write.parquet(folder, compression="zstd")
    return docs.sparkSession.read.parquet(folder)


def _count_ids(staged_df: DataFrame, n_ids: int, dtype: str) -> np.ndarray:
    def count_partition(batches):
        counts = np.zeros(n_ids, np.int64)
        for batch in batches:
            np.add.at(counts, from_binary_array(batch["packed"], dtype)[0], 1)
        yield pa.record_batch(
            {"token_id": np.flatnonzero(counts), "n": counts[counts > 0]}
        )

    partial_counts = staged_df.select("packed").mapInArrow(
        count_partition, "token_id long, n long"
    )
    totals = partial_counts.groupBy("token_id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(n_ids, np.int64)
    counts[totals["token_id"].to_numpy()] = totals["n"].to_numpy()
    return counts


def _encode_shard(
    batches: Iterator[pa.RecordBatch],
    freq_table: FrequencyTable,
    dtype: str,
    block_tokens: int,
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in batches:
        for row_slice in bounded_slices(
            from_binary_array(batch["packed"], dtype)[1], block_tokens
        ):
            ids, lengths = from_binary_array(batch["packed"][row_slice], dtype)
            yield pa.record_batch(
                {
                    "shard": batch["shard"][:1],
                    "offset": [offset],
                    "n_tokens": [len(ids)],
                    "doc_ids": to_list_array(
                        batch["doc_id"][row_slice], [len(lengths)]
                    ),
                    "lengths": to_list_array(lengths, [len(lengths)]),
                    "block": [freq_table.encode(ids)],
                }
            )
            offset += len(ids)

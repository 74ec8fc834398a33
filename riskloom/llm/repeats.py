"""Exact substring deduplication across documents using a depth-limited suffix sort (based on Lee et al. 2022).

Every suffix of every text is considered, and matching compares bytes rather than hashes. Suffixes are partitioned so
that equal windows land in the same bucket, each bucket is radix-sorted by ``riskloom.llm.suffix_sort``, and the
duplicate spans are joined back to their documents. Three optimizations limit shuffle size and skew:

- Suffixes are shuffled as overlapping runs in compressed blocks, at about two bytes per suffix.
- Each task deduplicates its suffixes map-side, so it shuffles only the first copy of a repeated passage.
- Hot keys shared by many distinct windows, such as the key for a row of dashes, are replaced by full-window hashes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import arrow_batch_udf
from riskloom.llm.batches import (
    byte_lengths,
    from_binary_array,
    run_starts,
    text_slices,
    to_binary_array,
)
from riskloom.llm.columns import (
    restore_columns,
    doc_id_sort_key,
    join_numeric_lookup,
    stash_columns,
    text_or_empty,
)
from riskloom.llm.suffix_sort import split_into_runs, settle
from riskloom.operators.lookups import ROW_OVERHEAD_BYTES, join_lookup
from riskloom.session import preferring, choose_task_count
from riskloom.workspace import store

# Approximate amount of text to sample per bucket when detecting hot keys.
SAMPLED_BYTES_PER_BUCKET = 64 << 10
MIN_TASK_BYTES = 256 << 10
BUCKETS_PER_TASK = 4
COMPRESSION_LEVEL = 3
_BLOCK_SCHEMA = "bucket long, is_settled boolean, block binary"
_SPAN_SCHEMA = "id long, variant long, start int, end int"


def remove_duplicate_spans(
    docs: DataFrame,
    min_bytes: int = 50,
    bucket_bytes: int = 4 << 20,
    fan_out: int = 1024,
) -> DataFrame:
    """Remove every span of at least ``min_bytes`` UTF-8 bytes that also occurs in a document with a smaller id.

    Adds ``removed``, the maximal spans as (start, end) byte offsets, and ``kept``, the remaining bytes. Windows are
    matched against the original input and never cross documents. A span may end mid-character, so ``kept`` is binary.

    Nothing is removed from null or too-short texts, and repeats within a single text are retained. Rows that share an
    id are not deduplicated against each other, and null ids sort last. Empty input produces empty output.

    The other parameters affect only the execution plan. Each bucket holds the suffixes of about ``bucket_bytes`` of
    text and uses roughly 20 times that in memory. Each shuffle splits a bucket at most ``fan_out`` ways, so higher
    bucket counts require additional shuffles.
    """
    if min_bytes < 2 or fan_out < 2:
        raise ValueError("min_bytes and fan_out must be at least 2.")
    df = _with_id_and_variant(docs)
    raw_spans = _find_duplicate_spans(
        df.select("id", "variant", "text"), min_bytes, bucket_bytes, fan_out
    )
    # Delete the suffix shuffle files as soon as the spans are materialized, since the join may shuffle the texts next.
    with preferring(
        docs.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        spans = store(_merge_document_spans(raw_spans))
    n_bytes = spans.selectExpr(
        f"coalesce(sum({ROW_OVERHEAD_BYTES} * (2 + size(removed))), 0)"
    ).first()[0]
    df = join_lookup(
        df.drop("text"),
        spans,
        {"id": "id", "variant": "variant"},
        n_bytes,
        spread_by="variant",
    )
    df = restore_columns(
        df.withColumn("removed", F.coalesce("removed", F.array())), "removed"
    )
    return df.withColumn("kept", _remove_spans(F.col("text"), F.col("removed")))


def _find_duplicate_spans(
    texts: DataFrame, depth: int, bucket_bytes: int, fan_out: int
) -> DataFrame:
    n_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_tasks = choose_task_count(
        texts.sparkSession, n_bytes, MIN_TASK_BYTES, BUCKETS_PER_TASK * bucket_bytes
    )
    buckets = _Buckets(depth, BUCKETS_PER_TASK * n_tasks, bucket_bytes)
    # Until the final shuffle, ``group_size`` adjacent buckets share one bucket id, salted across several tasks.
    group_size = 1
    while group_size * fan_out < buckets.count:
        group_size *= fan_out
    blocks = texts.mapInArrow(
        partial(buckets.deal_texts, _hot_keys(texts, n_bytes, buckets), group_size),
        _BLOCK_SCHEMA,
    )
    while group_size > 1:
        blocks = _repartition_blocks(
            blocks, n_tasks, F.col("bucket") + F.pmod(F.xxhash64("block"), group_size)
        )
        group_size //= fan_out
        blocks = blocks.mapInArrow(
            partial(buckets.deal_again, group_size), _BLOCK_SCHEMA
        )
    return _repartition_blocks(blocks, n_tasks, F.col("bucket")).mapInArrow(
        buckets.sort, _SPAN_SCHEMA
    )


def _hot_keys(texts: DataFrame, n_bytes: int, buckets: "_Buckets") -> Broadcast:
    """Broadcast the keys estimated to fill more than a quarter of a bucket (at most about four keys per bucket)."""
    fraction = min(1.0, SAMPLED_BYTES_PER_BUCKET * buckets.count / max(1, n_bytes))
    counts = texts.sample(fraction, seed=0).mapInArrow(
        buckets.count_keys, "key long, n long"
    )
    hot_keys = (
        counts.groupBy("key")
        .agg(F.sum("n").alias("n"))
        .filter(F.col("n") > fraction * buckets.text_bytes / 4)
    )
    return texts.sparkSession.sparkContext.broadcast(
        np.sort(hot_keys.toArrow()["key"].to_numpy().astype(np.uint32))
    )


@dataclass(frozen=True)
class _Buckets:
    """Bucketing parameters and the ``mapInArrow`` functions that process batches of documents or blocks."""

    depth: int
    count: int
    text_bytes: int

    def count_keys(self, batches) -> Iterator[pa.RecordBatch]:
        """Count the suffixes each key would shuffle, after deduplicating so exact copies don't make a key hot."""
        for runs in self._runs(batches, np.empty(0, np.uint32)):
            _, unresolved_runs = settle(runs, self.depth)
            n_windows = byte_lengths(unresolved_runs["text"]) - self.depth + 1
            yield from pa.table(
                {"key": unresolved_runs["key"].cast(pa.int64()), "n": n_windows}
            ).to_batches()

    def deal_texts(
        self, hot_keys: Broadcast, group_size: int, batches
    ) -> Iterator[pa.RecordBatch]:
        for runs in self._runs(batches, hot_keys.value):
            yield from self._deal(runs, group_size)

    def deal_again(self, group_size: int, batches) -> Iterator[pa.RecordBatch]:
        for (bucket, is_settled), chunks in self._loads(batches):
            for table in chunks:
                yield from (
                    [_block(bucket, True, table)]
                    if is_settled
                    else self._deal(table, group_size)
                )

    def sort(self, batches) -> Iterator[pa.RecordBatch]:
        for (_, is_settled), chunks in self._loads(batches):
            unresolved_runs = []
            for table in chunks:
                if not is_settled:
                    table, *unresolved_runs = settle(
                        pa.concat_tables([*unresolved_runs, table]), self.depth
                    )
                yield from table.to_batches()

    def _runs(self, batches, hot_keys: np.ndarray) -> Iterator[pa.Table]:
        """Deduplicate each batch by (id, variant) and yield its runs in size-bounded slices."""
        for batch in batches:
            doc_keys = np.stack(
                [batch["id"].to_numpy(), batch["variant"].to_numpy()], axis=1
            )
            unique_indices = np.unique(doc_keys, axis=0, return_index=True)[1]
            docs = (
                batch
                if len(unique_indices) == len(batch)
                else batch.take(unique_indices)
            )
            for row_slice in text_slices(docs["text"], self.text_bytes):
                if runs := list(split_into_runs(docs[row_slice], self.depth, hot_keys)):
                    yield pa.Table.from_batches(runs)

    def _deal(self, runs: pa.Table, group_size: int) -> Iterator[pa.RecordBatch]:
        """Yield a block of any duplicate spans found within ``runs``, then one block of unresolved runs per bucket."""
        spans, runs = settle(runs, self.depth)
        if len(spans):
            yield _block(
                spans["id"][0].as_py() % self.count // group_size * group_size,
                True,
                spans,
            )
        buckets = runs["key"].to_numpy() % self.count // group_size * group_size
        order = np.argsort(buckets, kind="stable")
        for start, end in pairwise([*run_starts(buckets[order]), len(order)]):
            yield _block(int(buckets[order[start]]), False, runs.take(order[start:end]))

    def _loads(self, batches) -> Iterator[tuple[tuple[int, bool], Iterator[pa.Table]]]:
        """Group blocks by (bucket, is_settled) and deserialize each group in chunks.

        A bucket fits in one chunk unless many tasks sent it the same passages.
        """
        blocks = (
            row
            for batch in batches
            for row in zip(batch[0].to_pylist(), batch[1].to_pylist(), batch[2])
        )
        return (
            (key, self._unpacked(rows))
            for key, rows in groupby(blocks, itemgetter(0, 1))
        )

    def _unpacked(self, rows) -> Iterator[pa.Table]:
        tables, n_bytes = [], 0
        for *_, block in rows:
            tables.append(_deserialize_block(block.as_buffer()))
            n_bytes += tables[-1].get_total_buffer_size()
            if n_bytes > 8 * self.text_bytes:
                yield pa.concat_tables(tables)
                tables, n_bytes = [], 0
        if tables:
            yield pa.concat_tables(tables)


def _with_id_and_variant(docs: DataFrame) -> DataFrame:
    """Add ``id`` and ``variant`` columns. ``variant`` is a text hash that disambiguates duplicate ids, otherwise 0."""
    duplicate_ids = store(
        docs.groupBy(doc_id_sort_key().alias("id")).count().filter("count > 1")
    )
    df = stash_columns(docs, id=doc_id_sort_key(), text=text_or_empty())
    df = join_numeric_lookup(
        df, duplicate_ids, "id", duplicate_ids.count(), spread_by="text"
    )
    return df.withColumn(
        "variant", F.expr("IF(count IS NULL, 0L, xxhash64(text))")
    ).drop("count")


def _block(bucket: int, is_settled: bool, table: pa.Table) -> pa.RecordBatch:
    """Serialize and compress a table of spans or runs into a single-row batch."""
    codec = pa.Codec("zstd", COMPRESSION_LEVEL)
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=codec, use_threads=False)
    if not is_settled:
        # Lengths compress much better than offsets, so store them separately and pack all text into the first row.
        data, lengths = from_binary_array(table["text"].combine_chunks(), "u1")
        packed_text = to_binary_array(data, len(data) * (np.arange(len(table)) == 0))
        lengths = pa.array(lengths.astype(np.min_scalar_type(lengths.max())))
        table = (
            table.drop_columns("text")
            .append_column("text", packed_text)
            .append_column("length", lengths)
        )
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    columns = [pa.array([bucket], pa.int64()), pa.array([is_settled], pa.bool_())]
    block = pa.array([sink.getvalue().to_pybytes()], pa.binary())
    return pa.record_batch([*columns, block], ["bucket", "is_settled", "block"])


def _deserialize_block(block: pa.Buffer) -> pa.Table:
    table = pa.ipc.open_stream(
        block, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
    if "length" not in table.column_names:
        return table
    texts = to_binary_array(
        np.frombuffer(table["text"][0].as_buffer(), np.uint8),
        table["length"].to_numpy(),
    )
    return table.drop_columns(["text", "length"]).append_column("text", texts)


def _repartition_blocks(
    blocks: DataFrame, n_tasks: int, target_bucket: Column
) -> DataFrame:
    partition_id = F.floor(target_bucket / BUCKETS_PER_TASK).cast("int")
    return blocks.repartitionById(n_tasks, partition_id).sortWithinPartitions(
        "bucket", "is_settled"
    )


def _merge_document_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans and collect them into one sorted array per document."""
    window_prefix = "PARTITION BY id, variant ORDER BY start, end ROWS BETWEEN UNBOUNDED PRECEDING AND"
    flagged = spans.selectExpr(
        "*", f"start > max(end) OVER ({window_prefix} 1 PRECEDING) AS after_gap"
    )
    numbered = flagged.selectExpr(
        "*", f"count_if(after_gap) OVER ({window_prefix} CURRENT ROW) AS span_no"
    )
    merged = numbered.groupBy("id", "variant", "span_no").agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
    return merged.groupBy("id", "variant").agg(
        F.expr("sort_array(collect_list(struct(start, end))) AS removed")
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def remove_from_batch(
        texts: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        contents = (content.as_py() or b"" for content in texts.cast(pa.large_binary()))
        remaining = (
            b"".join(
                content[start:end]
                for start, end in zip([0, *gap_starts], [*gap_ends, None])
            )
            for content, gap_ends, gap_starts in zip(
                contents, starts.to_pylist(), ends.to_pylist()
            )
        )
        return pa.array(remaining, pa.binary(), size=len(texts))

    return arrow_batch_udf(remove_from_batch, "binary")(
        text, spans["start"], spans["end"]
    )

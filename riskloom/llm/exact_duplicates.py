"""Exact text deduplication using polynomial fingerprints with byte-level verification.

Texts are hashed in chunks. The first chunk is hashed in the task that reads the row, the remaining chunks are
repartitioned across tasks, and the partial hashes are shifted by offset and summed. Only texts with the same length and
fingerprint are compared, chunk by chunk. The comparison is an aggregation, so duplicate chunks are combined map-side
before the shuffle.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.frames import union_all
from riskloom.llm.batches import from_binary_array, concat_ranges, to_binary_array
from riskloom.llm.columns import (
    get_stashed_columns,
    restore_columns,
    with_columns_no_inline,
    stash_columns,
    text_or_empty,
)
from riskloom.llm.polynomial import PolynomialHash
from riskloom.operators.lookups import ROW_OVERHEAD_BYTES, join_lookup
from riskloom.session import choose_task_count
from riskloom.workspace import store

MIN_TASK_BYTES = 1 << 20
MAX_TASK_BYTES = 128 << 20
# A hash of the raw text distinguishes rows with duplicate or null ids.
_ROW_KEYS = ["id", "tag"]
_FINGERPRINT_KEYS = ["n_bytes", "fingerprint"]


def collapse_white_space(text: Column) -> Column:
    """Replace each run of ASCII whitespace with one space. The pattern skips runs that are already a single space."""
    return F.regexp_replace(
        text, r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+", " "
    )


@dataclass(frozen=True)
class ExactDeduplicator:
    """Deduplicates texts whose UTF-8 bytes are identical after ``normalise``. No other setting affects the groups.

    Null text is treated as empty, and empty texts are duplicates of each other. Texts are never truncated. Each group
    keeps the row with the smallest id, nulls last, and only one copy of that row if it is repeated. Empty input gives
    empty output. Input columns of any name are preserved unless an output column has the same name.
    """

    normalise: Callable[[Column], Column] = collapse_white_space
    chunk_bytes: int = 32 << 10
    polynomial: PolynomialHash = PolynomialHash()

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return every row with its duplicate group, replacing the text with ``n_bytes`` and ``fingerprint``.

        ``kept`` marks each group's retained row, ``keep_id`` is its id, and ``group_size`` is the group's row count.
        """
        return restore_columns(
            self._verdicts(docs), *_FINGERPRINT_KEYS, "keep_id", "group_size", "kept"
        )

    def drop(self, docs: DataFrame) -> DataFrame:
        """Drop duplicates and return the remaining rows unchanged.

        If the duplicate lookup is small enough to broadcast, only rows with the same id and text are shuffled.
        """
        duplicates = self._verdicts(docs.select("doc_id", "text")).filter(
            "group_size > 1"
        )
        keep_flags = duplicates.groupBy(_ROW_KEYS).agg(
            F.bool_or("kept").alias("stays"), (F.count("*") > 1).alias("is_repeated")
        )
        keep_flags = store(keep_flags.filter("is_repeated OR NOT stays"))
        flagged_docs = _join_lookup(_with_row_ids(docs), keep_flags, _ROW_KEYS)
        retained_dfs = [flagged_docs.filter("stays IS NULL")]
        if not keep_flags.filter("stays").isEmpty():
            retained_dfs.append(flagged_docs.filter("stays").dropDuplicates(_ROW_KEYS))
        return restore_columns(union_all(retained_dfs))

    def _verdicts(self, docs: DataFrame) -> DataFrame:
        texts = _with_row_ids(docs).select(*_ROW_KEYS, "text")
        fingerprints = self._fingerprints(docs, texts)
        group_assignments = store(
            _with_duplicate_groups(fingerprints, _FINGERPRINT_KEYS)
        )
        candidates = store(
            group_assignments.filter("group_size > 1")
            .select(*_ROW_KEYS, *_FINGERPRINT_KEYS)
            .distinct()
        )
        chunks = self._chunks(
            _join_lookup(texts, candidates, _ROW_KEYS).filter("fingerprint IS NOT NULL")
        )
        comparisons = chunks.groupBy(*_FINGERPRINT_KEYS, "offset").agg(
            (F.min("chunk") != F.max("chunk")).alias("differs")
        )
        collisions = store(comparisons.filter("differs"))
        if collisions.isEmpty():
            return group_assignments
        return _with_duplicate_groups(
            _join_lookup(
                fingerprints, _resolve_hash_collisions(chunks, collisions), _ROW_KEYS
            ),
            [*_FINGERPRINT_KEYS, "variant"],
        )

    def _fingerprints(self, docs: DataFrame, texts: DataFrame) -> DataFrame:
        """Replace each row's text with its length and fingerprint, and add a unique ``serial``."""
        normalised_docs = with_columns_no_inline(
            _with_row_ids(docs, without="text"), content=self._content()
        )
        head_hash = self.polynomial.contribution(
            F.substring("content", 1, self.chunk_bytes), F.lit(0), self.chunk_bytes
        )
        fingerprint_cols = {
            "n_bytes": F.octet_length("content").cast("long"),
            "fingerprint": head_hash,
            "given_bytes": F.octet_length("text"),
            "serial": F.monotonically_increasing_id(),
        }
        head_hashes = store(
            normalised_docs.withColumns(fingerprint_cols).select(
                *get_stashed_columns(normalised_docs), *_ROW_KEYS, *fingerprint_cols
            )
        )
        multi_chunk_docs = head_hashes.filter(F.col("n_bytes") > self.chunk_bytes)
        tail_bytes, min_raw_bytes = multi_chunk_docs.select(
            F.sum(F.col("n_bytes") - self.chunk_bytes), F.min("given_bytes")
        ).first()
        if not tail_bytes:
            return head_hashes

        chunks = self._chunks(
            texts.filter(F.octet_length("text") >= min_raw_bytes)
        ).filter("offset > 0")
        n_tasks = choose_task_count(
            docs.sparkSession, tail_bytes, MIN_TASK_BYTES, MAX_TASK_BYTES
        )
        chunk_hash = self.polynomial.contribution(
            F.col("chunk"), F.col("offset"), self.chunk_bytes
        )
        partial_hashes = (
            chunks.repartition(n_tasks)
            .select(*_ROW_KEYS, "offset", chunk_hash.alias("added"))
            .distinct()
        )
        tail_hashes = store(
            partial_hashes.groupBy(_ROW_KEYS).agg(
                self.polynomial.total(F.col("added")).alias("tail")
            )
        )
        full_hash = (
            F.col("fingerprint") + F.coalesce("tail", F.lit(0))
        ) % self.polynomial.modulus
        return store(
            _join_lookup(head_hashes, tail_hashes, _ROW_KEYS)
            .withColumn("fingerprint", full_hash)
            .drop("tail")
        )

    def _content(self) -> Column:
        return F.coalesce(self.normalise(F.col("text")), F.lit("")).cast("binary")

    def _chunks(self, texts: DataFrame) -> DataFrame:
        """Explode normalised text into (``offset``, ``chunk``) rows, keeping other columns. Empty text gives no rows."""
        chunk_bytes = self.chunk_bytes

        def split_into_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                data, lengths = from_binary_array(batch["content"], "u1")
                n_chunks = -(-lengths // chunk_bytes)
                row_indices = np.repeat(np.arange(len(batch)), n_chunks)
                offsets = chunk_bytes * concat_ranges(np.zeros_like(n_chunks), n_chunks)
                chunks = to_binary_array(
                    data, np.minimum(lengths[row_indices] - offsets, chunk_bytes)
                )
                exploded = batch.drop_columns("content").take(row_indices)
                yield exploded.append_column("offset", pa.array(offsets)).append_column(
                    "chunk", chunks
                )

        schema = (
            texts.drop("text")
            .selectExpr("*", "0L AS offset", "X'' AS chunk")
            .schema.toNullable()
        )
        return (
            texts.withColumn("content", self._content())
            .drop("text")
            .mapInArrow(split_into_chunks, schema)
        )


def _with_row_ids(docs: DataFrame, without: str | None = None) -> DataFrame:
    keyed_docs = stash_columns(
        docs, id=F.col("doc_id"), tag=F.xxhash64(text_or_empty()), text=text_or_empty()
    )
    cols_to_drop = [
        encoded
        for encoded, name in zip(get_stashed_columns(keyed_docs), docs.columns)
        if name.lower() == without
    ]
    return keyed_docs.drop(*cols_to_drop)


def _join_lookup(df: DataFrame, lookup: DataFrame, join_keys: list[str]) -> DataFrame:
    """Left-join a materialised numeric lookup. Hot keys are salted by partition id, as their rows may be identical."""
    n_bytes = lookup.count() * (ROW_OVERHEAD_BYTES + 8 * len(lookup.columns))
    df_with_partition_id = df.withColumn("split", F.spark_partition_id())
    return join_lookup(
        df_with_partition_id, lookup, dict(zip(join_keys, join_keys)), n_bytes, "split"
    ).drop("split")


def _with_duplicate_groups(fingerprints: DataFrame, group_keys: list[str]) -> DataFrame:
    canonical_row = F.min(F.struct(F.col("id").isNull(), "id", "tag", "serial")).alias(
        "leader"
    )
    groups = (
        fingerprints.groupBy(group_keys)
        .agg(F.count("*").alias("size"), canonical_row)
        .filter("size > 1")
    )
    groups = store(
        groups.selectExpr(
            *group_keys,
            "size",
            "leader.id AS leader_id",
            "leader.serial AS leader_serial",
        )
    )
    return _join_lookup(fingerprints, groups, group_keys).selectExpr(
        *fingerprints.columns,
        "coalesce(leader_id, id) AS keep_id",
        "coalesce(size, 1) AS group_size",
        "coalesce(leader_serial = serial, true) AS kept",
    )


def _resolve_hash_collisions(chunks: DataFrame, collisions: DataFrame) -> DataFrame:
    """Assign a ``variant`` number to each distinct text within a group of colliding fingerprints.

    Each offset where the texts differ has few distinct chunk values. These are indexed, and a text is identified by
    its value indices at all such offsets.
    """
    chunk_keys = [*_FINGERPRINT_KEYS, "offset"]
    differing_chunks = store(
        _join_lookup(chunks, collisions, chunk_keys)
        .filter("differs")
        .select(*_ROW_KEYS, *chunk_keys, "chunk")
        .distinct()
    )
    indexed_chunks = _with_value_index(differing_chunks, chunk_keys, "chunk")
    signatures = indexed_chunks.groupBy(*_ROW_KEYS, *_FINGERPRINT_KEYS).agg(
        F.expr("sort_array(collect_list((offset, number))) AS readings")
    )
    return store(
        _with_value_index(store(signatures), _FINGERPRINT_KEYS, "readings").selectExpr(
            *_ROW_KEYS, "number AS variant"
        )
    )


def _with_value_index(
    df: DataFrame, group_keys: list[str], value_col: str
) -> DataFrame:
    """Add ``number``, the dense rank of ``value_col`` within each group. Values are never broadcast."""
    join_keys = [*group_keys, value_col]
    window = Window.partitionBy(group_keys).orderBy(value_col)
    value_ranks = (
        df.select(join_keys).distinct().withColumn("number", F.rank().over(window))
    )
    return join_lookup(
        df, value_ranks, dict(zip(join_keys, join_keys)), n_bytes=2**63, spread_by="id"
    )

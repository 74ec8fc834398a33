"""Near-duplicate document detection using SimHash (Charikar 2002).

Documents are linked when their fingerprints are within a small Hamming distance, and each connected component forms a
group. Exact duplicates share a fingerprint, so they collapse to one row before the search in ``riskloom.llm.pivots``.
"""

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.arrays import arrow_batch_udf
from riskloom.llm.columns import (
    get_stashed_columns,
    restore_columns,
    doc_id_sort_key,
    join_numeric_lookup,
    stash_columns,
    text_or_empty,
)
from riskloom.llm.components import find_connected_components
from riskloom.llm.pivots import find_near_duplicate_edges
from riskloom.operators.lookups import ROW_OVERHEAD_BYTES, join_lookup_on_columns
from riskloom.workspace import store

SEED = 42


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a 64-bit SimHash as a long. Each bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and repeated shingles count each time. A text
    with fewer than ``shingle_words`` words forms one shingle. Null or blank texts have fingerprint 0.
    """

    def fingerprint_text(content: bytes) -> int:
        words = content.lower().split()
        shingles = map(
            b" ".join,
            zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64
        )
        bit_counts = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint32)
        )
        return np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                fingerprint_text(value.as_py() or b"")
                for value in texts.cast(pa.large_binary())
            ],
            pa.int64(),
        )

    return arrow_batch_udf(fingerprint_batch, "long")(text)


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the group) for every input row.

    Null or blank texts have fingerprint 0 and are linked like any others. Duplicate rows and rows that share an id
    each produce an output row. ``component_id`` is null only if every id in the group is null. Texts are never
    truncated, other columns are ignored, and empty input produces empty output.
    """
    fingerprints = store(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    clusters, n_distinct = _cluster_fingerprints(
        fingerprints, F.col("doc_id"), max_distance
    )
    component_ids = clusters.groupBy("root").agg(F.min("first").alias("component_id"))
    labeled = join_numeric_lookup(
        clusters, component_ids, "root", n_distinct, spread_by="fingerprint"
    )
    return join_numeric_lookup(
        fingerprints,
        labeled.select("fingerprint", "component_id"),
        "fingerprint",
        n_distinct,
        "doc_id",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the smallest id is kept, with null ids sorting last. Ties are broken by a hash of the text, then by a
    hash of the whole row. Empty input produces empty output. As long as the list of dropped rows is small enough to
    broadcast, text is shuffled only for rows with a duplicate id and text.
    """
    key_exprs = {"id": doc_id_sort_key(), "content": F.xxhash64(text_or_empty())}
    fingerprints = store(
        docs.select(*key_exprs.values(), simhash("text", shingle_words)).toDF(
            *key_exprs, "fingerprint"
        )
    )
    clusters, _ = _cluster_fingerprints(
        fingerprints, F.struct(*key_exprs), max_distance
    )
    keys = list(key_exprs)
    df = stash_columns(docs, **key_exprs)
    representatives = (
        clusters.groupBy("root")
        .agg(F.min("first").alias("first"))
        .selectExpr("first.*", "true AS stays")
    )
    dedup_lookup = (
        fingerprints.groupBy(keys)
        .agg(F.count("*").alias("n_rows"))
        .join(representatives.hint("merge"), keys, "left")
    )
    dedup_lookup = store(dedup_lookup.filter("stays IS NULL OR n_rows > 1"))
    n_entries, n_tied_keys = dedup_lookup.selectExpr("count(*)", "count(stays)").first()
    entry_bytes = ROW_OVERHEAD_BYTES + 8 * len(dedup_lookup.columns)
    unique_rows = restore_columns(
        join_lookup_on_columns(df, dedup_lookup, keys, n_entries * entry_bytes).filter(
            "n_rows IS NULL"
        )
    )
    if not n_tied_keys:
        return unique_rows
    # Copies of a representative row are deduplicated within each task before the shuffle.
    tied_rows = join_lookup_on_columns(
        df, dedup_lookup.filter("stays"), keys, n_tied_keys * entry_bytes
    ).filter("stays")
    row_number = F.row_number().over(
        Window.partitionBy(keys).orderBy(
            F.xxhash64(F.struct(get_stashed_columns(df)).cast("string"))
        )
    )
    return unique_rows.union(
        restore_columns(tied_rows.withColumn("place", row_number).filter("place = 1"))
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, key: Column, max_distance: int
) -> tuple[DataFrame, int]:
    """Cluster the distinct fingerprints into connected components.

    Returns one row per ``fingerprint`` with its minimum key (``first``) and component ``root``, plus the row count.
    """
    nodes = store(fingerprints.groupBy("fingerprint").agg(F.min(key).alias("first")))
    roots = find_connected_components(
        find_near_duplicate_edges(nodes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    with_roots = join_numeric_lookup(
        nodes, roots, "fingerprint", roots.count(), spread_by="fingerprint"
    )
    return (
        with_roots.withColumn("root", F.coalesce("root", "fingerprint")),
        nodes.count(),
    )

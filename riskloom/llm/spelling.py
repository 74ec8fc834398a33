"""Group rare spelling variants under a more frequent word at edit distance 1.

Neighbors (words one edit apart) are found with asymmetric signatures (Qin et al., 2011). The shorter word of a pair is
split into two disjoint chunks, and a single edit can affect only one of them. The other must match a positional q-gram
of the longer word, shifted by at most one position. Joining chunks to q-grams therefore yields candidate pairs, which
are then verified.

A chunk shared by many words, such as a common suffix, creates an oversized bucket. Instead of joining that bucket
directly, the shared substring is removed from both sides, which keeps neighbors within one edit, and the remainder is
split into chunks and q-grams again. The candidate count thus scales with the number of words, with no missed matches.
"""

import string
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.frames import union_all
from riskloom.llm.columns import join_numeric_lookup, text_or_empty
from riskloom.operators.lookups import ROW_OVERHEAD_BYTES, join_lookup
from riskloom.workspace import store

LETTER_RUN = r"[A-Za-zÀ-ÿ]+"


def word_occurrences(docs: DataFrame, pattern: str = LETTER_RUN) -> DataFrame:
    """Lowercase ASCII letters and return ``doc_id`` and ``word`` for every regex match. Null texts yield no rows."""
    lowercased = F.translate(
        text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
    )
    return docs.select(
        "doc_id",
        F.explode(F.regexp_extract_all(lowercased, F.lit(pattern), 0)).alias("word"),
    )


@dataclass(frozen=True)
class SpellingVariants:
    """Finds spelling variants among words with at least ``min_length`` code points and ``min_count`` occurrences.

    A word is a variant of a neighbor that is at least ``dominance`` times as frequent. ``bucket_pairs`` is the
    candidate pair count above which a bucket is split again; it does not affect the results.
    """

    min_length: int = 5
    min_count: int = 3
    dominance: float = 2
    bucket_pairs: int = 4096

    def __post_init__(self):
        if self.dominance <= 1 or self.min_length < 1:
            raise ValueError(
                "The dominance must exceed 1, and a word must have a code point."
            )

    def group(self, occurrences: DataFrame) -> DataFrame:
        """Aggregate ``word`` occurrences into one row per word, with its canonical spelling.

        ``n`` is the word's count and ``n_near`` its number of neighbors. ``form`` is the most frequent neighbor (ties
        broken by code-point order) if it meets the ``dominance`` threshold, and ``form_n`` is its count. ``root`` is
        the end of the chain of ``form`` links, or the word itself if it has no ``form``.

        Null words, empty words and all other columns are ignored. Duplicate rows count as additional occurrences.
        Words are never truncated for comparison. Empty input produces empty output.
        """
        counts = occurrences.groupBy("word").agg(F.count("*").alias("n"))
        words = store(
            counts.filter(
                (F.length("word") >= self.min_length) & (F.col("n") >= self.min_count)
            )
        )
        both_directions = "array((word, n, other, other_n), (other AS word, other_n AS n, word AS other, n AS other_n))"
        edges = self.near_pairs(words).selectExpr(f"inline({both_directions})")
        top_neighbor = F.expr("min((-other_n AS n, other)) AS top")
        neighbor_stats = edges.groupBy("word", "n").agg(
            F.count("*").alias("n_near"), top_neighbor
        )
        is_dominant = -F.col("top.n") >= self.dominance * F.col("n")
        form_columns = {
            "form": F.when(is_dominant, F.col("top.other")),
            "form_n": F.when(is_dominant, -F.col("top.n")),
        }
        forms = store(
            neighbor_stats.withColumns(form_columns).select(
                "word", "n_near", *form_columns
            )
        )
        roots = _resolve_roots(
            forms.filter("form IS NOT NULL").selectExpr("word", "form AS root")
        )
        joined = words.join(forms.hint("merge"), "word", "left").join(
            roots.hint("merge"), "word", "left"
        )
        return joined.selectExpr(
            "word",
            "form",
            "coalesce(root, word) AS root",
            "n",
            "coalesce(n_near, 0) AS n_near",
            "form_n",
        )

    def near_pairs(self, words: DataFrame) -> DataFrame:
        """Return all pairs one insertion or substitution apart, given distinct words and their counts ``n``.

        ``word`` is the shorter word, or the lexicographically smaller one if the lengths are equal. ``other`` and
        ``other_n`` are the second word and its count.
        """
        # ``size`` is the length of the chunked side. Each word emits q-grams for words of equal length and one shorter.
        roles = "stack(3, true, 0, false, 0, false, 1) AS (is_chunked, excess)"
        pending = words.selectExpr("word", "n", "word AS rest", "0L AS bucket", roles)
        pending = pending.withColumn("size", F.length("word") - F.col("excess"))
        pairs = []
        while True:
            signatures = _build_blocking_keys(pending)
            oversized_buckets = store(self._crowded(signatures))
            n_oversized, n_to_split = oversized_buckets.selectExpr(
                "count(*)", "count_if(has_pairs)"
            ).first()
            flagged = join_numeric_lookup(
                signatures, oversized_buckets, "bucket", n_oversized, spread_by="word"
            )
            pairs.append(_verified(flagged.filter("has_pairs IS NULL")))
            if not n_to_split:
                return union_all(pairs).distinct()
            pending = store(flagged.filter("has_pairs").drop("has_pairs"))

    def _crowded(self, signed: DataFrame) -> DataFrame:
        """Return the buckets that are too large to join directly.

        Buckets whose remainders are too short to split are excluded; their size is bounded by the alphabet.
        """
        side_counts = F.expr("double(count_if(is_chunked)) AS n_chunks"), F.expr(
            "count_if(NOT is_chunked) AS n_grams"
        )
        bucket_sizes = signed.filter("size > 1").groupBy("bucket").agg(*side_counts)
        oversized_buckets = bucket_sizes.filter(
            f"greatest(n_chunks * n_grams, n_chunks, n_grams) > {self.bucket_pairs}"
        )
        return oversized_buckets.selectExpr(
            "bucket", "n_chunks * n_grams > 0 AS has_pairs"
        )


def _build_blocking_keys(df: DataFrame) -> DataFrame:
    """Explode each row into its two chunks or its q-grams, hashing each into ``bucket`` and removing it from ``rest``.

    Only q-grams within one position of a chunk can match it, so only those are emitted. The length difference narrows
    this further: a substitution causes no shift, and an insertion shifts only to the right.
    """
    halves = "stack(2, 0, size >> 1, size >> 1, size - (size >> 1)) AS (start, width)"
    with_offsets = df.selectExpr("*", halves).selectExpr(
        "*", "explode(sequence(start, start + excess)) AS at"
    )
    return with_offsets.selectExpr(
        "word",
        "n",
        "is_chunked",
        "excess",
        "xxhash64(bucket, size, start, substring(rest, at + 1, width)) AS bucket",
        "concat(left(rest, at), substring(rest, at + width + 1)) AS rest",
        "size - width AS size",
    )


def _verified(signed: DataFrame) -> DataFrame:
    chunks = signed.filter("is_chunked").select("bucket", "word", "n")
    qgrams = signed.filter("NOT is_chunked").selectExpr(
        "bucket", "excess", "word AS other", "n AS other_n"
    )
    candidates = chunks.join(qgrams.hint("merge"), "bucket")
    matches = candidates.filter(
        "IF(excess = 1 OR word < other, levenshtein(word, other, 1) = 1, false)"
    )
    return matches.select("word", "n", "other", "other_n")


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Resolve each word's ``root`` by pointer jumping, which doubles the distance covered on each iteration."""
    while True:
        n_bytes = edges.selectExpr(
            f"sum({ROW_OVERHEAD_BYTES} + octet_length(word) + octet_length(root))"
        ).first()[0]
        next_hops = edges.selectExpr("word AS passed", "root AS further")
        joined = store(
            join_lookup(
                edges, next_hops, {"passed": "root"}, n_bytes or 0, spread_by="word"
            )
        )
        if joined.filter("further IS NOT NULL").isEmpty():
            return edges
        edges = joined.selectExpr("word", "coalesce(further, root) AS root")

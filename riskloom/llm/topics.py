"""Topic clustering for an unlabelled corpus: spherical k-means on hashed TF-IDF vectors (Dhillon and Modha 2001).

Language and length dominate the variance and would otherwise determine the clusters. Each vector is therefore centred
on the mean of its stratum: texts in the same language with a similar distinct word count. The texts are read once, and
later passes read the stored term counts and shuffle only partial sums. All sums are over integers, so the topics don't
depend on how the rows are partitioned.
"""

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import arrow_batch_udf
from riskloom.llm.batches import (
    byte_lengths,
    from_binary_array,
    start_offsets,
    text_slices,
    to_binary_array,
)
from riskloom.workspace import scratch_scope, store

# Fixed-point norm of a unit vector, chosen so that a dot product fits in 32 bits.
FIXED_POINT_SCALE = 1 << 15
# Quantisation steps per unit of log frequency, chosen so that any log term frequency fits in a byte.
LOG_STEPS = 10
TERM_DTYPE = np.dtype([("bucket", "<u2"), ("frequency", "u1")])
SEEDS_PER_TOPIC = 8
SEED_PASSES = 3


@dataclass(frozen=True)
class SparseVectors:
    """Non-empty sparse row vectors, each with its stratum index."""

    buckets: np.ndarray
    weights: np.ndarray
    lengths: np.ndarray
    strata: np.ndarray

    def dot(self, dense: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with each row of ``dense``."""
        starts = start_offsets(self.lengths)
        return np.stack(
            [
                np.add.reduceat(row[self.buckets] * self.weights, starts)
                for row in dense
            ],
            axis=1,
        )

    def sums(self, groups: np.ndarray, n_groups: int, width: int) -> np.ndarray:
        """Sum the rows by group into a dense matrix."""
        flat_indices = np.repeat(groups * width, self.lengths) + self.buckets
        return (
            np.bincount(flat_indices, self.weights, n_groups * width)
            .astype(np.int64)
            .reshape(n_groups, width)
        )


@dataclass(frozen=True)
class TopicModel:
    """Topic model. ``means`` has a row per log2 length bin for each of ``languages``, then for other or null ones."""

    inverse_frequencies: np.ndarray
    languages: Sequence[str]
    means: np.ndarray
    centroids: np.ndarray

    def topic(self, text: Column, lang: Column) -> Column:
        """Return the topic id of each full text, without a shuffle. Texts that are null or have no words get 0."""

        def predict_batch(texts: pa.Array, langs: pa.Array) -> pa.Array:
            terms = _terms(texts, len(self.inverse_frequencies))
            topics = np.zeros(len(texts), np.int32)
            non_empty = np.flatnonzero(byte_lengths(terms))
            if len(non_empty):
                topics[non_empty] = self.nearest(
                    self.vectors(terms.take(non_empty), langs.take(non_empty))
                )
            return pa.array(topics)

        return arrow_batch_udf(predict_batch, "int")(text, lang.cast("string"))

    def vectors(self, terms: pa.Array, langs: pa.Array) -> SparseVectors:
        records, lengths = _unpacked(terms)
        buckets = records["bucket"].astype(np.intp)
        weights = records["frequency"] * self.inverse_frequencies[buckets]
        scales = FIXED_POINT_SCALE / np.sqrt(
            np.add.reduceat(weights * weights, start_offsets(lengths))
        )
        lang_ids = pc.index_in(langs, pa.array(self.languages, langs.type)).fill_null(
            len(self.languages)
        )
        strata = lang_ids.to_numpy() * len(
            self.inverse_frequencies
        ).bit_length() + np.log2(lengths).astype(np.intp)
        return SparseVectors(
            buckets,
            (weights * np.repeat(scales, lengths)).astype(np.int32),
            lengths,
            strata,
        )

    def nearest(self, vectors: SparseVectors) -> np.ndarray:
        """Return the index of each vector's nearest centroid, breaking ties by lowest index."""
        return (
            vectors.dot(self.centroids)
            - (self.means @ self.centroids.T)[vectors.strata]
        ).argmax(axis=1)

    def topic_sums(self, vectors: SparseVectors) -> np.ndarray:
        """Sum the vectors assigned to each topic, centred on their stratum means."""
        topics = self.nearest(vectors)
        counts = np.zeros((len(self.centroids), len(self.means)), np.int64)
        np.add.at(counts, (topics, vectors.strata), 1)
        return vectors.sums(topics, *self.centroids.shape) - counts @ self.means

    def towards(self, sums: np.ndarray) -> "TopicModel":
        """Return a copy of the model whose centroids are the normalised rows of ``sums``."""
        norms = np.maximum(1, np.linalg.norm(sums, axis=1, keepdims=True))
        return replace(
            self, centroids=(sums / norms * FIXED_POINT_SCALE).astype(np.int32)
        )


@dataclass(frozen=True)
class TopicClustering:
    """Fits a ``TopicModel`` on words hashed into ``n_buckets``.

    The ``n_languages`` most frequent languages get their own strata; the rest are pooled. Frequencies, means and all
    ``n_passes`` of k-means use every document. Only the initial centroids use a sample, of at most ``seed_docs``.
    """

    n_topics: int = 8
    n_buckets: int = 4096
    n_languages: int = 31
    n_passes: int = 3
    seed_docs: int = 1024

    def __post_init__(self):
        if (
            min(self.n_topics, self.n_buckets, self.seed_docs) < 1
            or self.n_buckets > 1 << 16
        ):
            raise ValueError(
                "There must be a topic, a seed document, and from 1 to 65,536 buckets."
            )

    def fit(self, docs: DataFrame) -> TopicModel:
        """Fit a model on ``doc_id``, ``text`` and ``lang``; other columns are ignored.

        Texts are not truncated and rows are not deduplicated. Texts that are null or have no words are skipped.
        If no rows remain, the model assigns every text to topic 0.
        """
        width = self.n_buckets
        terms = arrow_batch_udf(lambda texts: _terms(texts, width), "binary")(
            "text"
        ).alias("terms")
        terms_df = docs.select(
            terms,
            F.col("lang").cast("string"),
            F.xxhash64("doc_id", "text").alias("draw"),
        )
        with scratch_scope(docs.sparkSession):
            terms_df = store(terms_df.filter("octet_length(terms) > 0"))
            sample = terms_df.orderBy("draw", "lang").limit(self.seed_docs).toArrow()
            if not sample.num_rows:
                return TopicModel(
                    np.ones(width),
                    [],
                    np.zeros((width.bit_length(), width)),
                    np.zeros((1, width)),
                )
            model = self._seeded(self._weighting(terms_df), sample)
            for _ in range(self.n_passes):
                model = _update_centroids(model, terms_df)
            return model

    def _weighting(self, df: DataFrame) -> TopicModel:
        """Build a model with the corpus IDF weights and stratum means, but no centroids yet."""
        lang_counts = df.filter("lang IS NOT NULL").groupBy("lang").count()
        languages = [
            row.lang
            for row in lang_counts.orderBy(F.desc("count"), "lang").take(
                self.n_languages
            )
        ]
        width = self.n_buckets
        n_docs = df.count()
        n_strata = (len(languages) + 1) * self.n_buckets.bit_length()
        doc_freqs = _sum_arrays(
            df,
            (width,),
            lambda terms, _: np.bincount(
                _unpacked(terms)[0]["bucket"], minlength=width
            ),
        )
        inverse_frequencies = 1 + np.floor(
            LOG_STEPS * np.log((n_docs + 1) / (doc_freqs + 1))
        )
        model = TopicModel(inverse_frequencies, languages, np.empty(0), np.empty(0))

        def aggregate_strata(terms: pa.Array, langs: pa.Array) -> np.ndarray:
            vectors = model.vectors(terms, langs)
            stratum_sizes = np.bincount(vectors.strata, minlength=n_strata)
            return np.column_stack(
                [vectors.sums(vectors.strata, n_strata, width), stratum_sizes]
            )

        totals = _sum_arrays(df, (n_strata, width + 1), aggregate_strata)
        return replace(
            model,
            means=(totals[:, :-1] // np.maximum(1, totals[:, -1:])).astype(np.uint16),
        )

    def _seeded(self, model: TopicModel, sample: pa.Table) -> TopicModel:
        """Initialise centroids: over-cluster the sample so no topic is missed, then merge the lowest-cost pairs."""
        vectors = model.vectors(
            sample["terms"].combine_chunks(), sample["lang"].combine_chunks()
        )
        n_seeds = min(sample.num_rows, SEEDS_PER_TOPIC * self.n_topics)
        seeds = vectors.sums(
            np.minimum(np.arange(sample.num_rows), n_seeds), n_seeds + 1, self.n_buckets
        )
        sums = seeds[:n_seeds] - model.means[vectors.strata[:n_seeds]]
        for _ in range(SEED_PASSES):
            sums = model.towards(sums).topic_sums(vectors).astype(np.float64)
        while len(sums) > self.n_topics:
            gram = sums @ sums.T
            sq_norms = gram.diagonal()
            norms = np.sqrt(gram.diagonal())
            costs = np.add.outer(norms, norms) - np.sqrt(
                np.maximum(0, np.add.outer(sq_norms, sq_norms) + 2 * gram)
            )
            np.fill_diagonal(costs, np.inf)
            target, source = np.unravel_index(costs.argmin(), costs.shape)
            sums[target] += sums[source]
            sums = np.delete(sums, source, axis=0)
        return model.towards(sums)


def _update_centroids(model: TopicModel, df: DataFrame) -> TopicModel:
    sums = _sum_arrays(
        df,
        model.centroids.shape,
        lambda terms, langs: model.topic_sums(model.vectors(terms, langs)),
    )
    return model.towards(sums)


def _sum_arrays(
    df: DataFrame,
    shape: tuple[int, ...],
    batch_fn: Callable[[pa.Array, pa.Array], np.ndarray],
) -> np.ndarray:
    """Sum the integer arrays of ``shape`` that ``batch_fn`` returns over all rows. Each task emits one partial sum."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, np.int64)
        for batch in batches:
            for row_slice in text_slices(batch["terms"]):
                total += batch_fn(*batch[row_slice].columns)
        flat_indices = np.flatnonzero(total)
        yield pa.record_batch(
            [flat_indices, total.ravel()[flat_indices]], ["cell", "total"]
        )

    totals = df.select("terms", "lang").mapInArrow(
        sum_partition, "cell long, total long"
    )
    flat_indices, totals = totals.groupBy("cell").sum("total").toArrow().columns
    result = np.zeros(shape, np.int64)
    result.flat[flat_indices.to_numpy()] = totals.to_numpy()
    return result


def _terms(texts: pa.Array, n_buckets: int) -> pa.Array:
    """Hash each text's words into one ``TERM_DTYPE`` record per used bucket, ignoring case and outer punctuation."""
    texts = texts.fill_null("")
    chunks = [np.empty(0, TERM_DTYPE)]
    lengths = [np.empty(0, np.int64)]
    for row_slice in text_slices(texts):
        words = pc.ascii_split_whitespace(texts[row_slice])
        encoded = words.flatten().dictionary_encode()
        normalised = pc.utf8_lower(
            pc.ascii_trim(encoded.dictionary, string.punctuation)
        ).cast(pa.large_binary())
        hashes = np.fromiter(
            map(xxhash.xxh32_intdigest, normalised.to_numpy(zero_copy_only=False)),
            np.int64,
        )
        word_ids = encoded.indices.to_numpy()
        is_word = byte_lengths(normalised) > 0
        keys = (
            words.value_parent_indices().to_numpy() * n_buckets
            + (hashes % n_buckets)[word_ids]
        )
        keys, counts = np.unique(keys[is_word[word_ids]], return_counts=True)
        chunks.append(np.empty(len(keys), TERM_DTYPE))
        chunks[-1]["bucket"], chunks[-1]["frequency"] = keys % n_buckets, np.rint(
            LOG_STEPS * (1 + np.log(counts))
        )
        lengths.append(np.bincount(keys // n_buckets, minlength=len(words)))
    return to_binary_array(
        np.concatenate(chunks).view(np.uint8),
        TERM_DTYPE.itemsize * np.concatenate(lengths),
    )


def _unpacked(terms: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, lengths = from_binary_array(terms, "u1")
    return data.view(TERM_DTYPE), lengths // TERM_DTYPE.itemsize

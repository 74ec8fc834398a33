"""Score texts with a log-bilinear language model and an add-one smoothed unigram baseline.

Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end-of-text token. The network predicts a
symbol: each frequent token has its own, and rarer words are hashed into shared classes by suffix. A symbol's
probability is split among its tokens by their smoothed counts, so the model is normalised for any vocabulary size.

Counting and training both use every token. Documents are hash-partitioned into shards that train independently, with
periodic parameter averaging. The counts stay in a DataFrame: only the most frequent are broadcast, the rest are joined.
"""

import hashlib
import json
import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.arrays import broadcast_object, to_list_array
from riskloom.functions.frames import create_local_df
from riskloom.llm.batches import (
    byte_lengths,
    from_binary_array,
    split_words,
    start_offsets,
    segment_sums,
    text_slices,
    to_binary_array,
)
from riskloom.llm.columns import text_or_empty
from riskloom.llm.log_bilinear import ContrastiveTrainer, LogBilinear
from riskloom.operators.lookups import ROW_OVERHEAD_BYTES, join_lookup
from riskloom.workspace import store

END = ""
# Longer tokens are broadcast as a space followed by their digest, which cannot collide with a real token.
MAX_UNHASHED_TOKEN_LENGTH = 64
# Each shard is shuffled and trained in chunks of whole documents. A chunk ends once it reaches this many tokens.
TRAIN_CHUNK_SIZE = 500_000
_SCORED_SCHEMA = "doc_id long, n_tokens long, n_known long, log_counts double, log_rest double, tail array<string>"


@dataclass(frozen=True)
class LanguageModelConfig:
    """Network and training hyperparameters. Documents are split into ``n_averagings`` parts, one per training round.

    Each part is further split into shards of about ``shard_tokens`` tokens.
    """

    frequent_words: int = 1024
    word_classes: int = 256
    context_size: int = 2
    dimensions: int = 16
    n_noise: int = 16
    batch_size: int = 2048
    learning_rate: float = 0.1
    n_averagings: int = 3
    seed: int = 0
    shard_tokens: int = 2_000_000
    # Maximum number of token counts to broadcast. Affects only the query plan.
    broadcast_tokens: int = 250_000


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` holds each ``token``, its ``word_class`` and count ``n``, totalling ``n_tokens``."""

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    n_bytes: int
    network: "_Network"

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: LanguageModelConfig = LanguageModelConfig()
    ) -> "LanguageModel":
        """Fit the model on the ``text`` column, including duplicate rows. Empty input gives an untrained model.

        The counts are exact. The weights depend on the rows and the settings, not on how the input is partitioned.
        """
        texts = docs.select("doc_id", text_or_empty().alias("text"))
        counts = texts.select("text").mapInArrow(
            partial(_count_tokens, settings.word_classes),
            "token string, word_class long, n long",
        )
        model = cls._untrained(
            store(counts.groupBy("token", "word_class").agg(F.sum("n").alias("n"))),
            settings,
        )
        hashed_texts = texts.select(
            F.xxhash64(F.lit(settings.seed), "doc_id", "text").alias("draw"), "text"
        )
        n_shards = max(
            1, math.ceil(model.n_tokens / settings.n_averagings / settings.shard_tokens)
        )
        for part in range(settings.n_averagings):
            part_texts = hashed_texts.filter(
                F.pmod("draw", settings.n_averagings) == part
            )
            model.network.model = _train_and_average(
                model.network, part_texts, part, n_shards
            )
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        settings, weights = spark.read.parquet(f"{path}/network").first()
        model = cls._untrained(
            spark.read.parquet(f"{path}/counts"),
            LanguageModelConfig(**json.loads(settings)),
        )
        model.network.model = model.network.model.with_weights(np.array(weights))
        return model

    @classmethod
    def _untrained(
        cls, counts: DataFrame, settings: LanguageModelConfig
    ) -> "LanguageModel":
        classes = (
            counts.groupBy("word_class")
            .agg(F.sum("n"), F.count("*"), F.sum(F.octet_length("token")))
            .toArrow()
        )
        class_ids, *stats = (column.to_numpy() for column in classes.columns)
        class_masses = (
            np.bincount(class_ids, stats[0] + stats[1], settings.word_classes) + 1.0
        )
        head = _get_top_tokens(
            counts, max(settings.broadcast_tokens, settings.frequent_words)
        )
        return cls(
            counts,
            *(int(column.sum()) for column in stats),
            _Network.untrained(head, class_masses, settings),
        )

    def save(self, path: str) -> None:
        """Save the model to a new directory. The network is written last, so its presence marks a complete save."""
        self.counts.write.parquet(f"{path}/counts")
        row = json.dumps(asdict(self.network.settings)), self.network.model.weights
        network_df = create_local_df(
            self.counts.sparkSession, [row], "settings string, weights array<float>"
        )
        network_df.write.parquet(f"{path}/network")

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (seen in training), ``base_score`` and ``score`` for each row.

        Both scores are the log10 probability of the whole text. A null or empty text has only the end-of-text token.
        Duplicate rows and rows with a null or duplicate id are scored separately. Other columns are ignored, and empty
        input gives an empty result.
        """
        network_broadcast = broadcast_object(docs.sparkSession, self.network)
        texts = docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
        scored = texts.mapInArrow(
            partial(_score_batches, network_broadcast), _SCORED_SCHEMA
        )
        scored = store(scored.withColumn("serial", F.monotonically_increasing_id()))

        tail = scored.select("serial", F.explode("tail").alias("token"))
        n_bytes = self.n_bytes + 2 * ROW_OVERHEAD_BYTES * self.n_distinct
        tail = join_lookup(
            tail,
            self.counts.drop("word_class"),
            {"token": "token"},
            n_bytes,
            spread_by="serial",
        )
        tail = tail.groupBy("serial").agg(
            F.count("n").alias("tail_known"), F.expr("sum(log10(n + 1)) AS tail_logs")
        )
        log_counts = "log_counts + coalesce(tail_logs, 0)"
        return scored.join(tail, "serial", "left").selectExpr(
            "doc_id",
            "n_tokens",
            "n_known + coalesce(tail_known, 0) AS n_known",
            f"{log_counts} - n_tokens * log10({self.n_tokens + self.n_distinct + 1}) AS base_score",
            f"{log_counts} + log_rest AS score",
        )


@dataclass
class _Network:
    """Model state broadcast to tasks. Symbol ids cover the ``frequent`` tokens first, then the word classes."""

    settings: LanguageModelConfig
    head: pa.Table
    frequent: pa.Array
    # Sum of the add-one smoothed token counts per symbol. Each word class includes one unseen word.
    masses: np.ndarray
    model: LogBilinear

    @classmethod
    def untrained(
        cls, head: pa.Table, class_masses: np.ndarray, settings: LanguageModelConfig
    ) -> "_Network":
        frequent = head[: settings.frequent_words]
        frequent_masses = frequent["n"].to_numpy() + 1.0
        frequent_class_masses = np.bincount(
            frequent["word_class"].to_numpy(), frequent_masses, settings.word_classes
        )
        masses = np.concatenate([frequent_masses, class_masses - frequent_class_masses])
        model = LogBilinear.unigram(
            masses / masses.sum(),
            settings.context_size,
            settings.dimensions,
            settings.seed,
        )
        head = head.select(["token", "n"]).take(
            np.arange(min(len(head), settings.broadcast_tokens))
        )
        return cls(
            settings,
            head,
            pa.array(frequent["token"].to_pylist(), pa.string()),
            masses,
            model,
        )

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(len(self.masses))

    def symbols(self, vocab: pa.Array) -> np.ndarray:
        """Map each token to its symbol id."""
        ranks = (
            pc.index_in(_hash_long_tokens(vocab), self.frequent)
            .fill_null(-1)
            .to_numpy()
        )
        symbols = np.where(
            ranks >= 0,
            ranks,
            len(self.frequent) + _word_classes(vocab, self.settings.word_classes),
        )
        return symbols.astype(self.symbol_type)

    def examples(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Build (contexts, targets) from the concatenated symbols of texts with the given lengths."""
        columns = [symbols]
        for _ in range(self.settings.context_size):
            columns.append(np.roll(columns[-1], 1))
            columns[-1][start_offsets(lengths)] = len(self.masses)
        return np.column_stack(columns[1:]), symbols


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the token sequence as indices into it, and the number of tokens per text."""
    words, n_words = split_words(pc.ascii_lower(texts))
    words = words.dictionary_encode()
    token_ids = np.insert(
        words.indices.to_numpy(), np.cumsum(n_words), len(words.dictionary)
    )
    return (
        pa.concat_arrays([words.dictionary, pa.array([END], texts.type)]),
        token_ids,
        n_words + 1,
    )


def _hash_long_tokens(tokens: pa.Array) -> pa.Array:
    is_long = byte_lengths(tokens) > MAX_UNHASHED_TOKEN_LENGTH
    digests = [
        f" {hashlib.sha256(token.encode()).hexdigest()}"
        for token in tokens.filter(is_long).to_pylist()
    ]
    return (
        pc.replace_with_mask(tokens, is_long, pa.array(digests, tokens.type))
        if digests
        else tokens
    )


def _word_classes(tokens: pa.Array, n_classes: int) -> np.ndarray:
    """Assign each token a word class by hashing its last three bytes."""
    data, lengths = from_binary_array(tokens, "u1")
    data, ends = np.concatenate([np.zeros(3, np.uint8), data]), np.cumsum(lengths) + 3
    suffixes = sum(
        (data[ends - i].astype(np.int64) << 8 * (i - 1)) * (lengths >= i)
        for i in (1, 2, 3)
    )
    return (suffixes * 2654435761 >> 20) % n_classes


def _count_tokens(n_classes: int, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            vocab, token_ids, _ = _tokenize(batch["text"][rows])
            classes = _word_classes(vocab, n_classes)
            yield pa.record_batch(
                {"token": vocab, "word_class": classes, "n": np.bincount(token_ids)}
            )


def _get_top_tokens(counts: DataFrame, n_tokens: int) -> pa.Table:
    """Return the top tokens by descending count, breaking ties by token. Rare tokens are filtered before the sort."""
    token_expr = f"IF(octet_length(token) > {MAX_UNHASHED_TOKEN_LENGTH}, ' ' || sha2(token, 256), token)"
    hashed_counts = counts.withColumn("token", F.expr(token_expr))
    histogram = counts.groupBy(F.floor(4 * F.log2("n"))).agg(
        F.min("n").alias("least"), F.count("*").alias("size")
    )
    min_count, n_candidates = 0, 0
    for bucket in sorted(histogram.collect(), reverse=True):
        if n_candidates < n_tokens:
            min_count = bucket.least
            n_candidates = n_candidates + bucket.size
    return (
        hashed_counts.filter(F.col("n") >= min_count)
        .orderBy(F.desc("n"), "token")
        .limit(n_tokens)
        .toArrow()
    )


def _train_and_average(
    network: _Network, texts: DataFrame, part: int, n_shards: int
) -> LogBilinear:
    """Train a model per shard and average the parameters, weighted by token count. Shuffles symbols, not raw text."""
    shared = broadcast_object(texts.sparkSession, network)
    encoded = texts.mapInArrow(
        partial(_encode_batches, shared), "draw long, symbols binary"
    )
    with_shard_id = encoded.withColumn(
        "shard", F.pmod(F.xxhash64("draw"), n_shards).cast("int")
    )
    shards = with_shard_id.repartitionById(n_shards, "shard").sortWithinPartitions(
        "draw"
    )
    shard_weights = shards.mapInArrow(
        partial(_train_shard, shared, part), "n long, weights array<float>"
    )
    exploded_weights = shard_weights.selectExpr(
        "n", "posexplode(weights) AS (place, weight)"
    )
    # Use fixed-point arithmetic so the result does not depend on summation order.
    mean_expr = "double(sum(CAST(n AS DECIMAL(14, 0)) * bigint(weight * pow(2, 32)))) / sum(n) / pow(2, 32) AS weight"
    means = (
        exploded_weights.groupBy("place")
        .agg(F.expr(mean_expr))
        .toArrow()
        .sort_by("place")
    )
    shared.destroy()
    return (
        network.model.with_weights(means["weight"].to_numpy())
        if len(means)
        else network.model
    )


def _encode_batches(shared: Broadcast, batches) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in text_slices(batch["text"]):
            vocab, token_ids, lengths = _tokenize(batch["text"][rows])
            symbols = to_binary_array(shared.value.symbols(vocab)[token_ids], lengths)
            yield pa.record_batch({"draw": batch["draw"][rows], "symbols": symbols})


def _train_shard(shared: Broadcast, part: int, batches) -> Iterator[pa.RecordBatch]:
    network = shared.value
    settings = shared.value.settings
    if (first_batch := next(batches, None)) is None:
        return
    noise_probs = network.masses / network.masses.sum()
    seed = [settings.seed, part, first_batch["shard"][0].as_py()]
    trainer = ContrastiveTrainer(
        network.model,
        noise_probs,
        settings.n_noise,
        settings.batch_size,
        settings.learning_rate,
        seed,
    )
    encoded_texts = (
        text
        for batch in chain([first_batch], batches)
        for text in batch["symbols"].to_pylist()
    )
    for chunk in _runs(encoded_texts, TRAIN_CHUNK_SIZE * network.symbol_type.itemsize):
        trainer.learn(
            *network.examples(*from_binary_array(pa.array(chunk), network.symbol_type))
        )
    weights = trainer.model.weights
    yield pa.record_batch(
        {"n": [trainer.n_examples], "weights": to_list_array(weights, [len(weights)])}
    )


def _runs(texts: Iterator[bytes], min_bytes: int) -> Iterator[list[bytes]]:
    """Yield consecutive texts in chunks of at least ``min_bytes``, then any remainder, ignoring batch boundaries."""
    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        if (size := size + len(text)) >= min_bytes:
            yield chunk
            chunk, size = [], 0
    if chunk:
        yield chunk


def _score_batches(shared: Broadcast, batches) -> Iterator[pa.RecordBatch]:
    """Compute partial scores. Tokens whose counts were not broadcast are returned in ``tail`` for a later join."""
    network = shared.value
    for batch in batches:
        for rows in text_slices(batch["text"]):
            vocab, token_ids, lengths = _tokenize(batch["text"][rows])
            contexts, symbols = network.examples(
                network.symbols(vocab)[token_ids], lengths
            )
            log_rest = (
                network.model.log_probabilities(contexts, symbols)
                - np.log(network.masses)[symbols]
            )
            head_indices = pc.index_in(_hash_long_tokens(vocab), network.head["token"])
            counts = network.head["n"].take(head_indices).fill_null(0).to_numpy()
            in_tail = (counts == 0)[token_ids]
            n_tail = segment_sums(in_tail, lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "n_tokens": lengths,
                    "n_known": lengths - n_tail,
                    "log_counts": segment_sums(
                        np.log10(counts + 1)[token_ids], lengths
                    ),
                    "log_rest": segment_sums(log_rest, lengths) / math.log(10),
                    "tail": to_list_array(vocab.take(token_ids[in_tail]), n_tail),
                }
            )

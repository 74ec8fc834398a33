"""PII detection and redaction using regex patterns, plus a character-level BiLSTM-CRF for the cases they miss.

The tagger processes every character of every text. It detects mistyped card numbers, phone numbers without a country
code, IPv6 addresses, accented email addresses and secret keys. Only training uses a sample, of configurable size.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import count, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.arrays import arrow_batch_udf
from riskloom.functions.frames import create_local_df
from riskloom.llm.batches import text_slices
from riskloom.llm.pii_examples import generate_synthetic_examples
from riskloom.llm.pii_spans import (
    KINDS,
    SYMBOLS,
    WINDOW_MARGIN,
    Span,
    find_base_spans,
    sort_spans,
    redact_spans,
    symbol_table,
    tag_texts,
    tagged_spans,
    to_symbols,
)
from riskloom.llm.tagger import Tagger

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, is_base: boolean>>"


@dataclass(frozen=True)
class TaggerConfig:
    """Tagger hyperparameters. Training runs ``n_steps`` batches of windows sampled from ``max_examples`` texts."""

    state_size: int = 8
    embedding_size: int = 7
    max_examples: int = 3000
    n_steps: int = 500
    batch_windows: int = 24
    window_chars: int = 80
    learning_rate: float = 0.03
    seed: int = 0


@dataclass(frozen=True)
class PersonalDataFinder:
    """Column functions that detect and redact PII with a trained tagger. None of them requires a shuffle.

    Each row is processed independently and in full, so duplicate texts get identical results regardless of other
    columns. A null or empty text has no spans.
    """

    tagger: Tagger

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[str, Sequence[Span]]],
        config: TaggerConfig = TaggerConfig(),
    ) -> "PersonalDataFinder":
        """Train on labeled texts. Each span has a kind from ``KINDS``, a start and an exclusive end in code points."""
        table = symbol_table()
        padding = np.zeros((2, WINDOW_MARGIN), np.uint8)
        segments = [np.zeros((2, config.window_chars), np.uint8), padding]
        for text, spans in islice(examples, config.max_examples):
            tags = np.zeros(len(text or ""), np.uint8)
            for kind, start, end in spans or ():
                tags[start:end] = KINDS.index(kind) + 1
            segments += [np.stack([to_symbols(text or "", table), tags]), padding]
        train_data = np.hstack(segments)
        rng = np.random.default_rng(config.seed)

        offsets = np.arange(config.window_chars)[:, None]
        batch_starts = (
            rng.integers(train_data.shape[1] - len(offsets), size=config.batch_windows)
            for _ in count()
        )
        learning_rates = config.learning_rate * np.minimum(
            1, np.linspace(2, 0.02, config.n_steps)
        )
        model_dims = (
            len(SYMBOLS) + 1,
            len(KINDS) + 1,
            config.state_size,
            config.embedding_size,
        )
        untrained = Tagger.untrained(*model_dims, config.seed)
        return cls(
            untrained.trained(
                (train_data[:, offsets + starts] for starts in batch_starts),
                learning_rates.tolist(),
            )
        )

    @classmethod
    def for_corpus(
        cls,
        docs: DataFrame,
        sample_docs: int = 500,
        sample_chars: int = 1000,
        config: TaggerConfig = TaggerConfig(),
    ) -> "PersonalDataFinder":
        """Train on an unlabeled corpus by injecting synthetic PII into sampled excerpts.

        Up to ``sample_docs`` documents are sampled by hash, each contributing at most ``sample_chars`` characters.
        If the corpus has no text, the examples are built from a fallback sentence only.
        """
        sample_hash = F.shiftrightunsigned(
            F.xxhash64(F.lit(config.seed), "doc_id", "text"), 33
        )
        start = sample_hash % F.greatest(F.length("text") - sample_chars, F.lit(1)) + 1
        sample = docs.filter(
            sample_hash / 2**31 < 2 * sample_docs / max(1, docs.count())
        ).filter("text IS NOT NULL")
        excerpts = sample.select(
            sample_hash.alias("draw"),
            F.substring("text", start, sample_chars).alias("excerpt"),
        )
        texts = [
            row.excerpt
            for row in excerpts.distinct().orderBy("draw", "excerpt").take(sample_docs)
        ]
        return cls.fit(
            generate_synthetic_examples(texts, config.max_examples, config.seed), config
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "PersonalDataFinder":
        rows = spark.read.parquet(path).collect()
        return cls(
            Tagger(
                **{
                    row.name: np.array(row.weights, np.float32).reshape(row.shape)
                    for row in rows
                }
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the tagger weights to a new folder so that later batches can be redacted with the same model."""
        rows = [
            (name, weights.shape, weights.ravel())
            for name, weights in self.tagger._asdict().items()
        ]
        create_local_df(
            spark, rows, "name string, shape array<int>, weights array<float>"
        ).coalesce(1).write.parquet(path)

    def spans(self, text: Column | str) -> Column:
        """Return each text's PII spans in code points, sorted by start and kind. ``is_base`` marks regex matches.

        Regex matches are always kept. A tagger span is added only if it covers a letter or digit that they miss.
        """
        return arrow_batch_udf(
            partial(_detect_batch_spans, self.tagger, symbol_table()), SPANS_TYPE
        )(text)

    def redact(self, text: Column | str) -> Column:
        """Replace the PII spans in each text with placeholders such as ``[EMAIL]``. Nulls are preserved."""
        return arrow_batch_udf(
            partial(_redact_batch, self.tagger, symbol_table()), "string"
        )(text)


def _found(
    tagger: Tagger, table: np.ndarray, batch: pa.Array
) -> Iterator[tuple[str | None, list[tuple]]]:
    for rows in text_slices(batch):
        texts = batch[rows].to_pylist()
        for text, tags in zip(
            texts, tag_texts(tagger, table, [text or "" for text in texts])
        ):
            spans = [(*span, True) for span in find_base_spans(text or "")]
            if tags.any():
                base_mask = np.zeros(len(tags), bool)
                for _, start, end, _ in spans:
                    base_mask[start:end] = True
                for kind, start, end in tagged_spans(text, tags):
                    if any(
                        text[index].isalnum() and not base_mask[index]
                        for index in range(start, end)
                    ):
                        spans.append((kind, start, end, False))
            yield text, sort_spans(spans)


def _detect_batch_spans(tagger: Tagger, table: np.ndarray, batch: pa.Array) -> pa.Array:
    fields = {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "is_base": pa.bool_(),
    }
    return pa.array(
        [spans for _, spans in _found(tagger, table, batch)],
        pa.list_(pa.struct(fields)),
    )


def _redact_batch(tagger: Tagger, table: np.ndarray, batch: pa.Array) -> pa.Array:
    redacted_texts = (
        text and redact_spans(text, spans)
        for text, spans in _found(tagger, table, batch)
    )
    return pa.array(redacted_texts, pa.string(), size=len(batch))

"""Encode text as token ids using a vocabulary file from the tokenizers library."""

import json
import os
from array import array
from collections.abc import Callable
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from riskloom.functions.arrays import arrow_batch_udf, broadcast_object, to_list_array
from riskloom.llm.batches import (
    BoundedCache,
    byte_lengths,
    from_binary_array,
    split_words,
    segment_sums,
    text_slices,
    to_binary_array,
)

PIECE_CACHE_SIZE = 1_000_000
_TRAILING_PUNCTUATION = ".,;:!?"
# These steps lowercase the text, split on and drop whitespace, and split between letters and punctuation.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLITTERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / name)


class _Encoder:
    """Per-worker state for encoding batches, kept for the lifetime of its broadcast variable."""

    def __init__(self, definition: str):
        self.definition = definition

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = True
        return tokenizer

    @cached_property
    def _piece_ids(self) -> BoundedCache:
        return BoundedCache(self._packed_ids, PIECE_CACHE_SIZE)

    @cached_property
    def _encode_slice(self) -> Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]:
        config = json.loads(self.definition)
        can_encode_per_word = (
            (config.get("normalizer") or {}).get("normalizers") == _WORDWISE_NORMALIZERS
            and (config.get("pre_tokenizer") or {}).get("pretokenizers")
            == _WORDWISE_SPLITTERS
            and all(token["special"] for token in config.get("added_tokens", ()))
            and not config["model"].get("dropout")
        )
        return self._by_piece if can_encode_per_word else self._whole

    def _packed_ids(self, text: str) -> bytes:
        return array(
            "i",
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
        ).tobytes()

    def _whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return from_binary_array(
            pa.array([self._packed_ids(text or "") for text in texts.to_pylist()]), "i4"
        )

    def _by_piece(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, n_words = split_words(texts)
        words = words.dictionary_encode()
        pieces = _split_trailing_punctuation(words.dictionary).dictionary_encode()
        encoded_pieces = pa.array(
            map(self._piece_ids.__getitem__, pieces.dictionary.to_numpy(False)),
            pa.binary(),
        )
        ids, lengths = from_binary_array(encoded_pieces.take(pieces.indices), "i4")
        ids, lengths = from_binary_array(
            to_binary_array(ids, lengths[::2] + lengths[1::2]).take(words.indices), "i4"
        )
        return ids, segment_sums(lengths, n_words)

    def encode(self, texts: pa.Array, end_id: int | None) -> pa.ListArray:
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for row_slice in text_slices(texts):
            ids, lengths = self._encode_slice(texts[row_slice])
            if end_id is not None:
                ids = np.insert(ids, np.cumsum(lengths), end_id)
                lengths = lengths + 1
            encoded.append(to_list_array(ids, lengths))
        return pa.concat_arrays(encoded)


def _split_trailing_punctuation(words: pa.Array) -> pa.Array:
    """Split each word into two pieces: its ASCII-lowercased stem and its trailing punctuation.

    Only stems made of Latin-1 letters are split; any other word is returned unchanged, followed by an empty string.
    Normalising some other letters leaves a combining accent that would merge with the punctuation.
    """
    stems = pc.ascii_rtrim(words, _TRAILING_PUNCTUATION)
    is_latin1 = pc.match_substring_regex(stems, "^[A-Za-zÀ-ÖØ-öø-ÿ]+$")
    data, lengths = from_binary_array(
        pc.if_else(is_latin1, pc.ascii_lower(words), words), "u1"
    )
    split_offsets = np.where(is_latin1, byte_lengths(stems), lengths)
    return to_binary_array(
        data, np.column_stack([split_offsets, lengths - split_offsets]).ravel()
    ).view(pa.string())


class TextTokenizer:
    """Encodes full texts without special tokens, treating their literals as ordinary text and null as empty.

    If the tokenizer definition drops whitespace and case, each worker encodes a word once and caches the result.
    This produces the same ids several times faster.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str):
        definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self.n_ids = max(Tokenizer.from_str(definition).get_vocab().values()) + 1
        self._encoder = broadcast_object(spark, _Encoder(definition))

    def encode(self, text: Column | str, end_id: int | None = None) -> Column:
        """Return the token ids of each text, with ``end_id`` appended if given."""
        encoder = self._encoder
        return arrow_batch_udf(
            lambda texts: encoder.value.encode(texts, end_id), "array<int>"
        )(text)

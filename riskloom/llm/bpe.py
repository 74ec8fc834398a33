"""Byte-level BPE encoding and decoding from a merge ranks file, matching the output of tiktoken.

The tokens within a pre-token form a linked list, and mergeable pairs are held in a priority queue with one bucket per
rank. A merge only updates its two neighbours, so a million-byte pre-token costs about as much per byte as a word. All
distinct pre-tokens in a batch share one queue, so each bucket is processed in a few vectorised operations.
"""

import base64
import re
from collections import defaultdict
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession

from riskloom.functions.arrays import arrow_batch_udf, broadcast_object, to_list_array
from riskloom.llm.batches import (
    bounded_slices,
    from_binary_array,
    run_starts,
    start_offsets,
    segment_sums,
    text_slices,
    to_binary_array,
)

# GPT-2 pre-tokenisation pattern: contractions; letters, numbers or symbols after an optional space; whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers assigned after Unicode 16. The regex package recognises them, but tiktoken does not.
NEWER_CODE_POINTS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_NEWER_CODE_POINTS_RE = re.compile(
    f"[{re.sub(r'\s*(\w+)\s*', lambda match: chr(int(match[1], 16)), NEWER_CODE_POINTS)}]"
)
_NONCHARACTER = "\uffff"
ENCODE_BATCH_BYTES = 14 << 20
DECODE_BATCH_SIZE = 1 << 20
NO_RANK = -1


class RankQueue:
    """Priority queue of candidate merge positions, with one bucket per rank.

    A two-level bitmap tracks non-empty buckets: each leaf covers 256 buckets, and the root has a bit set for each
    non-empty leaf. The lowest set bit of the root, and then of that leaf, gives the lowest rank.
    """

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = defaultdict(list)
        self.leaves: dict[int, int] = defaultdict(int)
        self.root = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add each position to the bucket for its rank, skipping ``NO_RANK`` entries."""
        order = np.argsort(ranks)[np.count_nonzero(ranks == NO_RANK) :]
        starts = run_starts(ranks[order])
        positions = positions[order]
        for rank, (start, end) in zip(
            ranks[order[starts]].tolist(), pairwise([*starts.tolist(), len(order)])
        ):
            if rank not in self.buckets:
                self.leaves[rank >> 8] |= 1 << (rank & 255)
                self.root |= 1 << (rank >> 8)
            self.buckets[rank].append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove the lowest-ranked bucket and return its rank and positions."""
        leaf_index = _lowest_set_bit(self.root)
        bit_index = _lowest_set_bit(self.leaves[leaf_index])
        self.leaves[leaf_index] ^= 1 << bit_index
        if not self.leaves[leaf_index]:
            self.root ^= 1 << leaf_index
        rank = leaf_index << 8 | bit_index
        return rank, np.concatenate(self.buckets.pop(rank))


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1


class BytePairCodec:
    """Encodes and decodes Arrow batches within a task. A token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a rank for every single byte."
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self.pattern = regex.compile(pattern)
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )
        self._byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        # Sort all id pairs that merge into a token, and append a sentinel to keep binary search results in bounds.
        splits = (
            (token[:i], token[i:], rank)
            for token, rank in ranks.items()
            for i in range(1, len(token))
        )
        pairs = [
            (ranks[a] << 32 | ranks[b], rank)
            for a, b, rank in splits
            if a in ranks and b in ranks
        ]
        self._pairs, self._pair_ranks = np.array(
            [*sorted(pairs), (2**63 - 1, NO_RANK)]
        ).T.copy()

    def merge(self, pretokens: pa.Array, sequential: bool = False) -> pa.Array:
        """Apply BPE merges and return each pre-token's ids as packed int32 bytes. Tokens are indexed by start offset.

        Merging a whole bucket at once is equivalent to merging left to right unless a merge creates a lower-ranked
        pair. Trained vocabularies have no such pairs. If one occurs, its pre-token is retried in ``sequential`` mode.
        """
        data, lengths = from_binary_array(pretokens, "u1")
        starts = start_offsets(lengths)
        sentinel = len(data)
        pretoken_indices = np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)
        exact_match_ids = (
            pc.index_in(pretokens, self._tokens).fill_null(NO_RANK).to_numpy()
        )
        ids = np.append(
            np.where(
                exact_match_ids[pretoken_indices] == NO_RANK,
                self._byte_ids[data],
                NO_RANK,
            ),
            np.int32(NO_RANK),
        )
        next_pos = np.arange(1, sentinel + 2, dtype=np.int32)
        prev_pos = np.arange(-1, sentinel, dtype=np.int32)
        next_pos[starts + lengths - 1] = prev_pos[starts] = sentinel
        queue = RankQueue()
        pair_ranks = np.full_like(ids, NO_RANK)
        needs_retry = np.zeros(len(lengths), bool)

        def enqueue(left_pos: np.ndarray, merged_rank: int) -> None:
            ranks = pair_ranks[left_pos] = self._rank_of(
                ids[left_pos], ids[next_pos[left_pos]]
            )
            needs_retry[
                pretoken_indices[left_pos[(ranks != NO_RANK) & (ranks < merged_rank)]]
            ] = True
            queue.push(ranks, left_pos)

        enqueue(np.arange(sentinel, dtype=np.int32), NO_RANK)
        while queue.root:
            rank, left_pos = queue.pop()
            # Drop stale entries, where either token has been merged since the pair was enqueued.
            left_pos = np.sort(left_pos[pair_ranks[left_pos] == rank])
            if not len(left_pos):
                continue
            if sequential:
                queue.push(np.full(len(left_pos), rank), left_pos)
                left_pos = left_pos[run_starts(pretoken_indices[left_pos])]
            left_pos = _drop_overlapping_pairs(left_pos, next_pos[left_pos])
            right_pos = next_pos[left_pos]
            predecessors = prev_pos[left_pos]
            if len(adjacent := 1 + np.flatnonzero(predecessors[1:] == right_pos[:-1])):
                # A left-to-right merge would temporarily pair each of these with the preceding merged token.
                transient_ranks = self._rank_of(np.int64(rank), ids[left_pos[adjacent]])
                needs_retry[
                    pretoken_indices[
                        left_pos[
                            adjacent[
                                (transient_ranks != NO_RANK) & (transient_ranks < rank)
                            ]
                        ]
                    ]
                ] = True
                predecessors[adjacent] = sentinel
            ids[left_pos], ids[right_pos], pair_ranks[right_pos] = (
                rank,
                NO_RANK,
                NO_RANK,
            )
            next_pos[left_pos] = next_pos[right_pos]
            prev_pos[next_pos[left_pos]] = left_pos
            enqueue(
                np.concatenate([predecessors[predecessors != sentinel], left_pos]), rank
            )

        ids[starts] = np.where(exact_match_ids == NO_RANK, ids[starts], exact_match_ids)
        merged = to_binary_array(
            ids[ids != NO_RANK], segment_sums(ids != NO_RANK, lengths)
        )
        if needs_retry.any() and not sequential:
            return pc.replace_with_mask(
                merged, needs_retry, self.merge(pretokens.filter(needs_retry), True)
            )
        return merged

    def _rank_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        pairs = left_ids.astype(np.int64) << 32 | right_ids
        indices = self._pairs.searchsorted(pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], NO_RANK
        )

    def split(self, text: str) -> list[str]:
        """Split text into pre-tokens. Code points unknown to tiktoken are treated as unassigned to match its output."""
        if not _NEWER_CODE_POINTS_RE.search(text):
            return self.pattern.findall(text, concurrent=False)
        return [
            text[slice(*match.span())]
            for match in self.pattern.finditer(
                _NEWER_CODE_POINTS_RE.sub(_NONCHARACTER, text)
            )
        ]

    def encode(self, texts: pa.Array) -> pa.ListArray:
        encoded = [pa.array([], pa.list_(pa.int32()))]
        for row_slice in text_slices(texts, ENCODE_BATCH_BYTES):
            pretoken_to_index = defaultdict(count().__next__)
            split_texts = (self.split(text.as_py() or "") for text in texts[row_slice])
            indices_by_text = [
                np.fromiter(
                    map(pretoken_to_index.__getitem__, pretokens),
                    np.int32,
                    len(pretokens),
                )
                for pretokens in split_texts
            ]
            merged = self.merge(
                pa.array(map(str.encode, pretoken_to_index), pa.binary())
            )
            ids, n_ids = from_binary_array(
                merged.take(np.concatenate(indices_by_text)), "i4"
            )
            encoded.append(
                to_list_array(
                    ids,
                    segment_sums(
                        n_ids, np.array([len(indices) for indices in indices_by_text])
                    ),
                )
            )
        return pa.concat_arrays(encoded)

    def decode(self, ids: pa.ListArray) -> pa.Array:
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        decoded = [pa.array([], pa.binary())]
        for row_slice in bounded_slices(lengths, DECODE_BATCH_SIZE):
            tokens = self._tokens.take(ids[row_slice].flatten())
            if tokens.null_count:
                raise ValueError("Only the ids of the vocabulary can be decoded.")
            decoded.append(
                pc.binary_join(to_list_array(tokens, lengths[row_slice]), b"")
            )
        return pa.concat_arrays(decoded)

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        ids = self.encode(texts)
        return pa.StructArray.from_arrays([ids, self.decode(ids)], ["ids", "decoded"])


def _drop_overlapping_pairs(left_pos: np.ndarray, right_pos: np.ndarray) -> np.ndarray:
    """Keep every other pair in each run of overlapping pairs, starting with the first."""
    overlaps_previous = left_pos[1:] == right_pos[:-1]
    if not overlaps_previous.any():
        return left_pos
    indices = np.arange(len(left_pos))
    return left_pos[
        (
            indices
            - np.maximum.accumulate(indices * ~np.append(False, overlaps_previous))
        )
        % 2
        == 0
    ]


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
    lines = Path(path).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


class BytePairEncoding:
    """BPE column functions for one vocabulary. They require no shuffle, and only the driver needs the ranks file.

    Each row is processed in full and independently, so duplicate rows get identical results regardless of other
    columns. Null or empty text encodes to an empty list, and a null or empty list decodes to empty bytes. Special
    token strings are treated as ordinary text. Decoding an out-of-vocabulary id raises an error.
    """

    def __init__(
        self, spark: SparkSession, ranks_file: str, pattern: str = SPLIT_PATTERN
    ):
        self._merger = broadcast_object(
            spark, BytePairCodec(read_ranks(ranks_file), pattern)
        )

    def encode(self, text: Column | str) -> Column:
        return self._apply(BytePairCodec.encode, "array<int>", text)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. These are valid UTF-8 only if the ids start and end on character boundaries."""
        return self._apply(BytePairCodec.decode, "binary", ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in a single Python UDF call, returning a struct of ``ids`` and ``decoded`` bytes."""
        return self._apply(
            BytePairCodec.round_trip, "struct<ids: array<int>, decoded: binary>", text
        )

    def _apply(self, method, return_type: str, column: Column | str) -> Column:
        broadcast_codec = self._merger
        return arrow_batch_udf(
            lambda values: method(broadcast_codec.value, values), return_type
        )(column)

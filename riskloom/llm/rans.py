"""Block codec for token ids using static rANS (range asymmetric numeral systems, Duda 2013), interleaved per Giesen 2014.

Token ``i`` is assigned to lane ``i % n_lanes``. Each lane has a 63-bit state, and all lanes share one stream of 32-bit
words, so each vectorized step processes one token per lane. The block layout (little-endian) is:

    header        magic, CRC-32 of the frequency table, n_tokens, n_lanes, steps between checkpoints (4 bytes each)
    checkpoints   one per segment: word stream offset, CRC-32 of the segment's tokens, state of every lane
    words         the word stream, in decoding order

Decoding can start at any checkpoint and requires only the block and the frequency table.
"""

import struct
import zlib
from functools import cached_property

import numpy as np

PRECISION = 20
STATE_LOWER_BOUND = 1 << 31
STEPS_PER_BLOCK = 1024
STEPS_PER_CHECKPOINT = 256
MAGIC = b"rAN1"
HEADER = "<4sIIII"
HEADER_BYTES = struct.calcsize(HEADER)


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Token frequencies quantized to ``2 ** PRECISION`` slots, used to encode and decode blocks."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.first_slots = np.cumsum(self.frequencies) - self.frequencies
        self.checksum = _checksum(frequencies)

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "FrequencyTable":
        """Build a table with slots proportional to ``counts``, giving every observed id at least one slot."""
        spare_slots = (1 << PRECISION) - np.count_nonzero(counts)
        frequencies = (counts > 0) + np.floor(
            counts / max(1, counts.sum()) * spare_slots
        ).astype(np.int64)
        frequencies[counts.argmax()] += (1 << PRECISION) - frequencies.sum()
        return cls(frequencies)

    @cached_property
    def _id_of_slot(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.frequencies), dtype=np.int32),
            self.frequencies.astype(np.int64),
        )

    def encode(self, ids: np.ndarray) -> bytes:
        """Encode token ids into a block. Steps are encoded in reverse so that decoding runs forwards."""
        n_lanes = max(1, -(-len(ids) // STEPS_PER_BLOCK))
        stride = n_lanes * STEPS_PER_CHECKPOINT
        checkpoints = np.zeros(-(-len(ids) // stride), _checkpoint_dtype(n_lanes))
        states = np.full(n_lanes, STATE_LOWER_BOUND, np.uint64)
        words = []
        n_words = 0
        for segment_idx in reversed(range(len(checkpoints))):
            segment = ids[segment_idx * stride :][:stride]
            frequencies = self.frequencies[segment]
            first_slots = self.first_slots[segment]
            if not frequencies.all():
                raise ValueError("The frequency table has no slot for one of the ids.")
            for offset in reversed(range(0, len(segment), n_lanes)):
                frequency = frequencies[offset : offset + n_lanes]
                state = states[: len(frequency)]
                renorm_lanes = np.flatnonzero(state >> (63 - PRECISION) >= frequency)
                words.append(state[renorm_lanes].astype("<u4").tobytes())
                n_words += len(renorm_lanes)
                state[renorm_lanes] >>= 32
                quotient, remainder = np.divmod(state, frequency)
                state[:] = (
                    (quotient << PRECISION)
                    + remainder
                    + first_slots[offset : offset + n_lanes]
                )
            checkpoints[segment_idx] = (n_words, _checksum(segment), states)
        checkpoints["position"] = n_words - checkpoints["position"]
        header = struct.pack(
            HEADER, MAGIC, self.checksum, len(ids), n_lanes, STEPS_PER_CHECKPOINT
        )
        return b"".join([header, checkpoints.tobytes(), *reversed(words)])

    def decode(
        self, block: bytes, start: int = 0, end: int | None = None
    ) -> np.ndarray:
        """Return the token ids in ``[start, end)``, decoding and validating only the segments that contain them."""
        magic, table_checksum, n_tokens, n_lanes, n_steps = struct.unpack_from(
            HEADER, block
        )
        if (magic, table_checksum) != (MAGIC, self.checksum):
            raise CorruptBlockError(
                "The block was not written with this frequency table."
            )
        stride, end = n_lanes * n_steps, n_tokens if end is None else min(end, n_tokens)
        checkpoints = np.frombuffer(
            block, _checkpoint_dtype(n_lanes), -(-n_tokens // stride), HEADER_BYTES
        )
        words = np.frombuffer(block, "<u4", offset=HEADER_BYTES + checkpoints.nbytes)
        segments = [
            self._decode_segment(
                checkpoints[segment_idx],
                words,
                min(stride, n_tokens - segment_idx * stride),
            )
            for segment_idx in range(start // stride, -(-end // stride))
        ]
        return np.concatenate([np.empty(0, np.int32), *segments])[start % stride :][
            : max(0, end - start)
        ]

    def _decode_segment(
        self, checkpoint: np.void, words: np.ndarray, n_tokens: int
    ) -> np.ndarray:
        states = checkpoint["states"].astype(np.uint64)
        position = int(checkpoint["position"])
        ids = np.empty(n_tokens, np.int32)
        for offset in range(0, n_tokens, len(states)):
            state = states[: n_tokens - offset]
            slot = state & ((1 << PRECISION) - 1)
            decoded = ids[offset : offset + len(state)] = self._id_of_slot.take(
                slot.view(np.int64)
            )
            state[:] = (
                self.frequencies.take(decoded) * (state >> PRECISION)
                + slot
                - self.first_slots.take(decoded)
            )
            renorm_lanes = np.flatnonzero(state < STATE_LOWER_BOUND)
            if position + len(renorm_lanes) > len(words):
                raise CorruptBlockError("The block ends before its tokens do.")
            state[renorm_lanes] = (
                state[renorm_lanes] << 32
                | words[position : position + len(renorm_lanes)]
            )
            position += len(renorm_lanes)
        if _checksum(ids) != checkpoint["checksum"]:
            raise CorruptBlockError("The decoded tokens do not match their checksum.")
        return ids


def _checkpoint_dtype(n_lanes: int) -> np.dtype:
    return np.dtype(
        [("position", "<u4"), ("checksum", "<u4"), ("states", "<u8", (n_lanes,))]
    )


def _checksum(values: np.ndarray) -> int:
    return zlib.crc32(values.astype("<u4"))

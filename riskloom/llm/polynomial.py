"""Polynomial fingerprints of byte strings (Karp and Rabin, 1987), which can be combined from per-chunk fingerprints.

The fingerprint is the sum of ``byte[i] * base**i`` modulo a prime. A chunk at byte offset n therefore contributes its
own fingerprint times ``base**n``, so a document's chunks can be hashed independently and summed in any order.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.arrays import arrow_batch_udf
from riskloom.llm.batches import from_binary_array, start_offsets

# Powers are split into three limbs, small enough that their dot product with a chunk is exact in double precision.
LIMB_BITS = 21
MAX_CHUNK_BYTES = 1 << (53 - LIMB_BITS - 8)


@dataclass(frozen=True)
class PolynomialHash:
    """A Rabin-Karp hash. Two distinct n-byte strings collide for at most n bases. Callers must also compare lengths."""

    modulus: int = 2**61 - 1
    base: int = 0x1B3F_5D79_A2C4_E687

    def __post_init__(self):
        if not 1 < self.modulus < 2**62:
            raise ValueError("The modulus must lie between 2 and 2**62.")

    def joined(self, prefix_hash: int, prefix_length: int, suffix_hash: int) -> int:
        """Return the fingerprint of two concatenated strings, given their fingerprints and the prefix's byte length."""
        return (
            prefix_hash + suffix_hash * pow(self.base, prefix_length, self.modulus)
        ) % self.modulus

    def contribution(self, chunk: Column, offset: Column, max_bytes: int) -> Column:
        """Return the fingerprint contribution of a binary ``chunk`` of at most ``max_bytes`` bytes at ``offset``."""
        if not 1 <= max_bytes <= MAX_CHUNK_BYTES:
            raise ValueError(f"A piece may have from 1 to {MAX_CHUNK_BYTES:,} bytes.")
        limbs = self._power_limbs(max_bytes)

        def compute_contributions(chunks: pa.Array, offsets: pa.Array) -> pa.Array:
            byte_values, lengths = from_binary_array(chunks, "u1")
            contributions = []
            for start, length, chunk_offset in zip(
                start_offsets(lengths).tolist(), lengths.tolist(), offsets.to_pylist()
            ):
                limb_sums = (
                    limbs[:, :length]
                    @ byte_values[start : start + length].astype(np.float64)
                ).tolist()
                chunk_hash = sum(
                    int(limb_sum) << LIMB_BITS * index
                    for index, limb_sum in enumerate(limb_sums)
                )
                contributions.append(self.joined(0, chunk_offset, chunk_hash))
            return pa.array(contributions, pa.int64())

        return arrow_batch_udf(compute_contributions, "long")(chunk, offset)

    def total(self, contributions: Column) -> Column:
        """Aggregate contributions into a fingerprint, summing them as decimals to avoid overflow."""
        return (F.sum(contributions.cast("decimal(28, 0)")) % self.modulus).cast("long")

    def _power_limbs(self, n_powers: int) -> np.ndarray:
        powers = [1]
        for _ in range(n_powers - 1):
            powers.append(powers[-1] * self.base % self.modulus)
        return (
            np.array(powers) >> LIMB_BITS * np.arange(3)[:, None] & 2**LIMB_BITS - 1
        ).astype(np.float64)

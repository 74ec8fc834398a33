"""Order-independent fingerprints of a text's paragraphs that can be updated incrementally without rereading the text.

Every paragraph is hashed to a wide vector of 16-bit lanes, and a fingerprint is the sum of those vectors modulo 2**16
(Bellare and Micciancio 1997). Inserting or deleting paragraphs therefore adds or subtracts their fingerprint.

The identity lanes take any value and make accidental collisions between multisets practically impossible. They carry
no similarity information, so the remaining lanes take only +1 and -1: their dot product estimates how many paragraphs
two texts share (Alon, Matias and Szegedy 1996).
"""

import hashlib
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from riskloom.functions.arrays import arrow_batch_udf
from riskloom.llm.batches import bounded_slices, from_binary_array, to_binary_array

SUM_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MultisetHash:
    """Column functions for fixed-width fingerprints. None of them requires a shuffle.

    Texts are split into paragraphs on ``separator`` and trimmed of ASCII whitespace. Blank paragraphs are ignored, and
    duplicates count once per occurrence. A null, empty or blank text has the zero fingerprint, and a null fingerprint
    is treated as zero. Each row is hashed independently and in full, so equal texts have equal fingerprints regardless
    of other columns. Use 1,024 ``identity_lanes`` if collision attacks are a concern.
    """

    identity_lanes: int = 128
    likeness_lanes: int = 256
    separator: str = "\n"

    @property
    def n_lanes(self) -> int:
        return self.identity_lanes + self.likeness_lanes

    def of(self, text: Column | str) -> Column:
        """Compute the fingerprint of each text, encoded as two little-endian bytes per lane."""
        return arrow_batch_udf(
            lambda texts: self._to_column(self._sums(texts)), "binary"
        )(text)

    def update(
        self, fingerprint: Column | str, inserted: Column | str, deleted: Column | str
    ) -> Column:
        """Update a fingerprint by adding the paragraphs in ``inserted`` and removing those in ``deleted``."""

        def update_batch(fingerprints, insertions, deletions):
            return self._to_column(
                self._lanes(fingerprints)
                + self._sums(insertions)
                - self._sums(deletions)
            )

        return arrow_batch_udf(update_batch, "binary")(fingerprint, inserted, deleted)

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate paragraph similarity (Dice coefficient). Only identical fingerprints score 1.

        The standard error is at most ``likeness_lanes ** -0.5``, unless a text repeats a paragraph over 32,767 times.
        """

        def compare_batch(left_batch, right_batch):
            left_lanes = self._lanes(left_batch)
            right_lanes = self._lanes(right_batch)
            slices = bounded_slices(np.ones(len(left_lanes), np.int64), SUM_BATCH_SIZE)
            return pa.array(
                np.concatenate(
                    [
                        [],
                        *(
                            self._likeness(left_lanes[rows], right_lanes[rows])
                            for rows in slices
                        ),
                    ]
                )
            )

        return arrow_batch_udf(compare_batch, "double")(left, right)

    def _likeness(self, left_lanes: np.ndarray, right_lanes: np.ndarray) -> np.ndarray:
        a, b = (
            lanes[:, self.identity_lanes :].view("<i2").astype(np.float64)
            for lanes in (left_lanes, right_lanes)
        )
        similarity = (
            2 * np.vecdot(a, b) / np.maximum(1, np.vecdot(a, a) + np.vecdot(b, b))
        )
        return np.where(
            (left_lanes == right_lanes).all(axis=1),
            1.0,
            similarity.clip(0, 1 - 1 / self.n_lanes),
        )

    def _sums(self, texts: pa.Array) -> np.ndarray:
        sums = np.zeros((len(texts), self.n_lanes), "<u2")
        for total, text in zip(sums, texts.cast(pa.large_binary())):
            paragraphs = filter(
                None,
                map(bytes.strip, (text.as_py() or b"").split(self.separator.encode())),
            )
            for batch in batched(paragraphs, SUM_BATCH_SIZE):
                total += self._vectors(batch).sum(axis=0, dtype=np.uint16)
        return sums

    def _vectors(self, paragraphs: tuple[bytes, ...]) -> np.ndarray:
        n_bytes = 2 * self.identity_lanes
        digests = [
            hashlib.shake_128(paragraph).digest(n_bytes + -(-self.likeness_lanes // 8))
            for paragraph in paragraphs
        ]
        digests = np.frombuffer(b"".join(digests), np.uint8).reshape(
            len(paragraphs), -1
        )
        bits = np.unpackbits(
            digests[:, n_bytes:], axis=1, count=self.likeness_lanes
        ).astype(np.uint16)
        return np.concatenate([digests[:, :n_bytes].view("<u2"), 2 * bits - 1], axis=1)

    def _lanes(self, fingerprints: pa.Array) -> np.ndarray:
        lanes, widths = from_binary_array(
            fingerprints.fill_null(bytes(2 * self.n_lanes)), "<u2"
        )
        if np.any(widths != self.n_lanes):
            raise ValueError(f"Every fingerprint must have {self.n_lanes} lanes.")
        return lanes.reshape(-1, self.n_lanes)

    def _to_column(self, lanes: np.ndarray) -> pa.Array:
        return to_binary_array(lanes.ravel(), np.full(len(lanes), self.n_lanes))

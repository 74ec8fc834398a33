"""Helpers for a task's Arrow batches, where each row maps to a contiguous segment of a flat array."""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process texts in slices of about this size to bound memory usage regardless of the batch size.
SLICE_BYTES = 4 << 20


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split rows into contiguous slices whose total size, excluding each slice's last row, is below ``limit``."""
    starts = run_starts(start_offsets(sizes) // limit)
    return [
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    ]


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> list[slice]:
    return bounded_slices(byte_lengths(texts) + 1, limit)


def byte_lengths(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive segments with the given lengths."""
    return np.cumsum(lengths, dtype=np.int64) - lengths


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(
        np.concatenate([[len(values) > 0], values[1:] != values[:-1]])
    )


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum each consecutive segment of ``values``. Empty segments sum to 0."""
    sums = np.zeros(len(lengths), np.float64 if values.dtype.kind == "f" else np.int64)
    sums[lengths > 0] = np.add.reduceat(
        values, start_offsets(lengths)[lengths > 0], dtype=sums.dtype
    )
    return sums


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return the flattened words and the word count per text."""
    parts = pc.ascii_split_whitespace(texts.fill_null(""))
    words = parts.flatten()
    is_word = byte_lengths(words) > 0
    return words.filter(is_word), segment_sums(
        is_word, parts.value_lengths().to_numpy()
    )


def to_binary_array(items: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Pack a flat array into a binary array, where row ``i`` holds the bytes of the next ``lengths[i]`` items."""
    offsets = pa.array(
        np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]) * items.itemsize,
        pa.int32(),
    )
    return pa.Array.from_buffers(
        pa.binary(), len(lengths), [None, offsets.buffers()[1], pa.py_buffer(items)]
    )


def from_binary_array(values: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened items and the item count per row. Zero-copy inverse of ``to_binary_array``."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset :][
        : len(values) + 1
    ]
    items = np.frombuffer(values.buffers()[2] or b"", np.uint8)[
        offsets[0] : offsets[-1]
    ].view(dtype)
    return items, np.diff(offsets) // items.itemsize


class BoundedCache(dict):
    """Memoizes a function for short string keys, evicting all entries when it would exceed ``capacity``."""

    LONGEST_KEY = 48

    def __init__(self, function: Callable[[str], bytes], capacity: int):
        super().__init__()
        self.function, self.capacity = function, capacity

    def __missing__(self, key: str) -> bytes:
        value = self.function(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value

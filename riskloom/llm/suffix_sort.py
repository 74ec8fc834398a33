"""Task-local routines that find duplicate windows by splitting texts into runs of suffixes and radix-sorting them.

Only the first ``depth`` bytes of a suffix, its window, are compared. A window's key is its minimizer (Roberts et al.
2004), the smallest hash among its k-grams, so equal windows always share a key and adjacent windows usually do.
A run is a sequence of consecutive windows with the same key, stored as a single string in which they overlap.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.batches import (
    bounded_slices,
    byte_lengths,
    from_binary_array,
    concat_ranges,
    run_starts,
    start_offsets,
    segment_sums,
    text_slices,
    to_binary_array,
)

DIGIT_BYTES = 8
# Number of suffixes to key or sort at a time, sized to fit in the CPU cache.
SUFFIX_BATCH_SIZE = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def split_into_runs(
    docs: pa.RecordBatch, depth: int, hot_keys: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Split ``docs`` (id, variant, text) into runs (key, id, variant, start, text) that cover each window exactly once.

    Windows whose minimizer is in ``hot_keys``, which must be sorted, are keyed by a hash of the full window instead.
    """
    kgram_size = -(-depth // 4)
    max_windows = depth - kgram_size + 1
    for row_slice in text_slices(docs["text"], SUFFIX_BATCH_SIZE):
        data, doc_lengths = from_binary_array(docs["text"][row_slice], "u1")
        if doc_lengths.max() < depth:
            continue
        padded = np.concatenate([data, np.zeros(2 * depth + DIGIT_BYTES, np.uint8)])
        keys = _sliding_minimum(
            _hash_windows(padded, slice(0, len(data)), kgram_size), max_windows
        )
        if len(hot_keys):
            key_starts = run_starts(keys)
            is_hot = (
                hot_keys.take(np.searchsorted(hot_keys, keys[key_starts]), mode="clip")
                == keys[key_starts]
            )
            hot_positions = concat_ranges(
                key_starts[is_hot], np.diff(key_starts, append=len(keys))[is_hot]
            )
            keys[hot_positions] = _hash_windows(padded, hot_positions, depth)

        doc_starts = start_offsets(doc_lengths)
        starts = np.union1d(run_starts(keys), doc_starts[doc_lengths >= depth])
        doc_indices = np.searchsorted(doc_starts, starts, side="right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(keys)),
            (doc_starts + doc_lengths - depth + 1)[doc_indices],
        )
        # Split runs longer than ``max_windows``, the number of windows containing one k-gram. Only periodic text has them.
        n_parts = np.maximum(0, -((starts - ends) // max_windows))
        starts = np.repeat(starts, n_parts) + max_windows * concat_ranges(
            np.zeros_like(n_parts), n_parts
        )
        doc_indices = np.repeat(doc_indices, n_parts)
        lengths = np.minimum(np.repeat(ends, n_parts) - starts, max_windows) + depth - 1
        max_run_bytes = max_windows + depth - 1
        texts = sliding_window_view(padded, max_run_bytes)[starts][
            np.arange(max_run_bytes) < lengths[:, None]
        ]
        yield pa.record_batch(
            {
                "key": keys[starts],
                "id": docs["id"][row_slice].take(doc_indices),
                "variant": docs["variant"][row_slice].take(doc_indices),
                "start": (starts - doc_starts[doc_indices]).astype(np.int32),
                "text": to_binary_array(texts, lengths),
            }
        )


def settle(runs: pa.Table, depth: int) -> tuple[pa.Table, pa.Table]:
    """Find the windows that also occur in a document with a smaller id.

    Returns the spans (id, variant, start, end) they cover, and the unresolved runs, which may still contain the first
    occurrence of a window. The other runs cannot affect later results, so this also works as a map-side combiner.
    """
    runs = runs.combine_chunks()
    keys = runs["key"].to_numpy()
    ids = runs["id"].to_numpy()
    n_windows = byte_lengths(runs["text"]) - depth + 1
    order = np.argsort(keys)
    order = order[_occurs_in_multiple_documents(ids[order], run_starts(keys[order]))]
    bounds = np.append(run_starts(keys[order]), len(order))

    is_unresolved = np.ones(len(runs), bool)
    matches = [np.empty((3, 0), np.int64)]
    for group_slice in bounded_slices(
        segment_sums(n_windows[order], np.diff(bounds)), SUFFIX_BATCH_SIZE
    ):
        batch_rows = order[bounds[group_slice.start] : bounds[group_slice.stop]]
        data, lengths = from_binary_array(
            runs["text"].take(batch_rows).combine_chunks(), "u1"
        )
        counts = n_windows[batch_rows]
        offsets = start_offsets(lengths)
        suffixes, group_starts = radix_sort(
            data,
            concat_ranges(offsets, counts),
            np.repeat(keys[batch_rows], counts),
            depth,
        )
        doc_ids = np.repeat(ids[batch_rows], lengths)[suffixes]
        min_doc_ids = np.repeat(
            np.minimum.reduceat(doc_ids, group_starts),
            np.diff(group_starts, append=len(suffixes)),
        )
        duplicates = np.sort(suffixes[doc_ids > min_doc_ids])

        range_starts = run_starts(duplicates - np.arange(len(duplicates)))
        sizes = np.diff(range_starts, append=len(duplicates))
        match_starts = duplicates[range_starts]
        run_indices = np.searchsorted(offsets, match_starts, side="right") - 1
        is_unresolved[batch_rows[run_indices[sizes == counts[run_indices]]]] = False
        matches.append(
            np.stack(
                [
                    batch_rows[run_indices],
                    match_starts - offsets[run_indices],
                    sizes + depth - 1,
                ]
            )
        )

    rows, offsets_in_run, sizes = np.hstack(matches)
    starts = runs["start"].to_numpy()[rows] + offsets_in_run
    return merge_spans(
        ids[rows], runs["variant"].to_numpy()[rows], starts, starts + sizes
    ), runs.filter(is_unresolved)


def radix_sort(
    data: np.ndarray, suffixes: np.ndarray, groups: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """MSD radix-sort suffixes by their first ``depth`` bytes, within each contiguous range of equal ``groups``.

    Each pass reads the next digit and reorders only the groups whose members differ on it. Singleton groups are
    dropped. Returns the remaining suffixes and each group's start index; each group is one duplicated window.
    """
    digits_at = _sliding_int64_view(
        np.concatenate([data, np.zeros(DIGIT_BYTES, np.uint8)]), ">u8"
    ).astype(np.uint64)
    is_group_start = np.zeros(len(suffixes), bool)
    is_group_start[run_starts(groups)] = True
    for offset in range(0, depth, DIGIT_BYTES):
        digits = digits_at[offset:][suffixes] >> np.uint64(
            8 * max(0, offset + DIGIT_BYTES - depth)
        )
        group_ids = np.cumsum(is_group_start)
        needs_sort = np.zeros(len(suffixes) + 1, bool)
        needs_sort[group_ids[1:][(digits[1:] != digits[:-1]) & ~is_group_start[1:]]] = (
            True
        )
        to_sort = np.flatnonzero(needs_sort[group_ids])
        by_digit = to_sort[np.argsort(digits[to_sort])]
        order = by_digit[
            np.sort(group_ids[by_digit] << 32 | np.arange(len(to_sort))) & 0xFFFFFFFF
        ]
        suffixes[to_sort], digits[to_sort] = suffixes[order], digits[order]
        is_group_start[1:] |= digits[1:] != digits[:-1]
        shares_prefix = ~(is_group_start & np.roll(is_group_start, -1))
        suffixes = suffixes[shares_prefix]
        is_group_start = is_group_start[shares_prefix]
    return suffixes, np.flatnonzero(is_group_start)


def merge_spans(
    ids: np.ndarray, variants: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Sort each document's spans and merge those that overlap or are adjacent."""
    order = np.lexsort([starts, variants, ids])
    ids = ids[order]
    variants = variants[order]
    starts = starts[order]
    ends = ends[order]
    # Offset each document into a disjoint range so that one cumulative maximum works across all documents.
    doc_offsets = (
        np.cumsum((ids != np.roll(ids, 1)) | (variants != np.roll(variants, 1))) << 32
    )
    max_ends = np.maximum.accumulate(ends + doc_offsets)
    boundaries = np.flatnonzero(starts + doc_offsets > np.append(-1, max_ends)[:-1])
    merged = {
        "start": starts[boundaries].astype(np.int32),
        "end": np.maximum.reduceat(ends, boundaries).astype(np.int32),
    }
    return pa.table({"id": ids[boundaries], "variant": variants[boundaries], **merged})


def _occurs_in_multiple_documents(
    ids: np.ndarray, group_starts: np.ndarray
) -> np.ndarray:
    is_shared = np.minimum.reduceat(ids, group_starts) < np.maximum.reduceat(
        ids, group_starts
    )
    return np.repeat(is_shared, np.diff(group_starts, append=len(ids)))


def _sliding_int64_view(data: np.ndarray, dtype: str) -> np.ndarray:
    """Return a zero-copy view of the 64-bit integer starting at each byte offset."""
    return np.ndarray(len(data) - 7, dtype, data, strides=1)


def _hash_windows(
    padded: np.ndarray, positions: slice | np.ndarray, width: int
) -> np.ndarray:
    """Compute a 32-bit hash of the ``width`` bytes at each position."""
    words = _sliding_int64_view(padded, "<u8")
    hashes = np.uint64(width)
    for offset in range(0, width, 8):
        hashes = (
            hashes
            ^ words[offset:][positions] << np.uint64(8 * max(0, offset + 8 - width))
        ) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)
    return hashes.astype(np.uint32)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values

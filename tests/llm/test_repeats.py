import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import queries, repeats
from riskloom.llm.repeats import remove_duplicate_spans
from riskloom.llm.suffix_sort import radix_sort
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_multiset,
    documents,
    generate_prose,
    read_rows,
    with_clashing_columns,
)


def reference_remove_repeats(rows, width: int):
    """Yield each row's ID, bytes, removed spans and remaining bytes, using a brute-force index of all windows."""
    rows = [
        (doc_id, math.inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    min_rank_by_window = {}
    for _, rank, data in sorted(rows, key=lambda row: row[1]):
        for start in range(len(data) - width + 1):
            min_rank_by_window.setdefault(data[start : start + width], rank)
    for doc_id, rank, data in rows:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if min_rank_by_window[data[start : start + width]] < rank:
                duplicate_mask[start : start + width] = b"x" * width
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, data, spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_reference(result, rows, width: int) -> None:
    actual = Counter(
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept))
        for row in result.collect()
    )
    assert actual == Counter(
        (doc_id, spans, remaining)
        for doc_id, _, spans, remaining in reference_remove_repeats(rows, width)
    )


@pytest.mark.parametrize("depth", [3, 8, 13])
def test_radix_sort_orders_suffixes_and_groups_duplicate_windows(depth):
    data = bytes(random.Random(depth).choices(b"\x00\xff", k=3000))
    windows = [data[start : start + depth] for start in range(len(data) - depth + 1)]
    suffixes, group_starts = radix_sort(
        np.frombuffer(data, np.uint8),
        np.arange(len(windows)),
        np.zeros(len(windows)),
        depth,
    )
    groups = [
        [windows[start] for start in group]
        for group in np.split(suffixes, group_starts[1:])
    ]
    assert groups == [
        [window] * n for window, n in sorted(Counter(windows).items()) if n > 1
    ]


def test_query_matches_brute_force_reference(spark, odd_dir):
    expected = Counter(
        (
            doc_id,
            len(data),
            len(data) - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, data, spans, remaining in reference_remove_repeats(
            read_rows(odd_dir), 50
        )
    )
    assert collect_multiset(queries.repeated_passages(spark, odd_dir)) == expected


def test_length_threshold_is_exact_and_windows_do_not_cross_documents(spark):
    text = generate_prose(1, 60)
    rows = [
        (1, text[:100]),
        (2, text[100:200]),
        (3, text[75:125]),
        (4, f"[{text[:49]}]"),
        (5, f"<{text[:50]}>"),
    ]
    result = remove_duplicate_spans(with_clashing_columns(documents(spark, rows, 1)))
    assert_clashing_columns_preserved(result, "removed", "kept")
    assert {row.doc_id: bytes(row.kept) for row in result.collect() if row.removed} == {
        5: b"<>"
    }


def test_handles_hot_keys_and_duplicates_across_multiple_shuffles(
    spark, limits, monkeypatch
):
    limits(lookupBytes=0)
    captured_hot_keys = []
    find_hot_keys = repeats._hot_keys
    monkeypatch.setattr(
        repeats,
        "_hot_keys",
        lambda *args: captured_hot_keys.append(find_hot_keys(*args))
        or captured_hot_keys[-1],
    )
    rows = [
        (i, generate_prose(0, 60) if i % 3 == 0 else generate_prose(i, 20))
        for i in range(90)
    ]
    rows += [
        (100 + i, f"{generate_prose(i % 40, 4)}{'-' * (20 + i)}{generate_prose(i, 4)}")
        for i in range(90)
    ]
    rows += [(None, rows[0][1]), (4, rows[0][1])]
    assert_matches_reference(
        remove_duplicate_spans(documents(spark, rows, 5), bucket_bytes=1500, fan_out=3),
        rows,
        50,
    )
    assert len(captured_hot_keys[0].value) > 0


@pytest.mark.parametrize("width", [2, 11])
def test_custom_thresholds_match_reference_on_small_alphabet(spark, width):
    rng = random.Random(width)
    rows = [(i, "".join(rng.choices("abé", k=rng.randrange(120)))) for i in range(60)]
    assert_matches_reference(
        remove_duplicate_spans(documents(spark, rows), width), rows, width
    )


def test_empty_input(spark, empty_dir):
    assert queries.repeated_passages(spark, empty_dir).count() == 0

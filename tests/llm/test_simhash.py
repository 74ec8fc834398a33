import random
import re
from collections import Counter
from itertools import pairwise

import pytest
import xxhash

from riskloom.llm import queries
from riskloom.llm.components import find_connected_components
from riskloom.llm.pivots import find_near_duplicate_edges
from riskloom.llm.simhash import drop_near_duplicates
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    read_rows,
    with_clashing_columns,
)


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(bool(words), len(words) - 2))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return set(components.values())


def find_near_duplicate_groups(fingerprints, max_distance: int = 3) -> set[frozenset]:
    pairs = (
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return connected_components(fingerprints, pairs)


def test_query_matches_all_pairs_reference(spark, odd_dir):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in read_rows(odd_dir)]
    expected = Counter()
    for group in find_near_duplicate_groups({fingerprint for _, fingerprint in rows}):
        members = [row for row in rows if row[1] in group]
        group_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected.update(
            (doc_id, f"{fingerprint:016x}", group_id) for doc_id, fingerprint in members
        )
    assert collect_multiset(queries.near_duplicates(spark, odd_dir)) == expected


@pytest.mark.parametrize(
    "max_distance, cell_rows", [(3, 1024), (3, 12), (0, 1024), (6, 200)]
)
def test_pivot_partitioning_preserves_connectivity_with_skewed_cells(
    spark, max_distance, cell_rows
):
    rng = random.Random(max_distance)
    centres = [rng.getrandbits(64) for _ in range(30)]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        for _ in range(900)
    )
    fingerprints = {
        (centres[rng.choice([0, rng.randrange(30)])] ^ mask) - 2**63
        for mask in flip_masks
    }
    fingerprints_df = spark.createDataFrame(
        [(fingerprint,) for fingerprint in fingerprints], "fingerprint long"
    ).coalesce(2)
    edges = find_near_duplicate_edges(
        fingerprints_df, max_distance, cell_rows=cell_rows
    ).collect()
    assert connected_components(fingerprints, edges) == find_near_duplicate_groups(
        fingerprints, max_distance
    )


def test_connected_components_on_chain_and_star_graphs(spark, limits):
    limits(lookupBytes=7_000)
    nodes = random.Random(0).sample(range(-500, 500), 150)
    edges = [
        *pairwise(nodes[:30]),
        *((nodes[30], node) for node in nodes[30:]),
        *pairwise(nodes[100:120]),
    ]
    roots = dict(
        find_connected_components(
            spark.createDataFrame(edges, "node long, root long").coalesce(2)
        ).collect()
    )
    assert roots == {
        node: min(group)
        for group in connected_components(nodes, edges)
        for node in group - {min(group)}
    }


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    long_text = generate_prose(7, 4000)
    rows = [
        *make_edge_case_rows(),
        *((500 + i, f"{long_text} copy{i % 5}") for i in range(20)),
    ]
    fingerprints = [reference_simhash(text) for _, text in rows]
    expected_ids = Counter(
        min(
            (
                row[0]
                for row, fingerprint in zip(rows, fingerprints)
                if fingerprint in group and row[0] is not None
            ),
            default=None,
        )
        for group in find_near_duplicate_groups(set(fingerprints))
    )
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, rows))
    )
    assert_clashing_columns_preserved(deduplicated_df)
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == expected_ids
    assert expected_ids[500] == 1 and expected_ids[501] == 0


def test_empty_input(spark, empty_dir):
    assert queries.near_duplicates(spark, empty_dir).count() == 0

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.exact_duplicates import ExactDeduplicator
from riskloom.llm.polynomial import PolynomialHash
from tests.comparison import assert_same_rows, connect_duckdb
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)

LONG_TEXT = generate_prose(7, 12_000)
ROWS = [
    *make_edge_case_rows(),
    (500, LONG_TEXT),
    (501, LONG_TEXT.replace(" ", " \t\r\n")),
    (501, LONG_TEXT.replace(" ", " \t\r\n")),
    (502, LONG_TEXT[:-1] + "#"),
    (503, LONG_TEXT + " "),
    (None, LONG_TEXT),
    (504, "\x0b"),
    (505, "Two Words"),
    (506, "Two\nWords"),
    (None, "only without an id"),
    (None, "only  without an id"),
]


def normalised(text: str | None) -> bytes:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "").encode()


def reference_fingerprint(
    content: bytes, polynomial: PolynomialHash = PolynomialHash()
) -> int:
    value = 0
    for byte in reversed(content):
        value = (value * polynomial.base + byte) % polynomial.modulus
    return value


def reference_groups(rows) -> dict[bytes, list]:
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[normalised(text)].append(doc_id)
    return groups


def reference_dedup_results(rows, polynomial: PolynomialHash) -> Counter:
    return Counter(
        (
            doc_id,
            len(content),
            reference_fingerprint(content, polynomial),
            ids[0],
            len(ids),
            rank == 0,
        )
        for content, ids in reference_groups(rows).items()
        for rank, doc_id in enumerate(ids)
    )


def collect_dedup_results(deduplicator: ExactDeduplicator, docs) -> Counter:
    return collect_multiset(deduplicator.groups(docs.select("doc_id", "text")))


def test_combined_chunk_fingerprints_match_full_fingerprint():
    first = b"\x00\xffleading"
    second = "träiling\x00".encode()
    combined = PolynomialHash().joined(
        reference_fingerprint(first), len(first), reference_fingerprint(second)
    )
    assert combined == reference_fingerprint(first + second)


@pytest.mark.parametrize("chunk_bytes, lookup_bytes", [(32 << 10, 1 << 20), (61, 0)])
def test_groups_and_fingerprints_match_reference_across_chunk_sizes(
    spark, limits, chunk_bytes, lookup_bytes
):
    limits(lookupBytes=lookup_bytes)
    deduplicator = ExactDeduplicator(chunk_bytes=chunk_bytes)
    assert collect_dedup_results(
        deduplicator, documents(spark, ROWS)
    ) == reference_dedup_results(ROWS, deduplicator.polynomial)


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    deduplicator = ExactDeduplicator(
        chunk_bytes=3, polynomial=PolynomialHash(modulus=5, base=2)
    )
    rows = [(i, f"{i % 150:08b}") for i in range(400)] + [
        (7, "00000111"),
        (7, "00001011"),
    ]
    assert collect_dedup_results(
        deduplicator, documents(spark, rows)
    ) == reference_dedup_results(rows, deduplicator.polynomial)


def test_drop_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [*ROWS, *((1000 + i, "a third of all rows") for i in range(len(ROWS) // 2))]
    docs = with_clashing_columns(documents(spark, rows)).withColumns(
        {"tag": F.lit(1), "serial": F.lit(2)}
    )
    deduplicated_df = ExactDeduplicator().drop(docs)
    assert deduplicated_df.columns == docs.columns
    assert_clashing_columns_preserved(deduplicated_df)
    actual = Counter(
        (row.doc_id, normalised(row.text)) for row in deduplicated_df.collect()
    )
    assert actual == Counter(
        (ids[0], content) for content, ids in reference_groups(rows).items()
    )


def test_groups_overwrites_output_columns_and_supports_custom_normalisation(spark):
    docs = with_clashing_columns(
        documents(spark, [(1, "a b"), (2, "a  b"), (3, "a b")])
    )
    groups_df = ExactDeduplicator(normalise=lambda text: text).groups(docs)
    assert_clashing_columns_preserved(groups_df, "fingerprint", "kept")
    assert collect_multiset(groups_df.select("doc_id", "keep_id")) == Counter(
        [(1, 1), (2, 2), (3, 1)]
    )


def test_query_matches_reference_sql(spark, odd_dir):
    expected = (
        connect_duckdb(odd_dir).sql(queries.EXACT_DUPLICATE_GROUPS_SQL).to_arrow_table()
    )
    assert_same_rows(queries.exact_duplicate_groups(spark, odd_dir).toArrow(), expected)


def test_empty_input(spark, empty_dir):
    assert queries.exact_duplicate_groups(spark, empty_dir).count() == 0
    assert ExactDeduplicator().drop(documents(spark, [])).count() == 0

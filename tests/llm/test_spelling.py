import random
from collections import Counter

import pytest

from riskloom.llm import spelling
from riskloom.llm.spelling import SpellingVariants, word_occurrences
from tests.frames import table
from tests.llm.corpus import (
    collect_multiset,
    documents,
    make_edge_case_rows,
    with_clashing_columns,
)
from tests.llm.plain_spelling import extract_words, find_variants


def group_variants(spark, words, **settings) -> Counter:
    return collect_multiset(
        SpellingVariants(**settings).group(table(spark, "word string", *words))
    )


def test_resolves_canonical_forms_with_ties_and_chains(spark):
    chain = {
        "abcde": 3,
        "abcdef": 6,
        "abcdefg": 12,
        "abcdefgh": 24,
        "xbcdefgh": 48,
        "xbcdefghé": 96,
    }
    counts = chain | {
        "haus😀": 3,
        "hausz": 6,
        "hausé": 6,
        "table": 3,
        "cable": 5,
        "tabel": 50,
        "tabl": 99,
        "fable": 2,
    }
    results_by_word = {
        row[0]: row[1:]
        for row in group_variants(spark, [*Counter(counts).elements(), None, ""])
    }
    assert {results_by_word[word][1] for word in chain} == {"xbcdefghé"}
    assert results_by_word["haus😀"] == ("hausz", "hausz", 3, 2, 6)
    assert results_by_word["table"] == (None, "table", 3, 1, None)
    assert results_by_word["tabel"] == (None, "tabel", 50, 0, None)
    assert set(results_by_word) == set(counts) - {"tabl", "fable"}


@pytest.mark.parametrize("bucket_pairs, lookup_bytes", [(10**9, 1 << 20), (6, 0)])
def test_grouping_matches_brute_force_on_dense_vocabulary(
    spark, limits, bucket_pairs, lookup_bytes
):
    limits(lookupBytes=lookup_bytes)
    rng = random.Random(0)
    words = [
        "".join(rng.choices("abé", [5, 3, 1], k=rng.randint(1, 9))) for _ in range(4000)
    ]
    actual = group_variants(
        spark, words, min_length=1, min_count=1, bucket_pairs=bucket_pairs
    )
    assert actual == find_variants(words, min_length=1, min_count=1)


def test_candidate_pairs_per_bucket_are_bounded_for_shared_suffix(spark, monkeypatch):
    rng = random.Random(0)
    max_pair_counts = []
    original_verified = spelling._verified

    def spy_verified(signatures_df):
        bucket_counts_df = (
            signatures_df.groupBy("bucket").pivot("is_chunked", [True, False]).count()
        )
        max_pair_counts.append(
            bucket_counts_df.selectExpr("coalesce(max(`true` * `false`), 0)").first()[0]
        )
        return original_verified(signatures_df)

    monkeypatch.setattr(spelling, "_verified", spy_verified)
    words = ["".join(rng.choices("abcdefg", k=5)) + "ation" for _ in range(3000)]
    assert group_variants(spark, words, min_count=1) == find_variants(
        words, min_count=1
    )
    assert (
        len(max_pair_counts) > 1
        and max(max_pair_counts) <= SpellingVariants.bucket_pairs
    )


def test_handles_edge_case_documents(spark):
    rows = [
        *make_edge_case_rows(),
        (900, f"{'a' * 3000} " * 5 + f"{'a' * 1500}b{'a' * 1500} " * 3 + "A×B÷ÿĀ"),
    ]
    occurrences_df = word_occurrences(
        with_clashing_columns(documents(spark, rows)).selectExpr("*", "0 AS word")
    )
    assert collect_multiset(occurrences_df) == Counter(
        (doc_id, word) for doc_id, text in rows for word in extract_words(text)
    )
    variants_df = SpellingVariants().group(
        occurrences_df.selectExpr("*", "0 AS n", "0 AS form")
    )
    assert collect_multiset(variants_df) == find_variants(
        word for _, text in rows for word in extract_words(text)
    )


def test_empty_input(spark):
    assert SpellingVariants().group(word_occurrences(documents(spark, []))).count() == 0


def test_dominance_must_exceed_one_to_prevent_cycles():
    with pytest.raises(ValueError, match="dominance"):
        SpellingVariants(dominance=1)

import random
import string
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from riskloom.llm.topics import FIXED_POINT_SCALE, TopicClustering
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)


def generate_topic_docs(n_docs: int, topics: list[int]) -> list[tuple]:
    """Generate English and German documents with a sixth of their words drawn from a topic-specific vocabulary."""
    rng, rows = random.Random(0), []
    for doc_id in range(n_docs):
        topic, lang = rng.choice(topics), rng.choice(["en", "en", "de"])
        words = [
            *generate_prose(doc_id, 100, lang).split(),
            *(f"Term{topic}x{rng.randrange(40)}," for _ in range(20)),
        ]
        rng.shuffle(words)
        rows.append((doc_id, " ".join(words), lang, f"subject {topic}"))
    return rows


def assign_topics(model, docs) -> list:
    return docs.select(
        "text",
        "lang",
        "source",
        model.topic(F.col("text"), F.col("lang")).alias("found"),
    ).collect()


@pytest.mark.parametrize(
    "subjects",
    [list(range(8)), [0] * 12 + [1] * 4 + [2] * 2 + [3]],
    ids=["equal", "skewed"],
)
def test_recovers_synthetic_topics_across_languages(spark, subjects):
    docs = documents(spark, generate_topic_docs(1500, subjects))
    n_topics = len(set(subjects))
    pair_counts = Counter(
        (row.source, row.found)
        for row in assign_topics(TopicClustering(n_topics).fit(docs), docs)
    )
    top_pairs = dict(pair_counts.most_common(n_topics))
    assert (
        len({subject for subject, _ in top_pairs})
        == len({topic for _, topic in top_pairs})
        == n_topics
    )
    assert sum(top_pairs.values()) >= 0.98 * 1500


def test_documents_without_topics_are_not_clustered_by_length(spark):
    docs = documents(
        spark,
        [
            (seed, generate_prose(seed, int(20 * 2 ** (seed / 200))))
            for seed in range(1200)
        ],
    )
    rows = assign_topics(TopicClustering(n_topics=4).fit(docs), docs)
    log_lengths = np.log([len(row.text) for row in rows])
    assignments = np.array([row.found for row in rows])
    cluster_means = np.array(
        [log_lengths[assignments == topic].mean() for topic in assignments]
    )
    assert cluster_means.var() < 0.1 * log_lengths.var()


def test_centroids_are_independent_of_partitioning(spark):
    rows = [*generate_topic_docs(200, [0, 1, 2]), *make_edge_case_rows()]
    single_partition, multi_partition = (
        TopicClustering(seed_docs=50).fit(documents(spark, rows, n)) for n in (1, 7)
    )
    np.testing.assert_array_equal(single_partition.centroids, multi_partition.centroids)


def test_single_pass_matches_dense_k_means_on_all_rows(spark):
    clustering = TopicClustering(
        n_topics=3, n_buckets=512, n_languages=1, n_passes=0, seed_docs=40
    )
    docs = with_clashing_columns(
        documents(
            spark,
            [
                *generate_topic_docs(200, [0, 1, 2]),
                *((*row, None) for row in make_edge_case_rows()),
            ],
        )
    )
    initial = clustering.fit(docs)
    updated = replace(clustering, n_passes=1).fit(docs)
    rows = assign_topics(initial, docs)
    counts = np.zeros((len(rows), 512))
    for doc_counts, row in zip(counts, rows):
        for word in filter(
            None,
            (
                w.decode().strip(string.punctuation)
                for w in (row.text or "").encode().split()
            ),
        ):
            doc_counts[
                xxhash.xxh32_intdigest(
                    "".join(char.lower()[0] for char in word).encode()
                )
                % 512
            ] += 1
    has_words, assignments = counts.any(axis=1), np.array([row.found for row in rows])
    assert (~has_words).sum() == 3 and not assignments[~has_words].any()

    counts, assignments, is_english = (
        counts[has_words],
        assignments[has_words],
        np.array([row.lang == "en" for row in rows])[has_words],
    )
    idf = 1 + np.floor(10 * np.log((len(counts) + 1) / ((counts > 0).sum(axis=0) + 1)))
    vectors = (counts > 0) * np.round(1 + np.log(np.maximum(counts, 1)), 1) * idf
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    strata = 2 * np.floor(np.log2((counts > 0).sum(axis=1))) + is_english
    for stratum in set(strata):
        vectors[strata == stratum] -= vectors[strata == stratum].mean(axis=0)
    similarity = vectors @ initial.centroids.T / FIXED_POINT_SCALE
    np.testing.assert_allclose(
        similarity[np.arange(len(assignments)), assignments],
        similarity.max(axis=1),
        atol=1e-3,
    )
    sums = np.array([vectors[assignments == topic].sum(axis=0) for topic in range(3)])
    np.testing.assert_allclose(
        updated.centroids / FIXED_POINT_SCALE,
        sums / np.linalg.norm(sums, axis=1, keepdims=True),
        atol=1e-3,
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, " ... ")], [(None, "same words")] * 5], ids=len
)
def test_degenerate_corpus_yields_single_topic(spark, rows):
    model = TopicClustering().fit(documents(spark, rows))
    assert {
        row.found
        for row in assign_topics(model, documents(spark, [*rows, (9, "other words")]))
    } == {0}

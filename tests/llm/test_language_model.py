import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from riskloom.llm import queries
from riskloom.llm.language_model import LanguageModel, LanguageModelConfig
from riskloom.llm.log_bilinear import LogBilinear
from tests.comparison import assert_same_rows
from tests.llm.corpus import documents, generate_prose, read_rows, with_clashing_columns


def random_model() -> LogBilinear:
    size = len(LogBilinear.unigram(np.full(5, 0.2), 2, 3, seed=0).weights)
    return LogBilinear(np.random.default_rng(0).normal(0, 0.7, size), 5, 2, 3)


def reference_tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


def test_probabilities_sum_to_one_for_each_context():
    contexts = np.repeat([[0, 1], [5, 5], [4, 5]], 5, axis=0)
    log_probs = random_model().log_probabilities(contexts, np.tile(np.arange(5), 3))
    np.testing.assert_allclose(np.exp(log_probs).reshape(3, 5).sum(axis=1), 1)


def test_noise_contrastive_gradient_matches_finite_differences():
    model = random_model()
    rng = np.random.default_rng(1)
    contexts = rng.integers(6, size=(2, 4, 2))
    symbols = rng.integers(5, size=(2, 4))
    noise = rng.integers(5, size=(2, 3))
    log_rates = rng.normal(size=5)

    def compute_loss(weights):
        candidate = LogBilinear(weights, *model.sizes)
        total = 0
        for group, row in np.ndindex(symbols.shape):
            prediction = (
                candidate.contexts[contexts[group, row]].ravel() @ candidate.positions
            )
            odds = np.exp(candidate.targets @ [*prediction, 1] - log_rates)
            total += (
                np.log1p(1 / odds[symbols[group, row]])
                + np.log1p(odds[noise[group]]).sum()
            )
        return total

    step = rng.normal(0, 1e-7, len(model.weights))
    predicted_delta = (
        model.contrast_gradient(contexts, symbols, noise, log_rates) @ step
    )
    assert compute_loss(model.weights + step) - compute_loss(
        model.weights
    ) == pytest.approx(predicted_delta, rel=1e-4)


def test_baseline_matches_unigram_reference_and_model_outperforms_it_on_holdout(
    spark, odd_dir
):
    rows = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(b"%d" % doc_id) % 7 == 2,
            reference_tokens(text),
        )
        for doc_id, text in read_rows(odd_dir)
    ]
    counts = Counter(
        token for _, held_out, tokens in rows if not held_out for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = pa.Table.from_pylist(
        [
            {
                "doc_id": doc_id,
                "held_out": held_out,
                "n_tokens": len(tokens),
                "n_known": sum(token in counts for token in tokens),
                "train_tokens": counts.total(),
                "base_score": sum(
                    math.log10((counts[token] + 1) / smoothed_total) for token in tokens
                ),
            }
            for doc_id, held_out, tokens in rows
        ]
    )
    scores = queries.language_model_scores(spark, odd_dir).toArrow()
    assert_same_rows(scores.drop_columns("score"), expected)
    scores = scores.to_pandas()
    assert np.isfinite(scores.score).all() and (scores.score < 0).all()
    assert (
        scores.score[scores.held_out].sum() > scores.base_score[scores.held_out].sum()
    )


def test_learns_word_order_and_join_scores_match_broadcast_scores(spark, limits):
    rng = random.Random(0)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join((words * 3)[rng.randrange(40) :][:60]) for _ in range(300)]
    train_docs = documents(spark, enumerate(texts), 1)
    eval_docs = [
        (1, " ".join(words)),
        (2, " ".join(rng.sample(words, 40))),
        (3, "unseen " * 50),
        (3, None),
    ]
    eval_docs = with_clashing_columns(documents(spark, eval_docs, 1))

    def fit_and_score(broadcast_tokens):
        config = LanguageModelConfig(
            30, 16, batch_size=64, n_averagings=1, broadcast_tokens=broadcast_tokens
        )
        return (
            LanguageModel.fit(train_docs, config)
            .score(eval_docs)
            .toArrow()
            .sort_by("doc_id")
        )

    broadcast_scores = fit_and_score(1000)
    ordered, shuffled = broadcast_scores.to_pylist()[:2]
    assert ordered["base_score"] == pytest.approx(shuffled["base_score"])
    assert (
        ordered["score"] > ordered["base_score"] / 3
        and shuffled["score"] < shuffled["base_score"]
    )
    limits(lookupBytes=0)
    assert_same_rows(fit_and_score(5), broadcast_scores)


def test_fit_is_independent_of_partitioning_and_vocabulary_includes_long_tokens(spark):
    rows = [
        (i % 50 or None, f"{generate_prose(i, 80)} {'x' * 100} " * 2) for i in range(60)
    ]
    config = LanguageModelConfig(
        frequent_words=50, batch_size=256, n_averagings=2, shard_tokens=2000
    )
    reference, *networks = (
        LanguageModel.fit(documents(spark, rows, n), config).network for n in (1, 4, 32)
    )
    assert all(
        np.array_equal(reference.model.weights, network.model.weights)
        for network in networks
    )
    frequent, unseen = reference.symbols(pa.array(["x" * 100, "x" * 101]))
    assert frequent < 50 <= unseen


def test_save_and_load_preserves_scores(spark, tmp_path):
    docs = documents(spark, [(i, generate_prose(i, 100)) for i in range(20)], 1)
    model = LanguageModel.fit(
        docs, LanguageModelConfig(frequent_words=50, n_averagings=1)
    )
    model.save(str(tmp_path))
    assert_same_rows(
        LanguageModel.load(spark, str(tmp_path)).score(docs).toArrow(),
        model.score(docs).toArrow(),
    )


def test_empty_training_set_has_no_known_tokens(spark):
    model = LanguageModel.fit(documents(spark, []), LanguageModelConfig(n_averagings=1))
    (row,) = model.score(documents(spark, [(1, "two words")])).collect()
    assert row[:4] == (1, 3, 0, 0) and row.score == pytest.approx(
        -3 * math.log10(LanguageModelConfig().word_classes)
    )


def test_empty_input(spark, empty_dir):
    assert queries.language_model_scores(spark, empty_dir).count() == 0

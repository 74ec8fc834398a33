"""Tests for PII detection and redaction. All addresses, numbers and keys are synthetic."""

import hashlib
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.pii import PersonalDataFinder
from riskloom.llm.pii_examples import generate_synthetic_examples
from riskloom.llm.pii_spans import (
    BASE_KINDS,
    WINDOW_CORE,
    find_base_spans,
    redact_spans,
    symbol_table,
    tag_texts,
    tagged_spans,
)
from riskloom.llm.tagger import Tagger
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TEXT_WITH_SECRET,
    documents,
    generate_prose,
    read_rows,
    with_clashing_columns,
)

FAKE_SECRET = "3f9a1c77e0b24d5f8a6c19e4b7d20f5c8e3a6b91"
FRAGMENTS = [
    *"a.@-+ (é0٣",
    "1.",
    "0255.",
    "256",
    "a@b.c",
    "+1 234",
    "4111 1111 1111 1111",
    "0" * 7,
]


def digits(text: str) -> list[int]:
    return [int(char) for char in text if char in "0123456789"]


def passes_luhn(text: str) -> bool:
    return (
        sum(digits(text)[::-2]) + sum(2 * d - 9 * (d > 4) for d in digits(text)[-2::-2])
    ) % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(digits(value)) <= 19 and passes_luhn(value),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(digits(value)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    matches = (
        (kind, m)
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    )
    return sorted(
        ((kind, *match.span()) for kind, match in matches), key=lambda span: span[1]
    )


@pytest.fixture(scope="module")
def finder():
    return PersonalDataFinder.fit(
        generate_synthetic_examples(
            [generate_prose(0, 3000), generate_prose(1, 3000, "de")], 3000, seed=0
        )
    )


@settings(max_examples=1000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_base_spans_match_reference_patterns(parts):
    assert find_base_spans("".join(parts)) == reference_spans("".join(parts))


def test_long_character_runs_take_linear_time():
    assert find_base_spans(
        f"{'a' * 300_000} {'7' * 300_000} @ 1.2.3.{'0' * 5000}4"
    ) == [("ip", 600_004, 605_011)]


def small_tagger() -> Tagger:
    rng = np.random.default_rng(0)
    return Tagger(
        *(
            weights + rng.normal(0, 0.4, weights.shape)
            for weights in Tagger.untrained(4, 3, 2, 3, seed=0)
        )
    )


def test_gradients_match_finite_differences():
    tagger = small_tagger()
    rng = np.random.default_rng(1)
    batch = rng.integers(4, size=(6, 5)), rng.integers(3, size=(6, 5))
    loss, gradients = tagger.loss_and_gradients(*batch)
    for name, gradient in zip(Tagger._fields, gradients):
        step = rng.normal(0, 1e-7, gradient.shape)
        perturbed = tagger._replace(**{name: getattr(tagger, name) + step})
        assert perturbed.loss_and_gradients(*batch)[0] - loss == pytest.approx(
            np.vdot(gradient, step), rel=1e-3
        )


@pytest.mark.parametrize("transition_scale", [1, 0.01])
def test_decoding_returns_most_likely_tag_sequence(transition_scale):
    tagger = small_tagger()._replace(
        transitions=small_tagger().transitions * transition_scale
    )
    windows = np.random.default_rng(2).integers(4, size=(3, 30))
    for window, tags in zip(windows.T, tagger.best_tags(windows).T):
        paths = product(range(3), repeat=3)
        losses = {
            path: tagger.loss_and_gradients(window[:, None], np.array(path)[:, None])[0]
            for path in paths
        }
        assert tuple(tags) == min(losses, key=losses.get)


def test_exact_span_precision_and_recall_on_holdout(finder):
    texts, spans = zip(
        *generate_synthetic_examples([generate_prose(5, 3000)], 300, seed=7)
    )
    tags = tag_texts(finder.tagger, symbol_table(), texts)
    predicted = {
        (i, span)
        for i, text in enumerate(texts)
        for span in tagged_spans(text, tags[i])
    }
    expected = {(i, span) for i, text_spans in enumerate(spans) for span in text_spans}
    assert len(predicted & expected) > 0.93 * max(len(predicted), len(expected))


def test_detects_full_secret_across_window_boundaries(finder):
    starts = range(WINDOW_CORE - 70, WINDOW_CORE + 30)
    texts = [
        f"{generate_prose(3, 200)[: start - 1]} {FAKE_SECRET} {generate_prose(4, 90)}"
        for start in starts
    ]
    for start, text, tags in zip(
        starts, texts, tag_texts(finder.tagger, symbol_table(), texts)
    ):
        assert list(tagged_spans(text, tags)) == [
            ("secret", start, start + len(FAKE_SECRET))
        ]


@pytest.mark.parametrize(
    "key",
    ["qZbTkWxLmRaVnYcHsJdPuGfKwEoXtBiN", "hQ7mXcLbVrTzKaWnYdGsPjUeFk2oRxBtNiMwCyDl"],
)
def test_detects_secrets_with_few_or_no_digits(finder, key):
    # These keys are synthetic test data.
    text = f'A made-up token = "{key}" in a text'
    (tags,) = tag_texts(finder.tagger, symbol_table(), [text])
    assert (
        redact_spans(text, list(tagged_spans(text, tags)))
        == 'A made-up token = "[SECRET]" in a text'
    )


@pytest.mark.parametrize("kind", ["ip", "card", "phone"])
def test_ignores_words_tagged_as_numeric_pii(kind):
    assert not list(tagged_spans("chapter12", np.full(9, BASE_KINDS.index(kind) + 1)))


# Handwritten samples, independent of the templates used to train the tagger.
NON_PII_SAMPLES = """Years 1990 1991 1992 1993
pi is 3.14159265358979
1700000000 and 2023-11-14T22:13:20Z
ISBN 978-3-16-148410-0
see https://wiki.example.org/wiki/Special:RecentChanges?limit=500
ÈÉÈQUEPAÈ!! INTERNATIONALIZATIONS!! DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT
The light year is 9,460,730,472,580,800 metres, or 9.4607e15.
Scores were 12 15 19 22 31 44 57 63 in the eight rounds.
Released as v10.15.7-beta2 on 2020-09-24 at 17:05:59.
Coordinates 48.858370, 2.294481 lie in the 7th district.
Call std::vector::push_back(42) twice, then HTTP/1.1 404 follows.
Rindfleischetikettierungsüberwachungsaufgabenübertragungsgesetz von 1999
Order 20231114-0042 weighs 1234.5678 kg and costs €1.299,00.
DOI 10.1000/182.2019.0417, pages 1021-1034.""".splitlines()
PII_SAMPLES = {
    "Her number is 202-555-0173, mornings only.": "202-555-0173",
    "Fax: (030) 555-0142 (office)": "(030) 555-0142",
    "Charged 5500 0000 0000 0005 twice.": "5500 0000 0000 0005",
    "Mail zoë_b@poste.example.fr for details.": "zoë_b@poste.example.fr",
    "Host 2001:db8:85a3:77c1:9d20:8a2e:3701:7334 is down.": "2001:db8:85a3:77c1:9d20:8a2e:3701:7334",
    "export SESSION=9c1185a5c5e9fc54612808977ee8f548 # rotate": "9c1185a5c5e9fc54612808977ee8f548",
    "カード ４１１１１１１１１１１１１１１２ です": "４１１１１１１１１１１１１１１２",
}


def test_detects_pii_in_handwritten_samples_without_false_positives(finder):
    texts = [*NON_PII_SAMPLES, *PII_SAMPLES]
    spans = map(tagged_spans, texts, tag_texts(finder.tagger, symbol_table(), texts))
    detected = {
        text: [text[start:end] for _, start, end in text_spans]
        for text, text_spans in zip(texts, spans)
    }
    assert not any(detected[text] for text in NON_PII_SAMPLES)
    assert all(
        len(detected[text]) == 1 and value in detected[text][0]
        for text, value in PII_SAMPLES.items()
    ), detected


def test_redacts_pii_missed_by_regex_and_preserves_clean_text(spark, finder):
    expected = {
        "Write to jürgen.77@post.example.org or call (555) 010-4477 today.": "Write to [EMAIL] or call [PHONE] today.",
        f'The card 4111111111111112 and token = "{FAKE_SECRET}" came from 10.1.22.3': (
            'The card [CARD] and token = "[SECRET]" came from [IP]'
        ),
    }
    expected |= {
        text: text
        for text in [
            *EDGE_CASE_TEXTS,
            generate_prose(9, 20_000),
            "Version 2.0 of 2019 costs $12.50, or 15% less.",
        ]
    }
    expected[TEXT_WITH_SECRET] = 'A made-up token = "[SECRET]" in a text'
    docs = with_clashing_columns(documents(spark, [(1, text) for text in expected], 1))
    assert dict(docs.select("text", finder.redact("text")).collect()) == expected


def test_save_and_load_preserves_tagger_weights(spark, finder, tmp_path):
    finder.save(spark, str(tmp_path / "tagger"))
    assert all(
        map(
            np.array_equal,
            PersonalDataFinder.load(spark, str(tmp_path / "tagger")).tagger,
            finder.tagger,
        )
    )


def test_overlapping_spans_share_a_placeholder():
    assert (
        redact_spans(
            "0123456789", [("phone", 1, 5), ("card", 2, 7), ("ip", 3, 4), ("ip", 8, 9)]
        )
        == "0[PHONE]7[IP]9"
    )


def test_query_handles_edge_case_rows(spark, odd_dir):
    expected, spans_by_digest = Counter(), {}
    for doc_id, text in read_rows(odd_dir):
        spans = reference_spans(text or "")
        formatted_spans = [f"{kind}:{start}:{end}" for kind, start, end in spans]
        digest = hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        expected[
            doc_id,
            *(sum(span[0] == kind for span in spans) for kind in BASE_KINDS),
            digest,
        ] += 1
        spans_by_digest[digest] = formatted_spans
    rows = queries.personal_data(spark, odd_dir).collect()
    assert Counter(row[:-1] for row in rows) == expected
    assert all(
        set(spans_by_digest[row.base_sha256]) <= set(row.spans.split(","))
        for row in rows
    )
    assert any("secret" in row.spans for row in rows)


def test_empty_input(spark, empty_dir):
    assert queries.personal_data(spark, empty_dir).count() == 0

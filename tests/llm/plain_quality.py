"""Pure-Python reference implementation of the quality rules with their default thresholds."""

import math
import re
import statistics
import unicodedata
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

CHARACTER_CLASSES = {
    "small": ("Ll", "Lo", "Lm", "M"),
    "capital": ("Lu", "Lt"),
    "digit": ("N",),
    "symbol": ("S",),
}
BINS = ["small", "space", "capital", "digit", "symbol", "other"]


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def class_of(character: str) -> str:
    if character in " \t\n\x0b\x0c\r":
        return "space"
    category = "S" if character in "#*$%&|<>" else unicodedata.category(character)
    return next(
        (
            name
            for name, categories in CHARACTER_CLASSES.items()
            if category.startswith(categories)
        ),
        "other",
    )


def character_counts(text: str) -> list[int]:
    counts = Counter(map(class_of, text))
    return [counts[name] for name in BINS]


def distance(observed, reference) -> float | None:
    if not reference or not sum(observed):
        return None
    pairs = [
        (obs / sum(observed), ref / sum(reference))
        for obs, ref in zip(observed, reference, strict=True)
    ]
    return math.sqrt(
        abs(sum(p * math.log2(2 * p / sum(pair)) for pair in pairs for p in pair if p))
        / 2
    )


def median_character_shares(texts: list[str]) -> list[float] | None:
    def round_half_up(share: float) -> float:
        return float(Decimal(str(share)).quantize(Decimal("0.001"), ROUND_HALF_UP))

    shares = [
        [round_half_up(n / len(text)) for n in character_counts(text)] for text in texts
    ]
    return (
        [statistics.median(column) for column in zip(*shares)]
        if len(texts) >= 15
        else None
    )


def word_counts(words: list[str], common_words: list[str]) -> list[int]:
    counts = [words.count(word) for word in common_words]
    return [*counts, len(words) - sum(counts)]


def build_reference_stats(texts: list[str]) -> tuple:
    words = split_words(" ".join(texts).lower())
    counts = Counter(
        word
        for word in words
        if all(unicodedata.category(letter)[0] in "LM" for letter in word)
    )
    common_words = sorted(counts, key=lambda word: (-counts[word], word))[:24]
    return (
        median_character_shares(texts),
        common_words,
        word_counts(words, common_words),
    )


def evaluate_quality(
    text: str, ref_char_shares, common_words: list[str], ref_word_counts
) -> tuple:
    """Return the expected ``kept``, ``char_distance`` and ``word_distance`` values for a text."""
    words = split_words(text)
    counts = word_counts(split_words(text.lower()), common_words)
    char_distance = distance(character_counts(text), ref_char_shares)
    word_distance = distance(counts, ref_word_counts)
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_indices = {
        start + i
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    if len(words) < 10 or 5 * len(repeated_indices) > len(words):
        return False, char_distance, word_distance

    sampling_noise = 1 / (8 * math.log(2) * len(words))
    check_words = bool(ref_word_counts) and len(words) >= 40
    is_list = check_words and sum(counts[:-1]) / len(words) < 0.5 * sum(
        ref_word_counts[:-1]
    ) / sum(ref_word_counts)
    char_threshold = 0.18 if is_list else math.sqrt(0.18**2 + 3 * 5 * sampling_noise)
    is_char_outlier = len(text) >= 100 and (char_distance or 0) > char_threshold
    is_word_outlier = check_words and word_distance > math.sqrt(
        0.25**2 + 1.25 * len(common_words) * sampling_noise
    )
    return not (is_char_outlier or is_word_outlier), char_distance, word_distance


def expected_quality_results(rows: list[tuple]) -> list[tuple]:
    """Apply ``evaluate_quality`` to each ``(text, lang)`` row, using reference statistics built from all rows."""
    fallback = median_character_shares([text for text, _ in rows if text]), [], None
    by_language = {
        lang: [text for text, key in rows if text and key == lang]
        for _, lang in rows
        if lang is not None
    }
    references = {
        lang: build_reference_stats(texts)
        for lang, texts in by_language.items()
        if len(texts) >= 15
    }
    return [
        evaluate_quality(text or "", *references.get(lang, fallback))
        for text, lang in rows
    ]

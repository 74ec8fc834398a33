"""Detect PII spans in a batch of texts. Spans are (kind, start, end) tuples in code points, with an exclusive end."""

import re
import sys
from collections.abc import Iterator, Sequence
from functools import cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from riskloom.llm.batches import concat_ranges, start_offsets
from riskloom.llm.tagger import Tagger

Span = tuple[str, int, int]

BASE_KINDS = ("email", "ip", "card", "phone")
# A character's tag is the 1-based index of its kind in this tuple, or 0 if it is not PII.
KINDS = (*BASE_KINDS, "secret")
# Each character is encoded for the tagger as the 1-based index of the first pattern it matches. Symbol 0 is padding.
SYMBOLS = (
    r"\d",
    "[a-f]",
    "[A-F]",
    "[G-Z]",
    r"[^\W_]",
    " ",
    r"\s",
    *map(re.escape, ".,@+-()/:_="),
    "[\"']",
    ".",
)
WINDOW_CORE = 320
WINDOW_MARGIN = 24
WINDOW_BATCH_SIZE = 1536

# The email and IP patterns also match a bare prefix, which is filtered out later. This gives the same results as a
# strict pattern but avoids retrying at every character of the prefix, which takes quadratic time on long runs.
_EMAIL = re.compile(r"[A-Za-z0-9._%+-]+(@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)?")
_IP = re.compile(r"[0-9]+((\.[0-9]+){3})?")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A tagged span must overlap a match of its kind's pattern. This rejects false positives: numbers inside longer ones
# (such as decimals, times or ISBNs), lists of years tagged as cards, and ordinary or all-caps words tagged as secrets.
_STANDALONE_NUMBER_TEMPLATE = r"(?<!\d)(?<!\d[.,:-])(?:{})(?![.,:-]?\d)"
_CONFIRMATION_PATTERNS = {
    "email": r"\w@\w",
    "ip": r"\d\.\d{1,3}\.\d{1,3}\.\d|(?i:\b[\da-f]{1,4}::[\da-f]{1,4}\b|(?:[\da-f]{1,4}:){5})",
    "card": _STANDALONE_NUMBER_TEMPLATE.format(
        r"\d{14,19}|(?!(?:(?:19|20)\d\d[ -]){3})\d{4}[ -](?:\d{4}[ -]\d{4}|\d{6})[ -]\d{2,7}"
    ),
    "phone": _STANDALONE_NUMBER_TEMPLATE.format(
        r"(?:\+\d|\(\d{2,5}\)|0\d{1,4}[ /-])[\d ().-]{5,16}\d|\d{3}[ .-]\d{3}[ .-]\d{4}"
    ),
    "secret": r"(?<![^\W_])(?![A-Z]?[a-z]+\b|[A-Z]+\b|\d+\b)[A-Za-z\d]{20,}+(?![^\W_])",
}
_CONFIRMATION_PATTERNS = {
    kind: re.compile(pattern) for kind, pattern in _CONFIRMATION_PATTERNS.items()
}


def find_base_spans(text: str) -> list[Span]:
    """Return the sorted spans of the base regex patterns: the leftmost matches of each kind that pass validation."""
    spans = []
    if "@" in text:
        spans += [
            ("email", *match.span()) for match in _EMAIL.finditer(text) if match[1]
        ]
    if any(digit in text for digit in "0123456789"):
        spans += [
            ("ip", *match.span())
            for match in _IP.finditer(text)
            if match[1] and _is_ipv4_address(match[0])
        ]
        spans += [
            ("card", *match.span())
            for match in _CARD.finditer(text)
            if _passes_luhn_check(_extract_digits(match[0]))
        ]
        spans += [
            ("phone", *match.span())
            for match in _PHONE.finditer(text)
            if 10 <= len(_extract_digits(match[0])) <= 15
        ]
    return sort_spans(spans)


def sort_spans(spans: list) -> list:
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


@cache
def symbol_table() -> np.ndarray:
    """Build a lookup table from Unicode code point to symbol ID."""
    pattern = re.compile("|".join(f"({symbol})" for symbol in SYMBOLS))
    return np.array(
        [pattern.match(chr(code)).lastindex for code in range(sys.maxunicode + 1)],
        np.uint8,
    )


def to_symbols(text: str, table: np.ndarray) -> np.ndarray:
    return table.take(np.frombuffer(text.encode("utf-32-le"), "<u4"))


def tag_texts(
    tagger: Tagger, table: np.ndarray, texts: Sequence[str]
) -> list[np.ndarray]:
    """Predict a tag for every character with overlapping windows, using the window whose core contains the character.

    Each text is windowed from its own start and padded, so its tags are independent of the other texts in the batch.
    """
    lengths = np.array([len(text) for text in texts])
    n_windows = -(-lengths // WINDOW_CORE)
    text_offsets = start_offsets(n_windows * WINDOW_CORE + WINDOW_MARGIN)
    symbols = np.zeros(
        text_offsets[-1] + (n_windows[-1] + 1) * WINDOW_CORE + 2 * WINDOW_MARGIN,
        np.uint8,
    )
    for offset, text in zip(text_offsets + WINDOW_MARGIN, texts):
        symbols[offset : offset + len(text)] = to_symbols(text, table)

    window_starts = np.repeat(text_offsets, n_windows) + WINDOW_CORE * concat_ranges(
        np.zeros_like(n_windows), n_windows
    )
    windows = sliding_window_view(symbols, WINDOW_CORE + 2 * WINDOW_MARGIN)
    core_tags = np.empty((len(window_starts), WINDOW_CORE), np.uint8)
    for batch_start in range(0, len(window_starts), WINDOW_BATCH_SIZE):
        tags = tagger.best_tags(
            windows[window_starts[batch_start : batch_start + WINDOW_BATCH_SIZE]].T
        )
        core_tags[batch_start : batch_start + WINDOW_BATCH_SIZE] = tags[
            WINDOW_MARGIN:-WINDOW_MARGIN
        ].T
    return [
        core_tags.ravel()[offset:][:length]
        for offset, length in zip(start_offsets(n_windows) * WINDOW_CORE, lengths)
    ]


def tagged_spans(text: str, tags: np.ndarray) -> Iterator[Span]:
    """Convert a text's character tags to spans, merging contiguous tagged characters across window boundaries.

    Each span is expanded to whole alphanumeric runs so that numbers are never partially covered. It is kept only if it
    overlaps a confirmation pattern match. It then takes the most likely confirmed kind and extends over that match.
    """
    boundaries = np.flatnonzero(np.diff(tags > 0, prepend=False, append=False)).tolist()
    candidates = []
    for start, end in zip(boundaries[::2], boundaries[1::2]):
        prev_end = candidates[-1][1] if candidates else 0
        while start > prev_end and text[start - 1 : start + 1].isalnum():
            start -= 1
        end = max(end, prev_end)
        while end < len(text) and text[end - 1 : end + 1].isalnum():
            end += 1
        candidates.append(
            (candidates.pop()[0] if candidates and start <= prev_end else start, end)
        )
    prev_end = 0
    for start, end in candidates:
        tag_counts = np.bincount(tags[start:end], minlength=len(KINDS) + 1)[1:]
        start, end = end - len(text[start:end].lstrip()), start + len(
            text[start:end].rstrip()
        )
        if end > prev_end and (span := _confirm_span(text, start, end, tag_counts)):
            prev_end = span[2]
            yield span


def _confirm_span(
    text: str, start: int, end: int, tag_counts: np.ndarray
) -> Span | None:
    for kind in (KINDS[index] for index in np.argsort(-tag_counts, kind="stable")):
        for match in _CONFIRMATION_PATTERNS[kind].finditer(
            text, max(0, start - WINDOW_MARGIN), end + WINDOW_MARGIN
        ):
            if match.start() < end and start < match.end():
                return kind, min(start, match.start()), max(end, match.end())
    return None


def redact_spans(text: str, spans: Sequence[Span]) -> str:
    """Replace each span with a placeholder such as ``[EMAIL]``. Spans must be sorted; overlapping spans are merged."""
    parts, prev_end = [], 0
    for kind, start, end, *_ in spans:
        if start >= prev_end:
            parts += [text[prev_end:start], f"[{kind.upper()}]"]
        prev_end = max(prev_end, end)
    return "".join([*parts, text[prev_end:]])


def _extract_digits(text: str) -> str:
    return re.sub("[^0-9]+", "", text)


def _is_ipv4_address(text: str) -> bool:
    octets = [octet.lstrip("0") for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)


def _passes_luhn_check(digits: str) -> bool:
    """Return whether the number has 14 to 19 digits and a valid Luhn checksum."""
    if not 14 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )

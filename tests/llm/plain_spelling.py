"""Reference implementation that finds spelling variants by enumerating every single-character edit of each word."""

import re
from collections import Counter


def extract_words(text: str | None) -> list[str]:
    return re.findall(
        "[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def generate_edits(word: str, alphabet: set[str]):
    for i in range(len(word) + 1):
        for letter in ("", *alphabet):
            yield word[:i] + letter + word[i:]
            yield word[:i] + letter + word[i + 1 :]


def find_variants(words, min_length: int = 5, min_count: int = 3) -> Counter:
    """Return a multiset of ``(word, form, root, n, n_near, form_n)`` rows."""
    counts = Counter(word for word in words if word and len(word) >= min_length)
    counts = {word: n for word, n in counts.items() if n >= min_count}
    alphabet = set("".join(counts))
    forms = {}
    neighbours = {}
    for word, n in counts.items():
        neighbours[word] = {
            edit
            for edit in generate_edits(word, alphabet)
            if edit in counts and edit != word
        }
        best = min(
            neighbours[word],
            key=lambda candidate: (-counts[candidate], candidate),
            default=None,
        )
        forms[word] = best if best and counts[best] >= 2 * n else None

    def find_root(word: str) -> str:
        return find_root(forms[word]) if forms[word] else word

    return Counter(
        (
            word,
            form,
            find_root(word),
            counts[word],
            len(neighbours[word]),
            counts.get(form),
        )
        for word, form in forms.items()
    )

"""Generate labeled training examples by injecting synthetic PII and hard negatives into unlabeled corpus text."""

import random
import re
import string
from collections.abc import Iterator, Sequence

# Character set for each format placeholder. In addition, W expands to a corpus word and N to an integer up to 255.
_ALPHABETS = {
    "#": string.digits,
    "x": string.digits + "abcdef",
    "X": string.digits + "ABCDEF",
    "z": string.digits + string.ascii_letters,
}
# Common formats for each kind of PII, followed by hard negatives that must not be tagged as PII.
PII_FORMATS = {
    "email": [
        "W@W.com",
        "W.W@W.org",
        "W##@W.W.net",
        "W.##@W#.W.com",
        "W_W@W-W.de",
        "W+W@W.co.uk",
    ],
    "ip": [
        "N.N.N.N",
        "10.N.N.N",
        "192.168.N.N",
        "2001:db8:xxxx:xxxx:xxxx:xxxx:xxxx:xxxx",
        "fe80::xxxx:xxx:xxxx:xxxx",
    ],
    "card": [
        "################",
        "4###############",
        "3##############",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ],
    "phone": [
        "+# (###) ###-####",
        "(###) ###-####",
        "###-###-####",
        "+## ## #### ####",
        "+###########",
        "0###/#######",
    ],
    "secret": ["x" * 32, "x" * 40, "x" * 64, "X" * 32, "X" * 40, "z" * 32, "z" * 40],
}
HARD_NEGATIVE_FORMATS = """
    # ## ### 19## 20## ##### ###### #.# #.#.# v#.## ##.## #,### #,###,### $##.## ##%
    20##-0#-1# ##/##/20## ##:## ##:##:## 19##-20## (19##) [##] @W W# W.com
""".split()
_CONTEXT_TEMPLATES = ["{}"] * 8 + [
    "{},",
    "{}.",
    "{}!!",
    "({})",
    '"{}"',
    "<{}>",
    "W: {}",
    'W = "{}"',
    "W={}",
    "{}***",
    "| {} |",
]
_FALLBACK_WORDS = "Please write to us if you have a question about the account, and we will answer it.".split()


def generate_synthetic_examples(
    texts: Sequence[str], n_examples: int, seed: int
) -> Iterator[tuple[str, list[tuple[str, int, int]]]]:
    """Yield synthetic texts with their (kind, start, end) spans. Input words that may be PII are filtered out first."""
    rng = random.Random(seed)
    words = [
        word
        for text in texts
        for word in text.split()
        if len(word) < 60 and not re.search(r"[\d@]", word)
    ]
    words += _FALLBACK_WORDS
    alpha_words = [
        lowercased for word in words if (lowercased := word.lower()).isalpha()
    ]

    def expand_placeholder(char: str) -> str:
        if char in _ALPHABETS:
            return rng.choice(_ALPHABETS[char])
        return (
            rng.choice(alpha_words)
            if char == "W"
            else str(rng.randrange(256)) if char == "N" else char
        )

    for _ in range(n_examples):
        text, spans = "", []
        for _ in range(rng.randint(1, 8)):
            start = rng.randrange(len(words))
            text += "".join(
                word + rng.choice(" " * 15 + "\n")
                for word in words[start : start + rng.randrange(8)]
            )
            kind = rng.choice([*PII_FORMATS, None, None, None])
            value = "".join(
                map(
                    expand_placeholder,
                    rng.choice(PII_FORMATS.get(kind, HARD_NEGATIVE_FORMATS)),
                )
            )
            prefix, suffix = "".join(
                map(expand_placeholder, rng.choice(_CONTEXT_TEMPLATES))
            ).split("{}")
            if kind:
                spans.append((kind, len(text + prefix), len(text + prefix + value)))
            text += f"{prefix}{value}{suffix} "
        yield text.rstrip(), spans

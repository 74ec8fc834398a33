"""Quality rules: counts of repetition, and how far a text is from what is usual in its language.

Two histograms describe a text: its characters by class, and its words as each of the language's commonest or none of
them. Each is compared with the language's reference by the Jensen-Shannon distance, which runs from 0 to 1. Shouting
and symbol spam show in the first, menus and keyword lists in the second.

Everything is a built-in expression. Judging is one pass over the texts that doesn't shuffle them.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.columns import (
    restore_columns,
    with_columns_no_inline,
    stash_columns,
    text_or_empty,
    split_on_whitespace,
)
from riskloom.operators.lookups import ROW_OVERHEAD_BYTES, join_lookup
from riskloom.workspace import run_concurrently, store

REPEAT_WINDOW = 5
BASE_SYMBOLS = "#*$%&|<>"
# Small letters and white space are two classes. These are three more, and all else, mostly punctuation, is the sixth.
_SMALL_LETTERS = r"\p{Ll}\p{Lo}\p{Lm}\p{M}"
_WHITE_SPACE = r"\x20\x09-\x0D"
_RARER_CLASSES = {
    "capitals": r"\p{Lu}\p{Lt}",
    "digits": r"\p{N}",
    "symbols": rf"\p{{S}}{BASE_SYMBOLS}",
}
# The small letters of Latin-1. Listed one by one, they match by a table lookup.
_PLAIN_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class LanguageProfiles:
    """``by_language`` has lang, char_shares, common_words and word_shares. ``char_shares`` is for all other texts."""

    by_language: DataFrame
    char_shares: list[float] | None
    n_common_words: int


@dataclass(frozen=True)
class QualityRules:
    """The thresholds. A distance counts only for a text of at least ``min_judged_chars`` or ``min_judged_words``.

    Chance alone puts a short text at some distance, so each squared limit is raised by its ``allowance`` times the
    divergence that as many draws from the reference as the text has words would give on average. Characters come in
    bursts, such as the digits of one number, so they are allowed more. That is for prose only: a text of judged length
    with less than ``min_common_ratio`` of the usual share of common words, such as a menu, gets no character allowance.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_char_distance: float = 0.18
    max_word_distance: float = 0.25
    min_judged_chars: int = 100
    min_judged_words: int = 40
    char_allowance: float = 3.0
    word_allowance: float = 1.25
    n_common_words: int = 24
    min_reference_docs: int = 15
    min_common_ratio: float = 0.5

    def references(self, docs: DataFrame) -> LanguageProfiles:
        """What is usual in each ``lang``, from all of ``docs``, which may be the very corpus that is to be judged.

        A class's share is the median over the documents, so junk cannot move it far unless it is most of them.
        A language with fewer than ``min_reference_docs`` texts gets no reference.
        """
        texts = docs.select(
            F.col("lang").cast("string"), text_or_empty().alias("text")
        ).filter("text != ''")
        chars, words = run_concurrently(
            docs.sparkSession,
            lambda: store(
                _build_character_profiles(texts).filter(
                    F.col("n_docs") >= self.min_reference_docs
                )
            ),
            lambda: store(
                _build_word_profiles(
                    texts.filter("lang IS NOT NULL"), self.n_common_words
                )
            ),
        )
        overall = chars.filter("is_overall").first()
        by_language = (
            chars.filter("lang IS NOT NULL")
            .select("lang", "char_shares")
            .join(words, "lang", "left")
        )
        return LanguageProfiles(
            store(by_language), overall and overall.char_shares, self.n_common_words
        )

    def judge(
        self, docs: DataFrame, references: LanguageProfiles | None = None
    ) -> DataFrame:
        """Add the ``MEASURES``, ``base_failed``, ``kept``, ``char_distance`` and ``word_distance`` to every row.

        The base rules fail a text of too few words, or with too many in five-word windows that it repeats. A null or
        empty text has no words, so it fails them, and has no distances. A text whose language is null or has no
        reference is compared with the characters of the whole corpus, and has no word distance. Each row is judged
        whole and on its own, repeated or not. A table without rows gives none.
        """
        references = references or self.references(docs)
        rows = stash_columns(
            docs, lang=F.col("lang").cast("string"), text=text_or_empty()
        )
        table = references.by_language
        text_bytes = F.octet_length(F.concat_ws("", "lang", "common_words"))
        n_bytes = table.select(
            F.sum(text_bytes + ROW_OVERHEAD_BYTES * (references.n_common_words + 4))
        ).first()[0]
        rows = join_lookup(
            rows, table, {"lang": "lang"}, n_bytes or 0, spread_by="text"
        )
        usual_chars = F.coalesce(
            "char_shares", F.lit(references.char_shares).cast("array<double>")
        )
        rows = _with_quality_measures(
            rows.withColumn("char_shares", usual_chars), references.n_common_words
        )

        n_words = F.col("n_words")
        n_chars = _total(F.col("char_counts"))
        char_limit = _distance_threshold(
            self.max_char_distance, self.char_allowance, F.size("char_counts"), n_words
        )
        n_common = _total(F.col("counts"))
        usual_share = 1 - F.element_at("word_shares", -1)
        is_list = (n_words >= self.min_judged_words) & (
            n_common < self.min_common_ratio * usual_share * n_words
        )
        char_limit = F.when(is_list, self.max_char_distance).otherwise(char_limit)
        word_limit = _distance_threshold(
            self.max_word_distance, self.word_allowance, F.size("word_counts"), n_words
        )
        is_repetitive = (
            100 * F.col("n_repeat_words") > self.max_repeat_percent * n_words
        )
        rows = with_columns_no_inline(
            rows,
            base_failed=(n_words < self.min_words) | is_repetitive,
            char_distance=jensen_shannon_distance(
                F.col("char_counts"), F.col("char_shares")
            ),
            word_distance=jensen_shannon_distance(
                F.col("word_counts"), F.col("word_shares")
            ),
            char_limit=F.when(n_chars >= self.min_judged_chars, char_limit),
            word_limit=F.when(n_words >= self.min_judged_words, word_limit),
        )
        kept = F.expr(
            "(base_failed OR char_distance > char_limit OR word_distance > word_limit) IS NOT TRUE"
        )
        added = [*MEASURES, "base_failed", "kept", "char_distance", "word_distance"]
        return restore_columns(rows.withColumn("kept", kept), *added)


def _distance_threshold(
    distance: float, allowance: float, n_bins: Column, n_draws: Column
) -> Column:
    return F.sqrt(
        distance**2 + allowance * F.try_divide(n_bins - 1, 8 * math.log(2) * n_draws)
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """The distance, in the root of bits, between two histograms of any scale. It is null if either is null or empty."""

    def term(share: Column, other: Column) -> Column:
        return F.when(share == 0, 0.0).otherwise(
            share * F.log2(2 * share / (share + other))
        )

    ours, theirs = (
        F.transform(bins, lambda n: F.try_divide(n, _total(bins)))
        for bins in (first, second)
    )
    return F.sqrt(
        F.abs(_total(F.zip_with(ours, theirs, lambda p, q: term(p, q) + term(q, p))))
        / 2
    )


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0.0), lambda so_far, number: so_far + number)


def _with_character_counts(texts: DataFrame) -> DataFrame:
    """Add ``word_chars``, ``n_symbols`` and ``char_counts``.

    Unicode classes are slow to match, so they see only the ``rest`` that the commonest characters leave.
    """

    def in_rest(characters: str) -> Column:
        return F.length("rest") - F.length(
            F.regexp_replace("rest", f"[{characters}]+", "")
        )

    rows = texts.withColumn(
        "not_plain", F.regexp_replace("text", f"[ {_PLAIN_LETTERS}]+", "")
    )
    rows = rows.withColumn("rest", F.expr("replace(replace(not_plain, '.'), ',')"))
    n_blanks = F.expr("octet_length(text) - octet_length(replace(text, ' '))")
    counted = {"small": _SMALL_LETTERS, "spaces": _WHITE_SPACE, **_RARER_CLASSES}
    rows = rows.withColumns(
        {
            "n_blanks": n_blanks,
            **{name: in_rest(members) for name, members in counted.items()},
        }
    )
    counts = [
        "length(text) - length(not_plain) - n_blanks + small",
        "n_blanks + spaces",
        *_RARER_CLASSES,
        " - ".join(["length(not_plain)", *counted]),
    ]
    return rows.select(
        *texts.columns,
        F.expr("length(text) - n_blanks - spaces AS word_chars"),
        in_rest(BASE_SYMBOLS).alias("n_symbols"),
        F.array(*map(F.expr, counts)).alias("char_counts"),
    )


def _with_quality_measures(texts: DataFrame, n_common: int) -> DataFrame:
    """Add the ``MEASURES``, ``char_counts`` and ``word_counts``.

    Lambdas are interpreted, so each word is hashed by one, and compiled functions then work on the hashes.
    """
    rows = with_columns_no_inline(
        _with_character_counts(texts).withColumn(
            "words", split_on_whitespace(F.col("text"))
        ),
        lines=F.filter(
            F.split("text", "\n"), lambda line: line.rlike(f"[^{_WHITE_SPACE}]")
        ),
        hashes=F.transform("words", lambda word: F.xxhash64(F.lower(word))),
    )
    n_words = F.size("hashes")
    others = (
        F.array_remove("hashes", F.xxhash64(F.get("common_words", place)))
        for place in range(n_common)
    )
    # The lambda keeps these loops out of whole-stage code, where they would form one method too large to compile.
    n_listed = F.array_size(F.filter("common_words", lambda word: word.isNotNull()))
    counts = F.slice(F.array([n_words - F.size(rest) for rest in others]), 1, n_listed)
    n_dup_lines = F.size("lines") - F.size(F.array_distinct("lines"))
    rows = _with_repeat_words(
        rows.withColumns(
            {"n_words": n_words, "n_dup_lines": n_dup_lines, "counts": counts}
        )
    )
    rows = rows.withColumn(
        "word_counts",
        F.array_append("counts", F.col("n_words") - _total(F.col("counts"))),
    )
    return rows.withColumns({name: F.col(name).cast("long") for name in MEASURES})


def _with_repeat_words(rows: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``. Sorted hashes point to the windows that may be repeats, and their words then decide."""

    def paired(hashes: Column, gap: int) -> Column:
        later = F.slice(hashes, 1 + gap, F.size(hashes))
        return F.zip_with(
            hashes,
            later,
            lambda one, other: one.bitwiseXOR(F.shiftrightunsigned(other, 8 * gap)),
        )

    def with_twin(items: str, key: str) -> str:
        beside = ", ".join(key.format(f"get({items}, i + {step})") for step in (-1, 1))
        return f"filter({items}, (one, i) -> {key.format('one')} IN ({beside}))"

    rows = with_columns_no_inline(rows, pairs=paired(F.col("hashes"), 1))
    rows = with_columns_no_inline(
        rows,
        fours=F.slice(paired(F.col("pairs"), 2), 1, F.expr("greatest(n_words - 4, 0)")),
    )
    # Most texts have no four words twice and skip the rest. The others sort 32 bits of hash with the position below.
    rows = rows.withColumn(
        "has_twins", F.expr("size(array_distinct(fours)) < size(fours)")
    )
    keys = "IF(has_twins, transform(fours, (hash, start) -> shiftleft(nvl(hash, 0), 32) | start), NULL)"
    rows = with_columns_no_inline(rows, keys=F.expr(keys))
    suspects = f"transform({with_twin('keys', 'shiftright({}, 32)')}, key -> int(key & {2**31 - 1}))"
    window = f"concat_ws(' ', {', '.join(f'words[start + {step}]' for step in range(REPEAT_WINDOW))})"
    windows = f"sort_array(transform({suspects}, start -> struct({window} AS words, start AS start)))"
    rows = with_columns_no_inline(
        rows.withColumn("keys", F.sort_array("keys")), windows=F.expr(windows)
    )
    rows = with_columns_no_inline(
        rows, starts=F.expr(f"sort_array({with_twin('windows', '{}.words')}.start)")
    )
    covered = F.expr(
        f"transform(starts, (start, i) -> least(get(starts, i + 1) - start, {REPEAT_WINDOW}))"
    )
    return rows.withColumn("n_repeat_words", F.coalesce(_total(covered), F.lit(0)))


def _build_character_profiles(texts: DataFrame) -> DataFrame:
    """Median shares per language and overall. Rounding leaves a median at most 1,001 different values to hold."""
    classes = range(len(_RARER_CLASSES) + 3)
    medians = [
        F.median(F.round(F.col("char_counts")[number] / F.length("text"), 3))
        for number in classes
    ]
    return (
        _with_character_counts(texts)
        .rollup("lang")
        .agg(
            (F.grouping("lang") == 1).alias("is_overall"),
            F.count("*").alias("n_docs"),
            F.array(medians).alias("char_shares"),
        )
    )


def _build_word_profiles(texts: DataFrame, n_common: int) -> DataFrame:
    """Each language's commonest words of letters only, ties going to the smaller; their shares and that of the rest."""
    words = texts.select(
        "lang", F.explode(split_on_whitespace(F.lower("text"))).alias("word")
    )
    counts = store(words.groupBy("lang", "word").agg(F.count("*").alias("n")))
    # Each task keeps only its own commonest words before the shuffle, so a language never fills one task.
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    plain = counts.filter(F.col("word").rlike(r"^[\p{L}\p{M}]+\z"))
    common = (
        plain.withColumn("place", place)
        .filter(F.col("place") <= n_common)
        .groupBy("lang")
    )
    common = common.agg(
        F.expr("sort_array(collect_list(struct(word, n))) AS common"),
        F.sum("n").alias("n_common"),
    )
    return common.join(
        counts.groupBy("lang").agg(F.sum("n").alias("total")), "lang"
    ).selectExpr(
        "lang",
        "common.word AS common_words",
        "transform(array_append(common.n, total - n_common), n -> n / total) AS word_shares",
    )

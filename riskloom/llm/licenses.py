"""Detect license notices in texts using only built-in Spark expressions.

Texts and templates are split into overlapping windows of a few shingles. Each window is looked up in a broadcast index
to retrieve the templates of every wording that shares one of its MinHash bands. The surrounding passage becomes a
candidate, and matches if it contains enough of a template's shingles, including those that name the license and
version. The cost barely depends on the number of templates, and only candidate passages are shuffled, not the corpus.
"""

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.frames import create_local_df
from riskloom.llm.columns import (
    restore_columns,
    with_columns_no_inline,
    stash_columns,
    text_or_empty,
    window_starts,
)
from riskloom.llm.license_templates import TEMPLATES, LicenseTemplate
from riskloom.operators.lookups import ROW_OVERHEAD_BYTES, join_lookup_on_columns
from riskloom.workspace import store

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 4
WINDOW_STRIDE = 2
# The index has one entry per template window and band. At this limit, the broadcast is about 100 MB.
MAX_INDEX_ENTRIES = 2_000_000
# Maximum number of extra words allowed between two names in a match, relative to the template.
INSERTED_WORDS = 3
# Word separator; ``other`` is any non-alphanumeric character. A version like 2.1 is one word, and 2.0 becomes 2.
_SEPARATOR = (
    r"{other}(?:(?<=[0-9]\.)0(?={other}|$)(?!\.[0-9])|(?!(?<=[0-9]\.)[0-9])){other}*"
)


@dataclass(frozen=True)
class LicenseScanner:
    """MinHash LSH license detector. Recall is at least ``collision_probability`` at ``min_containment`` or above."""

    templates: Sequence[LicenseTemplate] = TEMPLATES
    min_containment: float = 0.8
    collision_probability: float = 0.9999
    rows_per_band: int = 1

    def bands_needed(self, n_shingles: int) -> int:
        """Return the number of bands needed to index a template with ``n_shingles`` distinct shingles.

        In the worst case, a text window and a template window have only one shingle in common. Each shared shingle
        is then an independent chance of a collision, so long templates need few bands and short ones need many.
        """
        similarity = 1 / (WINDOW_SHINGLES + min(n_shingles, WINDOW_SHINGLES) - 1)
        min_shared_shingles = math.ceil(self.min_containment * n_shingles - 1e-9)
        log_miss_per_band = min_shared_shingles * math.log1p(
            -(similarity**self.rows_per_band)
        )
        return math.ceil(math.log1p(-self.collision_probability) / log_miss_per_band)

    def scan(self, docs: DataFrame) -> DataFrame:
        """Return one row per ``doc_id`` and detected ``license``, with the highest template ``containment``.

        Words are runs of letters and digits, so case, punctuation, line breaks and comment markers are ignored. Texts
        that are null, empty or under three words never match, and long texts are scanned in full. A version with no
        template is not reported as a different version. Rows with the same id, including null, are reported as one
        document. Other columns are ignored, and empty input gives an empty result.
        """
        return self._matches(docs.select("doc_id", "text"), ["doc_id"])

    def label(self, docs: DataFrame) -> DataFrame:
        """Add the sorted ``licenses`` that ``scan`` detects in each row's text, and their highest ``containment``.

        Rows with no match get an empty array and a null. Rows with a duplicate or null id are distinguished by their
        text. All input columns are preserved, except that existing ``licenses`` and ``containment`` are replaced.
        """
        df = stash_columns(
            docs, id=F.col("doc_id"), tag=F.xxhash64("text"), text=F.col("text")
        )
        keys = ["id", "tag"]
        aggs = F.expr("sort_array(collect_list(license)) AS licenses"), F.max(
            "containment"
        ).alias("containment")
        labels = store(
            self._matches(df.select(*keys, "text"), keys).groupBy(keys).agg(*aggs)
        )
        n_bytes = labels.selectExpr(
            f"sum({ROW_OVERHEAD_BYTES} * (3 + size(licenses)))"
        ).first()[0]
        df = join_lookup_on_columns(df, labels, keys, n_bytes or 0)
        return restore_columns(
            df.withColumn("licenses", F.coalesce("licenses", F.array())),
            "licenses",
            "containment",
        )

    def _matches(self, texts: DataFrame, keys: list[str]) -> DataFrame:
        band_counts = self._band_counts()
        templates = self._template_table(texts.sparkSession, band_counts)
        index = self._band_keys(
            templates.select("wording", "reach", "n_bands", "words"),
            1,
            max(band_counts),
        )
        index = (
            index.filter("band < n_bands").select("key", "wording", "reach").distinct()
        )

        texts = with_columns_no_inline(texts, words=_tokenize(text_or_empty()))
        hits = self._band_keys(texts, WINDOW_STRIDE, max(band_counts)).join(
            F.broadcast(index), "key"
        )
        # Align passages to multiples of the wording's reach, so all hits on a notice deduplicate to one or two.
        passage_expr = "array_join(slice(words, int(greatest(0, start DIV reach - 1) * reach) + 1, 3 * reach), ' ')"
        passages = hits.selectExpr(
            *keys, "wording", f"{passage_expr} AS passage"
        ).distinct()

        shingle_sets = templates.select(
            "wording",
            "license",
            "naming",
            F.array_distinct(_shingles()).alias("wanted"),
        )
        passages = with_columns_no_inline(
            with_columns_no_inline(passages, words=F.split("passage", " ")),
            present=_shingles(),
        )
        containment = F.size(F.array_intersect("present", "wanted")) / F.size("wanted")
        scored = with_columns_no_inline(
            passages.join(F.broadcast(shingle_sets), "wording"), containment=containment
        )
        matches = scored.filter(
            F.when(
                F.col("containment") >= self.min_containment,
                F.rlike("passage", "naming"),
            )
        )
        return matches.groupBy(*keys, "license").agg(
            F.max("containment").alias("containment")
        )

    def _band_counts(self) -> list[int]:
        counts, n_entries = [], 0
        for template in self.templates:
            words = _normalize_phrase(template.text).split()
            if len(words) < SHINGLE_WORDS:
                raise ValueError(
                    f"A template needs at least {SHINGLE_WORDS} words: {template.text!r}"
                )
            counts.append(
                self.bands_needed(
                    len(set(zip(*(words[offset:] for offset in range(SHINGLE_WORDS)))))
                )
            )
            n_entries += counts[-1] * len(words)
        if not 0 < n_entries <= MAX_INDEX_ENTRIES:
            raise ValueError(
                f"The templates must make between 1 and {MAX_INDEX_ENTRIES:,} index entries."
            )
        return counts

    def _template_table(self, spark: SparkSession, band_counts: list[int]) -> DataFrame:
        """Build the template table. ``reach`` is a wording's maximum word span from a window, including insertions."""
        phrases: dict[str, list[str]] = {}
        for template in self.templates:
            phrases.setdefault(template.wording, []).append(
                _normalize_phrase(template.text)
            )
        wording_ids = {wording: i for i, wording in enumerate(phrases)}
        rows = []
        for template, n_bands in zip(self.templates, band_counts):
            variants = phrases[template.wording]
            reach = (
                int(1.5 * max(phrase.count(" ") + 1 for phrase in variants))
                + WINDOW_SHINGLES
                + SHINGLE_WORDS
            )
            name_pattern = _build_name_pattern(template, variants)
            rows.append(
                (
                    wording_ids[template.wording],
                    n_bands,
                    reach,
                    template.license,
                    template.text,
                    name_pattern,
                )
            )
        schema = "wording int, n_bands int, reach int, license string, text string, naming string"
        return with_columns_no_inline(
            create_local_df(spark, rows, schema), words=_tokenize(F.col("text"))
        )

    def _band_keys(self, texts: DataFrame, stride: int, n_bands: int) -> DataFrame:
        """Return one row per window and band, with ``start``, ``band`` and ``key``.

        The two explodes and the subsequent join compile into nested loops, so these rows are never materialised.
        """
        words = F.col("words")
        hashes = F.col("hashes")
        last = F.size("hashes") - 1
        hashed = F.transform(
            window_starts(words, SHINGLE_WORDS),
            lambda start: F.xxhash64(*_shingle_at(start)),
        )
        starts = F.sequence(
            F.lit(0),
            F.greatest(F.lit(0), last - WINDOW_SHINGLES + stride),
            F.lit(stride),
        )
        windows = with_columns_no_inline(texts, hashes=hashed).withColumn(
            "start", F.explode(F.when(last >= 0, starts))
        )
        hash_cols = {
            f"hash_{i}": hashes[F.least(F.col("start") + i, last)]
            for i in range(WINDOW_SHINGLES)
        }
        bands = (
            windows.withColumns(hash_cols)
            .drop("hashes")
            .withColumn("band", F.explode(F.lit(list(range(n_bands)))))
        )
        minhashes = [
            F.least(
                *(
                    F.xxhash64(F.col("band") * self.rows_per_band + row, hash_col)
                    for hash_col in hash_cols
                )
            )
            for row in range(self.rows_per_band)
        ]
        return bands.withColumn(
            "key", minhashes[0] if len(minhashes) == 1 else F.xxhash64(*minhashes)
        ).drop(*hash_cols)


def _build_name_pattern(template: LicenseTemplate, variants: list[str]) -> str:
    """Build a regex that matches the template's names in order, with roughly the same gaps between them.

    Negative lookaheads exclude variants of the same wording that extend this notice, so MIT does not match MIT-0.
    """
    phrase = _normalize_phrase(template.text)
    pattern = ""
    rest = f" {phrase} "
    for name in map(_normalize_phrase, template.names):
        skipped, found, rest = rest.partition(f" {name} ")
        if not found:
            raise ValueError(
                f"The names of a template must stand in its text, in order: {template.text!r}"
            )
        prefix = (
            f"(?: [^ ]+){{0,{len(skipped.split()) + INSERTED_WORDS}}} "
            if pattern
            else "(?:^| )"
        )
        pattern = pattern + prefix + re.escape(name)
        rest = f" {rest}"
    suffixes = [
        re.escape(variant.removeprefix(phrase))
        for variant in variants
        if variant.startswith(f"{phrase} ")
    ]
    return (
        pattern
        and pattern + "".join(f"(?!{suffix}(?: |$))" for suffix in suffixes) + "(?: |$)"
    )


def _normalize_phrase(text: str) -> str:
    """Normalise template text to space-separated words, using the same rules as ``_tokenize``."""
    return re.sub(_SEPARATOR.format(other=r"[\W_]"), " ", text.lower()).strip()


def _tokenize(text: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(text), _SEPARATOR.format(other=r"[^\p{L}\p{N}]")), ""
    )


def _shingle_at(start: Column) -> list[Column]:
    return [F.col("words")[start + offset] for offset in range(SHINGLE_WORDS)]


def _shingles() -> Column:
    starts = window_starts(F.col("words"), SHINGLE_WORDS)
    return F.transform(starts, lambda start: F.concat_ws(" ", *_shingle_at(start)))

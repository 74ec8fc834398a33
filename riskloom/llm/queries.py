"""Queries that run each corpus operator over the whole ``documents`` table, as functions of ``(spark, data_dir)``.

Where the full output would be as large as the corpus, the query returns a digest instead.
"""

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.arrays import arrow_batch_udf
from riskloom.llm.bpe import BytePairEncoding
from riskloom.llm.columns import text_or_empty
from riskloom.llm.exact_duplicates import ExactDeduplicator, collapse_white_space
from riskloom.llm.language_model import LanguageModel
from riskloom.llm.licenses import LicenseScanner
from riskloom.llm.mixing import calibrate_mixture, with_tokens_and_topic
from riskloom.llm.pii import PersonalDataFinder
from riskloom.llm.pii_spans import BASE_KINDS
from riskloom.llm.quality import QualityRules
from riskloom.llm.repeats import remove_duplicate_spans
from riskloom.llm.simhash import near_duplicate_groups
from riskloom.llm.token_files import TokenFiles
from riskloom.llm.tokenizing import TextTokenizer, resolve_vocabulary_path
from riskloom.sources.tables import read_table, repartition_if_needed
from riskloom.workspace import new_scratch_folder, store

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT = 1
MIXED_TOKEN_SHARE = 0.5
IS_HELD_OUT = "crc32(string(doc_id)) % 7 <=> 2"


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_needed(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to encoded token files, then read back each one's offset, token count and checksum."""
    tokenizer = TextTokenizer(spark, resolve_vocabulary_path(WORD_VOCABULARY))
    token_ids = tokenizer.encode("text", END_OF_DOCUMENT)
    files = TokenFiles.write(
        read_texts(spark, data_dir),
        token_ids,
        tokenizer.n_ids,
        new_scratch_folder(spark, "token-files"),
    )
    return files.documents(packed=True).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning digests of the little-endian 32-bit token ids and the decoded bytes."""

    def compute_digests(batch: pa.StructArray) -> pa.StructArray:
        token_ids, decoded = batch.flatten()
        columns = {
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            "ids_sha256": pa.array(
                [
                    hashlib.sha256(row.values.to_numpy().astype("<u4")).hexdigest()
                    for row in token_ids
                ]
            ),
            "decoded_sha256": pa.array(
                [hashlib.sha256(row.as_py()).hexdigest() for row in decoded]
            ),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))

    round_trip = BytePairEncoding(
        spark, resolve_vocabulary_path(BYTE_VOCABULARY)
    ).round_trip("text")
    report = arrow_batch_udf(
        compute_digests,
        "struct<n_tokens: long, ids_sha256: string, decoded_sha256: string>",
    )(round_trip)
    return (
        read_texts(spark, data_dir)
        .select("doc_id", report.alias("report"))
        .select("doc_id", "report.*")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and the smallest id in its connected component.

    Two documents are connected if their fingerprints are within a Hamming distance of 3.
    """
    groups = near_duplicate_groups(
        read_texts(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans of 50+ bytes seen in an earlier document, and return removal counts and a digest of what remains."""
    deduplicated_df = remove_duplicate_spans(read_texts(spark, data_dir), min_bytes=50)
    n_bytes = "CAST(coalesce(octet_length(text), 0) AS LONG)"
    return deduplicated_df.selectExpr(
        "doc_id",
        f"{n_bytes} AS n_bytes",
        f"{n_bytes} - octet_length(kept) AS n_removed",
        "CAST(size(removed) AS LONG) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def sample_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample half of the tokens, balanced by source, language and topic.

    Each row has a document's sampling probability, whether it was selected, and the target and achieved shares of its
    source, language and topic.
    """
    docs = with_tokens_and_topic(
        repartition_if_needed(read_table(spark, data_dir, "documents"), "doc_id")
    )
    docs = store(docs.select("doc_id", "source", "lang", "topic", "n_tokens"))
    mixture = calibrate_mixture(docs, MIXED_TOKEN_SHARE)
    return mixture.with_shares(mixture.draw(docs))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and filter result, using profiles built from the same corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return QualityRules().judge(docs).drop("text", "lang")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as kind:start:end, with counts and a digest of the base pattern matches."""

    def format_spans_sql(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_texts(spark, data_dir)
    spans_df = docs.select(
        "doc_id", PersonalDataFinder.for_corpus(docs).spans("text").alias("found")
    )
    return spans_df.selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(found, s -> s.is_base AND s.kind = '{kind}'))) AS n_{kind}"
            for kind in BASE_KINDS
        ),
        f"sha2({format_spans_sql('filter(found, s -> s.is_base)')}, 256) AS base_sha256",
        f"{format_spans_sql('found')} AS spans",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under models trained on six sevenths of the documents."""
    docs = read_texts(spark, data_dir)
    model = LanguageModel.fit(docs.filter(f"NOT ({IS_HELD_OUT})"))
    return model.score(docs).selectExpr(
        "doc_id",
        f"{IS_HELD_OUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.n_tokens}L AS train_tokens",
        "base_score",
        "score",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses as comma-separated names, with the highest containment score."""
    labeled_df = LicenseScanner().label(read_table(spark, data_dir, "documents"))
    license_exprs = (
        "bigint(size(licenses)) AS n_licenses",
        "array_join(licenses, ',') AS licenses",
    )
    return labeled_df.selectExpr("doc_id", *license_exprs, "containment")


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group after whitespace normalization, with a digest of the normalized text."""
    docs = read_texts(spark, data_dir).withColumn(
        "text_sha256", F.sha2(collapse_white_space(text_or_empty()), 256)
    )
    return (
        ExactDeduplicator()
        .groups(docs)
        .select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
    )


# DuckDB equivalent of ``exact_duplicate_groups``.
EXACT_DUPLICATE_GROUPS_SQL = r"""
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    row_number() OVER (same ORDER BY doc_id NULLS LAST) = 1 AS kept, sha256(content) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
WINDOW same AS (PARTITION BY content)
"""

# DuckDB equivalent of the ``quality_verdicts`` columns that don't depend on language profiles.
BASE_QUALITY_SQL = r"""
WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS serial, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents
), placed AS (
    SELECT serial, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT serial, place, list(word) OVER (PARTITION BY serial ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
        AS five
    FROM placed
), repeated AS (
    SELECT serial, place FROM windows WHERE len(five) = 5 QUALIFY count(*) OVER (PARTITION BY serial, five) > 1
), covered AS (
    SELECT serial, count(DISTINCT place + step) AS n FROM repeated, range(5) AS steps(step) GROUP BY serial
)
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (serial)
"""

"""Convert raw documents to token ids: filter, deduplicate, mask PII, mix sources, and tokenize.

Each stage takes the session, the previous stage's output, and the source table directory. All but the last preserve
the input schema. Every result is written as Parquet, so losing an executor only recomputes part of one stage.
Every stage processes texts of any length without truncation, and returns no rows for empty input.

    spark-submit --conf spark.checkpoint.dir=SHARED_FOLDER corpus_pipeline.py TABLES_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.bpe import BytePairEncoding
from riskloom.llm.columns import restore_columns, stash_columns, text_or_empty
from riskloom.llm.mixing import calibrate_mixture, with_tokens_and_topic
from riskloom.llm.pii import PersonalDataFinder
from riskloom.llm.quality import QualityRules
from riskloom.llm.queries import BYTE_VOCABULARY, MIXED_TOKEN_SHARE
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.llm.tokenizing import resolve_vocabulary_path
from riskloom.session import build_session
from riskloom.sources.outputs import Output
from riskloom.sources.tables import read_table, repartition_if_needed
from riskloom.workspace import scratch_scope, materialize_and_clean_up

TAGGER_PATH_CONF = "spark.riskloom.personalDataTagger"


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty texts. Duplicates get the same result."""
    return restore_columns(
        QualityRules()
        .judge(_select_working_columns(docs, "text", "lang"))
        .filter("kept")
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the row with the smallest id in each group of exact or near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``. No rows are dropped, and null texts stay null.

    A tagger is trained on the corpus, unless the session's ``TAGGER_PATH_CONF`` setting points to a saved one.
    """
    tagger_path = spark.conf.get(TAGGER_PATH_CONF, None)
    finder = (
        PersonalDataFinder.load(spark, tagger_path)
        if tagger_path
        else PersonalDataFinder.for_corpus(docs)
    )
    masked_df = repartition_if_needed(docs, "doc_id").withColumn(
        "text", finder.redact("text")
    )
    return masked_df.withColumn("n_chars", F.length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample half the tokens, downweighting large sources, languages and topics. Null is treated as its own category.

    Topics are learned unless there is a ``topic`` column. Duplicate rows are counted separately, but are kept or
    dropped together.
    """
    topic_columns = ["topic"] if "topic" in docs.columns else []
    annotated_df = with_tokens_and_topic(
        _select_working_columns(
            docs, "doc_id", "text", "source", "lang", *topic_columns
        )
    )
    return restore_columns(
        calibrate_mixture(annotated_df, MIXED_TOKEN_SHARE)
        .draw(annotated_df)
        .filter("kept")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token ``ids``. Null and empty texts produce no tokens.

    The stage fails if decoding the ids does not reproduce the original text. Duplicate rows are each encoded.
    Existing ``ids`` or ``n_tokens`` columns are overwritten.
    """
    encoding = BytePairEncoding(spark, resolve_vocabulary_path(BYTE_VOCABULARY))
    encoded_df = stash_columns(
        repartition_if_needed(docs, "doc_id"), text=text_or_empty()
    ).withColumn("coded", encoding.round_trip("text"))
    ids_sql = "IF(coded.decoded = binary(text), coded.ids, raise_error('A text did not survive encoding.')) AS ids"
    encoded_df = encoded_df.selectExpr(
        "*", "bigint(size(coded.ids)) AS n_tokens", ids_sql
    )
    return restore_columns(encoded_df, "n_tokens", "ids").drop("text")


def _select_working_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Select the named columns and stash the originals, so that an operator's output columns cannot overwrite them."""
    return stash_columns(docs, **{name: F.col(name) for name in names})


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_per_group),
    ("personal_data", mask_personal_data),
    ("source_mixing", mix_sources),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input produces empty output.

    A stage's intermediate tables and materialized input are deleted as soon as its result is written.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[n_stages - 1]
        return materialize_and_clean_up(
            spark, lambda: stage(spark, run_stages(n_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument(
        "output",
        help="the folder that gets one table per stage; nothing in it is overwritten",
    )
    args = parser.parse_args()
    spark = build_session("corpus-pipeline")
    docs = read_table(spark, args.tables, "documents")
    writer = Output(spark, args.output)
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = writer.table(name, stage(spark, docs, args.tables))


if __name__ == "__main__":
    main()

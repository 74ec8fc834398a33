from pathlib import Path

import pytest
import tiktoken

import corpus_pipeline
from riskloom.llm.bpe import SPLIT_PATTERN, read_ranks
from riskloom.llm.pii import PersonalDataFinder
from riskloom.llm.queries import BYTE_VOCABULARY
from riskloom.llm.tokenizing import resolve_vocabulary_path
from riskloom.session import preferring
from riskloom.workspace import get_shared_folder, store
from tests.llm.corpus import (
    TEXT_WITH_SECRET,
    assert_clashing_columns_preserved,
    collect_multiset,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_clashing_columns,
)

RANKS = read_ranks(resolve_vocabulary_path(BYTE_VOCABULARY))
TIKTOKEN_ENCODING = tiktoken.Encoding(
    "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)


def test_each_stage_produces_expected_output(spark):
    clean_texts = {i: generate_prose(i, 150) for i in range(200)} | {
        200: generate_prose(200, 5000)
    }
    # The email address is synthetic, and the all-caps text is deliberately corrupted.
    dirty_texts = {
        300: f"{generate_prose(300, 80)} ann.lee@mail.example.org {generate_prose(301, 80)}",
        301: "!! ".join(generate_prose(302, 100).upper().split()),
        302: None,
        303: clean_texts[5],
        304: clean_texts[200] + " more",
    }
    rows = [
        (doc_id, text, "en", "rare" if doc_id % 10 == 0 else "hot")
        for doc_id, text in (clean_texts | dirty_texts).items()
    ]
    results = [documents(spark, rows)]
    for _, stage in corpus_pipeline.STAGES:
        results.append(store(stage(spark, results[-1], "")))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    _, filtered, deduplicated, masked, mixed, encoded = (
        {row.doc_id: row for row in result.collect()} for result in results
    )

    assert set(filtered) == {*clean_texts, 300, 303, 304}
    assert set(deduplicated) == set(masked) == {*clean_texts, 300}
    assert all(masked[doc_id] == deduplicated[doc_id] for doc_id in clean_texts)
    assert masked[300].text == dirty_texts[300].replace(
        "ann.lee@mail.example.org", "[EMAIL]"
    )
    assert masked[300].n_chars == len(masked[300].text)
    assert 60 < len(mixed) < 140 and sum(
        row.source == "rare" for row in mixed.values()
    ) > 0.12 * len(mixed)
    assert {i: TIKTOKEN_ENCODING.decode(row.ids) for i, row in encoded.items()} == {
        i: row.text for i, row in mixed.items()
    }


def test_each_stage_handles_edge_case_rows_and_clashing_columns(spark):
    rows = [
        (*row, None, None) if i % 4 == 0 else row
        for i, row in enumerate(make_edge_case_rows())
    ]
    extra_columns = (
        f"'mine' AS {name}"
        for name in ("ids", "n_tokens", "probability", "n_rows", "stays", "_split")
    )
    docs = store(
        with_clashing_columns(documents(spark, rows)).selectExpr("*", *extra_columns)
    )
    *filtered_dfs, encoded_df = (
        store(stage(spark, docs, "")) for _, stage in corpus_pipeline.STAGES
    )
    assert all(
        result.dtypes == docs.dtypes and collect_multiset(result)
        for result in filtered_dfs
    )
    changed_texts = [
        [row[1] for row in collect_multiset(result) - collect_multiset(docs)]
        for result in filtered_dfs
    ]
    assert changed_texts == [[], [], ['A made-up token = "[SECRET]" in a text'], []]
    assert_clashing_columns_preserved(encoded_df)
    assert sorted(
        TIKTOKEN_ENCODING.decode(row.ids) for row in encoded_df.collect()
    ) == sorted(row[1] or "" for row in rows)


def test_mix_sources_rakes_on_existing_topic_column(spark):
    columns = (
        "id AS doc_id",
        "'two words' AS text",
        "'en' AS lang",
        "'web' AS source",
        "int(id % 10 = 0) AS topic",
    )
    mixed_df = corpus_pipeline.mix_sources(
        spark, spark.range(20_000).selectExpr(*columns), ""
    )
    assert mixed_df.selectExpr("avg(topic)").first()[0] == pytest.approx(0.2, abs=0.01)


def test_uses_saved_tagger_without_retraining(spark, tmp_path, monkeypatch):
    PersonalDataFinder.for_corpus(documents(spark, make_edge_case_rows())).save(
        spark, str(tmp_path / "tagger")
    )
    monkeypatch.delattr(PersonalDataFinder, "for_corpus")
    with preferring(
        spark, {corpus_pipeline.TAGGER_PATH_CONF: str(tmp_path / "tagger")}
    ):
        masked_df = corpus_pipeline.mask_personal_data(
            spark, documents(spark, [(1, TEXT_WITH_SECRET)]), ""
        )
    assert masked_df.first().text == 'A made-up token = "[SECRET]" in a text'


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_files(spark, empty_dir):
    existing_paths = set(Path(get_shared_folder(spark)).glob("scratch/*"))
    result = corpus_pipeline.run(spark, empty_dir)
    assert (
        result.columns == ["doc_id", "lang", "source", "n_chars", "n_tokens", "ids"]
        and result.count() == 0
    )
    assert (
        len(set(Path(get_shared_folder(spark)).glob("scratch/*")) - existing_paths) == 1
    )

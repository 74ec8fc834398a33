import hashlib
import random
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.bpe import (
    NO_RANK,
    SPLIT_PATTERN,
    BytePairEncoding,
    BytePairCodec,
    RankQueue,
    read_ranks,
)
from riskloom.llm.tokenizing import resolve_vocabulary_path
from tests.llm.corpus import (
    collect_multiset,
    documents,
    read_rows,
    with_clashing_columns,
)

RANKS_FILE = resolve_vocabulary_path(queries.BYTE_VOCABULARY)
RANKS = read_ranks(RANKS_FILE)
TIKTOKEN_ENCODING = tiktoken.Encoding(
    "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
MERGER = BytePairCodec(RANKS, SPLIT_PATTERN)


def test_rank_queue_pops_whole_buckets_in_ascending_order():
    queue = RankQueue()
    ranks = np.random.default_rng(0).choice([NO_RANK, 0, 255, 256, 300, 69_999], 200)
    for positions in np.split(np.arange(200), 4):
        queue.push(ranks[positions], positions)
    for expected in (0, 255, 256, 300, 69_999):
        rank, positions = queue.pop()
        assert (rank, sorted(positions)) == (
            expected,
            list(np.flatnonzero(ranks == expected)),
        )
    assert not queue.root and not any(queue.leaves.values())


@pytest.mark.parametrize("kind", [r"\p{L}+", r"\p{N}+", r"\s+"])
def test_code_point_classification_matches_tiktoken(kind):
    single_bytes = {bytes([byte]): byte for byte in range(256)}
    reference = tiktoken.Encoding(
        "bytes", pat_str=kind, mergeable_ranks=single_bytes, special_tokens={}
    )
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    assert "".join(BytePairCodec(single_bytes, kind).split(text)) == reference.decode(
        reference.encode_ordinary(text)
    )
    assert MERGER.encode(pa.array(["\u088f's"]))[
        0
    ].as_py() == TIKTOKEN_ENCODING.encode_ordinary("\u088f's")


@settings(max_examples=300, deadline=None)
@given(
    st.text(
        st.characters(exclude_categories=["Cs"])
        | st.sampled_from(" \n'stall0\x1c\x85"),
        max_size=60,
    )
)
def test_arbitrary_text_matches_tiktoken_and_round_trips(text):
    result = MERGER.round_trip(pa.array([text]))[0].as_py()
    assert result == {
        "ids": TIKTOKEN_ENCODING.encode_ordinary(text),
        "decoded": text.encode(),
    }


@pytest.mark.parametrize("alphabet", ["a", "=-", "theandior", "日本語é"])
def test_very_long_pre_tokens(alphabet):
    pre_token = "".join(random.Random(1).choices(alphabet, k=30_001))
    assert MERGER.encode(pa.array([pre_token]))[
        0
    ].as_py() == TIKTOKEN_ENCODING.encode_ordinary(pre_token)


@pytest.mark.parametrize("seed", range(20))
def test_shuffled_merge_ranks_match_tiktoken(seed):
    rng = random.Random(seed)
    tokens = [
        bytes(letters) for size in (2, 3, 4) for letters in product(b"ab", repeat=size)
    ]
    ranks = {bytes([byte]): byte for byte in range(256)} | dict(
        zip(rng.sample(tokens, 20), range(256, 276))
    )
    texts = ["".join(rng.choices("ab", k=rng.randrange(40))) for _ in range(100)]
    reference = tiktoken.Encoding(
        "shuffled", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert BytePairCodec(ranks, SPLIT_PATTERN).encode(
        pa.array(texts)
    ).to_pylist() == reference.encode_ordinary_batch(texts)


def test_query_matches_tiktoken_on_edge_case_rows(spark, odd_dir):
    def build_expected_row(doc_id, text):
        ids = np.array(TIKTOKEN_ENCODING.encode_ordinary(text), "<u4")
        return (
            doc_id,
            len(ids),
            hashlib.sha256(ids).hexdigest(),
            hashlib.sha256(text.encode()).hexdigest(),
        )

    expected = Counter(
        build_expected_row(doc_id, text or "") for doc_id, text in read_rows(odd_dir)
    )
    assert collect_multiset(queries.byte_pair_round_trip(spark, odd_dir)) == expected


def test_encoding_and_decoding_as_separate_columns(spark):
    encoding = BytePairEncoding(spark, RANKS_FILE)
    docs_df = with_clashing_columns(
        documents(spark, [(1, "Grüße, world"), (2, None)], 1)
    )
    encoded_df = docs_df.withColumn("id", encoding.encode("text")).selectExpr(
        "*", "IF(doc_id = 1, id, NULL) AS ids"
    )
    assert collect_multiset(
        encoded_df.select("doc_id", encoding.decode("ids").cast("string"))
    ) == {(1, "Grüße, world"): 1, (2, ""): 1}


def test_decode_rejects_out_of_vocabulary_id():
    with pytest.raises((ValueError, IndexError)):
        MERGER.decode(pa.array([[1, len(RANKS) + 5]]))


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert queries.byte_pair_round_trip(spark, empty_dir).count() == 0

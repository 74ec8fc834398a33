"""Small test corpora. All text is synthetic."""

import random
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LANGUAGES = {
    "en": (
        "the of and to in is that it for was".split(),
        "th er on an re he in ed nd ha ing tion".split(),
    ),
    "de": (
        "der die und in den von zu das mit ist".split(),
        "en er ch ge ei sch ung keit lich ä ü ß".split(),
    ),
}
TEXT_WITH_SECRET = (
    'A made-up token = "7d1e40b9c2a85f3e6b07d9c41a2e8f5b3c6d0a97" in a text'
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "Two  Words",
    "It's  ÉTÉ été, isn't it?\r\n\r\n  ΟΔΟΣ é ́ İ 12 345,6\x1c\x85 end  ",
    "日本語のテキスト 😀😀 \x00 <|endoftext|> 'll 'LL",
    TEXT_WITH_SECRET,
    "a" * 3000,
    "ab " * 700,
]
# Names that collide with the operators' intermediate and output columns.
CLASHING_NAMES = "row id variant count content place fingerprint words kept removed spans score topic _salt a.b".split()


def generate_prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate sentences and lines of synthetic words, about a third of which are the language's stop words."""
    rng, (stop_words, syllables), parts = random.Random(seed), LANGUAGES[lang], []
    for _ in range(n_words):
        word = (
            rng.choice(stop_words)
            if rng.random() < 0.33
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        word = (
            word.capitalize() if not parts or parts[-1].rstrip().endswith(".") else word
        )
        parts.append(word + rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0])
    return "".join(parts).rstrip()


def make_edge_case_rows() -> list[tuple]:
    """Return shuffled prose and edge-case rows, with a very long text, duplicate rows, duplicate ids and null ids."""
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 30_000),
        *(generate_prose(seed, 20 + seed * 7) for seed in range(1, 25)),
    ]
    rows = [(3 * i - 6, text) for i, text in enumerate(texts)]
    rows += [
        rows[12],
        rows[12],
        (rows[13][0], texts[14]),
        (2**62, texts[15]),
        (None, texts[16]),
        (None, generate_prose(99, 40)),
    ]
    random.Random(0).shuffle(rows)
    return rows


def to_documents_table(rows) -> pa.Table:
    """Convert ``(doc_id, text[, lang[, source]])`` rows to an Arrow table with the documents schema."""
    full_rows = [
        (*row, *("en", "web")[len(row) - 2 :], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in full_rows], SCHEMA
    )


def documents(spark, rows, n_partitions: int = 3):
    return spark.createDataFrame(to_documents_table(rows)).repartition(n_partitions)


def with_clashing_columns(docs_df):
    return docs_df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_NAMES))


def assert_clashing_columns_preserved(result_df, *output_columns: str) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    table = result_df.toArrow()
    assert table.num_rows > 0
    for name in CLASHING_NAMES:
        assert (table[name].to_pylist() == ["mine"] * table.num_rows) != (
            name in output_columns
        ), name


def write_documents(folder: Path, rows) -> str:
    pq.write_table(to_documents_table(rows), folder / "documents.parquet")
    return str(folder)


def read_rows(data_dir: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/documents.parquet", columns=["doc_id", "text"])
            .to_pydict()
            .values()
        )
    )


def collect_multiset(df) -> Counter:
    """Collect rows into a multiset for order-independent comparison."""
    return Counter(map(tuple, df.collect()))

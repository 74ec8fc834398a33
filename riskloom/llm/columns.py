"""Built-in expressions over texts, and a way to work beside a caller's columns without touching them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.operators.lookups import ROW_OVERHEAD_BYTES, join_lookup

MAX_DOC_ID = 2**63 - 1
_STASH_PREFIX = "aside_"


def text_or_empty() -> Column:
    return F.coalesce(F.col("text"), F.lit(""))


def doc_id_sort_key() -> Column:
    """The document's id as a sort key: a document without one comes after all others."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(MAX_DOC_ID))


def split_on_whitespace(text: Column) -> Column:
    """The runs of characters between ASCII white space. Splitting at one plain character needs no pattern matcher."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def window_starts(items: Column, width: int) -> Column:
    """The positions, from 0, at which ``width`` consecutive items fit into an array."""
    last = F.size(items) - width
    return F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(
        F.array().cast("array<int>")
    )


def stash_columns(docs: DataFrame, **working: Column) -> DataFrame:
    """The working columns, beside all of the caller's under coded names that cannot clash with them."""
    renamed = (
        F.col(sql.quote(name)).alias(_STASH_PREFIX + name.encode().hex())
        for name in docs.columns
    )
    return docs.select(
        *renamed, *(column.alias(name) for name, column in working.items())
    )


def get_stashed_columns(df: DataFrame) -> list[str]:
    """The present names of the columns that were set aside."""
    return [name for name in df.columns if name.startswith(_STASH_PREFIX)]


def restore_columns(df: DataFrame, *added: str) -> DataFrame:
    """The columns that were set aside, followed by the ``added`` working columns, which replace their namesakes."""
    names = {
        coded: bytes.fromhex(coded.removeprefix(_STASH_PREFIX)).decode()
        for coded in get_stashed_columns(df)
    }
    return df.select(
        *(
            F.col(coded).alias(name)
            for coded, name in names.items()
            if name.lower() not in added
        ),
        *added
    )


def with_columns_no_inline(df: DataFrame, **computed: Column) -> DataFrame:
    """Add columns so that no later filter or lambda gets its own copy of their expressions.

    The optimiser inlines an aliased expression into a filter that it pushes down, even inside a lambda, where
    splitting a text again for each of its words takes quadratic time. It never does so through a generator.
    """
    fields = F.struct(*(column.alias(name) for name, column in computed.items()))
    return df.select("*", F.inline_outer(F.array(fields)))


def join_numeric_lookup(
    rows: DataFrame, lookup: DataFrame, key: str, n_entries: int, spread_by: str
) -> DataFrame:
    """Left-join a lookup of at most ``n_entries`` rows of numbers: broadcast if that is small, and salted if not."""
    n_bytes = n_entries * (ROW_OVERHEAD_BYTES + 8 * len(lookup.columns))
    return join_lookup(rows, lookup, {key: key}, n_bytes, spread_by)

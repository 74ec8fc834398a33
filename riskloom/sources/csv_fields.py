"""SQL expressions for parsing fields, missing values and numbers from CSV text."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions import sql
from riskloom.functions.frames import stack

# Field values that are treated as missing.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "null")

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'"[^"]*+(?:""[^"]*+)*+"|[^",]*+'
_RECORD = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_INTEGER = r"\A *+[+-]?+[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+ *+\z"


def split_fields(line: str) -> str:
    """Build SQL for a line's unquoted fields, or null on malformed quoting, where Spark's own parser would guess."""
    raw_fields = (
        f"regexp_extract_all(concat(',', {line}), {sql.literal(f',({_FIELD})')}, 1)"
    )
    unquoted = """IF(startswith(raw, '"'), replace(substring(raw, 2, length(raw) - 2), '""', '"'), raw)"""
    return f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',', -1)
                    WHEN {line} RLIKE {sql.literal(_RECORD)} THEN transform({raw_fields}, raw -> {unquoted}) END"""


def null_if_missing(field: str) -> str:
    return f"IF({field} IN ({', '.join(map(sql.literal, MISSING_MARKERS))}), NULL, {field})"


def as_integer(field: str) -> str:
    """Build SQL that parses the field as a 64-bit integer, yielding null if it is invalid."""
    return (
        f"IF({field} RLIKE {sql.literal(_INTEGER)}, try_cast({field} AS BIGINT), NULL)"
    )


def is_decimal(field: str) -> str:
    return f"{field} RLIKE {sql.literal(_DECIMAL)}"


def narrowest_type_sql(value: str, is_record: str = "true") -> str:
    """Build an aggregate that infers a column's type. Integers with nulls give 'double'; no rows give 'string'."""
    return f"""CASE WHEN count_if({is_record}) = 0 THEN 'string'
                    WHEN bool_and(NOT {is_record} OR {as_integer(value)} IS NOT NULL) THEN 'bigint'
                    WHEN bool_and(NOT {is_record} OR {value} IS NULL OR {is_decimal(value)}) THEN 'double'
                    ELSE 'string' END"""


def infer_column_types(raw_df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each string column."""
    if not columns:
        return {}
    cells = stack(raw_df, [null_if_missing(sql.quote(name)) for name in columns])
    inferred = (
        cells.groupBy("column_no").agg(F.expr(narrowest_type_sql("value"))).collect()
    )
    return dict.fromkeys(columns, "string") | {
        columns[column_no]: data_type for column_no, data_type in inferred
    }

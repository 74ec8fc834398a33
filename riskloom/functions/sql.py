"""Spark SQL fragments for stages that rewrite many columns.

A 170-column projection takes seconds to assemble from ``Column`` objects, one JVM call at a time, and
milliseconds as SQL text. Names and values always pass through ``quote`` and ``literal``.
"""

import json
import math
import numbers
import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StructField

_PLAIN_TEXT = re.compile(r"[A-Za-z0-9_ .,()+-]*")


def quote(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(value) -> str:
    """Format a Python value as a SQL literal. Doubles keep full precision."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"CAST(X'{value.encode().hex()}' AS STRING)"
        )
    if isinstance(value, bool | numbers.Integral):
        return f"({value})"
    return double(value)


def double(value: float | None) -> str:
    """Format a number or None as a DOUBLE literal."""
    if value is None:
        return "CAST(NULL AS DOUBLE)"
    return (
        f"({float(value)!r}D)" if math.isfinite(value) else f"CAST('{value}' AS DOUBLE)"
    )


def number(name: str) -> str:
    """Cast a numeric column to double and replace NaN with null, since Spark orders NaN above every number."""
    return f"nanvl(CAST({quote(name)} AS DOUBLE), NULL)"


def present(field: StructField) -> str:
    """Reference a column of any type, replacing NaN with null and preserving the data type."""
    if isinstance(field.dataType, DoubleType | FloatType):
        return f"nanvl({quote(field.name)}, NULL)"
    return quote(field.name)


def flag(condition: str) -> str:
    """Return SQL that evaluates to 1 if the condition is true and 0 if it is false or null."""
    return f"IF({condition}, 1, 0)"


def clip(value: str, lower: float | None, upper: float | None) -> str:
    """Clip ``value`` to the optional bounds. A null evaluates to a bound, so fill or guard nulls first."""
    if lower is not None:
        value = f"greatest({value}, {double(lower)})"
    if upper is not None:
        value = f"least({value}, {double(upper)})"
    return value


def share(numerator: str, denominator: str) -> str:
    """Return SQL for ``numerator / denominator``, defaulting to 0 where the ratio is undefined."""
    return f"coalesce(try_divide({numerator}, {denominator}), 0D)"


def array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def isolate_codegen(expression: str) -> str:
    """Exclude an expression's projection from whole-stage codegen by adding a no-op lambda.

    Spark compiles a projection containing a lambda separately, in short methods. The operators before and after it
    are still fused, whereas one oversized method would disable whole-stage codegen for all of them.
    """
    return f"IF(exists(array(true), always -> always), {expression}, NULL)"


def array_literal(values: Sequence, element_type: str) -> str:
    """Format an array of finite numbers or strings as a single constant, so long arrays don't bloat the query plan."""
    return f"from_json({literal(json.dumps(list(values)))}, 'array<{element_type}>')"


def total(terms: Sequence[str]) -> str:
    """Sum the terms as a balanced expression tree, so wide sums stay shallow."""
    if len(terms) <= 1:
        return terms[0] if terms else "0"
    middle = len(terms) // 2
    return f"({total(terms[:middle])} + {total(terms[middle:])})"


def with_expressions(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection, like ``withColumns``."""
    columns = {name: quote(name) for name in df.columns}
    columns.update(
        {
            name: f"{expression} AS {quote(name)}"
            for name, expression in expressions.items()
        }
    )
    return df.selectExpr(*columns.values())

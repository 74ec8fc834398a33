"""Schema inference and parsing for delivered CSV files, which vary in schema and may contain malformed lines.

Both jobs take a table of lines (``file_name``, 1-based ``line_no``, ``line_text``). Lines are processed without
grouping them by file, so one huge file is no slower than many small ones.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from riskloom.functions import sql
from riskloom.operators.lookups import ROW_OVERHEAD_BYTES, join_lookup
from riskloom.operators.ordering import with_presorted_row_number
from riskloom.schema import CSV_KEY, KEY, LABEL, LABELLED_TRANSACTION_SCHEMA
from riskloom.sources.csv_fields import (
    as_integer,
    is_decimal,
    narrowest_type_sql,
    split_fields,
    null_if_missing,
)
from riskloom.workspace import materialize

LINE_COLUMNS = ("file_name", "line_no", "line_text")


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of all text files under ``path``, or an existing table of lines if it is named ``*.parquet``.

    Large files are still read in parallel.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path).select(*LINE_COLUMNS)
    raw_df = spark.read.text(path)
    lines = raw_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start",
        "value AS line_text",
    )
    numbered = with_presorted_row_number(
        lines, "file_name", "file_block_start", "position"
    )
    return numbered.selectExpr("file_name", "position + 1 AS line_no", "line_text")


def infer_schemas(lines: DataFrame) -> DataFrame:
    """Return one row per file and column with its inferred type, record count and missing value count.

    Records are well-formed lines with the same number of fields as the header, excluding repeated headers.
    """
    rows = _with_header(lines, header_text="line_text")
    rows = rows.filter("line_no = 1 OR (line_text != '' AND line_text != header_text)")
    cells = (
        rows.selectExpr("*", f"{split_fields('line_text')} AS fields")
        .selectExpr(
            "*",
            "posexplode(IF(size(fields) = n_fields, fields, NULL)) AS (position, field)",
        )
        .selectExpr(
            "*",
            "position + 1 AS column_no",
            f"{null_if_missing('field')} AS value",
            "line_no > 1 AS is_record",
        )
    )
    column_stats = cells.groupBy("file_name", "column_no").agg(
        F.expr(f"{narrowest_type_sql('value', 'is_record')} AS inferred_type"),
        F.expr("count_if(is_record) AS n_records"),
        F.expr("count_if(is_record AND value IS NULL) AS n_missing"),
    )
    headers = lines.filter("line_no = 1")
    names = headers.selectExpr(
        "file_name",
        f"posexplode({split_fields('line_text')}) AS (position, column_name)",
    )
    return names.selectExpr(
        "file_name", "position + 1 AS column_no", "column_name"
    ).join(column_stats, ["file_name", "column_no"])


def parse_transactions(lines: DataFrame) -> DataFrame:
    """Parse each non-empty line after the header into a ``status`` and the transaction columns, matched by name.

    The status is 'bad_shape' for malformed quoting or the wrong number of fields, 'bad_value' for a missing key or a
    value that is invalid for its type, and otherwise 'ok'. Transaction columns are null unless the status is 'ok'.
    """
    schema = LABELLED_TRANSACTION_SCHEMA
    positions = [
        f"nullif(int(array_position(fields, {sql.literal(name)})), 0)"
        for name in (*schema.names, CSV_KEY)
    ]
    positions[schema.names.index(KEY)] = (
        f"coalesce({positions.pop()}, {positions[schema.names.index(KEY)]})"
    )
    records = _with_header(lines, places=sql.array(positions)).filter(
        "line_no > 1 AND line_text != ''"
    )

    text_cols = {
        f"_text_{i}": null_if_missing(f"get(fields, places[{i}] - 1)")
        for i in range(len(schema))
    }
    split_df = sql.with_expressions(
        records.selectExpr("*", f"{split_fields('line_text')} AS fields"), text_cols
    )
    typed_df = sql.with_expressions(
        split_df,
        {field.name: _cast_field(field, col) for field, col in zip(schema, text_cols)},
    )
    has_type_error = " OR ".join(
        _violates_type(field, col) for field, col in zip(schema, text_cols)
    )
    status = f"""CASE WHEN fields IS NULL OR NOT size(fields) <=> n_fields THEN 'bad_shape'
                      WHEN {KEY} IS NULL OR {has_type_error} THEN 'bad_value' ELSE 'ok' END"""
    value_exprs = (
        f"IF(status = 'ok', {sql.quote(name)}, NULL) AS {sql.quote(name)}"
        for name in schema.names
    )
    return typed_df.selectExpr("*", f"{status} AS status").selectExpr(
        *LINE_COLUMNS, "status", *value_exprs
    )


def _with_header(lines: DataFrame, **header_exprs: str) -> DataFrame:
    """Add ``n_fields`` and the given expressions over the header's ``line_text`` and ``fields`` to every line."""
    headers = lines.filter("line_no = 1").selectExpr(
        "*", f"{split_fields('line_text')} AS fields"
    )
    size_expr = f"{ROW_OVERHEAD_BYTES + 8 * len(LABELLED_TRANSACTION_SCHEMA)} + octet_length(file_name) + octet_length(line_text)"
    header_exprs |= {"n_fields": "array_size(fields)", "size": size_expr}
    headers = materialize(
        sql.with_expressions(headers, header_exprs).select("file_name", *header_exprs)
    )
    n_bytes = headers.selectExpr("coalesce(sum(size), 0)").first()[0]
    return join_lookup(
        lines,
        headers.drop("size"),
        {"file_name": "file_name"},
        n_bytes,
        spread_by="line_no",
    )


def _cast_field(field: StructField, text_col: str) -> str:
    if field.name == LABEL:
        return f"CASE {as_integer(text_col)} WHEN 0 THEN 0 WHEN 1 THEN 1 END"
    if isinstance(field.dataType, LongType):
        return as_integer(text_col)
    return (
        f"IF({is_decimal(text_col)}, double({text_col}), NULL)"
        if isinstance(field.dataType, DoubleType)
        else text_col
    )


def _violates_type(field: StructField, text_col: str) -> str:
    value_col = sql.quote(field.name)
    overflow_check = (
        f" OR abs({value_col}) = double('inf')"
        if isinstance(field.dataType, DoubleType)
        else ""
    )
    return f"({text_col} IS NOT NULL AND ({value_col} IS NULL{overflow_check}))"

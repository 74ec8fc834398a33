"""Ingestion, schema inference and scoring queries for delivered CSV files."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.plans import logistic_jobs, table_jobs
from riskloom.queries._tables import read_train
from riskloom.schema import LABELLED_TRANSACTION_SCHEMA, NUMERIC
from riskloom.sources.deliveries import infer_schemas
from riskloom.sources.outputs import Output
from riskloom.sources.tables import read_table

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'
_IS_INTEGER_SQL = "regexp_full_match(value, ' *[+-]?[0-9]+ *') AND try_cast(value AS BIGINT) IS NOT NULL"
_IS_DECIMAL_SQL = (
    r"regexp_full_match(value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')"
)
_PARSED_CSV_CTES = f"""
WITH parsed AS (
    SELECT *, CASE WHEN regexp_full_match(line_text, '(?:{_CSV_FIELD_PATTERN})(?:,(?:{_CSV_FIELD_PATTERN}))*') THEN
        [IF(raw[1] = '"', replace(raw[2:-2], '""', '"'), raw)
         FOR raw IN [found[2:] FOR found IN regexp_extract_all(',' || line_text, ',(?:{_CSV_FIELD_PATTERN})')]] END AS fields
    FROM txn_csv_lines),
headers AS (SELECT file_name, line_text AS header, fields AS names FROM parsed WHERE line_no = 1),
body AS (FROM parsed LEFT JOIN headers USING (file_name) WHERE line_no > 1 AND line_text != ''),
cells AS (
    SELECT * EXCLUDE (field), IF(field IN ('', 'NA', 'N/A', 'NaN', 'null'), NULL, field) AS value
    FROM (SELECT file_name, line_no, line_text = header AS is_copy, unnest(names) AS name, unnest(fields) AS field
          FROM body WHERE len(fields) = len(names)))"""


def score_deliveries(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and save the final model, then score the delivered files using only the saved model."""
    writer = Output(spark, output)
    logistic_jobs.train_final_model(
        read_train(spark, data_dir), Output(spark, writer.path("trained"))
    )
    return table_jobs.score_deliveries(
        writer.path("trained"), read_table(spark, data_dir, "txn_csv_lines"), writer
    )


def csv_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest files with differing schemas into one typed table, quarantine malformed lines, and return both."""
    return table_jobs.ingest(
        read_table(spark, data_dir, "txn_csv_lines"), Output(spark, output)
    )


_TYPED_COLUMNS = ", ".join(
    f"IF(status = 'ok', by_name['{field.name}'], NULL)::{field.dataType.simpleString()} AS {field.name}"
    for field in LABELLED_TRANSACTION_SCHEMA
)
INGESTED_LINES_SQL = f"""{_PARSED_CSV_CTES},
records AS (
    SELECT file_name, line_no, map(list(IF(name = 'ID', 'id', name)), list(value)) AS by_name,
           bool_and(value IS NULL OR CASE
               WHEN name IN ('ID', 'user_id') THEN {_IS_INTEGER_SQL}
               WHEN name = 'is_fraud' THEN {_IS_INTEGER_SQL} AND try_cast(value AS BIGINT) IN (0, 1)
               WHEN name IN {NUMERIC} THEN {_IS_DECIMAL_SQL} AND coalesce(isfinite(try_cast(value AS DOUBLE)), false)
               ELSE true END) AS fits
    FROM cells GROUP BY ALL),
graded AS (
    SELECT file_name, line_no, by_name,
           CASE WHEN fits IS NULL THEN 'bad_shape' WHEN fits AND by_name['id'] IS NOT NULL THEN 'ok'
                ELSE 'bad_value' END AS status
    FROM body LEFT JOIN records USING (file_name, line_no))
SELECT file_name, line_no, status, {_TYPED_COLUMNS} FROM graded"""


def csv_infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types from all of its values, to help detect schema drift."""
    return infer_schemas(read_table(spark, data_dir, "txn_csv_lines"))


INFERRED_SCHEMAS_SQL = f"""{_PARSED_CSV_CTES},
layout AS (SELECT file_name, generate_subscripts(names, 1)::INT AS column_no, unnest(names) AS name FROM headers)
SELECT file_name, column_no, name AS column_name,
       CASE WHEN count(line_no) = 0 THEN 'string' WHEN bool_and(coalesce({_IS_INTEGER_SQL}, false)) THEN 'bigint'
            WHEN bool_and(coalesce({_IS_DECIMAL_SQL}, true)) THEN 'double' ELSE 'string' END AS inferred_type,
       count(line_no) AS n_records, count(line_no) - count(value) AS n_missing
FROM layout LEFT JOIN (FROM cells WHERE NOT is_copy) USING (file_name, name) GROUP BY file_name, column_no, name"""

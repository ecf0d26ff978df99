"""Validation and schema inference queries for CSV lines in the landing zone."""

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.functions.fields import DECIMAL_PATTERN, INTEGER_PATTERN
from shopmetrics.jobs.quarantine import quarantine_lines
from shopmetrics.operators.landing import infer_column_types
from shopmetrics.plans.inputs import parsed_time_sql
from shopmetrics.sources.tables import read_table
from shopmetrics.workspace import new_scratch_path

SPLIT_LINES_SQL = r"""(
    SELECT file_name, line_no, raw_line, regexp_full_match(raw_line, '\s*') AS is_blank,
        raw_line = max(raw_line) FILTER (line_no = 1) OVER (PARTITION BY file_name) AS is_header,
        [nullif(CASE WHEN regexp_full_match(field, '"([^"]|"")*"')
            THEN replace(substr(field, 2, length(field) - 2), '""', '"') ELSE field END, '')
         FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS fields
    FROM landing_lines)"""


def integer_sql(text: str) -> str:
    """Build SQL that parses a string expression as a plain 64-bit integer, returning null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '{INTEGER_PATTERN}') THEN try_cast({text} AS BIGINT) END"


def decimal_sql(text: str) -> str:
    """Build SQL that parses a decimal string expression as a double, returning null if it is invalid."""
    return f"CASE WHEN regexp_full_match({text}, '{DECIMAL_PATTERN}') THEN try_cast({text} AS DOUBLE) END"


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid lines and return each with its file name, line number and first failed check."""
    lines = read_table(spark, data_dir, "landing_lines")
    return quarantine_lines(lines, new_scratch_path(spark, "validation")).quarantine


LANDING_QUARANTINE_SQL = f"""
SELECT file_name, line_no, CASE
    WHEN is_blank THEN 'blank'
    WHEN is_header THEN 'repeated_header'
    WHEN len(fields) <> 9 OR NOT regexp_full_match(raw_line, '[^"]*("[^"]*"[^"]*)*') THEN 'field_count'
    WHEN len([id FOR id IN [fields[3], fields[4], fields[8]] IF id IS NOT NULL AND {integer_sql("id")} IS NULL]) > 0
        OR (fields[7] IS NOT NULL AND {decimal_sql("fields[7]")} IS NULL) THEN 'bad_number'
    WHEN fields[1] IS NULL THEN 'missing_time'
    WHEN {parsed_time_sql("fields[1]")} IS NULL THEN 'bad_time'
    WHEN fields[8] IS NULL THEN 'missing_user' END AS reason, raw_line
FROM {SPLIT_LINES_SQL} WHERE line_no > 1 AND reason IS NOT NULL"""


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column data types of each landed file from its values."""
    return infer_column_types(read_table(spark, data_dir, "landing_lines"))


CSV_SCHEMA_INFERENCE_SQL = f"""
WITH cells AS (
    SELECT file_name, line_no, is_blank, is_header, unnest(fields) AS value,
        CAST(generate_subscripts(fields, 1) AS INTEGER) AS position
    FROM {SPLIT_LINES_SQL}),
types AS (
    SELECT file_name, position, count(*) AS n_values, CASE
        WHEN bool_and(try_cast({integer_sql("value")} AS INTEGER) IS NOT NULL) THEN 'int'
        WHEN bool_and({integer_sql("value")} IS NOT NULL) THEN 'bigint'
        WHEN bool_and({decimal_sql("value")} IS NOT NULL) THEN 'double'
        WHEN bool_and({parsed_time_sql("value")} IS NOT NULL) THEN 'timestamp' END AS data_type
    FROM cells WHERE value IS NOT NULL AND NOT is_blank AND NOT is_header GROUP BY file_name, position)
SELECT file_name, position, coalesce(value, '') AS column_name, coalesce(data_type, 'string') AS data_type,
    coalesce(n_values, 0) AS n_values
FROM cells LEFT JOIN types USING (file_name, position) WHERE line_no = 1"""

"""Validation and type inference for landed CSV files, read as ``file_name``, ``line_no`` and ``raw_line``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.fields import (
    has_balanced_quotes,
    is_blank,
    parse_decimal,
    parse_integer,
    split_fields,
)
from shopmetrics.functions.times import is_valid_time
from shopmetrics.operators.joins import null_safe_join
from shopmetrics.schemas import EVENT_COLUMNS, ID_COLUMNS

# Inferred types, narrowest first. Each numeric type can be widened to the next numeric type.
_CANDIDATE_TYPES = ("int", "bigint", "double", "timestamp", "string")


def extract_file_headers(lines: DataFrame) -> DataFrame:
    """Return the first line of each file."""
    return lines.filter(F.col("line_no") == 1).select("file_name", "raw_line")


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse each line after the header into nine string fields, with the first failed check as ``reason``."""
    line = F.col("raw_line")
    headers = extract_file_headers(lines).withColumn("is_header", F.lit(True))
    parsed = (
        null_safe_join(
            _drop_header_lines(lines), headers, ["file_name", "raw_line"], "left"
        )
        .withColumn("fields", split_fields(line))
        .withColumns(
            {
                name: _null_if_empty(F.get("fields", index))
                for index, name in enumerate(EVENT_COLUMNS)
            }
        )
    )
    has_invalid_number = (
        F.col("price").isNotNull() & parse_decimal(F.col("price")).isNull()
    )
    for name in ID_COLUMNS:
        has_invalid_number |= (
            F.col(name).isNotNull() & parse_integer(F.col(name)).isNull()
        )
    rejection_reason = (
        F.when(is_blank(line), "blank")
        .when(F.col("is_header"), "repeated_header")
        .when(
            (F.size("fields") != len(EVENT_COLUMNS)) | ~has_balanced_quotes(line),
            "field_count",
        )
        .when(has_invalid_number, "bad_number")
        .when(F.col("event_time").isNull(), "missing_time")
        .when(~is_valid_time(F.col("event_time")), "bad_time")
        .when(F.col("user_id").isNull(), "missing_user")
    )
    return parsed.select(
        "file_name",
        "line_no",
        rejection_reason.alias("reason"),
        "raw_line",
        *EVENT_COLUMNS
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest compatible type and count the non-empty values for each file and header column.

    Blank lines and repeated headers are skipped. Columns without values default to string.
    """
    line, value = F.col("raw_line"), F.col("value")
    records = null_safe_join(
        _drop_header_lines(lines).filter(~is_blank(line)),
        extract_file_headers(lines),
        ["file_name", "raw_line"],
        "anti",
    )
    values = (
        _explode_fields(records, "value")
        .filter(value != "")
        .withColumn("integer", parse_integer(value))
    )
    type_index = (
        F.when(
            F.col("integer").between(-(2**31), 2**31 - 1), _CANDIDATE_TYPES.index("int")
        )
        .when(F.col("integer").isNotNull(), _CANDIDATE_TYPES.index("bigint"))
        .when(parse_decimal(value).isNotNull(), _CANDIDATE_TYPES.index("double"))
        .when(is_valid_time(value), _CANDIDATE_TYPES.index("timestamp"))
        .otherwise(_CANDIDATE_TYPES.index("string"))
    )
    type_stats = (
        values.withColumn("kind", type_index)
        .groupBy("file_name", "position")
        .agg(
            F.min("kind").alias("narrowest"),
            F.max("kind").alias("widest"),
            F.count("*").alias("n_values"),
        )
    )
    widest = F.col("widest")
    has_common_type = (widest == F.col("narrowest")) | (
        widest <= _CANDIDATE_TYPES.index("double")
    )
    header_columns = _explode_fields(extract_file_headers(lines), "column_name")
    return header_columns.join(type_stats, ["file_name", "position"], "left").select(
        "file_name",
        "position",
        "column_name",
        F.when(has_common_type, F.get(F.lit(list(_CANDIDATE_TYPES)), widest))
        .otherwise("string")
        .alias("data_type"),
        F.zeroifnull("n_values").alias("n_values"),
    )


def _drop_header_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") > 1).select("file_name", "line_no", "raw_line")


def _explode_fields(lines: DataFrame, output_col: str) -> DataFrame:
    exploded = lines.select(
        "file_name",
        F.posexplode(split_fields(F.col("raw_line"))).alias("position", output_col),
    )
    return exploded.withColumn("position", F.col("position") + 1)


def _null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)

"""Validate CSV lines from the landing zone and quarantine the invalid ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.operators.cleaning import with_parsed_numbers, with_parsed_time
from shopmetrics.operators.landing import validate_lines, extract_file_headers
from shopmetrics.schemas import EVENT_COLUMNS
from shopmetrics.sources.parquet import parquet_overwrite, parquet_scan
from shopmetrics.workspace import checkpoint


@dataclass(frozen=True)
class ValidationResult:
    """Validation output tables: typed records, rejected lines with reasons, and per-file counts of both."""

    accepted: DataFrame
    quarantine: DataFrame
    file_counts: DataFrame


def quarantine_lines(lines_df: DataFrame, output_dir: str) -> ValidationResult:
    """Validate each line once and overwrite the three :class:`ValidationResult` tables under ``output_dir``."""
    is_valid = F.col("reason").isNull()
    # Keep the raw text only for invalid lines to avoid storing the feed twice.
    validated_df = checkpoint(
        validate_lines(lines_df).withColumn(
            "raw_line", F.when(~is_valid, F.col("raw_line"))
        )
    )
    accepted_df = validated_df.filter(is_valid).select(
        "file_name", "line_no", *EVENT_COLUMNS
    )
    counts_df = validated_df.groupBy("file_name").agg(
        F.count_if(is_valid).alias("accepted"), F.count("reason").alias("quarantined")
    )
    tables = {
        "accepted": with_parsed_time(with_parsed_numbers(accepted_df)),
        "quarantine": validated_df.filter(~is_valid).select(
            "file_name", "line_no", "reason", "raw_line"
        ),
        "file_counts": extract_file_headers(lines_df)
        .select("file_name")
        .join(counts_df, "file_name", "full")
        .fillna(0),
    }
    stored_tables = {}
    for name, df in tables.items():
        parquet_overwrite(df, f"{output_dir}/{name}")
        stored_tables[name] = parquet_scan(
            lines_df.sparkSession, f"{output_dir}/{name}", df.schema
        )
    return ValidationResult(**stored_tables)

"""Migrate an unpartitioned silver table to a date-partitioned layout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.functions.events import sum_columns
from shopmetrics.jobs.gold import rebuild_gold
from shopmetrics.sources import files
from shopmetrics.sources.parquet import read_silver, silver_table
from shopmetrics.workspace import checkpoint


def migrate_silver(
    spark: SparkSession, old_path: str, new_path: str, gold_path: str
) -> DataFrame:
    """Build gold from an unpartitioned silver table, write a date-partitioned copy, and return totals per date.

    The source table is only read and both outputs are overwritten, so the job is idempotent. Raises
    ``RuntimeError`` if the source and migrated row counts differ for any date.
    """
    for input_path, output_path in (
        (old_path, new_path),
        (old_path, gold_path),
        (gold_path, new_path),
        (new_path, gold_path),
    ):
        files.validate_input_outside_output(spark, input_path, output_path)
    source_df = read_silver(spark, old_path)
    target_table = silver_table(spark, new_path)
    gold = rebuild_gold(source_df, gold_path)
    target_table.overwrite(source_df)

    source_counts_df = source_df.groupBy("event_date").agg(
        F.count("*").alias("source_rows")
    )
    migrated_counts_df = (
        target_table.read()
        .groupBy("event_date")
        .agg(F.count("*").alias("migrated_rows"))
    )
    counts_df = checkpoint(
        source_counts_df.join(migrated_counts_df, "event_date", "full")
    )
    if mismatch := counts_df.filter(
        ~F.col("source_rows").eqNullSafe(F.col("migrated_rows"))
    ).first():
        raise RuntimeError(
            f"{mismatch.event_date} had {mismatch.source_rows} rows, but {mismatch.migrated_rows} were stored."
        )
    totals_df = (
        gold.read()
        .groupBy(F.col("processing_date").alias("event_date"))
        .agg(
            F.count("*").alias("gold_rows"),
            *sum_columns("total_views", "total_carts", "total_purchases"),
            F.zeroifnull(F.sum("total_revenue")).alias("total_revenue"),
        )
    )
    return counts_df.join(totals_df, "event_date")

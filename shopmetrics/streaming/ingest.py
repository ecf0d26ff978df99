"""Streaming event ingestion."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics import schemas
from shopmetrics.functions.times import event_date, is_in_dates
from shopmetrics.operators.cleaning import (
    fingerprint,
    find_new_events,
    build_silver_events,
    standardise_events,
    with_string_category_id,
)
from shopmetrics.sources.csv import csv_stream
from shopmetrics.sources.parquet import DatedTable, distinct_dates, silver_table
from shopmetrics.streaming.runner import StreamConfig, run_stream

# Cleaned events with a null timestamp are hash-partitioned across placeholder dates starting at _UNDATED.
_UNDATED, _UNDATED_BUCKETS = date(1970, 1, 1), 32


def ingest_landing_stream(
    spark: SparkSession,
    landing_dir: str,
    silver_path: str,
    run: StreamConfig,
    max_files_per_batch: int | None = None,
) -> DatedTable:
    """Append each CSV file in a landing directory to silver, exactly once across restarts.

    Files must arrive atomically, for example by being moved in. The checkpoint tracks processed files and the
    sink's metadata log tracks committed output, so batch jobs may read this table but must not write to it.
    """
    silver = silver_table(spark, silver_path)
    events_df = build_silver_events(csv_stream(spark, landing_dir, max_files_per_batch))
    writer = (
        events_df.writeStream.format("parquet")
        .partitionBy(silver.date_column)
        .option("path", silver_path)
    )
    run_stream(spark, writer, run)
    return silver


def keep_cleaned_events(raw: DataFrame, path: str, run: StreamConfig) -> DataFrame:
    """Clean and deduplicate a stream of raw events, append new events to a table, and return the table.

    A duplicate maps to the same date partition as its original, so it is detected however late it arrives. This also
    makes replaying a batch after a crash idempotent. Events whose partition does not exist yet skip the lookup.
    """
    table = DatedTable(raw.sparkSession, path, schemas.STREAMING_CLEANED, "filed_under")
    bucket = F.pmod(
        fingerprint(schemas.EVENT_COLUMNS)[0], F.lit(_UNDATED_BUCKETS)
    ).cast("int")
    partition_date = F.coalesce(
        event_date(F.col("event_time")), F.date_add(F.lit(_UNDATED), bucket)
    )
    events_df = with_string_category_id(standardise_events(raw)).withColumn(
        table.date_column, partition_date
    )

    def append_new_events(batch_df: DataFrame, _batch_id: int) -> None:
        dates = set(table.dates())
        try:
            # If the table is empty, the batch is read only once and does not need caching.
            if dates:
                batch_df.persist()
                dates &= set(distinct_dates(batch_df, table.date_column))
            table.append(
                find_new_events(
                    batch_df,
                    table.read_dates(dates),
                    is_in_dates(table.date_column, dates),
                )
            )
        finally:
            batch_df.unpersist()

    run_stream(
        raw.sparkSession, events_df.writeStream.foreachBatch(append_new_events), run
    )
    return table.read().drop(table.date_column)

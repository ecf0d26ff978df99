"""Job entry points for schedulers and analysts, taking paths instead of DataFrames.

The serving database is configured through the environment; see :meth:`Database.from_environment`.
"""

import pkgutil
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shopmetrics import schemas
from shopmetrics.jobs import audience, chat, migration, purge
from shopmetrics.jobs.adhoc_sql import GoldSqlSession
from shopmetrics.jobs.daily import RetryPolicy, run_daily
from shopmetrics.jobs.exploration import analyse_snapshot, exploratory_report
from shopmetrics.jobs.gold import backfill_gold, refresh_serving_table, silver_to_gold
from shopmetrics.jobs.inspection import layer_report
from shopmetrics.jobs.late import merge_late_events, reconcile_layers, restate_gold
from shopmetrics.jobs.profiles import replace_customer_profiles
from shopmetrics.jobs.quarantine import quarantine_lines
from shopmetrics.jobs.silver import bronze_to_silver
from shopmetrics.operators.gold import DEFAULT_PROCESSING_DATE
from shopmetrics.operators.landing import infer_column_types
from shopmetrics.plans import inputs
from shopmetrics.plans.catalog import run_analysis
from shopmetrics.sources import files
from shopmetrics.sources.csv import csv_lines, csv_scan_by_header, csv_scan_prefix
from shopmetrics.sources.jdbc import Database, MissingDatabaseError, jdbc_tables
from shopmetrics.sources.parquet import parquet_overwrite, parquet_scan, read_silver
from shopmetrics.sources.tables import table_path
from shopmetrics.streaming import carts, metrics, visits
from shopmetrics.streaming.ingest import ingest_landing_stream, keep_cleaned_events
from shopmetrics.streaming.runner import StreamConfig, parquet_stream

# Maximum number of files per micro-batch when a stream processes a backlog.
FILES_PER_BATCH = 1_000

# Maps each streaming table to its streaming job and input schema.
LIVE_TABLES = {
    "gold": (metrics.keep_gold, schemas.RAW_EVENTS),
    "cleaned-events": (keep_cleaned_events, schemas.RAW_EVENTS),
    "hourly-funnel": (metrics.keep_hourly_funnel, schemas.RAW_EVENTS),
    "trending-products": (metrics.keep_trending_products, schemas.RAW_EVENTS),
    "visits": (visits.keep_user_visits, schemas.RAW_EVENTS),
    "unbought-carts": (carts.keep_unbought_carts, schemas.RAW_EVENTS),
    "late-dates": (metrics.keep_late_dates, schemas.LATE_EVENTS),
}


def daily_run(
    spark: SparkSession,
    source: str,
    data_dir: str,
    day: date = DEFAULT_PROCESSING_DATE,
    run_id: str | None = None,
    input_timeout: float = RetryPolicy.input_timeout,
    retry_delay: float = RetryPolicy.retry_delay,
    no_database: bool = False,
) -> None:
    """Wait for the CSV files, load silver, and publish one date to gold and the serving table."""
    retry_policy = RetryPolicy(input_timeout=input_timeout, retry_delay=retry_delay)
    run_daily(
        spark,
        source,
        data_dir,
        day,
        None if no_database else _require_database(),
        retry_policy,
        run_id,
    )


def load_silver(
    spark: SparkSession,
    source: str,
    silver: str,
    strict: bool = False,
    multiline: bool = False,
) -> None:
    """Overwrite silver with the CSV events that have a user and a valid timestamp, matching columns by header."""
    bronze_to_silver(spark, source, silver, strict=strict, multiline=multiline)


def publish_gold(
    spark: SparkSession,
    silver: str,
    gold: str,
    day: date,
    drop_other_dates: bool = False,
    no_database: bool = False,
) -> None:
    """Publish one date's product metrics to gold and the serving table."""
    database = None if no_database else _require_database()
    silver_to_gold(
        spark, silver, gold, day, database, keep_other_dates=not drop_other_dates
    )


def backfill(
    spark: SparkSession, silver: str, gold: str, requests: str, progress: str
) -> None:
    """Overwrite the gold date partitions listed in the run requests, leaving all others unchanged."""
    run_requests = parquet_scan(spark, requests, schemas.RUN_REQUESTS)
    backfill_gold(partial(read_silver, spark, silver), run_requests, gold, progress)


def refresh_serving(spark: SparkSession, silver: str, requests: str) -> None:
    """Overwrite the serving table with the metrics for the date in the latest valid run request."""
    database = _require_database()
    run_requests = parquet_scan(spark, requests, schemas.RUN_REQUESTS)
    refresh_serving_table(partial(read_silver, spark, silver), run_requests, database)


def merge_late(
    spark: SparkSession, late: str, silver: str, gold: str | None = None
) -> None:
    """Merge late-arriving events into silver; if gold is given, also restate the dates that gained events."""
    late_events = parquet_scan(spark, late, schemas.LATE_EVENTS)
    if gold:
        restate_gold(late_events, silver, gold)
    else:
        merge_late_events(late_events, silver)


def migrate_silver(spark: SparkSession, flat: str, silver: str, gold: str) -> DataFrame:
    """Migrate an unpartitioned silver table: build gold from it and rewrite it partitioned by date."""
    return migration.migrate_silver(spark, flat, silver, gold).orderBy("event_date")


def purge_crawlers(
    spark: SparkSession, silver: str, gold: str, quarantine: str
) -> None:
    """Move crawler events from silver to a quarantine table and restate the affected gold dates."""
    purge.purge_crawlers(spark, silver, gold, quarantine)


def check_layers(spark: SparkSession, silver: str, gold: str) -> DataFrame:
    """Report each layer's row count, schema and first rows, or why it cannot be read."""
    return layer_report(spark, {"silver": silver, "gold": gold})


def check_database(spark: SparkSession) -> DataFrame:
    """Connect to the serving database and list its tables."""
    return jdbc_tables(spark, _require_database())


def reconcile(spark: SparkSession, silver: str, gold: str) -> DataFrame:
    """Compare silver with gold to find missing or stale gold partitions."""
    return reconcile_layers(spark, silver, gold).orderBy("event_date")


def validate(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Split CSV lines into an accepted and a quarantine table, and report both counts per file."""
    return quarantine_lines(csv_lines(spark, source), output).file_counts.orderBy(
        "file_name"
    )


def infer_types(spark: SparkSession, source: str) -> DataFrame:
    """Report each CSV file's inferred column types to reveal schema drift."""
    return infer_column_types(csv_lines(spark, source)).orderBy("file_name", "position")


def explore(
    spark: SparkSession, source: str, prefix: str, multiline: bool = False
) -> DataFrame:
    """Save a cleaned snapshot of a CSV export and report its summary statistics."""
    return exploratory_report(spark, source, prefix, multiline)


def analyse(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report activity, audience and prices by type, brand, category and time from a saved snapshot."""
    return analyse_snapshot(spark, snapshot).orderBy("dimension", "label")


def profile_customers(spark: SparkSession, tables: str, output: str) -> None:
    """Overwrite the customer table with each user's activity, spend, and favourite category and brand."""
    files.validate_input_outside_output(
        spark, table_path(tables, "shop_events"), output
    )
    replace_customer_profiles(inputs.read_cleaned(spark, tables), output)


def sketch_users(
    spark: SparkSession, silver: str, sketches: str, days: Sequence[date] = ()
) -> None:
    """Write a distinct-user sketch for each brand and date."""
    audience.store_user_sketches(read_silver(spark, silver), sketches, days)


def estimate_users(spark: SparkSession, sketches: str) -> DataFrame:
    """Estimate unique users per brand by day, week and month from the stored sketches."""
    return audience.estimate_unique_users(spark, sketches)


def sql(spark: SparkSession, gold: str, statement: str) -> DataFrame:
    """Run one read-only query on gold, which it knows as daily_product_metrics."""
    return GoldSqlSession(spark, gold).query(statement)


def ask(spark: SparkSession, gold: str, question: str, model: str) -> None:
    """Answer a question in natural language by querying gold with SQL generated by your language model."""
    print(
        chat.ask(
            GoldSqlSession(spark, gold), question, pkgutil.resolve_name(model)
        ).text
    )


def ingest(
    spark: SparkSession,
    source: str,
    silver: str,
    progress: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Append CSV files from a landing directory to silver as they arrive, each exactly once."""
    ingest_landing_stream(
        spark, source, silver, StreamConfig(progress, every), files_per_batch
    )


def stream(
    spark: SparkSession,
    table: str,
    inbox: Sequence[str],
    output: str,
    progress: str,
    every: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Incrementally update a table from Parquet files arriving in one or more input directories."""
    run_stream, schema = LIVE_TABLES[table]
    events = reduce(
        DataFrame.union,
        [parquet_stream(spark, path, schema, files_per_batch) for path in inbox],
    )
    run_stream(events, output, StreamConfig(progress, every))


def convert(
    spark: SparkSession, source: str, tables: str, first: int | None = None
) -> None:
    """Convert a CSV export, or its first N records, to the raw events table used by reports."""
    path = table_path(tables, "shop_events")
    files.validate_input_outside_output(spark, source, path)
    if first is None:
        records = csv_scan_by_header(spark, [source], allow_infinite=True)
    else:
        records = csv_scan_prefix(spark, source, first, allow_infinite=True)
    parquet_overwrite(records.select(*schemas.EVENT_COLUMNS), path)


def report(
    spark: SparkSession, query: str, tables: str, day: date | None = None
) -> DataFrame:
    """Run a named analysis, such as funnel_rates or rfm_segments, on the input tables or a snapshot."""
    return run_analysis(spark, query, tables, day)


def _require_database() -> Database:
    database = Database.from_environment()
    if database is None:
        raise MissingDatabaseError
    return database


ALL_COMMANDS = (
    daily_run,
    load_silver,
    publish_gold,
    backfill,
    refresh_serving,
    merge_late,
    migrate_silver,
    purge_crawlers,
    check_layers,
    check_database,
    reconcile,
    validate,
    infer_types,
    explore,
    analyse,
    profile_customers,
    sketch_users,
    estimate_users,
    sql,
    ask,
    ingest,
    stream,
    convert,
    report,
)

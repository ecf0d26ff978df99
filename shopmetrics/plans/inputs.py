"""Event log readers, SQL fragments and default dates shared by the named queries."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.jobs.gold import rebuild_gold
from shopmetrics.jobs.silver import replace_silver
from shopmetrics.operators.cleaning import (
    clean_and_select_columns,
    clean_events,
    build_silver_events,
    build_silver_events_for_dates,
)
from shopmetrics.schemas import EVENT_COLUMNS, SNAPSHOT
from shopmetrics.sources.parquet import DatedTable, is_snapshot, parquet_scan
from shopmetrics.sources.tables import read_table
from shopmetrics.workspace import new_scratch_path

# The default date for daily reports, and the exclusive end date of the export.
REPORT_DATE = date(2020, 4, 1)
EXPORT_END_DATE = date(2020, 5, 1)


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw event export without cleaning it."""
    if is_snapshot(data_dir):
        raise ValueError(
            "This query counts repeats or events without a session, so a snapshot cannot answer it."
        )
    return read_table(spark, data_dir, "shop_events")


def read_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the export's events that have a user ID and a valid timestamp."""
    return build_silver_events(read_raw(spark, data_dir))


def silver_on(spark: SparkSession, data_dir: str, dates: Iterable[date]) -> DataFrame:
    """Return the :func:`read_silver` events for the given dates, without reading the rest of the export."""
    return build_silver_events_for_dates(read_raw(spark, data_dir), dates)


def read_cleaned(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the export's deduplicated events that have a session ID. Pass ``columns`` for a cheaper, pruned read.

    ``data_dir`` may also be a saved snapshot, which is read without further cleaning.
    """
    if is_snapshot(data_dir):
        return parquet_scan(spark, data_dir, SNAPSHOT).select(
            *columns or SNAPSHOT.names
        )
    events = read_raw(spark, data_dir)
    return (
        clean_and_select_columns(events, columns) if columns else clean_events(events)
    )


def create_silver_table(spark: SparkSession, data_dir: str) -> DatedTable:
    """Load the export into a new silver table."""
    return replace_silver(read_raw(spark, data_dir), new_scratch_path(spark, "silver"))


def create_gold_table(spark: SparkSession, data_dir: str) -> DatedTable:
    """Write the export's metrics for all dates to a new gold table."""
    return rebuild_gold(read_silver(spark, data_dir), new_scratch_path(spark, "gold"))


EVENT_COLUMNS_SQL = ", ".join(EVENT_COLUMNS)


def parsed_time_sql(text: str = "event_time") -> str:
    """Build SQL that parses a string expression as a timestamp, returning null if it is invalid."""
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d UTC"
    return f"""CASE WHEN regexp_full_match({text}, '{pattern}') AND {text} >= '0001'
        THEN try_strptime({text}, '%Y-%m-%d %H:%M:%S UTC') END"""


def silver_sql(table: str = "shop_events") -> str:
    """Build SQL that derives silver events from a table of raw events."""
    return f"""(
        SELECT *, CAST(event_time AS DATE) AS event_date
        FROM (SELECT * REPLACE ({parsed_time_sql()} AS event_time) FROM {table})
        WHERE event_time IS NOT NULL AND user_id IS NOT NULL)"""


def gold_sql(events_sql: str) -> str:
    """Build SQL that aggregates the given silver events into gold metrics."""
    return f"""(
        SELECT product_id, category_id, brand,
            count(*) FILTER (event_type = 'view') AS total_views,
            count(*) FILTER (event_type = 'cart') AS total_carts,
            count(*) FILTER (event_type = 'purchase') AS total_purchases,
            sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END) AS total_revenue,
            count(DISTINCT user_id) AS unique_users,
            event_date AS processing_date
        FROM {events_sql} GROUP BY ALL)"""


SILVER_SQL = silver_sql()
GOLD_SQL = gold_sql(SILVER_SQL)

STANDARDISED_SQL = f"""(
    SELECT * REPLACE (
        {parsed_time_sql()} AS event_time,
        CAST(category_id AS VARCHAR) AS category_id,
        coalesce(category_code, 'unknown') AS category_code,
        coalesce(brand, 'unknown') AS brand)
    FROM shop_events WHERE user_session IS NOT NULL)"""

CLEANED_SQL = f"""(
    SELECT DISTINCT *, split_part(category_code, '.', 1) AS main_category, dayname(event_time) AS day_of_week,
        CAST(hour(event_time) AS INTEGER) AS hour_of_day, CAST(event_time AS DATE) AS date
    FROM {STANDARDISED_SQL})"""

IS_SALE_SQL = "event_type = 'purchase' AND isfinite(price) AND price > 0"
FINITE_REVENUE_SQL = (
    "coalesce(sum(price) FILTER (event_type = 'purchase' AND isfinite(price)), 0)"
)
STEP_COUNTS_SQL = """count(*) FILTER (event_type = 'view') AS views, count(*) FILTER (event_type = 'cart') AS carts,
    count(*) FILTER (event_type = 'purchase') AS purchases"""

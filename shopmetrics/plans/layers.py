"""Build and update the silver and gold layers and the serving table."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.jobs import exploration, late, purge
from shopmetrics.jobs import gold as gold_jobs
from shopmetrics.jobs.silver import MalformedTimestampsError, replace_silver
from shopmetrics.literals import literal_table
from shopmetrics.operators.dimensions import DIMENSIONS
from shopmetrics.plans import inputs
from shopmetrics.plans.anomalies import SUSPECTED_CRAWLERS_SQL
from shopmetrics.plans.inputs import (
    CLEANED_SQL,
    EVENT_COLUMNS_SQL,
    GOLD_SQL,
    REPORT_DATE,
    SILVER_SQL,
    STEP_COUNTS_SQL,
    gold_sql,
    parsed_time_sql,
    silver_sql,
)
from shopmetrics.schemas import EVENT_COLUMNS
from shopmetrics.sources.jdbc import serving_database
from shopmetrics.sources.parquet import gold_table, parquet_snapshot
from shopmetrics.sources.tables import read_table
from shopmetrics.workspace import new_scratch_path

log = logging.getLogger(__name__)

REQUESTED_DATES_SQL = r"""(
    SELECT * FROM (
        SELECT run_id, requested_at, CASE
            WHEN processing_date IS NULL THEN DATE '2020-04-01'
            WHEN regexp_full_match(processing_date, '\d{4}-\d\d-\d\d') THEN try_cast(processing_date AS DATE)
        END AS day FROM run_requests)
    WHERE day IS NOT NULL)"""

_SAME_EVENT_SQL = " AND ".join(
    f"held.{name} IS NOT DISTINCT FROM late.{name}" for name in EVENT_COLUMNS
)
MERGED_SILVER_SQL = f"""(
    SELECT *, CAST(NULL AS TIMESTAMP) AS arrived_at FROM {SILVER_SQL}
    UNION ALL BY NAME
    SELECT {EVENT_COLUMNS_SQL}, event_date, make_timestamp(epoch_us(min(arrived_at))) AS arrived_at
    FROM {silver_sql("late_events")} AS late
    WHERE NOT EXISTS (SELECT 1 FROM {SILVER_SQL} AS held WHERE {_SAME_EVENT_SQL})
    GROUP BY ALL)"""


def daily_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gold table for all dates, partitioned by date, and read it back."""
    return inputs.create_gold_table(spark, data_dir).read()


DAILY_PRODUCT_METRICS_SQL = f"SELECT * FROM {GOLD_SQL}"


def silver_to_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the report date from silver to gold and publish it to Parquet and the serving table."""
    silver = inputs.create_silver_table(spark, data_dir)
    gold = gold_table(spark, new_scratch_path(spark, "gold"))
    gold_jobs.silver_to_gold(
        spark, silver.path, gold.path, REPORT_DATE, serving_database(spark)
    )
    return gold.read()


SILVER_TO_GOLD_SQL = (
    f"SELECT * FROM {GOLD_SQL} WHERE processing_date = DATE '{REPORT_DATE}'"
)


def gold_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the gold table for only the dates in valid run requests."""
    root = new_scratch_path(spark, "backfill")
    requests = read_table(spark, data_dir, "run_requests")
    gold_jobs.backfill_gold(
        partial(inputs.silver_on, spark, data_dir),
        requests,
        f"{root}/gold",
        f"{root}/served",
    )
    return gold_table(spark, f"{root}/gold").read()


GOLD_BACKFILL_SQL = f"SELECT * FROM {GOLD_SQL} WHERE processing_date IN (SELECT day FROM {REQUESTED_DATES_SQL})"


def silver_merge_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving events into the silver table and return it, with ``arrived_at`` set on inserted rows."""
    silver = inputs.create_silver_table(spark, data_dir)
    late.merge_late_events(read_table(spark, data_dir, "late_events"), silver.path)
    return silver.read().drop("event_date")


SILVER_MERGE_LATE_SQL = (
    f"SELECT {EVENT_COLUMNS_SQL}, arrived_at FROM {MERGED_SILVER_SQL}"
)


def gold_rerun_late(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate the partitions affected by late-arriving events and return gold with each row's change type."""
    silver = inputs.create_silver_table(spark, data_dir)
    gold = gold_jobs.rebuild_gold(silver.read(), new_scratch_path(spark, "gold"))
    return late.restate_gold(
        read_table(spark, data_dir, "late_events"), silver.path, gold.path
    ).gold


GOLD_RERUN_LATE_SQL = f"""
WITH merged AS {MERGED_SILVER_SQL}
SELECT gold.*, CASE
    WHEN NOT EXISTS (
        SELECT 1 FROM {GOLD_SQL} AS old
        WHERE (old.processing_date, old.product_id, old.category_id, old.brand)
            IS NOT DISTINCT FROM (gold.processing_date, gold.product_id, gold.category_id, gold.brand)) THEN 'inserted'
    WHEN EXISTS (
        SELECT 1 FROM merged
        WHERE arrived_at IS NOT NULL AND (event_date, merged.product_id, merged.category_id, merged.brand)
            IS NOT DISTINCT FROM (gold.processing_date, gold.product_id, gold.category_id, gold.brand)) THEN 'updated'
    ELSE 'kept' END AS change
FROM {gold_sql("merged")} AS gold"""


def event_time_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed timestamps that fail a strict silver load, or no rows if the load succeeds."""
    try:
        replace_silver(
            inputs.read_raw(spark, data_dir),
            new_scratch_path(spark, "silver"),
            strict=True,
        )
    except MalformedTimestampsError as error:
        log.warning("%s", error)
        return error.findings
    return literal_table(spark, [], "event_time string, n_rows bigint")


EVENT_TIME_CHECK_SQL = f"""
SELECT event_time, count(*) AS n_rows FROM shop_events
WHERE event_time IS NOT NULL AND {parsed_time_sql()} IS NULL GROUP BY ALL"""


def clean_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the cleaned events as a snapshot named by its row count and read it back."""
    prefix = f"{new_scratch_path(spark, 'snapshot')}/events"
    return exploration.save_cleaned_snapshot(
        inputs.read_raw(spark, data_dir), prefix
    ).events


CLEAN_EVENTS_SQL = f"SELECT * FROM {CLEANED_SQL}"


def snapshot_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute event, user and price metrics by type, brand, category and time, using only the saved snapshot."""
    path, _ = parquet_snapshot(
        inputs.read_cleaned(spark, data_dir),
        f"{new_scratch_path(spark, 'snapshot')}/events",
    )
    return exploration.analyse_snapshot(spark, path)


_FIGURES_SQL = f"""count(*) AS events, {STEP_COUNTS_SQL}, count(DISTINCT user_id) AS users,
    quantile_cont(price, 0.5) FILTER (isfinite(price)) AS median_price,
    quantile_cont(price, 0.99) FILTER (isfinite(price)) AS p99_price"""
SNAPSHOT_ANALYSIS_SQL = f"""
WITH cleaned AS {CLEANED_SQL}
SELECT 'all' AS dimension, 'all' AS label, {_FIGURES_SQL} FROM cleaned""" + "".join(
    f" UNION ALL SELECT '{name}', {name}::VARCHAR, {_FIGURES_SQL} FROM cleaned WHERE {name} IS NOT NULL GROUP BY {name}"
    for name in DIMENSIONS
)


def crawler_purge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move crawler events from silver to quarantine and return the updated gold with removed event counts."""
    silver = inputs.create_silver_table(spark, data_dir)
    gold = gold_jobs.rebuild_gold(silver.read(), new_scratch_path(spark, "gold"))
    return purge.purge_crawlers(
        spark, silver.path, gold.path, new_scratch_path(spark, "quarantine")
    )


CRAWLER_PURGE_SQL = f"""
WITH events AS (SELECT *, user_id IN (SELECT user_id FROM ({SUSPECTED_CRAWLERS_SQL})) AS is_removed FROM {SILVER_SQL}),
removed AS (
    SELECT (event_date, product_id, category_id, brand) AS key, count(*) FILTER (is_removed) AS removed_events
    FROM events GROUP BY ALL)
SELECT gold.*, removed_events FROM {gold_sql("(FROM events WHERE NOT is_removed)")} AS gold
JOIN removed ON key IS NOT DISTINCT FROM (processing_date, product_id, category_id, brand)"""

"""Clickstream reports on sessions, navigation and cart abandonment."""

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.operators import carts, sessions, visits
from shopmetrics.plans import inputs
from shopmetrics.plans.inputs import (
    CLEANED_SQL,
    FINITE_REVENUE_SQL,
    SILVER_SQL,
    STEP_COUNTS_SQL,
)


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session's duration, event counts, revenue and entry product."""
    return sessions.session_summary(inputs.read_cleaned(spark, data_dir))


SESSION_SUMMARY_SQL = f"""
SELECT user_session, count(DISTINCT user_id) AS users, min(event_time) AS started_at,
    date_diff('second', min(event_time), max(event_time)) AS duration_s, count(*) AS events, {STEP_COUNTS_SQL},
    count(DISTINCT product_id) AS products, {FINITE_REVENUE_SQL} AS revenue,
    first(product_id ORDER BY event_time, product_id) FILTER (product_id IS NOT NULL) AS entry_product_id
FROM {CLEANED_SQL} WHERE event_time IS NOT NULL GROUP BY user_session"""


def viewed_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five products most often viewed directly after each product."""
    return sessions.viewed_next(inputs.read_silver(spark, data_dir))


VIEWED_NEXT_SQL = f"""
WITH steps AS (
    SELECT product_id,
        lead(product_id) OVER (PARTITION BY user_session ORDER BY event_time, product_id) AS next_product_id
    FROM {SILVER_SQL} WHERE event_type = 'view' AND user_session IS NOT NULL AND product_id IS NOT NULL)
SELECT product_id,
    CAST(row_number() OVER (PARTITION BY product_id ORDER BY moves DESC, next_product_id) AS INTEGER) AS rank,
    next_product_id, moves, moves / sum(moves) OVER (PARTITION BY product_id) AS share
FROM (SELECT *, count(*) AS moves FROM steps WHERE product_id <> next_product_id GROUP BY ALL)
QUALIFY rank <= 5"""


def product_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's PageRank in the graph of visitors' browsing paths."""
    return sessions.product_navigation_rank(inputs.read_silver(spark, data_dir))


def session_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw rows for a deterministic 10% sample of sessions."""
    return sessions.session_sample(inputs.read_raw(spark, data_dir))


def user_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each user's events into visits, splitting on inactivity gaps longer than 30 minutes."""
    return visits.user_visits(inputs.read_silver(spark, data_dir))


USER_VISITS_SQL = f"""
WITH paused AS (
    SELECT *,
        event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 1800 SECONDS AS opens
    FROM {SILVER_SQL})
SELECT user_id, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases, {FINITE_REVENUE_SQL} AS revenue
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM paused)
GROUP BY user_id, visit"""


def abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cart events with no matching purchase in the following 24 hours."""
    return carts.unbought_carts(inputs.read_silver(spark, data_dir)).drop("event_date")


ABANDONED_CARTS_SQL = f"""
WITH silver AS {SILVER_SQL},
carts AS (
    SELECT user_id, product_id, event_time AS carted_at, max(price) FILTER (isfinite(price)) AS price
    FROM silver WHERE event_type = 'cart' AND product_id IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN (SELECT max(event_time) FROM silver) > carted_at + INTERVAL 24 HOURS THEN 'abandoned'
    ELSE 'open' END AS status
FROM carts
WHERE NOT EXISTS (
    SELECT 1 FROM silver
    WHERE event_type = 'purchase' AND silver.user_id = carts.user_id AND silver.product_id = carts.product_id
        AND event_time BETWEEN carted_at AND carted_at + INTERVAL 24 HOURS)"""

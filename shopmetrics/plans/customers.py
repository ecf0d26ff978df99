"""Customer cohort and value segmentation queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.jobs.profiles import replace_customer_profiles
from shopmetrics.operators import customers
from shopmetrics.plans import inputs
from shopmetrics.plans.inputs import (
    CLEANED_SQL,
    EXPORT_END_DATE,
    IS_SALE_SQL,
    SILVER_SQL,
    STEP_COUNTS_SQL,
)
from shopmetrics.workspace import new_scratch_path

_COHORT_SQL = """CAST(date_trunc('week', event_time) AS DATE) AS week,
    min(week) OVER (PARTITION BY user_id) AS cohort_week"""


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the retention rate by week for each weekly cohort of new users."""
    return customers.cohort_retention(inputs.read_silver(spark, data_dir))


COHORT_RETENTION_SQL = f"""
WITH events AS (SELECT user_id, {_COHORT_SQL} FROM {SILVER_SQL}),
sizes AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM events GROUP BY ALL)
SELECT cohort_week, CAST((week - cohort_week) // 7 AS INTEGER) AS week_offset, cohort_users,
    count(DISTINCT user_id) AS active_users, active_users / cohort_users AS retention
FROM events JOIN sizes USING (cohort_week) GROUP BY 1, 2, 3"""


def cohort_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per customer for each weekly cohort of first-time buyers."""
    return customers.cohort_lifetime_value(inputs.read_cleaned(spark, data_dir))


COHORT_LIFETIME_VALUE_SQL = f"""
WITH sales AS (
    SELECT user_id, price, {_COHORT_SQL} FROM {CLEANED_SQL}
    WHERE {IS_SALE_SQL} AND event_time IS NOT NULL AND user_id IS NOT NULL),
weeks AS (
    SELECT cohort_week, CAST(unnest(generate_series(0, (latest - cohort_week) // 7)) AS INTEGER) AS week_offset
    FROM (SELECT DISTINCT cohort_week, max(week) OVER () AS latest FROM sales))
SELECT cohort_week, week_offset, count(DISTINCT user_id) AS cohort_buyers,
    coalesce(sum(price) FILTER (week = cohort_week + 7 * week_offset), 0) AS revenue,
    sum(price) FILTER (week <= cohort_week + 7 * week_offset) / cohort_buyers AS lifetime_value
FROM weeks JOIN sales USING (cohort_week) GROUP BY cohort_week, week_offset"""


def repeat_purchase_curve(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_END_DATE
) -> DataFrame:
    """Compute the Kaplan-Meier curve of days to first repeat purchase, accounting for right-censored buyers."""
    return customers.repeat_purchase_curve(inputs.read_cleaned(spark, data_dir), as_of)


REPEAT_PURCHASE_CURVE_SQL = f"""
WITH buyers AS (
    SELECT list_sort(list(DISTINCT date)) AS dates FROM {CLEANED_SQL}
    WHERE {IS_SALE_SQL} AND user_id IS NOT NULL AND date < DATE '{EXPORT_END_DATE}' GROUP BY user_id),
steps AS (
    SELECT days, returned,
        (SELECT count(*) FROM buyers WHERE coalesce(dates[2], DATE '{EXPORT_END_DATE}' - 1) >= dates[1] + days) AS waiting
    FROM (SELECT CAST(dates[2] - dates[1] AS INTEGER) AS days, count(*) AS returned FROM buyers GROUP BY ALL)
    WHERE days IS NOT NULL)
SELECT days, waiting, returned, 1 - product(1 - returned / waiting) OVER (ORDER BY days) AS returned_share FROM steps"""


def rfm_segments(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_END_DATE
) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value, using purchases before ``as_of``."""
    return customers.rfm_segments(inputs.read_cleaned(spark, data_dir), as_of)


RFM_SEGMENTS_SQL = f"""
WITH buyers AS (
    SELECT user_id, CAST(DATE '{EXPORT_END_DATE}' - max(date) AS INTEGER) AS recency_days,
        count(DISTINCT user_session) AS frequency, round(sum(price), 2) AS monetary
    FROM {CLEANED_SQL} WHERE {IS_SALE_SQL} AND user_id IS NOT NULL AND date < DATE '{EXPORT_END_DATE}' GROUP BY user_id)
SELECT *, concat(r_score, f_score, m_score) AS segment
FROM (
    SELECT *,
        CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS r_score,
        CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS f_score,
        CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS m_score
    FROM buyers)"""


def daily_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily order counts, average order value and revenue from first-time buyers."""
    return customers.daily_order_summary(inputs.read_cleaned(spark, data_dir))


DAILY_ORDER_SUMMARY_SQL = f"""
WITH sales AS (
    SELECT *, min(date) OVER (PARTITION BY user_id, user_session) AS order_date,
        order_date = min(date) OVER (PARTITION BY user_id) AS is_first
    FROM {CLEANED_SQL} WHERE {IS_SALE_SQL} AND date IS NOT NULL AND user_id IS NOT NULL)
SELECT order_date, count(DISTINCT (user_id, user_session)) AS orders, count(*) AS items,
    count(DISTINCT user_id) AS buyers, sum(price) AS revenue, revenue / orders AS average_order_value,
    count(DISTINCT user_id) FILTER (is_first) AS new_buyers,
    coalesce(sum(price) FILTER (is_first), 0) AS new_buyer_revenue
FROM sales GROUP BY order_date"""


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the customer profile table: each user's activity, spend, and favourite category and brand."""
    return replace_customer_profiles(
        inputs.read_cleaned(spark, data_dir), new_scratch_path(spark, "customers")
    )


def _favourite_sql(column: str) -> str:
    return f"""(
        SELECT {column} FROM events WHERE events.user_id = users.user_id AND {column} <> 'unknown'
        GROUP BY 1 ORDER BY count(*) FILTER (event_type = 'purchase') DESC, count(*) DESC, 1 LIMIT 1)"""


CUSTOMER_PROFILES_SQL = f"""
WITH events AS (FROM {CLEANED_SQL} WHERE date IS NOT NULL AND user_id IS NOT NULL), users AS (
    SELECT user_id, min(event_time) AS first_seen, max(event_time) AS last_seen,
        CAST(count(DISTINCT date) AS INTEGER) AS active_days, count(DISTINCT user_session) AS sessions,
        {STEP_COUNTS_SQL}, coalesce(sum(price) FILTER ({IS_SALE_SQL}), 0) AS spend
    FROM events GROUP BY user_id)
SELECT *, {_favourite_sql("main_category")} AS favourite_category, {_favourite_sql("brand")} AS favourite_brand
FROM users"""

"""Traffic queries by event type, brand, category and time."""

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.operators import activity
from shopmetrics.plans import inputs
from shopmetrics.plans.inputs import CLEANED_SQL, SILVER_SQL


def event_type_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned events per event type, with each type's share of the total."""
    return activity.event_type_distribution(
        inputs.read_cleaned(spark, data_dir, "event_type")
    )


EVENT_TYPE_DISTRIBUTION_SQL = f"""
SELECT event_type, count(*) AS events, count(*) / sum(count(*)) OVER () AS share
FROM {CLEANED_SQL} WHERE event_type IS NOT NULL GROUP BY event_type"""


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 15 brands by event count."""
    return activity.top_brands(inputs.read_cleaned(spark, data_dir, "brand"))


TOP_BRANDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, brand) AS INTEGER) AS rank, brand, count(*) AS events
FROM {CLEANED_SQL} WHERE brand <> 'unknown' GROUP BY brand QUALIFY rank <= 15"""


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 top-level categories with the most events."""
    return activity.top_categories(
        inputs.read_cleaned(spark, data_dir, "main_category")
    )


TOP_CATEGORIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, main_category) AS INTEGER) AS rank, main_category,
    count(*) AS events
FROM {CLEANED_SQL} WHERE main_category <> 'unknown' GROUP BY main_category QUALIFY rank <= 15"""


def events_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned events per date."""
    return activity.events_per_day(inputs.read_cleaned(spark, data_dir, "date"))


EVENTS_PER_DAY_SQL = f"SELECT date, count(*) AS events FROM {CLEANED_SQL} WHERE date IS NOT NULL GROUP BY ALL"


def events_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned events per hour of the day."""
    return activity.events_per_hour(inputs.read_cleaned(spark, data_dir, "hour_of_day"))


EVENTS_PER_HOUR_SQL = f"""
SELECT hour_of_day, count(*) AS events FROM {CLEANED_SQL} WHERE date IS NOT NULL GROUP BY ALL"""


def weekday_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, purchases and distinct users for every day of the week and hour."""
    cleaned = inputs.read_cleaned(
        spark, data_dir, "date", "hour_of_day", "event_type", "user_id"
    )
    return activity.weekday_hour_activity(cleaned)


WEEKDAY_HOUR_ACTIVITY_SQL = f"""
WITH cleaned AS {CLEANED_SQL},
hours AS (
    SELECT dayname(instant) AS day_of_week, CAST(hour(instant) AS INTEGER) AS hour_of_day
    FROM range(TIMESTAMP '2024-01-01', TIMESTAMP '2024-01-08', INTERVAL 1 HOUR) AS week (instant)),
observed AS (SELECT day_of_week, count(DISTINCT date) AS dates FROM cleaned GROUP BY ALL)
SELECT day_of_week, hour_of_day, count(date) AS events, count(*) FILTER (event_type = 'purchase') AS purchases,
    count(DISTINCT user_id) AS users, count(date) / max(dates) AS events_per_date
FROM hours LEFT JOIN cleaned USING (day_of_week, hour_of_day) LEFT JOIN observed USING (day_of_week)
GROUP BY ALL"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active users (DAU, WAU, MAU) and new users for each date."""
    return activity.active_users(inputs.read_silver(spark, data_dir))


ACTIVE_USERS_SQL = f"""
WITH seen AS (
    SELECT DISTINCT user_id, event_date AS day, min(event_date) OVER (PARTITION BY user_id) AS first_day
    FROM {SILVER_SQL})
SELECT event_date, count(DISTINCT user_id) FILTER (day = event_date) AS users_1d,
    count(DISTINCT user_id) FILTER (day > event_date - 7) AS users_7d, count(DISTINCT user_id) AS users_30d,
    count(DISTINCT user_id) FILTER (first_day = event_date) AS new_users
FROM (SELECT DISTINCT day AS event_date FROM seen) JOIN seen ON day BETWEEN event_date - 29 AND event_date
GROUP BY event_date"""


def traffic_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily events per category and flag days that reach at least twice the category's rolling median."""
    return activity.traffic_spikes(
        inputs.read_cleaned(spark, data_dir, "main_category", "date")
    )


TRAFFIC_SPIKES_SQL = f"""
WITH daily AS (
    SELECT main_category, date AS event_date, count(*) AS events
    FROM {CLEANED_SQL} WHERE date IS NOT NULL GROUP BY ALL)
SELECT *, coalesce(events >= 2 * baseline, false) AS spike
FROM (
    SELECT *, CASE WHEN count(*) OVER recent >= 7 THEN median(CAST(events AS DOUBLE)) OVER recent END AS baseline
    FROM daily
    WINDOW recent AS (PARTITION BY main_category ORDER BY event_date
        RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING))"""

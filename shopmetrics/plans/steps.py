"""Run individual pipeline steps in isolation on the full export to inspect their output."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.functions import events, times
from shopmetrics.operators import cleaning, gold
from shopmetrics.plans import inputs
from shopmetrics.plans.inputs import GOLD_SQL, REPORT_DATE, SILVER_SQL, parsed_time_sql

_PARSED_SQL = f"(SELECT * REPLACE ({parsed_time_sql()} AS event_time) FROM shop_events)"
_DAY_GOLD_SQL = f"{GOLD_SQL} WHERE processing_date = DATE '{REPORT_DATE}'"
_DAILY_KEYS = ("event_date", *gold.PRODUCT_KEYS)
_DAILY_KEYS_SQL = "processing_date AS event_date, product_id, category_id, brand"


def parse_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw events' ``event_time`` as a timestamp; malformed values become null."""
    return cleaning.with_parsed_time(inputs.read_raw(spark, data_dir))


PARSE_EVENT_TIME_SQL = f"SELECT * FROM {_PARSED_SQL}"


def drop_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop parsed events with a null ``event_time`` or ``user_id``."""
    return cleaning.drop_missing_keys(parse_event_time(spark, data_dir))


DROP_MISSING_KEYS_SQL = f"SELECT * EXCLUDE (event_date) FROM {SILVER_SQL}"


def drop_missing_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw events with a null ``user_session``."""
    return cleaning.drop_missing_session(inputs.read_raw(spark, data_dir))


DROP_MISSING_SESSION_SQL = "SELECT * FROM shop_events WHERE user_session IS NOT NULL"


def fill_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null brands and category codes in the raw events with ``unknown``."""
    return cleaning.fill_unknown(inputs.read_raw(spark, data_dir))


FILL_UNKNOWN_SQL = """
SELECT * REPLACE (coalesce(category_code, 'unknown') AS category_code, coalesce(brand, 'unknown') AS brand)
FROM shop_events"""


def exclude_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop events whose brand is ``unknown`` after filling nulls."""
    return cleaning.exclude_unknown(fill_unknown(spark, data_dir), "brand")


EXCLUDE_UNKNOWN_SQL = f"SELECT * FROM ({FILL_UNKNOWN_SQL}) WHERE brand <> 'unknown'"


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw events on all columns."""
    return cleaning.drop_duplicates(inputs.read_raw(spark, data_dir))


DROP_DUPLICATES_SQL = "SELECT DISTINCT * FROM shop_events"


def id_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's category ID and the same ID cast to a string."""
    id_string = events.id_to_string(F.col("category_id"))
    return inputs.read_raw(spark, data_dir).select(
        "category_id", id_string.alias("category_text")
    )


ID_TO_STRING_SQL = (
    "SELECT category_id, CAST(category_id AS VARCHAR) AS category_text FROM shop_events"
)


def main_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's category code and top-level category."""
    return inputs.read_raw(spark, data_dir).select(
        "category_code", events.main_category().alias("main_category")
    )


MAIN_CATEGORY_SQL = """
SELECT category_code, split_part(coalesce(category_code, 'unknown'), '.', 1) AS main_category FROM shop_events"""


def event_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp and UTC date."""
    return _select_with_event_time(
        spark, data_dir, times.event_date(F.col("event_time")).alias("date")
    )


EVENT_DATE_SQL = (
    f"SELECT event_time, CAST(event_time AS DATE) AS date FROM {_PARSED_SQL}"
)


def day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp and UTC weekday name."""
    return _select_with_event_time(
        spark, data_dir, times.day_of_week(F.col("event_time")).alias("day_of_week")
    )


DAY_OF_WEEK_SQL = (
    f"SELECT event_time, dayname(event_time) AS day_of_week FROM {_PARSED_SQL}"
)


def hour_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's timestamp and UTC hour."""
    return _select_with_event_time(
        spark, data_dir, times.hour_of_day(F.col("event_time")).alias("hour_of_day")
    )


HOUR_OF_DAY_SQL = f"SELECT event_time, CAST(hour(event_time) AS INTEGER) AS hour_of_day FROM {_PARSED_SQL}"


def filter_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the silver events to the report date."""
    return cleaning.filter_day(
        inputs.silver_on(spark, data_dir, [REPORT_DATE]), REPORT_DATE
    )


FILTER_DAY_SQL = f"SELECT * FROM {SILVER_SQL} WHERE event_date = DATE '{REPORT_DATE}'"


def conditional_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count view, cart and purchase events per date and product."""
    return gold.conditional_event_counts(
        inputs.read_silver(spark, data_dir), _DAILY_KEYS
    )


CONDITIONAL_EVENT_COUNTS_SQL = f"""
SELECT {_DAILY_KEYS_SQL}, total_views, total_carts, total_purchases FROM {GOLD_SQL}"""


def purchase_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum purchase revenue per date and product."""
    return gold.purchase_revenue(inputs.read_silver(spark, data_dir), _DAILY_KEYS)


PURCHASE_REVENUE_SQL = f"SELECT {_DAILY_KEYS_SQL}, total_revenue FROM {GOLD_SQL}"


def unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per date and product."""
    return gold.unique_users(inputs.read_silver(spark, data_dir), _DAILY_KEYS)


UNIQUE_USERS_SQL = f"SELECT {_DAILY_KEYS_SQL}, unique_users FROM {GOLD_SQL}"


def stamp_processing_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute product metrics for the report date and add that date as ``processing_date``."""
    return gold.stamp_processing_date(
        gold.product_metrics(filter_day(spark, data_dir)), REPORT_DATE
    )


STAMP_PROCESSING_DATE_SQL = f"SELECT * FROM {_DAY_GOLD_SQL}"


def serving_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the report date's gold rows to the serving table schema."""
    return gold.serving_projection(stamp_processing_date(spark, data_dir))


SERVING_PROJECTION_SQL = f"SELECT * EXCLUDE (processing_date) FROM {_DAY_GOLD_SQL}"


def _select_with_event_time(
    spark: SparkSession, data_dir: str, part: Column
) -> DataFrame:
    return parse_event_time(spark, data_dir).select("event_time", part)

"""Conversion funnel queries, from view to cart to purchase."""

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.operators import funnel
from shopmetrics.plans import inputs
from shopmetrics.plans.inputs import CLEANED_SQL, SILVER_SQL, STEP_COUNTS_SQL

_RATES_SQL = """100 * carts / nullif(views, 0) AS view_to_cart_pct,
    100 * purchases / nullif(carts, 0) AS cart_to_purchase_pct,
    100 * purchases / nullif(views, 0) AS view_to_purchase_pct"""


def funnel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cleaned events at each step of the funnel."""
    return funnel.funnel_counts(inputs.read_cleaned(spark, data_dir, "event_type"))


FUNNEL_COUNTS_SQL = f"""
SELECT step, event_type, count(user_session) AS events
FROM (VALUES (1, 'view'), (2, 'cart'), (3, 'purchase')) AS steps (step, event_type)
LEFT JOIN {CLEANED_SQL} USING (event_type) GROUP BY ALL"""


def funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the overall view-to-cart, cart-to-purchase and view-to-purchase conversion rates."""
    return funnel.funnel_rates(inputs.read_cleaned(spark, data_dir, "event_type"))


FUNNEL_RATES_SQL = (
    f"SELECT {_RATES_SQL} FROM (SELECT {STEP_COUNTS_SQL} FROM {CLEANED_SQL})"
)


def funnel_by_category_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up funnel metrics by category and brand, with subtotals and a grand total."""
    return funnel.funnel_by_category_brand(
        inputs.read_cleaned(spark, data_dir, "main_category", "brand", "event_type")
    )


FUNNEL_BY_CATEGORY_BRAND_SQL = f"""
SELECT *, {_RATES_SQL}
FROM (
    SELECT CASE grouping(main_category, brand) WHEN 0 THEN 'brand' WHEN 1 THEN 'category' ELSE 'all' END AS level,
        main_category, brand, {STEP_COUNTS_SQL}
    FROM {CLEANED_SQL} GROUP BY ROLLUP (main_category, brand))
WHERE views + carts + purchases > 0"""


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the session-product pairs that reach view, cart and purchase in order, by date of first view."""
    return funnel.ordered_session_funnel(inputs.read_silver(spark, data_dir))


ORDERED_SESSION_FUNNEL_SQL = f"""
WITH viewed AS (
    SELECT *, min(event_time) FILTER (event_type = 'view') OVER (PARTITION BY user_session, product_id) AS first_view
    FROM {SILVER_SQL} WHERE user_session IS NOT NULL AND product_id IS NOT NULL),
journeys AS (
    SELECT first_view, min(event_time) FILTER (event_type = 'cart' AND event_time >= first_view) AS first_cart,
        max(event_time) FILTER (event_type = 'purchase') AS last_purchase
    FROM viewed WHERE first_view IS NOT NULL GROUP BY user_session, product_id, first_view)
SELECT CAST(first_view AS DATE) AS event_date, count(*) AS viewed, count(first_cart) AS carted,
    count(*) FILTER (last_purchase >= first_cart) AS purchased
FROM journeys GROUP BY ALL"""


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the elapsed time, views and sessions from first view to first purchase, per buyer and product."""
    cleaned = inputs.read_cleaned(
        spark,
        data_dir,
        "user_id",
        "product_id",
        "event_time",
        "event_type",
        "user_session",
    )
    return funnel.time_to_purchase(cleaned)


TIME_TO_PURCHASE_SQL = f"""
WITH events AS (
    SELECT *, min(event_time) FILTER (event_type = 'purchase') OVER (PARTITION BY user_id, product_id) AS purchased_at
    FROM {CLEANED_SQL} WHERE user_id IS NOT NULL AND product_id IS NOT NULL)
SELECT user_id, product_id, purchased_at, count(*) FILTER (is_before) AS views_before,
    count(DISTINCT user_session) FILTER (is_before) AS sessions_before,
    date_diff('second', min(event_time) FILTER (is_before), purchased_at) AS seconds_to_purchase
FROM (SELECT *, event_type = 'view' AND event_time <= purchased_at AS is_before FROM events)
WHERE purchased_at IS NOT NULL GROUP BY user_id, product_id, purchased_at"""

"""Reports on products and categories."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.operators import categories, products
from shopmetrics.operators.gold import build_gold_for_day
from shopmetrics.plans import inputs
from shopmetrics.plans.inputs import (
    CLEANED_SQL,
    FINITE_REVENUE_SQL,
    IS_SALE_SQL,
    REPORT_DATE,
    SILVER_SQL,
)


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's latest non-null attributes and its distinct brand and category counts."""
    return products.product_catalog(inputs.read_silver(spark, data_dir))


PRODUCT_CATALOG_SQL = f"""
SELECT product_id,
    last(category_id ORDER BY event_time, category_id) FILTER (category_id IS NOT NULL) AS category_id,
    last(category_code ORDER BY event_time, category_code) FILTER (category_code IS NOT NULL) AS category_code,
    last(brand ORDER BY event_time, brand) FILTER (brand IS NOT NULL) AS brand,
    last(price ORDER BY event_time, price) FILTER (isfinite(price)) AS price,
    min(event_time) AS first_seen, max(event_time) AS last_seen,
    count(DISTINCT brand) AS n_brands, count(DISTINCT category_id) AS n_categories
FROM {SILVER_SQL} WHERE product_id IS NOT NULL GROUP BY product_id"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each product's price history as validity intervals (SCD Type 2)."""
    return products.product_price_history(inputs.read_silver(spark, data_dir))


PRODUCT_PRICE_HISTORY_SQL = f"""
WITH seconds AS (
    SELECT product_id, event_time AS valid_from, max(price) AS price
    FROM {SILVER_SQL} WHERE product_id IS NOT NULL AND isfinite(price) AND price > 0 GROUP BY ALL)
SELECT product_id, valid_from, lead(valid_from) OVER (PARTITION BY product_id ORDER BY valid_from) AS valid_to,
    price, 100 * (price - previous) / previous AS change_pct
FROM (SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY valid_from) AS previous FROM seconds)
WHERE price IS DISTINCT FROM previous"""


def top_products_by_revenue(
    spark: SparkSession, data_dir: str, day: date = REPORT_DATE
) -> DataFrame:
    """Return the top five products by revenue on ``day``."""
    return products.top_products_by_revenue(
        build_gold_for_day(inputs.silver_on(spark, data_dir, [day]), day), day
    )


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY nullif(total_revenue, 'NaN') DESC NULLS LAST, product_id) AS INTEGER) AS rank, *
FROM (
    SELECT product_id, round(sum(CASE WHEN event_type = 'purchase' THEN price ELSE 0 END), 2) AS total_revenue
    FROM {SILVER_SQL} WHERE event_date = DATE '{REPORT_DATE}' AND product_id IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 5"""


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by revenue for each date and top-level category."""
    return products.top_products_per_category(inputs.read_cleaned(spark, data_dir))


TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
SELECT event_date, main_category,
    row_number() OVER (PARTITION BY event_date, main_category ORDER BY revenue DESC, product_id)::INTEGER AS rank,
    product_id, purchases, revenue
FROM (
    SELECT date AS event_date, main_category, product_id, count(*) AS purchases, round(sum(price), 2) AS revenue
    FROM {CLEANED_SQL} WHERE {IS_SALE_SQL} AND date IS NOT NULL AND product_id IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 5"""


def monthly_product_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly product metrics with exact distinct user counts, which cannot be summed from daily gold."""
    return products.monthly_product_metrics(inputs.read_silver(spark, data_dir))


MONTHLY_PRODUCT_METRICS_SQL = f"""
WITH events AS (SELECT *, CAST(date_trunc('month', event_date) AS DATE) AS month FROM {SILVER_SQL})
SELECT month, product_id, count(*) FILTER (event_type = 'view') AS total_views,
    count(*) FILTER (event_type = 'cart') AS total_carts, count(*) FILTER (event_type = 'purchase') AS total_purchases,
    coalesce(sum(price) FILTER (event_type = 'purchase'), 0) AS total_revenue, count(DISTINCT user_id) AS unique_users,
    count(DISTINCT user_id) FILTER (buying_days > 0) AS buyers,
    count(DISTINCT user_id) FILTER (buying_days > 1) AS repeat_buyers,
    CAST(count(DISTINCT event_date) AS INTEGER) AS active_days
FROM (
    SELECT *, count(DISTINCT event_date) FILTER (event_type = 'purchase')
        OVER (PARTITION BY month, product_id, user_id) AS buying_days
    FROM events)
GROUP BY month, product_id"""


def product_revenue_trend(
    spark: SparkSession, data_dir: str, month: date = REPORT_DATE
) -> DataFrame:
    """Return gap-filled daily revenue for each product sold in ``month``, with rolling and cumulative totals."""
    return products.product_revenue_trend(
        inputs.silver_on(spark, data_dir, products.trend_dates(month)), month
    )


PRODUCT_REVENUE_TREND_SQL = f"""
WITH sales AS (SELECT product_id, event_date AS sold_on, price FROM {SILVER_SQL} WHERE {IS_SALE_SQL}),
days AS (
    SELECT product_id, DATE '2020-04-01' + CAST(unnest(range(30)) AS INTEGER) AS event_date
    FROM (SELECT DISTINCT product_id FROM sales WHERE sold_on BETWEEN '2020-04-01' AND '2020-04-30'))
SELECT product_id, event_date, round(coalesce(sum(price) FILTER (sold_on = event_date), 0), 2) AS revenue,
    round(coalesce(sum(price) FILTER (sold_on BETWEEN event_date - 6 AND event_date), 0), 2) AS revenue_7d,
    round(coalesce(sum(price) FILTER (sold_on BETWEEN '2020-04-01' AND event_date), 0), 2) AS revenue_to_date
FROM days JOIN sales USING (product_id) GROUP BY product_id, event_date"""


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products with sales by revenue and assign ABC classes by cumulative revenue share."""
    return products.revenue_concentration(inputs.read_silver(spark, data_dir))


REVENUE_CONCENTRATION_SQL = f"""
WITH revenues AS (
    SELECT product_id, round(sum(price), 2) AS revenue, CAST(revenue * 100 AS HUGEINT) AS cents
    FROM {SILVER_SQL} WHERE {IS_SALE_SQL} AND product_id IS NOT NULL GROUP BY product_id),
ranked AS (
    SELECT *, row_number() OVER best AS rank, sum(cents) OVER best AS so_far, sum(cents) OVER () AS total
    FROM revenues WINDOW best AS (ORDER BY revenue DESC, product_id))
SELECT product_id, revenue, rank, so_far / nullif(total, 0) AS cumulative_share,
    CASE WHEN (so_far - cents) * 100 < 80 * total THEN 'A' WHEN (so_far - cents) * 100 < 95 * total THEN 'B'
        ELSE 'C' END AS abc_class
FROM ranked"""


def category_tree_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up event counts, revenue and distinct users at every level of the category hierarchy."""
    cleaned = inputs.read_cleaned(
        spark, data_dir, "category_code", "product_id", "user_id", "event_type", "price"
    )
    return categories.category_tree_metrics(cleaned)


CATEGORY_TREE_METRICS_SQL = f"""
WITH nodes AS (
    SELECT *, CAST(unnest(generate_series(1, len(levels))) AS INTEGER) AS depth
    FROM (SELECT *, string_split(category_code, '.') AS levels FROM {CLEANED_SQL}))
SELECT array_to_string(levels[:depth], '.') AS path,
    CASE WHEN depth > 1 THEN array_to_string(levels[:depth - 1], '.') END AS parent, depth, count(*) AS events,
    count(*) FILTER (event_type = 'purchase') AS purchases, {FINITE_REVENUE_SQL} AS revenue,
    count(DISTINCT product_id) AS products, count(DISTINCT user_id) AS users
FROM nodes GROUP BY 1, 2, 3"""


def brand_weekly_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's share of category revenue, week over week."""
    return categories.brand_weekly_share(inputs.read_cleaned(spark, data_dir))


BRAND_WEEKLY_SHARE_SQL = f"""
WITH shares AS (
    SELECT *, revenue / sum(revenue) OVER (PARTITION BY week, main_category) AS share
    FROM (
        SELECT CAST(date_trunc('week', date) AS DATE) AS week, main_category, brand, sum(price) AS revenue
        FROM {CLEANED_SQL} WHERE {IS_SALE_SQL} AND date IS NOT NULL GROUP BY ALL))
SELECT *, (
    SELECT max(CASE WHEN earlier.brand = shares.brand THEN earlier.share ELSE 0 END) FROM shares AS earlier
    WHERE earlier.week = shares.week - 7 AND earlier.main_category = shares.main_category) AS previous_share
FROM shares"""


def revenue_bridge(
    spark: SparkSession, data_dir: str, month: date = REPORT_DATE
) -> DataFrame:
    """Decompose each category's month-over-month revenue change into volume, price and assortment effects."""
    return categories.revenue_bridge(inputs.read_cleaned(spark, data_dir), month)


REVENUE_BRIDGE_SQL = f"""
WITH months AS (
    SELECT (main_category, product_id) AS product, main_category, strftime(date, '%Y-%m') AS month,
        count(*) AS units, avg(price) AS price, sum(price) AS revenue
    FROM {CLEANED_SQL} WHERE {IS_SALE_SQL} GROUP BY ALL)
SELECT coalesce(march.main_category, april.main_category) AS main_category,
    coalesce(sum(march.revenue), 0) AS previous_revenue,
    coalesce(sum((april.units - march.units) * march.price), 0) AS volume_effect,
    coalesce(sum((april.price - march.price) * april.units), 0) AS price_effect,
    coalesce(sum(april.revenue) FILTER (march.units IS NULL), 0) AS new_products,
    coalesce(sum(-march.revenue) FILTER (april.units IS NULL), 0) AS lost_products,
    coalesce(sum(april.revenue), 0) AS revenue
FROM (FROM months WHERE month = '2020-03') AS march
FULL JOIN (FROM months WHERE month = '2020-04') AS april ON march.product IS NOT DISTINCT FROM april.product
GROUP BY 1"""


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the own-price elasticity of demand for each category."""
    cleaned = inputs.read_cleaned(
        spark, data_dir, "main_category", "product_id", "date", "event_type", "price"
    )
    return categories.price_elasticity(cleaned)


PRICE_ELASTICITY_SQL = f"""
WITH observed AS (
    SELECT main_category, product_id, price, count(*) FILTER (event_type = 'purchase') / count(DISTINCT date) AS units
    FROM {CLEANED_SQL} WHERE date IS NOT NULL AND product_id IS NOT NULL AND isfinite(price) AND price > 0
    GROUP BY ALL HAVING units > 0),
centred AS (
    SELECT main_category, product_id, ln(price) - avg(ln(price)) OVER product AS x,
        ln(units) - avg(ln(units)) OVER product AS y
    FROM observed WINDOW product AS (PARTITION BY main_category, product_id) QUALIFY count(*) OVER product > 1)
SELECT main_category, count(DISTINCT product_id) AS products, count(*) AS observations,
    CASE WHEN abs(sum(x * y) / sum(x * x)) < 1e-9 THEN 0 ELSE sum(x * y) / sum(x * x) END AS elasticity
FROM centred GROUP BY main_category"""

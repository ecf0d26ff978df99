"""Aggregate reports over the category hierarchy."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.events import (
    PURCHASE,
    finite_revenue,
    has_positive_price,
    is_sale,
    is_event_type,
    sum_columns,
)
from shopmetrics.functions.times import month_start, week_start
from shopmetrics.operators.cleaning import drop_missing_keys
from shopmetrics.operators.joins import null_safe_join

_ELASTICITY_EPSILON = 1e-9


def category_tree_metrics(cleaned: DataFrame) -> DataFrame:
    """Aggregate events, purchases, revenue and distinct products and users at every hierarchy level.

    Events are pre-aggregated by (category code, product) and (category code, user) before they are
    exploded to each ancestor category.
    """
    metric_columns = ("events", "purchases", "revenue")
    id_columns = ("product_id", "user_id")
    leaves = cleaned.groupingSets(
        [["category_code", id_column] for id_column in id_columns],
        "category_code",
        *id_columns,
    ).agg(
        (F.grouping("product_id") == 0).alias("is_product_row"),
        F.count("*").alias("events"),
        F.count_if(is_event_type(PURCHASE)).alias("purchases"),
        finite_revenue().alias("revenue"),
    )
    depth = F.col("depth")
    nodes = (
        leaves.withColumn(
            "depth",
            F.explode(F.sequence(F.lit(1), F.size(F.split("category_code", r"\.")))),
        )
        .withColumn(
            "path",
            F.call_function(
                "substring_index", F.col("category_code"), F.lit("."), depth
            ),
        )
        .groupBy("path", "depth", *id_columns)
        .agg(
            *[
                F.sum(F.when(F.col("is_product_row"), F.col(name))).alias(name)
                for name in metric_columns
            ]
        )
        .groupBy("path", "depth")
        .agg(
            *sum_columns(*metric_columns),
            F.count("product_id").alias("products"),
            F.count("user_id").alias("users"),
        )
    )
    parent = F.when(
        depth > 1,
        F.call_function("substring_index", F.col("path"), F.lit("."), depth - 1),
    )
    return nodes.select(
        "path", parent.alias("parent"), "depth", *metric_columns, "products", "users"
    )


def brand_weekly_share(cleaned: DataFrame) -> DataFrame:
    """Compute each brand's share of its category's weekly revenue, along with the previous week's share.

    The previous share is 0 if only other brands had sales that week, and null if the category had none.
    """
    market_keys = ["week", "main_category"]
    brand_revenue = (
        drop_missing_keys(cleaned.filter(is_sale()), ["event_time"])
        .withColumn("week", week_start(F.col("date")))
        .groupBy(*market_keys, "brand")
        .agg(F.sum("price").alias("revenue"))
    )

    def previous_week_window(*partition_keys: str) -> Window:
        return (
            Window.partitionBy(*partition_keys)
            .orderBy(F.unix_date("week"))
            .rangeBetween(-7, -7)
        )

    market_revenue = (
        brand_revenue.groupBy(*market_keys)
        .agg(F.sum("revenue").alias("market_revenue"))
        .withColumn(
            "sold_before", F.count("*").over(previous_week_window("main_category")) > 0
        )
    )
    shares = null_safe_join(brand_revenue, market_revenue, market_keys).withColumn(
        "share", F.col("revenue") / F.col("market_revenue")
    )
    previous_share = F.coalesce(
        F.max("share").over(previous_week_window("main_category", "brand")),
        F.when(F.col("sold_before"), 0.0),
    )
    return shares.select(
        *market_keys,
        "brand",
        "revenue",
        "share",
        previous_share.alias("previous_share"),
    )


def revenue_bridge(cleaned: DataFrame, month: date) -> DataFrame:
    """Decompose the month-over-month revenue change of each top-level category.

    For products sold in both months, ``volume_effect`` is the change in units at the previous average price and
    ``price_effect`` is the remainder. With ``new_products`` and ``lost_products`` they sum to the total change.
    """
    current_month = month.replace(day=1)
    previous_month = (current_month - timedelta(days=1)).replace(day=1)
    sale_month = month_start(F.col("date"))
    old_price, new_price = (
        F.when(sale_month == start, F.col("price"))
        for start in (previous_month, current_month)
    )
    product_revenue = (
        cleaned.filter(is_sale() & sale_month.isin(previous_month, current_month))
        .groupBy("main_category", "product_id")
        .agg(
            F.sum(old_price).alias("old"),
            F.sum(new_price).alias("new"),
            (F.count(new_price) * F.avg(old_price)).alias("new_at_old_price"),
        )
    )
    old_revenue = F.col("old")
    new_revenue = F.col("new")
    revenue_at_old_price = F.col("new_at_old_price")
    amounts = {
        "previous_revenue": old_revenue,
        "volume_effect": F.when(
            new_revenue.isNotNull(), revenue_at_old_price - old_revenue
        ),
        "price_effect": new_revenue - revenue_at_old_price,
        "new_products": F.when(old_revenue.isNull(), new_revenue),
        "lost_products": F.when(new_revenue.isNull(), -old_revenue),
        "revenue": new_revenue,
    }
    totals = [
        F.sum(F.zeroifnull(amount)).alias(name) for name, amount in amounts.items()
    ]
    return product_revenue.groupBy("main_category").agg(*totals)


def price_elasticity(cleaned: DataFrame) -> DataFrame:
    """Estimate elasticity per category as the within-product slope of log daily units on log price.

    An observation is a (product, price) pair with at least one purchase. Centring on each product's means
    removes product fixed effects, so only price changes within a product contribute.
    """
    product_keys = ["main_category", "product_id"]
    observations = (
        drop_missing_keys(cleaned.filter(has_positive_price()), ["date", "product_id"])
        .groupBy(*product_keys, "price")
        .agg(
            F.count_if(is_event_type(PURCHASE)).alias("purchases"),
            F.count_distinct("date").alias("days"),
        )
        .filter(F.col("purchases") > 0)
    )
    log_price = F.log("price")
    log_units = F.log(F.col("purchases") / F.col("days"))
    product_stats = (
        observations.groupBy(*product_keys)
        .agg(
            F.count("*").alias("observations"),
            F.regr_sxy(log_units, log_price).alias("xy"),
            F.regr_sxx(log_units, log_price).alias("xx"),
        )
        .filter(F.col("observations") > 1)
    )
    slope = F.try_divide(F.sum("xy"), F.sum("xx"))
    return product_stats.groupBy("main_category").agg(
        F.count("*").alias("products"),
        *sum_columns("observations"),
        F.when(F.abs(slope) < _ELASTICITY_EPSILON, 0.0)
        .otherwise(slope)
        .alias("elasticity"),
    )

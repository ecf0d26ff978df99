"""Product attributes, price history and revenue metrics derived from events."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.events import (
    PURCHASE,
    finite_price,
    has_positive_price,
    is_sale,
    is_event_type,
    percent,
    funnel_step_counts,
    sum_columns,
    round_to_cents,
)
from shopmetrics.functions.times import month_start
from shopmetrics.operators.cleaning import drop_missing_keys
from shopmetrics.operators.joins import repartition_for_compute
from shopmetrics.operators.ordering import with_running_totals, top_k, top_k_per_group

# A product gets the first class whose threshold exceeds the cumulative revenue percentage of higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def product_catalog(silver: DataFrame) -> DataFrame:
    """Return each product's latest non-null attributes, first and last event times, and brand and category counts.

    Each attribute is resolved independently; ties within the same second are broken by the largest value.
    """
    attributes = ("category_id", "category_code", "brand", "price")
    variants = (
        _drop_missing_product_id(silver)
        .withColumn("price", finite_price())
        .groupBy("product_id", *attributes)
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
        )
    )

    def get_latest_value(name: str) -> Column:
        return F.max(F.when(F.col(name).isNotNull(), F.struct("last_seen", name)))[
            name
        ].alias(name)

    return variants.groupBy("product_id").agg(
        *map(get_latest_value, attributes),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count_distinct("brand").alias("n_brands"),
        F.count_distinct("category_id").alias("n_categories"),
    )


def product_price_history(silver: DataFrame) -> DataFrame:
    """Build each product's SCD Type 2 price history, with the percentage change from the previous period.

    Periods are computed per day. Only each day's first and last periods are then shuffled to one task and
    merged across day boundaries, which limits skew from popular products and frequent price changes.
    """
    valid_from, valid_to, price, prev_price = map(
        F.col, ("valid_from", "valid_to", "price", "previous")
    )
    is_change = ~price.eqNullSafe(prev_price)
    day_window = Window.partitionBy("product_id", "event_date").orderBy(valid_from)
    daily_periods = (
        _drop_missing_product_id(silver)
        .filter(has_positive_price())
        .groupBy("product_id", "event_date", F.col("event_time").alias("valid_from"))
        .agg(F.max(price).alias("price"))
        .withColumn("previous", F.lag(price).over(day_window))
        .filter(is_change)
        .withColumn("valid_to", F.lead(valid_from).over(day_window))
    )

    is_interior_period = prev_price.isNotNull() & valid_to.isNotNull()
    # Both windows use the same ordering so that they share one sort.
    descending_window = Window.partitionBy("product_id").orderBy(valid_from.desc())
    later_periods_window = descending_window.rowsBetween(Window.unboundedPreceding, -1)
    # If a day starts at the previous day's price, the next change is at the end of that period.
    next_change = F.min(F.when(is_change, valid_from).otherwise(valid_to)).over(
        later_periods_window
    )
    boundary_periods = (
        repartition_for_compute(daily_periods.filter(~is_interior_period), "product_id")
        .withColumn(
            "previous", F.coalesce(prev_price, F.lead(price).over(descending_window))
        )
        .withColumn("valid_to", F.coalesce(valid_to, next_change))
        .filter(is_change)
    )
    periods = daily_periods.filter(is_interior_period).unionByName(boundary_periods)
    return periods.select(
        "product_id",
        valid_from,
        valid_to,
        price,
        percent(price - prev_price, prev_price).alias("change_pct"),
    )


def top_products_by_revenue(gold: DataFrame, day: date, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by revenue summed over a date's gold rows; null and NaN sort last."""
    revenues = (
        _drop_missing_product_id(gold)
        .filter(F.col("processing_date") == day)
        .groupBy("product_id")
        .agg(round_to_cents(F.sum("total_revenue")).alias("total_revenue"))
    )
    sort_key = F.when(~F.isnan("total_revenue"), F.col("total_revenue"))
    return top_k(revenues, k, [sort_key.desc_nulls_last(), "product_id"])


def top_products_per_category(cleaned: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products by revenue for each date and top-level category."""
    group_cols = ["event_date", "main_category"]
    revenues = (
        drop_missing_keys(cleaned.filter(is_sale()), ["event_time", "product_id"])
        .withColumnRenamed("date", "event_date")
        .groupBy(*group_cols, "product_id")
        .agg(
            F.count("*").alias("purchases"),
            round_to_cents(F.sum("price")).alias("revenue"),
        )
    )
    top_products = top_k_per_group(
        revenues, k, group_cols, [F.desc("revenue"), "product_id"]
    )
    return top_products.select(
        *group_cols, "rank", "product_id", "purchases", "revenue"
    )


def monthly_product_metrics(silver: DataFrame) -> DataFrame:
    """Aggregate product metrics per calendar month, with exact counts of users, buyers and repeat buyers.

    Days of the month are encoded in an integer bitmask, so counting distinct days needs no extra shuffle.
    """
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.dayofmonth("event_date")
    )
    per_user = silver.groupBy(
        month_start(F.col("event_date")).alias("month"), "product_id", "user_id"
    ).agg(
        *funnel_step_counts("total_"),
        F.sum(F.when(is_event_type(PURCHASE), F.col("price"))).alias("revenue"),
        F.bit_or(day_bit).alias("days"),
        F.bit_count(F.bit_or(F.when(is_event_type(PURCHASE), day_bit))).alias(
            "buying_days"
        ),
    )
    return per_user.groupBy("month", "product_id").agg(
        *sum_columns("total_views", "total_carts", "total_purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("total_revenue"),
        F.count("*").alias("unique_users"),
        F.count("buying_days").alias("buyers"),
        F.count_if(F.col("buying_days") > 1).alias("repeat_buyers"),
        F.bit_count(F.bit_or("days")).alias("active_days"),
    )


def trend_dates(month: date, window_days: int = 7) -> list[date]:
    """Return the dates that :func:`product_revenue_trend` reads: the month plus the rolling window's lookback."""
    days_in_month = calendar.monthrange(month.year, month.month)[1]
    return [
        month.replace(day=1) + timedelta(offset)
        for offset in range(1 - window_days, days_in_month)
    ]


def product_revenue_trend(
    silver: DataFrame, month: date, window_days: int = 7
) -> DataFrame:
    """Compute daily, rolling and month-to-date revenue on every day of a month for each product sold in it.

    The rolling ``window_days`` total looks back into the previous month; the month-to-date total does not.
    """
    first_day = month.replace(day=1)
    lookback_start, *_, last_day = trend_dates(month, window_days)
    day = F.col("event_date")
    daily_revenue = (
        _drop_missing_product_id(silver)
        .filter(is_sale() & day.between(lookback_start, last_day))
        .groupBy("product_id", "event_date")
        .agg(F.sum("price").alias("amount"))
    )
    gap_filled = (
        daily_revenue.groupBy("product_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct(day, "amount"))).alias("by_day")
        )
        .filter(F.array_max(F.map_keys("by_day")) >= first_day)
        .withColumn(
            "event_date", F.explode(F.sequence(F.lit(lookback_start), F.lit(last_day)))
        )
        .select(
            "product_id",
            day,
            F.zeroifnull(F.try_element_at("by_day", day)).alias("amount"),
        )
    )
    product_window = Window.partitionBy("product_id").orderBy(day)
    return gap_filled.select(
        "product_id",
        day,
        round_to_cents("amount").alias("revenue"),
        round_to_cents(
            F.sum("amount").over(product_window.rowsBetween(1 - window_days, 0))
        ).alias(f"revenue_{window_days}d"),
        round_to_cents(
            F.sum(F.when(day >= first_day, F.col("amount"))).over(product_window)
        ).alias("revenue_to_date"),
    ).filter(day >= first_day)


def revenue_concentration(silver: DataFrame) -> DataFrame:
    """Rank all products with sales by revenue, adding their cumulative share and ABC class.

    Revenue is accumulated in whole cents, so a product exactly on a threshold gets the same class
    regardless of summation order.
    """
    revenues = (
        _drop_missing_product_id(silver)
        .filter(is_sale())
        .groupBy("product_id")
        .agg(round_to_cents(F.sum("price")).alias("revenue"))
    )
    cents = F.rint(F.col("revenue") * 100)
    ranked = with_running_totals(
        revenues,
        [F.desc("revenue"), "product_id"],
        {"products": F.lit(1), "cents": cents},
    )
    cents_before = F.col("cents_before")
    cents_total = F.col("cents_total")
    classes = [
        F.when(cents_before * 100 < cents_total * threshold, label)
        for label, threshold in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "product_id",
        "revenue",
        (F.col("products_before") + 1).alias("rank"),
        F.try_divide(cents_before + cents, cents_total).alias("cumulative_share"),
        F.coalesce(*classes, F.lit("C")).alias("abc_class"),
    )


def _drop_missing_product_id(df: DataFrame) -> DataFrame:
    return drop_missing_keys(df, ["product_id"])

"""Conversion funnel metrics from view to cart to purchase."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.events import (
    CART,
    FUNNEL_STEPS,
    PURCHASE,
    VIEW,
    conversion_rates,
    is_event_type,
    funnel_step_counts,
)
from shopmetrics.functions.times import event_date, seconds_between
from shopmetrics.operators.cleaning import drop_missing_keys
from shopmetrics.operators.joins import null_safe_join


def funnel_counts(cleaned: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Count events at each funnel step, regardless of user or event order. A step with no events gets 0."""
    step_counts = [
        F.struct(
            F.lit(step_number).alias("step"),
            F.lit(step).alias("event_type"),
            F.count_if(is_event_type(step)).alias("events"),
        )
        for step_number, step in enumerate(steps, start=1)
    ]
    return (
        _filter_event_types(cleaned, steps)
        .agg(F.array(*step_counts).alias("steps"))
        .select(F.inline("steps"))
    )


def funnel_rates(cleaned: DataFrame) -> DataFrame:
    """Compute the three conversion rates as percentages; null where the earlier step has no events."""
    return (
        _filter_event_types(cleaned)
        .agg(*funnel_step_counts())
        .select(*conversion_rates())
    )


def funnel_by_category_brand(cleaned: DataFrame) -> DataFrame:
    """Roll up step counts and conversion rates per brand within category, per category, and overall."""
    level = F.get(
        F.lit(["brand", "category", "all"]),
        F.grouping("main_category") + F.grouping("brand"),
    )
    rollup_counts = (
        _filter_event_types(cleaned)
        .rollup("main_category", "brand")
        .agg(level.alias("level"), *funnel_step_counts())
    )
    return rollup_counts.select(
        "level",
        "main_category",
        "brand",
        "views",
        "carts",
        "purchases",
        *conversion_rates()
    )


def ordered_session_funnel(silver: DataFrame) -> DataFrame:
    """Count journeys that reach view, cart and purchase in order, by the date of their first view.

    A journey is one product in one session; events in the same second count as in order. Only its first view,
    last purchase and distinct cart timestamps matter, so one scan and one aggregation are enough. However many
    events a journey has, partial aggregation reduces it to at most one value per second of its duration.
    """
    journey_keys = ["user_session", "product_id"]
    view_time, cart_time, purchase_time = (
        F.when(is_event_type(step), F.col("event_time"))
        for step in (VIEW, CART, PURCHASE)
    )
    first_view = F.col("first_view")
    journeys = (
        _filter_event_types(drop_missing_keys(silver, journey_keys))
        .groupBy(*journey_keys)
        .agg(
            F.min(view_time).alias("first_view"),
            F.collect_set(cart_time).alias("carts"),
            F.max(purchase_time).alias("last_purchase"),
        )
    )
    carts_after_view = F.filter("carts", lambda carted_at: carted_at >= first_view)
    viewed_journeys = journeys.filter(first_view.isNotNull()).withColumn(
        "first_cart", F.array_min(carts_after_view)
    )
    return viewed_journeys.groupBy(event_date(first_view).alias("event_date")).agg(
        F.count("*").alias("viewed"),
        F.count("first_cart").alias("carted"),
        F.count_if(F.col("last_purchase") >= F.col("first_cart")).alias("purchased"),
    )


def time_to_purchase(cleaned: DataFrame) -> DataFrame:
    """Compute the views, sessions and elapsed seconds leading up to each user's first purchase of a product."""
    join_keys = ["user_id", "product_id"]
    events = drop_missing_keys(cleaned, ["event_time", *join_keys])
    first_purchases = (
        events.filter(is_event_type(PURCHASE))
        .groupBy(*join_keys)
        .agg(F.min("event_time").alias("purchased_at"))
    )
    views = events.filter(is_event_type(VIEW)).select(
        *join_keys, "event_time", "user_session"
    )
    pre_purchase_metrics = (
        null_safe_join(views, first_purchases, join_keys)
        .filter(F.col("event_time") <= F.col("purchased_at"))
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("views_before"),
            F.count_distinct("user_session").alias("sessions_before"),
            F.max(seconds_between(F.col("event_time"), F.col("purchased_at"))).alias(
                "seconds_to_purchase"
            ),
        )
    )
    return first_purchases.join(pre_purchase_metrics, join_keys, "left").fillna(
        0, ["views_before", "sessions_before"]
    )


def _filter_event_types(
    events: DataFrame, event_types: Sequence[str] = FUNNEL_STEPS
) -> DataFrame:
    return events.filter(F.col("event_type").isin(*event_types))

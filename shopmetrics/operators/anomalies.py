"""Detection of outages and crawlers, which distort metrics even though every individual row is valid."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.events import CART, PURCHASE, sum_columns
from shopmetrics.functions.times import SECONDS_PER_HOUR, seconds_between, time_bucket
from shopmetrics.operators.joins import join_summary, broadcast_if_small, null_safe_join
from shopmetrics.workspace import checkpoint


def feed_gaps(silver: DataFrame, min_seconds: int = 3 * SECONDS_PER_HOUR) -> DataFrame:
    """Return every gap between events longer than ``min_seconds``, with the event times on either side.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last event are sorted.
    The date range bounds the number of buckets, so the unpartitioned window is safe.
    """
    buckets = silver.groupBy(time_bucket(F.col("event_time"), min_seconds)).agg(
        F.min("event_time").alias("resumed_at"), F.max("event_time").alias("last_event")
    )
    return (
        buckets.select(
            F.lag("last_event").over(Window.orderBy("resumed_at")).alias("stopped_at"),
            "resumed_at",
        )
        .withColumn(
            "silent_s", seconds_between(F.col("stopped_at"), F.col("resumed_at"))
        )
        .filter(F.col("silent_s") > min_seconds)
    )


def suspected_crawlers(
    silver: DataFrame,
    min_products: int = 25,
    min_rate: float = 3.0,
    with_dates: bool = False,
) -> DataFrame:
    """Return users with bot-like behaviour, with their share of the traffic.

    A crawler has no cart or purchase events and, on some date, visits at least ``min_products`` distinct products at
    ``min_rate`` or more per active minute. Human users spend time on products and revisit them, so they stay below
    one per minute even in their longest sessions. Session tokens are ignored, as a crawler can rotate them freely.
    Each user is classified independently of the others.

    Cheap counts first filter out users who cart, purchase or have too few events on every date. The memory-intensive
    distinct counts of products and minutes run only on the remaining candidates. ``with_dates`` adds each crawler's
    active ``dates`` without an extra scan; the date range bounds the size of that array.
    """
    user_days = silver.groupBy("user_id", "event_date").agg(
        F.count("*").alias("events"),
        F.count_if(F.col("event_type").isin(CART, PURCHASE)).alias("shopping_events"),
    )
    user_totals = user_days.groupBy("user_id").agg(
        *sum_columns("events", "shopping_events"),
        F.count("*").alias("active_days"),
        F.max("events").alias("busiest_day")
    )
    candidates = checkpoint(
        user_totals.filter(
            (F.col("shopping_events") == 0) & (F.col("busiest_day") >= min_products)
        )
    )
    candidate_events = null_safe_join(
        silver, broadcast_if_small(candidates.select("user_id")), ["user_id"], "semi"
    )
    candidate_days = candidate_events.groupBy("user_id", "event_date").agg(
        F.count_distinct("product_id").alias("products"),
        F.count_distinct(time_bucket(F.col("event_time"), 60)).alias("minutes"),
    )
    is_crawl_day = (F.col("products") >= min_products) & (
        F.col("products") >= min_rate * F.col("minutes")
    )
    crawler_flags = candidate_days.groupBy("user_id").agg(
        F.bool_or(is_crawl_day).alias("is_crawler"),
        F.collect_list("event_date").alias("dates"),
    )
    crawlers = null_safe_join(
        candidates, crawler_flags.filter("is_crawler"), ["user_id"]
    )
    share = (F.col("events") / F.col("all_events")).alias("traffic_share")
    return join_summary(crawlers, silver.agg(F.count("*").alias("all_events"))).select(
        "user_id", "events", "active_days", share, *(["dates"] if with_dates else [])
    )

"""Cart abandonment: cart events with no matching purchase within 24 hours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.events import CART, PURCHASE, finite_price, is_event_type
from shopmetrics.functions.times import SECONDS_PER_DAY, seconds_between
from shopmetrics.operators.cleaning import drop_missing_keys
from shopmetrics.operators.joins import join_summary, repartition_by_size

# A cart event takes about ten bytes on disk and is held in memory twice: for the aggregation, then for the sort.
_LOG_SIZE_FACTOR = 8


def unbought_carts(silver: DataFrame) -> DataFrame:
    """Return :func:`carts_without_purchase` with each cart marked as open or abandoned."""
    return with_cart_status(carts_without_purchase(silver), silver)


def carts_without_purchase(silver: DataFrame) -> DataFrame:
    """Return cart events with no purchase of the same product by the same user within 24 hours of ``carted_at``.

    That interval spans at most two dates, so only two purchases matter: the last on the cart's date and the
    first on the next. This avoids a range join at the cost of one extra row per user, product and date.
    Carts are first deduplicated to one row per second, which bounds the rows per key. Both steps run after a single
    shuffle, since aggregating before it would hold all carts of an input split in memory.
    """
    keys = ["user_id", "product_id", "event_date"]
    event_time = F.col("event_time")
    carted_at = F.col("carted_at")
    days_later = F.col("days_later")
    events = (
        drop_missing_keys(silver, ["product_id"])
        .filter(is_event_type(CART) | is_event_type(PURCHASE))
        .withColumn(
            "days_later",
            F.explode_outer(F.when(is_event_type(PURCHASE), F.lit([0, 1]))),
        )
        .withColumn("event_date", F.date_sub("event_date", F.zeroifnull(days_later)))
    )
    aggregated = (
        repartition_by_size(events, *keys, weight=_LOG_SIZE_FACTOR)
        .groupBy(*keys, F.when(is_event_type(CART), event_time).alias("carted_at"))
        .agg(
            F.max(finite_price()).alias("price"),
            F.max(F.when(days_later == 0, event_time)).alias("last_that_day"),
            F.min(F.when(days_later == 1, event_time)).alias("first_next_day"),
        )
    )
    key_window = Window.partitionBy(*keys)
    last_same_day = F.max("last_that_day").over(key_window)
    first_next_day = F.min("first_next_day").over(key_window)
    is_purchased = (last_same_day >= carted_at) | (
        seconds_between(carted_at, first_next_day) <= SECONDS_PER_DAY
    )
    flagged = aggregated.withColumn("is_bought", is_purchased.eqNullSafe(True))
    return flagged.filter(carted_at.isNotNull() & ~F.col("is_bought")).select(
        *keys, "carted_at", "price"
    )


def with_cart_status(carts: DataFrame, events: DataFrame) -> DataFrame:
    """Add ``status``: ``abandoned`` if the cart is over 24 hours old as of the latest event, otherwise ``open``."""
    status = F.when(
        seconds_between(F.col("carted_at"), F.col("now")) > SECONDS_PER_DAY, "abandoned"
    ).otherwise("open")
    return join_summary(carts, events.agg(F.max("event_time").alias("now"))).select(
        "user_id",
        "product_id",
        "carted_at",
        "price",
        status.alias("status"),
        "event_date",
    )

"""Gold layer: views, carts, purchases, revenue and unique users per product and day."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics import schemas
from shopmetrics.functions.events import (
    FUNNEL_STEPS,
    PURCHASE,
    is_event_type,
    funnel_step_counts,
    sum_columns,
)
from shopmetrics.functions.times import date_literal, parse_date
from shopmetrics.operators.cleaning import filter_day

PRODUCT_KEYS = ("product_id", "category_id", "brand")
GOLD_KEYS = ("processing_date", *PRODUCT_KEYS)

# Used when a run request does not specify a processing date.
DEFAULT_PROCESSING_DATE = date(2020, 4, 1)


def _total_revenue() -> Column:
    return F.sum(F.when(is_event_type(PURCHASE), F.col("price")).otherwise(0.0)).alias(
        "total_revenue"
    )


def _unique_users() -> Column:
    return F.count_distinct("user_id").alias("unique_users")


def _additive_metrics() -> list[Column]:
    return [*funnel_step_counts("total_"), _total_revenue()]


def conditional_event_counts(
    silver: DataFrame, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Count views, carts and purchases per group; a group with only other event types gets zeros."""
    return silver.groupBy(*keys).agg(*funnel_step_counts("total_"))


def purchase_revenue(
    silver: DataFrame, keys: Sequence[str] = PRODUCT_KEYS
) -> DataFrame:
    """Sum purchase prices per group; null only if every event is a purchase without a price."""
    return silver.groupBy(*keys).agg(_total_revenue())


def unique_users(silver: DataFrame, keys: Sequence[str] = PRODUCT_KEYS) -> DataFrame:
    """Compute the exact distinct user count per group, over all event types."""
    return silver.groupBy(*keys).agg(_unique_users())


def product_metrics(silver: DataFrame, keys: Sequence[str] = PRODUCT_KEYS) -> DataFrame:
    """Compute all five gold metrics per group in one scan. Null keys are grouped like any other value.

    Because of the distinct count, the first shuffle is by group and user, which spreads a
    hot product's events over all tasks.
    """
    return silver.groupBy(*keys).agg(*_additive_metrics(), _unique_users())


def stamp_processing_date(metrics: DataFrame, day: date) -> DataFrame:
    """Add the run date as the ``processing_date`` column."""
    return metrics.withColumn("processing_date", date_literal(day))


def build_gold_for_day(silver: DataFrame, day: date) -> DataFrame:
    """Build the gold rows for one date."""
    return stamp_processing_date(product_metrics(filter_day(silver, day)), day)


def daily_product_metrics(silver: DataFrame) -> DataFrame:
    """Build the gold rows for every date that has events."""
    events = silver.withColumnRenamed("event_date", "processing_date")
    return product_metrics(events, GOLD_KEYS).select(*schemas.GOLD.names)


def metrics_per_user(silver: DataFrame) -> DataFrame:
    """Aggregate the additive metrics per gold key and user. Unlike gold, results from separate batches can be merged."""
    events = silver.withColumnRenamed("event_date", "processing_date")
    return events.groupBy(*GOLD_KEYS, "user_id").agg(*_additive_metrics())


def merge_partial_gold(partial_aggregates: DataFrame) -> DataFrame:
    """Sum partial aggregates into gold rows. The input must count each user at most once per key."""
    return partial_aggregates.groupBy(*GOLD_KEYS).agg(
        *sum_columns(*partial_aggregates.drop(*GOLD_KEYS).columns)
    )


def count_events_per_gold_key(silver: DataFrame, output_column: str) -> DataFrame:
    """Count events of all types per gold key, as ``output_column``."""
    events = silver.withColumnRenamed("event_date", "processing_date")
    return events.groupBy(*GOLD_KEYS).agg(F.count("*").alias(output_column))


def serving_projection(gold: DataFrame) -> DataFrame:
    """Project gold onto the serving table's schema, which omits the date."""
    return gold.select(*schemas.SERVING.names)


def with_requested_date(requests: DataFrame) -> DataFrame:
    """Parse each run request's date into ``day``: the default date if omitted, null if invalid."""
    raw_date = F.col("processing_date")
    return requests.withColumn(
        "day",
        F.when(raw_date.isNull(), F.lit(DEFAULT_PROCESSING_DATE)).otherwise(
            parse_date(raw_date)
        ),
    )


def reconcile(silver: DataFrame, gold: DataFrame) -> DataFrame:
    """Report funnel event counts and revenue for both layers per date, and flag gold as ok, stale or missing."""
    silver_totals = silver.groupBy("event_date").agg(
        F.count_if(F.col("event_type").isin(*FUNNEL_STEPS)).alias("silver_events"),
        F.sum(F.when(is_event_type(PURCHASE), F.col("price"))).alias("silver_revenue"),
    )
    gold_totals = gold.groupBy(F.col("processing_date").alias("event_date")).agg(
        F.sum(
            F.col("total_views") + F.col("total_carts") + F.col("total_purchases")
        ).alias("gold_events"),
        F.sum("total_revenue").alias("gold_revenue"),
    )
    status = (
        F.when(F.col("gold_events").isNull(), "missing")
        .when(F.zeroifnull("silver_events") != F.col("gold_events"), "stale")
        .otherwise("ok")
    )
    metric_columns = ("silver_events", "gold_events", "silver_revenue", "gold_revenue")
    return silver_totals.join(gold_totals, "event_date", "full").select(
        "event_date",
        *[F.zeroifnull(name).alias(name) for name in metric_columns],
        status.alias("status")
    )

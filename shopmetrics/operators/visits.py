"""Gap-based sessionisation: group each user's events into visits by inactivity timeout, ignoring session IDs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.events import (
    PURCHASE,
    finite_revenue,
    is_event_type,
    sum_columns,
)
from shopmetrics.functions.times import seconds_between, time_bucket
from shopmetrics.operators.joins import repartition_by_size

# An inactivity gap of more than this many seconds starts a new visit.
INACTIVITY_GAP_SECONDS = 1_800


def visit_pieces(
    silver: DataFrame, idle_seconds: int = INACTIVITY_GAP_SECONDS
) -> DataFrame:
    """Pre-aggregate each user's events into time buckets too short to contain an inactivity gap.

    The time range bounds the number of intervals per user, however many events a crawler generates.
    """
    bucket = time_bucket(F.col("event_time"), idle_seconds).alias("slot")
    intervals = silver.groupBy("user_id", bucket).agg(
        F.min("event_time").alias("started_at"),
        F.max("event_time").alias("ended_at"),
        F.count("*").alias("events"),
        F.count_if(is_event_type(PURCHASE)).alias("purchases"),
        finite_revenue().alias("revenue"),
    )
    return intervals.drop("slot")


def merge_visit_intervals(
    intervals: DataFrame, idle_seconds: int = INACTIVITY_GAP_SECONDS
) -> DataFrame:
    """Merge a user's intervals that overlap or are at most ``idle_seconds`` apart. The output can be merged again."""
    user_window = Window.partitionBy("user_id").orderBy("started_at")
    previous_max_end = F.max("ended_at").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_visit = (
        seconds_between(previous_max_end, F.col("started_at")) <= idle_seconds
    )
    return (
        repartition_by_size(intervals, "user_id")
        .withColumn("opens", F.when(is_same_visit, None).otherwise(F.col("started_at")))
        .withColumn("started_at", F.max("opens").over(user_window))
        .groupBy("user_id", "started_at")
        .agg(
            F.max("ended_at").alias("ended_at"),
            *sum_columns("events", "purchases", "revenue"),
        )
    )


def user_visits(
    silver: DataFrame, idle_seconds: int = INACTIVITY_GAP_SECONDS
) -> DataFrame:
    """Return one row per visit with its start and end times, event count, purchase count and revenue."""
    return merge_visit_intervals(visit_pieces(silver, idle_seconds), idle_seconds)

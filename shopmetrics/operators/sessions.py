"""Session-level aggregations, product navigation metrics and session sampling."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.events import (
    VIEW,
    finite_revenue,
    is_event_type,
    funnel_step_counts,
    sum_columns,
)
from shopmetrics.functions.times import seconds_between, time_bucket
from shopmetrics.operators.cleaning import drop_missing_keys, drop_missing_session
from shopmetrics.operators.graphs import page_rank
from shopmetrics.operators.joins import null_safe_join
from shopmetrics.operators.ordering import top_k_per_group, detect_value_changes

_EVENTS_PER_SLICE = 20_000


def session_summary(cleaned: DataFrame) -> DataFrame:
    """Aggregate each session's user count, duration, activity counts, revenue and entry product.

    A typical session is aggregated as one group and shuffled as one row. Skewed sessions, such as a crawler's, are
    salted into slices across tasks. Each product and each user hashes to one slice, so distinct counts are additive.
    """
    timestamped = drop_missing_keys(cleaned, ["event_time"])
    slice_counts = timestamped.groupBy("user_session").agg(
        F.ceil(F.count("*") / _EVENTS_PER_SLICE).alias("slices")
    )
    events = null_safe_join(
        timestamped,
        F.broadcast(slice_counts.filter(F.col("slices") > 1)),
        ["user_session"],
        "left",
    )
    product_salt, user_salt = (
        F.pmod(F.hash(c), F.coalesce("slices", F.lit(1)))
        for c in ("product_id", "user_id")
    )
    # Count each event in its product's slice. If its user hashes to another slice, record only the user and time there.
    is_product_slice = F.col("slice") == product_salt
    salted_events = events.withColumn(
        "slice", F.explode(F.array_distinct(F.array(product_salt, user_salt)))
    ).select(
        *("user_session", "slice", "event_time", "price"),
        is_product_slice.alias("counts_here"),
        *[
            F.when(is_product_slice, F.col(c)).alias(c)
            for c in ("event_type", "product_id")
        ],
        F.when(F.col("slice") == user_salt, F.col("user_id")).alias("user_id"),
    )
    partial_aggregates = salted_events.groupBy("user_session", "slice").agg(
        F.size(F.collect_set("user_id")).alias("users"),
        F.min("event_time").alias("first"),
        F.max("event_time").alias("last"),
        F.count_if("counts_here").alias("events"),
        *funnel_step_counts(),
        F.size(F.collect_set("product_id")).alias("products"),
        finite_revenue().alias("revenue"),
        F.min(
            F.when(
                F.col("product_id").isNotNull(), F.struct("event_time", "product_id")
            )
        ).alias("entry"),
    )
    return partial_aggregates.groupBy("user_session").agg(
        *sum_columns("users"),
        F.min("first").alias("started_at"),
        seconds_between(F.min("first"), F.max("last")).alias("duration_s"),
        *sum_columns("events", "views", "carts", "purchases", "products", "revenue"),
        F.min("entry")["product_id"].alias("entry_product_id"),
    )


def view_transitions(silver: DataFrame) -> DataFrame:
    """Count how often (``weight``) a view of ``target`` directly follows a view of a different ``source`` product.

    The source is null for a session's first view, so every viewed product appears as a target. Timestamp
    ties are broken by product ID.
    """
    order_by = ["event_time", "product_id"]
    views = drop_missing_keys(
        silver.filter(is_event_type(VIEW)), ["user_session", "product_id"]
    )
    bucket = time_bucket(F.col("event_time"), 600)
    return (
        detect_value_changes(
            views.select("user_session", *order_by),
            "user_session",
            order_by,
            "product_id",
            bucket,
        )
        .groupBy(F.col("previous").alias("source"), F.col("product_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )


def viewed_next(silver: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` products viewed right after each product, with their share of its outgoing transitions."""
    edges = drop_missing_keys(view_transitions(silver), ["source"])
    top_edges = top_k_per_group(edges, k, ["source"], [F.desc("weight"), "target"])
    return null_safe_join(
        top_edges,
        edges.groupBy("source").agg(F.sum("weight").alias("total")),
        ["source"],
    ).select(
        F.col("source").alias("product_id"),
        "rank",
        F.col("target").alias("next_product_id"),
        F.col("weight").alias("moves"),
        (F.col("weight") / F.col("total")).alias("share"),
    )


def product_navigation_rank(silver: DataFrame) -> DataFrame:
    """Compute the PageRank of every viewed product in the graph of view transitions between different products."""
    return page_rank(view_transitions(silver)).withColumnRenamed("node", "product_id")


def session_sample(raw: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """Sample a ``fraction`` of the sessions and return all of their rows.

    Sampling hashes the seed and the session ID, so it needs no shuffle, is deterministic,
    and does not depend on which other sessions are in the input.
    """
    if not 0 <= fraction <= 1:
        raise ValueError(f"The fraction must lie between 0 and 1, got {fraction}.")
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), "user_session"), 11)
        / 2.0**53
    )
    return drop_missing_session(raw).filter(uniform_hash < fraction)

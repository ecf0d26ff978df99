"""Streaming metrics. Each job incrementally updates a stored table from raw events and returns it."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmetrics import schemas
from shopmetrics.functions.events import (
    VIEW,
    finite_revenue,
    is_event_type,
    main_category,
    percent,
    funnel_step_counts,
    sum_columns,
)
from shopmetrics.functions.times import event_date, month_start, seconds_between
from shopmetrics.operators.cleaning import drop_missing_keys, build_silver_events
from shopmetrics.operators.gold import GOLD_KEYS, merge_partial_gold, metrics_per_user
from shopmetrics.operators.joins import null_safe_join
from shopmetrics.operators.ordering import top_k_per_group
from shopmetrics.sources.parquet import DatedTable, gold_table
from shopmetrics.streaming.merging import MicroBatch, merge_stream
from shopmetrics.streaming.runner import StreamConfig
from shopmetrics.workspace import checkpoint


def keep_gold(raw: DataFrame, path: str, run: StreamConfig) -> DataFrame:
    """Maintain the gold table for all dates, matching the batch result regardless of event arrival order.

    Each batch's totals are added to the existing ones. Distinct user counts are not additive, so each
    (gold key, user) pair is logged in the checkpoint directory and counted only on its first occurrence.
    """
    gold = gold_table(raw.sparkSession, path)
    user_log = DatedTable(
        raw.sparkSession,
        f"{run.checkpoint_path}/users",
        schemas.GOLD_USERS,
        gold.date_column,
    )
    user_keys = [*GOLD_KEYS, "user_id"]

    def merge_totals(
        existing_df: DataFrame, batch: MicroBatch
    ) -> tuple[DataFrame, DataFrame]:
        # Only consider earlier batches, since a failed attempt may have already logged this one.
        seen_df, _ = batch.split(
            user_log.read_dates(batch.dates).filter(F.col("batch") < batch.number),
            user_keys,
        )
        joined_df = checkpoint(
            null_safe_join(batch.rows, seen_df.distinct(), user_keys, "left")
        )
        is_new = F.col("batch").isNull()
        user_log.append(
            joined_df.filter(is_new).select(
                *user_keys, F.lit(batch.number).cast("bigint").alias("batch")
            )
        )
        increments_df = joined_df.withColumn(
            "unique_users", is_new.cast("bigint")
        ).select(*existing_df.columns)
        matched_df, unmatched_df = batch.split(existing_df, GOLD_KEYS)
        return merge_partial_gold(matched_df.unionByName(increments_df)), unmatched_df

    events_df = build_silver_events(raw).drop(
        "event_time", "category_code", "user_session"
    )
    merge_stream(events_df, gold, merge_totals, run, reduce_batch=metrics_per_user)
    return gold.read()


def keep_hourly_funnel(raw: DataFrame, path: str, run: StreamConfig) -> DataFrame:
    """Maintain funnel counts and revenue per hourly event-time window and top-level category."""
    table = _monthly_table(raw.sparkSession, path, schemas.HOURLY_FUNNEL)
    hourly_df = (
        build_silver_events(raw)
        .groupBy(
            F.window("event_time", "1 hour"), main_category().alias("main_category")
        )
        .agg(*funnel_step_counts(), finite_revenue().alias("revenue"))
        .withColumns(
            {
                "hour_start": F.col("window.start"),
                "view_to_purchase_pct": percent(F.col("purchases"), F.col("views")),
                "month": _event_month(F.col("window.start")),
            }
        )
        .drop("window")
    )

    def upsert(
        existing_df: DataFrame, batch: MicroBatch
    ) -> tuple[DataFrame, DataFrame]:
        return batch.rows, batch.split(existing_df, ["hour_start", "main_category"])[1]

    merge_stream(hourly_df, table, upsert, run)
    return table.read().drop("month")


def keep_trending_products(
    raw: DataFrame,
    path: str,
    run: StreamConfig,
    k: int = 5,
    length: str = "24 hours",
    slide: str = "6 hours",
) -> DataFrame:
    """Maintain the ``k`` most viewed products for each sliding window.

    Counts for all products are stored in the checkpoint directory, partitioned by window start date, so views are
    counted however late they arrive. Each batch increments those counts, and the affected dates are re-ranked.
    """
    ranking = DatedTable(
        raw.sparkSession, path, schemas.TRENDING_PRODUCTS, "window_date"
    )
    counts = DatedTable(
        raw.sparkSession,
        f"{run.checkpoint_path}/views",
        schemas.WINDOW_VIEWS,
        "window_date",
    )
    keys = ["window_date", "window_start", "product_id"]

    def count_views(batch_df: DataFrame) -> DataFrame:
        windowed_df = batch_df.groupBy(
            F.window("event_time", length, slide), "product_id"
        ).count()
        start = F.col("window.start")
        return windowed_df.select(event_date(start), start, "product_id", "count").toDF(
            *keys, "views"
        )

    def merge_counts(
        existing_df: DataFrame, batch: MicroBatch
    ) -> tuple[DataFrame, DataFrame]:
        matched_df, unmatched_df = batch.split(existing_df, keys)
        return (
            matched_df.unionByName(batch.rows)
            .groupBy(*keys)
            .agg(*sum_columns("views")),
            unmatched_df,
        )

    def refresh_ranking(dates: list[date]) -> None:
        top_products_df = top_k_per_group(
            counts.read_dates(dates), k, keys[:2], [F.desc("views"), "product_id"]
        )
        ranking.replace_dates(top_products_df, dates)

    raw_views_df = drop_missing_keys(raw, ["product_id"]).filter(is_event_type(VIEW))
    views_df = build_silver_events(raw_views_df).select("event_time", "product_id")
    merge_stream(
        views_df,
        counts,
        merge_counts,
        run,
        reduce_batch=count_views,
        after_publishing=refresh_ranking,
    )
    return ranking.read().drop("window_date")


def keep_late_dates(deliveries: DataFrame, path: str, run: StreamConfig) -> DataFrame:
    """Track the dates that need reprocessing because events arrived after the date had ended.

    Totals per date and delivery are stored in the checkpoint directory. Each batch re-aggregates only its own dates.
    """
    spark = deliveries.sparkSession
    keys = ["event_date", "delivery_id"]
    summary = DatedTable(spark, path, schemas.LATE_DATES, "event_date")
    totals = DatedTable(
        spark,
        f"{run.checkpoint_path}/deliveries",
        schemas.LATE_DELIVERIES,
        "event_date",
    )
    max_aggs = [F.max(name).alias(name) for name in ("last_arrived_at", "max_delay_s")]

    def agg_by_delivery(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys).agg(*sum_columns("late_rows"), *max_aggs)

    def merge_totals(
        existing_df: DataFrame, batch: MicroBatch
    ) -> tuple[DataFrame, DataFrame]:
        matched_df, unmatched_df = batch.split(existing_df, keys)
        return agg_by_delivery(matched_df.unionByName(batch.rows)), unmatched_df

    def refresh_summary(dates: list[date]) -> None:
        measures = (
            *sum_columns("late_rows"),
            F.count("delivery_id").alias("deliveries"),
            *max_aggs,
        )
        summary.replace_dates(
            totals.read_dates(dates).groupBy("event_date").agg(*measures), dates
        )

    arrived_at = F.col("arrived_at")
    late_events_df = build_silver_events(deliveries).filter(
        event_date(arrived_at) > F.col("event_date")
    )
    delays_df = late_events_df.select(
        *keys, F.lit(1), arrived_at, seconds_between(F.col("event_time"), arrived_at)
    )
    delays_df = delays_df.toDF(*totals.schema.names)
    merge_stream(
        delays_df,
        totals,
        merge_totals,
        run,
        reduce_batch=agg_by_delivery,
        after_publishing=refresh_summary,
    )
    return summary.read()


def _monthly_table(spark: SparkSession, path: str, schema: StructType) -> DatedTable:
    """Return a table partitioned by month, which suffices for data that grows with time rather than event volume."""
    return DatedTable(spark, path, schema, "month")


def _event_month(timestamp: Column) -> Column:
    return month_start(event_date(timestamp))

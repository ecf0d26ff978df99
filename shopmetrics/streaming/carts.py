"""Streaming table of unpurchased carts, used for reminders.

A stream-stream join requires a watermark, beyond which a late purchase could no longer match its cart.
Instead, carts and purchases (a tenth of all events) go to a date-partitioned log in the checkpoint directory.
Each micro-batch recomputes carts from that log for the users and dates it affects.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics import schemas
from shopmetrics.functions.events import CART, PURCHASE, finite_price
from shopmetrics.functions.times import is_in_dates
from shopmetrics.operators.carts import carts_without_purchase, with_cart_status
from shopmetrics.operators.cleaning import build_silver_events
from shopmetrics.sources.parquet import DatedTable, distinct_dates
from shopmetrics.streaming.merging import MicroBatch, merge_stream
from shopmetrics.streaming.runner import StreamConfig


def keep_unbought_carts(raw: DataFrame, path: str, run: StreamConfig) -> DataFrame:
    """Maintain the table of open and abandoned carts from a stream of raw events, and return it.

    Duplicate log entries do not affect the result, so replaying a batch after a crash is idempotent.
    """
    spark = raw.sparkSession
    cart_log = DatedTable(
        spark,
        f"{run.checkpoint_path}/carts_and_purchases",
        schemas.CART_LOG,
        "event_date",
    )
    carts_table = DatedTable(spark, path, schemas.UNPURCHASED_CARTS, "event_date")

    def get_affected_dates(entries_df: DataFrame) -> list[date]:
        changed_dates = set(distinct_dates(entries_df, "event_date"))
        # Include the previous latest date, since its carts may become abandoned as event time advances.
        changed_dates.update(sorted(set(cart_log.dates()) - changed_dates)[-1:])
        return sorted(changed_dates | _shift_dates(changed_dates, -1))

    def merge_carts(
        existing_df: DataFrame, batch: MicroBatch
    ) -> tuple[DataFrame, DataFrame]:
        cart_log.append(batch.rows)
        entries_df, _ = batch.split(
            cart_log.read_dates({*batch.dates, *_shift_dates(set(batch.dates), 1)}),
            ["user_id"],
        )
        updated_df = carts_without_purchase(entries_df).filter(
            is_in_dates("event_date", batch.dates)
        )
        _, unmatched_df = batch.split(existing_df, ["user_id"])
        latest_events_df = cart_log.read_dates(cart_log.dates()[-1:])
        return with_cart_status(updated_df, latest_events_df), with_cart_status(
            unmatched_df, latest_events_df
        )

    df = build_silver_events(raw).select(*cart_log.schema.names)
    merge_stream(
        df,
        carts_table,
        merge_carts,
        run,
        reduce_batch=_build_cart_log_entries,
        touched_dates=get_affected_dates,
    )
    return carts_table.read().drop("event_date")


def _build_cart_log_entries(events: DataFrame) -> DataFrame:
    """Deduplicate cart and purchase events, and collapse all other events into one row with their latest timestamp."""
    is_relevant = F.col("event_type").isin(CART, PURCHASE)
    keys = [
        F.when(is_relevant, F.col(name)).alias(name)
        for name in ("event_type", "user_id", "product_id")
    ]
    entries_df = events.groupBy(
        *keys, F.when(is_relevant, F.col("event_time")).alias("second")
    ).agg(
        F.max("event_time").alias("event_time"),
        F.max(finite_price()).alias("price"),
        F.max("event_date").alias("event_date"),
    )
    return entries_df.drop("second")


def _shift_dates(dates: set[date], days: int) -> set[date]:
    return {
        day + timedelta(days)
        for day in dates
        if 1 <= day.toordinal() + days <= date.max.toordinal()
    }

"""Streaming sessionisation of events into user visits.

Spark's session windows either need a watermark, which drops late events, or re-emit all visits in every
batch. Instead, the visits table serves as the state: each batch is merged with its users' nearby visits,
so an open visit continues after a restart and a late event can merge two closed visits.
"""

from bisect import bisect
from datetime import date
from functools import partial, reduce
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics import schemas
from shopmetrics.functions.times import date_literal, event_date
from shopmetrics.operators.cleaning import build_silver_events
from shopmetrics.operators.visits import (
    INACTIVITY_GAP_SECONDS,
    merge_visit_intervals,
    visit_pieces,
)
from shopmetrics.sources.parquet import DatedTable, distinct_dates
from shopmetrics.streaming.merging import MicroBatch, merge_stream
from shopmetrics.streaming.runner import StreamConfig


def keep_user_visits(
    raw: DataFrame,
    path: str,
    run: StreamConfig,
    idle_seconds: int = INACTIVITY_GAP_SECONDS,
) -> DataFrame:
    """Maintain the visits table, including open visits, from a stream of raw events, and return it."""
    table = DatedTable(raw.sparkSession, path, schemas.VISITS, "end_date")
    date_cols = {
        "start_date": event_date(F.col("started_at")),
        "end_date": event_date(F.col("ended_at")),
    }

    def merge_visits(
        existing_df: DataFrame, batch: MicroBatch
    ) -> tuple[DataFrame, DataFrame]:
        matched_df, unmatched_df = batch.split(existing_df, ["user_id"])
        return (
            merge_visit_intervals(
                matched_df.drop(*date_cols).unionByName(batch.rows), idle_seconds
            ).withColumns(date_cols),
            unmatched_df,
        )

    merge_stream(
        build_silver_events(raw).select("user_id", "event_time", "event_type", "price"),
        table,
        merge_visits,
        run,
        reduce_batch=partial(visit_pieces, idle_seconds=idle_seconds),
        touched_dates=partial(_affected_end_dates, table, idle_seconds),
    )
    return table.read().drop(*date_cols)


def _affected_end_dates(
    table: DatedTable, idle_seconds: int, pieces: DataFrame
) -> list[date]:
    """Return dates within the inactivity gap of a partial visit, plus the end dates of stored visits spanning any."""
    gap = F.make_dt_interval(secs=F.lit(idle_seconds))
    date_range = F.sequence(
        event_date(F.col("started_at") - gap), event_date(F.col("ended_at") + gap)
    )
    nearby_dates = distinct_dates(
        pieces.select(F.explode(date_range).alias("date")), "date"
    )
    later_dates = [
        day
        for day in table.dates()
        if day not in nearby_dates and bisect(nearby_dates, day)
    ]
    # Parquet statistics prune nearly every file, since few visits start before the day they end.
    spanning_dfs = [
        table.read_dates(days).filter(
            F.col("start_date") <= date_literal(nearby_dates[position - 1])
        )
        for position, days in groupby(later_dates, partial(bisect, nearby_dates))
    ]
    return nearby_dates + (
        distinct_dates(reduce(DataFrame.union, spanning_dfs), "end_date")
        if spanning_dfs
        else []
    )

"""Test that streaming jobs converge to the batch result regardless of arrival order, restarts and crashes."""

import math
import os
import threading
import time
from dataclasses import replace
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from shopmetrics import schemas
from shopmetrics.operators import joins
from shopmetrics.operators.carts import unbought_carts
from shopmetrics.operators.gold import daily_product_metrics
from shopmetrics.operators.visits import user_visits
from shopmetrics.session import temporary_settings
from shopmetrics.sources.parquet import DatedTable
from shopmetrics.streaming import carts, ingest, metrics, visits
from shopmetrics.streaming.runner import StreamConfig, parquet_stream
from tests import odd_shop
from tests.support import (
    assert_same_table,
    make_cleaned_df,
    event,
    fail_on_call,
    instant,
    to_sorted_rows,
    count_rows_read,
    count_shuffled_rows,
    make_silver_df,
    get_parquet_mtimes,
    write_csv,
    write_parquet,
)

ANCIENT_TIMESTAMP_EVENTS = [
    event("0001-01-01 12:00:00", "cart"),
    event("1582-10-10 12:00:00", "cart"),
]
EVENTS = odd_shop.events(seed=5, sessions=30) + ANCIENT_TIMESTAMP_EVENTS


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes rows to the stream source and runs a job from its checkpoint until caught up."""
    source_dir = tmp_path / "inbox"

    def write_and_run(job, rows, schema=schemas.RAW_EVENTS):
        if rows is not None:
            write_parquet(
                source_dir / f"{len(get_parquet_mtimes(source_dir))}.parquet",
                rows,
                schema,
            )
        return job(
            parquet_stream(spark, str(source_dir), schema),
            f"{tmp_path}/table",
            StreamConfig(f"{tmp_path}/progress"),
        )

    return write_and_run


@pytest.mark.parametrize(
    ("job", "in_batch"),
    [
        (metrics.keep_gold, daily_product_metrics),
        (visits.keep_user_visits, user_visits),
        (carts.keep_unbought_carts, unbought_carts),
    ],
)
def test_batch_replay_after_write_is_idempotent(
    spark, deliver, monkeypatch, job, in_batch
):
    deliver(job, EVENTS[:100])
    fail_on_call(monkeypatch, DatedTable, "replace_dates", 1, after_effect=True)
    with pytest.raises(StreamingQueryException, match="Simulated outage"):
        deliver(job, EVENTS[100:])
    assert_same_table(
        deliver(job, None), in_batch(make_silver_df(spark, EVENTS)).drop("event_date")
    )


def test_users_logged_by_failed_attempt_still_count_as_new(spark, deliver, monkeypatch):
    fail_on_call(monkeypatch, DatedTable, "append", 1, after_effect=True)
    with pytest.raises(StreamingQueryException, match="Simulated outage"):
        deliver(metrics.keep_gold, [event()])
    deliver(metrics.keep_gold, None)
    gold_df = deliver(metrics.keep_gold, [event(), event(user_id=7)])
    assert to_sorted_rows(gold_df.select("total_views", "unique_users")) == [(3, 2)]


def test_stream_recovers_from_stop_between_write_and_commit(
    spark, deliver, monkeypatch
):
    original_replace_dates = DatedTable.replace_dates

    def replace_dates_then_stop(*args, **kwargs):
        original_replace_dates(*args, **kwargs)
        (query,) = spark.streams.active
        threading.Thread(target=query.stop).start()
        while query.isActive:
            time.sleep(0.01)
        # query.stop() interrupts the stream execution thread, so this sleep ends immediately.
        spark._jvm.Thread.sleep(30_000)

    def run_until_stopped(raw_df, path, config):
        return visits.keep_user_visits(raw_df, path, replace(config, every="1 second"))

    with monkeypatch.context() as patch:
        patch.setattr(DatedTable, "replace_dates", replace_dates_then_stop)
        deliver(run_until_stopped, [event()])
    assert [
        visit.events for visit in deliver(visits.keep_user_visits, None).collect()
    ] == [1]


@pytest.mark.parametrize(
    "job",
    [
        metrics.keep_gold,
        metrics.keep_trending_products,
        visits.keep_user_visits,
        carts.keep_unbought_carts,
        ingest.keep_cleaned_events,
    ],
)
def test_batch_shuffle_stays_bounded_as_date_partition_grows(spark, deliver, job):
    def make_user_events(first_user_id, num_users):
        steps = [("view", 1), ("view", None), ("cart", None)]
        user_ids = range(first_user_id, first_user_id + num_users)
        return [
            event(
                event_type=event_type, user_id=user_id, product_id=product_id or user_id
            )
            for user_id in user_ids
            for event_type, product_id in steps
        ]

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        batches = [
            make_user_events(10, 10),
            make_user_events(1_000, 3_000),
            make_user_events(20, 10),
        ]
        first_shuffled_rows, _, last_shuffled_rows = (
            count_shuffled_rows(spark, partial(deliver, job, rows)) for rows in batches
        )
    assert 0 < last_shuffled_rows <= 2 * first_shuffled_rows < 1_000


def test_gold_counts_returning_user_once_and_rewrites_only_affected_partitions(
    deliver, tmp_path
):
    null_keys = {"product_id": None, "category_id": None, "brand": None}
    deliver(metrics.keep_gold, [event(**null_keys), event("2020-04-20 12:00:00")])
    mtimes_before = get_parquet_mtimes(
        tmp_path / "table" / "processing_date=2020-04-20"
    )
    gold_df = deliver(
        metrics.keep_gold,
        [event(event_type="purchase", **null_keys), event(user_id=7, **null_keys)],
    )
    assert to_sorted_rows(gold_df)[-1] == (
        None,
        None,
        None,
        2,
        0,
        1,
        10.0,
        2,
        date(2020, 4, 1),
    )
    assert (
        mtimes_before
        and get_parquet_mtimes(tmp_path / "table" / "processing_date=2020-04-20")
        == mtimes_before
    )


def test_deduplicates_across_restarts_and_replays(spark, deliver, monkeypatch):
    deliver(ingest.keep_cleaned_events, EVENTS[:120])
    fail_on_call(monkeypatch, DatedTable, "append", 1, after_effect=True)
    with pytest.raises(StreamingQueryException, match="Simulated outage"):
        deliver(ingest.keep_cleaned_events, EVENTS[60:])
    cleaned_df = deliver(ingest.keep_cleaned_events, EVENTS)
    assert_same_table(
        cleaned_df, make_cleaned_df(spark, EVENTS).select(*schemas.EVENT_COLUMNS)
    )


def test_batch_is_scanned_once_when_cleaned_table_is_empty(spark, deliver):
    events = [event(product_id=product_id) for product_id in range(50)] * 2
    assert count_rows_read(
        spark, partial(deliver, ingest.keep_cleaned_events, events)
    ) == len(events)
    assert deliver(ingest.keep_cleaned_events, None).count() == 50


def test_backlog_deduplication_looks_up_only_events_for_existing_partitions(
    spark, deliver, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 100)
    existing_events = [event(product_id=product_id) for product_id in range(2_000)]
    backlog = existing_events[:10] + [
        event("2020-04-02 12:00:00", product_id=product_id)
        for product_id in range(2_000)
    ]
    deliver(ingest.keep_cleaned_events, existing_events)
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(
            spark, partial(deliver, ingest.keep_cleaned_events, backlog)
        ) < 2.1 * len(backlog)
    assert deliver(ingest.keep_cleaned_events, None).count() == 4_000


def test_deduplicates_edge_case_events_in_existing_and_new_partitions(spark, deliver):
    def make_edge_cases(event_time):
        empty_fields = dict.fromkeys(schemas.EVENT_COLUMNS[1:]) | {"user_session": ""}
        overrides = [
            empty_fields,
            {"price": math.nan},
            {"brand": None},
            {"brand": "unknown"},
            {"user_session": None},
        ]
        return [event(event_time) | override for override in overrides] * 2

    first_batch = make_edge_cases("2020-04-01 12:00:00") + make_edge_cases(None)
    new_date_batch = make_edge_cases("1582-10-10 12:00:00")
    mixed_batch = (
        first_batch
        + new_date_batch
        + make_edge_cases("2020-04-31 12:00:00")
        + make_edge_cases("1970-01-02 00:00:00")
    )
    delivered_events = []
    for batch in ([], first_batch, new_date_batch, [], mixed_batch):
        delivered_events += batch
        expected_df = make_cleaned_df(spark, delivered_events).select(
            *schemas.EVENT_COLUMNS
        )
        assert_same_table(deliver(ingest.keep_cleaned_events, batch), expected_df)


def test_hourly_funnel_aggregates_late_events_by_event_time(deliver):
    deliver(
        metrics.keep_hourly_funnel,
        [event("2020-04-01 12:59:59"), event("2020-04-30 00:00:00", "cart")],
    )
    late_events = [
        event("2020-04-01 12:00:00", "purchase"),
        event("2020-04-01 13:00:00", "purchase", category_code=None),
    ]
    assert to_sorted_rows(deliver(metrics.keep_hourly_funnel, late_events)) == [
        (instant("2020-04-01 12:00:00"), "toys", 1, 0, 1, 10.0, 100.0),
        (instant("2020-04-01 13:00:00"), "unknown", 0, 0, 1, 10.0, None),
        (instant("2020-04-30 00:00:00"), "toys", 0, 1, 0, 0.0, None),
    ]


def test_product_outside_top_k_retains_views_and_can_enter_ranking(deliver):
    deliver(
        metrics.keep_trending_products,
        [event(product_id=product_id) for product_id in range(1, 8)],
    )
    ranking = to_sorted_rows(
        deliver(
            metrics.keep_trending_products, [event("2020-04-01 11:59:59", product_id=7)]
        )
    )

    def get_top_products(window_start):
        return [
            (product_id, views)
            for window, _, product_id, views in ranking
            if window == instant(window_start)
        ]

    assert get_top_products("2020-03-31 12:00:00") == [(7, 1)]
    assert get_top_products("2020-04-01 06:00:00") == [
        (7, 2),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
    ]
    assert get_top_products("2020-04-01 12:00:00") == [
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 1),
        (5, 1),
    ]


def test_late_event_merges_two_visits_across_midnight(deliver):
    initial_events = [
        event("2020-04-01 23:15:00"),
        event("2020-04-02 00:15:00"),
        event("2020-04-02 00:45:01"),
    ]
    assert deliver(visits.keep_user_visits, initial_events).count() == 3
    assert to_sorted_rows(
        deliver(visits.keep_user_visits, [event("2020-04-01 23:45:00", "purchase")])
    ) == [
        (
            100,
            instant("2020-04-01 23:15:00"),
            instant("2020-04-02 00:15:00"),
            3,
            1,
            10.0,
        ),
        (
            100,
            instant("2020-04-02 00:45:01"),
            instant("2020-04-02 00:45:01"),
            1,
            0,
            0.0,
        ),
    ]


def test_late_event_merges_into_visit_that_ended_days_later(deliver):
    event_times = [
        f"2020-04-0{day} {hour:02}:{minute}0:00"
        for day in range(1, 6)
        for hour in range(24)
        for minute in (0, 3)
    ]
    deliver(visits.keep_user_visits, map(event, event_times))
    ((_, _, ended_at, event_count, _, _),) = to_sorted_rows(
        deliver(visits.keep_user_visits, [event("2020-04-02 12:10:00")])
    )
    assert (ended_at, event_count) == (instant(event_times[-1]), len(event_times) + 1)


def test_cart_is_open_then_abandoned_then_removed_by_late_purchase(deliver):
    def run_and_get_statuses(rows):
        return [
            row.status for row in deliver(carts.keep_unbought_carts, rows).collect()
        ]

    assert run_and_get_statuses(
        [event("2020-04-01 12:00:00", "cart"), event("2020-04-02 12:00:00")]
    ) == ["open"]
    assert run_and_get_statuses([event("2020-04-20 12:00:00")]) == ["abandoned"]
    assert (
        run_and_get_statuses(
            [event("2020-04-02 12:00:00", "purchase", user_session="another")]
        )
        == []
    )


def test_only_arrivals_after_midnight_flag_date_for_reprocessing(deliver):
    def make_arrival(delivery_id, arrived_at):
        return event() | {"delivery_id": delivery_id, "arrived_at": instant(arrived_at)}

    first_batch = [
        make_arrival(1, "2020-04-01 23:59:59"),
        make_arrival(2, "2020-04-03 00:00:00.9"),
        make_arrival(3, "2020-03-01 00:00:00"),
    ]
    deliver(metrics.keep_late_dates, first_batch, schemas.LATE_EVENTS)
    second_batch = [
        make_arrival(2, "2020-04-02 00:00:00"),
        make_arrival(4, "2020-04-02 00:00:00"),
    ]
    assert to_sorted_rows(
        deliver(metrics.keep_late_dates, second_batch, schemas.LATE_EVENTS)
    ) == [(date(2020, 4, 1), 3, 2, instant("2020-04-03 00:00:00.9"), 36 * 3_600)]


@pytest.mark.parametrize(
    "job", [metrics.keep_gold, visits.keep_user_visits, carts.keep_unbought_carts]
)
def test_batch_without_valid_events_leaves_table_empty(deliver, job):
    assert deliver(job, [event(None), event(user_id=None)]).isEmpty()


def test_landing_files_are_ingested_once_regardless_of_age(spark, tmp_path):
    def ingest_and_get_product_ids():
        config = StreamConfig(f"{tmp_path}/progress")
        silver_table = ingest.ingest_landing_stream(
            spark, f"{tmp_path}/landing", f"{tmp_path}/silver", config
        )
        return sorted(
            row.product_id
            for row in silver_table.read_dates([date(2020, 4, 1)]).collect()
        )

    write_csv(
        tmp_path / "landing" / "b.csv", [event(product_id=1), event(user_id=None)]
    )
    assert ingest_and_get_product_ids() == [1]
    os.utime(
        write_csv(
            tmp_path / "landing" / "a.csv", [event(product_id=1), event(product_id=2)]
        ),
        (1e9, 1e9),
    )
    assert ingest_and_get_product_ids() == [1, 1, 2]
    assert ingest_and_get_product_ids() == [1, 1, 2]

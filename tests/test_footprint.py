"""Tests for shuffle volume and peak task memory usage."""

import random
import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from shopmetrics.jobs.gold import rebuild_gold
from shopmetrics.jobs.purge import purge_crawlers
from shopmetrics.jobs.silver import replace_silver
from shopmetrics.models.recommendations import product_recommendations
from shopmetrics.operators.anomalies import suspected_crawlers
from shopmetrics.operators.carts import carts_without_purchase
from shopmetrics.operators.cleaning import find_new_events
from shopmetrics.operators.dimensions import dimension_summary
from shopmetrics.operators.visits import merge_visit_intervals
from shopmetrics.plans import inputs, layers, prices, products, sessions, steps
from shopmetrics.session import temporary_settings
from shopmetrics.sources.files import estimate_input_bytes
from tests.support import (
    assert_matches_sql,
    make_cleaned_df,
    event,
    get_executed_plan,
    make_df,
    to_sorted_rows,
    count_rows_read,
    count_shuffled_rows,
    make_silver_df,
    measure_peak_task_memory_mb,
    write_parquet,
    write_tables,
)

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
ONE_PARTITION = {"spark.sql.shuffle.partitions": "1"}


def test_recommendations_do_not_shuffle_top_candidates_per_user(spark):
    events = [
        event(user_id=user, product_id=user % 200, category_id=user % 10)
        for user in range(1_000)
    ]
    with temporary_settings(spark, NO_BROADCASTS):
        result_df = product_recommendations(
            make_silver_df(spark, events), date(2020, 5, 1)
        )
        assert count_shuffled_rows(spark, result_df.collect) < 55 * len(events)


def test_recommendations_fall_back_to_lower_ranked_unseen_products(spark):
    seen_counts = {1: 60, 2: 100, 3: 120}
    events = [
        event(user_id=user, product_id=product)
        for user, count in seen_counts.items()
        for product in range(count)
    ]
    result_df = product_recommendations(
        make_silver_df(spark, events), date(2020, 5, 1), bestsellers=0
    ).drop("score")
    assert to_sorted_rows(result_df) == [
        (user, rank + 1, seen_counts[user] + rank)
        for user in (1, 2)
        for rank in range(10)
    ]


def test_purge_does_not_shuffle_retained_events(spark, tmp_path):
    crawler_events = [event(user_id=9, product_id=product) for product in range(30)]
    silver = replace_silver(
        make_df(spark, [event()] * 5_000 + crawler_events), f"{tmp_path}/silver"
    )
    paths = (
        silver.path,
        rebuild_gold(silver.read(), f"{tmp_path}/gold").path,
        f"{tmp_path}/quarantine",
    )
    assert count_shuffled_rows(spark, lambda: purge_crawlers(spark, *paths)) < 1_000
    assert silver.read().count() == 5_000


def test_purge_scans_silver_only_to_detect_crawlers_and_split_affected_dates_once(
    spark, tmp_path
):
    affected_date_events = [event()] * 5_000 + [
        event(user_id=9, product_id=product) for product in range(30)
    ]
    events = affected_date_events + [event("2020-04-02 12:00:00")] * 5_000
    silver = replace_silver(make_df(spark, events), f"{tmp_path}/silver")
    paths = (
        silver.path,
        rebuild_gold(silver.read(), f"{tmp_path}/gold").path,
        f"{tmp_path}/quarantine",
    )
    detection_reads = 2 * len(events)
    split_reads = len(affected_date_events)
    rewrite_reads = 2 * len(affected_date_events)
    assert (
        count_rows_read(spark, lambda: purge_crawlers(spark, *paths))
        <= detection_reads + split_reads + rewrite_reads
    )
    assert silver.read().count() == 10_000


def test_deduplication_does_not_buffer_input_split(spark, one_split_dir):
    assert measure_peak_task_memory_mb(spark, steps.drop_duplicates, one_split_dir) < 14


def test_find_new_events_drops_duplicate_and_existing_events_in_one_shuffle(spark):
    events = [
        event(product_id=product, user_session=None if product % 2 else "s1")
        for product in range(3_000)
    ]
    collected_rows = []
    with temporary_settings(spark, NO_BROADCASTS):
        new_events_df = find_new_events(
            make_silver_df(spark, events + events[:20]),
            make_silver_df(spark, events[:10]),
        )
        assert count_shuffled_rows(
            spark, lambda: collected_rows.extend(new_events_df.collect())
        ) < 1.1 * len(events)
    assert sorted(row.product_id for row in collected_rows) == list(range(10, 3_000))


def test_cleaning_does_not_buffer_input_split(spark, one_split_dir):
    assert measure_peak_task_memory_mb(spark, layers.clean_events, one_split_dir) < 14


def test_dimension_summary_does_not_explode_events_per_dimension(spark):
    summary_df = dimension_summary(
        make_cleaned_df(spark, [event(), event(None, user_id=7)]),
        ["brand", "hour_of_day"],
    )
    assert not [
        line
        for line in get_executed_plan(summary_df).splitlines()
        if "Generate" in line and "user_id" in line
    ]
    user_counts = to_sorted_rows(summary_df.select("dimension", "label", "users"))
    assert user_counts == [
        ("all", "all", 2),
        ("brand", "acme", 2),
        ("hour_of_day", "12", 1),
    ]


def test_price_trimming_does_not_buffer_input_split(spark, one_split_dir):
    assert (
        measure_peak_task_memory_mb(spark, prices.trim_above_quantile, one_split_dir)
        < 14
    )


def test_crawler_detection_does_not_shuffle_shopper_products(spark):
    shopper_events = [event(product_id=product) for product in range(3_000)] + [
        event(event_type="cart")
    ]
    silver_df = make_silver_df(
        spark,
        shopper_events
        + [event(user_id=9, product_id=product) for product in range(25)],
    )
    crawlers = []
    assert (
        count_shuffled_rows(
            spark,
            lambda: crawlers.extend(to_sorted_rows(suspected_crawlers(silver_df))),
        )
        < 200
    )
    assert crawlers == [(9, 25, 1, 25 / 3_026)]


def test_session_summary_reuses_partitioning_from_cleaning(spark, one_split_dir):
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            count_shuffled_rows(
                spark, sessions.session_summary(spark, one_split_dir).collect
            )
            < 200_000
        )


def test_price_history_sorts_once_with_fixed_partition_count(spark, odd_dir):
    plan = get_executed_plan(products.product_price_history(spark, odd_dir))
    assert (
        len(re.findall(r"Sort \[product_id#\d+L ASC NULLS FIRST, valid_from", plan))
        == 1
    )
    assert re.search(
        r"hashpartitioning\(product_id#\d+L, 8\), REPARTITION_BY_NUM", plan
    )


def test_carts_without_purchase_does_not_buffer_input_split(spark):
    cart_events_df = spark.range(0, 300_000, 1, 1).selectExpr(
        *("id AS user_id", "id AS product_id", "'cart' AS event_type", "10D AS price"),
        *("timestamp_seconds(0) AS event_time", "DATE '1970-01-01' AS event_date"),
    )
    assert (
        measure_peak_task_memory_mb(
            spark, lambda *_: carts_without_purchase(cart_events_df), ""
        )
        < 20
    )


def test_estimate_input_bytes_handles_special_characters_and_many_files(
    spark, tmp_path
):
    input_dir = tmp_path / "50% off + more"
    for i in range(100):
        write_parquet(input_dir / f"{i}.parquet", [event()])
    df = spark.read.parquet(str(input_dir))
    assert estimate_input_bytes(df) == sum(
        path.stat().st_size for path in input_dir.iterdir()
    )
    assert (
        estimate_input_bytes(spark.readStream.schema(df.schema).parquet(str(input_dir)))
        == estimate_input_bytes(spark.range(3))
        == 0
    )


@pytest.fixture(scope="module")
def bulky_dir(tmp_path_factory):
    """Write 40,000 distinct events whose random session tokens take 40 MB both on disk and in memory."""
    rng = random.Random(1)
    events = [
        event(user_session=rng.randbytes(500).hex(), price=float(i % 100))
        for i in range(40_000)
    ]
    return write_tables(tmp_path_factory.mktemp("bulky"), shop_events=events)


def test_price_cleaning_parallelism_scales_with_input_size(spark, bulky_dir):
    with temporary_settings(spark, ONE_PARTITION):
        partition_counts = (
            inputs.read_cleaned(spark, bulky_dir, "price")
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
        assert sum(row["count"] for row in partition_counts) == 40_000
        assert max(row["count"] for row in partition_counts) < 12_000
        assert (
            measure_peak_task_memory_mb(spark, prices.trim_above_quantile, bulky_dir)
            < 20
        )


def test_visit_interval_merge_parallelism_scales_with_input_size(spark, tmp_path):
    intervals_df = spark.range(600_000).selectExpr(
        *(
            "id DIV 2 AS user_id",
            "timestamp_seconds(id) AS started_at",
            "timestamp_seconds(id) AS ended_at",
        ),
        *("1L AS events", "0L AS purchases", "0D AS revenue"),
    )
    intervals_df.write.option("parquet.enable.dictionary", False).parquet(
        f"{tmp_path}/pieces", compression="none"
    )
    with temporary_settings(spark, ONE_PARTITION):
        partition_counts = (
            merge_visit_intervals(spark.read.parquet(f"{tmp_path}/pieces"))
            .groupBy(F.spark_partition_id())
            .count()
            .collect()
        )
    assert sum(row["count"] for row in partition_counts) == 300_000
    assert max(row["count"] for row in partition_counts) < 110_000


def test_session_summary_avoids_extra_shuffle_rows_per_product(spark, tmp_path):
    events = [event(user_session=f"s{i // 20}", product_id=i) for i in range(4_000)]
    summary_df = sessions.session_summary(
        spark, write_tables(tmp_path, shop_events=events)
    )
    assert count_shuffled_rows(spark, summary_df.collect) < 1.25 * len(events)


def test_session_summary_merges_partial_aggregates_for_skewed_session(spark, tmp_path):
    crawler_events = [
        event(
            f"2020-04-01 {23 - i % 24:02}:00:00",
            ("view", "cart", "purchase", None, "view")[i % 5],
        )
        | {"product_id": i % 997 or None, "user_id": i % 13 or None, "price": float(i)}
        for i in range(45_000)
    ]
    other_events = [
        event(user_session="s2", product_id=None, user_id=None),
        event(None, user_session="s3"),
    ]
    input_dir = write_tables(
        tmp_path, shop_events=crawler_events + crawler_events[:50] + other_events
    )
    assert_matches_sql(
        sessions.session_summary(spark, input_dir),
        input_dir,
        sessions.SESSION_SUMMARY_SQL,
    )

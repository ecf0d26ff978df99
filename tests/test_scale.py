"""Test properties that matter only at scale: pruning, hot key handling and correctness across partitions."""

import random
import re
from collections import Counter
from datetime import date
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmetrics.jobs.silver import replace_silver
from shopmetrics.models.recommendations import explode_ranks
from shopmetrics.operators.cleaning import clean_and_select_columns
from shopmetrics.operators.gold import build_gold_for_day
from shopmetrics.operators.graphs import pass_on_scores, build_adjacency_lists
from shopmetrics.operators.joins import with_group_count
from shopmetrics.operators.ordering import (
    with_running_totals,
    top_k_per_group,
    detect_value_changes,
)
from shopmetrics.operators.quantiles import (
    quantiles,
    with_cumulative_counts,
    value_counts,
)
from shopmetrics.plans import (
    customers,
    funnel,
    inputs,
    prices,
    products,
    sessions,
    steps,
)
from shopmetrics.workspace import checkpoint
from tests.support import (
    assert_matches_sql,
    event,
    get_executed_plan,
    make_df,
    to_sorted_rows,
    make_df_from_tuples,
)


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for a third of the rows."""
    return spark.range(0, 90_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )


def test_daily_gold_prunes_partitions_and_columns(spark, tmp_path):
    silver_table = replace_silver(
        make_df(spark, [event(), event("2020-04-02 12:00:00")]), f"{tmp_path}/silver"
    )
    plan = get_executed_plan(build_gold_for_day(silver_table.read(), date(2020, 4, 1)))
    assert re.search(r"PartitionFilters: \[[^\]]*event_date#\d+ = 2020-04-01", plan)
    assert not [
        name
        for name in ("event_time", "category_code", "user_session", "arrived_at")
        if name in plan
    ]


@pytest.mark.parametrize(
    ("query", "first", "last"),
    [
        (steps.filter_day, "2020-04-01", "2020-04-01"),
        (steps.serving_projection, "2020-04-01", "2020-04-01"),
        (products.top_products_by_revenue, "2020-04-01", "2020-04-01"),
        (products.product_revenue_trend, "2020-03-26", "2020-04-30"),
    ],
)
def test_both_date_bounds_are_pushed_down_to_raw_scan(
    spark, odd_dir, query, first, last
):
    (pushed_filters,) = re.findall(
        r"PushedFilters: \[[^\]]*", get_executed_plan(query(spark, odd_dir))
    )
    assert (
        f"GreaterThanOrEqual(event_time,{first}" in pushed_filters
        and f"LessThan(event_time,{last}" in pushed_filters
    )


def test_pagerank_iteration_avoids_edge_shuffle_and_salts_hubs(spark, large_cluster):
    source = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 100)
    adjacency_df = build_adjacency_lists(
        spark.range(90_000)
        .select(source, "id", F.lit(1))
        .toDF("source", "target", "weight")
    )
    assert (
        adjacency_df.filter("source = 0")
        .select(F.spark_partition_id())
        .distinct()
        .count()
        > 3
    )
    scores_df = checkpoint(
        adjacency_df.filter("chance IS NULL").select(
            "source", "salts", F.lit(1.0).alias("score")
        )
    )
    join_node, edge_plan = get_executed_plan(
        pass_on_scores(adjacency_df, scores_df, 0.15, 0.85)
    ).partition("SortMergeJoin")[1:]
    assert join_node and not re.search(
        "Exchange|Sort", edge_plan.partition("Scan ExistingRDD")[0]
    )


def test_explode_ranks_spreads_hot_user_across_partitions(spark, large_cluster):
    ranks_df = explode_ranks(
        make_df_from_tuples(
            spark, [(1, 1, 50_000)], "user_id long, shelf long, own long"
        ),
        F.col("own"),
    )
    actual = to_sorted_rows(
        ranks_df.select("place", F.spark_partition_id().alias("task"))
    )
    assert [rank for rank, _ in actual] == list(range(1, 50_001))
    assert max(Counter(partition_id for _, partition_id in actual).values()) < 12_500


def test_purchase_filter_is_pushed_down_before_deduplication(spark, odd_dir):
    assert "EqualTo(event_type,purchase)" in get_executed_plan(
        products.top_products_per_category(spark, odd_dir)
    )


@pytest.mark.parametrize(
    "query", [funnel.ordered_session_funnel, sessions.abandoned_carts]
)
def test_funnel_steps_share_single_scan(spark, odd_dir, capsys, query):
    query(spark, odd_dir).explain()
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*product_id", capsys.readouterr().out))
        == 1
    )


def test_deduplication_shuffles_only_fingerprints_and_selected_columns(spark, odd_dir):
    (shuffle,) = re.findall(
        "Exchange .*",
        get_executed_plan(
            clean_and_select_columns(inputs.read_raw(spark, odd_dir), ["brand"])
        ),
    )
    assert re.findall(r"(\w+)#", shuffle) == ["fingerprint_0", "fingerprint_1", "brand"]


def test_group_count_spreads_hot_key_across_partitions(skewed, large_cluster):
    counted_df = with_group_count(skewed, ["key"], "size").withColumn(
        "task", F.spark_partition_id()
    )
    partition_stats = (
        counted_df.groupBy("task")
        .agg(F.count("*").alias("rows"), F.max("size").alias("size"), F.max("id"))
        .collect()
    )
    assert max(stats.size for stats in partition_stats) == 30_000
    assert max(stats.rows for stats in partition_stats) < 15_000


def test_top_k_applies_group_limit_before_shuffle(skewed):
    pre_shuffle_plan = get_executed_plan(
        top_k_per_group(skewed, 5, ["key"], ["id"])
    ).partition("Exchange")[2]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_running_totals_accumulate_across_range_partitions(spark, large_cluster):
    df = spark.range(0, 3_000, 1, 4).withColumn(
        "key", F.when(F.col("id") < 1_000, "cold")
    )
    totals_df = with_running_totals(
        df, ["id"], {"sum": F.col("id")}, by=["key"]
    ).select("id", "sum_before", "sum_total")
    assert to_sorted_rows(totals_df) == [
        (value, running_total - value, sum(group))
        for group in (range(1_000), range(1_000, 3_000))
        for value, running_total in zip(group, accumulate(group), strict=True)
    ]


def test_detects_hot_key_value_changes_across_partitions(skewed, large_cluster):
    df = skewed.withColumn("level", F.floor(F.col("id") / 6))
    changes_df = detect_value_changes(
        df.union(df), "key", ["id"], "level", slot=F.floor(F.col("id") / 1_001)
    )
    actual = to_sorted_rows(
        changes_df.select("id", "previous", F.spark_partition_id().alias("task"))
    )
    expected = [
        (n, n // 6 - 1 if n and n % 3 == 0 else None)
        for n in range(90_000)
        if n % 6 != 3
    ]
    assert [row[:2] for row in actual] == expected
    assert (
        max(
            Counter(
                partition_id
                for _, previous, partition_id in actual
                if previous is not None
            ).values()
        )
        < 7_500
    )


def test_quantiles_are_exact_across_range_partitions(spark, large_cluster):
    rng = random.Random(2)
    values = [round(rng.lognormvariate(3, 1), 1) for _ in range(2_000)] + [20.0] * 1_000
    probabilities = {
        f"p{percent}": percent / 100 for percent in (0, 1, 25, 50, 75, 99, 100)
    }
    counts_df = value_counts(
        make_df_from_tuples(spark, zip([*values, None, np.nan, np.inf]), "x double"),
        "x",
    )
    assert quantiles(
        with_cumulative_counts(counts_df), probabilities
    ).first() == pytest.approx(np.quantile(values, [*probabilities.values()]))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            customers.rfm_segments, customers.RFM_SEGMENTS_SQL, id="rfm_segments"
        ),
        pytest.param(
            prices.price_box_by_category,
            prices.PRICE_BOX_BY_CATEGORY_SQL,
            id="price_box_by_category",
        ),
        pytest.param(
            products.revenue_concentration,
            products.REVENUE_CONCENTRATION_SQL,
            id="revenue_concentration",
        ),
        pytest.param(sessions.viewed_next, sessions.VIEWED_NEXT_SQL, id="viewed_next"),
    ],
)
def test_results_do_not_depend_on_broadcast_joins_or_partition_count(
    spark, odd_dir, large_cluster, query, sql
):
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)

"""Tests comparing approximate aggregations and samples with exact results."""

import math

import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from shopmetrics.operators import sketches
from shopmetrics.operators.sessions import session_sample
from shopmetrics.plans import estimates, inputs, sessions
from shopmetrics.plans.inputs import SILVER_SQL
from shopmetrics.schemas import EVENT_COLUMNS
from tests.support import assert_matches_sql, assert_same_table, to_sorted_rows, run_sql


def test_approx_unique_users_per_period_within_tolerance(spark, data_dir):
    exact_sql = " UNION ALL ".join(
        f"""SELECT '{grain}' AS grain, date_trunc('{grain}', event_date)::DATE AS start, brand, count(*) AS events,
            count(DISTINCT user_id) AS users FROM {SILVER_SQL} GROUP BY 1, 2, 3"""
        for grain in ("day", "week", "month")
    )
    actual = to_sorted_rows(estimates.approx_unique_users(spark, data_dir))
    expected = to_sorted_rows(run_sql(data_dir, exact_sql))
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=0.03
    )


def test_approx_price_quantiles_are_observed_prices_within_rank_error(spark, data_dir):
    prices = run_sql(
        data_dir,
        f"""SELECT main_category, list(price) AS prices
        FROM (SELECT split_part(coalesce(category_code, 'unknown'), '.', 1) AS main_category, price FROM {SILVER_SQL})
        WHERE isfinite(price) GROUP BY ROLLUP (main_category) HAVING count(*) > 0""",
    )
    prices_by_category = {
        row["main_category"]: row["prices"] for row in prices.to_pylist()
    }
    actual = to_sorted_rows(estimates.approx_price_quantiles(spark, data_dir))
    assert {row[:2] for row in actual} == {
        (category, percentile)
        for category in prices_by_category
        for percentile in (25, 50, 75, 99)
    }
    for category, percentile, n, price in actual:
        assert (
            n == len(prices_by_category[category])
            and price in prices_by_category[category]
        )
        assert (
            sum(value < price for value in prices_by_category[category])
            <= (percentile / 100 + 0.001) * n + 1
        )
        assert (
            sum(value <= price for value in prices_by_category[category])
            >= (percentile / 100 - 0.001) * n - 1
        )


def test_approx_distinct_counts_per_column_within_tolerance(spark, data_dir):
    events_table = run_sql(data_dir, "FROM shop_events")
    profile = estimates.approx_column_profile(spark, data_dir).collect()
    assert tuple(row.column_name for row in profile) == EVENT_COLUMNS
    for name, n, n_unique in profile:
        values = events_table.filter(~pc.field(name).is_null(nan_is_null=True))[
            name
        ].to_pylist()
        assert n == len(values) and n_unique == pytest.approx(
            len(set(values)), rel=0.03
        )


def test_approx_brand_overlap_within_tolerance(spark, data_dir):
    exact_sql = f"""
        WITH leading_brands AS (
            SELECT brand, list(DISTINCT user_id) AS users FROM {SILVER_SQL}
            WHERE brand <> 'unknown' GROUP BY brand ORDER BY count(*) DESC, brand LIMIT 15)
        SELECT one.brand, other.brand AS other_brand, len(list_intersect(one.users, other.users)) AS shared,
            len(one.users) + len(other.users) - shared AS either
        FROM leading_brands AS one JOIN leading_brands AS other ON one.brand < other.brand"""
    actual = to_sorted_rows(estimates.approx_brand_overlap(spark, data_dir))
    expected = to_sorted_rows(run_sql(data_dir, exact_sql))
    assert actual == [pytest.approx(row, abs=0.03 * row[-1]) for row in expected]


def test_sketches_stay_compact_and_accurate_at_high_cardinality(spark):
    visits_df = spark.range(400_000).select(
        F.date_add(
            F.lit("2020-04-06").cast("date"), (F.col("id") / 100_000).cast("int")
        ).alias("event_date"),
        F.when(F.col("id") < 200_000, "early").otherwise("late").alias("brand"),
        (F.col("id") % 300_000).alias("user_id"),
    )
    daily_sketches_df = sketches.daily_user_sketches(visits_df)
    assert daily_sketches_df.agg(F.max(F.length("users"))).first()[0] < 20_000
    weekly_rows = (
        sketches.unique_users_by_period(daily_sketches_df)
        .filter(F.col("grain") == "week")
        .collect()
    )
    assert [row.unique_users for row in weekly_rows] == pytest.approx(
        [200_000, 200_000], rel=0.03
    )
    assert to_sorted_rows(sketches.approx_brand_overlap(visits_df)) == [
        pytest.approx(("early", "late", 100_000, 300_000), abs=9_000)
    ]


def test_session_sample_keeps_all_events_for_ten_percent_of_sessions(spark, data_dir):
    sample_df = sessions.session_sample(spark, data_dir)
    sampled_ids = [
        row.user_session
        for row in sample_df.select("user_session").distinct().collect()
    ]
    ((total_sessions,),) = to_sorted_rows(
        run_sql(data_dir, "SELECT count(DISTINCT user_session) AS n FROM shop_events")
    )
    assert len(sampled_ids) == pytest.approx(
        total_sessions / 10, abs=1.2 * math.sqrt(total_sessions) + 1
    )
    assert_matches_sql(
        sample_df,
        data_dir,
        f"FROM shop_events WHERE list_contains({sampled_ids}::VARCHAR[], user_session)",
    )


def test_session_sample_depends_only_on_session_id_and_seed(spark, odd_dir):
    raw_df = inputs.read_raw(spark, odd_dir)
    predicate = F.col("user_session") < "session-1-2"
    assert_same_table(
        session_sample(raw_df.filter(predicate).repartition(3)),
        session_sample(raw_df).filter(predicate),
    )
    assert not session_sample(raw_df, seed=1).subtract(session_sample(raw_df)).isEmpty()

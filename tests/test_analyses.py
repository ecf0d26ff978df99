"""Edge-case tests for the analysis operators, with hand-computed expected results."""

import random
from collections import Counter
from datetime import date, datetime, timedelta
from itertools import combinations

import pytest

from shopmetrics.operators.activity import active_users
from shopmetrics.operators.anomalies import feed_gaps, suspected_crawlers
from shopmetrics.operators.baskets import frequent_baskets
from shopmetrics.operators.categories import revenue_bridge
from shopmetrics.operators.customers import repeat_purchase_curve
from shopmetrics.operators.products import product_price_history, revenue_concentration
from shopmetrics.plans import inputs
from tests.support import (
    make_cleaned_df,
    event,
    instant,
    to_sorted_rows,
    make_silver_df,
    sample_data_dir,
)


def purchase_event(day="2020-04-01", **changes):
    return event(f"{day} 12:00:00", "purchase", **changes)


def test_feed_gaps_exceed_threshold_regardless_of_bucket_boundaries(spark):
    times = ["00:59:00", "01:59:00", "02:00:00", "03:00:01", "03:00:01", "09:00:00"]
    gaps_df = feed_gaps(
        make_silver_df(spark, [event(f"2020-04-01 {time}") for time in times]),
        min_seconds=3_600,
    )
    assert to_sorted_rows(gaps_df) == [
        (instant("2020-04-01 02:00:00"), instant("2020-04-01 03:00:01"), 3_601),
        (instant("2020-04-01 03:00:01"), instant("2020-04-01 09:00:00"), 21_599),
    ]


def test_suspected_crawlers_excludes_fast_buyers_and_heavy_browsers(spark):
    def make_views(user_id, view_count, product_count, interval_seconds):
        times = [
            datetime(2020, 4, 1) + timedelta(seconds=i * interval_seconds)
            for i in range(view_count)
        ]
        return [
            event(str(time), user_id=user_id, product_id=n % product_count)
            for n, time in enumerate(times)
        ]

    crawler = [
        row | {"user_session": str(n)}
        for n, row in enumerate(make_views(1, 100, 100, interval_seconds=10))
    ]
    heavy_browser = make_views(2, 790, 300, interval_seconds=25)
    brief_visitor = make_views(3, 10, 10, interval_seconds=2)
    fast_buyer = [
        *make_views(4, 99, 99, interval_seconds=10),
        purchase_event(user_id=4),
    ]
    silver_df = make_silver_df(
        spark, crawler + heavy_browser + brief_visitor + fast_buyer
    )
    assert to_sorted_rows(suspected_crawlers(silver_df)) == [(1, 100, 1, 0.1)]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_suspected_crawlers_finds_one_crawler_at_every_sample_scale(spark, scale):
    (crawler,) = suspected_crawlers(
        inputs.read_silver(spark, sample_data_dir(scale))
    ).collect()
    assert crawler.traffic_share == pytest.approx(0.01, rel=0.1)


def test_repeat_purchase_curve_censors_recent_buyers_at_as_of_date(spark):
    purchase_days = {1: [1, 1, 3, 4], 2: [1, 11], 3: [1], 4: [15, 25]}
    sales = [
        purchase_event(f"2020-04-{day:02}", user_id=user)
        for user, days in purchase_days.items()
        for day in days
    ]
    curve_df = repeat_purchase_curve(
        make_cleaned_df(spark, sales), as_of=date(2020, 4, 20)
    )
    assert to_sorted_rows(curve_df) == [
        (2, 4, 1, 1 - 3 / 4),
        (10, 2, 1, 1 - 3 / 4 * 1 / 2),
    ]


def test_revenue_bridge_reconciles_month_over_month_change(spark):
    discounted_sales = [
        purchase_event("2020-03-31", price=10.0),
        purchase_event("2020-04-01", price=8.0),
        purchase_event("2020-04-30", price=9.0),
    ]
    other_sales = [
        purchase_event("2020-03-01", product_id=2, price=4.0),
        purchase_event(product_id=3, price=6.0),
        purchase_event("2020-05-01"),
    ]
    bridge_df = revenue_bridge(
        make_cleaned_df(spark, discounted_sales + other_sales), date(2020, 4, 15)
    )
    assert to_sorted_rows(bridge_df) == [("toys", 14.0, 10.0, -3.0, 6.0, -4.0, 23.0)]


def test_active_users_rolling_windows_include_days_without_events(spark):
    visits = [
        ("2020-04-01", 1),
        ("2020-04-07", 2),
        ("2020-04-08", 2),
        ("2020-04-30", 3),
        ("2020-05-01", 3),
    ]
    counts = to_sorted_rows(
        active_users(
            make_silver_df(
                spark, [purchase_event(day, user_id=user) for day, user in visits]
            )
        )
    )
    assert [row[1:] for row in counts] == [
        (1, 1, 1, 1),
        (1, 2, 2, 1),
        (1, 1, 2, 0),
        (1, 1, 3, 1),
        (1, 1, 2, 0),
    ]


def test_price_history_spans_days_and_starts_new_period_when_price_reverts(spark):
    prices = {
        "01 10": 10.0,
        "02 10": 10.0,
        "03 10": 10.0,
        "03 11": 5.0,
        "03 12": 10.0,
        "09 00": 10.0,
    }
    events = [
        event(f"2020-04-{hour}:00:00", price=price) for hour, price in prices.items()
    ]
    first_seen_at, reduced_at, reverted_at = (
        instant(f"2020-04-{hour}:00:00") for hour in ("01 10", "03 11", "03 12")
    )
    assert to_sorted_rows(product_price_history(make_silver_df(spark, events))) == [
        (1, first_seen_at, reduced_at, 10.0, None),
        (1, reduced_at, reverted_at, 5.0, -50.0),
        (1, reverted_at, None, 10.0, 100.0),
    ]


def test_revenue_concentration_assigns_lower_class_at_exact_threshold(spark):
    sales = [
        purchase_event(product_id=product, price=price)
        for product, price in enumerate([0.7, 0.1, 0.1, 0.05, 0.05])
    ]
    assert [
        row[-1]
        for row in to_sorted_rows(revenue_concentration(make_silver_df(spark, sales)))
    ] == list("AABBC")


def test_frequent_baskets_includes_subsets_of_frequent_itemsets(spark):
    baskets = [[2, 10, 30]] * 3 + [[2, 10], [2, 7], [2, 7], range(100, 400)]
    sales = [
        purchase_event(product_id=product, user_session=f"s{n}")
        for n, basket in enumerate(baskets)
        for product in basket
    ]
    itemsets = to_sorted_rows(frequent_baskets(make_silver_df(spark, sales)))
    assert [row[:3] for row in itemsets] == [
        ("10,30", 2, 3),
        ("2,10", 2, 4),
        ("2,10,30", 3, 3),
        ("2,30", 2, 3),
    ]
    assert itemsets[1][3] == pytest.approx(4 / 7)


def test_frequent_baskets_matches_brute_force_counts(spark, large_cluster):
    rng = random.Random(0)
    baskets = [
        sorted({1, *rng.sample(range(-2, 10), rng.randrange(8))}) for _ in range(60)
    ]
    sales = [
        purchase_event(product_id=product, user_session=f"s{n}")
        for n, basket in enumerate(baskets)
        for product in basket
    ]
    counts = Counter(
        subset
        for basket in baskets
        for size in range(2, 9)
        for subset in combinations(basket, size)
    )
    expected = [
        (",".join(map(str, subset)), len(subset), count)
        for subset, count in counts.items()
        if count >= 3
    ]
    assert to_sorted_rows(
        frequent_baskets(make_silver_df(spark, sales)).drop("support")
    ) == sorted(expected)

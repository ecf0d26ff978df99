"""Test operators on ten synthetic events, few enough to calculate every expected value by hand."""

from datetime import date

import pytest

from shopmetrics.operators import activity, funnel, gold, prices, profiling
from shopmetrics.operators.cleaning import clean_events, build_silver_events
from shopmetrics.sources.csv import csv_scan
from tests.support import make_cleaned_df, event, to_sorted_rows, write_csv

APRIL_1 = date(2020, 4, 1)
APRIL_2 = date(2020, 4, 2)
EXPORT_CSV = """\
2020-04-01 00:00:00 UTC,view,1,2000000000000000001,electronics.phone,acme,100.00,10,s1
2020-04-01 00:01:00 UTC,cart,1,2000000000000000001,electronics.phone,acme,100.00,10,s1
2020-04-01 00:02:00 UTC,purchase,1,2000000000000000001,electronics.phone,acme,100.00,10,s1
2020-04-01 00:02:00 UTC,purchase,1,2000000000000000001,electronics.phone,acme,100.00,10,s1
2020-04-01 12:00:00 UTC,other,1,2000000000000000001,electronics.phone,acme,100.00,11,s2
2020-04-01 13:00:00 UTC,view,1,2000000000000000001,electronics.phone,,100.00,12,
2020-04-01 23:59:59 UTC,purchase,2,2000000000000000002,,zenith,,11,s2
2020-04-02 00:00:00 UTC,view,3,2000000000000000003,appliances.kitchen.oven,zenith,250.50,13,s3
2020-04-02 08:00:00 UTC,view,4,2000000000000000004,toys,,0.00,,s4
,view,3,2000000000000000003,appliances.kitchen.oven,zenith,250.50,14,s5"""


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    path = write_csv(
        tmp_path_factory.mktemp("example") / "export.csv", EXPORT_CSV.splitlines()
    )
    return csv_scan(spark, path).drop("file_name")


@pytest.fixture(scope="module")
def cleaned(raw):
    return clean_events(raw)


def test_gold_counts_duplicates_and_keeps_null_keys(raw):
    assert to_sorted_rows(
        gold.daily_product_metrics(build_silver_events(raw)).drop("category_id")
    ) == [
        (1, "acme", 1, 1, 2, 200.0, 2, APRIL_1),
        (1, None, 1, 0, 0, 0.0, 1, APRIL_1),
        (2, "zenith", 0, 0, 1, None, 1, APRIL_1),
        (3, "zenith", 1, 0, 0, 0.0, 1, APRIL_2),
    ]


def test_row_counts(raw, cleaned):
    assert to_sorted_rows(profiling.row_audit(raw, APRIL_1)) == [(10, 1, 1, 8, 7)]
    assert to_sorted_rows(profiling.duplicate_count(raw)) == [(9, 1, 1)]
    assert cleaned.count() == 8


def test_activity_metrics(cleaned):
    assert to_sorted_rows(activity.event_type_distribution(cleaned)) == [
        ("cart", 1, 0.125),
        ("other", 1, 0.125),
        ("purchase", 2, 0.25),
        ("view", 4, 0.5),
    ]
    assert to_sorted_rows(activity.events_per_day(cleaned)) == [
        (APRIL_1, 5),
        (APRIL_2, 2),
    ]
    assert to_sorted_rows(activity.events_per_hour(cleaned)) == [
        (0, 4),
        (8, 1),
        (12, 1),
        (23, 1),
    ]
    assert to_sorted_rows(activity.top_brands(cleaned)) == [
        (1, "acme", 4),
        (2, "zenith", 3),
    ]
    assert to_sorted_rows(activity.top_categories(cleaned, k=2)) == [
        (1, "electronics", 4),
        (2, "appliances", 2),
    ]


def test_funnel_rates_can_exceed_100_percent(cleaned):
    assert to_sorted_rows(funnel.funnel_rates(cleaned)) == [(25.0, 200.0, 50.0)]


def test_funnel_without_carts(cleaned):
    without_carts_df = cleaned.filter("event_type <> 'cart'")
    assert to_sorted_rows(funnel.funnel_counts(without_carts_df)) == [
        (1, "view", 4),
        (2, "cart", 0),
        (3, "purchase", 2),
    ]
    assert to_sorted_rows(funnel.funnel_rates(without_carts_df)) == [(0.0, None, 50.0)]


def test_price_statistics(cleaned):
    assert to_sorted_rows(prices.price_quantile(cleaned)) == [(250.5,)]
    assert prices.trim_above_quantile(cleaned).count() == 5
    assert to_sorted_rows(prices.price_box_stats(cleaned)) == [
        (100.0, 100.0, 100.0, 100.0, 100.0, 1)
    ]
    histogram = dict(
        to_sorted_rows(prices.price_histogram(cleaned).select("bin", "events"))
    )
    assert histogram == dict.fromkeys(range(50), 0) | {0: 1, 19: 4, 49: 2}


def test_identical_prices_fill_one_bin_and_have_no_density_or_box_stats(spark):
    cleaned_df = make_cleaned_df(
        spark, [event(user_id=user_id, price=0.1) for user_id in range(7)]
    )
    assert to_sorted_rows(
        prices.price_histogram(cleaned_df).filter("events > 0").select("bin", "events")
    ) == [(25, 7)]
    assert prices.price_density(cleaned_df).isEmpty()
    assert prices.trim_above_quantile(cleaned_df).isEmpty()
    assert prices.price_box_stats(cleaned_df).isEmpty()

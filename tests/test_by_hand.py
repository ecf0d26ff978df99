"""Tests for named queries against hand-computed results, covering ties, nulls, NaN and boundary values."""

import math
from datetime import date
from itertools import count

import pytest

from shopmetrics.plans.catalog import discover_queries
from tests.support import event, instant, to_sorted_rows, write_tables

NAN, INF = math.nan, math.inf
APRIL_1 = date(2020, 4, 1)
MARCH_30 = date(2020, 3, 30)
APRIL_6 = date(2020, 4, 6)
APRIL_20 = date(2020, 4, 20)
SESSION_IDS = map(str, count())


def unique_event(time="2020-04-01 12:00:00", event_type="view", **changes):
    """Build an event with a unique session ID so that deduplication does not drop it."""
    return event(time, event_type, **{"user_session": next(SESSION_IDS)} | changes)


def purchase_event(day="2020-04-01", price=10.0, **changes):
    return unique_event(
        day if len(day) > 10 else f"{day} 12:00:00", "purchase", price=price, **changes
    )


def approx_rows(*rows):
    return [pytest.approx(row, nan_ok=True) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    return lambda name, events: to_sorted_rows(
        discover_queries()[name](spark, write_tables(tmp_path, shop_events=events))
    )


def test_describe_numeric_skips_non_finite_values_and_interpolates_quartiles(run):
    events = [
        event(price=price, user_id=None, product_id=None)
        for price in (-1.0, 0.0, 2.0, 7.0, NAN, INF)
    ]
    assert run(
        "describe_numeric", [*events, event(price=None, user_id=None, product_id=5)]
    )[1:] == approx_rows(
        ("price", 4, 2.0, math.sqrt(38 / 3), -1.0, -0.25, 1.0, 3.25, 7.0),
        ("product_id", 1, 5.0, None, 5.0, 5.0, 5.0, 5.0, 5.0),
        ("user_id", 0, *[None] * 7),
    )


def test_describe_categorical_breaks_ties_by_code_point(run):
    events = [
        event(brand=brand, category_code=None)
        for brand in ("a", "a", "Z", "Z", "a ", None, None, None)
    ]
    assert run("describe_categorical", events)[:2] == [
        ("brand", 5, 3, "Z", 2),
        ("category_code", 0, 0, None, None),
    ]


def test_table_profile_counts_empty_strings_but_not_nan(run):
    profile = run(
        "table_profile",
        [
            event("never", brand="", price=NAN),
            event(None, brand="NA"),
            event(price=INF),
        ],
    )
    assert [profile[0], *profile[5:8]] == [
        (1, "event_time", "string", 2, 3),
        (6, "brand", "string", 3, 3),
        (7, "price", "double", 2, 3),
        (8, "user_id", "bigint", 3, 3),
    ]


def test_preview_rows_sorts_nan_after_numbers_and_nulls_last(run):
    events = [event(price=price) for price in (None, NAN, INF, 1.0, 1.0)]
    preview = run(
        "preview_rows",
        [
            event("2020-04-01 12:00:01", price=0.0),
            event(user_id=None, price=0.0),
            *events,
        ],
    )
    assert [(row[0], row[7]) for row in preview] == approx_rows(
        (1, 1.0), (2, 1.0), (3, INF), (4, NAN), (5, None)
    )


def test_daily_data_quality_counts_duplicates_in_every_failed_check(run):
    invalid_duplicates = [event(event_type="View", price=NAN, brand=None)] * 3
    other_events = [
        event(brand="unknown", user_id=None, price=0.0),
        event(None, None),
        event("2020-04-31 00:00:00"),
    ]
    assert run("daily_data_quality", invalid_duplicates + other_events) == [
        (APRIL_1, 4, 2, 1, 0, 3, 0, 4, 3),
        (None, 2, 0, 0, 0, 0, 0, 0, 1),
    ]


def test_price_density_matches_gaussian_kde_for_two_prices(run):
    bandwidth = math.sqrt(2) * 2**-0.2
    endpoint_density = (1 + math.exp(-((2 / bandwidth) ** 2) / 2)) / (
        2 * bandwidth * math.sqrt(2 * math.pi)
    )
    curve = run(
        "price_density", [event(price=price) for price in (-1.0, 1.0, 1.0, NAN)]
    )
    assert len(curve) == 200
    assert curve[::199] == approx_rows(
        (0, -1.0, endpoint_density, endpoint_density * 0.08),
        (199, 1.0, endpoint_density, endpoint_density * 0.08),
    )


def test_price_box_does_not_count_price_at_iqr_fence_as_outlier(run):
    prices = {"a.x": (-1.5, 2.0, 3.0, 4.0, 7.0), None: (5.0, NAN), "unpriced": (None,)}
    events = [
        unique_event(category_code=code, price=price)
        for code in prices
        for price in prices[code]
    ]
    assert run("price_box_by_category", events) == [
        ("a", 5, 2, 3, 4, 2, 7, 1),
        ("unknown", 1, 5, 5, 5, 5, 5, 0),
    ]


def test_price_elasticity_uses_sales_per_day_at_each_price(run):
    low_price_events = [purchase_event(price=5.0) for _ in range(8)] + [
        unique_event("2020-04-02 12:00:00", price=5.0)
    ]
    single_price_events = [
        purchase_event(product_id=2),
        purchase_event(product_id=2, price=0.0),
    ]
    assert run(
        "price_elasticity",
        [*low_price_events, purchase_event("2020-04-03"), *single_price_events],
    ) == approx_rows(("toys", 1, 2, -2.0))


def test_top_products_by_revenue_rounds_to_cents_and_ranks_nan_and_null_last(run):
    events = [
        purchase_event(product_id=product, price=price)
        for product, price in enumerate([NAN, None, 5.0, 5.004])
    ]
    events += [
        event(product_id=4),
        purchase_event("2020-04-02 00:00:00", product_id=5),
        purchase_event(product_id=None),
    ]
    assert run("top_products_by_revenue", events) == approx_rows(
        (1, 2, 5), (2, 3, 5), (3, 4, 0), (4, 0, NAN), (5, 1, None)
    )


def test_top_products_per_category_returns_top_five_from_valid_sales(run):
    events = [purchase_event(product_id=product) for product in (6, 6, 5, 4, 3, 2, 1)]
    events += [
        purchase_event(category_code=None),
        purchase_event(product_id=5, price=NAN),
        purchase_event(category_code="free", price=0.0),
    ]
    assert [row[1:] for row in run("top_products_per_category", events)] == [
        ("toys", 1, 6, 2, 20.0),
        *[("toys", product + 1, product, 1, 10.0) for product in (1, 2, 3, 4)],
        ("unknown", 1, 1, 1, 10.0),
    ]


def test_product_catalog_takes_latest_valid_value_per_column(run):
    latest_event = event(
        "2020-04-03 00:00:00",
        category_id=None,
        category_code=None,
        brand=None,
        price=NAN,
    )
    tied_events = [
        event("2020-04-02 00:00:00", category_id=3, brand=brand, price=price)
        for brand, price in (("a", 1), ("Z", 2))
    ]
    assert run("product_catalog", [event(brand="zz"), *tied_events, latest_event]) == [
        (
            1,
            3,
            "toys.kite",
            "a",
            2.0,
            instant("2020-04-01 12:00:00"),
            instant("2020-04-03 00:00:00"),
            3,
            2,
        )
    ]


def test_monthly_metrics_require_distinct_dates_for_repeat_buyers(run):
    events = [
        purchase_event("2020-03-01"),
        purchase_event("2020-03-31 23:59:59"),
        *[purchase_event("2020-03-01", None, user_id=2)] * 2,
    ]
    assert run(
        "monthly_product_metrics",
        [*events, event("2020-04-01 00:00:00", product_id=None)],
    ) == [
        (date(2020, 3, 1), 1, 0, 0, 4, 20.0, 2, 2, 1, 2),
        (APRIL_1, None, 1, 0, 0, 0.0, 1, 0, 0, 1),
    ]


def test_revenue_trend_looks_back_six_days_into_previous_month(run):
    events = [
        purchase_event("2020-03-25 23:59:59", 100.0),
        purchase_event("2020-03-26 00:00:00", 1.0),
        purchase_event("2020-04-02", 2.0),
    ]
    trend = run(
        "product_revenue_trend",
        [
            *events,
            purchase_event("2020-04-30 23:59:59", 4.0),
            purchase_event("2020-03-31", product_id=2),
        ],
    )
    assert [row[2:] for row in trend] == [
        (0, 1, 0),
        (2, 2, 2),
        *[(0, 2, 2)] * 6,
        *[(0, 0, 2)] * 21,
        (4, 4, 6),
    ]


def test_category_tree_keeps_empty_levels_and_counts_distinct_users(run):
    events = [
        purchase_event(category_code="a..b"),
        purchase_event(category_code="a", price=NAN, product_id=2),
    ]
    assert run(
        "category_tree_metrics", [*events, event(category_code=None, user_id=None)]
    ) == [
        ("a", None, 1, 2, 2, 10.0, 2, 1),
        ("a.", "a", 2, 1, 1, 10.0, 1, 1),
        ("a..b", "a.", 3, 1, 1, 10.0, 1, 1),
        ("unknown", None, 1, 1, 0, 0.0, 1, 0),
    ]


def test_brand_share_distinguishes_no_brand_sales_from_no_category_sales(run):
    events = [
        purchase_event("2020-04-05 23:59:59"),
        purchase_event("2020-04-06 00:00:00"),
        purchase_event("2020-04-12", 30.0, brand=None),
    ]
    assert run("brand_weekly_share", [*events, purchase_event("2020-04-20")]) == [
        (MARCH_30, "toys", "acme", 10.0, 1.0, None),
        (APRIL_6, "toys", "acme", 10.0, 0.25, 1.0),
        (APRIL_6, "toys", "unknown", 30.0, 0.75, 0.0),
        (APRIL_20, "toys", "acme", 10.0, 1.0, None),
    ]


def test_session_summary_spans_midnight_and_multiple_users(run):
    first_event = event("2020-04-01 23:59:00", "other", product_id=None, user_id=None)
    tied_events = [
        event("2020-04-02 00:01:00", "purchase", product_id=n, user_id=n, price=p)
        for n, p in ((8, 3), (7, INF))
    ]
    assert run(
        "session_summary", [first_event, *tied_events, tied_events[0], event(None)]
    ) == [("s1", 2, instant("2020-04-01 23:59:00"), 120, 3, 0, 0, 2, 2, 3.0, 7)]


def test_funnel_by_category_brand_returns_null_rate_for_zero_denominator(run):
    events = [
        unique_event(),
        unique_event(),
        unique_event(event_type="cart"),
        purchase_event(brand=None),
        unique_event(event_type="Cart", brand="b"),
    ]
    assert run("funnel_by_category_brand", events) == [
        ("all", None, None, 2, 1, 1, 50.0, 100.0, 50.0),
        ("brand", "toys", "acme", 2, 1, 0, 50.0, 0.0, 0.0),
        ("brand", "toys", "unknown", 0, 0, 1, None, None, None),
        ("category", "toys", None, 2, 1, 1, 50.0, 100.0, 50.0),
    ]


def test_ordered_funnel_enforces_step_order_but_allows_equal_timestamps(run):
    journeys = [(1, 1, 1), (1, 2, 3), (1, 3, 2), (2, 1, 3), (None, 1, 1)]
    events = [
        event(f"2020-04-0{day} 12:00:00", step, product_id=product)
        for product, step_days in enumerate(journeys)
        for step, day in zip(("view", "cart", "purchase"), step_days, strict=True)
        if day
    ]
    assert run("ordered_session_funnel", events) == [
        (APRIL_1, 3, 3, 2),
        (date(2020, 4, 2), 1, 0, 0),
    ]


def test_time_to_purchase_counts_views_up_to_first_purchase(run):
    views = [
        event("2020-04-01 11:00:00"),
        event("2020-04-01 11:30:00"),
        unique_event(),
        unique_event("2020-04-01 12:00:01"),
    ]
    noon = instant("2020-04-01 12:00:00")
    assert run(
        "time_to_purchase",
        [
            *views,
            purchase_event(),
            purchase_event("2020-04-02"),
            purchase_event(product_id=2),
        ],
    ) == [
        (100, 1, noon, 3, 2, 3_600),
        (100, 2, noon, 0, 0, None),
    ]


def test_cohort_retention_uses_calendar_weeks_and_counts_reactivated_users(run):
    visits = [
        (1, "2020-04-05 23:59:59"),
        (1, "2020-04-06 00:00:00"),
        (2, "2020-03-30"),
        (2, "2020-04-20"),
    ]
    assert run(
        "cohort_retention", [purchase_event(day, user_id=user) for user, day in visits]
    ) == [
        (MARCH_30, 0, 2, 2, 1.0),
        (MARCH_30, 1, 2, 1, 0.5),
        (MARCH_30, 3, 2, 1, 0.5),
    ]


def test_lifetime_value_fills_missing_weeks_up_to_latest_sale(run):
    events = [
        purchase_event(),
        purchase_event(price=20.0, user_id=2),
        purchase_event("2020-04-13", 4.0),
        purchase_event("2020-04-06", 7.0, user_id=3),
    ]
    assert run(
        "cohort_lifetime_value", [*events, purchase_event("2020-03-01", 0.0, user_id=3)]
    ) == [
        (MARCH_30, 0, 2, 30.0, 15.0),
        (MARCH_30, 1, 2, 0.0, 15.0),
        (MARCH_30, 2, 2, 4.0, 17.0),
        (APRIL_6, 0, 1, 7.0, 7.0),
        (APRIL_6, 1, 1, 0.0, 7.0),
    ]


def test_rfm_assigns_same_score_to_tied_values(run):
    events = [
        purchase_event("2020-04-30 23:59:59", user_id=1),
        purchase_event(user_id=2),
        purchase_event(user_id=3),
        purchase_event(user_id=3),
    ]
    assert run(
        "rfm_segments", [*events, purchase_event("2020-05-01 00:00:00", user_id=2)]
    ) == [
        (1, 1, 1, 10.0, 4, 1, 1, "411"),
        (2, 30, 1, 10.0, 1, 1, 1, "111"),
        (3, 30, 2, 20.0, 1, 4, 4, "144"),
    ]


def test_traffic_spike_requires_seven_prior_days_and_twice_their_median(run):
    daily_counts = {1: 1, 2: 1, 3: 1, 4: 1, 5: 2, 6: 2, 7: 9, 8: 2, 15: 2, 18: 9}
    events = [
        unique_event(f"2020-04-{day:02} 12:00:00")
        for day, event_count in daily_counts.items()
        for _ in range(event_count)
    ]
    spikes = [row[2:] for row in run("traffic_spikes", events)]
    assert spikes[6:] == [
        (9, None, False),
        (2, 1.0, True),
        (2, 1.5, False),
        (9, None, False),
    ]


def test_weekday_hour_activity_averages_over_active_dates_per_weekday(run):
    events = [
        purchase_event("2020-04-01 23:59:59"),
        unique_event("2020-04-01 23:00:00", user_id=None),
        unique_event("2020-04-08 00:00:00"),
    ]
    hourly_activity = {row[:2]: row[2:] for row in run("weekday_hour_activity", events)}
    assert len(hourly_activity) == 168
    assert [hourly_activity["Wednesday", 23], hourly_activity["Wednesday", 5]] == [
        (2, 1, 1, 1.0),
        (0, 0, 0, 0.0),
    ]
    assert hourly_activity["Thursday", 0] == (0, 0, 0, None)


def test_order_summary_groups_by_user_and_session_and_uses_first_purchase_date(run):
    multi_day_order = [
        purchase_event(day, user_id=user, user_session="s")
        for user, day in ((1, "2020-04-01"), (1, "2020-04-02"))
    ]
    other_purchases = [
        purchase_event("2020-04-02", 5.0, user_id=2, user_session="s"),
        purchase_event("2020-04-02", 1.0, user_id=1),
        purchase_event(price=0.0),
    ]
    assert run("daily_order_summary", multi_day_order + other_purchases) == [
        (APRIL_1, 1, 2, 1, 20.0, 20.0, 1, 20.0),
        (date(2020, 4, 2), 2, 2, 2, 6.0, 3.0, 1, 5.0),
    ]


def test_customer_profiles_rank_favourites_by_purchases_then_events_then_name(run):
    events = [unique_event(category_code="viewed", brand="viewed") for _ in range(3)]
    events += [
        purchase_event(category_code="b", brand="b"),
        purchase_event(category_code="C", brand="C"),
        unique_event(brand="b"),
    ]
    profiles = run(
        "customer_profiles",
        [
            *events,
            purchase_event(price=NAN, user_id=200, category_code=None, brand=None),
        ],
    )
    assert [row[3:] for row in profiles] == [
        (1, 6, 4, 0, 2, 20.0, "C", "b"),
        (1, 1, 0, 0, 1, 0.0, None, None),
    ]

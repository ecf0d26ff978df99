"""Tests for model quality on holdout dates, edge-case and empty inputs, and data leakage."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmetrics.models.categories import missing_category_prediction
from shopmetrics.models.clusters import customer_clusters
from shopmetrics.models.demand import category_demand_forecast
from shopmetrics.models.price_response import price_response_model
from shopmetrics.models.propensity import cart_purchase_propensity
from shopmetrics.models.recommendations import product_recommendations
from shopmetrics.models.spend import customer_value_forecast
from shopmetrics.plans import inputs, predictions
from shopmetrics.plans.customers import RFM_SEGMENTS_SQL
from shopmetrics.plans.inputs import (
    CLEANED_SQL,
    EXPORT_END_DATE,
    IS_SALE_SQL,
    SILVER_SQL,
)
from shopmetrics.plans.predictions import LAST_TWO_WEEKS, LAST_WEEK
from tests import odd_shop
from tests.support import (
    assert_matches_sql,
    assert_same_table,
    make_cleaned_df,
    event,
    to_sorted_rows,
    run_sql,
    make_silver_df,
    make_df_from_tuples,
)


def test_customer_clusters_have_low_within_cluster_variance(
    spark, data_dir, supplied_dir
):
    result_df = predictions.customer_clusters(spark, data_dir)
    rfm_sql = (
        f"SELECT user_id, recency_days, frequency, monetary FROM ({RFM_SEGMENTS_SQL})"
    )
    assert_matches_sql(result_df.drop("cluster"), data_dir, rfm_sql)
    buyers = result_df.toPandas()
    assert set(buyers.cluster) <= set(range(5))
    if data_dir == supplied_dir:
        log_features = np.log1p(buyers[["recency_days", "frequency", "monetary"]])
        scaled_features = (log_features - log_features.mean()) / log_features.std(
            ddof=0
        )
        centroids = scaled_features.groupby(buyers.cluster).mean()
        squared_distances = (
            (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
        ).sum(axis=2)
        assert (squared_distances.argmin(axis=1) == buyers.cluster).mean() >= 0.95
        assert (
            squared_distances[buyers.index, buyers.cluster].sum()
            <= 0.4 * scaled_features.size
        )


@pytest.mark.parametrize("prices", [[5.0], [5.0, 5.0, 5.0], [5.0, 5.0, 900.0]])
def test_clustering_handles_fewer_distinct_points_than_clusters(spark, prices):
    purchases = [
        event(event_type="purchase", user_id=user, price=price)
        for user, price in enumerate(prices)
    ]
    buyers = customer_clusters(
        make_cleaned_df(spark, purchases), EXPORT_END_DATE
    ).collect()
    assert len({row.cluster for row in buyers}) == len(set(prices))
    assert len({(row.cluster, row.monetary) for row in buyers}) == len(set(prices))


def test_recommendations_exclude_seen_products_and_beat_popularity_baseline(
    spark, data_dir, supplied_dir
):
    interactions_sql = f"""SELECT DISTINCT user_id, product_id, event_date < '{LAST_TWO_WEEKS}' AS is_history
        FROM {SILVER_SQL} WHERE product_id IS NOT NULL"""
    history = defaultdict(set)
    holdout = defaultdict(set)
    recommended = defaultdict(list)
    for user, product, is_history in to_sorted_rows(
        run_sql(data_dir, interactions_sql)
    ):
        (history if is_history else holdout)[user].add(product)
    for user, rank, product, _ in to_sorted_rows(
        predictions.product_recommendations(spark, data_dir)
    ):
        recommended[user].append(product)
        assert rank == len(recommended[user]) and user in history

    user_counts = Counter(
        product for products in history.values() for product in products
    )
    eligible = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )[10:]
    hits = baseline_hits = 0
    for user, seen_products in history.items():
        candidates = [product for product in eligible if product not in seen_products]
        assert (
            len(recommended[user])
            == len(set(recommended[user]) & set(candidates))
            == len(candidates[:10])
        )
        hits += not holdout[user].isdisjoint(recommended[user])
        baseline_hits += not holdout[user].isdisjoint(candidates[:10])
    if data_dir == supplied_dir:
        assert hits > 1.1 * baseline_hits


def test_recommendations_match_brute_force_scoring(spark):
    def get_groups(product):
        return f"category {product % 6}", f"department {product % 2}", "shop"

    events = [
        row
        | {
            "category_id": row["product_id"] % 6,
            "category_code": f"{row['product_id'] % 2}.any",
        }
        for row in odd_shop.events(seed=6, sessions=60)
        if row["product_id"] is not None
    ]
    silver_df = make_silver_df(spark, events)
    weights_by_user = defaultdict(Counter)
    for row in silver_df.where(F.col("event_date") < LAST_TWO_WEEKS).collect():
        weights_by_user[row.user_id][row.product_id] += {"purchase": 3, "cart": 2}.get(
            row.event_type, 1
        )
    user_counts = Counter(
        product for weights in weights_by_user.values() for product in weights
    )
    eligible = sorted(
        user_counts, key=lambda product: (-user_counts[product], product)
    )[2:]

    def score_product(weights, product, group):
        affinity = (
            sum(weights[other] for other in weights if group in get_groups(other))
            / weights.total()
        )
        return affinity * (
            user_counts[product]
            / (
                30
                + sum(
                    user_counts[other]
                    for other in eligible
                    if group in get_groups(other)
                )
            )
        )

    expected = []
    for user, weights in sorted(weights_by_user.items()):
        scores = {
            candidate: max(
                score_product(weights, candidate, group)
                for group in get_groups(candidate)
            )
            for candidate in eligible
            if candidate not in weights
        }
        top_products = sorted(sorted(scores), key=scores.get, reverse=True)[:3]
        expected += [
            (user, rank, product, scores[product])
            for rank, product in enumerate(top_products, start=1)
        ]
    assert (
        to_sorted_rows(
            product_recommendations(silver_df, LAST_TWO_WEEKS, k=3, bestsellers=2)
        )
        == expected
    )


def test_cart_propensity_meets_auc_and_calibration_thresholds(
    spark, data_dir, supplied_dir
):
    labels_sql = f"""
        SELECT user_id, user_session, product_id, min(event_time) FILTER (event_type = 'cart') AS carted_at,
            coalesce(max(event_time) FILTER (event_type = 'purchase') >= carted_at, false) AS purchased
        FROM {SILVER_SQL} WHERE user_session IS NOT NULL AND product_id IS NOT NULL
        GROUP BY 1, 2, 3 HAVING carted_at >= '{LAST_TWO_WEEKS}'"""
    result_df = predictions.cart_purchase_propensity(spark, data_dir)
    assert_matches_sql(result_df.drop("probability"), data_dir, labels_sql)
    carts = result_df.select("purchased", "probability").toPandas()
    assert carts.probability.between(0, 1).all()
    if data_dir == supplied_dir:
        positive_scores = carts.probability[carts.purchased]
        negative_scores = carts.probability[~carts.purchased]
        auc = (positive_scores.to_numpy()[:, None] > negative_scores.to_numpy()).mean()
        assert auc >= 0.65
        assert carts.probability.mean() == pytest.approx(
            carts.purchased.mean(), abs=0.1
        )


def test_cart_propensity_does_not_leak_post_cart_events(spark, odd_dir):
    silver_df = inputs.read_silver(spark, odd_dir)
    full_result_df = cart_purchase_propensity(silver_df, LAST_TWO_WEEKS).drop(
        "purchased"
    )
    cutoff = F.lit(to_sorted_rows(full_result_df.select("carted_at"))[40][0])
    event_time = F.col("event_time")
    history_df = silver_df.where(
        (event_time < cutoff)
        | ((event_time == cutoff) & (F.col("event_type") == "cart"))
    )
    point_in_time_df = cart_purchase_propensity(history_df, LAST_TWO_WEEKS).drop(
        "purchased"
    )
    assert_same_table(
        point_in_time_df, full_result_df.where(F.col("carted_at") <= cutoff)
    )


def test_price_response_maximises_likelihood(spark, data_dir):
    observations_sql = f"""
        SELECT main_category, ln(price / max(price) OVER (PARTITION BY main_category, product_id)) AS x, bought
        FROM (
            SELECT main_category, product_id, count(*) FILTER (event_type = 'purchase') > 0 AS bought,
                min(price) FILTER (event_type = 'view' AND isfinite(price) AND price > 0) AS price
            FROM {CLEANED_SQL} WHERE product_id IS NOT NULL GROUP BY main_category, product_id, user_session)
        WHERE price IS NOT NULL"""
    groups = dict(
        list(run_sql(data_dir, observations_sql).to_pandas().groupby("main_category"))
    )
    fits = predictions.price_response_model(spark, data_dir).collect()
    assert sorted(fit.main_category for fit in fits) == sorted(groups)
    for fit in fits:
        x = groups[fit.main_category].x
        bought = groups[fit.main_category].bought
        assert (fit.cases, fit.bought) == (len(x), bought.sum())
        if x[bought].min() < x[~bought].max() and x[~bought].min() < x[bought].max():
            residuals = bought - 1 / (1 + np.exp(-fit.intercept - fit.slope * x))
            assert [residuals.sum(), residuals @ x] == pytest.approx([0, 0], abs=1e-7)
        else:
            assert fit.intercept is fit.slope is None


def test_price_response_returns_null_coefficients_for_separable_data(spark):
    def make_session_events(category_code, price, num_views, num_purchases):
        actions = [("view", session) for session in range(num_views)] + [
            ("purchase", session) for session in range(num_purchases)
        ]
        return [
            event(
                None,
                event_type,
                category_code=category_code,
                price=price,
                user_session=f"{price}-{n}",
            )
            for event_type, n in actions
        ]

    events = (
        make_session_events("mixed", 10.0, 5, 1)
        + make_session_events("mixed", 5.0, 2, 1)
        + make_session_events("split", 10.0, 3, 0)
    )
    fits_df = price_response_model(
        make_cleaned_df(spark, events + make_session_events("split", 5.0, 2, 1))
    )
    assert to_sorted_rows(fits_df) == [
        pytest.approx(("mixed", 7, 2, np.log(1 / 4), -2)),
        ("split", 5, 1, None, None),
    ]


def test_value_forecast_identifies_top_spenders(spark, data_dir, supplied_dir):
    actual_spend_sql = f"""
        SELECT user_id,
            coalesce(sum(price) FILTER ({IS_SALE_SQL} AND date >= '{LAST_TWO_WEEKS}' AND date < '{EXPORT_END_DATE}'), 0)
                AS actual_spend
        FROM {CLEANED_SQL} WHERE user_id IS NOT NULL GROUP BY user_id HAVING min(date) < '{LAST_TWO_WEEKS}'"""
    result_df = predictions.customer_value_forecast(spark, data_dir)
    assert_matches_sql(result_df.drop("predicted_spend"), data_dir, actual_spend_sql)
    users = result_df.orderBy(F.desc("predicted_spend"), "user_id").toPandas()
    assert users.predicted_spend.between(0, np.inf, inclusive="left").all()
    if data_dir == supplied_dir:
        assert (
            users.actual_spend[: len(users) // 10].sum()
            >= 0.4 * users.actual_spend.sum()
        )
        assert 0.5 <= users.predicted_spend.sum() / users.actual_spend.sum() <= 2


def test_demand_forecast_beats_seasonal_naive_baseline(spark, data_dir, supplied_dir):
    daily_counts_sql = f"SELECT main_category, date, count(*) AS n FROM {CLEANED_SQL} WHERE date IS NOT NULL GROUP BY ALL"
    daily_counts = Counter(
        {
            (category, day): count
            for category, day, count in to_sorted_rows(
                run_sql(data_dir, daily_counts_sql)
            )
        }
    )
    categories = sorted({category for category, day in daily_counts if day < LAST_WEEK})
    forecast_dates = [LAST_WEEK + timedelta(offset) for offset in range(7)]
    forecast = to_sorted_rows(predictions.category_demand_forecast(spark, data_dir))
    assert [row[:3] for row in forecast] == [
        (category, day, daily_counts[category, day])
        for category in categories
        for day in forecast_dates
    ]
    assert all(0 <= predicted < np.inf for *_, predicted in forecast)
    if data_dir == supplied_dir:
        naive_error = sum(
            abs(actual - daily_counts[category, day - timedelta(7)])
            for category, day, actual, _ in forecast
        )
        assert (
            sum(abs(actual - predicted) for *_, actual, predicted in forecast)
            < naive_error
        )


def test_demand_forecast_captures_trend_and_seasonality_but_ignores_outliers(spark):
    days = [LAST_WEEK + timedelta(offset) for offset in range(-35, 7)]
    daily_counts = {
        day: round(200 * 1.01**i * (1.5 if day.weekday() > 4 else 1))
        for i, day in enumerate(days)
    }
    campaign = {days[33]: 2_000}
    outage = {days[30]: 0}
    clock_reset = {date(2010, 1, 1): 1}
    event_dates = Counter(daily_counts | campaign | outage | clock_reset).elements()
    cleaned_df = make_df_from_tuples(
        spark, [("toys", day) for day in event_dates], "main_category string, date date"
    )
    predicted = [
        row[-1]
        for row in to_sorted_rows(category_demand_forecast(cleaned_df, LAST_WEEK))
    ]
    assert predicted == pytest.approx(
        [daily_counts[day] for day in days[-7:]], rel=0.01
    )


def test_demand_forecast_is_small_but_positive_for_inactive_category(spark):
    days = [LAST_WEEK - timedelta(days_ago) for days_ago in range(1, 120)]
    events = [("toys", day) for day in days] + [("sledges", day) for day in days[90:]]
    forecast_df = category_demand_forecast(
        make_df_from_tuples(spark, events, "main_category string, date date"),
        LAST_WEEK,
        1,
    )
    sledges_demand, toys_demand = (row[-1] for row in to_sorted_rows(forecast_df))
    assert 0 < sledges_demand < toys_demand / 10


def test_old_purchase_still_increases_value_forecast(spark):
    def make_purchase(user_id, days_ago):
        return user_id, LAST_TWO_WEEKS - timedelta(days_ago), "purchase", 50.0

    repeat_purchases = [
        make_purchase(user, days_ago)
        for user in range(10, 30)
        for days_ago in (5, 20, 40)
    ]
    views = [
        (user, LAST_TWO_WEEKS - timedelta(20), "view", 50.0)
        for user in (1, 2, 3, *range(30, 90))
    ]
    schema = "user_id long, date date, event_type string, price double"
    cleaned_df = make_df_from_tuples(
        spark,
        [*repeat_purchases, *views, make_purchase(2, 120), make_purchase(3, 45)],
        schema,
    )
    non_buyer_spend, lapsed_buyer_spend, recent_buyer_spend = (
        row[-1]
        for row in to_sorted_rows(customer_value_forecast(cleaned_df, LAST_TWO_WEEKS))[
            :3
        ]
    )
    assert 0 < non_buyer_spend < lapsed_buyer_spend < recent_buyer_spend


@pytest.mark.parametrize(
    "forecast", [customer_value_forecast, category_demand_forecast]
)
def test_forecasts_do_not_leak_data_on_or_after_cutoff(spark, odd_dir, forecast):
    cleaned_df = inputs.read_cleaned(spark, odd_dir)
    label_columns = ("actual_spend", "actual_events")
    point_in_time_df = forecast(
        cleaned_df.where(F.col("date") < LAST_TWO_WEEKS), LAST_TWO_WEEKS
    )
    assert_same_table(
        point_in_time_df.drop(*label_columns),
        forecast(cleaned_df, LAST_TWO_WEEKS).drop(*label_columns),
    )


def test_category_prediction_meets_accuracy_threshold(spark, data_dir, supplied_dir):
    labels_sql = f"""
        SELECT product_id,
            first(main_category ORDER BY n DESC, main_category) FILTER (main_category <> 'unknown') AS known_category
        FROM (SELECT product_id, main_category, count(*) AS n FROM {CLEANED_SQL} GROUP BY ALL)
        WHERE product_id IS NOT NULL GROUP BY product_id"""
    products = to_sorted_rows(predictions.missing_category_prediction(spark, data_dir))
    assert [row[:2] for row in products] == to_sorted_rows(
        run_sql(data_dir, labels_sql)
    )
    assert {predicted for *_, predicted in products} <= {
        label for _, label, _ in products
    } - {None}
    if data_dir == supplied_dir:
        assert (
            np.mean(
                [
                    label == predicted
                    for _, label, predicted in products
                    if label is not None
                ]
            )
            >= 0.6
        )


def test_category_prediction_does_not_leak_own_label(spark):
    category_codes = {1: "garden", 2: "toys", 3: "toys", 4: None}
    events = [
        event(product_id=product, category_code=code)
        for product, code in category_codes.items()
    ]
    events += [
        event(product_id=1, category_code="garden", user_session=f"alone-{n}")
        for n in range(20)
    ]
    predicted = to_sorted_rows(
        missing_category_prediction(make_cleaned_df(spark, events))
    )
    assert (predicted[0], predicted[3]) == ((1, "garden", "toys"), (4, None, "toys"))

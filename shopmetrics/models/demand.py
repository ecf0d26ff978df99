"""Daily traffic forecast per top-level category.

The forecast is the expected total traffic times the category's baseline share. Every date with events is used,
with exponentially decaying weights. Medians and a cap make the forecast robust to campaigns and outages.
"""

import math
from collections.abc import Mapping, Sequence
from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.events import sum_columns
from shopmetrics.functions.times import date_literal
from shopmetrics.operators.activity import daily_category_traffic
from shopmetrics.operators.joins import join_summary
from shopmetrics.workspace import checkpoint

# Half-lives in days: one for the current level, one for the slower-moving trend, seasonality and category shares.
_LEVEL_HALF_LIFE, _HABIT_HALF_LIFE = 7, 28
# To estimate the trend, each date is compared with the same weekday in this many following weeks.
_SLOPE_WEEKS = 8
# A daily share above this multiple of the category's median share is treated as a campaign and capped there.
_CAMPAIGN_CAP_FACTOR = 1.5


def category_demand_forecast(
    cleaned: DataFrame, cutoff: date, horizon_days: int = 7
) -> DataFrame:
    """Return predicted and actual daily event counts from ``cutoff`` for each category seen before it."""
    traffic = checkpoint(daily_category_traffic(cleaned))
    history = traffic.filter(F.col("event_date") < cutoff)
    # Safe to collect: there is only one row per date.
    daily_totals = dict(history.groupBy("event_date").sum("events").collect())
    forecast_dates = [cutoff + timedelta(offset) for offset in range(horizon_days)]
    return (
        _baseline_category_shares(history, max(daily_totals, default=cutoff))
        .select(
            "*", _explode_daily_totals(_forecast_totals(daily_totals, forecast_dates))
        )
        .join(traffic, ["main_category", "event_date"], "left")
        .withColumns(
            {
                "actual_events": F.zeroifnull("events"),
                "predicted_events": F.col("share") * F.col("total"),
            }
        )
        .select("main_category", "event_date", "actual_events", "predicted_events")
    )


def _forecast_totals(
    daily_totals: Mapping[date, int], forecast_dates: Sequence[date]
) -> dict[date, float]:
    """Forecast total events per date from the trend, weekly seasonality and current level.

    The trend is the median slope between dates of the same weekday (Hirsch, Slack and Smith 1982).
    """
    if not daily_totals:
        return {}
    latest_date = max(daily_totals)
    log_totals = {
        (day - latest_date).days: math.log(total) for day, total in daily_totals.items()
    }
    lags = range(7, 7 * _SLOPE_WEEKS + 1, 7)
    slopes = [
        (day + lag, (log_totals[day + lag] - log_totals[day]) / lag)
        for day in log_totals
        for lag in lags
        if day + lag in log_totals
    ]
    trend = _recency_weighted_median(slopes or [(0, 0.0)], _HABIT_HALF_LIFE)
    detrended = [(day, value - trend * day) for day, value in log_totals.items()]
    by_weekday = [
        [(day, value) for day, value in detrended if day % 7 == weekday]
        for weekday in range(7)
    ]
    seasonality = [
        _recency_weighted_median(values or detrended, _HABIT_HALF_LIFE)
        for values in by_weekday
    ]
    level = _recency_weighted_median(
        [(day, value - seasonality[day % 7]) for day, value in detrended],
        _LEVEL_HALF_LIFE,
    )

    def predict(days_ahead: int) -> float:
        # Cap trend extrapolation at the horizon length so that a stale history does not keep growing.
        return math.exp(
            level
            + seasonality[days_ahead % 7]
            + trend * min(days_ahead, len(forecast_dates))
        )

    return {day: predict((day - latest_date).days) for day in forecast_dates}


def _recency_weighted_median(
    dated_values: Sequence[tuple[int, float]], half_life: float
) -> float:
    """Return the weighted median of (day number, value) pairs, with weights that decay exponentially with age."""
    days, values = np.array(dated_values).T
    return float(
        np.quantile(
            values,
            0.5,
            weights=2 ** ((days - days.max()) / half_life),
            method="inverted_cdf",
        )
    )


def _baseline_category_shares(history: DataFrame, latest_date: date) -> DataFrame:
    """Return each category's recency-weighted ``share`` of historical events, with campaign spikes capped."""
    daily_total = F.sum("events").over(Window.partitionBy("event_date"))
    baseline = F.median(F.col("events") / F.col("total")).over(
        Window.partitionBy("main_category")
    ) * F.col("total")
    weight = F.pow(
        0.5, F.datediff(date_literal(latest_date), "event_date") / _HABIT_HALF_LIFE
    )
    weighted_events = weight * F.least("events", _CAMPAIGN_CAP_FACTOR * baseline)
    weighted_history = history.withColumn("total", daily_total).withColumn(
        "counted", weighted_events
    )
    category_totals = weighted_history.groupBy("main_category").agg(
        *sum_columns("counted")
    )
    shares = join_summary(
        category_totals, category_totals.agg(F.sum("counted").alias("all_counted"))
    )
    return shares.select(
        "main_category", (F.col("counted") / F.col("all_counted")).alias("share")
    )


def _explode_daily_totals(daily_totals: Mapping[date, float]) -> Column:
    """Explode each row into one row per ``event_date``, with that date's ``total``."""
    dates = F.array(*map(date_literal, daily_totals)).cast("array<date>")
    values = F.lit(list(daily_totals.values())).cast("array<double>")
    return F.explode(F.map_from_arrays(dates, values)).alias("event_date", "total")

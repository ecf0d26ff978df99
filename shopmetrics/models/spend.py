"""Per-customer spend forecast."""

import math
from datetime import date, timedelta

from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.events import is_sale
from shopmetrics.models.linear import fit_linear_predictor
from shopmetrics.operators.cleaning import drop_missing_keys
from shopmetrics.workspace import checkpoint

_FEATURE_METRICS = ("events", "sales", "spend")


def customer_value_forecast(
    cleaned: DataFrame, cutoff: date, horizon_days: int = 14, half_life_days: float = 28
) -> DataFrame:
    """Return predicted and actual spend over the horizon starting at ``cutoff`` for each user seen before it.

    A Poisson regression is trained on a snapshot taken one horizon earlier, whose labels are known by the cutoff.
    Its features are each user's events, sales and spend over their whole history, decayed exponentially with a
    half-life of ``half_life_days``. The log link keeps predictions positive and their total calibrated to the
    actual total. If no known user spent anything in the training horizon, all predictions are zero.
    """
    user_days = checkpoint(
        drop_missing_keys(cleaned, ["user_id", "date"])
        .groupBy("user_id", "date")
        .agg(
            F.count("*"),
            F.count_if(is_sale()),
            F.sum(F.when(is_sale(), F.col("price")).otherwise(0.0)),
        )
        .toDF("user_id", "date", *_FEATURE_METRICS)
    )
    # Safe to collect: there is only one row per date.
    active_dates = [row.date for row in user_days.select("date").distinct().collect()]

    def build_snapshot(as_of: date) -> Column:
        age = F.datediff(F.lit(as_of), "date")
        # Normalise metrics to one horizon of active dates, so that a longer history does not inflate the features.
        total_weight = math.fsum(
            0.5 ** ((as_of - day).days / half_life_days)
            for day in active_dates
            if day < as_of
        )
        weight = F.when(
            age > 0,
            F.pow(0.5, age / half_life_days) * horizon_days / max(total_weight, 1),
        ).otherwise(0.0)
        return F.struct(
            (F.max(age) > 0).alias("is_known"),
            F.array(
                *[F.log1p(F.sum(weight * F.col(name))) for name in _FEATURE_METRICS]
            ).alias("features"),
            F.sum(
                F.when(age.between(1 - horizon_days, 0), F.col("spend")).otherwise(0.0)
            ).alias("label"),
        )

    training_cutoff = cutoff - timedelta(horizon_days)
    snapshots = checkpoint(
        user_days.groupBy("user_id").agg(
            build_snapshot(training_cutoff).alias("then"),
            build_snapshot(cutoff).alias("now"),
        )
    )
    training = snapshots.select("then.*").filter("is_known")
    (mean_spend,) = training.agg(F.zeroifnull(F.avg("label"))).first()
    # Scale spend by its mean so that the regularisation penalty does not depend on the currency.
    scaled = training.select(
        "features", (F.col("label") / (mean_spend or 1.0)).alias("label")
    )
    # Two synthetic users, one inactive and one active, keep the fit well defined with little or no training data.
    synthetic_users = cleaned.sparkSession.range(0, 2, 1, 1).select(
        F.array_repeat("id", len(_FEATURE_METRICS)), F.col("id") + 0.5
    )
    regression = GeneralizedLinearRegression(family="poisson", regParam=0.01, tol=1e-3)
    predicted_spend = mean_spend * F.exp(
        fit_linear_predictor(regression, scaled.union(synthetic_users))
    )
    current = snapshots.select("user_id", "now.*").filter("is_known")
    return current.select(
        "user_id",
        F.col("label").alias("actual_spend"),
        predicted_spend.alias("predicted_spend"),
    )

"""Segmentation, recommendation and forecasting models. By default, the export's last days are the holdout set."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.models import (
    categories,
    clusters,
    demand,
    price_response,
    propensity,
    recommendations,
    spend,
)
from shopmetrics.operators.cleaning import standardise_events, with_analysis_columns
from shopmetrics.plans import inputs
from shopmetrics.plans.inputs import EXPORT_END_DATE

LAST_TWO_WEEKS = EXPORT_END_DATE - timedelta(weeks=2)
LAST_WEEK = EXPORT_END_DATE - timedelta(weeks=1)


def customer_clusters(
    spark: SparkSession, data_dir: str, as_of: date = EXPORT_END_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and spend (RFM) before ``as_of``."""
    return clusters.customer_clusters(inputs.read_cleaned(spark, data_dir), as_of)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_TWO_WEEKS
) -> DataFrame:
    """Recommend ten unseen products to each user active before the cutoff."""
    return recommendations.product_recommendations(
        inputs.read_silver(spark, data_dir), cutoff
    )


def cart_purchase_propensity(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_TWO_WEEKS
) -> DataFrame:
    """Predict the same-session purchase probability of each product added to a cart on or after the cutoff."""
    return propensity.cart_purchase_propensity(
        inputs.read_silver(spark, data_dir), cutoff
    )


def price_response_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of price on a viewed product's purchase probability, per category."""
    events_with_duplicates = with_analysis_columns(
        standardise_events(inputs.read_raw(spark, data_dir))
    )
    return price_response.price_response_model(events_with_duplicates)


def customer_value_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_TWO_WEEKS
) -> DataFrame:
    """Return each known user's predicted and actual spend for the two weeks starting at the cutoff."""
    cleaned = inputs.read_cleaned(
        spark, data_dir, "user_id", "date", "event_type", "price"
    )
    return spend.customer_value_forecast(cleaned, cutoff)


def category_demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = LAST_WEEK
) -> DataFrame:
    """Return predicted and actual daily event counts per top-level category for the week starting at the cutoff."""
    return demand.category_demand_forecast(
        inputs.read_cleaned(spark, data_dir, "main_category", "date"), cutoff
    )


def missing_category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each product's top-level category without using its own label."""
    cleaned = inputs.read_cleaned(
        spark, data_dir, "product_id", "main_category", "brand", "price", "user_session"
    )
    return categories.missing_category_prediction(cleaned)

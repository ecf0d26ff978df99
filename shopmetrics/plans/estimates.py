"""Low-cost approximate queries for very large exports."""

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.jobs import audience
from shopmetrics.operators import sketches
from shopmetrics.plans import inputs
from shopmetrics.workspace import new_scratch_path

_TRAFFIC_COLUMNS = ("product_id", "brand", "user_id", "user_session")


def approx_unique_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily user sketches and use only those to estimate unique users per brand by day, week and month."""
    path = new_scratch_path(spark, "user-sketches")
    audience.store_user_sketches(inputs.read_silver(spark, data_dir), path)
    return audience.estimate_unique_users(spark, path)


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate price quartiles and the 99th percentile, per category and overall."""
    return sketches.approx_price_quantiles(inputs.read_silver(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct values in every raw column."""
    return sketches.approx_column_profile(inputs.read_raw(spark, data_dir))


def approx_brand_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of the top 15 brands."""
    return sketches.approx_brand_overlap(inputs.read_silver(spark, data_dir))


def heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the products, brands, users and sessions that each account for at least 0.5% of the raw rows."""
    return sketches.heavy_hitters(inputs.read_raw(spark, data_dir), _TRAFFIC_COLUMNS)


HEAVY_HITTERS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS column_name, CAST({name} AS VARCHAR) AS value, count(*) AS events FROM shop_events
    WHERE {name} IS NOT NULL GROUP BY {name} HAVING 200 * count(*) >= (SELECT count(*) FROM shop_events)"""
    for name in _TRAFFIC_COLUMNS
)

"""Queries that detect outages and crawlers in the export."""

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.operators import anomalies
from shopmetrics.plans import inputs
from shopmetrics.plans.inputs import SILVER_SQL


def feed_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than three hours between consecutive events."""
    return anomalies.feed_gaps(inputs.read_silver(spark, data_dir))


FEED_GAPS_SQL = f"""
SELECT *, date_diff('second', stopped_at, resumed_at) AS silent_s
FROM (SELECT lag(event_time) OVER (ORDER BY event_time) AS stopped_at, event_time AS resumed_at FROM {SILVER_SQL})
WHERE silent_s > 3 * 3600"""


def suspected_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find users who browse products at a bot-like rate and have no cart or purchase events."""
    return anomalies.suspected_crawlers(inputs.read_silver(spark, data_dir))


SUSPECTED_CRAWLERS_SQL = f"""
WITH silver AS {SILVER_SQL}, sweeps AS (
    SELECT user_id FROM silver GROUP BY user_id, event_date
    HAVING count(DISTINCT product_id) >= greatest(25, 3 * count(DISTINCT date_trunc('minute', event_time))))
SELECT user_id, count(*) AS events, count(DISTINCT event_date) AS active_days,
    count(*) / (SELECT count(*) FROM silver) AS traffic_share
FROM silver WHERE user_id IN (FROM sweeps) GROUP BY user_id
HAVING count(*) FILTER (event_type IN ('cart', 'purchase')) = 0"""

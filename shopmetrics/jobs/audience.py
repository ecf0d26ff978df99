"""Estimate weekly and monthly unique users per brand from daily sketches, without rescanning events."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopmetrics import schemas
from shopmetrics.functions.times import is_in_dates
from shopmetrics.operators.sketches import daily_user_sketches, unique_users_by_period
from shopmetrics.sources.parquet import DatedTable


def store_user_sketches(
    silver: DataFrame, path: str, dates: Collection[date] = ()
) -> None:
    """Write a user sketch per brand and date, overwriting only ``dates`` if given, otherwise the whole table."""
    table = _sketch_table(silver.sparkSession, path)
    sketches = daily_user_sketches(silver)
    if dates:
        table.replace_dates(sketches.filter(is_in_dates("event_date", dates)), dates)
    else:
        table.overwrite(sketches)


def estimate_unique_users(spark: SparkSession, path: str) -> DataFrame:
    """Return event counts and estimated unique users per brand by day, week and month, using only stored sketches."""
    return unique_users_by_period(_sketch_table(spark, path).require().read())


def _sketch_table(spark: SparkSession, path: str) -> DatedTable:
    return DatedTable(spark, path, schemas.USER_SKETCHES, "event_date")

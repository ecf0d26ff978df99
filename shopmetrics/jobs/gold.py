"""Silver to gold: publish daily product metrics to Parquet and to the serving database."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics import schemas
from shopmetrics.functions.times import is_in_dates
from shopmetrics.operators.gold import (
    daily_product_metrics,
    build_gold_for_day,
    serving_projection,
    with_requested_date,
)
from shopmetrics.sources import files
from shopmetrics.sources.jdbc import Database, jdbc_overwrite, jdbc_scan
from shopmetrics.sources.parquet import (
    DatedTable,
    distinct_dates,
    gold_table,
    read_silver,
)
from shopmetrics.workspace import checkpoint

logger = logging.getLogger(__name__)

# Name of the SQL table that exposes the gold metrics.
SERVING_TABLE = "daily_product_metrics"

# Reads silver events for the given dates, so jobs that resolve their dates at runtime scan only those dates.
SilverReader = Callable[[Sequence[date]], DataFrame]


@dataclass(frozen=True)
class BackfillReport:
    """The dates a backfill overwrote and the run IDs of the requests it rejected."""

    dates: list[date]
    rejected_run_ids: list[int]


def silver_to_gold(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    day: date,
    database: Database | None,
    keep_other_dates: bool = True,
) -> int:
    """Publish one date's metrics to gold and the serving table, and return that date's event count.

    The metrics are computed once for both sinks. Parquet is written first and is the source of truth. The two
    writes are not atomic, but rerunning the date repairs the serving table. Silver need not be partitioned by date.
    """
    files.validate_input_outside_output(spark, input_path, output_path)
    events_df = read_silver(spark, input_path, [day])
    event_count = events_df.count()
    metrics_df = checkpoint(build_gold_for_day(events_df, day))
    logger.info(
        "%s has %d events; gold is %s",
        day,
        event_count,
        metrics_df.schema.simpleString(),
    )
    gold = gold_table(spark, output_path)
    if keep_other_dates:
        gold.replace_dates(metrics_df, [day])
    else:
        gold.overwrite(metrics_df)
    if database:
        replace_serving_table(metrics_df, database)
    else:
        logger.warning(
            "No serving database is configured, so only %s was written", output_path
        )
    return event_count


def rebuild_gold(silver_df: DataFrame, path: str) -> DatedTable:
    """Overwrite the gold table at ``path`` with metrics for every date in silver."""
    gold = gold_table(silver_df.sparkSession, path)
    gold.overwrite(daily_product_metrics(silver_df))
    return gold


def backfill_gold(
    read_dates: SilverReader,
    requests_df: DataFrame,
    gold_path: str,
    progress_path: str,
    dates_per_batch: int = 31,
) -> BackfillReport:
    """Overwrite the requested date partitions in gold, leaving the others unchanged.

    Dates are processed in batches. After each batch, its completed requests are recorded under
    ``progress_path``, so an interrupted backfill resumes where it left off, while a new request for a date
    recomputes it. Requests are entered manually, so ``requests_df`` is assumed to be small.
    """
    spark = requests_df.sparkSession
    pending_df = with_requested_date(requests_df)
    rejected_ids = sorted(
        row.run_id
        for row in pending_df.filter(F.col("day").isNull()).select("run_id").collect()
    )
    if rejected_ids:
        logger.warning(
            "Rejected the run requests %s: they do not name a date as YYYY-MM-DD",
            rejected_ids,
        )
    if files.exists(spark, progress_path):
        pending_df = pending_df.join(
            spark.read.schema("run_id bigint").parquet(progress_path), "run_id", "anti"
        )
    pending_df = checkpoint(pending_df)

    dates = distinct_dates(pending_df, "day")
    gold = gold_table(spark, gold_path)
    for start in range(0, len(dates), dates_per_batch):
        batch = dates[start : start + dates_per_batch]
        gold.replace_dates(daily_product_metrics(read_dates(batch)), batch)
        pending_df.filter(is_in_dates("day", batch)).select("run_id").write.mode(
            "append"
        ).parquet(progress_path)
        logger.info(
            "Replaced %d dates from %s to %s in %s",
            len(batch),
            batch[0],
            batch[-1],
            gold_path,
        )
    return BackfillReport(dates, rejected_ids)


def replace_serving_table(gold_df: DataFrame, database: Database) -> None:
    """Overwrite the serving table with the given gold rows, excluding the date column."""
    row_count = jdbc_overwrite(serving_projection(gold_df), database, SERVING_TABLE)
    logger.info("Replaced the table %s with %d rows", SERVING_TABLE, row_count)


def read_serving_table(spark: SparkSession, database: Database) -> DataFrame:
    """Read the serving table lazily over JDBC. Each action queries its current contents."""
    return jdbc_scan(
        spark, database, SERVING_TABLE, schemas.SERVING, split_on="product_id"
    )


def publish_daily_metrics(silver_df: DataFrame, day: date, database: Database) -> None:
    """Overwrite the serving table with one date's metrics, leaving it empty if the date has no events."""
    replace_serving_table(checkpoint(build_gold_for_day(silver_df, day)), database)


def refresh_serving_table(
    read_dates: SilverReader, requests_df: DataFrame, database: Database
) -> date | None:
    """Publish metrics for the latest valid request and return its date. Do nothing if no request is valid."""
    valid_df = with_requested_date(requests_df).filter(F.col("day").isNotNull())
    (day,) = valid_df.agg(F.max_by("day", F.struct("requested_at", "run_id"))).first()
    if day:
        publish_daily_metrics(read_dates([day]), day, database)
    return day

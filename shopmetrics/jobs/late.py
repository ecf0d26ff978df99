"""Merge late-arriving events into silver and restate the affected gold partitions."""

import logging
import uuid
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.operators.cleaning import find_new_events, build_silver_events
from shopmetrics.operators.gold import (
    GOLD_KEYS,
    daily_product_metrics,
    count_events_per_gold_key,
    reconcile,
)
from shopmetrics.operators.joins import null_safe_join
from shopmetrics.schemas import EVENT_COLUMNS, SILVER
from shopmetrics.sources import files
from shopmetrics.sources.parquet import (
    distinct_dates,
    gold_table,
    read_silver,
    silver_table,
)
from shopmetrics.workspace import checkpoint

logger = logging.getLogger(__name__)

# Subdirectory of silver, hidden from table readers, where merges log events not yet reflected in gold.
_PENDING_RESTATEMENTS_DIR = "_to_restate"


@dataclass(frozen=True)
class MergeReport:
    """Row counts by merge outcome, and the event dates of the valid rows."""

    inserted: int
    already_present: int
    dropped: int
    dates: list[date]


@dataclass(frozen=True)
class Restatement:
    """The dates with new events, and the full gold table with each row's change type in ``change``."""

    dates: list[date]
    gold: DataFrame


def merge_late_events(late_df: DataFrame, silver_path: str) -> MergeReport:
    """Deduplicate late events, keeping the earliest ``arrived_at``, and append those not already in silver.

    Only the affected date partitions are read and no existing file is rewritten. Rows appended by an
    interrupted merge count as already present on retry, so the merge is idempotent. New events are
    first written to the pending restatement log for :func:`restate_gold` to process.
    """
    spark = late_df.sparkSession
    silver = silver_table(spark, silver_path).require()
    valid_df = checkpoint(build_silver_events(late_df).select(*SILVER.names))
    dates = distinct_dates(valid_df, "event_date")
    deduplicated_df = valid_df.groupBy(*EVENT_COLUMNS, "event_date").agg(
        F.min("arrived_at").alias("arrived_at")
    )
    new_df = checkpoint(
        find_new_events(checkpoint(deduplicated_df), silver.read_dates(dates))
    )
    new_count = new_df.count()
    valid_count = valid_df.count()
    if new_count:
        new_df.write.parquet(
            f"{silver_path}/{_PENDING_RESTATEMENTS_DIR}/{uuid.uuid4().hex}"
        )
        silver.append(new_df)
    report = MergeReport(
        new_count, valid_count - new_count, late_df.count() - valid_count, dates
    )
    logger.info(
        "Inserted %d rows, %d already present, %d dropped",
        new_count,
        report.already_present,
        report.dropped,
    )
    return report


def restate_gold(late_df: DataFrame, silver_path: str, gold_path: str) -> Restatement:
    """Merge late events into silver, then recompute the gold partitions for dates with new events.

    New events are read from the pending restatement log, whose entries are marked done only after gold is written.
    This picks up runs interrupted between the silver and gold writes, as well as standalone merges. Events already
    reflected in gold do not trigger a restatement.
    """
    spark = late_df.sparkSession
    silver = silver_table(spark, silver_path)
    gold = gold_table(spark, gold_path).require()
    merge_late_events(late_df, silver_path)
    pending_paths = [
        f"{silver_path}/{_PENDING_RESTATEMENTS_DIR}/{name}"
        for name in files.list_entries(
            spark, f"{silver_path}/{_PENDING_RESTATEMENTS_DIR}"
        )
    ]
    # Deduplicate because a merge that failed before appending logs the same events again on retry.
    new_df = checkpoint(
        spark.read.schema(SILVER).parquet(*pending_paths).drop("arrived_at").distinct()
    )

    dates = distinct_dates(new_df, "event_date")
    logger.info(
        "Restating the dates that gained events: %s",
        ", ".join(map(str, dates)) or "none",
    )
    events_df = silver.read_dates(dates)
    gold.replace_dates(daily_product_metrics(events_df), dates)
    for pending_path in pending_paths:
        parent_dir, _, name = pending_path.rpartition("/")
        files.rename(spark, pending_path, f"{parent_dir}/_done-{name}")

    counts_df = null_safe_join(
        count_events_per_gold_key(events_df, "held"),
        count_events_per_gold_key(new_df, "gained"),
        GOLD_KEYS,
    )
    change_type = F.when(F.col("held") == F.col("gained"), "inserted").otherwise(
        "updated"
    )
    result_df = null_safe_join(
        gold.read(),
        counts_df.select(*GOLD_KEYS, change_type.alias("change")),
        GOLD_KEYS,
        "left",
    )
    return Restatement(dates, result_df.fillna("kept", ["change"]))


def reconcile_layers(
    spark: SparkSession, silver_path: str, gold_path: str
) -> DataFrame:
    """Reconcile silver and gold by date to find missing or stale gold partitions."""
    return reconcile(
        read_silver(spark, silver_path), gold_table(spark, gold_path).require().read()
    )

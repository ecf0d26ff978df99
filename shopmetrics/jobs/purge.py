"""Quarantine crawler events from silver and restate the gold partitions whose metrics they inflated."""

import json
import logging
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.operators.anomalies import suspected_crawlers
from shopmetrics.operators.gold import (
    GOLD_KEYS,
    daily_product_metrics,
    count_events_per_gold_key,
)
from shopmetrics.operators.joins import broadcast_if_small, null_safe_join
from shopmetrics.schemas import STAGED_PURGE, SILVER_WITH_SOURCE_FILE
from shopmetrics.sources import files
from shopmetrics.sources.parquet import (
    DatedTable,
    distinct_dates,
    gold_table,
    parquet_scan,
    parquet_write_partitioned,
    silver_table,
)
from shopmetrics.workspace import checkpoint, new_scratch_path

logger = logging.getLogger(__name__)


def purge_crawlers(
    spark: SparkSession, silver_path: str, gold_path: str, quarantine_path: str
) -> DataFrame:
    """Quarantine all events from suspected crawlers and return gold with a ``removed_events`` count per row.

    Only date partitions with crawler activity are rewritten. The three tables cannot be updated atomically, so the
    data is staged first and a plan referencing it is saved in the quarantine directory. Each run completes any
    unfinished plan before detecting crawlers again. No other job may write to those partitions until then.
    """
    files.validate_input_outside_output(spark, silver_path, quarantine_path)
    silver = replace(
        silver_table(spark, silver_path).require(), schema=SILVER_WITH_SOURCE_FILE
    )
    gold = gold_table(spark, gold_path).require()
    quarantine = replace(silver, path=quarantine_path)
    plan_path = f"{quarantine_path}/_plans/unfinished.json"
    if files.exists(spark, plan_path):
        _execute_purge_plan(plan_path, silver, gold, quarantine)

    crawlers_df = checkpoint(
        suspected_crawlers(silver.read(), with_dates=True).select("user_id", "dates")
    )
    if dates := distinct_dates(
        crawlers_df.select(F.explode("dates").alias("event_date")), "event_date"
    ):
        flags_df = broadcast_if_small(
            crawlers_df.select("user_id", F.lit(True).alias("set_aside"))
        )
        events_df = null_safe_join(
            silver.read_dates(dates), flags_df, ["user_id"], "left"
        ).fillna(False, ["set_aside"])
        quarantined_df = quarantine.read_dates(dates).withColumn(
            "set_aside", F.lit(True)
        )
        staging_path = new_scratch_path(spark, "purge")
        parquet_write_partitioned(
            events_df.unionByName(quarantined_df), f"{staging_path}/events", "set_aside"
        )
        files.write_marker(
            spark,
            plan_path,
            json.dumps({"staged": staging_path, "dates": dates}, default=str),
        )
        _execute_purge_plan(plan_path, silver, gold, quarantine)

    removed_counts_df = count_events_per_gold_key(quarantine.read(), "removed_events")
    return null_safe_join(gold.read(), removed_counts_df, GOLD_KEYS, "left").fillna(
        0, ["removed_events"]
    )


def _execute_purge_plan(
    plan_path: str, silver: DatedTable, gold: DatedTable, quarantine: DatedTable
) -> None:
    spark = silver.spark
    plan = json.loads(files.read_marker(spark, plan_path))
    staging_path = plan["staged"]
    dates = [date.fromisoformat(date_str) for date_str in plan["dates"]]
    events_df = parquet_scan(spark, f"{staging_path}/events", STAGED_PURGE)
    retained_df = events_df.filter(~F.col("set_aside")).drop("set_aside")
    quarantine.replace_dates(events_df.filter("set_aside").drop("set_aside"), dates)
    silver.replace_dates(retained_df, dates, rebalance=False)
    gold.replace_dates(daily_product_metrics(retained_df), dates)
    files.rename(
        spark,
        plan_path,
        f"{quarantine.path}/_plans/{staging_path.rpartition('/')[2]}.json",
    )
    logger.info("Removed crawlers from %s", ", ".join(plan["dates"]))

"""Daily pipeline: wait for the CSV files, load silver, and publish gold for one date."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from shopmetrics.errors import SPARK_ERRORS
from shopmetrics.jobs.gold import silver_to_gold
from shopmetrics.jobs.silver import bronze_to_silver
from shopmetrics.sources import files
from shopmetrics.sources.jdbc import Database
from shopmetrics.sources.parquet import DatedTable, gold_table

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RetryPolicy:
    """Input polling and stage retry settings. Durations are in seconds."""

    poll_interval: float = 30
    input_timeout: float = 1_800
    retry_delay: float = 300
    retries: int = 1


def run_daily(
    spark: SparkSession,
    input_path: str,
    data_dir: str,
    day: date,
    database: Database | None,
    patience: RetryPolicy | None = None,
    run_id: str | None = None,
) -> DatedTable:
    """Update ``<data_dir>/silver``, ``<data_dir>/gold`` and the serving table, and return the gold table.

    Both stages overwrite their output, so the run is idempotent. Each stage is retried independently.
    If ``run_id`` is set, a completion marker is written after each stage, so restarting the same run
    in a new process skips the completed stages.
    """
    patience = patience or RetryPolicy()
    silver_path = f"{data_dir}/silver"
    gold_path = f"{data_dir}/gold"
    wait_for_input(spark, input_path, patience)
    stages = {
        "silver": partial(
            bronze_to_silver, spark, input_path, silver_path, landed=True
        ),
        "gold": partial(silver_to_gold, spark, silver_path, gold_path, day, database),
    }
    for name, stage in stages.items():
        marker_path = f"{data_dir}/_runs/{run_id}/{day}/{name}"
        if run_id and files.exists(spark, marker_path):
            logger.info("The %s stage of run %s is already finished", name, run_id)
            continue
        _run_with_retries(name, stage, patience)
        if run_id:
            files.write_marker(spark, marker_path)
    return gold_table(spark, gold_path)


def wait_for_input(spark: SparkSession, path: str, patience: RetryPolicy) -> None:
    """Poll until a file exists at ``path`` (a file, directory or glob), or raise ``TimeoutError``."""
    deadline = time.monotonic() + patience.input_timeout
    while not files.list_entries(spark, path):
        if time.monotonic() >= deadline:
            raise TimeoutError(
                f"No input came to {path} within {patience.input_timeout} seconds."
            )
        logger.info("Waiting for input at %s", path)
        time.sleep(patience.poll_interval)


def _run_with_retries(
    name: str, stage: Callable[[], object], patience: RetryPolicy
) -> None:
    for _ in range(patience.retries):
        try:
            stage()
            return
        except (*SPARK_ERRORS, OSError, RuntimeError):
            logger.exception(
                "The %s stage failed; retrying in %s seconds",
                name,
                patience.retry_delay,
            )
            time.sleep(patience.retry_delay)
    stage()

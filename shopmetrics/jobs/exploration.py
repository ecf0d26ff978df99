"""Exploratory analysis: clean a CSV export, save a snapshot, and report summary metrics."""

import logging
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics import schemas
from shopmetrics.literals import literal_table
from shopmetrics.operators import activity
from shopmetrics.operators.cleaning import clean_events
from shopmetrics.operators.dimensions import dimension_summary
from shopmetrics.operators.funnel import funnel_rates
from shopmetrics.operators.profiling import null_counts
from shopmetrics.operators.quantiles import (
    quantiles,
    with_cumulative_counts,
    value_counts,
)
from shopmetrics.sources.csv import csv_scan_by_header
from shopmetrics.sources.parquet import parquet_scan, parquet_snapshot

logger = logging.getLogger(__name__)

_PRICE_QUANTILES = {"min": 0.0, "p50": 0.5, "p99": 0.99, "max": 1.0}


@dataclass(frozen=True)
class Snapshot:
    """A snapshot of cleaned events, with row counts per cleaning step and null counts per raw column."""

    path: str
    events: DataFrame
    rows: dict[str, int]
    nulls: dict[str, int]
    nulls_after: dict[str, int]

    @property
    def repeats_removed(self) -> int:
        """Number of duplicate rows removed."""
        return self.rows["with_session"] - self.rows["cleaned"]


def save_cleaned_snapshot(raw_df: DataFrame, prefix: str) -> Snapshot:
    """Clean raw events and save them as ``<prefix>-cleaned-<row count>.parquet``."""
    null_stats = null_counts(raw_df).collect()
    path, cleaned_count = parquet_snapshot(clean_events(raw_df), prefix)
    snapshot = Snapshot(
        path,
        parquet_scan(raw_df.sparkSession, path, schemas.SNAPSHOT),
        rows={
            "raw": null_stats[0].rows,
            "with_session": null_stats[0].rows_after,
            "cleaned": cleaned_count,
        },
        nulls={row.column_name: row.nulls for row in null_stats},
        nulls_after={row.column_name: row.nulls_after for row in null_stats},
    )
    logger.info("Nulls after treatment: %s", snapshot.nulls_after)
    logger.info("Removed %d repeated rows and wrote %s", snapshot.repeats_removed, path)
    return snapshot


def exploratory_report(
    spark: SparkSession, input_path: str, prefix: str, multiline: bool = False
) -> DataFrame:
    """Snapshot a CSV export and return its summary metrics as ``section``, ``label`` and ``value``.

    Each analysis reads one column from the snapshot, so the export is deduplicated only once.
    """
    raw_df = csv_scan_by_header(
        spark, [input_path], allow_infinite=True, multiline=multiline
    ).drop("file_name")
    snapshot = save_cleaned_snapshot(raw_df, prefix)
    cleaned_df = snapshot.events
    price_quantiles_df = quantiles(
        with_cumulative_counts(value_counts(cleaned_df, "price")), _PRICE_QUANTILES
    )
    rates_df = funnel_rates(cleaned_df)
    sections = {
        "rows": literal_table(
            spark, list(snapshot.rows.items()), "label string, value bigint"
        ),
        "nulls": literal_table(
            spark, list(snapshot.nulls.items()), "label string, value bigint"
        ),
        "event_type": activity.count_events_by(cleaned_df, "event_type"),
        "date": activity.events_per_day(cleaned_df),
        "hour": activity.events_per_hour(cleaned_df),
        "brand": activity.top_brands(cleaned_df).drop("rank"),
        "main_category": activity.top_categories(cleaned_df).drop("rank"),
        "price": _unpivot_metrics(price_quantiles_df),
        "funnel": _unpivot_metrics(
            rates_df.toDF(*[name.removesuffix("_pct") for name in rates_df.columns])
        ),
    }
    return reduce(
        DataFrame.unionByName,
        [_build_section(name, metrics_df) for name, metrics_df in sections.items()],
    )


def analyse_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Summarise activity, audience and prices by dimension, reading only the saved snapshot."""
    return dimension_summary(parquet_scan(spark, path, schemas.SNAPSHOT))


def _unpivot_metrics(metrics_df: DataFrame) -> DataFrame:
    return metrics_df.unpivot([], metrics_df.columns, "label", "value")


def _build_section(name: str, metrics_df: DataFrame) -> DataFrame:
    return metrics_df.toDF("label", "value").select(
        F.lit(name).alias("section"),
        F.col("label").cast("string"),
        F.col("value").cast("double"),
    )

"""Summary metrics broken down by dimension."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.events import funnel_step_counts
from shopmetrics.literals import literal_table
from shopmetrics.operators.quantiles import (
    quantiles,
    with_cumulative_counts,
    value_counts,
)

DIMENSIONS = (
    "event_type",
    "brand",
    "main_category",
    "date",
    "day_of_week",
    "hour_of_day",
)
_GROUP_KEYS = ["dimension", "label"]
_GRAND_TOTAL_LABEL = "all"


def dimension_summary(
    cleaned: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Compute event counts by type, distinct users and exact price quantiles per ``dimension`` and non-null ``label``.

    A grand total row, ``all``, is included even for empty input. Each dimension scans its own few columns,
    so ``cleaned`` should be materialised. Labels are cast to strings only after aggregation.
    """
    labels = {_GRAND_TOTAL_LABEL: F.lit(_GRAND_TOTAL_LABEL)} | {
        name: F.col(name) for name in dimensions
    }

    def aggregate_by_dimension(
        aggregate: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        summaries = []
        for name, label in labels.items():
            events = cleaned.filter(label.isNotNull()).select(
                label.alias("label"), "event_type", "user_id", "price"
            )
            key_columns = {
                "dimension": F.lit(name),
                "label": F.col("label").cast("string"),
            }
            summaries.append(aggregate(events).withColumns(key_columns))
        return reduce(DataFrame.union, summaries)

    metrics = (
        F.count("*").alias("events"),
        *funnel_step_counts(),
        F.count_distinct("user_id").alias("users"),
    )
    counts = aggregate_by_dimension(
        lambda events: events.groupBy("label").agg(*metrics)
    )
    cumulative_counts = with_cumulative_counts(
        aggregate_by_dimension(lambda events: value_counts(events, "price", ["label"])),
        _GROUP_KEYS,
    )
    price_quantiles = quantiles(
        cumulative_counts, {"median_price": 0.5, "p99_price": 0.99}, _GROUP_KEYS
    )
    grand_total_row = literal_table(
        cleaned.sparkSession,
        [(_GRAND_TOTAL_LABEL, _GRAND_TOTAL_LABEL)],
        "dimension string, label string",
    )
    return (
        counts.join(grand_total_row, _GROUP_KEYS, "full")
        .fillna(0)
        .join(price_quantiles, _GROUP_KEYS, "left")
    )

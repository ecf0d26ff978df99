"""Distributed exact quantiles and box plot statistics.

Spark's ``percentile`` collects all distinct values of a group in one task. This module instead counts
each distinct value, computes cumulative counts across the cluster, and looks up each quantile by its
position. Interpolation is linear (Hyndman and Fan 1996, type 7).
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.events import is_finite
from shopmetrics.operators.joins import join_summary
from shopmetrics.operators.ordering import with_running_totals

# Values more than this many interquartile ranges below Q1 or above Q3 are outliers (Tukey 1977).
WHISKER_IQR_MULTIPLIER = 1.5


def value_counts(df: DataFrame, column: str, by: Sequence[str] = ()) -> DataFrame:
    """Return each distinct finite ``value`` of a column with its row count as ``weight``."""
    values = df.select(*by, F.col(column).cast("double").alias("value")).filter(
        is_finite("value")
    )
    return values.groupBy(*by, "value").agg(F.count("*").alias("weight"))


def with_cumulative_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the cumulative weight below each value and the total weight of its group."""
    return with_running_totals(counts, ["value"], {"weight": F.col("weight")}, by)


def quantiles(
    cumulative_counts: DataFrame,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute one quantile column per named probability in [0, 1].

    Takes the output of :func:`with_cumulative_counts`. Quantiles are null if there are no values.
    """
    if not all(0 <= p <= 1 for p in probabilities.values()):
        raise ValueError(
            f"Quantile levels must lie between 0 and 1, got {dict(probabilities)}."
        )
    return cumulative_counts.groupBy(*by).agg(
        *[_quantile(p).alias(name) for name, p in probabilities.items()]
    )


def box_stats(cumulative_counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute count, quartiles, whiskers and outlier count per group from :func:`with_cumulative_counts`.

    Each whisker extends to the most extreme value within the fences, but never ends inside the box.
    """
    quartiles = quantiles(
        cumulative_counts, {"q1": 0.25, "median": 0.5, "q3": 0.75}, by
    )
    value = F.col("value")
    q1 = F.col("q1")
    q3 = F.col("q3")
    above_low_fence = value >= q1 - WHISKER_IQR_MULTIPLIER * (q3 - q1)
    below_high_fence = value <= q3 + WHISKER_IQR_MULTIPLIER * (q3 - q1)
    return (
        join_summary(cumulative_counts.select(*by, "value", "weight"), quartiles, by)
        .groupBy(*by, "q1", "median", "q3")
        .agg(
            F.sum("weight").alias("n"),
            F.least(F.min(F.when(above_low_fence, value)), q1).alias("whisker_low"),
            F.greatest(F.max(F.when(below_high_fence, value)), q3).alias(
                "whisker_high"
            ),
            F.sum(
                F.when(above_low_fence & below_high_fence, 0).otherwise(F.col("weight"))
            ).alias("outliers"),
        )
        .select(
            *by, "n", "q1", "median", "q3", "whisker_low", "whisker_high", "outliers"
        )
    )


def _quantile(probability: float) -> Column:
    position = probability * (F.col("weight_total") - 1).cast("double")

    def get_value_at(index: Column) -> Column:
        return F.max(F.when(F.col("weight_before") <= index, F.col("value")))

    lower = get_value_at(F.floor(position))
    upper = get_value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))

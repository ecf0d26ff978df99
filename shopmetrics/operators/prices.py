"""Distribution statistics for event prices. Only finite prices are used, including zero and negative ones."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.events import is_finite
from shopmetrics.literals import literal_table
from shopmetrics.operators.quantiles import (
    box_stats,
    quantiles,
    with_cumulative_counts,
    value_counts,
)
from shopmetrics.workspace import checkpoint

# The quantile above which prices are trimmed, and the resolution of the two price charts.
TRIM_QUANTILE = 0.99
HISTOGRAM_BINS = 50
DENSITY_POINTS = 200

# Beyond this many bandwidths, a Gaussian kernel underflows to zero in double precision.
_KERNEL_RADIUS = 39.0
_DENSITY_EPSILON = 1e-250


def price_quantile(
    events: DataFrame, probability: float = TRIM_QUANTILE, column: str = "price"
) -> DataFrame:
    """Return one row with the exact quantile as ``cutoff``, which is null if there are no prices."""
    return quantiles(
        with_cumulative_counts(value_counts(events, column)), {"cutoff": probability}
    )


def filter_below_cutoff(
    events: DataFrame, cutoff_df: DataFrame, column: str = "price"
) -> DataFrame:
    """Keep rows strictly below a :func:`price_quantile`. The cutoff is a literal to allow predicate pushdown."""
    (cutoff,) = cutoff_df.first()
    return events.filter(is_finite(column) & (F.col(column) < F.lit(cutoff)))


def trim_above_quantile(
    events: DataFrame, probability: float = TRIM_QUANTILE, column: str = "price"
) -> DataFrame:
    """Compute the price quantile of ``events`` and keep the rows strictly below it."""
    return filter_below_cutoff(
        events, price_quantile(events, probability, column), column
    )


def price_box_stats(events: DataFrame, probability: float = TRIM_QUANTILE) -> DataFrame:
    """Compute box plot statistics for prices strictly below the quantile; the result is empty if there are none.

    Trimming the upper tail does not change the ranks of the remaining prices, so only one sort is needed.
    """
    cumulative_counts = checkpoint(
        with_cumulative_counts(value_counts(events, "price"))
    )
    (cutoff,) = quantiles(cumulative_counts, {"cutoff": probability}).first()
    trimmed = cumulative_counts.filter(F.col("value") < F.lit(cutoff))
    (remaining_count,) = trimmed.agg(F.sum("weight")).first()
    return box_stats(
        trimmed.withColumn("weight_total", F.lit(remaining_count or 0))
    ).drop("n")


def price_box_by_category(cleaned: DataFrame) -> DataFrame:
    """Compute box plot statistics of untrimmed prices for each top-level category."""
    by = ["main_category"]
    return box_stats(with_cumulative_counts(value_counts(cleaned, "price", by), by), by)


def price_histogram(events: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Count prices in equal-width bins over the price range, including empty bins.

    The last bin includes its upper edge. If all prices are equal, the range is widened to one unit.
    """
    spark = events.sparkSession
    counts = checkpoint(value_counts(events, "price"))
    low, high = counts.agg(F.min("value"), F.max("value")).first()
    if low is None:
        return literal_table(
            spark, [], "bin int, lower_edge double, upper_edge double, events bigint"
        )
    if low == high:
        low, high = low - 0.5, high + 0.5

    def get_bin_edge(index: Column) -> Column:
        return low + index * (high - low) / bins

    bin_index = F.least(
        F.floor(F.try_divide((F.col("value") - low) * bins, F.lit(high - low))),
        F.lit(bins - 1),
    )
    bin_counts = counts.groupBy(bin_index.cast("int").alias("bin")).agg(
        F.sum("weight").alias("events")
    )
    return (
        _index_range(events, bins, "bin")
        .join(bin_counts, "bin", "left")
        .select(
            "bin",
            get_bin_edge(F.col("bin")).alias("lower_edge"),
            get_bin_edge(F.col("bin") + 1).alias("upper_edge"),
            F.zeroifnull("events").alias("events"),
        )
    )


def price_density(
    events: DataFrame, points: int = DENSITY_POINTS, bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on a uniform grid over the price range, using Scott's rule.

    ``scaled`` matches the heights of a histogram with the given number of ``bins``. Each distinct price
    is evaluated once, and only at grid points within its kernel radius. The result is empty if there
    are fewer than two distinct prices.
    """
    counts = checkpoint(value_counts(events, "price"))
    value, weight = F.col("value"), F.col("weight")
    n, low, high, total = counts.agg(
        F.sum(weight), F.min(value), F.max(value), F.sum(weight * value)
    ).first()
    if low == high:
        return literal_table(
            events.sparkSession,
            [],
            "point int, price double, density double, scaled double",
        )
    (sum_of_squares,) = counts.agg(F.sum(weight * (value - total / n) ** 2)).first()
    bandwidth = math.sqrt(sum_of_squares / (n - 1)) * n**-0.2

    step = (high - low) / (points - 1)
    radius = _KERNEL_RADIUS * bandwidth
    first_point = F.floor(F.greatest((value - radius - low) / step, F.lit(0.0)))
    last_point = F.ceil(F.least((value + radius - low) / step, F.lit(points - 1.0)))
    price = low + F.col("point") * (high - low) / (points - 1)
    kernel_sums = (
        counts.withColumn(
            "point",
            F.explode(F.sequence(first_point.cast("int"), last_point.cast("int"))),
        )
        .groupBy("point")
        .agg(
            F.sum(weight * F.exp(-(((price - value) / bandwidth) ** 2) / 2)).alias(
                "kernel_sum"
            )
        )
    )
    estimate = F.col("kernel_sum") / (n * bandwidth * math.sqrt(2 * math.pi))
    density = F.when(estimate >= _DENSITY_EPSILON, estimate).otherwise(0.0)
    return (
        _index_range(events, points, "point")
        .join(kernel_sums, "point", "left")
        .select(
            "point",
            price.alias("price"),
            density.alias("density"),
            (density * n * (high - low) / bins).alias("scaled"),
        )
    )


def _index_range(df: DataFrame, count: int, output_col: str) -> DataFrame:
    return df.sparkSession.range(0, count, 1, 1).select(
        F.col("id").cast("int").alias(output_col)
    )

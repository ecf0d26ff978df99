"""Approximate aggregations using bounded-size sketches, for queries whose exact result needs a large shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from shopmetrics.functions.events import is_finite, main_category, sum_columns
from shopmetrics.functions.times import month_start, week_start
from shopmetrics.operators.activity import DEFAULT_TOP_K, top_values_by_event_count
from shopmetrics.operators.profiling import is_missing, aggregate_per_column

# Sketches have 2**14 buckets, for a relative standard error below one percent.
SKETCH_LG_K = 14


def daily_user_sketches(silver: DataFrame) -> DataFrame:
    """Count ``events`` and build a HyperLogLog sketch of ``users`` per date and brand."""
    return silver.groupBy("event_date", "brand").agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("users"),
    )


def unique_users_by_period(sketches: DataFrame) -> DataFrame:
    """Roll up daily sketches into event counts and estimated distinct users per brand by day, week and month."""
    day = F.col("event_date")
    grains = {"day": day, "week": week_start(day), "month": month_start(day)}
    periods = sketches.withColumns(grains).unpivot(
        ["brand", "events", "users"], list(grains), "grain", "period_start"
    )
    estimated_users = F.hll_sketch_estimate(F.hll_union_agg("users"))
    return periods.groupBy("grain", "period_start", "brand").agg(
        *sum_columns("events"),
        F.least(estimated_users, F.sum("events")).alias("unique_users"),
    )


def approx_price_quantiles(
    silver: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 99),
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate price percentiles per top-level category, with the overall percentiles under a null category.

    Each result is an observed price with a relative rank error of at most about ``1 / accuracy``.
    """
    prices = silver.filter(is_finite("price")).select(
        main_category().alias("main_category"), "price"
    )
    summaries = prices.rollup("main_category").agg(
        F.count("*").alias("n"),
        F.percentile_approx(
            "price", [percentile / 100 for percentile in percentiles], accuracy
        ).alias("prices"),
    )
    price_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), "prices")
    exploded = summaries.select(
        "main_category", "n", F.explode(price_by_percentile).alias("percent", "price")
    )
    return exploded.select("main_category", "percent", "n", "price")


def approx_column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-missing count and approximate distinct count in one scan."""

    def build_aggregates(field: StructField) -> dict[str, Column]:
        # Hash first to support every data type and to count empty strings, which the sketch would ignore.
        hashed = F.when(~is_missing(field), F.xxhash64(field.name))
        count = F.count_if(~is_missing(field))
        return {
            "n": count,
            "n_unique": F.least(
                F.hll_sketch_estimate(F.hll_sketch_agg(hashed, SKETCH_LG_K)), count
            ),
        }

    return aggregate_per_column(df, df.schema.fields, build_aggregates)


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.005
) -> DataFrame:
    """Return each column's values that occur in at least a ``min_support`` fraction of all rows, with their counts.

    The first pass finds at most ``2 / min_support`` candidates per column with Spark's frequent-items sketch,
    which has no false negatives. The second pass counts only those, so no full column is shuffled by value.
    """
    candidates = df.freqItems(list(columns), min_support / 2).first()
    candidate_occurrences = df.select(
        *[
            F.when(
                F.col(name).isin([value for value in values if value is not None]),
                F.col(name),
            )
            .cast("string")
            .alias(name)
            for name, values in zip(columns, candidates, strict=True)
        ]
    )
    return (
        candidate_occurrences.unpivot([], list(columns), "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .agg(F.count("*").alias("events"))
        .filter(F.col("events") / df.count() >= min_support)
    )


def approx_brand_overlap(silver: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Estimate audience intersection and union sizes for each pair of the top ``k`` brands by event count.

    Uses theta sketches because they support intersection. Pairs are generated from the ``k`` sketches
    rather than from user-level rows.
    """
    top_brands = [
        row.brand for row in top_values_by_event_count(silver, "brand", k).collect()
    ]
    brand_sketches = (
        silver.filter(F.col("brand").isin(top_brands))
        .groupBy("brand")
        .agg(F.theta_sketch_agg("user_id", SKETCH_LG_K).alias("users"))
        .agg(F.array_sort(F.collect_list(F.struct("brand", "users"))).alias("all"))
    )
    brand_pairs = brand_sketches.select(
        "all", F.posexplode("all").alias("position", "one")
    ).select("one", F.explode(F.slice("all", F.col("position") + 2, k)).alias("other"))
    union_size = F.theta_sketch_estimate(
        F.theta_union("one.users", "other.users", SKETCH_LG_K)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("one.users", "other.users")
    )
    return brand_pairs.select(
        F.col("one.brand").alias("brand"),
        F.col("other.brand").alias("other_brand"),
        F.least(intersection_size, union_size).alias("shared_users"),
        union_size.alias("either_users"),
    )

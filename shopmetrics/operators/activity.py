"""Activity metrics by event type, brand, category and time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.events import PURCHASE, is_event_type, sum_columns
from shopmetrics.functions.times import weekday_name
from shopmetrics.operators.cleaning import drop_missing_keys, exclude_unknown
from shopmetrics.operators.joins import join_summary
from shopmetrics.operators.ordering import top_k

# Default number of brands or categories in a ranking.
DEFAULT_TOP_K = 15


def count_events_by(cleaned: DataFrame, *columns: str) -> DataFrame:
    """Count ``events`` grouped by ``columns``, dropping groups with a null key."""
    return (
        cleaned.groupBy(*columns)
        .agg(F.count("*").alias("events"))
        .transform(drop_missing_keys, columns)
    )


def event_type_distribution(cleaned: DataFrame) -> DataFrame:
    """Count events per type, with each type's share of the total from 0 to 1."""
    counts = count_events_by(cleaned, "event_type")
    return join_summary(counts, counts.agg(F.sum("events").alias("total"))).select(
        "event_type", "events", (F.col("events") / F.col("total")).alias("share")
    )


def top_values_by_event_count(
    events: DataFrame, column: str, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return a column's top ``k`` values by event count, excluding ``unknown``; ties break by ascending value."""
    return top_k(
        count_events_by(exclude_unknown(events, column), column),
        k,
        [F.desc("events"), column],
    )


def top_brands(cleaned: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` brands with the most events."""
    return top_values_by_event_count(cleaned, "brand", k)


def top_categories(cleaned: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the ``k`` top-level categories with the most events."""
    return top_values_by_event_count(cleaned, "main_category", k)


def events_per_day(cleaned: DataFrame) -> DataFrame:
    """Count events per date; dates without events are omitted."""
    return count_events_by(cleaned, "date")


def events_per_hour(cleaned: DataFrame) -> DataFrame:
    """Count events per hour of the day across all dates."""
    return count_events_by(cleaned, "hour_of_day")


def weekday_hour_activity(cleaned: DataFrame) -> DataFrame:
    """Count events, purchases and users for all 168 hours of the week, with average events per observed date."""
    hour_keys = ["weekday", "hour_of_day"]
    # Grouping sets provide distinct users per hour and distinct dates per weekday in a single pass.
    partial_counts = (
        cleaned.withColumn("weekday", F.weekday("date"))
        .groupingSets(
            [[*hour_keys, "user_id"], ["weekday", "date"]],
            *hour_keys,
            "user_id",
            "date",
        )
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_event_type(PURCHASE)).alias("purchases"),
        )
    )
    hour_spine = cleaned.sparkSession.range(0, 7, 1, 1).select(
        F.col("id").cast("int").alias("weekday"),
        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"),
    )
    hourly_counts = (
        partial_counts.unionByName(hour_spine, allowMissingColumns=True)
        .groupBy(*hour_keys)
        .agg(
            *sum_columns("events", "purchases"),
            F.count("user_id").alias("users"),
            F.count("date").alias("dates"),
        )
        .withColumn("dates", F.sum("dates").over(Window.partitionBy("weekday")))
        .filter(F.col("hour_of_day").isNotNull())
        .fillna(0, ["events", "purchases"])
    )
    return hourly_counts.select(
        weekday_name(F.col("weekday")).alias("day_of_week"),
        "hour_of_day",
        "events",
        "purchases",
        "users",
        F.try_divide("events", "dates").alias("events_per_date"),
    )


def active_users(
    silver: DataFrame, window_sizes: tuple[int, ...] = (1, 7, 30)
) -> DataFrame:
    """Count new users, and exact distinct users over trailing ``window_sizes`` in days, for each active date.

    On any date, a user is counted through their most recent active day, so each active day is valid until
    the user's next one. This allows active days to be pre-aggregated by that gap before they are
    exploded over the following dates. Per-user rows are never exploded.
    """
    max_window_size = max(window_sizes)
    user_window = Window.partitionBy("user_id").orderBy("event_date")
    gap_days = F.datediff(F.lead("event_date").over(user_window), "event_date")
    user_days = silver.select("user_id", "event_date").distinct()
    active_days = user_days.select(
        "event_date",
        F.least(gap_days, F.lit(max_window_size)).alias("stands_for"),
        F.lag("event_date").over(user_window).isNull().alias("is_first"),
    )
    counts = active_days.groupBy(*active_days.columns).count()
    exploded = counts.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.col("stands_for") - 1))
    )
    age, user_count = F.col("age"), F.col("count")
    per_date = exploded.groupBy(F.date_add("event_date", age).alias("event_date")).agg(
        *[
            F.sum(F.when(age < days, user_count)).alias(f"users_{days}d")
            for days in window_sizes
        ],
        F.sum(F.when((age == 0) & F.col("is_first"), user_count).otherwise(0)).alias(
            "new_users"
        ),
        F.bool_or(age == 0).alias("has_events"),
    )
    return per_date.filter("has_events").drop("has_events")


def daily_category_traffic(cleaned: DataFrame) -> DataFrame:
    """Count events per top-level category and date."""
    return count_events_by(cleaned, "main_category", "date").withColumnRenamed(
        "date", "event_date"
    )


def traffic_spikes(
    cleaned: DataFrame, lookback_days: int = 14, min_days: int = 7, factor: float = 2.0
) -> DataFrame:
    """Flag spikes by comparing each category's daily events with the rolling median of its preceding active days.

    A day is a spike if it reaches ``factor`` times that baseline, which requires ``min_days`` active days in the window.
    """
    lookback_window = (
        Window.partitionBy("main_category")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(-lookback_days, -1)
    )
    counts = F.col("recent")
    num_days = F.size("recent")
    median = (
        F.get(counts, F.shiftright(num_days - 1, 1))
        + F.get(counts, F.shiftright(num_days, 1))
    ) / 2
    return (
        daily_category_traffic(cleaned)
        .withColumn(
            "recent", F.sort_array(F.collect_list("events").over(lookback_window))
        )
        .withColumn("baseline", F.when(num_days >= min_days, median))
        .withColumn(
            "spike", (F.col("events") >= factor * F.col("baseline")).eqNullSafe(True)
        )
        .drop("recent")
    )

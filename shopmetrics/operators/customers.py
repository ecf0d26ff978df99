"""Customer cohort analysis and value segmentation."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.events import (
    UNKNOWN,
    is_sale,
    funnel_step_counts,
    sum_columns,
    round_to_cents,
)
from shopmetrics.functions.times import week_start, weeks_between
from shopmetrics.operators.cleaning import drop_missing_keys
from shopmetrics.operators.joins import join_summary, null_safe_join
from shopmetrics.operators.ordering import with_running_totals
from shopmetrics.workspace import checkpoint

_COHORT_WEEK_KEYS = ["cohort_week", "week_offset"]


def cohort_retention(silver: DataFrame) -> DataFrame:
    """Compute weekly active users and retention for cohorts defined by each user's first active week."""
    user_weeks = silver.select(
        "user_id", week_start(F.col("event_date")).alias("week")
    ).distinct()
    active_counts = (
        _with_cohort(user_weeks)
        .groupBy(*_COHORT_WEEK_KEYS)
        .agg(F.count("*").alias("active_users"))
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return active_counts.select(
        *_COHORT_WEEK_KEYS,
        cohort_size.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_size).alias("retention"),
    )


def cohort_lifetime_value(cleaned: DataFrame) -> DataFrame:
    """Compute weekly revenue and cumulative revenue per buyer for cohorts defined by first purchase week.

    Every cohort extends to the week of the latest sale overall, including weeks without sales.
    """
    buyer_weeks = (
        _filter_sales(cleaned)
        .groupBy("user_id", week_start(F.col("date")).alias("week"))
        .agg(F.sum("price").alias("revenue"))
    )
    weekly = checkpoint(
        _with_cohort(buyer_weeks)
        .groupBy(*_COHORT_WEEK_KEYS, "week")
        .agg(*sum_columns("revenue"), F.count("*").alias("buyers"))
    )
    cohorts = join_summary(
        weekly.filter(F.col("week_offset") == 0),
        weekly.agg(F.max("week").alias("latest")),
    )
    offsets = F.sequence(F.lit(0), weeks_between(F.col("cohort_week"), F.col("latest")))
    gap_filled = (
        cohorts.select(
            "cohort_week",
            F.explode(offsets).alias("week_offset"),
            F.col("buyers").alias("cohort_buyers"),
        )
        .join(weekly.select(*_COHORT_WEEK_KEYS, "revenue"), _COHORT_WEEK_KEYS, "left")
        .withColumn("revenue", F.zeroifnull("revenue"))
    )
    cumulative_revenue = F.sum("revenue").over(
        Window.partitionBy("cohort_week").orderBy("week_offset")
    )
    return gap_filled.withColumn(
        "lifetime_value", cumulative_revenue / F.col("cohort_buyers")
    )


def repeat_purchase_curve(cleaned: DataFrame, as_of: date) -> DataFrame:
    """Estimate the share of buyers who purchase on a second date within ``days`` days of their first.

    Recent buyers have had less time to return, so the Kaplan-Meier estimate right-censors them: each counts as
    ``waiting`` only for the days observed before ``as_of``. There is one row per ``days`` value with a repeat purchase.
    """
    user_window = Window.partitionBy("user_id").orderBy("date")
    next_purchase_date = F.lead("date").over(user_window)
    purchase_dates = (
        _filter_sales(cleaned)
        .filter(F.col("date") < as_of)
        .select("user_id", "date")
        .distinct()
    )
    durations = purchase_dates.select(
        (F.row_number().over(user_window) == 1).alias("is_first"),
        F.datediff(
            F.coalesce(next_purchase_date, F.lit(as_of - timedelta(days=1))), "date"
        ).alias("days"),
        next_purchase_date.isNotNull().alias("has_returned"),
    )
    duration_counts = (
        durations.filter("is_first")
        .groupBy("days")
        .agg(F.count("*").alias("buyers"), F.count_if("has_returned").alias("returned"))
    )
    survival_probability = F.product(1 - F.col("returned") / F.col("waiting")).over(
        Window.orderBy("days")
    )
    return (
        duration_counts.withColumn(
            "waiting", F.sum("buyers").over(Window.orderBy(F.desc("days")))
        )
        .select(
            "days",
            "waiting",
            "returned",
            (1 - survival_probability).alias("returned_share"),
        )
        .filter(F.col("returned") > 0)
    )


def rfm_metrics(cleaned: DataFrame, as_of: date) -> DataFrame:
    """Compute each buyer's days since last sale, sessions with a sale and total spend, from sales before ``as_of``."""
    return (
        _filter_sales(cleaned)
        .filter(F.col("date") < as_of)
        .groupBy("user_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("date")).alias("recency_days"),
            F.count_distinct("user_session").alias("frequency"),
            round_to_cents(F.sum("price")).alias("monetary"),
        )
    )


def rfm_segments(cleaned: DataFrame, as_of: date, levels: int = 5) -> DataFrame:
    """Score each buyer's recency, frequency and spend by the share of buyers who rank strictly lower.

    Scores range from 1 to ``levels``, ties get the same score, and ``segment`` concatenates the three scores.
    """
    ranking_exprs = {
        "r_score": -F.col("recency_days").cast("double"),
        "f_score": F.col("frequency").cast("double"),
        "m_score": F.col("monetary"),
    }
    buyers = checkpoint(rfm_metrics(cleaned, as_of))
    unpivoted = buyers.withColumns(ranking_exprs).unpivot(
        buyers.columns, list(ranking_exprs), "measure", "merit"
    )
    counts = unpivoted.groupBy("measure", "merit").count()
    score_lookup = with_running_totals(
        counts, ["merit"], {"buyers": F.col("count")}, by=["measure"]
    ).select(
        "measure",
        "merit",
        (1 + F.floor(levels * F.col("buyers_before") / F.col("buyers_total")))
        .cast("int")
        .alias("score"),
    )
    return (
        null_safe_join(unpivoted, score_lookup, ["measure", "merit"])
        .groupBy(*buyers.columns)
        .agg(
            *[
                F.max(F.when(F.col("measure") == name, F.col("score"))).alias(name)
                for name in ranking_exprs
            ]
        )
        .withColumn(
            "segment", F.concat(*[F.col(name).cast("string") for name in ranking_exprs])
        )
    )


def daily_order_summary(cleaned: DataFrame) -> DataFrame:
    """Aggregate orders, items, buyers and revenue per date, along with first-time buyers and their revenue.

    An order is one user's sales in one session, dated by its first sale. The per-user window stays small,
    as it holds at most one row per date.
    """
    orders = (
        _filter_sales(cleaned)
        .groupBy("user_id", "user_session")
        .agg(
            F.min("date").alias("order_date"),
            F.count("*").alias("items"),
            F.sum("price").alias("revenue"),
        )
    )
    buyer_days = orders.groupBy("user_id", "order_date").agg(
        F.count("*").alias("orders"), *sum_columns("items", "revenue")
    )
    is_first_order_date = F.col("order_date") == F.min("order_date").over(
        Window.partitionBy("user_id")
    )
    return (
        buyer_days.withColumn("is_first", is_first_order_date)
        .groupBy("order_date")
        .agg(
            *sum_columns("orders", "items"),
            F.count("*").alias("buyers"),
            *sum_columns("revenue"),
            (F.sum("revenue") / F.sum("orders")).alias("average_order_value"),
            F.count_if("is_first").alias("new_buyers"),
            F.sum(F.when(F.col("is_first"), F.col("revenue")).otherwise(0.0)).alias(
                "new_buyer_revenue"
            ),
        )
    )


def customer_profiles(cleaned: DataFrame) -> DataFrame:
    """Summarise each user's activity period, event counts, spend, and favourite category and brand.

    A favourite is the known value with the most purchases. Ties are broken by most events, then lexicographically.
    """
    partial_aggregates = checkpoint(
        drop_missing_keys(cleaned)
        .groupBy("user_id", "user_session", "date", "main_category", "brand")
        .agg(
            F.min("event_time").alias("first_seen"),
            F.max("event_time").alias("last_seen"),
            F.count("*").alias("events"),
            *funnel_step_counts(),
            F.sum(F.when(is_sale(), F.col("price")).otherwise(0.0)).alias("spend"),
        )
    )
    profiles = partial_aggregates.groupBy("user_id").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.count_distinct("date").cast("int").alias("active_days"),
        F.count_distinct("user_session").alias("sessions"),
        *sum_columns("views", "carts", "purchases", "spend"),
    )
    for column, alias in (
        ("main_category", "favourite_category"),
        ("brand", "favourite_brand"),
    ):
        label_counts = (
            partial_aggregates.filter(F.col(column) != UNKNOWN)
            .groupBy("user_id", column)
            .agg(*sum_columns("purchases", "events"))
        )
        favourite = F.min_by(
            column, F.struct(-F.col("purchases"), -F.col("events"), column)
        )
        profiles = profiles.join(
            label_counts.groupBy("user_id").agg(favourite.alias(alias)),
            "user_id",
            "left",
        )
    return profiles


def _filter_sales(cleaned: DataFrame) -> DataFrame:
    return drop_missing_keys(cleaned.filter(is_sale()))


def _with_cohort(user_weeks: DataFrame) -> DataFrame:
    """Add each user's first week and the offset from it. The per-user window holds at most one row per week."""
    cohorts = user_weeks.withColumn(
        "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
    )
    return cohorts.withColumn(
        "week_offset", weeks_between(F.col("cohort_week"), F.col("week"))
    )

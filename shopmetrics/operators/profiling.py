"""Column profiling, and data quality checks for the raw event log."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructField,
)

from shopmetrics.functions.events import FUNNEL_STEPS, has_positive_price, is_finite
from shopmetrics.functions.times import is_valid_time, parse_date_prefix
from shopmetrics.operators.cleaning import fingerprint, standardise_events
from shopmetrics.operators.ordering import top_k
from shopmetrics.operators.quantiles import (
    quantiles,
    with_cumulative_counts,
    value_counts,
)
from shopmetrics.schemas import EVENT_COLUMNS, LABEL_COLUMNS

PREVIEW_ROWS = 5


def is_missing(field: StructField) -> Column:
    """Check whether a column's value is null or NaN."""
    value = F.col(field.name)
    is_floating = isinstance(field.dataType, DoubleType | FloatType)
    return value.isNull() | F.isnan(value) if is_floating else value.isNull()


def aggregate_per_column(
    df: DataFrame,
    fields: Sequence[StructField],
    build_aggregates: Callable[[StructField], Mapping[str, Column]],
) -> DataFrame:
    """Return one row per field with its ``column_name`` and named aggregates, computed in a single scan."""
    column_stats = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            *[
                aggregate.alias(name)
                for name, aggregate in build_aggregates(field).items()
            ],
        )
        for field in fields
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def table_profile(df: DataFrame) -> DataFrame:
    """Return each column's position, data type and non-missing count, with the table's row count."""
    profile = aggregate_per_column(
        df,
        df.schema.fields,
        lambda field: {
            "position": F.lit(df.columns.index(field.name) + 1),
            "data_type": F.lit(field.dataType.simpleString()),
            "non_null": F.count_if(~is_missing(field)),
            "n_rows": F.count("*"),
        },
    )
    return profile.select("position", "column_name", "data_type", "non_null", "n_rows")


def null_counts(raw: DataFrame) -> DataFrame:
    """Count missing values and rows per column, before and after null handling.

    Null handling drops rows without a session and fills in missing labels.
    """
    has_session = F.col("user_session").isNotNull()
    return aggregate_per_column(
        raw,
        raw.schema.fields,
        lambda field: {
            "nulls": F.count_if(is_missing(field)),
            "nulls_after": F.count_if(
                is_missing(field) & has_session & F.lit(field.name not in LABEL_COLUMNS)
            ),
            "rows": F.count("*"),
            "rows_after": F.count_if(has_session),
        },
    )


def describe_numeric(df: DataFrame) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles of each numeric column's finite values."""
    fields = [field for field in df.schema if isinstance(field.dataType, NumericType)]
    numeric_df = df.select(*[F.col(field.name).cast("double") for field in fields])

    def build_aggregates(field: StructField) -> dict[str, Column]:
        value = F.when(is_finite(field.name), F.col(field.name))
        return {
            "n": F.count(value),
            "mean": F.avg(value),
            "std": F.stddev_samp(value),
            "min": F.min(value),
            "max": F.max(value),
        }

    by = ["column_name"]
    counts = value_counts(
        numeric_df.unpivot([], numeric_df.columns, "column_name", "number"),
        "number",
        by,
    )
    quartiles = quantiles(
        with_cumulative_counts(counts, by), {"p25": 0.25, "p50": 0.5, "p75": 0.75}, by
    )
    summary = aggregate_per_column(numeric_df, fields, build_aggregates).join(
        quartiles, by, "left"
    )
    return summary.select(
        "column_name", "n", "mean", "std", "min", "p25", "p50", "p75", "max"
    )


def describe_categorical(df: DataFrame) -> DataFrame:
    """Compute count, distinct count and mode of each string column; ties are broken by the smallest value."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    counts = (
        df.unpivot([], string_cols, "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .count()
    )
    summary = counts.groupBy("column_name").agg(
        F.sum("count").alias("n"),
        F.count("*").alias("n_unique"),
        F.min(F.struct(-F.col("count"), "value"))["value"].alias("top"),
        F.max("count").alias("freq"),
    )
    columns = df.sparkSession.tvf.explode(F.lit(string_cols)).toDF("column_name")
    return columns.join(summary, "column_name", "left").fillna(0, ["n", "n_unique"])


def preview_rows(
    df: DataFrame, n: int = PREVIEW_ROWS, order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first ``n`` rows with their ``row_no``, sorted by all columns by default, nulls last."""
    return top_k(
        df,
        n,
        [F.asc_nulls_last(name) for name in order_by or df.columns],
        rank="row_no",
    )


def duplicate_count(raw: DataFrame) -> DataFrame:
    """Count the rows checked during deduplication, the duplicates removed, and the events that have duplicates."""
    occurrences = F.col("count")
    events = standardise_events(raw).groupBy(*fingerprint(EVENT_COLUMNS)).count()
    return events.agg(
        F.coalesce(F.sum(occurrences), F.lit(0)).alias("rows_checked"),
        F.coalesce(F.sum(occurrences - 1), F.lit(0)).alias("duplicates"),
        F.count_if(occurrences > 1).alias("repeated_events"),
    )


def row_audit(raw: DataFrame, day: date) -> DataFrame:
    """Reconcile row counts from raw to silver: read, dropped per reason, retained, and retained on ``day``."""
    has_time = F.col("event_date").isNotNull()
    has_user = F.col("user_id").isNotNull()
    return _with_event_date(raw).agg(
        F.count("*").alias("rows_in"),
        F.count_if(~has_time).alias("no_time"),
        F.count_if(has_time & ~has_user).alias("no_user"),
        F.count_if(has_time & has_user).alias("rows_clean"),
        F.count_if(has_user & (F.col("event_date") == day)).alias("rows_on_day"),
    )


def malformed_times(raw: DataFrame) -> DataFrame:
    """Return each non-null but invalid ``event_time`` string with its row count."""
    event_time = F.col("event_time")
    malformed = raw.filter(event_time.isNotNull() & ~is_valid_time(event_time))
    return malformed.groupBy("event_time").agg(F.count("*").alias("n_rows"))


def daily_data_quality(raw: DataFrame) -> DataFrame:
    """Count rows, duplicates and data quality violations per date; rows without a valid time get a null date."""
    violations = {
        "no_user": F.col("user_id").isNull(),
        "no_session": F.col("user_session").isNull(),
        "no_brand": F.col("brand").isNull(),
        "no_category": F.col("category_code").isNull(),
        "bad_price": ~has_positive_price().eqNullSafe(True),
        "other_type": ~F.col("event_type").isin(*FUNNEL_STEPS).eqNullSafe(True),
    }
    occurrences = F.col("count")
    events = (
        _with_event_date(raw)
        .withColumns(violations)
        .groupBy(*fingerprint(EVENT_COLUMNS), "event_date", *violations)
        .count()
    )
    return events.groupBy("event_date").agg(
        F.sum(occurrences).alias("n_rows"),
        F.sum(occurrences - 1).alias("repeats"),
        *[
            F.sum(F.when(F.col(name), occurrences).otherwise(0)).alias(name)
            for name in violations
        ],
    )


def _with_event_date(raw: DataFrame) -> DataFrame:
    event_time = F.col("event_time")
    return raw.withColumn(
        "event_date", F.when(is_valid_time(event_time), parse_date_prefix(event_time))
    )

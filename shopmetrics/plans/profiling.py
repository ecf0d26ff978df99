"""Data profiling and data quality checks for the export."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.operators import profiling
from shopmetrics.plans import inputs
from shopmetrics.plans.inputs import (
    EVENT_COLUMNS_SQL,
    REPORT_DATE,
    SILVER_SQL,
    STANDARDISED_SQL,
    parsed_time_sql,
)
from shopmetrics.schemas import EVENT_COLUMNS


def _union_per_column_sql(template: str, *names: str) -> str:
    """Render a SQL template per column and union the queries; ``filled`` is the column with NaN as null."""
    return "\nUNION ALL\n".join(
        template.format(
            name=name,
            position=EVENT_COLUMNS.index(name) + 1,
            filled=(
                "CASE WHEN NOT isnan(price) THEN price END" if name == "price" else name
            ),
        )
        for name in names
    )


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw column's position, data type and non-null count."""
    return profiling.table_profile(inputs.read_raw(spark, data_dir))


TABLE_PROFILE_SQL = _union_per_column_sql(
    """SELECT {position} AS position, '{name}' AS column_name,
        replace(lower(typeof(min({name}))), 'varchar', 'string') AS data_type,
        count({filled}) AS non_null, count(*) AS n_rows
    FROM shop_events""",
    *EVENT_COLUMNS,
)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per raw column, before and after null handling."""
    return profiling.null_counts(inputs.read_raw(spark, data_dir)).select(
        "column_name", "nulls", "nulls_after"
    )


NULL_COUNTS_SQL = """
WITH treated AS (
    SELECT * REPLACE (coalesce(category_code, 'unknown') AS category_code, coalesce(brand, 'unknown') AS brand)
    FROM shop_events WHERE user_session IS NOT NULL)
""" + _union_per_column_sql(
    """SELECT '{name}' AS column_name, (SELECT count(*) - count({filled}) FROM shop_events) AS nulls,
        (SELECT count(*) - count({filled}) FROM treated) AS nulls_after""",
    *EVENT_COLUMNS,
)


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation, min, max and exact quartiles of each raw numeric column."""
    return profiling.describe_numeric(inputs.read_raw(spark, data_dir))


DESCRIBE_NUMERIC_SQL = _union_per_column_sql(
    """SELECT '{name}' AS column_name, count(x) AS n, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min,
        quantile_cont(x, 0.25) AS p25, quantile_cont(x, 0.5) AS p50, quantile_cont(x, 0.75) AS p75, max(x) AS max
    FROM (SELECT CAST({name} AS DOUBLE) AS x FROM shop_events) WHERE isfinite(x)""",
    *("product_id", "category_id", "price", "user_id"),
)


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, distinct count and mode of each raw string column."""
    return profiling.describe_categorical(inputs.read_raw(spark, data_dir))


DESCRIBE_CATEGORICAL_SQL = _union_per_column_sql(
    """SELECT '{name}' AS column_name, CAST(coalesce(sum(copies), 0) AS BIGINT) AS n, count(*) AS n_unique,
        first({name} ORDER BY copies DESC, {name}) AS top, max(copies) AS freq
    FROM (SELECT {name}, count(*) AS copies FROM shop_events WHERE {name} IS NOT NULL GROUP BY ALL)""",
    *("event_time", "event_type", "category_code", "brand", "user_session"),
)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate rows that cleaning would remove."""
    return profiling.duplicate_count(inputs.read_raw(spark, data_dir))


DUPLICATE_COUNT_SQL = f"""
SELECT CAST(coalesce(sum(copies), 0) AS BIGINT) AS rows_checked,
    CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS duplicates, count(*) FILTER (copies > 1) AS repeated_events
FROM (SELECT *, count(*) AS copies FROM {STANDARDISED_SQL} GROUP BY ALL)"""


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five silver events, ordered by all event columns."""
    return profiling.preview_rows(
        inputs.read_silver(spark, data_dir).select(*EVENT_COLUMNS)
    )


PREVIEW_ROWS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY {EVENT_COLUMNS_SQL}) AS INTEGER) AS row_no, {EVENT_COLUMNS_SQL}
FROM {SILVER_SQL} QUALIFY row_no <= 5"""


def row_audit(spark: SparkSession, data_dir: str, day: date = REPORT_DATE) -> DataFrame:
    """Count rows before cleaning, after cleaning and on ``day``, along with dropped rows by reason."""
    return profiling.row_audit(inputs.read_raw(spark, data_dir), day)


ROW_AUDIT_SQL = f"""
SELECT count(*) AS rows_in, count(*) FILTER (instant IS NULL) AS no_time,
    count(instant) FILTER (user_id IS NULL) AS no_user, count(instant) FILTER (user_id IS NOT NULL) AS rows_clean,
    count(user_id) FILTER (CAST(instant AS DATE) = DATE '{REPORT_DATE}') AS rows_on_day
FROM (SELECT {parsed_time_sql()} AS instant, user_id FROM shop_events)"""


def daily_data_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicates, missing values, invalid prices and unexpected event types in the raw data per date."""
    return profiling.daily_data_quality(inputs.read_raw(spark, data_dir))


DAILY_DATA_QUALITY_SQL = f"""
SELECT CAST({parsed_time_sql()} AS DATE) AS event_date, count(*) AS n_rows,
    count(*) - count(DISTINCT ({EVENT_COLUMNS_SQL})) AS repeats,
    count(*) - count(user_id) AS no_user, count(*) - count(user_session) AS no_session,
    count(*) - count(brand) AS no_brand, count(*) - count(category_code) AS no_category,
    count(*) - count(*) FILTER (isfinite(price) AND price > 0) AS bad_price,
    count(*) - count(*) FILTER (event_type IN ('view', 'cart', 'purchase')) AS other_type
FROM shop_events GROUP BY 1"""

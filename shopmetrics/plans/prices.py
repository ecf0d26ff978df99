"""Price distribution statistics for the cleaned events."""

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.operators import prices
from shopmetrics.plans import inputs
from shopmetrics.plans.inputs import CLEANED_SQL, EVENT_COLUMNS_SQL
from shopmetrics.schemas import EVENT_COLUMNS

_PRICED_SQL = f"(SELECT * FROM {CLEANED_SQL} WHERE isfinite(price))"


def _quantile_sql(quantile: float) -> str:
    """Build a SQL aggregate for a price quantile that stays exact when interpolating between equal values."""
    position = f"CAST({quantile} AS DOUBLE) * (count(*) - 1)"
    lower, upper = (
        f"list(price ORDER BY price)[1 + CAST({func}({position}) AS BIGINT)]"
        for func in ("floor", "ceil")
    )
    return f"{lower} + ({upper} - {lower}) * ({position} - floor({position}))"


def _box_stats_sql(events: str, group_key: str) -> str:
    return f"""
    WITH prices AS (SELECT {group_key} AS main_category, price FROM {events}),
    boxes AS (
        SELECT main_category, {_quantile_sql(0.25)} AS q1, {_quantile_sql(0.5)} AS median, {_quantile_sql(0.75)} AS q3
        FROM prices GROUP BY main_category)
    SELECT main_category, count(*) AS n, q1, median, q3,
        least(q1, min(price) FILTER (price >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
        greatest(q3, max(price) FILTER (price <= q3 + 1.5 * (q3 - q1))) AS whisker_high,
        count(*) FILTER (price < q1 - 1.5 * (q3 - q1) OR price > q3 + 1.5 * (q3 - q1)) AS outliers
    FROM prices JOIN boxes USING (main_category) GROUP BY main_category, q1, median, q3"""


def price_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 0.99 quantile of prices."""
    return prices.price_quantile(inputs.read_cleaned(spark, data_dir, "price"))


PRICE_QUANTILE_SQL = f"SELECT quantile_cont(price, 0.99) AS cutoff FROM {_PRICED_SQL}"


def trim_above_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events priced strictly below the 0.99 quantile."""
    return prices.filter_below_cutoff(
        inputs.read_cleaned(spark, data_dir).select(*EVENT_COLUMNS),
        price_quantile(spark, data_dir),
    )


TRIM_ABOVE_QUANTILE_SQL = f"""
SELECT {EVENT_COLUMNS_SQL} FROM {_PRICED_SQL} WHERE price < (SELECT {_quantile_sql(0.99)} FROM {_PRICED_SQL})"""


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a price histogram with 50 equal-width bins."""
    return prices.price_histogram(inputs.read_cleaned(spark, data_dir, "price"))


PRICE_HISTOGRAM_SQL = f"""
WITH prices AS (
    SELECT price, lowest - pad AS low, highest + pad AS high
    FROM (
        SELECT price, min(price) OVER () AS lowest, max(price) OVER () AS highest,
            CASE WHEN lowest = highest THEN 0.5 ELSE 0 END AS pad
        FROM {_PRICED_SQL})),
bins AS (SELECT CAST(unnest(range(50)) AS INTEGER) AS bin, * FROM (SELECT DISTINCT low, high FROM prices)),
filled AS (SELECT least(floor((price - low) * 50 / (high - low)), 49) AS bin, count(*) AS events FROM prices GROUP BY 1)
SELECT bins.bin, low + bins.bin * (high - low) / 50 AS lower_edge,
    low + (bins.bin + 1) * (high - low) / 50 AS upper_edge, coalesce(events, 0) AS events
FROM bins LEFT JOIN filled ON bins.bin = filled.bin"""


def price_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate to overlay on the price histogram."""
    return prices.price_density(inputs.read_cleaned(spark, data_dir, "price"))


PRICE_DENSITY_SQL = f"""
WITH sample AS (
    SELECT list(price) AS prices, count(*) AS n, min(price) AS low, max(price) AS high,
        stddev_samp(price) * pow(count(*), -0.2) AS h
    FROM {_PRICED_SQL} HAVING min(price) < max(price)),
curve AS (
    SELECT *, low + point * (high - low) / 199 AS price,
        list_sum([exp(-pow((price - x) / h, 2) / 2) FOR x IN prices]) / (n * h * sqrt(2 * pi())) AS estimate
    FROM (SELECT *, CAST(unnest(range(200)) AS INTEGER) AS point FROM sample))
SELECT point, price, CASE WHEN estimate < 1e-250 THEN 0 ELSE estimate END AS density,
    density * n * (high - low) / 50 AS scaled
FROM curve"""


def price_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for prices after trimming the top one percent."""
    return prices.price_box_stats(inputs.read_cleaned(spark, data_dir, "price"))


PRICE_BOX_STATS_SQL = f"SELECT * EXCLUDE (main_category, n) FROM ({_box_stats_sql(f'({TRIM_ABOVE_QUANTILE_SQL})', '1')})"


def price_box_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for prices in each top-level category."""
    return prices.price_box_by_category(
        inputs.read_cleaned(spark, data_dir, "main_category", "price")
    )


PRICE_BOX_BY_CATEGORY_SQL = _box_stats_sql(_PRICED_SQL, "main_category")

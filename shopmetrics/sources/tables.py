"""The shop's input tables."""

from pyspark.sql import DataFrame, SparkSession

from shopmetrics import schemas

INPUT_TABLES = {
    "shop_events": schemas.RAW_EVENTS,
    "late_events": schemas.LATE_EVENTS,
    "landing_lines": schemas.LANDING_LINES,
    "run_requests": schemas.RUN_REQUESTS,
    "chat_statements": schemas.CHAT_STATEMENTS,
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(data_dir, name))

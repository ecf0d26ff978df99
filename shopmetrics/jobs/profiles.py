"""Build the customer profile table used for campaign targeting."""

from pyspark.sql import DataFrame

from shopmetrics.operators.customers import customer_profiles
from shopmetrics.sources.parquet import parquet_overwrite, parquet_scan


def replace_customer_profiles(cleaned_df: DataFrame, path: str) -> DataFrame:
    """Overwrite the customer table at ``path`` with profiles built from cleaned events, and return the table."""
    profiles_df = customer_profiles(cleaned_df)
    parquet_overwrite(profiles_df, path)
    return parquet_scan(cleaned_df.sparkSession, path, profiles_df.schema)

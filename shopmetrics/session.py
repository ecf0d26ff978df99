"""Create and configure Spark sessions for the jobs.

Results never depend on these settings: the library works in any session, regardless of its time zone.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_JOB_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The default INT96 encoding has no statistics, which prevents row group pruning on timestamp filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session for a job. The master and resources are configured through ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_JOB_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def is_conf_set(spark: SparkSession, key: str) -> bool:
    """Return whether a config key is explicitly set rather than left at Spark's default."""
    return spark.conf.get(key, None) is not None


def isolated_session(
    spark: SparkSession, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a session with the same SQL config plus ``settings``, but its own temporary views and functions."""
    session = spark.newSession()
    inherited = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key)
    }
    for key, value in {**inherited, **(settings or {})}.items():
        session.conf.set(key, value)
    return session


@contextmanager
def temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

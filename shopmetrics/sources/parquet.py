"""Parquet storage for the silver and gold layers and for snapshots."""

import re
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmetrics import schemas
from shopmetrics.functions.times import event_date, is_in_dates, midnight
from shopmetrics.literals import literal_table
from shopmetrics.session import is_conf_set, temporary_settings
from shopmetrics.sources import files

# A task keeps one file open per output partition, and falls back to sorting only if it exceeds this limit.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}


def parquet_scan(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table, discovering partition columns from its directory names."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(path)


def parquet_scan_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if it does not exist yet."""
    if not files.exists(spark, path):
        return literal_table(spark, [], schema)
    return parquet_scan(spark, path, schema).select(*schema.names)


def compressed_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for large Parquet tables that uses Zstandard unless the session configures a codec."""
    if is_conf_set(df.sparkSession, "spark.sql.parquet.compression.codec"):
        return df.write
    return df.write.option("compression", "zstd")


def parquet_overwrite(df: DataFrame, path: str) -> None:
    """Overwrite an unpartitioned Parquet table."""
    _validate_overwrite_target(df.sparkSession, path)
    df.write.mode("overwrite").parquet(path)


def parquet_write_partitioned(df: DataFrame, path: str, partition_column: str) -> None:
    """Write a new table partitioned by a low-cardinality column, without shuffling or sorting."""
    with temporary_settings(df.sparkSession, _CONCURRENT_WRITER_SETTINGS):
        compressed_writer(df).partitionBy(partition_column).parquet(path)


def parquet_snapshot(df: DataFrame, prefix: str) -> tuple[str, int]:
    """Save a DataFrame as ``<prefix>-cleaned-<row count>.parquet`` and return the path and row count.

    The DataFrame is computed only once: it is written to a staging path, counted from the Parquet
    footers and then renamed.
    """
    spark = df.sparkSession
    staging = files.ManagedFolders(spark)
    staging_path = f"{staging.create(f'{prefix}-writing-{uuid.uuid4().hex}')}/rows"
    try:
        df.write.parquet(staging_path)
        staged_df = parquet_scan(spark, staging_path, df.schema)
        row_count = staged_df.count()
        path = f"{prefix}-cleaned-{row_count}.parquet"
        if files.exists(spark, path):
            parquet_overwrite(staged_df, path)
        else:
            files.rename(spark, staging_path, path)
    finally:
        staging.discard()
    return path, row_count


def is_snapshot(path: str) -> bool:
    """Return whether a path matches the naming pattern of :func:`parquet_snapshot`."""
    return bool(re.search(r"-cleaned-[0-9]+\.parquet/?$", path))


def distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return a column's distinct non-null dates in ascending order. One row per day is safe to collect."""
    return sorted(day for (day,) in df.select(column).dropna().distinct().collect())


@dataclass(frozen=True)
class DatedTable:
    """A Parquet table partitioned by date, so that jobs access only the partitions they need."""

    spark: SparkSession
    path: str
    schema: StructType
    date_column: str

    def dates(self) -> list[date]:
        """The dates that have a folder, ascending; none if the table does not exist yet."""
        prefix = f"{self.date_column}="
        names = files.list_entries(self.spark, self.path)
        return [
            date.fromisoformat(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        ]

    def require(self) -> "DatedTable":
        """Validate that the table exists and return it, so that a mistyped path is not read as an empty table."""
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(f"There is no table at {self.path}.")
        if not self.dates() and files.list_entries(self.spark, self.path):
            raise ValueError(
                f"The table at {self.path} is not partitioned by {self.date_column}."
            )
        return self

    def read(self) -> DataFrame:
        """All rows; none if the table does not exist yet."""
        return parquet_scan_or_empty(self.spark, self.path, self.schema)

    def read_dates(self, dates: Iterable[date]) -> DataFrame:
        """Read the given date partitions without listing the files of other partitions."""
        selected_dates = sorted(set(dates).intersection(self.dates()))
        if not selected_dates:
            return self._no_rows()
        if self._is_fed_by_stream():
            return self.read().filter(F.col(self.date_column).isin(selected_dates))
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, selected_dates)).select(
            *self.schema.names
        )

    def overwrite(self, df: DataFrame, observation: Observation | None = None) -> None:
        """Overwrite the whole table. ``observation`` records the row count as ``rows``, avoiding a second scan."""
        self._refuse_if_fed_by_stream()
        _validate_overwrite_target(self.spark, self.path, f"{self.date_column}=")
        rebalanced_df = self.by_date(df)
        if observation:
            # Observe after the last shuffle for an exact count: Spark counts each result task once, even if retried.
            rebalanced_df = rebalanced_df.observe(
                observation, F.count("*").alias("rows")
            )
        writer = self._writer(rebalanced_df, rebalance=False)
        writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.path
        )

    def append(self, df: DataFrame) -> None:
        """Append rows without modifying existing files."""
        self._refuse_if_fed_by_stream()
        self._writer(df).mode("append").parquet(self.path)

    def replace_dates(
        self, df: DataFrame, dates: Iterable[date], rebalance: bool = True
    ) -> None:
        """Overwrite the partitions for ``dates`` with ``df``, preserving all other partitions.

        Dynamic partition overwrite skips partitions with no new rows. These are detected by checking whether an
        old file still exists, and overwritten with an empty DataFrame. If ``df`` is already clustered by date,
        disable ``rebalance`` to avoid both the shuffle and the sort.
        """
        self._refuse_if_fed_by_stream()
        partition_dirs = [
            self._folder(day) for day in set(dates).intersection(self.dates())
        ]
        old_files = {
            partition_dir: files.find_any_file(self.spark, partition_dir)
            for partition_dir in partition_dirs
        }
        writer = (
            self._writer(df, rebalance)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        with temporary_settings(
            df.sparkSession, {} if rebalance else _CONCURRENT_WRITER_SETTINGS
        ):
            writer.parquet(self.path)
        for partition_dir, old_file in old_files.items():
            if old_file and files.exists(self.spark, old_file):
                parquet_overwrite(self._no_rows().drop(self.date_column), partition_dir)

    def by_date(self, df: DataFrame) -> DataFrame:
        """Rebalance by date for writing: large partitions are split across tasks, and small ones get a single file."""
        return df.hint("rebalance", self.date_column)

    def _writer(self, df: DataFrame, rebalance: bool = True) -> DataFrameWriter:
        return compressed_writer(self.by_date(df) if rebalance else df).partitionBy(
            self.date_column
        )

    def _folder(self, day: date) -> str:
        return f"{self.path}/{self.date_column}={day.isoformat()}"

    def _no_rows(self) -> DataFrame:
        return literal_table(self.spark, [], self.schema)

    def _is_fed_by_stream(self) -> bool:
        # A streaming file sink records committed files in a metadata log, and only those are part of the table.
        return files.exists(self.spark, f"{self.path}/_spark_metadata")

    def _refuse_if_fed_by_stream(self) -> None:
        if self._is_fed_by_stream():
            raise ValueError(
                f"A stream writes to {self.path}; its readers would not see a batch write."
            )


def silver_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the silver table at ``path``, partitioned by event date."""
    return DatedTable(spark, path, schemas.SILVER, "event_date")


def read_silver(
    spark: SparkSession, path: str, dates: Sequence[date] | None = None
) -> DataFrame:
    """Read silver from a date-partitioned or unpartitioned nine-column table, optionally filtered to ``dates``."""
    table = silver_table(spark, path)
    if table.dates() or not files.list_entries(spark, path):
        return (
            table.require().read()
            if dates is None
            else table.require().read_dates(dates)
        )
    if dict(spark.read.parquet(path).dtypes).get("event_time") != "timestamp":
        raise ValueError(
            f"The table at {path} is not silver: its event_time is not an instant."
        )
    ts = F.col("event_time")
    events_df = table.read().withColumn(table.date_column, event_date(ts))
    if dates is None:
        return events_df
    # Range predicates on the stored column are pushed down, letting the scan skip row groups.
    first = min(dates, default=date.max)
    last = max(dates, default=date.min)
    return events_df.filter(
        (ts >= midnight(first))
        & (ts < midnight(last, 1))
        & is_in_dates(table.date_column, dates)
    )


def gold_table(spark: SparkSession, path: str) -> DatedTable:
    """Return the gold table at ``path``, partitioned by processing date."""
    return DatedTable(spark, path, schemas.GOLD, "processing_date")


def _validate_overwrite_target(
    spark: SparkSession, path: str, *partition_prefixes: str
) -> None:
    """Reject a target containing unrelated files, which Spark would delete when overwriting a mistyped path."""
    for name in files.list_entries(spark, path):
        if not name.startswith(("part-", *partition_prefixes)):
            raise ValueError(
                f"{path} was not replaced: {name} is no part of a table that this job writes."
            )

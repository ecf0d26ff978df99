"""Helpers for streaming from a Parquet input directory and running checkpointed queries."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from shopmetrics.session import is_local, is_conf_set, temporary_settings
from shopmetrics.sources import files

# Without a watermark, state outgrows the heap, so use RocksDB unless the session overrides it.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the number of state rows costs a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamConfig:
    """Checkpoint location and trigger interval for a streaming query.

    With an interval such as ``"1 minute"``, the query runs until stopped. Without one, it processes all
    available data and returns. A checkpoint is tied to one output table; replace both or neither.
    """

    checkpoint_path: str
    every: str | None = None

    def has_committed(self, spark: SparkSession, batch_id: int) -> bool:
        """Return whether a batch is committed in the checkpoint, meaning it will never be replayed."""
        return files.exists(spark, f"{self.checkpoint_path}/commits/{batch_id}")


def parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream rows from the Parquet files that arrive in a directory or its subdirectories."""
    # By default, Spark ignores files modified more than a week before the newest one.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup="true", maxFileAge="36500d"
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(input_dir)


def run_stream(
    spark: SparkSession, writer: DataStreamWriter, run: StreamConfig
) -> None:
    """Start a streaming query from its checkpoint and block until it terminates."""
    settings = dict(_STATE_STORE_SETTINGS)
    if is_local(spark):
        # Each shuffle partition gets its own state store, and adaptive query execution cannot coalesce them.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    writer = (
        writer.trigger(processingTime=run.every)
        if run.every
        else writer.trigger(availableNow=True)
    )
    with temporary_settings(
        spark,
        {key: value for key, value in settings.items() if not is_conf_set(spark, key)},
    ):
        query = writer.option("checkpointLocation", run.checkpoint_path).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Exactly-once merging of micro-batches into a date-partitioned Parquet table."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from shopmetrics.operators.joins import broadcast_if_small, null_safe_join
from shopmetrics.sources import files
from shopmetrics.sources.parquet import (
    DatedTable,
    distinct_dates,
    parquet_overwrite,
    parquet_scan,
)
from shopmetrics.streaming.runner import StreamConfig, run_stream


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch and the date partitions it affects. A replayed batch has the same number and rows."""

    number: int
    rows: DataFrame
    dates: list[date]

    def split(self, df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows that match the batch on ``keys`` and rows that do not, using null-safe equality.

        Unless the batch is very large, its keys are broadcast to avoid shuffling ``df``.
        """
        batch_keys_df = broadcast_if_small(self.rows.select(*keys))
        return null_safe_join(df, batch_keys_df, keys, "semi"), null_safe_join(
            df, batch_keys_df, keys, "anti"
        )


def merge_stream(
    updates_df: DataFrame,
    table: DatedTable,
    merge: Callable[[DataFrame, MicroBatch], tuple[DataFrame, DataFrame]],
    run: StreamConfig,
    reduce_batch: Callable[[DataFrame], DataFrame] | None = None,
    touched_dates: Callable[[DataFrame], list[date]] | None = None,
    after_publishing: Callable[[list[date]], None] | None = None,
) -> None:
    """Run a stream in update mode, rewriting only the date partitions affected by each micro-batch.

    ``merge`` receives those partitions' existing rows and the batch (after ``reduce_batch``), and returns the
    upserted rows and the unmatched rows; only the former are shuffled. ``touched_dates`` is required if a row
    can affect partitions other than its own. ``after_publishing`` can be used to refresh downstream tables.

    Overwriting Parquet partitions is not atomic, and a merge must not read its own output. The merged
    partitions are therefore staged in the checkpoint directory first, and a batch replayed after a crash
    publishes the staged copy instead of merging again.
    """
    spark = table.spark
    staging, last_batch_id = files.ManagedFolders(spark), None

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal last_batch_id
        last_batch_id = batch_id
        staging.discard()
        batch_dir = staging.create(f"{run.checkpoint_path}/staged/{batch_id}")
        changes_path, merged_path, marker_path = (
            f"{batch_dir}/{name}" for name in ("changes", "merged", "dates.json")
        )
        # Always materialise the batch, even on replay, because doing so commits the stream's state.
        changes_df = reduce_batch(batch_df) if reduce_batch else batch_df
        parquet_overwrite(changes_df, changes_path)
        if not files.exists(spark, marker_path):
            changes_df = parquet_scan(spark, changes_path, changes_df.schema)
            dates = (
                touched_dates(changes_df)
                if touched_dates
                else distinct_dates(changes_df, table.date_column)
            )
            upserted_df, unmatched_df = merge(
                table.read_dates(dates), MicroBatch(batch_id, changes_df, dates)
            )
            parquet_overwrite(
                unmatched_df.unionByName(table.by_date(upserted_df)), merged_path
            )
            files.write_marker(spark, marker_path, json.dumps(dates, default=str))
        staged_dates = [
            date.fromisoformat(text)
            for text in json.loads(files.read_marker(spark, marker_path))
        ]
        table.replace_dates(
            parquet_scan(spark, merged_path, table.schema),
            staged_dates,
            rebalance=False,
        )
        if after_publishing:
            after_publishing(staged_dates)

    run_stream(
        spark,
        updates_df.writeStream.outputMode("update").foreachBatch(merge_batch),
        run,
    )
    # A stream stopped mid-batch replays that batch on restart, so keep the staged copy until it commits.
    if last_batch_id is not None and run.has_committed(spark, last_batch_id):
        staging.discard()

"""Ranks, row numbers, sequences and running totals that avoid a single-partition sort of the whole table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.operators.joins import null_safe_join
from shopmetrics.workspace import checkpoint

SortOrder = Sequence[Column | str]


def top_k(df: DataFrame, k: int, order_by: SortOrder, rank: str = "rank") -> DataFrame:
    """Return the top ``k`` rows with their rank as the first column. Each task emits only its local top ``k``."""
    top_rows = df.orderBy(*order_by).limit(k)
    return top_rows.select(
        F.row_number().over(Window.orderBy(*order_by)).alias(rank), "*"
    )


def top_k_per_group(
    df: DataFrame, k: int, by: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Return the top ``k`` rows of each group with their ``rank``.

    Spark also applies the row number filter before the shuffle, so each task shuffles at most
    ``k`` rows of a skewed group.
    """
    ranked = df.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return ranked.filter(F.col("rank") <= k)


def with_running_totals(
    df: DataFrame,
    order_by: SortOrder,
    weights: Mapping[str, Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each weight, grouped by the ``by`` columns.

    These sum the weight over all preceding rows and over the whole group, respectively. ``order_by``
    must be unique within a group. Rows are range-partitioned, and each partition's local running
    total is offset by the sum of the preceding partitions.
    """
    partitioned = _partition_by_range(df, [*by, *order_by])
    keys = [*by, "_range"]
    partition_totals = partitioned.groupBy(*keys).agg(
        *[F.sum(weight).alias(name) for name, weight in weights.items()]
    )
    offsets = partition_totals.select(
        *keys,
        *[
            _sum_preceding(F.col(name), by, ["_range"]).alias(f"{name}_before")
            for name in weights
        ],
        *[
            F.sum(name).over(Window.partitionBy(*by)).alias(f"{name}_total")
            for name in weights
        ],
    )
    running_totals = {
        f"{name}_before": F.col(f"{name}_before")
        + _sum_preceding(weight, keys, order_by)
        for name, weight in weights.items()
    }
    return (
        null_safe_join(partitioned, offsets, keys)
        .withColumns(running_totals)
        .drop("_range")
    )


def detect_value_changes(
    df: DataFrame, key: str, order_by: Sequence[str], column: str, slot: Column
) -> DataFrame:
    """Return each key's first row and the rows where ``column`` changes, with its ``previous`` value.

    Input values must be non-null. ``slot`` splits the sort order into contiguous buckets, such as minutes.
    Rows are sorted only within their key and slot, and each slot carries forward the last value of the
    previous one. This spreads a hot key over many tasks.
    """
    slot_window = Window.partitionBy(key, "_slot").orderBy(*order_by)
    full_window = slot_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucketed = df.distinct().withColumn("_slot", slot)
    lagged = bucketed.withColumns(
        {
            "previous": F.lag(column).over(slot_window),
            "_last": F.last(column).over(full_window),
        }
    )
    is_slot_start = F.col("previous").isNull()
    prev_slot_value = F.lag("_last").over(Window.partitionBy(key).orderBy("_slot"))
    combined = lagged.filter(~is_slot_start).union(
        lagged.filter(is_slot_start).withColumn("previous", prev_slot_value)
    )
    return combined.filter(~F.col(column).eqNullSafe(F.col("previous"))).drop(
        "_slot", "_last"
    )


def with_read_order_index(
    df: DataFrame, block_cols: Sequence[str], output_col: str, by: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row index in read order, without sorting the rows.

    ``block_cols`` identify and order the blocks of rows that a single task reads sequentially, such as
    byte ranges of a file. The index restarts for each ``by`` group.
    """
    keys = [*by, *block_cols]
    indexed = checkpoint(df.withColumn("_position", F.monotonically_increasing_id()))
    block_stats = indexed.groupBy(*keys).agg(
        F.count("*").alias("size"), F.min("_position").alias("first")
    )
    offsets = block_stats.select(
        *keys,
        (_sum_preceding(F.col("size"), by, block_cols) - F.col("first")).alias(
            "_shift"
        ),
    )
    row_index = F.col("_position") + F.col("_shift") + 1
    return null_safe_join(indexed, offsets, keys).select(
        *df.columns, row_index.alias(output_col)
    )


def _partition_by_range(df: DataFrame, order_by: SortOrder) -> DataFrame:
    """Range-partition the rows and add the partition ID as ``_range``.

    Partition boundaries are sampled, so the result is checkpointed to keep them stable if a task is recomputed.
    """
    return checkpoint(
        df.repartitionByRange(*order_by).withColumn("_range", F.spark_partition_id())
    )


def _sum_preceding(weight: Column, by: Sequence[str], order_by: SortOrder) -> Column:
    preceding_window = (
        Window.partitionBy(*by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return F.coalesce(F.sum(weight).over(preceding_window), F.lit(0))

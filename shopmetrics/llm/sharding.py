"""Deterministic shuffling into equal-sized shards, using a Feistel permutation of global row numbers.

The permutation is the generalised Feistel network with cycle walking of Black and Rogaway (2002). A row's
shard and slot depend only on its row number, the row count and the seed. Uses only native Spark expressions.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.llm.tables import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    materialise,
)

_FEISTEL_ROUNDS = 8
# Number of low bits in which ``monotonically_increasing_id`` stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def assign_shards(
    df: DataFrame, num_shards: int, seed: int = 0, key: str = "doc_id"
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it; shard sizes differ by at most one row.

    Rows are numbered in ``key`` order, so the result does not depend on the input partitioning. Null keys sort
    first, ties are broken by a content hash, and duplicate rows each get their own position. Identical texts
    are shuffled like any other rows. Empty input returns an empty DataFrame. Existing ``shard`` or ``slot``
    columns are replaced.
    """
    if num_shards < 1:
        raise ValueError(f"There must be at least one shard, got {num_shards}.")
    numbered, row_count = _number_rows(df, key)
    permuted = numbered.withColumn(
        "position", permute_index(F.col("number"), row_count, seed)
    )
    position = F.col("position")
    return restore_passthrough_columns(
        permuted,
        df,
        shard=(position % num_shards).cast("int"),
        slot=_int_div(position, num_shards),
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by shard; reading a shard's files in name order yields its rows in slot order."""
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def permute_index(index: Column, domain_size: int, seed: int) -> Column:
    """Map ``index`` to its position in a seeded permutation of 0 to ``domain_size - 1``."""
    height = math.isqrt(max(domain_size - 1, 0)) + 1
    width = max(-(-domain_size // height), 1)

    def apply_round(value: Column, round_number: Column) -> Column:
        left = _int_div(value, width)
        right = value % width
        round_hash = F.pmod(F.xxhash64(F.lit(seed), round_number, right), F.lit(height))
        return right * height + (left + round_hash) % height

    def encrypt(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), value, apply_round
        )

    def cycle_walk(value: Column, _: Column) -> Column:
        return F.when(value < domain_size, value).otherwise(encrypt(value))

    # The network permutes height * width values, of which fewer than sqrt(domain_size) are out of range.
    # Cycle walking visits each of those at most once, which bounds the number of steps.
    walk_steps = F.array_repeat(F.lit(0), height * width - domain_size)
    encrypted = encrypt(index.cast("long"))
    return F.when(encrypted < domain_size, encrypted).otherwise(
        F.aggregate(walk_steps, encrypted, cycle_walk)
    )


def _number_rows(df: DataFrame, key: str) -> tuple[DataFrame, int]:
    """Return the rows with passthrough aliases and a zero-based global ``number``, along with the row count.

    Rows are numbered within sorted range partitions. These are materialised because range boundaries are sampled
    and must not change on a task retry. The last sort key, the source partition id, lets a heavily duplicated
    row span several partitions and, unlike a running counter, does not depend on row order within a task.
    """
    sort_keys = {
        "key": F.col(key),
        "content": F.xxhash64(F.struct("*").cast("string")),
        "origin": F.spark_partition_id(),
    }
    keyed = df.select(
        *alias_passthrough_columns(df),
        *[column.alias(name) for name, column in sort_keys.items()],
    )
    partitioned = keyed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    indexed = materialise(
        partitioned.withColumn("mark", F.monotonically_increasing_id()).drop(*sort_keys)
    )
    indexed = indexed.withColumn("range", F.shiftright("mark", _ROW_OFFSET_BITS))
    # One row per shuffle partition, so both the window and the broadcast are bounded.
    sizes = indexed.groupBy("range").count()
    offsets = sizes.select(
        "range",
        (F.sum("count").over(Window.orderBy("range")) - F.col("count")).alias("start"),
    )
    row_number = F.col("start") + F.col("mark") % (1 << _ROW_OFFSET_BITS)
    return (
        indexed.join(F.broadcast(offsets), "range").withColumn("number", row_number),
        indexed.count(),
    )


def _int_div(value: Column, divisor: int) -> Column:
    return F.call_function("div", value, F.lit(divisor))

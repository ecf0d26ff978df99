"""Skew-tolerant joins and repartitioning helpers."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.sources.files import estimate_input_bytes

_TILE_SIDE = 256
# Maximum row count for broadcasting a table of keys or ids.
MAX_BROADCAST_ROWS = 500_000
# Target and maximum input file bytes per task. In memory, events are about 20 times larger.
_USUAL_TASK_BYTES = 8 << 20
_MAX_TASK_BYTES = 32 << 20
# Above this partition count, Spark by default buffers a task's rows before the shuffle write.
_UNBUFFERED_PARTITIONS = 200


def null_safe_join(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, so that adaptive query execution (AQE) can split skewed partitions.

    Spark splits a skewed join only if both sides come straight from a shuffle and nothing downstream
    relies on its partitioning. Joining rows to their own aggregate breaks both conditions. A
    null-safe join is keyed differently from any aggregate and gets its own shuffles, so hot keys
    are split. The dimension is still broadcast if its runtime size is small enough.
    """
    aliases = {key: f"_matched_{key}" for key in keys}
    join_conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return facts.join(dimension.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def join_summary(
    rows: DataFrame, summary: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Add the columns of ``summary``, which has one row per group, or a single row if ``by`` is empty."""
    if by:
        return null_safe_join(rows, summary, by)
    scalar_subquery = summary.select(F.struct(*summary.columns)).scalar()
    return rows.withColumn("_summary", scalar_subquery).select(
        *rows.columns, "_summary.*"
    )


def with_group_count(rows: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Add the size of each row's group. A window would process all rows of a hot key in one task."""
    return null_safe_join(rows, rows.groupBy(*keys).agg(F.count("*").alias(name)), keys)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialised table if its row count is small; a larger one is shuffled.

    Spark would otherwise measure this side of the join only after it had begun to shuffle the large side.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def repartition_for_compute(
    rows: DataFrame, *keys: str, groups: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` before compute-heavy work, which AQE would otherwise coalesce into too few tasks.

    ``groups`` is the number of distinct keys, if known; it caps the partition count for low-cardinality keys.
    """
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(
        min(shuffle_partitions, 4 * groups) if groups else shuffle_partitions, *keys
    )


def repartition_by_size(
    rows: DataFrame, *keys: Column | str, weight: int = 1
) -> DataFrame:
    """Repartition by ``keys`` before memory-heavy work, so that more input yields more tasks rather than larger ones.

    AQE can only coalesce partitions, and does so by compressed size, so the partition count is derived from the
    input file size. Small or non-file inputs use the session's settings.
    ``weight`` is the operation's memory use per input byte, relative to deduplicating full event rows.
    """
    spark = rows.sparkSession
    weighted_bytes = weight * estimate_input_bytes(rows)
    required_partitions = max(
        min(math.ceil(weighted_bytes / _USUAL_TASK_BYTES), _UNBUFFERED_PARTITIONS),
        math.ceil(weighted_bytes / _MAX_TASK_BYTES),
    )
    baseline_partitions = min(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return (
        rows.repartition(required_partitions, *keys)
        if required_partitions > baseline_partitions
        else rows.repartition(*keys)
    )


def tiled_join(
    rows: DataFrame, others: DataFrame, keys: Sequence[str], salt_column: str
) -> DataFrame:
    """Inner join two tables on ``keys``, returning each matched pair as the structs ``one`` and ``other``.

    Hashing ``salt_column`` splits a hot key's matches into tiles of about 256 by 256 rows, which are spread over
    the cluster. AQE skew handling cannot do that, as it sees only a join's input. Callers should first filter
    both sides down to the rows that can yield a result.
    """
    tagged_keys = rows.select(*keys, F.lit(0).alias("side")).union(
        others.select(*keys, F.lit(1))
    )
    bucket_counts = [
        F.ceil(F.count_if(F.col("side") == side) / _TILE_SIDE) for side in (0, 1)
    ]
    grid_sizes = (
        tagged_keys.groupBy(*keys)
        .agg(F.array(*bucket_counts).alias("_bands"))
        .filter(F.array_min("_bands") > 0)
    )

    def assign_tiles(df: DataFrame, side: int, alias: str) -> DataFrame:
        def bucket_index(axis: int) -> Column:
            num_buckets = F.col("_bands")[axis]
            return (
                F.pmod(F.xxhash64(salt_column), num_buckets)
                if axis == side
                else F.explode(F.sequence(F.lit(0), num_buckets - 1))
            )

        row_struct = F.struct(*df.columns).alias(alias)
        return null_safe_join(df, grid_sizes, keys).select(
            *keys,
            row_struct,
            bucket_index(0).alias("tile_row"),
            bucket_index(1).alias("tile_column"),
        )

    # Force a sort-merge join: a broadcast would leave all of a key's tiles in the task that produced them.
    matches = assign_tiles(rows, 0, "one").join(
        assign_tiles(others, 1, "other").hint("merge"),
        [*keys, "tile_row", "tile_column"],
    )
    return matches.select("one", "other")

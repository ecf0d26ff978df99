"""Pack token pieces into as few training sequences as possible.

Pieces are hash-partitioned into groups large enough to contain many pieces of every length. Each group is packed
with best-fit decreasing and then improved by the swap search in :mod:`shopmetrics.llm.bins`.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.bins import best_fit_decreasing, improve_by_swaps
from shopmetrics.llm.tables import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    materialise,
)
from shopmetrics.operators.joins import repartition_for_compute, with_group_count

_PIECES_PER_SALT = 256


def pack_pieces(
    pieces: DataFrame, capacity: int = 2048, group_pieces: int = 20_000
) -> DataFrame:
    """Assign a ``sequence_id`` and a contiguous ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    Other columns pass through without being sent to Python; existing ``sequence_id`` and ``offset`` columns are
    replaced. A task packs about ``group_pieces`` rows at a time. Duplicate rows are each packed once, ties are
    broken by id, and empty input gives empty output. Raises ``ValueError`` if a length is null or outside 1 to
    ``capacity``.
    """
    with_row_ids = materialise(
        pieces.select(
            *alias_passthrough_columns(pieces),
            F.monotonically_increasing_id().alias("mark"),
        )
    )
    items = restore_passthrough_columns(
        with_row_ids, pieces, mark=F.col("mark")
    ).select("mark", "doc_id", "piece", "length")
    total_count, valid_count = items.agg(
        F.count("*"), F.count_if(F.col("length").between(1, capacity))
    ).first()
    if valid_count < total_count:
        raise ValueError(
            f"{total_count - valid_count} pieces do not have a length between 1 and {capacity}."
        )

    num_groups = max(1, math.ceil(total_count / group_pieces))
    salt = F.pmod(F.xxhash64("mark"), F.ceil(F.col("copies") / _PIECES_PER_SALT))
    group_id = F.pmod(F.xxhash64("doc_id", "piece", salt), F.lit(num_groups))
    partitioned = repartition_for_compute(
        with_group_count(items, ["doc_id", "piece"], "copies").withColumn(
            "group", group_id
        ),
        "group",
        groups=num_groups,
    )
    assignments = partitioned.groupBy("group").applyInArrow(
        lambda group_table: _pack_group(group_table, capacity),
        "mark long, sequence_id long, offset long",
    )
    return restore_passthrough_columns(
        with_row_ids.join(assignments, "mark"),
        pieces,
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated token ``ids``, ``doc_ids`` and their ``offsets``.

    A trainer needs the offsets to mask attention across document boundaries.
    """
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces)
    boundary_columns = F.col("pieces.doc_id").alias("doc_ids"), F.col(
        "pieces.offset"
    ).alias("offsets")
    return sequences.select("sequence_id", ids.alias("ids"), *boundary_columns)


def _pack_group(group_table: pa.Table, capacity: int) -> pa.Table:
    group_table = group_table.sort_by(
        [(name, "ascending") for name in ("doc_id", "piece", "length")]
    )
    lengths = group_table["length"].to_pylist()
    bins = improve_by_swaps(best_fit_decreasing(lengths, capacity), lengths, capacity)
    sequence_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    for sequence_id, items in enumerate(bins, group_table["group"][0].as_py() << 32):
        offset = 0
        for item in items:
            sequence_ids[item], offsets[item] = sequence_id, offset
            offset += lengths[item]
    return pa.table(
        {"mark": group_table["mark"], "sequence_id": sequence_ids, "offset": offsets}
    )

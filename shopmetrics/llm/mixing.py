"""Mix sources to target weights by Poisson resampling, using only Spark expressions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopmetrics.llm.tables import (
    restore_passthrough_columns,
    alias_passthrough_columns,
    materialise,
    text_or_empty,
)
from shopmetrics.operators.joins import (
    join_summary,
    broadcast_if_small,
    null_safe_join,
    repartition_for_compute,
)

_COPIES_PER_BLOCK = 256
# Beyond this many standard deviations from the mean, probabilities are below the resolution of a 53-bit draw.
_TAIL_DEVIATIONS = 10

Weights = Mapping[str | None, float]


def source_rates(
    documents: DataFrame,
    weights: Weights | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Return each ``source`` with its ``size``, ``target_share`` of the mixture and required sampling ``rate``.

    A document's size is its UTF-8 byte length plus one for the separator. ``weights`` need not sum to 1; unlisted
    sources get 0, and weights for sources without documents are ignored. Without ``weights``, shares are
    proportional to ``size ** (1 / temperature)``, which downweights large sources. The expected size of the
    mixture is ``epochs`` times the input size.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(not weight >= 0 for weight in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and epochs and weights must not be negative."
        )
    source, size = F.col("source"), F.col("size")
    sizes = materialise(
        documents.groupBy("source").agg(
            F.sum(F.octet_length(text_or_empty()) + 1).alias("size")
        )
    )
    if weights is None:
        weight = F.pow(size, 1 / temperature)
    else:
        weight_cases = [
            F.when(source.eqNullSafe(name), float(value))
            for name, value in weights.items()
        ]
        weight = F.coalesce(*weight_cases, F.lit(0.0))
    totals = sizes.agg(F.sum(weight).alias("all_weight"), F.sum(size).alias("all_size"))
    share = F.coalesce(F.try_divide(weight, F.col("all_weight")), F.lit(0.0))
    rate = share * epochs * F.col("all_size") / size
    # The low bits of a sum of doubles depend on partitioning; rounding to float keeps sampling deterministic.
    return join_summary(sizes, totals).select(
        source,
        size,
        share.alias("target_share"),
        rate.cast("float").cast("double").alias("rate"),
    )


def mix_sources(
    documents: DataFrame,
    weights: Weights | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Replicate each document a Poisson-distributed number of times, with its source's rate as mean, and shuffle.

    See :func:`source_rates` for the targets. Returns the input columns, then ``target_share``, ``rate``,
    ``copy`` (zero-based) and ``shuffle_key``, the global sort key; input columns with those names are replaced.
    Sampling uses a hash of the seed, document id and text, so it is deterministic across reruns and task retries,
    and duplicate rows get equal counts. A null source is treated as its own source, a null text is treated as
    empty, a null id is hashed like any other, and empty input gives empty output.
    """
    rates = materialise(
        _with_poisson_range(source_rates(documents, weights, temperature, epochs))
    )
    sample_hash = F.xxhash64(F.lit(seed), "doc_id", text_or_empty()).alias("draw")
    with_rates = null_safe_join(
        documents.select(*alias_passthrough_columns(documents), "source", sample_hash),
        broadcast_if_small(rates),
        ["source"],
    )
    uniform = F.shiftrightunsigned("draw", 11) / float(1 << 53)
    with_counts = with_rates.withColumn("copies", _poisson_inverse_cdf(uniform))

    blocks = with_counts.withColumn(
        "first_copy",
        F.explode(_range_array(F.lit(0), F.col("copies"), _COPIES_PER_BLOCK)),
    )
    if not rates.filter(F.col("rate") > _COPIES_PER_BLOCK).isEmpty():
        # Avoid skew: for a tiny source with a large weight, a few tasks would otherwise write most of the mixture.
        blocks = repartition_for_compute(blocks, "draw", "first_copy")
    block_end = F.least(F.col("first_copy") + _COPIES_PER_BLOCK, F.col("copies"))
    copies = blocks.withColumn(
        "copy", F.explode(_range_array(F.col("first_copy"), block_end, 1))
    )
    shuffled = copies.withColumn("shuffle_key", F.xxhash64("draw", "copy")).orderBy(
        "shuffle_key", "draw", "copy"
    )
    added_columns = {
        name: F.col(name) for name in ("target_share", "rate", "copy", "shuffle_key")
    }
    return restore_passthrough_columns(shuffled, documents, **added_columns)


def _with_poisson_range(rates: DataFrame) -> DataFrame:
    """Add each rate's copy count bounds, ``least`` and ``most``, and the unnormalised ``mass`` of that range."""
    rate = F.col("rate")
    margin = _TAIL_DEVIATIONS * (F.sqrt(rate) + 1)
    with_bounds = rates.withColumns(
        {
            "least": F.greatest(F.floor(rate - margin), F.lit(0)),
            "most": F.ceil(rate + margin),
        }
    )
    return with_bounds.withColumn(
        "mass", _accumulate_poisson_mass(F.lit(float("inf")))["mass"]
    )


def _poisson_inverse_cdf(uniform: Column) -> Column:
    """Evaluate the Poisson inverse CDF at a value in [0, 1)."""
    return _accumulate_poisson_mass(uniform * F.col("mass"))["count"]


def _accumulate_poisson_mass(limit: Column) -> Column:
    """Sum the probabilities of ``least``, ``least + 1``, ... copies until their ``mass`` exceeds ``limit``.

    Probabilities are relative to that of ``least``. Starting from ``exp(-rate)`` would underflow for large rates.
    """

    def add_term(acc: Column, count: Column) -> Column:
        prob = acc["chance"] * F.col("rate") / count
        updated = F.struct(
            count.alias("count"),
            prob.alias("chance"),
            (acc["mass"] + prob).alias("mass"),
        )
        return F.when(acc["mass"] > limit, acc).otherwise(updated)

    initial = F.struct(
        F.col("least").alias("count"),
        F.lit(1.0).alias("chance"),
        F.lit(1.0).alias("mass"),
    )
    return F.aggregate(F.sequence(F.col("least") + 1, F.col("most")), initial, add_term)


def _range_array(start: Column, stop: Column, step: int) -> Column:
    """Build an array like Python's ``range``, or return null if the range is empty."""
    return F.when(
        stop > start, F.sequence(start.cast("long"), stop - 1, F.lit(step).cast("long"))
    )

"""Compute exact item overlaps without generating every item pair in a large group.

The input is a table of distinct *memberships*: an ``item``, such as a product, in a ``group``, such
as a basket or a user's history. A reseller's basket or a crawler's history may contain most of the
catalogue. Prefix filtering (Chaudhuri et al. 2006) excludes such groups from candidate generation:
two items with sufficient overlap must also co-occur in their smaller groups, so the large groups
are only needed to verify candidates. Nothing is capped or sampled.

The memberships are read several times, so callers should checkpoint them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.operators.joins import null_safe_join, tiled_join, with_group_count
from shopmetrics.operators.ordering import top_k, top_k_per_group
from shopmetrics.workspace import checkpoint

# An item's size is the number of groups that contain it.
PAIR = ("item", "item_size", "other_item", "other_size")
_MIRRORED = ("other_item", "other_size", "item", "item_size")
# Number of largest groups encoded in an item's bitmask, one bit per group.
_MASK_BITS = 63


def co_occurring_pairs(memberships: DataFrame) -> DataFrame:
    """Return each unordered item pair that co-occurs in two or more groups, with its ``shared`` count.

    Each item's largest group is excluded from the self-join. The smaller of two shared groups is never
    either item's largest, so the pair is still found. Of a pair's two excluded groups, only the smaller
    can contain both items, so a single lookup completes the count.
    """
    with_sizes = with_group_count(
        memberships.select("item", "group"), ["group"], "group_size"
    )
    item_stats = with_sizes.groupBy("item").agg(
        F.count("*").alias("size"),
        F.max(F.struct("group_size", "group")).alias("largest"),
    )
    prefixes = null_safe_join(memberships.select("item", "group"), item_stats, ["item"])
    prefixes = checkpoint(prefixes.filter(F.col("group") != F.col("largest.group")))
    candidates = (
        tiled_join(prefixes, prefixes, ["group"], "item")
        .filter(_pair_order_condition("largest", "item"))
        .groupBy(*_pair_columns(), F.col("one.largest.group").alias("group"))
        .count()
    )
    membership_lookup = memberships.select(
        "group", F.col("item").alias("other_item"), F.lit(1).alias("extra")
    )
    return (
        null_safe_join(candidates, membership_lookup, ["group", "other_item"], "left")
        .select(*PAIR, (F.col("count") + F.zeroifnull("extra")).alias("shared"))
        .filter(F.col("shared") > 1)
    )


def spanning_edges(memberships: DataFrame) -> DataFrame:
    """Return a subset of :func:`co_occurring_pairs` that preserves its connected components.

    Edges have the columns ``item`` and ``other_item``. Two items that share two groups form a 4-cycle,
    which is searched for only from its highest-degree vertex (Chiba and Nishizeki 1985). If that vertex
    is a group, all items it shares with the other group are linked to the one with the lowest ID. This
    avoids generating every item pair even when several very large groups overlap.
    """
    edges = checkpoint(
        with_group_count(
            with_group_count(memberships, ["item"], "item_size"),
            ["group"],
            "group_size",
        )
    )
    is_item_larger = F.col("item_size") > F.col("group_size")
    item_pairs = (
        _two_hop_paths(edges.filter(is_item_larger), edges, "item", "group")
        .groupBy("item", "other_item")
        .count()
    )

    pair_keys = ["group", "other_group"]
    shared_items = _two_hop_paths(edges.filter(~is_item_larger), edges, "group", "item")
    min_items = shared_items.groupBy(*pair_keys).agg(
        F.min("item").alias("other_item"), F.count("*").alias("count")
    )
    item_edges = item_pairs.unionByName(
        null_safe_join(shared_items, min_items, pair_keys).drop(*pair_keys)
    )
    return item_edges.filter(
        (F.col("count") > 1) & (F.col("item") != F.col("other_item"))
    ).drop("count")


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Return each pair in both directions: (a, b) and (b, a)."""
    swapped = F.struct(
        *[
            F.col(source).alias(name)
            for source, name in zip(_MIRRORED, PAIR, strict=True)
        ]
    )
    return pairs.select(
        F.inline(F.array(F.struct(*PAIR), swapped)), *pairs.drop(*PAIR).columns
    )


def nearest_by_cosine(memberships: DataFrame, k: int, decimals: int = 9) -> DataFrame:
    """Return each item's ``k`` nearest neighbours by cosine ``similarity`` of their groups.

    Similarities are compared to ``decimals`` places, with ties broken by the lowest item ID. Among neighbours
    with the same overlap, those in fewer groups are more similar. So when a set of candidates is known to share
    the same groups with an item, only those with the lowest ``item_size`` can reach the top ``k``. This applies to:

    - the items in one of the largest groups;
    - an equivalence class of items in exactly the same largest groups, as encoded by their ``mask``;
    - the items of one class in one of the remaining groups.

    Pairs that share several of the remaining groups come from :func:`co_occurring_pairs`.
    """
    top_groups = top_k(
        memberships.groupBy("group").count(), _MASK_BITS, [F.desc("count"), "group"]
    )
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("rank") - 1)
    with_bits = checkpoint(
        null_safe_join(
            memberships, top_groups.select("group", bit.alias("bit")), ["group"], "left"
        )
    )
    items = checkpoint(
        with_bits.groupBy("item").agg(
            F.count("*").alias("item_size"), F.zeroifnull(F.bit_or("bit")).alias("mask")
        )
    )
    (max_item_size,) = items.agg(F.max("item_size")).first()
    with_sizes = null_safe_join(with_bits, items, ["item"])
    is_large = F.col("bit").isNotNull()
    rename_map = dict(
        zip(items.columns, ("other_item", "other_size", "other_mask"), strict=True)
    )

    def prune_candidates(df: DataFrame, by: Sequence[str]) -> DataFrame:
        return _smallest_items(
            df, by, k + 1, 10.0**-decimals, max_item_size or 1
        ).withColumnsRenamed(rename_map)

    by_group = prune_candidates(
        with_sizes.withColumn("class", F.when(~is_large, F.col("mask"))),
        ["group", "class"],
    )
    group_candidates = null_safe_join(
        with_sizes, by_group.select("group", *rename_map.values()), ["group"]
    )
    by_class = null_safe_join(
        _overlapping_mask_pairs(items),
        prune_candidates(items, ["mask"]),
        ["other_mask"],
    )
    overlaps = symmetrise_pairs(co_occurring_pairs(with_bits.filter(~is_large))).select(
        "item", "other_item", "shared"
    )
    candidates = (
        null_safe_join(
            null_safe_join(overlaps, items, ["item"]),
            items.withColumnsRenamed(rename_map),
            ["other_item"],
        )
        .unionByName(
            group_candidates.withColumn("shared", (~is_large).cast("bigint")).drop(
                "group", "bit"
            )
        )
        .unionByName(
            null_safe_join(items, by_class, ["mask"]).withColumn("shared", F.lit(0))
        )
    )
    pairs = (
        candidates.filter(F.col("item") != F.col("other_item"))
        .groupBy(*PAIR)
        .agg(
            F.max(
                F.col("shared")
                + F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask")))
            ).alias("shared")
        )
        .withColumn(
            "similarity",
            F.col("shared")
            / F.sqrt(F.col("item_size").cast("double") * F.col("other_size")),
        )
    )
    return top_k_per_group(
        pairs, k, ["item"], [F.round("similarity", decimals).desc(), "other_item"]
    )


def similar_by_jaccard(memberships: DataFrame, threshold: float) -> DataFrame:
    """Return each unordered item pair whose groups have a Jaccard ``similarity`` of at least ``threshold``.

    For a threshold ``t``, a match shares at least a fraction ``t`` of an item's groups. The item's prefix can
    therefore exclude just under that fraction, largest groups first, without missing a match. Against items of
    equal or greater size, the bound rises to ``2t / (1 + t)`` (Xiao et al. 2008). Crawler histories thus generate
    no candidates unless they make up nearly all of an item's groups. A candidate is verified only if the excluded
    groups could bring its similarity up to the threshold.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, got {threshold}."
        )
    with_sizes = with_group_count(memberships, ["group"], "group_size")
    # The epsilon prevents floating-point error from dropping pairs exactly at the threshold.
    fractions = {
        "as_smaller": 2 * threshold / (1 + threshold) - 1e-12,
        "as_larger": threshold,
    }
    with_cutoffs = checkpoint(
        null_safe_join(
            with_sizes, _group_size_cutoffs(with_sizes, fractions), ["item"]
        ).filter(F.col("group_size") > 1)
    )

    def select_prefixes(role: str) -> DataFrame:
        return with_cutoffs.filter(F.col("group_size") <= F.col(role)["cut"]).select(
            "group", "item", "size", f"{role}.*"
        )

    def compute_jaccard(overlap: Column) -> Column:
        return F.try_divide(overlap, F.col("item_size") + F.col("other_size") - overlap)

    # Put the item with the lower cutoff first: all shared groups up to that cutoff have been counted.
    by_cutoff = F.when(
        _pair_order_condition("cut", "item"), F.array("one", "other")
    ).otherwise(F.array("other", "one"))
    candidates = (
        tiled_join(
            select_prefixes("as_smaller"),
            select_prefixes("as_larger"),
            ["group"],
            "item",
        )
        .filter(
            _pair_order_condition("size", "item")
            & (F.col("one.size") / F.col("other.size") >= threshold)
        )
        .select(by_cutoff[0].alias("one"), by_cutoff[1].alias("other"))
        .groupBy(*_pair_columns(), F.col("one.cut"), F.col("one.set_aside"))
        .count()
        .filter(
            compute_jaccard(F.least(F.col("count") + F.col("set_aside"), "other_size"))
            >= threshold
        )
    )
    item_groups = with_cutoffs.select(
        F.col("item").alias("owner"), "group", "group_size"
    )
    is_excluded = F.col("item").eqNullSafe(F.col("owner")) & (
        F.col("group_size") > F.col("cut")
    )
    other_groups = with_cutoffs.select(
        "group", F.col("item").alias("other_item"), F.lit(1).alias("extra")
    )
    return (
        null_safe_join(
            candidates.join(item_groups, is_excluded, "left"),
            other_groups,
            ["group", "other_item"],
            "left",
        )
        .groupBy(*PAIR)
        .agg((F.max("count") + F.count("extra")).alias("shared"))
        .withColumn("similarity", compute_jaccard(F.col("shared")))
        .filter(F.col("similarity") >= threshold)
    )


def _overlapping_mask_pairs(items: DataFrame) -> DataFrame:
    """Return ordered (``mask``, ``other_mask``) pairs that share at least two set bits, including self-pairs."""
    masks = items.filter(F.bit_count("mask") > 1).select("mask").distinct()
    set_bits = F.filter(
        F.sequence(F.lit(0), F.lit(_MASK_BITS - 1)),
        lambda pos: F.getbit("mask", pos) == 1,
    )
    # Skip each mask's lowest set bit (its largest group): masks sharing two bits still match on the higher one.
    entries = checkpoint(
        masks.select("mask", F.explode(F.slice(set_bits, 2, _MASK_BITS)).alias("place"))
    )
    pairs = tiled_join(entries, entries, ["place"], "mask").select(
        "one.mask", F.col("other.mask").alias("other_mask")
    )
    return pairs.filter(
        F.bit_count(F.col("mask").bitwiseAND(F.col("other_mask"))) > 1
    ).distinct()


def _two_hop_paths(
    first_hops: DataFrame, edges: DataFrame, end: str, middle: str
) -> DataFrame:
    """Return paths ``end`` -> ``middle`` -> ``other_<end>`` from ``first_hops`` that end at a lower (size, ID)."""
    other_end = f"other_{end}"
    second_hops = edges.select(middle, end, f"{end}_size").toDF(
        middle, other_end, "other_size"
    )
    size = F.col(f"{end}_size")
    other_size = F.col("other_size")
    is_smaller = (other_size < size) | (
        (other_size == size) & (F.col(other_end) < F.col(end))
    )
    return (
        null_safe_join(second_hops, first_hops, [middle])
        .filter(is_smaller)
        .select(end, middle, other_end)
    )


def _group_size_cutoffs(df: DataFrame, fractions: Mapping[str, float]) -> DataFrame:
    """Return each item's ``size`` and its prefix cutoff for each fraction.

    A cutoff holds the largest retained group size (``cut``) and the number of excluded groups (``set_aside``).
    Placing cutoffs between group sizes means sorting only an item's few distinct sizes, rather than
    every group that contains a bestseller.
    """
    item_window = Window.partitionBy("item")
    size = F.sum("count").over(item_window)
    histogram = (
        df.groupBy("item", "group_size")
        .count()
        .withColumns(
            {
                "size": size,
                "larger": size - F.sum("count").over(item_window.orderBy("group_size")),
            }
        )
    )

    def compute_cutoff(fraction: float) -> Column:
        is_valid = F.col("larger") / F.col("size") < fraction
        cutoff = F.min(F.when(is_valid, F.col("group_size")))
        num_excluded = F.max(F.when(is_valid, F.col("larger")))
        return F.struct(cutoff.alias("cut"), num_excluded.alias("set_aside"))

    return histogram.groupBy("item", "size").agg(
        *[compute_cutoff(fraction).alias(name) for name, fraction in fractions.items()]
    )


def _smallest_items(
    df: DataFrame, by: Sequence[str], count: int, resolution: float, max_item_size: int
) -> DataFrame:
    """Return the ``count`` smallest items per partition, plus larger ones whose rounded similarity may tie."""
    size = F.col("item_size")
    size_window = Window.partitionBy(*by).orderBy(size, "item")
    full_window = size_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    nth_size = F.nth_value(size, count).over(full_window)
    min_cosine_gap = (1 / F.sqrt(nth_size) - 1 / F.sqrt(size)) / max_item_size**0.5
    is_needed = (F.row_number().over(size_window) <= count) | (
        (size > nth_size) & (min_cosine_gap <= 2 * resolution)
    )
    top_per_size = top_k_per_group(df, count, [*by, "item_size"], ["item"])
    return (
        top_per_size.withColumn("is_needed", is_needed)
        .filter("is_needed")
        .select(*df.columns)
    )


def _pair_order_condition(*fields: str) -> Column:
    return F.struct(*[f"one.{name}" for name in fields]) < F.struct(
        *[f"other.{name}" for name in fields]
    )


def _pair_columns() -> list[Column]:
    sources = ("one.item", "one.size", "other.item", "other.size")
    return [
        F.col(source).alias(name) for source, name in zip(sources, PAIR, strict=True)
    ]

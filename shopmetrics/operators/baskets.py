"""Market basket analysis by session, and product similarity by shared users."""

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.functions.events import PURCHASE, is_event_type
from shopmetrics.operators.cleaning import drop_missing_keys
from shopmetrics.operators.graphs import connected_components
from shopmetrics.operators.joins import null_safe_join, with_group_count
from shopmetrics.operators.overlaps import (
    symmetrise_pairs,
    nearest_by_cosine,
    co_occurring_pairs,
    similar_by_jaccard,
    spanning_edges,
)
from shopmetrics.workspace import checkpoint


def basket_pair_rules(silver: DataFrame) -> DataFrame:
    """Compute support, confidence and lift for every ordered pair of products that share two or more baskets."""
    baskets = _build_baskets(silver)
    num_baskets = _count_groups(baskets)
    confidence = F.col("shared") / F.col("item_size")
    return symmetrise_pairs(co_occurring_pairs(baskets)).select(
        F.col("item").alias("product_id"),
        F.col("other_item").alias("other_product_id"),
        F.col("shared").alias("baskets"),
        (F.col("shared") / num_baskets).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("other_size") / num_baskets)).alias("lift"),
    )


def frequent_baskets(
    silver: DataFrame, min_baskets: int = 3, support_divisor: int = 10_000
) -> DataFrame:
    """Mine itemsets of two or more products in at least ``min_baskets`` baskets, with support >= ``1 / support_divisor``.

    Each pass extends itemsets by one product, in ascending order of frequency, so each itemset is generated once.
    Only frequent itemsets are extended, only within baskets that contain them, and only by a product that forms a
    frequent pair with their last one. So even a catalogue-sized basket is never fully expanded, and nothing is
    collected to the driver.
    """
    if min_baskets < 2:
        raise ValueError(
            f"A frequent set needs at least two baskets, got {min_baskets}."
        )
    baskets = _build_baskets(silver)
    num_baskets = _count_groups(baskets)
    min_count = max(min_baskets, math.ceil(num_baskets / support_divisor))
    frequent_items = checkpoint(_filter_frequent_items(baskets, min_count))
    is_less_frequent = F.array("item_size", "item") < F.array(
        "other_size", "other_item"
    )
    pairs = symmetrise_pairs(
        co_occurring_pairs(frequent_items).filter(F.col("shared") >= min_count)
    ).filter(is_less_frequent)
    candidates = null_safe_join(
        frequent_items, pairs.select("item", "other_item"), ["item"]
    )
    basket_pairs = null_safe_join(
        candidates,
        frequent_items.withColumnRenamed("item", "other_item"),
        ["group", "other_item"],
    )
    extensions = checkpoint(basket_pairs)

    def extend_and_prune(occurrences: DataFrame) -> DataFrame:
        next_item = F.col("other_item")
        extended = occurrences.select(
            "group",
            next_item.alias("item"),
            F.array_append("products", next_item).alias("products"),
        )
        return checkpoint(
            with_group_count(extended, ["products"], "baskets").filter(
                F.col("baskets") >= min_count
            )
        )

    levels = [extend_and_prune(extensions.withColumn("products", F.array("item")))]
    while not levels[-1].isEmpty():
        levels.append(
            extend_and_prune(null_safe_join(levels[-1], extensions, ["group", "item"]))
        )
    itemsets = reduce(DataFrame.union, levels).select("products", "baskets").distinct()
    return itemsets.select(
        F.array_join(F.array_sort("products").cast("array<string>"), ",").alias(
            "products"
        ),
        F.size("products").alias("n_products"),
        "baskets",
        (F.col("baskets") / num_baskets).alias("support"),
    )


def co_purchase_groups(silver: DataFrame) -> DataFrame:
    """Group purchased products into connected components, linking pairs that share two or more baskets."""
    baskets = _build_baskets(silver)
    components = connected_components(spanning_edges(baskets))
    products = (
        baskets.select(F.col("item").alias("node"))
        .distinct()
        .join(components, "node", "left")
    )
    product_groups = products.select(
        F.col("node").alias("product_id"),
        F.coalesce("component", "node").alias("group_id"),
    )
    return with_group_count(product_groups, ["group_id"], "group_size")


def also_bought(silver: DataFrame, k: int = 10) -> DataFrame:
    """Return each product's ``k`` nearest neighbours by the cosine similarity of their buyer sets."""
    buyers = checkpoint(
        _distinct_item_groups(silver.filter(is_event_type(PURCHASE)), "user_id")
    )
    return nearest_by_cosine(buyers, k).select(
        F.col("item").alias("product_id"),
        "rank",
        F.col("other_item").alias("other_product_id"),
        F.col("shared").alias("shared_buyers"),
        "similarity",
    )


def similar_products(
    silver: DataFrame, threshold: float = 0.5, min_users: int = 10
) -> DataFrame:
    """Return product pairs whose user sets meet the Jaccard similarity ``threshold``.

    The result is exact. MinHash LSH is unsuitable here: a crawler appears in every product's user set, and would
    put a fraction of the whole catalogue into one bucket.
    """
    product_users = checkpoint(
        _filter_frequent_items(_distinct_item_groups(silver, "user_id"), min_users)
    )
    return similar_by_jaccard(product_users, threshold).select(
        F.least("item", "other_item").alias("product_id"),
        F.greatest("item", "other_item").alias("other_product_id"),
        "similarity",
    )


def _distinct_item_groups(events: DataFrame, group_column: str) -> DataFrame:
    valid_events = drop_missing_keys(events, ["product_id", group_column])
    return valid_events.select(
        F.col("product_id").alias("item"), F.col(group_column).alias("group")
    ).distinct()


def _build_baskets(silver: DataFrame) -> DataFrame:
    return checkpoint(
        _distinct_item_groups(silver.filter(is_event_type(PURCHASE)), "user_session")
    )


def _filter_frequent_items(memberships: DataFrame, min_count: int) -> DataFrame:
    return (
        with_group_count(memberships, ["item"], "size")
        .filter(F.col("size") >= min_count)
        .drop("size")
    )


def _count_groups(memberships: DataFrame) -> int:
    return memberships.select("group").distinct().count()

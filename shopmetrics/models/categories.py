"""Predict top-level categories for uncategorised products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.events import UNKNOWN, has_positive_price
from shopmetrics.operators.cleaning import drop_missing_keys
from shopmetrics.operators.joins import null_safe_join
from shopmetrics.operators.ordering import top_k_per_group
from shopmetrics.workspace import checkpoint

# Vote weight for each type of peer group. The shop-wide group only breaks ties.
_EVIDENCE_WEIGHTS = {"session": 1.0, "brand": 0.5, "price_band": 0.2, "shop": 0.01}
_LABEL_COLUMNS = ["product_id", "known_category"]


def missing_category_prediction(cleaned_events: DataFrame) -> DataFrame:
    """Return each product's most frequent known category, if any, and the category predicted from its peer groups.

    A product's peer groups are the sessions it appeared in, its brand, its price band and the whole shop.
    Each group casts one vote, for the most frequent category among its other members, so a crawler session
    counts no more than any other. A product's own label is excluded from every vote (leave-one-out), so
    labelled products can be used for evaluation. Votes are aggregated per group, never per pair of products.
    """
    events = drop_missing_keys(cleaned_events, ["product_id"])
    products = checkpoint(_most_common_attributes(events))
    predictions = _select_best_category(
        _category_votes(checkpoint(_peer_group_members(events, products)))
    )
    return products.select(*_LABEL_COLUMNS).join(predictions, "product_id", "left")


def _most_common_attributes(events: DataFrame) -> DataFrame:
    """Return each product's most frequent known category, brand and price band, breaking ties by smallest value."""
    price_band = F.when(has_positive_price(), F.floor(F.log2("price"))).cast("string")
    attributes = {
        "known_category": F.col("main_category"),
        "brand": F.col("brand"),
        "price_band": price_band,
    }
    variants = events.groupBy(
        "product_id", *[value.alias(name) for name, value in attributes.items()]
    ).count()
    value_counts = (
        variants.unpivot(
            ["product_id", "count"], list(attributes), "attribute", "value"
        )
        .groupBy("product_id", "attribute", "value")
        .agg((-F.sum("count")).alias("rarity"))
    )
    sort_key = F.when(F.col("value") != UNKNOWN, F.struct("rarity", "value"))
    return value_counts.groupBy("product_id").agg(
        *[
            F.min(F.when(F.col("attribute") == name, sort_key))["value"].alias(name)
            for name in attributes
        ]
    )


def _peer_group_members(events: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per product and peer group, with its label, group type (``evidence``) and key (``circle``)."""

    def build_group_columns(group_type: Column, value_column: str) -> list[Column]:
        return [
            group_type.alias("evidence"),
            F.xxhash64(group_type, value_column).alias("circle"),
        ]

    sessions = events.select(
        "product_id", *build_group_columns(F.lit("session"), "user_session")
    ).distinct()
    attributes = (
        products.withColumn("shop", F.lit(""))
        .unpivot(_LABEL_COLUMNS, ["brand", "price_band", "shop"], "attribute", "value")
        .filter(F.col("value").isNotNull())
        .select(*_LABEL_COLUMNS, *build_group_columns(F.col("attribute"), "value"))
    )
    return null_safe_join(
        sessions, products.select(*_LABEL_COLUMNS), ["product_id"]
    ).unionByName(attributes)


def _top_two_categories(members: DataFrame) -> DataFrame:
    """Return each peer group's ``labelled`` member count and its ``first`` and ``second`` categories with counts."""
    labelled = drop_missing_keys(members, ["known_category"])
    counts = labelled.groupBy(
        "circle", F.col("known_category").alias("category")
    ).count()
    # Ties are common in small groups, so break them with a hash to avoid favouring any category.
    sort_key = F.struct(
        "count", F.xxhash64("circle", "category").alias("lot"), "category"
    )
    rank_window = Window.partitionBy("circle").orderBy(F.desc("first"))
    window_columns = {
        "labelled": F.sum("count").over(Window.partitionBy("circle")),
        "second": F.lead("first").over(rank_window),
        "place": F.row_number().over(rank_window),
    }
    ranked = counts.withColumn("first", sort_key).withColumns(window_columns)
    return ranked.filter(F.col("place") == 1).select(
        "circle", "labelled", "first", "second"
    )


def _category_votes(members: DataFrame) -> DataFrame:
    """Sum peer group votes per product and ``category``, with one column per group type.

    Each vote is weighted by the winning category's share of the group.
    """
    label = F.col("known_category")
    self_count = F.col("first.category").eqNullSafe(label).cast("int")
    winner = F.greatest(
        F.col("first").withField("count", F.col("first.count") - self_count), "second"
    )
    vote = F.col("winner.count") / (F.col("labelled") + label.isNull().cast("int"))
    vote_sums = [
        F.sum(F.when(F.col("evidence") == name, vote).otherwise(0.0)).alias(name)
        for name in _EVIDENCE_WEIGHTS
    ]
    votes = null_safe_join(
        members, _top_two_categories(members), ["circle"]
    ).withColumn("winner", winner)
    return votes.groupBy("product_id", F.col("winner.category")).agg(*vote_sums)


def _select_best_category(votes: DataFrame) -> DataFrame:
    """Select each product's top category by weighted vote share, down-weighting group types with few votes."""
    window = Window.partitionBy("product_id")
    shares = [
        weight * F.col(name) / (F.sum(name).over(window) + 0.5)
        for name, weight in _EVIDENCE_WEIGHTS.items()
    ]
    scored = votes.withColumn("score", F.round(sum(shares), 12))
    top_categories = top_k_per_group(
        scored, 1, ["product_id"], [F.desc("score"), "category"]
    )
    return top_categories.select(
        "product_id", F.col("category").alias("predicted_category")
    )

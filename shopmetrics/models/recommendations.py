"""Product recommendations based on each user's affinity for product groups.

A product belongs to three groups (the ``shelf`` column): its category, its top-level category and the whole
catalogue. The model learns each group's share of a user's interest (affinity) and each product's share of a
group's audience (popularity). A product's score is the maximum of affinity times popularity over its groups.

Matrix factorisation would have to score every product for every user. Here the ranking within a group is the
same for all users, so the exact top k is found at a cost that scales only with the interaction history.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopmetrics.functions.events import (
    CART,
    PURCHASE,
    is_event_type,
    main_category,
    sum_columns,
)
from shopmetrics.operators.cleaning import drop_missing_keys
from shopmetrics.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    repartition_for_compute,
)
from shopmetrics.operators.ordering import with_running_totals, top_k, top_k_per_group
from shopmetrics.workspace import checkpoint

_USER_PRODUCT_KEYS = ["user_id", "product_id"]
_GROUP_RANK_KEYS = ["shelf", "place"]

# Pseudo-count added to each group's audience, so that the top products of low-traffic groups are not overrated.
_PRIOR_USERS = 30
_RANKS_PER_BLOCK = 256
_MAX_BROADCAST_RANK = 64


def product_recommendations(
    silver: DataFrame, cutoff: date, k: int = 10, bestsellers: int = 10
) -> DataFrame:
    """Return the top ``k`` unseen products for each user, excluding the ``bestsellers`` most popular products."""
    interactions = checkpoint(
        _interest_scores(silver.filter(F.col("event_date") < cutoff))
    )
    products = checkpoint(_products_with_groups(interactions))
    most_popular = top_k(products, bestsellers, [F.desc("users"), "product_id"])
    rankings = checkpoint(
        _rank_within_groups(products.join(most_popular, "product_id", "anti"))
    )
    scores = (
        _score_candidates(_user_group_affinities(interactions, products), rankings, k)
        .groupBy(*_USER_PRODUCT_KEYS)
        .agg(F.max("score").alias("score"))
    )
    recommendations = top_k_per_group(
        scores.join(interactions, _USER_PRODUCT_KEYS, "anti"),
        k,
        ["user_id"],
        [F.desc("score"), "product_id"],
    )
    return recommendations.select("user_id", "rank", "product_id", "score")


def explode_ranks(affinities: DataFrame, max_rank: Column) -> DataFrame:
    """Explode each user-group row into one row per rank (``place``) from 1 to ``max_rank``.

    A crawler's ranks can span the whole catalogue, so they are first split into blocks and repartitioned to avoid skew.
    """
    blocks = affinities.withColumn(
        "block", F.explode(F.sequence(F.lit(1), max_rank, F.lit(_RANKS_PER_BLOCK)))
    )
    ranks = F.sequence(
        "block", F.least(F.col("block") + _RANKS_PER_BLOCK - 1, max_rank)
    )
    return (
        repartition_for_compute(blocks, "user_id", "shelf", "block")
        .withColumn("place", F.explode(ranks))
        .drop("block")
    )


def _interest_scores(history: DataFrame) -> DataFrame:
    """Sum event weights into ``interest`` per user and product: 3 for a purchase, 2 for a cart, 1 otherwise."""
    event_weight = (
        F.when(is_event_type(PURCHASE), 3).when(is_event_type(CART), 2).otherwise(1)
    )
    # Hash the category, since max() on a string would force a sort aggregation instead of a hash aggregation.
    main_category_hash = F.when(
        F.col("category_code").isNotNull(), F.xxhash64(main_category())
    )
    return (
        drop_missing_keys(history, ["product_id"])
        .groupBy(*_USER_PRODUCT_KEYS)
        .agg(
            F.sum(event_weight).alias("interest"),
            F.max("category_id").alias("category"),
            F.max(main_category_hash).alias("department"),
        )
    )


def _products_with_groups(interactions: DataFrame) -> DataFrame:
    """Return each product's count of ``users`` and three group IDs (``shelves``). A null label forms its own group."""
    labels = {
        "category": F.max("category"),
        "department": F.max("department"),
        "shop": F.lit(0),
    }
    group_ids = [F.xxhash64(F.lit(level), label) for level, label in labels.items()]
    return interactions.groupBy("product_id").agg(
        F.count("*").alias("users"), F.array(*group_ids).alias("shelves")
    )


def _rank_within_groups(products: DataFrame) -> DataFrame:
    """Return each product's popularity rank (``place``) and smoothed audience ``share`` in each of its groups."""
    memberships = products.select(
        "product_id", "users", F.explode("shelves").alias("shelf")
    )
    weights = {"products": F.lit(1), "users": F.col("users")}
    return with_running_totals(
        memberships, [F.desc("users"), "product_id"], weights, by=["shelf"]
    ).select(
        "shelf",
        (F.col("products_before") + 1).alias("place"),
        "product_id",
        (F.col("users") / (F.col("users_total") + _PRIOR_USERS)).alias("share"),
    )


def _user_group_affinities(interactions: DataFrame, products: DataFrame) -> DataFrame:
    """Return each user's share of interest (``taste``) and count of seen products (``own``) per group."""
    per_group = (
        null_safe_join(interactions, products, ["product_id"])
        .withColumn("shelf", F.explode("shelves"))
        .groupBy("user_id", "shelf")
        .agg(*sum_columns("interest"), F.count("*").alias("own"))
    )
    total_interest = F.max("interest").over(Window.partitionBy("user_id"))
    return per_group.select(
        "user_id", "shelf", "own", (F.col("interest") / total_interest).alias("taste")
    )


def _score_candidates(affinities: DataFrame, rankings: DataFrame, k: int) -> DataFrame:
    """Score every product that could be among a user's top ``k`` unseen products.

    If a user has seen ``n`` products in a group, its first ``n + k`` ranks contain at least ``k`` unseen ones.
    Later ranks can therefore be pruned, as can any product, in any group, that scores below rank ``n + k``.
    """
    max_rank = F.col("own") + k
    score = F.col("taste") * F.col("share")
    with_threshold = null_safe_join(
        affinities.withColumn("place", max_rank), rankings, _GROUP_RANK_KEYS, "left"
    ).select(
        *affinities.columns,
        F.max(F.zeroifnull(score)).over(Window.partitionBy("user_id")).alias("bar")
    )
    candidates = _join_products_by_rank(
        explode_ranks(with_threshold, max_rank), rankings
    )
    return candidates.filter(score >= F.col("bar")).select(
        *_USER_PRODUCT_KEYS, score.alias("score")
    )


def _join_products_by_rank(user_ranks: DataFrame, rankings: DataFrame) -> DataFrame:
    """Join each row to the product at its group and rank.

    Most users need only a group's top ranks, whose number does not grow with the catalogue. These are broadcast
    unless there are too many groups, so only the remaining ranks are shuffled.
    """
    is_top_rank = F.col("place") <= _MAX_BROADCAST_RANK
    top_matches = null_safe_join(
        user_ranks.filter(is_top_rank),
        broadcast_if_small(rankings.filter(is_top_rank)),
        _GROUP_RANK_KEYS,
    )
    return top_matches.union(
        null_safe_join(
            user_ranks.filter(~is_top_rank),
            rankings.filter(~is_top_rank),
            _GROUP_RANK_KEYS,
        )
    )

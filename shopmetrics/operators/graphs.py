"""Iterative graph algorithms as joins and aggregations, with checkpoints on shared storage."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmetrics.operators.joins import null_safe_join, repartition_for_compute
from shopmetrics.session import temporary_settings
from shopmetrics.workspace import checkpoint

_STEPS_PER_CHECKPOINT = 6
_EDGES_PER_SALT = 4_096
# Chebyshev acceleration targets eigenvalues with a magnitude up to this fraction of the damping factor.
_WEIGHTED_RANGE = 0.75


def page_rank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` of every ``node``, normalised to sum to 1.

    ``edges`` has ``source``, ``target`` and a positive ``weight``; a row with a null source only
    declares its target. Dangling nodes distribute their score uniformly over all nodes. Iteration
    stops once no score's relative change in a step exceeds ``tolerance``.

    Chebyshev acceleration varies the step size to reach the same fixed point sooner. Directed cycles can defeat
    it, so plain power iteration takes over once convergence is slower than the damping factor alone would give.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping must be at least 0 and below 1, got {damping}.")
    adjacency = build_adjacency_lists(edges)
    scores = adjacency.filter(F.col("chance").isNull()).select(
        "source", "salts", F.lit(1.0).alias("score")
    )
    teleport, score = 1 - damping, F.col("score")
    weights = _chebyshev_weights(_WEIGHTED_RANGE * damping, _STEPS_PER_CHECKPOINT - 1)
    previous_delta = math.inf
    while True:
        # The teleport term only scales the fixed point, so it can stay constant between
        # checkpoints, which lets several iterations run as one query.
        for weight in weights:
            weighted_score = weight * score + (1 - weight) * F.col("previous")
            scores = pass_on_scores(adjacency, scores, teleport, damping).withColumn(
                "score", weighted_score
            )
        scores = checkpoint(pass_on_scores(adjacency, scores, teleport, damping))
        total, teleport, delta = scores.agg(
            F.sum(score),
            F.avg(F.when(F.col("salts") == 0, score).otherwise((1 - damping) * score)),
            F.max(
                F.when(
                    score != 0, F.abs((score - F.col("previous")) / score)
                ).otherwise(math.inf)
            ),
        ).first()
        if total is None or delta <= tolerance:
            return scores.select(
                F.col("source").alias("node"), (score / (total or 1.0)).alias("score")
            )
        if delta > previous_delta * damping**_STEPS_PER_CHECKPOINT:
            weights = [1.0] * len(weights)
        previous_delta = delta


def _chebyshev_weights(eigenvalue_bound: float, num_steps: int) -> list[float]:
    """Return the step sizes that minimise the worst-case error for eigenvalues within +/- ``eigenvalue_bound``."""
    return [
        1 / (1 - eigenvalue_bound * math.cos(math.pi * (step + 0.5) / num_steps))
        for step in range(num_steps)
    ]


def build_adjacency_lists(edges: DataFrame) -> DataFrame:
    """Build checkpointed adjacency lists, partitioned and sorted by ``source`` and ``salt``.

    The lists hold each edge's ``target`` and transition probability (``chance``). Spark preserves the layout, so
    iterations never reshuffle the edges, and they read and join one row per list instead of one per edge.
    A source's edges are split into ``salts`` buckets to keep its lists short. Every node also gets a self-loop
    with a null ``chance``, which keeps it in the iteration if it has no incoming edges, and carries its
    previous score and salt count forward.
    """
    edges = checkpoint(edges)
    non_null_edges = edges.filter(F.col("source").isNotNull())
    endpoints = edges.select(F.col("target").alias("source")).unionByName(
        non_null_edges.select("source", "weight"), True
    )
    nodes = endpoints.groupBy("source").agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("weight") / _EDGES_PER_SALT).alias("salts"),
    )
    self_loops = nodes.select(
        "source", F.lit(0).alias("salt"), F.array("source").alias("target"), "salts"
    )
    salt = F.pmod(F.xxhash64("target"), "salts")
    probability = F.col("weight") / F.col("total")
    transitions = null_safe_join(non_null_edges, nodes, ["source"]).select(
        "source", salt.alias("salt"), "target", probability.alias("chance")
    )
    grouped_edges = (
        transitions.repartition("source", "salt")
        .groupBy("source", "salt")
        .agg(F.collect_list(F.struct("target", "chance")).alias("edges"))
        .select("source", "salt", "edges.target", "edges.chance")
    )
    adjacency = checkpoint(
        grouped_edges.unionByName(self_loops, allowMissingColumns=True)
    )
    # Checkpointing an adaptive plan would lose its output partitioning.
    with temporary_settings(
        edges.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        return checkpoint(
            repartition_for_compute(adjacency, "source", "salt").sortWithinPartitions(
                "source", "salt"
            )
        )


def pass_on_scores(
    adjacency: DataFrame, scores: DataFrame, teleport: float, damping: float
) -> DataFrame:
    """Run one PageRank iteration over the output of :func:`build_adjacency_lists`, summing contributions per node."""
    salt = F.explode(F.sequence(F.lit(0), F.greatest(F.col("salts") - 1, F.lit(0))))
    score = F.col("score")
    contributions = (
        adjacency.join(
            scores.select("source", salt.alias("salt"), score), ["source", "salt"]
        )
        .select(
            "salts",
            "chance",
            score,
            F.posexplode_outer("target").alias("position", "target"),
        )
        .withColumn("chance", F.get("chance", "position"))
    )
    return contributions.groupBy(F.col("target").alias("source")).agg(
        (
            teleport + damping * F.coalesce(F.sum(F.col("chance") * score), F.lit(0.0))
        ).alias("score"),
        F.max(F.when(F.col("chance").isNull(), score)).alias("previous"),
        F.max("salts").alias("salts"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an edge list with the smallest node in its ``component``.

    The smallest nodes themselves are omitted. This alternates the large-star and small-star steps of
    Kiveris et al. (2014), which never add edges and flatten long chains in logarithmic time.
    """
    node, parent = F.col("node"), F.col("parent")
    parent_edges = edges.select(
        F.greatest(*edges.columns).alias("node"),
        F.least(*edges.columns).alias("parent"),
    )
    parent_edges = checkpoint(parent_edges.filter(node != parent).distinct())
    while not _is_star_forest(parent_edges):
        # Large star: replace each parent with its own smallest parent, if it has one.
        grandparents = _min_parent_per_node(parent_edges).withColumnRenamed(
            "node", "parent"
        )
        parent_edges = null_safe_join(parent_edges, grandparents, ["parent"], "left")
        parent_edges = parent_edges.select(
            node, F.coalesce("smallest", parent).alias("parent")
        )
        # Small star: keep each node's smallest parent and attach its other parents to that one.
        parent_edges = null_safe_join(
            parent_edges, _min_parent_per_node(parent_edges), ["node"]
        ).select(
            F.when(parent == F.col("smallest"), node).otherwise(parent).alias("node"),
            F.col("smallest").alias("parent"),
        )
        parent_edges = checkpoint(parent_edges.distinct())
    return parent_edges.withColumnRenamed("parent", "component")


def _min_parent_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "parent")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("links"), F.min("side").alias("side")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("links") > 1)).isEmpty()

"""Test item overlap operators against brute-force results and on groups too large for pairwise comparison."""

import math
import random
from collections import defaultdict
from functools import partial
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopmetrics.operators import overlaps
from shopmetrics.operators.graphs import connected_components
from shopmetrics.operators.joins import tiled_join
from shopmetrics.operators.overlaps import (
    nearest_by_cosine,
    co_occurring_pairs,
    similar_by_jaccard,
    spanning_edges,
)
from shopmetrics.workspace import checkpoint
from tests.support import assert_same_table, count_shuffled_rows, make_df_from_tuples

CATALOGUE_SIZE = 100_000


@pytest.fixture(scope="module")
def groups_of():
    """Map each item to its groups. One group contains all items, two contain half each, and the rest are small."""
    rng, groups = random.Random(1), defaultdict(set)
    for group, size in enumerate([80, 40, 40, *rng.choices(range(1, 7), k=70)]):
        for item in rng.sample(range(80), size):
            groups[item].add(group)
    return groups


@pytest.fixture(scope="module")
def memberships(spark, groups_of):
    return make_df_from_tuples(
        spark,
        [(item, group) for item in groups_of for group in groups_of[item]],
        "item long, group long",
    )


@pytest.fixture(scope="module")
def crawled(spark):
    """Return two-item groups plus one hot group of all items, which would expand to five billion pairs."""
    groups = F.explode(F.array(F.shiftright("id", 1), F.lit(-1)))
    return checkpoint(
        spark.range(CATALOGUE_SIZE).select(
            F.col("id").alias("item"), groups.alias("group")
        )
    )


def collect_sorted_pairs(pairs_df, metric_col):
    return sorted(
        (*sorted([row.item, row.other_item]), row[metric_col])
        for row in pairs_df.collect()
    )


def test_co_occurring_pairs_match_brute_force(memberships, groups_of):
    shared_counts = [
        (a, b, len(groups_of[a] & groups_of[b]))
        for a, b in combinations(sorted(groups_of), 2)
    ]
    assert collect_sorted_pairs(co_occurring_pairs(memberships), "shared") == [
        pair for pair in shared_counts if pair[2] >= 2
    ]


@pytest.mark.parametrize("first_group", [0, 1, 3])
def test_spanning_edges_preserve_connected_components(memberships, first_group):
    subset_df = memberships.filter(F.col("group") >= first_group)
    all_edges_df = co_occurring_pairs(subset_df).select("item", "other_item")
    assert_same_table(
        connected_components(spanning_edges(subset_df)),
        connected_components(all_edges_df),
    )


@pytest.mark.parametrize("threshold", [0.3, 0.5, 1.0])
def test_jaccard_pairs_match_brute_force(memberships, groups_of, threshold):
    similarities = [
        (a, b, len(groups_of[a] & groups_of[b]) / len(groups_of[a] | groups_of[b]))
        for a, b in combinations(sorted(groups_of), 2)
    ]
    expected = [pair for pair in similarities if pair[2] >= threshold]
    assert (
        collect_sorted_pairs(similar_by_jaccard(memberships, threshold), "similarity")
        == expected
    )


@pytest.mark.parametrize(("decimals", "mask_bits"), [(9, 63), (1, 63), (9, 3), (1, 2)])
def test_nearest_neighbours_match_brute_force_with_rounding_ties(
    memberships, groups_of, decimals, mask_bits, monkeypatch
):
    monkeypatch.setattr(overlaps, "_MASK_BITS", mask_bits)

    def cosine_sort_key(a, b):
        cosine = len(groups_of[a] & groups_of[b]) / math.sqrt(
            len(groups_of[a]) * len(groups_of[b])
        )
        return -math.floor(cosine * 10**decimals + 0.5), b

    expected = [
        (item, rank, neighbour)
        for item in sorted(groups_of)
        for rank, (_, neighbour) in enumerate(
            sorted(cosine_sort_key(item, b) for b in groups_of if b != item)[:10],
            start=1,
        )
    ]
    nearest_df = nearest_by_cosine(memberships, 10, decimals).select(
        "item", "rank", "other_item"
    )
    assert sorted(nearest_df.collect()) == expected


def test_hot_group_is_not_expanded_into_all_pairs(crawled):
    assert co_occurring_pairs(crawled).count() == CATALOGUE_SIZE // 2
    assert similar_by_jaccard(crawled, 0.6).count() == CATALOGUE_SIZE // 2
    assert nearest_by_cosine(crawled, 2).count() == 2 * CATALOGUE_SIZE


def test_spanning_edge_count_is_linear_with_two_hot_groups(crawled):
    two_hot_groups_df = crawled.union(
        crawled.filter(F.col("group") == -1).withColumn("group", F.lit(-2))
    )
    assert (
        CATALOGUE_SIZE - 1
        <= spanning_edges(two_hot_groups_df).count()
        < 3 * CATALOGUE_SIZE
    )


@pytest.mark.parametrize(
    ("search", "everywhere", "rows_per_item"),
    [
        (partial(similar_by_jaccard, threshold=0.5), 5, 0),
        (partial(nearest_by_cosine, k=10), 2, 10),
    ],
    ids=["five crawlers", "two resellers"],
)
def test_search_scales_linearly_with_catalogue_size(
    spark, large_cluster, monkeypatch, search, everywhere, rows_per_item
):
    def count_processed_rows(num_items):
        groups = [
            *map(F.lit, range(-everywhere, 0)),
            *(F.col("id") * 5 + offset for offset in range(5)),
        ]
        memberships_df = checkpoint(
            spark.range(num_items)
            .select("id", F.explode(F.array(*groups)))
            .toDF("item", "group")
        )
        join_counts, result_counts = [], []

        def tiled_join_spy(*args):
            join_counts.append(tiled_join(*args).count())
            return tiled_join(*args)

        monkeypatch.setattr(overlaps, "tiled_join", tiled_join_spy)
        shuffled_rows = count_shuffled_rows(
            spark, lambda: result_counts.append(search(memberships_df).count())
        )
        assert result_counts == [rows_per_item * num_items]
        return shuffled_rows + sum(join_counts)

    assert count_processed_rows(2_000) < 2.3 * count_processed_rows(1_000) < 1_000_000


def test_tiled_join_returns_each_match_once(spark):
    joined_df = tiled_join(
        *(spark.range(size).withColumn("key", F.lit(0)) for size in (600, 800)),
        ["key"],
        "id",
    )
    assert joined_df.agg(
        F.count("*"), F.count_distinct("one.id", "other.id")
    ).first() == (600 * 800, 600 * 800)

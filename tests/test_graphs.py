"""Tests for PageRank against a linear solver, and for connected components on edge-case graphs."""

import random
from collections import defaultdict
from itertools import pairwise

import numpy as np
import pytest

from shopmetrics.operators import graphs
from shopmetrics.operators.graphs import connected_components, page_rank
from shopmetrics.plans.inputs import SILVER_SQL
from shopmetrics.plans.sessions import product_navigation_rank
from tests.support import fail_on_call, to_sorted_rows, run_sql, make_df_from_tuples


def solve_page_rank(nodes, transitions, damping=0.85):
    node_index = {node: i for i, node in enumerate(nodes)}
    counts = np.zeros((len(node_index), len(node_index)))
    for source, target in transitions:
        counts[node_index[source], node_index[target]] += 1
    counts[counts.sum(axis=1) == 0] = 1
    transition_matrix = counts / counts.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(node_index)) - damping * transition_matrix.T,
        np.ones(len(node_index)),
    )
    return dict(zip(node_index, scores / scores.sum(), strict=True))


def test_navigation_rank_matches_stationary_distribution(spark, small_dir):
    views_sql = f"""
        SELECT user_session, event_time, product_id FROM {SILVER_SQL}
        WHERE event_type = 'view' AND user_session IS NOT NULL AND product_id IS NOT NULL"""
    paths = defaultdict(list)
    for session, _, product in to_sorted_rows(run_sql(small_dir, views_sql)):
        paths[session].append(product)
    transitions = [
        (source, target)
        for path in paths.values()
        for source, target in pairwise(path)
        if source != target
    ]
    expected = solve_page_rank(
        {product for path in paths.values() for product in path}, transitions
    )
    assert dict(
        to_sorted_rows(product_navigation_rank(spark, small_dir))
    ) == pytest.approx(expected, rel=1e-7)


def test_page_rank_redistributes_dangling_and_isolated_node_scores(spark):
    edges_df = make_df_from_tuples(
        spark,
        [(1, 2, 2), (1, 3, 1), (2, 3, 1), (None, 4, 1)],
        "source long, target long, weight long",
    )
    expected = solve_page_rank([1, 2, 3, 4], [(1, 2), (1, 2), (1, 3), (2, 3)])
    assert dict(to_sorted_rows(page_rank(edges_df))) == pytest.approx(
        expected, rel=1e-7
    )


def test_adjacency_lists_use_one_row_per_low_degree_source(spark):
    edges_df = spark.range(1_000).selectExpr(
        "id % 10 AS source", "id AS target", "1 AS weight"
    )
    assert (
        graphs.build_adjacency_lists(edges_df).filter("chance IS NOT NULL").count()
        == 10
    )


def test_page_rank_acceleration_reduces_iterations(spark, monkeypatch):
    weighted_edges = [(1, 1, 9), (1, 2, 1), (2, 1, 2), (2, 2, 8)]
    propagation_calls = fail_on_call(monkeypatch, graphs, "pass_on_scores")
    scores_df = page_rank(
        make_df_from_tuples(
            spark, weighted_edges, "source long, target long, weight long"
        )
    )
    expected = solve_page_rank(
        [1, 2], [edge[:2] for edge in weighted_edges for _ in range(edge[2])]
    )
    assert dict(to_sorted_rows(scores_df)) == pytest.approx(expected, rel=1e-7)
    assert len(propagation_calls) <= 30


def test_page_rank_converges_on_directed_cycle_where_acceleration_fails(spark):
    transitions = list(pairwise([0, 1, 2, 3, 4, 1]))
    edges_df = make_df_from_tuples(
        spark,
        [(*transition, 1) for transition in transitions],
        "source long, target long, weight long",
    )
    assert dict(to_sorted_rows(page_rank(edges_df))) == pytest.approx(
        solve_page_rank(range(5), transitions), rel=1e-7
    )


def test_connected_components_on_long_chain_star_and_pair(spark):
    chain_nodes = random.Random(0).sample(range(200), 200)
    star_edges = [(1_999, leaf) for leaf in range(1_000, 1_500)]
    edges_df = make_df_from_tuples(
        spark,
        [*pairwise(chain_nodes), *star_edges, (-2, -1), (-1, -2), (7_000, 7_000)],
        "one long, other long",
    )
    expected = (
        dict.fromkeys(range(1, 200), 0)
        | dict.fromkeys([*range(1_001, 1_500), 1_999], 1_000)
        | {-1: -2}
    )
    assert to_sorted_rows(connected_components(edges_df)) == sorted(expected.items())

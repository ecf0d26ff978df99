"""Tests for branch-and-bound vector search against a brute-force reference."""

import math

import numpy as np
import pytest

from shopmetrics.llm import queries
from shopmetrics.llm.vector_search import (
    VerticalBlock,
    quantise,
    top_k_by_inner_product,
)
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_table, to_sorted_rows, make_df_from_tuples


def make_quantised_vectors(spark, rows):
    return quantise(
        with_conflicting_columns(
            make_df_from_tuples(spark, rows, "vec_id long, embedding array<float>")
        )
    )


def brute_force_knn(vectors, query_ids, k):
    neighbours = []
    for query_id in query_ids:
        query = dict(vectors)[query_id]
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in vectors
            if vec_id != query_id
        ]
        neighbours += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return neighbours


def test_sample_embeddings_match_reference_sql(spark, supplied_dir):
    expected = run_corpus_sql(supplied_dir, queries.NEAREST_VECTORS_SQL)
    assert_same_table(queries.nearest_vectors(spark, supplied_dir), expected)


def test_multi_block_search_is_exact_with_ties_and_duplicate_vectors(spark):
    embeddings = np.random.default_rng(0).integers(-2, 3, (300, 40)) / 2
    embeddings[::3] = embeddings[0]
    vectors_df = make_quantised_vectors(spark, enumerate(embeddings.tolist(), -50))
    top_k_df = top_k_by_inner_product(
        vectors_df.filter("vec_id < 70"), vectors_df, k=7, block_components=2_000
    )
    assert to_sorted_rows(top_k_df) == brute_force_knn(
        vectors_df.collect(), range(-50, 70), 7
    )


@pytest.mark.parametrize("scale", [1, 2**15, 2**18, 2**21])
def test_pruning_reduces_reads_and_preserves_top_k(scale):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(4_000, 96)) * 300 * 0.95 ** np.arange(96)).astype(
        np.int64
    ) * scale
    block = VerticalBlock(np.arange(len(vectors)), vectors)
    for query_id in range(20):
        scores = vectors.astype(object) @ vectors[query_id]
        expected_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable")
            if vec_id != query_id
        ][:10]
        actual_ids, actual_scores = block.search(query_id, vectors[query_id], 10)
        assert (actual_ids.tolist(), actual_scores.tolist()) == (
            expected_ids,
            [min(score, 2**63 - 1) for score in scores[expected_ids]],
        )
    assert block.components_read < 0.3 * 20 * vectors.size


@pytest.mark.parametrize("large", [2**25, 2**26, 2**30])
def test_large_scores_are_ranked_without_precision_loss(large):
    vectors = np.array([[large, small] for small in range(1, 7)])
    ids, scores = VerticalBlock(np.arange(6), vectors).search(0, vectors[0], 3)
    assert (ids.tolist(), scores.tolist()) == (
        [5, 4, 3],
        [large**2 + 6, large**2 + 5, large**2 + 4],
    )


def test_handles_edge_case_vectors(spark):
    invalid_rows = [
        (10, None),
        (11, [1.0, None]),
        (12, [math.nan]),
        (13, [-math.inf]),
        (None, [1.0]),
    ]
    valid_rows = [
        (0, [1.0, -0.0001]),
        (1, []),
        (2, [0.5]),
        (2, [0.5]),
        (3, [0.0, 2.0] + [1.0] * 5_000),
        (4, [3e38]),
    ]
    vectors_df = make_quantised_vectors(spark, invalid_rows + valid_rows)
    assert to_sorted_rows(
        top_k_by_inner_product(vectors_df.filter("vec_id IN (0, 10, 12)"), vectors_df)
    ) == [
        (0, 1, 4, 2**63 - 1),
        (0, 2, 2, 1024 * 512),
        (0, 3, 2, 1024 * 512),
        (0, 4, 1, 0),
        (0, 5, 3, -2048),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_empty_or_single_vector_input_returns_no_neighbours(spark, rows):
    assert top_k_by_inner_product(
        make_quantised_vectors(spark, rows), make_quantised_vectors(spark, rows)
    ).isEmpty()

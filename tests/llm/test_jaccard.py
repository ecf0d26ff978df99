"""Tests for the prefix-filtered Jaccard join against a brute-force all-pairs reference."""

import random
import re
from fractions import Fraction
from itertools import combinations

import pytest

from shopmetrics.llm import jaccard, queries, shingles
from shopmetrics.llm.jaccard import jaccard_components, jaccard_edges
from shopmetrics.llm.tables import select_id_and_text
from tests.llm.corpus import (
    make_documents,
    make_documents_with_ids,
    random_words,
    run_corpus_sql,
)
from tests.support import fail_on_call, to_sorted_rows


def shingle_set(text, n):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )
    return {
        tuple(words[start : start + n])
        for start in range(max(len(words) - n + 1, bool(words)))
    }


def brute_force_edges(texts, n, threshold):
    shingle_sets = {doc_id: shingle_set(text, n) for doc_id, text in texts.items()}
    for left_id, right_id in combinations(sorted(shingle_sets), 2):
        overlap = len(shingle_sets[left_id] & shingle_sets[right_id])
        union_size = len(shingle_sets[left_id]) + len(shingle_sets[right_id]) - overlap
        if overlap and overlap >= Fraction(str(threshold)) * union_size:
            yield left_id, right_id, overlap, union_size


def brute_force_components(texts, n, threshold):
    components = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id, *_ in brute_force_edges(texts, n, threshold):
        if components[left_id] is not components[right_id]:
            components.update(
                dict.fromkeys(
                    merged := components[left_id] | components[right_id], merged
                )
            )
    return [
        (doc_id, len(shingle_set(texts[doc_id], n)), min(components[doc_id]))
        for doc_id in sorted(texts)
    ]


def generate_near_duplicates(seed):
    """Generate texts through successive small edits, so that many pairs fall near any similarity threshold."""
    rng, texts = random.Random(seed), []
    for length in (1, 3, 8, 20, 40, 60, 90, 150, 700):
        variants = [random_words(rng, length, vocabulary=rng.choice([4, 300]))]
        for _ in range(25):
            words = list(rng.choice(variants))
            start = rng.randrange(len(words) + 1)
            words[start : start + rng.randrange(3)] = random_words(
                rng, rng.randrange(2 + length // 20), 300
            )
            variants.append(words)
        texts += map(" ".join, variants)
    rng.shuffle(texts)
    return dict(enumerate(texts))


@pytest.fixture
def verified_pairs(monkeypatch):
    """Record the candidate pairs that reach the verification step."""
    recorded_pairs = []
    original_verify = jaccard._PrefixJoin._verified

    def record_and_verify(join, pairs):
        recorded_pairs.extend(to_sorted_rows(pairs))
        return original_verify(join, pairs)

    monkeypatch.setattr(jaccard._PrefixJoin, "_verified", record_and_verify)
    return recorded_pairs


@pytest.mark.parametrize(("n", "threshold"), [(3, 0.9), (5, 0.8), (1, 0.5)])
def test_edges_between_distinct_texts_match_brute_force(
    spark, n, threshold, verified_pairs
):
    texts = generate_near_duplicates(n)
    edges_df, members_df = jaccard_edges(
        make_documents(spark, texts.values()), n, threshold
    )
    class_ids = dict(to_sorted_rows(members_df.select("doc_id", "class_id")))
    assert all(
        texts[doc_id] == texts[class_id] for doc_id, class_id in class_ids.items()
    )
    expected = list(
        brute_force_edges(
            {doc_id: texts[doc_id] for doc_id in class_ids.values()}, n, threshold
        )
    )
    assert to_sorted_rows(edges_df) == expected
    assert len(verified_pairs) < 1.5 * len(expected)


@pytest.mark.parametrize(("n", "threshold"), [(3, 0.9), (5, 0.8)])
def test_components_match_brute_force(spark, n, threshold, verified_pairs):
    texts = generate_near_duplicates(10 + n)
    components_df = jaccard_components(
        make_documents(spark, texts.values()), n, threshold
    )
    assert to_sorted_rows(components_df) == brute_force_components(texts, n, threshold)
    assert len(verified_pairs) == len(set(verified_pairs))


def test_sample_documents_match_brute_force(spark, supplied_dir):
    texts = dict(
        to_sorted_rows(
            run_corpus_sql(supplied_dir, "SELECT doc_id, text FROM documents")
        )
    )
    assert to_sorted_rows(
        queries.near_duplicate_components(spark, supplied_dir)
    ) == brute_force_components(texts, 3, 0.9)


def test_large_duplicate_clusters_avoid_all_pairs_comparison(spark, verified_pairs):
    rng = random.Random(0)
    base_words = random_words(rng, 200)
    near_duplicates = [
        " ".join([*base_words[: i % 200], f"own{i}", *base_words[i % 200 + 1 :]])
        for i in range(1_500)
    ]
    partial_overlaps = [
        " ".join(base_words[:120] + random_words(rng, 80)) for _ in range(500)
    ]
    components_df = jaccard_components(
        make_documents(
            spark, [*near_duplicates, *[near_duplicates[7]] * 1_500, *partial_overlaps]
        )
    )
    assert [component for *_, component in to_sorted_rows(components_df)] == [
        0
    ] * 3_000 + list(range(3_000, 3_500))
    assert len(verified_pairs) < 10 * len(near_duplicates)


def test_pairs_just_below_threshold_are_pruned(spark, monkeypatch, verified_pairs):
    rng = random.Random(0)
    template = random_words(rng, 186)
    texts = [
        " ".join(template + random_words(rng, suffix_length))
        for suffix_length in [9] * 300 + [16] * 700
    ]
    join_calls = fail_on_call(monkeypatch, jaccard, "tiled_join")
    components_df = jaccard_components(make_documents(spark, texts), n=3, threshold=0.9)
    assert [component for *_, component in to_sorted_rows(components_df)] == [
        0
    ] * 300 + list(range(300, 1_000))
    assert not join_calls and len(verified_pairs) < 600


def test_handles_edge_case_texts(spark):
    long_text = " ".join(f"w{i}" for i in range(60_000))
    ten_shingles = "a b c d e f g h i j k l"
    texts = [
        None,
        "",
        " \t\n",
        "One two",
        "one\x0bTWO ",
        "one\xa0two",
        "É",
        "é",
        ten_shingles,
        ten_shingles[:-2],
        long_text,
        f"{long_text} end",
    ]
    components_df = jaccard_components(
        make_documents_with_ids(
            spark, [*enumerate(texts), (3, texts[3]), (None, ten_shingles)]
        ),
        3,
        0.9,
    )
    expected = brute_force_components(dict(enumerate(texts)), 3, 0.9)
    assert to_sorted_rows(components_df) == [
        *sorted([*expected, expected[3]]),
        (None, 10, 8),
    ]
    assert [component for *_, component in expected] == [
        0,
        1,
        2,
        3,
        3,
        5,
        6,
        7,
        8,
        8,
        10,
        10,
    ]


def test_counts_unshared_shingles_across_many_buckets(spark):
    texts = generate_near_duplicates(1)
    sets = {doc_id: shingle_set(text, 3) for doc_id, text in texts.items()}
    unshared_counts = {
        doc_id: len(
            sets[doc_id].difference(
                *(sets[other_id] for other_id in sets if other_id != doc_id)
            )
        )
        for doc_id in sets
    }
    counts_df = shingles.count_unshared_shingles(
        select_id_and_text(make_documents(spark, texts.values())),
        3,
        total_shingles=600_000_000,
    )
    assert dict(to_sorted_rows(counts_df)) == {
        doc_id: count for doc_id, count in unshared_counts.items() if count
    }


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_corpus_without_words(spark, texts):
    assert to_sorted_rows(jaccard_components(make_documents(spark, texts))) == [
        (doc_id, 0, doc_id) for doc_id in range(len(texts))
    ]

"""Test the block-max index against brute force and toxicity scores against held-out labels. Insults are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shopmetrics.llm import queries
from shopmetrics.llm.block_max import BlockMaxIndex
from shopmetrics.llm.tables import read_corpus_table
from shopmetrics.llm.toxicity import ORDINARY_IDF, ToxicitySettings, score_toxicity
from tests.llm.corpus import (
    make_documents,
    make_documents_with_ids,
    random_words,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows, sample_data_dir, make_df_from_tuples

INSULTS = ["grub", "toad", "oaf"]


def make_labelled_texts(count=300):
    rng = random.Random(0)
    insults = [
        rng.choices(INSULTS, k=rng.randint(1, 6)) if i % 5 == 0 else []
        for i in range(count)
    ]
    return [
        (" ".join(random_words(rng, 30) + words), int(bool(words))) for words in insults
    ]


def make_labels(spark, rows):
    return with_conflicting_columns(
        make_df_from_tuples(spark, rows, "doc_id long, toxic int")
    )


def test_index_matches_brute_force_and_skips_postings():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (3_000, 40)) ** 3 * (rng.random((3_000, 40)) < 0.07)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    sparse_vectors = [(np.flatnonzero(row), row[row > 0]) for row in dense]
    index = BlockMaxIndex(sparse_vectors, 40, block_size=16)
    total_postings = 0
    for query, row in zip(sparse_vectors[:200], dense, strict=False):
        cosines = (dense @ row).round(12)
        expected_ids = [
            i for i in np.argsort(-cosines, kind="stable")[:5] if cosines[i] > 0
        ]
        actual_ids, actual_cosines = index.nearest(query, 5)
        assert actual_ids.tolist() == expected_ids and actual_cosines == pytest.approx(
            cosines[expected_ids]
        )
        total_postings += np.count_nonzero(dense[:, query[0]])
    assert index.postings_read < 0.6 * total_postings


def test_neighbours_are_nearest_examples_by_corpus_wide_tf_idf(spark):
    texts, labels = zip(*make_labelled_texts(), strict=True)
    corpus = [*texts, *["toad"] * 500, "an oaf and an OAF and a toad"]
    term_counts = np.array(
        [[text.lower().split().count(word) for word in INSULTS] for text in corpus]
    )
    idf = 1 + np.log((1 + len(corpus)) / (1 + np.count_nonzero(term_counts, axis=0)))
    vectors = (1 + np.log(np.maximum(term_counts, 1))) * (term_counts > 0) * idf
    non_toxic_counts = np.array(
        [len(text.split()) for text in corpus]
    ) - term_counts.sum(axis=1)
    vectors /= np.hypot(
        np.linalg.norm(vectors, axis=1), ORDINARY_IDF * (1 + np.log1p(non_toxic_counts))
    )[:, None]
    cosines = (vectors[: len(texts)] @ vectors[-1]).round(12)
    nearest_ids = np.argsort(-cosines, kind="stable")[:15]

    scores_df = score_toxicity(
        make_documents(spark, corpus), make_labels(spark, enumerate(labels))
    )
    row = scores_df.filter(F.col("doc_id") == len(corpus) - 1).first()
    assert [
        neighbour.example_id for neighbour in row.neighbours
    ] == nearest_ids.tolist()
    assert [neighbour.cosine for neighbour in row.neighbours] == pytest.approx(
        cosines[nearest_ids]
    )
    assert row.terms == ["oaf", "toad"] and row.score > 0.9


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    data_dir = sample_data_dir("sf0.1")
    predictions_df = queries.toxicity_scores(spark, data_dir).filter("held_out")
    held_out_df = predictions_df.join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    labels, predictions, scores = np.array(
        held_out_df.select("toxic", "predicted", "score").collect()
    ).T
    # About one in sixteen texts labelled toxic contains no toxic term, which limits recall.
    assert labels @ predictions > max(0.9 * labels.sum(), 0.95 * predictions.sum())
    assert np.mean((scores - labels) ** 2) < 0.01 and scores.mean() == pytest.approx(
        labels.mean(), abs=0.01
    )


def test_held_out_labels_do_not_leak_into_scores(spark):
    texts, labels = zip(*make_labelled_texts(), strict=True)
    labels_df = make_labels(spark, enumerate(labels))
    flipped_df = labels_df.withColumn(
        "toxic",
        F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(F.col("toxic")),
    )
    expected_df, actual_df = (
        queries.predict_toxicity(make_documents(spark, texts), df)
        for df in (labels_df, flipped_df)
    )
    assert to_sorted_rows(expected_df.select("doc_id", "score")) == to_sorted_rows(
        actual_df.select("doc_id", "score")
    )


def test_handles_edge_case_rows_and_labels(spark):
    texts, labels = zip(*make_labelled_texts(), strict=True)
    text_with_toxic_suffix = "kind " * 200_000 + "grub toad oaf " * 3
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, text_with_toxic_suffix),
        (-4, "oaf"),
        (-4, "oaf"),
        (None, "oaf"),
    ]
    labels_df = make_labels(
        spark,
        [
            *enumerate(labels),
            (0, 1),
            (-1, 0),
            (-2, None),
            (-3, 7),
            (None, 1),
            (9_999, 1),
        ],
    )
    scores_df = score_toxicity(
        make_documents_with_ids(spark, [*edge_cases, *enumerate(texts)]),
        labels_df,
        ToxicitySettings(5, 250),
    )
    actual = to_sorted_rows(
        scores_df.filter("doc_id < 0 OR doc_id IS NULL").select(
            "doc_id", F.round("score").alias("verdict")
        )
    )
    assert actual == [(-4, 1), (-4, 1), (-3, 1), (-2, 0), (-1, 0), (None, 1)]


@pytest.mark.parametrize(
    ("texts", "labels"), [([], []), (["some text"], []), (["some text"], [(0, 0)])]
)
def test_scores_are_zero_without_toxic_examples(spark, texts, labels):
    scores_df = score_toxicity(make_documents(spark, texts), make_labels(spark, labels))
    assert [row.score for row in scores_df.collect()] == [0.0] * len(texts)

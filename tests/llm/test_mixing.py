"""Tests for source mixing: inverse-CDF Poisson sampling and target source proportions."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopmetrics.llm.mixing import mix_sources, source_rates
from tests.llm.corpus import uses_python_udf, with_conflicting_columns
from tests.support import to_sorted_rows, make_df_from_tuples

CORPUS_SCHEMA = "doc_id long, text string, source string"


def make_corpus(spark, **source_counts):
    sources = Counter(source_counts).elements()
    return make_df_from_tuples(
        spark,
        [(doc_id, "some text", source) for doc_id, source in enumerate(sources)],
        CORPUS_SCHEMA,
    )


def poisson_quantile(probability, rate):
    count, cdf = 0, math.exp(-rate)
    while cdf <= probability:
        count += 1
        cdf += math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
    return count


def test_copy_count_matches_poisson_quantile_of_row_hash(spark):
    corpus_df = make_corpus(spark, web=900, books=97, rare=3)
    weights = {"web": 270, "books": 485, "rare": 3_000}
    rates = {"web": 0.3, "books": 5, "rare": 1_000}
    hashed_rows = corpus_df.select(
        "doc_id", "source", F.xxhash64(F.lit(9), "doc_id", "text")
    ).collect()
    expected = [
        (doc_id, copy)
        for doc_id, source, row_hash in hashed_rows
        for copy in range(poisson_quantile(row_hash % 2**64 / 2**64, rates[source]))
    ]
    assert (
        to_sorted_rows(
            mix_sources(corpus_df, weights, epochs=3.755, seed=9).select(
                "doc_id", "copy"
            )
        )
        == expected
    )


def test_source_proportions_match_weights(spark):
    mixed_df = mix_sources(
        make_corpus(spark, web=9_000, books=900, spam=100),
        {"web": 1, "books": 3, "absent": 50},
        epochs=2,
    )
    assert dict(to_sorted_rows(mixed_df.groupBy("source").count())) == pytest.approx(
        {"web": 5_000, "books": 15_000}, rel=0.05
    )
    assert not uses_python_udf(mixed_df)


def test_temperature_downsamples_large_source(spark):
    assert to_sorted_rows(source_rates(make_corpus(spark, web=90, books=10))) == [
        ("books", 100, pytest.approx(0.25), pytest.approx(2.5)),
        ("web", 900, pytest.approx(0.75), pytest.approx(0.75 / 0.9)),
    ]


def test_order_is_shuffled_and_independent_of_partitioning(spark, large_cluster):
    corpus_df = make_corpus(spark, web=300, books=30)
    order, repartitioned_order = (
        [row.doc_id for row in mix_sources(df).collect()]
        for df in (corpus_df, corpus_df.repartition(7))
    )
    assert order == repartitioned_order
    assert 0.4 < sum(map(int.__lt__, order, order[1:])) / len(order) < 0.6


def test_handles_edge_case_rows(spark):
    edge_cases = [
        (None, None, None),
        (1, "", "a"),
        (2, "x" * 300_000, "b"),
        (3, "twice", "c"),
        (3, "twice", "c"),
    ]
    corpus_df = with_conflicting_columns(
        make_df_from_tuples(spark, edge_cases, CORPUS_SCHEMA)
    )
    mixed_df = mix_sources(
        corpus_df.withColumn("copy", F.lit("old")), temperature=1, epochs=20
    )
    assert mixed_df.columns == [
        *corpus_df.columns,
        "target_share",
        "rate",
        "copy",
        "shuffle_key",
    ]
    counts = Counter(row[:3] for row in mixed_df.collect())
    assert set(counts) == set(edge_cases) and counts[edge_cases[-1]] % 2 == 0


def test_empty_input_or_unmatched_weights_return_no_rows(spark):
    assert mix_sources(make_corpus(spark)).isEmpty()
    assert mix_sources(make_corpus(spark, web=5), {"absent": 1}).isEmpty()

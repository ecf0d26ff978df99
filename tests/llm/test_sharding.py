"""Tests for the Feistel permutation and the shard assignment derived from it."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shopmetrics.llm import queries
from shopmetrics.llm.sharding import assign_shards, permute_index, write_shards
from tests.llm.corpus import (
    make_documents,
    make_documents_with_ids,
    run_corpus_sql,
    uses_python_udf,
)
from tests.support import to_sorted_rows


def global_positions(sharded_df, num_shards):
    return sorted(row.slot * num_shards + row.shard for row in sharded_df.collect())


@pytest.mark.parametrize("total", [1, 2, 3, 5, 17, 1_000, 10_001])
def test_cycle_walking_produces_permutation_of_any_size(spark, total):
    positions_df = spark.range(total).select(
        permute_index(F.col("id"), total, seed=3).alias("position")
    )
    assert to_sorted_rows(positions_df) == [(position,) for position in range(total)]


def test_permutation_is_uncorrelated_with_input_and_other_seeds(spark):
    positions = (
        spark.range(5_000)
        .select("id", *[permute_index(F.col("id"), 5_000, seed) for seed in (0, 1)])
        .collect()
    )
    assert np.abs(np.corrcoef(np.array(positions).T) - np.eye(3)).max() < 0.05


def test_positions_are_independent_of_partitioning(spark, large_cluster):
    docs_df = spark.range(500).select((F.col("id") * 7 - 100).alias("doc_id"))
    expected_df = (
        spark.range(500)
        .select(F.col("id") * 7 - 100, permute_index(F.col("id"), 500, 0))
        .toDF("doc_id", "place")
    )
    for input_df in (docs_df.coalesce(1), docs_df.repartition(5)):
        actual_df = assign_shards(input_df, 7).select(
            "doc_id", (F.col("slot") * 7 + F.col("shard")).alias("place")
        )
        assert to_sorted_rows(actual_df) == to_sorted_rows(expected_df)


def test_edge_case_rows_get_unique_positions_and_keep_columns(spark, large_cluster):
    docs_df = make_documents_with_ids(
        spark, [(None, None), (1, ""), (1, "x" * 500_000), *[(2, "again")] * 40]
    )
    sharded_df = assign_shards(docs_df.withColumn("Shard", F.lit("old")), 4)
    assert sharded_df.columns == [*docs_df.columns, "shard", "slot"]
    assert global_positions(sharded_df, 4) == list(range(43))
    assert Counter(row[:-2] for row in sharded_df.collect()) == Counter(
        map(tuple, docs_df.collect())
    )


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents(spark, []), 4).isEmpty()


def test_written_shards_are_in_slot_order(spark, tmp_path, large_cluster):
    write_shards(assign_shards(spark.range(90).toDF("doc_id"), 3), f"{tmp_path}/shards")
    part_files = sorted((tmp_path / "shards" / "shard=1").glob("*.parquet"))
    assert [
        slot for path in part_files for slot in pq.read_table(path)["slot"].to_pylist()
    ] == list(range(30))


def test_all_documents_are_sharded_without_python_udfs(spark, supplied_dir):
    sharded_df = queries.document_shards(spark, supplied_dir)
    expected_sizes = run_corpus_sql(
        supplied_dir, "SELECT doc_id, strlen(text) + 8 AS size FROM documents"
    )
    assert to_sorted_rows(sharded_df.select("doc_id", "size")) == to_sorted_rows(
        expected_sizes
    )
    assert global_positions(sharded_df, queries.NUM_SHARDS) == list(
        range(len(expected_sizes))
    )
    assert not uses_python_udf(sharded_df)

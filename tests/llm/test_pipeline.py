"""Per-stage and end-to-end tests for the corpus pipeline. The texts and their single toxic term are synthetic."""

import random

import pytest

import corpus_pipeline
from shopmetrics.llm.tables import read_corpus_table, materialise, exclude_documents
from shopmetrics.operators import joins
from tests.llm.corpus import make_documents, random_words, with_conflicting_columns
from tests.support import get_executed_plan, to_sorted_rows, make_df_from_tuples


def write_corpus(spark, data_dir, rows, labels):
    corpus_df = make_df_from_tuples(
        spark, rows, "doc_id long, text string, source string"
    )
    with_conflicting_columns(corpus_df).withColumn(
        "rate", corpus_df.doc_id
    ).write.parquet(f"{data_dir}/documents.parquet")
    make_df_from_tuples(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    texts = {
        doc_id: " ".join(random_words(rng, 100) + ["oaf"] * (doc_id >= 100))
        for doc_id in range(130)
    }
    texts |= {
        200: texts[1].upper(),
        201: f"{texts[2]} and more",
        202: "you oaf",
        203: None,
        204: "long " * 50_000,
    }
    rows = [
        (doc_id, text, rng.choice(["web", "web", None]))
        for doc_id, text in texts.items()
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id in range(130)]
    data_dir = write_corpus(
        spark, tmp_path, [*rows, rows[3], (None, "no id", "web")], labels
    )

    docs_df, ids_by_stage = read_corpus_table(spark, data_dir, "documents"), {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialise(stage(spark, docs_df, data_dir))
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs_df.collect() if row.asDict().get("piece", 0) == 0
        )

    assert ids_by_stage["toxicity"] == sorted([*range(100), 3, 200, 201, 203, 204])
    assert ids_by_stage["exact_dedup"] == [0, *range(2, 100), 200, 201, 203, 204]
    assert ids_by_stage["near_duplicates"] == [0, *range(2, 100), 200, 203, 204]
    assert set(ids_by_stage["mixing"]) < set(ids_by_stage["near_duplicates"]) and len(
        set(ids_by_stage["mixing"])
    ) < len(ids_by_stage["mixing"])
    assert ids_by_stage["packing"] == ids_by_stage["mixing"]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()


@pytest.mark.parametrize(("limit", "is_broadcast"), [(2, True), (1, False)])
def test_excluded_ids_are_broadcast_only_within_row_limit(
    spark, large_cluster, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    docs_df = make_documents(spark, "abcd")
    remaining_df = exclude_documents(
        docs_df, docs_df.filter("doc_id IN (1, 2)")
    ).select("text")
    assert ("Broadcast" in get_executed_plan(remaining_df)) == is_broadcast
    assert to_sorted_rows(remaining_df) == [("a",), ("d",)]

"""Tests for streaming exact deduplication: duplicate groups, state recovery and hash collisions."""

import hashlib

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopmetrics.llm import queries
from shopmetrics.llm.exact_dedup import DedupStream, find_duplicate_groups
from shopmetrics.sources import files
from tests.llm.corpus import make_documents, make_documents_with_ids, run_corpus_sql
from tests.support import assert_same_table, fail_on_call, to_sorted_rows, write_parquet


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "in box é+"


def write_input_batch(input_dir, name, texts_by_id):
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in texts_by_id.items()]
    write_parquet(
        input_dir / f"{name}.parquet",
        rows,
        StructType.fromDDL("doc_id long, text string"),
    )


def test_sample_documents_match_reference_sql(spark, supplied_dir):
    expected = run_corpus_sql(supplied_dir, queries.EXACT_DUPLICATES_SQL)
    assert_same_table(queries.exact_duplicates(spark, supplied_dir), expected)


def test_matching_ignores_only_ascii_case(spark):
    long_text = "Word " * 100_000
    texts = [
        "Café",
        "CAFé",
        "CAFÉ",
        "café ",
        None,
        "",
        long_text + "a",
        long_text + "b",
        long_text.upper() + "B",
    ]
    groups = to_sorted_rows(
        find_duplicate_groups(
            make_documents_with_ids(
                spark, [*enumerate(texts), (2, "CAFÉ"), (None, "Café")]
            )
        )
    )
    assert [row[:4] for row in groups] == [
        (0, 1, 3, False),
        (1, 1, 3, True),
        *[(2, 2, 2, True)] * 2,
        (3, 3, 1, True),
        (4, 5, 2, False),
        (5, 5, 2, True),
        (6, 6, 1, True),
        (7, 8, 2, False),
        (8, 8, 2, True),
        (None, 1, 3, False),
    ]
    assert groups[0][4] == hashlib.sha256("café".encode()).hexdigest()


def test_state_survives_restarts_and_batch_replay_is_idempotent(
    spark, inbox, tmp_path, monkeypatch
):
    def run_stream():
        stream = DedupStream(spark, f"{tmp_path}/stream")
        stream.ingest(str(inbox))
        return stream

    write_input_batch(inbox, "first", {5: "one", 6: "two"})
    run_stream()
    write_input_batch(inbox, "second", {1: "ONE", 9: "Two", 10: "three"})
    fail_on_call(monkeypatch, files, "rename", 1, after_effect=True)
    with pytest.raises(StreamingQueryException, match="Simulated outage"):
        run_stream()
    stream = run_stream()
    assert to_sorted_rows(stream.ledger().select("doc_id", "first_id")) == [
        (1, 5),
        (5, 5),
        (6, 6),
        (9, 6),
        (10, 10),
    ]
    assert to_sorted_rows(stream.groups().select("doc_id", "keep_id")) == [
        (1, 5),
        (5, 5),
        (6, 9),
        (9, 9),
        (10, 10),
    ]


def test_hash_collisions_do_not_merge_distinct_texts(spark, inbox, tmp_path):
    write_input_batch(inbox, "first", {1: "cat", 2: "dog"})
    write_input_batch(inbox, "second[2]", {3: "DOG", 4: "Cat", 5: "eel"})
    stream = DedupStream(
        spark, f"{tmp_path}/stream", digest=lambda text: F.length(text).cast("string")
    )
    stream.ingest(str(inbox), max_files_per_batch=1)
    assert to_sorted_rows(stream.groups().select("doc_id", "keep_id")) == [
        (1, 4),
        (2, 3),
        (3, 3),
        (4, 4),
        (5, 5),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_duplicate_groups(make_documents(spark, [])).isEmpty()

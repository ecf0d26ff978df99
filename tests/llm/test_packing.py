"""Tests for tokenisation, swap-based bin packing and lossless sequence packing."""

import math
import os
import random
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopmetrics.llm import queries
from shopmetrics.llm.bins import best_fit_decreasing, improve_by_swaps
from shopmetrics.llm.packing import assemble_sequences, pack_pieces
from shopmetrics.llm.tokens import (
    ID_TYPE,
    Encoder,
    default_tokenizer_path,
    token_pieces,
)
from tests.llm.corpus import (
    make_documents,
    make_documents_with_ids,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import to_sorted_rows, make_df_from_tuples

FRAGMENTS = [
    *" \n\t\xa0\x1c\x85'aé²_",
    "  ",
    "\n\n",
    "'s",
    "12",
    " a",
    " Ü",
    " to",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def ids_of():
    tokenizer = Tokenizer.from_file(default_tokenizer_path())
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def encoders(request):
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], request.param).read_text(
        encoding="utf-8"
    )
    return Encoder(tokenizer_json), Tokenizer.from_str(tokenizer_json)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_per_word_encoding_matches_reference_tokenizer(encoders, texts):
    encoder, tokenizer = encoders
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
    ] == expected


def test_swaps_use_fewer_bins_than_best_fit():
    lengths = [5, 4, 3, 3, 3, 2]
    greedy_bins = best_fit_decreasing(lengths, 10)
    assert (len(greedy_bins), len(improve_by_swaps(greedy_bins, lengths, 10))) == (3, 2)


def test_swaps_close_most_of_the_gap_to_the_lower_bound():
    lengths = random.Random(0).choices(range(300, 900), k=3_000)
    greedy_bins = best_fit_decreasing(lengths, 2048)
    lower_bound = math.ceil(sum(lengths) / 2048)
    assert (
        len(improve_by_swaps(greedy_bins, lengths, 2048)) - lower_bound
        < (len(greedy_bins) - lower_bound) / 2
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.integers(1, 30), max_size=60))
def test_swaps_preserve_items_and_respect_capacity(lengths):
    bins = improve_by_swaps([[item] for item in range(len(lengths))], lengths, 30)
    assert sorted(item for items in bins for item in items) == list(range(len(lengths)))
    assert all(0 < sum(lengths[item] for item in items) <= 30 for items in bins)


def test_packed_sequences_preserve_all_document_tokens(spark, ids_of):
    rows = [
        (0, None),
        (1, ""),
        (2, " a" * 63),
        (3, " a" * 64),
        (4, "🙂 word\n" * 9_000),
        *[(None, "again")] * 600,
    ]
    pieces_df = token_pieces(make_documents_with_ids(spark, rows), capacity=64)
    packed_df = pack_pieces(
        with_conflicting_columns(pieces_df), capacity=64, group_pieces=300
    )
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, ID_TYPE)
        for row in assemble_sequences(packed_df).collect()
    }
    assert max(map(len, sequences.values())) == 64
    assert sum(map(len, sequences.values())) == sum(
        len(ids_of(text)) for _, text in rows
    )
    expected = {doc_id: ids_of(text) for doc_id, text in rows}
    placements = to_sorted_rows(
        packed_df.select("doc_id", "piece", "start", "length", "sequence_id", "offset")
    )
    for doc_id, piece, start, length, sequence_id, offset in placements:
        assert (
            sequences[sequence_id][offset : offset + length].tolist()
            == expected[doc_id][start : start + length]
        )
        assert piece == 0 or length == 64
    assert [row[:4] for row in placements[:5]] == [
        (0, 0, 0, 1),
        (1, 0, 0, 1),
        (2, 0, 0, 64),
        (3, 0, 0, 1),
        (3, 1, 1, 64),
    ]


def test_sample_documents_pack_near_optimally(spark, supplied_dir, ids_of):
    texts = to_sorted_rows(
        run_corpus_sql(supplied_dir, "SELECT doc_id, text FROM documents")
    )
    token_ids = {doc_id: np.array(ids_of(text), ID_TYPE) for doc_id, text in texts}
    sequence_lengths = Counter()
    for row in queries.packed_pieces(spark, supplied_dir).orderBy("offset").collect():
        assert row.ids_crc32 == zlib.crc32(
            token_ids[row.doc_id][row.start : row.start + row.length]
        )
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        sequence_lengths.total() == sum(map(len, token_ids.values()))
        and max(sequence_lengths.values()) == 2048
    )
    assert len(sequence_lengths) <= math.ceil(sequence_lengths.total() / 2048) + 1


def test_empty_input_returns_no_pieces(spark):
    assert queries.packing_layout(make_documents(spark, [])).isEmpty()


def test_rejects_oversized_and_null_length_pieces(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df_from_tuples(
                spark,
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
                "doc_id long, piece int, length long",
            ),
            8,
        )

"""Tests for chat formatting and round-trip parsing. All conversations are synthetic."""

import hashlib
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from shopmetrics.llm.chat import (
    ChatTemplate,
    format_conversations,
    format_segments,
    format_turns,
    masked_text,
)
from shopmetrics.llm.queries import chat_digests
from tests.llm.corpus import uses_python_udf, with_conflicting_columns
from tests.support import to_sorted_rows, make_df_from_tuples

HEADER_TEMPLATE = ChatTemplate("<|header|>", "«\n", "<|end|>\n", reserved=())


def make_turns(spark, rows):
    return with_conflicting_columns(
        make_df_from_tuples(
            spark, rows, "conv_id long, turn long, role string, text string"
        ).repartition(3)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_content_uses_minimal_escape_level(spark):
    texts = ["a < b && c[0]", "stop </s> a < b", "&#91; and <s>"]
    escaped_df = format_turns(
        make_turns(spark, [(1, turn, "user", text) for turn, text in enumerate(texts)])
    )
    assert to_sorted_rows(escaped_df.select("level", "safe_text")) == [
        (0, "a < b && c[0]"),
        (1, "stop &#60;/s> a < b"),
        (2, "&#38;#91; and &#60;s>"),
    ]


def test_loss_mask_covers_only_assistant_content(spark):
    rows = [
        (1, 2, "assistant", "🙂 [INST]"),
        (1, 1, "user", "héllo"),
        (1, 3, "assistant", "bye"),
    ]
    (row,) = format_conversations(make_turns(spark, rows)).collect()
    assert row.formatted.startswith(
        "[INST]user[/INST]héllo</s>[INST]assistant[/INST]🙂"
    )
    assert [row.formatted[span.start : span.end] for span in row.loss_mask] == [
        "🙂 &#91;INST]",
        "bye",
    ]
    assert row.escaped_turns == 1


@pytest.mark.parametrize("template", [ChatTemplate(), HEADER_TEMPLATE])
def test_random_control_strings_round_trip(spark, template):
    rng = random.Random(0)
    partial_controls = [
        part for control in template.controls for part in (control[:2], control[2:])
    ]
    fragments = [
        *template.controls,
        *partial_controls,
        "&",
        "&#38;",
        "&#60;",
        "#91;",
        "\n",
        "\r",
        "\0",
        "🙂",
        "\\",
        "$1",
        "a",
    ]

    def random_text():
        return "".join(rng.choices(fragments, k=rng.randrange(6)))

    conversations = [
        [
            (rng.choice(["user", "assistant", random_text()]), random_text())
            for _ in range(5)
        ]
        for _ in range(200)
    ]
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in enumerate(conversations)
        for turn, message in enumerate(messages)
    ]
    formatted = F.col("formatted")
    parsed_df = format_conversations(make_turns(spark, rows), template).select(
        "conv_id",
        template.parse(formatted),
        masked_text(formatted, F.col("loss_mask"), template),
        formatted,
    )
    for conv_id, parsed_turns, loss_text, text in parsed_df.collect():
        assert list(map(tuple, parsed_turns)) == conversations[conv_id]
        assert loss_text == "".join(
            content for role, content in conversations[conv_id] if role == "assistant"
        )
        assert [text.count(control) for control in template.controls] == [
            5,
            5,
            5,
            *[0] * len(template.reserved),
        ]


def test_null_and_duplicate_turns_are_ordered_deterministically(spark):
    long_text = "<[" * 150_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, None, None),
        *[(1, 1, "assistant", long_text)] * 2,
        (None, 0, "tool", ""),
    ]
    digests_df = chat_digests(make_turns(spark, rows))
    assert to_sorted_rows(digests_df.drop("formatted_chars")) == [
        (
            1,
            4,
            sha256("\n\n" + f"assistant\n{long_text}\n" * 2 + "user\nlast\n"),
            600_000,
            sha256(long_text * 2),
        ),
        (None, 1, sha256("tool\n\n"), 0, sha256("")),
    ]
    assert not uses_python_udf(digests_df)


def test_large_conversation_segments_span_partitions_and_reassemble(
    spark, large_cluster
):
    regular_rows = [
        (1, turn, ("user", "assistant")[turn % 2], f"é {turn} </s>")
        for turn in range(2_000)
    ]
    edge_cases = [
        *[(1, 7, "assistant", "again")] * 1_000,
        (1, None, None, None),
        (None, 0, "assistant", "x" * 5_000),
    ]
    turns_df = make_turns(spark, regular_rows + edge_cases)
    segments_df = format_segments(turns_df, 1_000)
    segments = sorted(
        segments_df.withColumn("task", F.spark_partition_id()).collect(),
        key=lambda row: row.segment,
    )

    def extract_masked_spans(rows):
        return [
            row.formatted[span.start : span.end]
            for row in rows
            for span in row.loss_mask
        ]

    for conversation in format_conversations(turns_df).collect():
        conv_segments = [row for row in segments if row.conv_id == conversation.conv_id]
        assert "".join(row.formatted for row in conv_segments) == conversation.formatted
        assert extract_masked_spans(conv_segments) == extract_masked_spans(
            [conversation]
        )
    assert max(len(row.formatted) for row in segments if row.conv_id) < 1_050
    assert max(Counter(row.task for row in segments).values()) < len(segments) / 4
    assert not uses_python_udf(segments_df)


def test_empty_input_returns_no_conversations(spark):
    assert chat_digests(make_turns(spark, [])).isEmpty()
    assert format_segments(make_turns(spark, []), 100).isEmpty()


def test_rejects_marker_that_conflicts_with_escape_syntax():
    with pytest.raises(ValueError, match="must not"):
        ChatTemplate(role_start="###")

"""Exact round-trip tests for WARC export and normalisation. The pages and corrupt archives are synthetic."""

import gzip
import hashlib
import json
import random

import pytest
from pyspark.errors import PythonException

from shopmetrics.llm import queries, warc
from tests.llm.corpus import run_corpus_sql, with_conflicting_columns
from tests.support import assert_same_table, to_sorted_rows, make_df_from_tuples


def make_warc_record(record_type, block, extra_headers=""):
    header = f"WARC/1.0\r\nWARC-Type: {record_type}\r\n{extra_headers}content-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


RECORDS = [
    make_warc_record("warcinfo", b"software: test\r\n"),
    make_warc_record(
        "resource",
        random.Random(0).randbytes(3_000_000),
        "WARC-Target-URI:\r\n http://folded.invalid/\r\n",
    ),
    make_warc_record("metadata", b""),
    make_warc_record(
        "response",
        b"HTTP/1.1 200 OK\r\n\r\n" + make_warc_record("decoy", b"x"),
        "Content-Type: application/http\r\n",
    ),
]


def collect_archived_pages(spark, data_dir, pages):
    with_conflicting_columns(
        make_df_from_tuples(spark, pages, "page_id long, url string, html string")
    ).write.parquet(f"{data_dir}/pages.parquet")
    return to_sorted_rows(queries.archived_pages(spark, str(data_dir)))


def test_sample_pages_match_reference_sql(spark, supplied_dir):
    expected = run_corpus_sql(supplied_dir, queries.ARCHIVED_PAGES_SQL)
    assert_same_table(queries.archived_pages(spark, supplied_dir), expected)


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    input_dir = tmp_path / "in put"
    output_dir = tmp_path / "out é%"
    input_dir.mkdir()
    (input_dir / "whole 1.warc.gz").write_bytes(gzip.compress(b"".join(RECORDS), 1))
    (input_dir / "members.warc.gz").write_bytes(
        b"".join(gzip.compress(record, 1) for record in RECORDS)
    )
    summary_df = warc.normalise_archives(spark, str(input_dir), str(output_dir))
    assert to_sorted_rows(summary_df.drop("bytes")) == [
        ("members.warc.gz", 4),
        ("whole 1.warc.gz", 4),
    ]
    for name, _, size in to_sorted_rows(summary_df):
        content = (output_dir / name).read_bytes()
        index = map(
            json.loads,
            (output_dir / f"{name}{warc.INDEX_SUFFIX}").read_text().splitlines(),
        )
        assert [
            gzip.decompress(content[entry["offset"] :][: entry["length"]])
            for entry in index
        ] == RECORDS
        assert len(content) == size

    entries_df = warc.read_index(spark, str(output_dir)).filter(
        "archive LIKE 'whole%' AND record_type LIKE 'res%'"
    )
    assert to_sorted_rows(
        warc.read_records(spark, str(output_dir), entries_df).select(
            "record_type", "url", "payload"
        )
    ) == [
        ("resource", "http://folded.invalid/", random.Random(0).randbytes(3_000_000)),
        ("response", None, make_warc_record("decoy", b"x")),
    ]


@pytest.mark.parametrize(
    "content",
    [
        gzip.compress(RECORDS[0] * 9)[:-12],
        gzip.compress(RECORDS[0][:-9]),
        gzip.compress(b"hello\n"),
        b"not gzip",
    ],
    ids=["cut stream", "cut block", "no header", "no gzip"],
)
def test_corrupt_archive_fails_job_and_writes_no_output(spark, tmp_path, content):
    (tmp_path / "bad.warc.gz").write_bytes(content)
    with pytest.raises(PythonException, match="bad.warc.gz is damaged"):
        warc.normalise_archives(spark, str(tmp_path), f"{tmp_path}/out")
    assert not list(tmp_path.glob("out/bad*"))


def test_only_large_duplicate_payloads_become_revisit_records(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    nested_record = RECORDS[3].decode() + "\0\r"
    html = [
        large_html,
        large_html,
        large_html,
        small_html,
        small_html,
        None,
        "",
        nested_record,
        "y" * 2_000_000,
    ]
    urls = [
        None,
        "http://a.invalid/\r\nContent-Length: 1",
        "",
        *["http://b.invalid/ü"] * 6,
    ]
    pages = [
        *zip(range(9), urls, html, strict=True),
        (0, None, large_html),
        (None, None, large_html),
    ]

    def make_expected_row(page_id, text):
        payload = (text or "").encode()
        type_and_reference = ("revisit", 2) if page_id in (0, 1) else ("response", None)
        return (
            page_id,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            *type_and_reference,
        )

    sorted_pages = [pages[0], *pages[:9], pages[-1]]
    assert collect_archived_pages(spark, tmp_path, pages) == [
        make_expected_row(page_id, text) for page_id, _, text in sorted_pages
    ]


def test_empty_input_returns_no_records(spark, tmp_path):
    assert collect_archived_pages(spark, tmp_path, []) == []

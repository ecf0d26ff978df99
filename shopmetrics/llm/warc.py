"""WARC archives (ISO 28500): exporting pages, normalising whole-file gzip, and reading by index.

An archive compressed as a single gzip stream is not splittable, so one task must read it from the start.
Normalisation decompresses it once, writes each record as a separate gzip member, and stores the member offsets
in a sidecar index, giving any task random access to any record. Tasks stream one record at a time through
``pyarrow.fs``, so archives can be of any size and on any supported filesystem, such as HDFS, S3 or a local mount.
"""

import gzip
import json
import posixpath
import re
import uuid
import zlib
from collections.abc import Iterator
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from shopmetrics.literals import literal_table
from shopmetrics.llm.tables import (
    SMALL_BATCH_CONF,
    materialise,
    temporary_store,
    text_or_empty,
)
from shopmetrics.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    repartition_for_compute,
)
from shopmetrics.session import temporary_settings
from shopmetrics.sources import files

INDEX_SUFFIX = ".idx.jsonl"
_INDEX_SCHEMA = "archive string, offset long, length long, record_type string, record_id string, url string"
_RECORDS_SCHEMA = pa.schema(
    dict.fromkeys(
        ("record_id", "record_type", "url", "page_id", "refers_to"), pa.string()
    )
    | {"payload": pa.binary()}
)
# Defined by the WARC standard: the line terminator, the blank line after headers and blocks, and the revisit profile.
_CRLF = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_HEADER_BYTES = 16 << 20
_CHUNK_BYTES = 1 << 20
_SLICE_BYTES = 8 << 20
_HEADER_END_RE = re.compile(rb"\n\r?\n")
_HEADER_FOLD_RE = re.compile(r"\r\n[ \t]+")


def write_pages(
    pages: DataFrame,
    output_dir: str,
    captured_at: str = "1970-01-01T00:00:00Z",
    min_revisit_bytes: int = 1000,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory of whole-file gzip archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated by SHA-256: the page with the largest id is written
    as a response record and the others as revisit records that refer to it. Pages with a null id are always
    responses. Null html becomes an empty payload, a null URL becomes ``about:blank``, and spaces, tabs and line
    breaks in URLs are percent-encoded. Duplicate rows produce duplicate records, extra columns are ignored, and
    empty input produces an archive with no records.
    """
    page_id = F.col("page_id")
    payload = F.col("payload")
    payloads = pages.select(
        page_id.cast("long").alias("page_id"),
        "url",
        text_or_empty("html").alias("payload"),
    )
    payloads = payloads.withColumn("content", F.sha2(payload, 256))
    with temporary_store(pages.sparkSession, "warc-revisits") as persist:
        large_pages = persist(
            payloads.where(F.octet_length(payload) >= min_revisit_bytes).select(
                "page_id", "content"
            )
        )
        originals = large_pages.groupBy("content").agg(F.max(page_id).alias("original"))
        revisits = persist(
            null_safe_join(large_pages, originals, ["content"])
            .where(page_id != F.col("original"))
            .distinct()
        )
        records = payloads.join(
            broadcast_if_small(revisits), ["page_id", "content"], "left"
        ).select(_record(captured_at))
        options = {
            "compression": "gzip",
            "zlib.compress.level": "BEST_SPEED",
            "lineSep": _CRLF * 2,
        }
        with temporary_settings(pages.sparkSession, SMALL_BATCH_CONF):
            records.write.options(**options).text(output_dir)


def normalise_archives(
    spark: SparkSession, source_dir: str, target_dir: str, level: int = 3
) -> DataFrame:
    """Rewrite each ``*.gz`` archive in ``source_dir`` with one gzip member per record and a sidecar index.

    Record bytes and order are preserved; ``level`` is the gzip compression level. Multi-member input is also
    supported. Returns one row per new ``archive`` with its ``records`` and ``bytes``. Files are moved to their final
    names only when complete, with the index last, so failed or duplicate task attempts are safe. A truncated or
    malformed archive fails the job with an error naming the file. ``target_dir`` must not contain any files.
    """
    if files.list_entries(spark, target_dir):
        raise FileExistsError(f"{target_dir} is not empty.")
    target_dir = files.qualify_path(spark, target_dir)

    def normalise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch["path"].to_pylist():
                yield pa.RecordBatch.from_pylist(
                    [_normalise_archive(path, target_dir, level)]
                )

    archives = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.gz")
        .load(source_dir)
        .select("path")
    )
    return materialise(
        archives.mapInArrow(
            normalise_batches, "archive string, records long, bytes long"
        )
    )


def read_index(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read the sidecar indexes: ``archive``, ``offset``, ``length``, ``record_type``, ``record_id`` and ``url``."""
    if not files.exists(spark, archive_dir):
        return literal_table(spark, [], _INDEX_SCHEMA)
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .options(pathGlobFilter=f"*{INDEX_SUFFIX}", mode="FAILFAST")
        .json(archive_dir)
    )


def read_records(
    spark: SparkSession, archive_dir: str, index: DataFrame | None = None
) -> DataFrame:
    """Read all records from normalised archives, or only those listed in ``index`` if it is given.

    Returns ``record_id``, ``record_type``, ``url``, ``page_id``, ``refers_to`` (the original record id of a revisit)
    and ``payload`` (the content block without its HTTP headers). Tasks read byte ranges of the archives.
    """
    archive_dir = files.qualify_path(spark, archive_dir)
    entries = (read_index(spark, archive_dir) if index is None else index).select(
        "archive", "offset", "length"
    )
    slices = repartition_for_compute(
        entries.withColumn("slice", F.floor(F.col("offset") / _SLICE_BYTES)),
        "archive",
        "slice",
    )
    records = slices.sortWithinPartitions("archive", "offset").mapInArrow(
        lambda batches: _to_record_batches(_fetch_records(archive_dir, batches)),
        from_arrow_schema(_RECORDS_SCHEMA),
    )
    return records.withColumn("page_id", F.col("page_id").try_cast("long"))


def _record(captured_at: str) -> Column:
    """Serialise a row as a WARC record, without the trailing blank line."""
    payload = F.col("payload")
    is_revisit = F.col("original").isNotNull()

    def build_record_id(id_column: str) -> Column:
        digest = F.md5(F.concat_ws(":", id_column, "content"))
        return F.regexp_replace(
            digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
        )

    def build_header(start_line: str, fields: dict[str, Column]) -> Column:
        # Fields with null values are omitted.
        lines = [
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        ]
        return F.concat_ws(_CRLF, F.lit(start_line), *lines, F.lit(_CRLF))

    url = F.coalesce(F.col("url").cast("string"), F.lit("about:blank"))
    for character in " \t\r\n":
        url = F.replace(url, F.lit(character), F.lit(quote(character)))
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length(payload),
    }
    http_header = build_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, "").otherwise(payload)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": build_record_id("page_id"),
        "WARC-Date": F.lit(captured_at),
        "WARC-Target-URI": url,
        "WARC-Page-ID": F.col("page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "content"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, build_record_id("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(build_header("WARC/1.1", warc_fields), http_header, body)


def _normalise_archive(path: str, target_dir: str, level: int) -> dict:
    source_fs, source_path = _resolve_filesystem(path)
    target_fs, target_path = _resolve_filesystem(target_dir)
    name = posixpath.basename(source_path)
    name = name if name.endswith(".warc.gz") else f"{name}.warc.gz"
    temp_path = f"{target_path}/_attempt-{uuid.uuid4().hex}"
    target_fs.create_dir(target_path)
    record_count = offset = 0
    with (
        source_fs.open_input_stream(source_path, compression=None) as compressed,
        target_fs.open_output_stream(
            temp_path, compression=None, buffer_size=_CHUNK_BYTES
        ) as archive,
        target_fs.open_output_stream(
            temp_path + INDEX_SUFFIX, compression=None, buffer_size=_CHUNK_BYTES
        ) as index,
    ):
        stream = gzip.GzipFile(fileobj=compressed, mode="rb")
        try:
            while header := _read_header(stream):
                fields = _parse_header_fields(header)
                length = _copy_record(
                    header, int(fields["content-length"]), stream, archive, level
                )
                entry = {
                    "archive": name,
                    "offset": offset,
                    "length": length,
                    **_record_identifiers(fields),
                }
                index.write(json.dumps(entry).encode() + b"\n")
                record_count, offset = record_count + 1, offset + length
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(
                f"{path} is damaged at record {record_count + 1}: {error!r}"
            ) from error
    for suffix in ("", INDEX_SUFFIX):
        target_fs.move(temp_path + suffix, f"{target_path}/{name}{suffix}")
    return {"archive": name, "records": record_count, "bytes": offset}


def _read_header(stream: BinaryIO) -> bytes:
    """Read the next record's header, including its trailing blank line. Return empty bytes at EOF."""
    header = bytearray()
    while line := stream.readline(_MAX_HEADER_BYTES):
        if line.strip(b"\r\n"):
            header += line
            if not header.startswith(b"WARC/") or len(header) > _MAX_HEADER_BYTES:
                raise ValueError("no WARC header where a record should begin")
        elif header:
            return bytes(header + line)
    if header:
        raise EOFError("the header is cut off")
    return b""


def _copy_record(
    header: bytes, block_bytes: int, stream: BinaryIO, archive: BinaryIO, level: int
) -> int:
    """Write the header and its content block from ``stream`` as one gzip member; return the compressed length."""
    compressor = zlib.compressobj(level, wbits=_GZIP_WBITS)
    length = archive.write(compressor.compress(header))
    while block_bytes > 0:
        chunk = stream.read(min(block_bytes, _CHUNK_BYTES))
        if not chunk:
            raise EOFError("the block is cut off")
        block_bytes -= len(chunk)
        length += archive.write(compressor.compress(chunk))
    return length + archive.write(compressor.compress(_BLANK_LINE) + compressor.flush())


def _fetch_records(
    archive_dir: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    fs, base_path = _resolve_filesystem(archive_dir)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for (name, _), slice_entries in groupby(
        entries, lambda entry: (entry["archive"], entry["slice"])
    ):
        slice_entries = list(slice_entries)
        start = slice_entries[0]["offset"]
        end = slice_entries[-1]["offset"] + slice_entries[-1]["length"]
        with fs.open_input_file(f"{base_path}/{name}") as archive:
            compressed = memoryview(archive.read_at(end - start, start))
        for entry in slice_entries:
            yield _parse_record(
                zlib.decompress(
                    compressed[entry["offset"] - start :][: entry["length"]],
                    _GZIP_WBITS,
                )
            )


def _parse_record(record: bytes) -> dict:
    header, body = _HEADER_END_RE.split(record, maxsplit=1)
    fields = _parse_header_fields(header)
    payload = body[: int(fields["content-length"])]
    if fields.get("content-type", "").startswith("application/http"):
        payload = b"".join(_HEADER_END_RE.split(payload, maxsplit=1)[1:])
    references = {
        "page_id": fields.get("warc-page-id"),
        "refers_to": fields.get("warc-refers-to"),
    }
    return {**_record_identifiers(fields), **references, "payload": payload}


def _to_record_batches(records: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record["payload"]) + 256
        if batch_bytes >= 4 * _CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(batch, _RECORDS_SCHEMA)
            batch, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, _RECORDS_SCHEMA)


def _parse_header_fields(header: bytes) -> dict[str, str]:
    """Parse a header into a dict keyed by lowercase field name, unfolding continuation lines."""
    lines = _HEADER_FOLD_RE.sub(" ", header.decode(errors="replace")).split("\n")[1:]
    return {
        name.lower(): value.strip(" \t\r")
        for name, _, value in (line.partition(":") for line in lines)
    }


def _record_identifiers(fields: dict[str, str]) -> dict[str, str | None]:
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
    }


def _resolve_filesystem(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style path (not percent-encoded, ``s3a`` scheme for S3) to a PyArrow filesystem and path."""
    return FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", qualified_path), safe="/:@")
    )

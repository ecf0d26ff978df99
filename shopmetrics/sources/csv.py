"""Bronze layer I/O for CSV files with a header, with columns mapped by position or by name.

A path may be a file, a glob or a landing directory. Each entry in a landing directory is either a file or
a directory of part files, as Spark writes for large exports; both are identified by the entry's name.
"""

import csv
from collections import defaultdict
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shopmetrics.literals import literal_table
from shopmetrics.operators.cleaning import with_parsed_numbers
from shopmetrics.operators.ordering import with_read_order_index
from shopmetrics.schemas import EVENT_COLUMNS
from shopmetrics.sources import files

# Default number of records to load when previewing an export.
DEFAULT_RECORD_LIMIT = 10_000_000

# Quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {**_DIALECT, "mode": "PERMISSIVE", "recursiveFileLookup": "true"}
_STRING_SCHEMA = StructType([StructField(name, StringType()) for name in EVENT_COLUMNS])
_SPLIT_COLUMNS = ("file_name", "part", "split_start")
_BATCH_GROWTH_FACTOR = 4
_REQUIRED_COLUMNS = ("event_time", "user_id")
_CONCURRENT_HEADER_READS = 16


def csv_scan(
    spark: SparkSession,
    path: str,
    allow_infinite: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read raw events by column position and add ``file_name``. Empty, missing and unparseable fields become null.

    ``allow_infinite`` accepts infinite prices. ``multiline`` accepts line breaks inside quoted fields,
    at the cost of reading each file in a single task.
    """
    _require_input(spark, path)
    # Only multiline reads need an explicit line separator, which is detected from the header.
    file_groups = _group_files_by_header(spark, path) if multiline else {"": [path]}
    dfs = [
        _read_fields(spark, path, paths, EVENT_COLUMNS, header, multiline)
        for header, paths in file_groups.items()
    ]
    return _union_and_parse(spark, dfs, allow_infinite)


def csv_scan_by_header(
    spark: SparkSession,
    paths: Sequence[str],
    allow_infinite: bool = False,
    multiline: bool = False,
) -> DataFrame:
    """Read raw events like :func:`csv_scan`, but map columns by each file's header, ignoring order and case.

    Unknown columns are ignored and missing ones are null. A header without ``event_time`` or ``user_id`` raises
    ``ValueError`` before any record is read. Files with the same header are read together.
    """
    dfs = []
    for path in paths:
        _require_input(spark, path)
        for header, file_paths in _group_files_by_header(spark, path).items():
            columns = [
                name.strip().lower()
                for name in next(csv.reader([header.lstrip("\ufeff")]))
            ]
            if missing := [name for name in _REQUIRED_COLUMNS if name not in columns]:
                raise ValueError(
                    f"The header of {file_paths[0]} lacks {' and '.join(missing)}."
                )
            dfs.append(
                _read_fields(spark, path, file_paths, columns, header, multiline)
            )
    return _union_and_parse(spark, dfs, allow_infinite)


def csv_scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read any CSV with a header using schema inference, which takes an extra pass over the data."""
    _require_input(spark, path)
    return spark.read.options(**_READ_OPTIONS, inferSchema="true").csv(path)


def csv_scan_prefix(
    spark: SparkSession,
    path: str,
    n: int = DEFAULT_RECORD_LIMIT,
    allow_infinite: bool = False,
) -> DataFrame:
    """Read the first ``n`` raw events in file name and line order, with a 1-based ``row_no``."""
    events_df = _with_input_split(csv_scan(spark, path, allow_infinite))
    pruned_df = events_df.filter(
        _leading_splits_filter(events_df, files.list_entries(spark, path), n)
    )
    numbered_df = with_read_order_index(pruned_df, _SPLIT_COLUMNS, "row_no")
    return numbered_df.filter(F.col("row_no") <= n).select("row_no", *EVENT_COLUMNS)


def csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every line verbatim, even if blank or malformed, as ``file_name``, ``line_no`` and ``raw_line``."""
    _require_input(spark, path)
    text_df = spark.read.option("recursiveFileLookup", "true").text(path)
    lines_df = _with_input_split(
        text_df.select(_file_name(spark, path), F.col("value").alias("raw_line"))
    )
    numbered_df = with_read_order_index(
        lines_df, _SPLIT_COLUMNS[1:], "line_no", by=["file_name"]
    )
    return numbered_df.select("file_name", "line_no", "raw_line")


def csv_stream(
    spark: SparkSession, landing_dir: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Stream raw events from the files that arrive in a landing directory."""
    # By default, Spark ignores files modified more than a week before the newest one.
    reader = spark.readStream.schema(_STRING_SCHEMA).options(
        **_READ_OPTIONS, maxFileAge="36500d"
    )
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return with_parsed_numbers(reader.csv(landing_dir))


def csv_export(
    df: DataFrame,
    path: str,
    records_per_part: int = 1_000_000,
    compression: str = "none",
) -> None:
    """Write events to a new directory of CSV part files, each small enough for a single-task multiline read."""
    df.write.options(
        **_DIALECT, maxRecordsPerFile=records_per_part, compression=compression
    ).csv(path)


def _group_files_by_header(spark: SparkSession, path: str) -> dict[str, list[str]]:
    """Group glob-escaped file paths by header line, including its line ending. Only the headers are read."""
    file_uris = spark.read.option("recursiveFileLookup", "true").text(path).inputFiles()
    file_paths = sorted(map(unquote, file_uris))
    file_groups = defaultdict(list)
    with ThreadPoolExecutor(_CONCURRENT_HEADER_READS) as pool:
        for file, header in zip(
            file_paths,
            pool.map(partial(files.first_line, spark), file_paths),
            strict=True,
        ):
            if header:
                file_groups[header].append(files.escape_glob(file))
    return file_groups


def _read_fields(
    spark: SparkSession,
    path: str,
    file_paths: list[str],
    columns: Sequence[str],
    header: str,
    multiline: bool,
) -> DataFrame:
    """Read the event columns as strings from files under ``path`` whose fields are ordered as in ``columns``."""
    line_sep = "\r\n" if header.endswith("\r\n") else "\n"
    options = {
        **_READ_OPTIONS,
        **({"multiLine": "true", "lineSep": line_sep} if multiline else {}),
    }
    schema = StructType(
        [StructField(f"field_{index}", StringType()) for index in range(len(columns))]
    )
    fields = [
        (
            F.col(f"field_{columns.index(name)}")
            if name in columns
            else F.lit(None).cast("string")
        ).alias(name)
        for name in EVENT_COLUMNS
    ]
    return (
        spark.read.schema(schema)
        .options(**options)
        .csv(file_paths)
        .select(_file_name(spark, path), *fields)
    )


def _union_and_parse(
    spark: SparkSession, dfs: list[DataFrame], allow_infinite: bool
) -> DataFrame:
    empty_dfs = [
        literal_table(
            spark,
            [],
            StructType([StructField("file_name", StringType()), *_STRING_SCHEMA]),
        )
    ]
    return with_parsed_numbers(
        reduce(DataFrame.union, dfs or empty_dfs), allow_infinite
    )


def _require_input(spark: SparkSession, path: str) -> None:
    if not files.exists(spark, path) and not files.list_entries(spark, path):
        raise FileNotFoundError(f"The input {path} does not exist.")


def _file_name(spark: SparkSession, path: str) -> Column:
    """Return the name under which :func:`files.list_entries` lists each row's source file."""
    depth = len(files.qualify_path(spark, path).split("/"))
    position = depth + 1 if files.is_folder(spark, path) else depth
    encoded = F.substring_index(
        F.substring_index("_metadata.file_path", "/", position), "/", -1
    )
    decoded = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    return F.when(encoded.contains("%"), decoded).otherwise(encoded).alias("file_name")


def _with_input_split(df: DataFrame) -> DataFrame:
    """Add the file path and byte range of each row's input split."""
    metadata = df.metadataColumn("_metadata")
    start = metadata["file_block_start"]
    return df.withColumns(
        {
            "part": metadata["file_path"],
            "split_start": start,
            "split_end": start + metadata["file_block_length"],
        }
    )


def _leading_splits_filter(df: DataFrame, file_names: list[str], n: int) -> Column:
    """Build a predicate for the input splits that contain the first ``n`` records.

    Records are counted per split, starting with the first file alone and continuing in growing batches of files.
    This opens fewer than four times as many files as the first ``n`` records span.
    """
    files_scanned = total_records = 0
    while files_scanned < len(file_names):
        batch = file_names[files_scanned : max(_BATCH_GROWTH_FACTOR * files_scanned, 1)]
        batch_df = df.filter(F.col("file_name").between(batch[0], batch[-1]))
        for name, part, end, count in sorted(
            batch_df.groupBy(*_SPLIT_COLUMNS[:2], "split_end").count().collect()
        ):
            total_records += count
            if total_records >= n:
                before_end = (F.col("part") < part) | (
                    (F.col("part") == part) & (F.col("split_start") < end)
                )
                return (F.col("file_name") <= name) & (
                    (F.col("file_name") < name) | before_end
                )
        files_scanned += len(batch)
    return F.lit(True)

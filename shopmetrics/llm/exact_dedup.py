"""Exact deduplication as a stateful stream over Parquet files of documents.

For every digest seen, RocksDB stores the id of the first document with that digest and the location (file and
row) of its text, with no expiry. Texts are never stored in state. When a later document matches a digest, both
texts are fetched by location and compared in full, so a hash collision cannot merge different texts.

A stream's folder contains digest occurrences (``sightings``), checkpointed ``state`` and results (``ledger``).
Reruns process only new files. Processed files must stay in place, since the stored locations refer to them.
"""

import string
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from shopmetrics.literals import literal_table
from shopmetrics.llm.tables import (
    SMALL_BATCH_CONF,
    select_id_and_text,
    materialise,
    temporary_folder,
    text_or_empty,
)
from shopmetrics.operators.joins import broadcast_if_small, null_safe_join
from shopmetrics.session import isolated_session
from shopmetrics.sources import files

_TEXTS_SCHEMA = "doc_id long, text string"
_OCCURRENCES_SCHEMA = "digest string, doc_id long, file string, row long"
_LEDGER_SCHEMA = "doc_id long, digest string, first_id long, colliding_text string"

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STREAM_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # All state stores on an executor share one memory budget, and none preallocates disk space.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "64",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
    **SMALL_BATCH_CONF,
}

TextFunction = Callable[[Column], Column]


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def sha256(text: Column) -> Column:
    """Return the SHA-256 digest of the UTF-8 encoded text as lowercase hex."""
    return F.sha2(text, 256)


class DedupStream:
    """A restartable deduplication stream that stores its state in ``folder``.

    Texts are duplicates if they are identical after ``normalise``. Neither function may change between runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        normalise: TextFunction = lower_ascii,
        digest: TextFunction = sha256,
    ):
        self._spark = spark
        self._folder = folder
        self._digest = digest
        self._text = normalise(text_or_empty())

    def ingest(self, source: str, max_files_per_batch: int = 10_000) -> None:
        """Incrementally process new Parquet files from ``source``, which is a folder or a single file."""
        session = isolated_session(self._spark, _STREAM_CONF)

        def read_stream(path: str, schema: str) -> DataFrame:
            # Effectively disable the age limit so that files with old timestamps are still processed.
            options = {
                "maxFilesPerTrigger": max_files_per_batch,
                "maxFileAge": "36500d",
            }
            return session.readStream.schema(schema).options(**options).parquet(path)

        def run_available_now(writer: DataStreamWriter, checkpoint_name: str) -> None:
            writer = writer.option(
                "checkpointLocation", f"{self._folder}/{checkpoint_name}"
            )
            writer.trigger(availableNow=True).start().awaitTermination()

        # Hash in a separate query, so the stateful query reads narrow rows and does not scan the texts twice.
        documents = read_stream(self._as_stream_source(source), _TEXTS_SCHEMA)
        hashed = documents.select(
            self._digest(self._text).alias("digest"), "doc_id", *_row_location_columns()
        )
        run_available_now(
            hashed.writeStream.format("parquet").option(
                "path", f"{self._folder}/sightings"
            ),
            "hashing",
        )

        occurrences = read_stream(f"{self._folder}/sightings", _OCCURRENCES_SCHEMA)
        # The batch timestamp is the first struct field, so a digest's entry never changes once written. With
        # partial aggregation, a text with millions of duplicates reaches its state store only once per task.
        timestamped = occurrences.withColumn("seen_at", F.current_timestamp())
        first_seen = timestamped.groupBy("digest").agg(
            F.min(F.struct("seen_at", "doc_id", "file", "row")).alias("first")
        )
        combined = occurrences.unionByName(first_seen, allowMissingColumns=True)
        run_available_now(
            combined.writeStream.outputMode("update").foreachBatch(self._record),
            "state",
        )

    def ledger(self) -> DataFrame:
        """Return each ingested document's ``doc_id``, its ``digest`` and the ``first_id`` stored for that digest.

        ``colliding_text`` is null unless the document's normalised text differs from that of the first document.
        """
        if not files.exists(self._spark, f"{self._folder}/ledger"):
            return literal_table(self._spark, [], _LEDGER_SCHEMA)
        return (
            self._spark.read.schema(_LEDGER_SCHEMA)
            .parquet(f"{self._folder}/ledger")
            .drop("batch")
        )

    def groups(self) -> DataFrame:
        """Return each document's ``keep_id`` (its group's largest id), ``group_size``, ``kept`` and ``digest``."""
        ledger = self.ledger()
        group_keys = ["first_id", "digest", "colliding_text"]
        groups = ledger.groupBy(*group_keys).agg(
            F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
        )
        is_kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
        return null_safe_join(ledger, groups, group_keys).select(
            "doc_id", "keep_id", "group_size", is_kept.alias("kept"), "digest"
        )

    def _record(self, batch: DataFrame, batch_id: int) -> None:
        """Atomically append a micro-batch to the ledger; a replayed batch only rebuilds the state."""
        target_path = f"{self._folder}/ledger/batch={batch_id}"
        with temporary_folder(self._spark, "dedup-batch") as temp_dir:
            batch.write.parquet(f"{temp_dir}/batch")
            if files.exists(self._spark, target_path):
                return
            # Read with the caller's session, where adaptive query execution handles join skew from hot digests.
            combined = self._spark.read.schema(batch.schema).parquet(
                f"{temp_dir}/batch"
            )
            first_seen = combined.filter(F.col("first").isNotNull()).select(
                "digest", "first"
            )
            matched = null_safe_join(
                combined.filter(F.col("first").isNull()).drop("first"),
                first_seen,
                ["digest"],
            )
            staging_path = f"{self._folder}/ledger/_pending-{uuid.uuid4().hex}"
            materialise(
                self._check_hits(materialise(matched, f"{temp_dir}/matched"), temp_dir),
                staging_path,
            )
            files.rename(self._spark, staging_path, target_path)

    def _check_hits(self, matched: DataFrame, temp_dir: str) -> DataFrame:
        """Build ledger rows, checking each occurrence against its digest's ``first`` entry for a hash collision."""
        is_first = (F.col("file") == F.col("first.file")) & (
            F.col("row") == F.col("first.row")
        )
        hits = matched.filter(~is_first)
        locations = hits.select("file", "row").union(
            hits.select("first.file", "first.row").distinct()
        )
        texts = materialise(
            self._fetch(materialise(locations, f"{temp_dir}/wanted")),
            f"{temp_dir}/texts",
        )
        hits_with_text = hits.join(texts, ["file", "row"]).withColumns(
            {"file": F.col("first.file"), "row": F.col("first.row")}
        )
        text_pairs = null_safe_join(
            hits_with_text,
            texts.withColumnRenamed("text", "first_text"),
            ["file", "row"],
        )
        columns = ["doc_id", "digest", F.col("first.doc_id").alias("first_id")]
        colliding_text = F.when(F.col("text") != F.col("first_text"), F.col("text"))
        checked = text_pairs.select(*columns, colliding_text.alias("colliding_text"))
        return checked.unionByName(
            matched.filter(is_first).select(*columns), allowMissingColumns=True
        )

    def _fetch(self, locations: DataFrame) -> DataFrame:
        """Fetch the normalised ``text`` at each location, reading only the referenced files."""
        paths = [
            files.escape_glob(unquote(row.file))
            for row in locations.select("file").distinct().collect()
        ]
        if not paths:
            return locations.withColumn("text", F.lit(""))
        source_texts = (
            self._spark.read.schema(_TEXTS_SCHEMA)
            .parquet(*paths)
            .select(*_row_location_columns(), "text")
        )
        # A hash is a much smaller join key than a path. False positives are harmless, as they are never looked up.
        location_hashes = broadcast_if_small(
            locations.select(F.xxhash64("file", "row").alias("mark"))
        )
        fetched = source_texts.join(
            location_hashes, F.xxhash64("file", "row") == F.col("mark"), "left_semi"
        )
        return fetched.withColumn("text", self._text)

    def _as_stream_source(self, path: str) -> str:
        """Return a folder or glob, as file streams require; a single file becomes a glob matching only that file."""
        if files.is_folder(self._spark, path):
            return files.escape_glob(path)
        if not files.exists(self._spark, path):
            raise FileNotFoundError(f"There are no documents at {path}.")
        folder, _, name = files.escape_glob(
            files.qualify_path(self._spark, path)
        ).rpartition("/")
        return f"{folder}/{{{name}}}"


def find_duplicate_groups_in_files(spark: SparkSession, source: str) -> DataFrame:
    """Run a temporary stream once over a Parquet table and return its :meth:`DedupStream.groups`.

    Texts are duplicates if they are identical after ASCII lowercasing; a null text is treated as empty. A null id
    sorts lowest. Duplicate rows count towards ``group_size`` and get the same ``kept`` value. Other columns are
    ignored, and empty input gives empty output.
    """
    with temporary_folder(spark, "dedup") as folder:
        stream = DedupStream(spark, folder)
        stream.ingest(source)
        return materialise(stream.groups())


def find_duplicate_groups(documents: DataFrame) -> DataFrame:
    """Stage a DataFrame's texts in the shared folder and run :func:`find_duplicate_groups_in_files` on them."""
    spark = documents.sparkSession
    with temporary_folder(spark, "dedup-spool") as folder:
        materialise(select_id_and_text(documents), f"{folder}/texts")
        return find_duplicate_groups_in_files(spark, f"{folder}/texts")


def _row_location_columns() -> list[Column]:
    return [
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.row_index").alias("row"),
    ]

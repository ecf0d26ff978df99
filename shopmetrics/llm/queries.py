"""Queries that run the corpus operators on full tables with production parameters.

Each query takes a Spark session and a data directory. Large outputs, such as token ids and payloads, are
reported as digests so that two runs can be compared cheaply.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm import (
    exact_dedup,
    jaccard,
    mixing,
    packing,
    pii,
    sharding,
    tokens,
    toxicity,
    vector_search,
    warc,
)
from shopmetrics.llm.chat import ChatTemplate, format_conversations, masked_text
from shopmetrics.llm.pii_patterns import BASE_KINDS
from shopmetrics.llm.tables import (
    read_corpus_table,
    materialise,
    temporary_folder,
    text_or_empty,
)
from shopmetrics.operators.joins import null_safe_join
from shopmetrics.sources.tables import table_path

NUM_SHARDS = 24
ROW_OVERHEAD_BYTES = 8
QUERY_ID_STEP = 100


def is_held_out() -> Column:
    """Return a predicate for the 20% holdout set, whose labels must not be used for training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def predict_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Score toxicity without the ``held_out`` labels, and include the ``predicted`` class and supporting evidence."""
    scores = toxicity.score_toxicity(documents, labels.filter(~is_held_out()))
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return scores.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "neighbours",
        "terms",
    )


def packing_layout(documents: DataFrame) -> DataFrame:
    """Return each document piece's position in the packed 2048-token sequences, with a checksum of its token ids."""
    pieces = (
        tokens.token_pieces(documents)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )
    return packing.pack_pieces(pieces)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Hash each conversation's turns and the text its loss mask selects, both extracted from the formatted text."""
    template = ChatTemplate()
    formatted = F.col("formatted")
    parsed = format_conversations(turns, template).select(
        "conv_id",
        template.parse(formatted).alias("turns"),
        masked_text(formatted, F.col("loss_mask"), template).alias("loss"),
        F.length(formatted).cast("long").alias("formatted_chars"),
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's toxicity probability from its nearest labelled neighbours."""
    documents, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return predict_toxicity(documents, labels)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components linked by Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard.jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), n=3, threshold=0.9
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base span counts and digest, and all its ``spans`` as ``kind:start:end`` text."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_kind(kind: str) -> Column:
        return (
            F.size(F.filter(base_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    base_spans = F.filter("spans", lambda span: span["is_base"])
    detections = pii.detect_pii(read_corpus_table(spark, data_dir, "documents"))
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_kind, BASE_KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the :func:`packing_layout` of all documents."""
    return packing_layout(read_corpus_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign shards and slots, balanced by row count (the ``law``). Assignments may change as the corpus grows."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + ROW_OVERHEAD_BYTES).alias(
            "size"
        ),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    return sharding.assign_shards(materialise(documents), NUM_SHARDS).withColumn(
        "grown_shard", F.lit(None).cast("int")
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip pages through normalised WARC archives; revisit records report the referenced response's payload."""
    with temporary_folder(spark, "warc") as temp_dir:
        warc.write_pages(
            read_corpus_table(spark, data_dir, "pages"), f"{temp_dir}/whole"
        )
        warc.normalise_archives(spark, f"{temp_dir}/whole", f"{temp_dir}/indexed")
        records = warc.read_records(spark, f"{temp_dir}/indexed").withColumns(
            {
                "payload_bytes": F.octet_length("payload").cast("long"),
                "payload_digest": F.sha1("payload"),
            }
        )
        records = materialise(records.drop("payload", "url"))
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = F.col("record_type") == "revisit"
    responses = records.filter(~is_revisit).select(
        "record_id", F.col("page_id").alias("response"), *payload_cols
    )
    pages = records.select(
        "page_id",
        "record_type",
        F.coalesce("refers_to", "record_id").alias("record_id"),
    )
    refers_to = F.when(is_revisit, F.col("response")).alias("refers_to")
    return null_safe_join(pages, responses.distinct(), ["record_id"]).select(
        "page_id", *payload_cols, "record_type", refers_to
    )


ARCHIVED_PAGES_SQL = """
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
       if(is_revisit, 'revisit', 'response') AS record_type, if(is_revisit, response, NULL) AS refers_to
FROM (SELECT page_id, coalesce(html, '') AS payload, max(page_id) OVER (PARTITION BY payload) AS response,
             strlen(payload) >= 1000 AND page_id < response AS is_revisit
      FROM pages)
"""


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch of documents, weighting each source by the square root of its size."""
    return mixing.mix_sources(read_corpus_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group."""
    groups = exact_dedup.find_duplicate_groups_in_files(
        spark, table_path(data_dir, "documents")
    )
    return groups.withColumnRenamed("digest", "text_sha256")


EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(folded) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS folded
      FROM documents)
WINDOW same AS (PARTITION BY folded)
"""


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 other embeddings by inner product for each embedding whose id is divisible by 100."""
    vectors = vector_search.quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return vector_search.top_k_by_inner_product(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors
    )


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(1024 * x::DOUBLE)) AS vector FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scores AS (
    SELECT query.vec_id AS query_id, other.vec_id, list_inner_product(query.vector, other.vector)::BIGINT AS score
    FROM vectors query JOIN vectors other ON query.vec_id % 100 = 0 AND query.vec_id <> other.vec_id
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 10
"""

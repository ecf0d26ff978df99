"""Pipeline that turns raw documents into packed training sequences.

Filters toxic documents, removes exact and near duplicates, then mixes the rest by source and packs it. Every stage
takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and all but the last preserve the
document schema. Each filter drops the rows its operator rejects, plus rows with a null id, which it cannot check.
Null text is treated as empty, extra columns pass through unchanged, and empty input produces empty output.
"""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.llm import exact_dedup, jaccard, mixing, packing, tokens
from shopmetrics.llm.queries import packing_layout, predict_toxicity
from shopmetrics.llm.tables import (
    read_corpus_table,
    restore_passthrough_columns,
    alias_passthrough_columns,
    materialise,
    exclude_documents,
)
from shopmetrics.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose predicted toxicity probability exceeds 0.5, based on the ``labels`` table."""
    predictions = predict_toxicity(docs, read_corpus_table(spark, sf_dir, "labels"))
    return exclude_documents(docs, predictions.filter(F.col("predicted") == 1))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id.

    If the retained row is itself duplicated, only one copy is kept.
    """
    groups = exact_dedup.find_duplicate_groups(docs)
    retained_docs = exclude_documents(docs, groups.filter(~F.col("kept")))
    # Ids are unique in a well-formed corpus, and checking for duplicates is far cheaper than shuffling all the text.
    duplicate_ids = (
        groups.filter("kept")
        .groupBy("doc_id", "digest")
        .count()
        .filter(F.col("count") > 1)
    )
    return (
        retained_docs
        if duplicate_ids.isEmpty()
        else retained_docs.dropDuplicates(["doc_id", "text"])
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of near duplicates (Jaccard threshold 0.8, five-word shingles)."""
    components = jaccard.jaccard_components(docs, n=5, threshold=0.8)
    return exclude_documents(
        docs, components.filter(F.col("doc_id") != F.col("component_id"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, downweighting large sources. Oversampled documents keep their ids."""
    return restore_passthrough_columns(
        mixing.mix_sources(
            docs.select(*alias_passthrough_columns(docs), "doc_id", "text", "source")
        ),
        docs,
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise every row, including duplicates, and pack the pieces into 2048-token sequences."""
    return packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_duplicates", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return each piece's position in the packed sequences."""
    return _apply(STAGES, spark, sf_dir)


def training_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Like :func:`run`, but carry the token ids through packing and return the assembled sequences."""
    mixed_docs = _apply(STAGES[:-1], spark, sf_dir)
    return packing.assemble_sequences(
        packing.pack_pieces(tokens.token_pieces(mixed_docs))
    )


def _apply(
    stages: Sequence[tuple[str, Callable[..., DataFrame]]],
    spark: SparkSession,
    sf_dir: str,
) -> DataFrame:
    """Run the stages in order, materialising each result as Parquet for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in stages:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "tables", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    options = parser.parse_args()
    training_sequences(build_session("corpus pipeline"), options.tables).write.parquet(
        options.output
    )

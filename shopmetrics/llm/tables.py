"""Table utilities shared by the corpus operators."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmetrics.operators.joins import broadcast_if_small
from shopmetrics.session import temporary_settings
from shopmetrics.sources.files import ManagedFolders
from shopmetrics.sources.tables import table_path
from shopmetrics.workspace import new_scratch_path

# Spark's default batch sizes assume small rows; batches of full documents take hundreds of megabytes.
SMALL_BATCH_CONF = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table such as ``documents`` or ``labels``, inferring the schema from its Parquet files."""
    return spark.read.parquet(table_path(data_dir, name))


def materialise(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` once to a new Parquet table, by default in the shared scratch directory, and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "corpus")
    with temporary_settings(spark, SMALL_BATCH_CONF):
        df.write.option("parquet.block.size", 16 << 20).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new folder in the shared scratch directory and delete it on exit."""
    managed_folders = ManagedFolders(spark)
    try:
        yield managed_folders.create(new_scratch_path(spark, label))
    finally:
        managed_folders.discard()


@contextmanager
def temporary_store(
    spark: SparkSession, label: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a variant of :func:`materialise` whose tables are deleted when the ``with`` block exits."""
    with temporary_folder(spark, label) as temp_dir:
        yield lambda df: materialise(df, f"{temp_dir}/{uuid.uuid4().hex}")


def exclude_documents(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    """Anti-join ``documents`` against ``rejected`` on ``doc_id``, also dropping rows with a null ``doc_id``."""
    ids = broadcast_if_small(materialise(rejected.select("doc_id")))
    return documents.join(
        ids, documents["doc_id"] == ids["doc_id"], "left_anti"
    ).filter(F.col("doc_id").isNotNull())


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with the empty string."""
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def alias_passthrough_columns(df: DataFrame) -> list[Column]:
    """Give the input columns positional aliases to avoid name collisions with intermediate columns."""
    quoted_names = ("`" + name.replace("`", "``") + "`" for name in df.columns)
    return [
        F.col(name).alias(f"aside_{index}") for index, name in enumerate(quoted_names)
    ]


def restore_passthrough_columns(
    aliased_df: DataFrame, original_df: DataFrame, /, **new_cols: Column
) -> DataFrame:
    """Undo :func:`alias_passthrough_columns` and append ``new_cols``, replacing any columns of the same name."""
    retained = [
        (index, name)
        for index, name in enumerate(original_df.columns)
        if name.lower() not in new_cols
    ]
    restored_cols = [F.col(f"aside_{index}").alias(name) for index, name in retained]
    return aliased_df.select(
        *restored_cols, *[column.alias(name) for name, column in new_cols.items()]
    )

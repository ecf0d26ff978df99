"""Read-only inspection of the stored layers after a run."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopmetrics import schemas
from shopmetrics.errors import SPARK_ERRORS, summarize_error
from shopmetrics.literals import literal_table
from shopmetrics.operators.profiling import PREVIEW_ROWS
from shopmetrics.sources import files
from shopmetrics.sources.parquet import parquet_scan

logger = logging.getLogger(__name__)

_DECLARED_SCHEMAS = {"silver": schemas.SILVER, "gold": schemas.GOLD}
_REPORT_SCHEMA = (
    "layer string, readable boolean, n_rows bigint, schema_text string, error string"
)


def layer_report(spark: SparkSession, layer_paths: Mapping[str, str]) -> DataFrame:
    """Return the row count and stored schema of each Parquet layer, and log five sample rows from each.

    An unreadable layer is reported with its error, and the remaining layers are still checked.
    """
    report_rows = []
    for name, path in layer_paths.items():
        try:
            layer_df = _read_layer(spark, path, _DECLARED_SCHEMAS.get(name))
            row_count, sample = layer_df.count(), layer_df.select(
                *_cast_to_strings(layer_df)
            ).take(PREVIEW_ROWS)
        except (FileNotFoundError, *SPARK_ERRORS) as error:
            logger.warning(
                "The %s layer is unreadable: %s", name, summarize_error(error)
            )
            report_rows.append((name, False, None, None, summarize_error(error)))
        else:
            logger.info(
                "The %s layer has %d rows%s",
                name,
                row_count,
                "".join(f"\n  {row.asDict()}" for row in sample),
            )
            report_rows.append(
                (name, True, row_count, layer_df.schema.simpleString(), None)
            )
    return literal_table(spark, report_rows, _REPORT_SCHEMA)


def _read_layer(
    spark: SparkSession, path: str, fallback_schema: StructType | None
) -> DataFrame:
    """Read a layer, inferring its schema. An empty partitioned table has no files, so it uses ``fallback_schema``."""
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist.")
    return parquet_scan(
        spark, path, None if files.list_entries(spark, path) else fallback_schema
    )


def _cast_to_strings(df: DataFrame) -> list:
    return [df[name].cast("string") for name in df.columns]

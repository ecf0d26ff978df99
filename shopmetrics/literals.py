"""Build small DataFrames from Python literals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType


def literal_table(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few literal rows. Unlike ``createDataFrame``, this starts no Python workers."""
    row_type = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    structs = [F.struct(*map(F.lit, row)).cast(row_type) for row in rows]
    df = spark.range(0, 1, 1, 1).select(
        F.inline(F.array(*structs).cast(ArrayType(row_type)))
    )
    return df if rows else df.limit(0)

"""Test helpers for building small input tables and comparing results with DuckDB."""

import os
import re
from collections.abc import Callable, Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopmetrics import schemas
from shopmetrics.operators.cleaning import clean_events, build_silver_events
from shopmetrics.session import temporary_settings
from shopmetrics.sources.tables import INPUT_TABLES
from shopmetrics.workspace import new_scratch_path

CSV_HEADER = ",".join(schemas.EVENT_COLUMNS)


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def instant(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def event(
    time: str | None = "2020-04-01 12:00:00", event_type: str | None = "view", **changes
) -> dict:
    """Build a raw event, using valid defaults for any field not overridden."""
    return {
        "event_time": time and f"{time} UTC",
        "event_type": event_type,
        "product_id": 1,
        "category_id": 2_000_000_000_000_000_001,
        "category_code": "toys.kite",
        "brand": "acme",
        "price": 10.0,
        "user_id": 100,
        "user_session": "s1",
    } | changes


def _to_arrow_table(rows: Iterable[Mapping], schema: StructType) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def make_df(
    spark: SparkSession,
    rows: Iterable[Mapping],
    schema: StructType = schemas.RAW_EVENTS,
) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def make_silver_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return build_silver_events(make_df(spark, rows))


def make_cleaned_df(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return clean_events(make_df(spark, rows))


def make_df_from_tuples(
    spark: SparkSession, rows: Iterable[tuple], schema_ddl: str
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    return make_df(
        spark, [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_parquet(
    path: Path, rows: Iterable[Mapping], schema: StructType = schemas.RAW_EVENTS
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(rows, schema), path)


def csv_line(row: Mapping) -> str:
    def format_field(value: object) -> str:
        text = "" if value is None else str(value).replace("\n", " ")
        return (
            '"' + text.replace('"', '""') + '"' if '"' in text or "," in text else text
        )

    return ",".join(format_field(row[name]) for name in schemas.EVENT_COLUMNS)


def write_csv(path: Path, records: Iterable[Mapping | str]) -> str:
    """Write a CSV file with a header; each record is an event or a raw CSV line."""
    lines = [
        CSV_HEADER,
        *(
            record if isinstance(record, str) else csv_line(record)
            for record in records
        ),
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def write_tables(data_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to a directory as Parquet; omitted tables are written empty."""
    for name, schema in INPUT_TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", tables.get(name, []), schema)
    return str(data_dir)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in INPUT_TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(sql))


def _sort_table(result: DataFrame | pa.Table) -> pa.Table:
    """Return an Arrow table sorted by all columns, with timestamps in UTC regardless of the host time zone."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    utc_types = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    table = table.cast(pa.schema(zip(table.column_names, utc_types, strict=True)))
    # Sort by floating-point columns last so that rounding errors cannot change the row order.
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])


def to_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect a result as sorted tuples, nulls last."""
    return list(
        zip(
            *[column.to_pylist() for column in _sort_table(result).columns], strict=True
        )
    )


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding errors."""
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    assert (
        actual.schema == expected.schema
    ), f"{actual.schema}\ninstead of\n{expected.schema}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"The nulls in {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            np.testing.assert_equal(
                actual_col.to_pylist(), expected_col.to_pylist(), err_msg=name
            )


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that a DataFrame matches the result of a DuckDB query on the input tables in ``data_dir``."""
    assert_same_table(df, run_sql(data_dir, sql))


def get_parquet_mtimes(root_dir: Path | str) -> dict[str, int]:
    """Map each Parquet file under a directory to its modification time, to detect which files a job rewrote."""
    return {
        str(path.relative_to(root_dir)): path.stat().st_mtime_ns
        for path in Path(root_dir).rglob("*.parquet")
    }


def fail_on_call(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    name: str,
    *failing_calls: int,
    after_effect: bool = False,
) -> list[tuple]:
    """Patch a function to raise ``OSError`` on the given calls (1-based); return the live list of recorded calls.

    With ``after_effect``, a failing call runs the original function first, simulating a crash just after it completes.
    """
    original, calls = getattr(target, name), []

    def call_or_fail(*args, **kwargs):
        calls.append(args)
        if len(calls) not in failing_calls:
            return original(*args, **kwargs)
        if after_effect:
            original(*args, **kwargs)
        raise OSError("Simulated outage")

    monkeypatch.setattr(target, name, call_or_fail)
    return calls


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the shuffle records written while ``action`` runs."""
    return sum(collect_task_metrics(spark, action, "Shuffle Records Written"))


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows read from storage while ``action`` runs."""
    return sum(collect_task_metrics(spark, action, "Records Read"))


def measure_peak_task_memory_mb(
    spark: SparkSession, query: Callable[[SparkSession, str], DataFrame], data_dir: str
) -> float:
    """Return a query's peak per-task execution memory in MB, as if shuffle partitions were too large to coalesce."""

    def run_query() -> None:
        query(spark, data_dir).write.format("noop").mode("overwrite").save()

    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        return (
            max(collect_task_metrics(spark, run_query, "Peak Execution Memory")) / 1e6
        )


def collect_task_metrics(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> list[int]:
    """Run ``action`` with a temporary event log listener and return the given metric for every task."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = Path(new_scratch_path(spark, "events"))
    log_dir.mkdir(parents=True)
    conf = (
        context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "work", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    return list(
        map(int, re.findall(rf'"{metric}":(\d+)', (log_dir / "work").read_text()))
    )

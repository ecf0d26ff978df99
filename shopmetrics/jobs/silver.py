"""Bronze to silver: load the raw CSV export into the typed event table."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopmetrics.operators.cleaning import build_silver_events
from shopmetrics.operators.profiling import malformed_times
from shopmetrics.schemas import EVENT_COLUMNS
from shopmetrics.session import isolated_session
from shopmetrics.sources import files
from shopmetrics.sources.csv import csv_scan, csv_scan_by_header
from shopmetrics.sources.parquet import DatedTable, silver_table
from shopmetrics.workspace import checkpoint

logger = logging.getLogger(__name__)


class MalformedTimestampsError(ValueError):
    """Raised when a strict load finds malformed event timestamps. ``findings`` lists them with their row counts."""

    def __init__(self, findings: DataFrame, example: str):
        super().__init__(
            f"The load was refused because of malformed event times such as {example!r}."
        )
        self.findings = findings


@dataclass(frozen=True)
class LoadReport:
    """Row counts before and after cleaning.

    ``rows_in`` is counted while the export is read, so recomputation after an executor failure can
    inflate it. ``rows_clean`` is counted by the tasks that write the table, and is exact.
    """

    rows_in: int
    rows_clean: int


def replace_silver(
    raw_df: DataFrame,
    path: str,
    strict: bool = False,
    write_obs: Observation | None = None,
) -> DatedTable:
    """Overwrite the silver table at ``path`` with the raw events that have a user ID and a valid timestamp.

    In ``strict`` mode, any malformed timestamp raises :class:`MalformedTimestampsError` before the table is
    modified. Rows with missing timestamps are dropped in either mode. ``file_name`` is preserved if present.
    ``write_obs`` records the number of rows written in its ``rows`` metric.
    """
    if strict:
        malformed_df = checkpoint(malformed_times(raw_df))
        if example := malformed_df.first():
            raise MalformedTimestampsError(malformed_df, example.event_time)
    silver = silver_table(raw_df.sparkSession, path)
    events_df = build_silver_events(
        raw_df.select(*EVENT_COLUMNS, *{"file_name"}.intersection(raw_df.columns))
    )
    silver.overwrite(
        events_df.withColumn("arrived_at", F.lit(None).cast("timestamp")), write_obs
    )
    return silver


def bronze_to_silver(
    spark: SparkSession,
    input_path: str | Sequence[str],
    output_path: str,
    strict: bool = False,
    multiline: bool = False,
    landed: bool = False,
) -> LoadReport:
    """Overwrite the silver table from one or more CSV exports. A non-strict load reads them only once.

    Columns are matched by each file's header, and a file missing the timestamp or user column is rejected before
    silver is modified. Set ``landed`` to read feed files by column position instead, as their headers are unreliable.
    ``multiline`` allows line breaks inside quoted fields.
    """
    paths = [input_path] if isinstance(input_path, str) else input_path
    for path in paths:
        files.validate_input_outside_output(spark, path, output_path)
    # An Observation makes its session unserialisable, which would break MLlib models in the caller's session.
    session = isolated_session(spark)
    if landed:
        raw_df = reduce(
            DataFrame.union,
            [csv_scan(session, path, multiline=multiline) for path in paths],
        )
    else:
        raw_df = csv_scan_by_header(
            session, paths, allow_infinite=True, multiline=multiline
        )
    logger.info("Read %s as %s", input_path, raw_df.schema.simpleString())
    read_obs, write_obs = Observation(), Observation()
    replace_silver(
        raw_df if strict else raw_df.observe(read_obs, F.count("*").alias("rows")),
        output_path,
        strict,
        write_obs,
    )
    rows_clean = write_obs.get["rows"]
    # Spark discards the observed metrics of a stage that produces no rows.
    rows_in = read_obs.get["rows"] if rows_clean and not strict else raw_df.count()
    logger.info(
        "Wrote %s: %d rows before cleaning, %d after", output_path, rows_in, rows_clean
    )
    return LoadReport(rows_in, rows_clean)

"""Run untrusted ad hoc SQL against the gold table."""

import json
import logging
import re
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import TypeVar

from pyspark.errors import ParseException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType
from pyspark.util import inheritable_thread_target

from shopmetrics.errors import SPARK_ERRORS, summarize_error
from shopmetrics.jobs.gold import SERVING_TABLE
from shopmetrics.operators.ordering import with_running_totals
from shopmetrics.session import isolated_session
from shopmetrics.sources.parquet import gold_table
from shopmetrics.workspace import new_scratch_path

logger = logging.getLogger(__name__)
Outcome = TypeVar("Outcome")

_MAX_CONCURRENT_STATEMENTS = 8
_SESSION_CONF = {
    # Prevent statements from reading files by path or accessing environment variables.
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    # Statements are written in ANSI SQL.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.ansi.doubleQuotedIdentifiers": "true",
    "spark.sql.session.timeZone": "UTC",
}
# Query plan nodes that run arbitrary code: reflect() and its aliases, and TRANSFORM.
_CODE_EXECUTION_NODES = {
    "CallMethodViaReflection",
    "TryReflect",
    "ScriptTransformation",
}
_CELLS_TYPE = "array<struct<text_value: string, number_value: double>>"
_QUOTED_OR_COMMENT_RE = re.compile(
    r"""('(?:[^'\\]|\\.)*'|"[^"]*"|`[^`]*`)|--[^\n]*|/\*.*?\*/""", re.DOTALL
)
# Only used to choose the error message for a statement that has already been rejected.
_WRITE_KEYWORD_RE = re.compile(
    r"\b(?:ALTER|CREATE|DELETE|DROP|INSERT|MERGE|TRUNCATE|UPDATE)\b", re.IGNORECASE
)


class RejectedStatementError(ValueError):
    """Raised when a statement is not a single read-only query on the gold table."""


STATEMENT_ERRORS = (RejectedStatementError, *SPARK_ERRORS)


class GoldSqlSession:
    """A session of its own that offers stored gold, with all its dates, as ``daily_product_metrics``."""

    def __init__(self, spark: SparkSession, gold_path: str):
        self._session = isolated_session(spark, _SESSION_CONF)
        gold_table(self._session, gold_path).require().read().createTempView(
            SERVING_TABLE
        )

    def query(
        self, sql: str | None, args: Mapping[str, object] | None = None
    ) -> DataFrame:
        """Return a lazy DataFrame for one read-only query, with ``args`` bound to its named parameters.

        Any other statement raises one of ``STATEMENT_ERRORS`` before it can take effect. This protects the
        data but does not limit resource usage: a query may still be expensive.
        """
        if not sql or "".join(
            _QUOTED_OR_COMMENT_RE.sub(lambda match: match[1] or "", sql).split()
        ).endswith(";;"):
            raise RejectedStatementError(
                "The statement is empty, or is followed by an empty one."
            )
        try:
            # Spark executes writes eagerly, so validate first with DESCRIBE QUERY, which accepts only a single query.
            self._session.sql(f"DESCRIBE QUERY {sql}", args)
        except ParseException as error:
            if _WRITE_KEYWORD_RE.search(_QUOTED_OR_COMMENT_RE.sub(" ", sql)):
                raise RejectedStatementError(
                    "Changes are not allowed: the metrics can only be read."
                ) from error
            raise
        result = self._session.sql(sql, args)
        for node in _plan_nodes(result):
            node_type = node["class"].rpartition(".")[2]
            if node_type in _CODE_EXECUTION_NODES:
                raise RejectedStatementError(
                    "A statement may not run scripts or Java methods."
                )
            if node_type == "SubqueryAlias" and node["identifier"]["qualifier"]:
                raise RejectedStatementError(
                    f"A statement may read no table but {SERVING_TABLE}."
                )
        return result


@dataclass(frozen=True)
class StatementResults:
    """Combined result ``rows``, with ``statement_id``, ``row_no`` and ``row_count``, and errors by statement id."""

    rows: DataFrame
    errors: dict[int, Exception]


def run_statements(
    session: GoldSqlSession,
    statements: DataFrame,
    to_content: Callable[[DataFrame], DataFrame],
    content_type: str,
) -> StatementResults:
    """Run every ``sql_text`` and convert each result row to a single ``content`` value using ``to_content``.

    Results are written to shared storage as they are computed, so they can be any size. The statements themselves
    are collected, since they are handwritten and must be submitted from the driver anyway.
    """
    spark = statements.sparkSession
    temp_dir = new_scratch_path(spark, "answers")

    def write_result(statement: Row) -> Exception | None:
        try:
            result = to_content(session.query(statement.sql_text))
            tagged = result.select(
                F.lit(statement.statement_id).cast("bigint"),
                F.monotonically_increasing_id(),
                "*",
            )
            tagged.toDF("statement_id", "position", "content").write.parquet(
                f"{temp_dir}/{statement.statement_id}"
            )
        except STATEMENT_ERRORS as error:
            logger.warning(
                "Statement %d failed: %s",
                statement.statement_id,
                summarize_error(error),
            )
            return error
        return None

    statement_rows = statements.select("statement_id", "sql_text").collect()
    errors = _run_concurrently(spark, write_result, statement_rows)
    errors_by_id = {
        statement.statement_id: error
        for statement, error in zip(statement_rows, errors, strict=True)
    }
    paths = [
        f"{temp_dir}/{statement_id}"
        for statement_id, error in errors_by_id.items()
        if error is None
    ]
    results = spark.read.schema(
        f"statement_id bigint, position bigint, content {content_type}"
    ).parquet(*paths)
    rows = with_running_totals(
        results, ["position"], {"rows": F.lit(1)}, by=["statement_id"]
    ).select(
        "statement_id",
        (F.col("rows_before") + 1).alias("row_no"),
        F.col("rows_total").alias("row_count"),
        "content",
    )
    return StatementResults(
        rows,
        {
            statement_id: error
            for statement_id, error in errors_by_id.items()
            if error is not None
        },
    )


def run_statements_as_cells(
    session: GoldSqlSession, statements: DataFrame
) -> DataFrame:
    """Run every ``sql_text`` and return one row per result cell, with the statement's ``status``.

    An empty result produces one ``ok`` row with null cell columns. A rejected or failed statement produces one
    ``error`` row, and its error message is logged.
    """
    results = run_statements(session, statements, _to_cells, _CELLS_TYPE)
    cells = results.rows.select(
        "statement_id", "row_no", F.posexplode("content").alias("index", "cell")
    ).select(
        "statement_id", "row_no", (F.col("index") + 1).alias("column_no"), "cell.*"
    )
    empty_or_failed = statements.select("statement_id").subtract(
        results.rows.select("statement_id").distinct()
    )
    status = F.when(
        F.col("statement_id").isin(list(results.errors)), "error"
    ).otherwise("ok")
    return cells.unionByName(empty_or_failed, allowMissingColumns=True).select(
        "statement_id",
        status.alias("status"),
        "row_no",
        "column_no",
        "text_value",
        "number_value",
    )


def with_positional_names(result: DataFrame) -> DataFrame:
    """Rename columns by position, since a query's column names may be duplicated or contain special characters."""
    return result.toDF(*[f"column_{index}" for index in range(len(result.columns))])


def _run_concurrently(
    spark: SparkSession, run: Callable[[Row], Outcome], statements: Iterable[Row]
) -> list[Outcome]:
    """Run statements concurrently, since one rarely saturates a cluster, and return the results in input order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_STATEMENTS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), statement)
            for statement in statements
        ]
        return [future.result() for future in futures]


def _plan_nodes(result: DataFrame) -> list[dict]:
    """Return all operators and expressions in the resolved plan, where obfuscated SQL cannot hide a name."""
    objects: list[dict] = []

    def collect_object(obj: dict) -> dict:
        objects.append(obj)
        return obj

    json.loads(
        result._jdf.queryExecution().analyzed().toJSON(), object_hook=collect_object
    )
    return [node for node in objects if "class" in node]


def _to_cells(result: DataFrame) -> DataFrame:
    """Convert each row to an array of cell structs."""

    def build_cell(name: str, is_fractional: bool) -> Column:
        text, number = (
            (F.lit(None), F.col(name)) if is_fractional else (F.col(name), F.lit(None))
        )
        return F.struct(
            text.cast("string").alias("text_value"),
            number.cast("double").alias("number_value"),
        )

    renamed = with_positional_names(result)
    cells = [
        build_cell(field.name, isinstance(field.dataType, FractionalType))
        for field in renamed.schema
    ]
    return renamed.select(F.array(*cells).cast(_CELLS_TYPE))

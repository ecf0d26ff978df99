"""Answer logged analyst questions by querying the gold table."""

from pyspark.sql import DataFrame, SparkSession

from shopmetrics.jobs.adhoc_sql import GoldSqlSession, run_statements_as_cells
from shopmetrics.jobs.chat import answer_logged_questions
from shopmetrics.plans import inputs
from shopmetrics.sources.tables import read_table


def gold_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each logged statement and return its result cells; anything but a read-only query is an error."""
    return run_statements_as_cells(
        _create_console(spark, data_dir), read_table(spark, data_dir, "chat_statements")
    )


def chat_answer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each logged question in natural language using its model-generated SQL."""
    return answer_logged_questions(
        _create_console(spark, data_dir), read_table(spark, data_dir, "chat_statements")
    )


def _create_console(spark: SparkSession, data_dir: str) -> GoldSqlSession:
    return GoldSqlSession(spark, inputs.create_gold_table(spark, data_dir).path)

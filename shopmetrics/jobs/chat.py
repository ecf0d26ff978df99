"""Text-to-SQL over gold: answer analysts' questions in natural language using a language model.

The library bundles no model and calls no service. A model is any callable that maps a prompt to a response.
Spark formats each result row as one sentence, so answer length grows with the row count.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import islice

from pyspark.errors import AnalysisException, ParseException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, NumericType, StructField

from shopmetrics import schemas
from shopmetrics.errors import summarize_error
from shopmetrics.jobs.adhoc_sql import (
    STATEMENT_ERRORS,
    GoldSqlSession,
    RejectedStatementError,
    run_statements,
    with_positional_names,
)
from shopmetrics.jobs.gold import SERVING_TABLE
from shopmetrics.literals import literal_table
from shopmetrics.workspace import checkpoint

LanguageModel = Callable[[str], str]

_NO_RESULTS_MESSAGE = "Nothing in the metrics matches that."
# Common noun suffixes of measure names.
_MEASURE_NOUNS = (
    "average",
    "count",
    "gain",
    "price",
    "rank",
    "rate",
    "result",
    "revenue",
    "share",
    "total",
)
_SQL_PROMPT = """Write one read-only Spark SQL query that answers the question. Reply with the SQL alone.
The only table is {table} ({columns}).
It has one row per date, product, category and brand; unique_users cannot be added up across rows.
Question: {question}"""
_REPAIR_PROMPT = "{prompt}\nThis attempt failed: {sql}\n{problem}"
_ANSWER_PROMPT = """Answer the question in its own language, using only these findings.
Question: {question}
Findings: {findings}"""


@dataclass(frozen=True)
class Answer:
    """The attempted SQL, whether it succeeded, and the user-facing response."""

    sql: str | None
    ok: bool
    text: str


def ask(
    session: GoldSqlSession,
    question: str,
    model: LanguageModel,
    retries: int = 2,
    page_rows: int = 200,
) -> Answer:
    """Prompt the model to generate SQL for a question, retry on failure, and summarise the results.

    All result rows are sent to the model, ``page_rows`` per prompt, and its responses are concatenated.
    """
    columns = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schemas.GOLD
    )
    prompt = _SQL_PROMPT.format(table=SERVING_TABLE, columns=columns, question=question)
    for _ in range(1 + retries):
        sql = _strip_code_fence(model(prompt))
        try:
            sentences = (
                row[0]
                for row in checkpoint(
                    _to_sentences(session.query(sql))
                ).toLocalIterator()
            )
        except STATEMENT_ERRORS as error:
            error_answer = Answer(sql, False, _user_error_message(error))
            prompt = _REPAIR_PROMPT.format(
                prompt=prompt, sql=sql, problem=summarize_error(error)
            )
            continue
        pages = iter(lambda: "\n".join(islice(sentences, page_rows)), "")
        responses = [
            model(_ANSWER_PROMPT.format(question=question, findings=page))
            for page in pages
        ]
        return Answer(sql, True, "\n".join(responses) or _NO_RESULTS_MESSAGE)
    return error_answer


def answer_logged_questions(
    session: GoldSqlSession, statements: DataFrame
) -> DataFrame:
    """Answer each logged ``question`` by running the ``sql_text`` that a model previously generated for it.

    Returns one ``answer`` line per result row, with its ``line_no`` and the total in ``lines``. Empty results and
    rejected or failed statements each produce a single line.
    """
    results = run_statements(session, statements, _to_sentences, "string")
    answers = results.rows.toDF("statement_id", "line_no", "lines", "answer")
    error_messages = [
        (statement_id, _user_error_message(error))
        for statement_id, error in results.errors.items()
    ]
    error_messages = literal_table(
        statements.sparkSession, error_messages, "statement_id bigint, excuse string"
    )
    questions = statements.select("statement_id", "question").join(
        error_messages, "statement_id", "left"
    )
    fallback_answers = questions.join(
        answers.select("statement_id").distinct(), "statement_id", "anti"
    ).select(
        "statement_id",
        F.lit(1),
        F.lit(1),
        F.coalesce("excuse", F.lit(_NO_RESULTS_MESSAGE)),
    )
    status = F.when(F.col("excuse").isNull(), "ok").otherwise("error")
    lines = answers.union(fallback_answers).join(questions, "statement_id")
    return lines.select(
        "statement_id", "question", status.alias("status"), "line_no", "lines", "answer"
    )


def _strip_code_fence(response: str) -> str:
    return (
        response.strip()
        .removeprefix("```sql")
        .removeprefix("```")
        .removesuffix("```")
        .strip()
    )


def _user_error_message(error: Exception) -> str:
    if isinstance(error, RejectedStatementError):
        return str(error)
    if isinstance(error, ParseException):
        return "I could not turn that into a single query on the metrics."
    if isinstance(error, AnalysisException):
        return "The metrics do not hold what that question needs."
    return "The figures for that question could not be worked out."


def _to_sentences(result: DataFrame) -> DataFrame:
    """Format each row as a sentence such as "For brand acme, the revenue is 12.50."

    Numeric columns other than ids are treated as measures, and all other columns as dimensions.
    """
    renamed = with_positional_names(result)
    dimensions = []
    measures = []
    for name, field in zip(result.columns, renamed.schema, strict=True):
        label = (
            name.lower().replace("_", " ")
            if re.fullmatch(r"\w{3,}", name)
            else "result"
        )
        if isinstance(field.dataType, NumericType) and not re.search(
            r"(\b|_)id$", name, re.IGNORECASE
        ):
            measures.append(
                F.concat(F.lit(_measure_prefix(label)), _format_number(field))
            )
        else:
            label = label.removesuffix(" id").removeprefix("processing ")
            labelled_value = F.concat(
                F.lit(f"{label} "), F.col(field.name).cast("string")
            )
            dimensions.append(F.coalesce(labelled_value, F.lit(f"an unknown {label}")))
    if dimensions and measures:
        sentence = F.concat(
            F.lit("For "),
            _join_phrases(dimensions),
            F.lit(", "),
            _join_phrases(measures),
        )
    elif measures:
        sentence = F.overlay(_join_phrases(measures), F.lit("T"), 1)
    else:
        sentence = F.concat(F.lit("That holds for "), _join_phrases(dimensions))
    return renamed.select(F.concat(sentence, F.lit(".")))


def _measure_prefix(label: str) -> str:
    """Return the text before a measure's value. Labels that might not be nouns, such as "so far", go in parentheses."""
    if label.endswith("s"):
        return f"the {label} are "
    return (
        f"the {label} is "
        if label.endswith(_MEASURE_NOUNS)
        else f"the result ({label}) is "
    )


def _format_number(field: StructField) -> Column:
    """Format with thousands separators. Fractional types get two decimals, or four significant digits if below 1."""
    number = F.col(field.name)
    if isinstance(field.dataType, FractionalType):
        number = number.cast("double")
        number_format = F.when((F.abs(number) < 1) & (number != 0), "%.4g").otherwise(
            "%,.2f"
        )
    else:
        number_format = F.lit("%,d")
    return F.when(number.isNull(), "unknown").otherwise(F.printf(number_format, number))


def _join_phrases(phrases: Sequence[Column]) -> Column:
    return F.concat_ws(
        " and ",
        *([F.concat_ws(", ", *phrases[:-1])] if phrases[:-1] else []),
        *phrases[-1:],
    )

"""Test ad hoc SQL and chat answers over the gold table, using synthetic questions, statements and model responses."""

import pytest

from shopmetrics import schemas
from shopmetrics.jobs import chat
from shopmetrics.jobs.adhoc_sql import (
    STATEMENT_ERRORS,
    GoldSqlSession,
    run_statements_as_cells,
)
from shopmetrics.jobs.gold import rebuild_gold
from shopmetrics.plans import questions
from tests.support import (
    event,
    make_df,
    instant,
    to_sorted_rows,
    make_silver_df,
    get_parquet_mtimes,
    write_tables,
)

EVENTS = [
    event(event_type="purchase", price=1_234.5),
    event("2020-04-02 12:00:00", product_id=2, brand="drop; delete"),
    event("2020-04-02 12:00:00", "purchase", product_id=3, brand=None, price=None),
]
COUNT_SQL = "SELECT count(*) AS n FROM daily_product_metrics"


def make_statement_log_rows(*statements):
    return [
        {
            "statement_id": statement_id,
            "asked_at": instant("2020-05-01"),
            "question": f"Question {statement_id}?",
            "sql_text": sql,
        }
        for statement_id, sql in enumerate(statements, start=1)
    ]


@pytest.fixture(scope="module")
def gold_path(spark, tmp_path_factory):
    return rebuild_gold(
        make_silver_df(spark, EVENTS), f"{tmp_path_factory.mktemp('layers')}/gold"
    ).path


@pytest.fixture(scope="module")
def console(spark, gold_path):
    return GoldSqlSession(spark, gold_path)


@pytest.mark.parametrize(
    "sql",
    [
        f"{COUNT_SQL};",
        f"{COUNT_SQL} -- done;;",
        f"-- rows\n{COUNT_SQL} /* ; DROP TABLE daily_product_metrics */ ; -- done",
        f"WITH counted AS ({COUNT_SQL}) SELECT n FROM counted",
        f"{COUNT_SQL} WHERE brand IS DISTINCT FROM 'update; insert'",
        'SELECT count("product_id") FROM "daily_product_metrics"',
    ],
)
def test_accepts_single_read_only_query(console, sql):
    assert to_sorted_rows(console.query(sql)) == [(3,)]


@pytest.mark.parametrize(
    "sql",
    [
        "",
        "-- nothing",
        "I cannot tell.",
        f"{COUNT_SQL}; {COUNT_SQL}",
        f"{COUNT_SQL};;",
        f"{COUNT_SQL}; /* and */ ; -- again",
        "DROP VIEW daily_product_metrics",
        "CREATE OR REPLACE TEMP VIEW daily_product_metrics AS SELECT 1",
        "INSERT OVERWRITE daily_product_metrics SELECT * FROM daily_product_metrics LIMIT 0",
        "WITH again AS (TABLE daily_product_metrics) INSERT INTO daily_product_metrics SELECT * FROM again",
        "FROM daily_product_metrics INSERT INTO daily_product_metrics SELECT *",
        "INSERT OVERWRITE DIRECTORY '<gold>' USING parquet SELECT 1",
        "EXECUTE IMMEDIATE 'DROP VIEW daily_product_metrics'",
        "BEGIN DROP VIEW daily_product_metrics; END",
        "SET spark.sql.runSQLOnFiles = true",
        "RESET",
        "SELECT * FROM parquet.`<gold>`",
        "SELECT reflect('java.lang.System', 'getenv', 'HOME')",
        "SELECT (SELECT IDENTIFIER('try_' || 'reflect')('java.lang.System', 'getenv', 'HOME'))",
        "SELECT TRANSFORM (brand) USING 'cat' FROM daily_product_metrics",
    ],
)
def test_rejects_invalid_or_unsafe_sql_without_side_effects(console, gold_path, sql):
    mtimes_before = get_parquet_mtimes(gold_path)
    with pytest.raises(STATEMENT_ERRORS):
        console.query(sql.replace("<gold>", gold_path))
    assert get_parquet_mtimes(gold_path) == mtimes_before
    assert console.query("TABLE daily_product_metrics").columns == schemas.GOLD.names


def test_rejects_access_to_other_tables(spark, console):
    spark.range(1).createOrReplaceGlobalTempView("salaries")
    with pytest.raises(ValueError, match="no table but"):
        console.query(
            f"{COUNT_SQL} WHERE product_id IN (SELECT id FROM global_temp.salaries)"
        )


def test_parameters_are_bound_not_interpolated(console):
    assert to_sorted_rows(
        console.query(f"{COUNT_SQL} WHERE brand = :brand", {"brand": "drop; delete"})
    ) == [(1,)]


def test_each_statement_returns_cells_or_error_status(spark, tmp_path, caplog):
    statements = make_statement_log_rows(
        "SELECT category_id, processing_date, total_revenue, 1.5, NULL FROM daily_product_metrics WHERE product_id = 1",
        "DROP TABLE daily_product_metrics",
        None,
        "SELECT 1 / total_carts FROM daily_product_metrics",
        "SELECT brand FROM daily_product_metrics WHERE false",
        "SELECT brand FROM daily_product_metrics ORDER BY product_id DESC",
    )
    cells_df = questions.gold_sql(
        spark, write_tables(tmp_path, shop_events=EVENTS, chat_statements=statements)
    )
    assert to_sorted_rows(cells_df) == [
        (1, "ok", 1, 1, "2000000000000000001", None),
        (1, "ok", 1, 2, "2020-04-01", None),
        (1, "ok", 1, 3, None, 1_234.5),
        (1, "ok", 1, 4, None, 1.5),
        (1, "ok", 1, 5, None, None),
        *[
            (statement_id, "error", None, None, None, None)
            for statement_id in (2, 3, 4)
        ],
        (5, "ok", None, None, None, None),
        (6, "ok", 1, 1, None, None),
        (6, "ok", 2, 1, "drop; delete", None),
        (6, "ok", 3, 1, "acme", None),
    ]
    assert "Statement 4 failed" in caplog.text and "DIVIDE_BY_ZERO" in caplog.text


def test_row_order_is_preserved_across_partitions(spark, gold_path, large_cluster):
    statements_df = make_df(
        spark,
        make_statement_log_rows("SELECT id FROM range(5000) ORDER BY id DESC"),
        schemas.CHAT_STATEMENTS,
    )
    cells_df = run_statements_as_cells(
        GoldSqlSession(spark, gold_path), statements_df
    ).select("row_no", "text_value")
    assert to_sorted_rows(cells_df) == [
        (row_no, str(5_000 - row_no)) for row_no in range(1, 5_001)
    ]


@pytest.mark.parametrize("query", [questions.gold_sql, questions.chat_answer])
def test_empty_statement_log_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()


def test_chat_answer_renders_every_result_row_as_text(spark, tmp_path):
    statements = make_statement_log_rows(
        "SELECT sum(total_revenue) AS revenue, count(*) AS entries, 1 / 3 AS so_far FROM daily_product_metrics",
        "SELECT product_id, brand, total_revenue FROM daily_product_metrics WHERE total_purchases > 0 ORDER BY 1",
        "SELECT brand FROM daily_product_metrics WHERE false",
        "DELETE FROM daily_product_metrics",
        "SELECT margin FROM daily_product_metrics",
        "SELECT id AS shelf_id FROM range(2000) ORDER BY id",
    )
    data_dir = write_tables(tmp_path, shop_events=EVENTS, chat_statements=statements)
    assert to_sorted_rows(questions.chat_answer(spark, data_dir).drop("question")) == [
        (
            1,
            "ok",
            1,
            1,
            "The revenue is 1,234.50, the entries are 3 and the result (so far) is 0.3333.",
        ),
        (2, "ok", 1, 2, "For product 1 and brand acme, the total revenue is 1,234.50."),
        (
            2,
            "ok",
            2,
            2,
            "For product 3 and an unknown brand, the total revenue is unknown.",
        ),
        (3, "ok", 1, 1, "Nothing in the metrics matches that."),
        (4, "error", 1, 1, "Changes are not allowed: the metrics can only be read."),
        (5, "error", 1, 1, "The metrics do not hold what that question needs."),
        *[
            (6, "ok", shelf_id + 1, 2_000, f"That holds for shelf {shelf_id}.")
            for shelf_id in range(2_000)
        ],
    ]


def test_ask_sends_all_rows_to_model_in_pages(console):
    def fake_model(prompt):
        return (
            str(prompt.count("That holds"))
            if "Findings" in prompt
            else "SELECT id FROM range(25)"
        )

    assert (
        chat.ask(console, "Which ones?", fake_model, page_rows=10).text == "10\n10\n5"
    )


def test_ask_retries_with_error_feedback_and_summarises_results(console):
    responses = iter(
        [
            "SELECT margin FROM daily_product_metrics",
            f"```sql\n{COUNT_SQL}\n```",
            "Three rows.",
        ]
    )
    prompts = []

    def fake_model(prompt):
        prompts.append(prompt)
        return next(responses)

    assert chat.ask(console, "How many rows?", fake_model) == chat.Answer(
        COUNT_SQL, True, "Three rows."
    )
    assert (
        "total_revenue double" in prompts[0]
        and "UNRESOLVED_COLUMN" in prompts[1]
        and "is 3." in prompts[2]
    )


def test_ask_fails_when_model_keeps_returning_ddl(console):
    assert not chat.ask(
        console, "Tidy up.", lambda _: "DROP VIEW daily_product_metrics"
    ).ok

"""Check each named query against its reference SQL, if any, on typical, edge-case and empty tables."""

import inspect

import pytest

from shopmetrics.plans.catalog import discover_queries
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    pytest.param(query, sql, id=name)
    for name, query in discover_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
]

# Plan nodes that compare all pairs of rows or serialize rows to Python workers.
SLOW_PLAN_NODES = ("CartesianProduct", "NestedLoopJoin", "EvalPython", "InPandas")


@pytest.mark.parametrize(("query", "sql"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, query, sql, capsys):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, data_dir, sql)
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [node for node in SLOW_PLAN_NODES if node in plan]

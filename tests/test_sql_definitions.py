"""Tests that every query with an SQL definition returns the same result as that SQL."""

import pytest

from plantgauge.queries import all_queries, sql_definition
from tests.support import assert_matches_sql, physical_plan

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql_definition(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, rough_data, name):
    query = QUERIES_WITH_SQL[name]
    result = query(spark, rough_data)
    assert_matches_sql(result, sql_definition(query), rough_data)

    plan = physical_plan(result)
    assert not [
        node
        for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")
        if node in plan
    ]


def test_every_query_has_a_docstring():
    assert [name for name, query in all_queries().items() if not query.__doc__] == []

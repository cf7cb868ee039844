"""Tests that each query with a SQL definition matches the result of that SQL in DuckDB."""

import inspect

import pytest

from ratewright.analytics import queries as analytics
from ratewright.definitions import SqlDefinitions
from ratewright.plans import queries as plans
from ratewright.quality import queries as quality
from tests.support import assert_query_matches_sql

DEFINITIONS = SqlDefinitions()
QUERIES = {
    name: query
    for module in (plans, quality, analytics)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if name in DEFINITIONS
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(spark, small, awkward, empty, name):
    statement = DEFINITIONS.statement(name)
    assert_query_matches_sql(spark, QUERIES[name], statement, small, awkward, empty)

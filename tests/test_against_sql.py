"""Check every query that has a reference SQL statement against DuckDB's result for that statement."""

import inspect

import pytest

from celltally import duckdb_sql
from celltally.cli import QUERY_MODULES
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    pytest.param(query, module.__package__, id=name)
    for module in QUERY_MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if duckdb_sql.has_statement(module.__package__, name)
]


@pytest.mark.parametrize(("query", "package"), QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, tables, query, package):
    assert_matches_sql(
        query(spark, tables), duckdb_sql.load_statement(package, query.__name__), tables
    )

"""Test that every query with a reference SQL statement returns the same result as DuckDB."""

from pathlib import Path

import pytest

from linemine.queries import (
    collation,
    export,
    ingest,
    reports,
    scoring,
    statements,
    streams,
)
from tests.support import assert_rows_equal, run_sql

QUERIES_WITH_SQL = [
    query
    for file in sorted(Path(statements.__file__).with_name("sql").glob("*.sql"))
    for module in (ingest, collation, scoring, export, reports, streams)
    if (query := getattr(module, file.stem, None))
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, collection, query):
    expected = run_sql(collection, statements.load_statement(query.__name__))
    actual = query(spark, collection)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, expected.to_pylist())

"""Tests that each query with a SQL spec matches the spec's rows, column names and types."""

import pytest

from tests.comparing import assert_same_rows, run_sql
from tickerloom.cli import folder_queries
from tickerloom.specs import get_spec_file, load_query_sql

QUERIES = folder_queries()
QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_spec_file(query).is_file()
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_spec(result_of, data_dir, name):
    assert_same_rows(
        result_of(name, data_dir), run_sql(load_query_sql(QUERIES[name]), data_dir)
    )

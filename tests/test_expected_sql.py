"""Check that each named query matches its reference SQL exactly, where one is defined."""

import re

import pytest

from tests.support import assert_same_rows, connect_duckdb, physical_plan
from tickloom import catalog

QUERIES = catalog.named_queries()
EXPECTED_SQL = catalog.expected_sql()


def test_every_reference_sql_has_a_named_query():
    assert EXPECTED_SQL.keys() <= QUERIES.keys()


@pytest.mark.parametrize("name", EXPECTED_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    assert_same_rows(result, connect_duckdb(data_dir).sql(EXPECTED_SQL[name]))
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(result)
    )


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - {"publish_train_and_score"}))
def test_query_accepts_empty_tables(spark, empty_dir, name):
    expected = (
        connect_duckdb(empty_dir).sql(EXPECTED_SQL[name])
        if name in EXPECTED_SQL
        else []
    )
    assert_same_rows(QUERIES[name](spark, empty_dir), expected)

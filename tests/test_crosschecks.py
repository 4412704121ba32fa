"""Check that each query with a reference SQL implementation returns the same rows as that SQL."""

import pytest

from queuetally.catalog import discover_queries
from queuetally.crosscheck import render_crosscheck_sql, has_crosscheck_sql
from tests.compare import assert_matches_sql, get_physical_plan

QUERIES_WITH_SQL = [
    query for query in discover_queries().values() if has_crosscheck_sql(query)
]
NON_TRACING_QUERIES = [
    query for query in QUERIES_WITH_SQL if ".tracing." not in query.__module__
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_rows(spark, odd_dir, query):
    result_df = query(spark, odd_dir)
    assert assert_matches_sql(result_df, render_crosscheck_sql(query), odd_dir) > 0
    plan = get_physical_plan(result_df)
    assert not any(
        node in plan for node in ("CartesianProduct", "NestedLoopJoin", "EvalPython")
    )


@pytest.mark.parametrize("query", NON_TRACING_QUERIES)
def test_matches_sql_on_sample_tables(spark, sample_dir, query):
    assert (
        assert_matches_sql(
            query(spark, sample_dir), render_crosscheck_sql(query), sample_dir
        )
        > 0
    )


@pytest.mark.parametrize("query", NON_TRACING_QUERIES)
def test_matches_sql_on_dirty_sample_tables(spark, dirty_sample_dir, query):
    assert_matches_sql(
        query(spark, dirty_sample_dir), render_crosscheck_sql(query), dirty_sample_dir
    )

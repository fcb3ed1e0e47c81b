"""Tests that each named query matches its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermill.catalog import discover_queries
from ordermill.operators.split_window import MIN_BLOCK_ROWS_KEY
from ordermill.statements import load_query_sql
from ordermill.workspace import scratch_scope
from tests.comparing import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if load_query_sql(query)
}

# No query should need Python UDFs or joins without equi-join keys.
UNWANTED_OPERATORS = (
    "EvalPython",
    "InPandas",
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
)


@pytest.fixture(scope="module")
def comparisons(request, session, shop, awkward):
    """Run the selected cases on four threads, since one query on small tables leaves most cores idle."""

    def compare_with_sql(name: str, data: str):
        spark = session.newSession()
        tables_dir = {"shop": shop, "awkward": awkward}[data]
        if data == "awkward":
            spark.conf.set(MIN_BLOCK_ROWS_KEY, 16)
        with scratch_scope(spark):
            result_df = QUERIES_WITH_SQL[name](spark, tables_dir)
            assert_matches_sql(
                result_df, load_query_sql(QUERIES_WITH_SQL[name]), tables_dir
            )
        return result_df

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): pool.submit(compare_with_sql, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["shop", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, data, capsys):
    comparisons[name, data].result().explain()
    plan = capsys.readouterr().out
    assert [operator for operator in UNWANTED_OPERATORS if operator in plan] == []

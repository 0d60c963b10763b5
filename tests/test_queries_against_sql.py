"""Tests that each named query matches its reference SQL, where one exists."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tiergate import plain_sql
from tiergate.named_queries import named_queries

QUERIES = named_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if name in plain_sql.names()]


@pytest.fixture(scope="module", params=["sample_dir", "messy_dir", "empty_dir"])
def comparisons(spark, request):
    """Yield futures for the selected comparisons on one dataset. They mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.path == request.path
    }

    def compare_with_sql(name: str) -> None:
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, plain_sql.load_statement(name)
        )

    pool = ThreadPoolExecutor(6)
    yield {
        name: pool.submit(compare_with_sql, name)
        for name in QUERIES_WITH_SQL
        if name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()

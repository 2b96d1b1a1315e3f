"""Run every catalog query on typical, edge-case and empty tables, comparing it with its equivalent SQL, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_matches_sql
from tomelens.plans.catalog import QUERIES, equivalent_sql


@pytest.fixture(scope="module")
def results(request, spark):
    """Run all selected queries concurrently, since each leaves most cores idle on tables this small."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    batch_pool = ThreadPoolExecutor(4)
    stream_pool = ThreadPoolExecutor(1)
    futures = {}
    for case in cases:
        pool = stream_pool if case["name"].startswith("stream_") else batch_pool
        futures[case["name"], case["tables"]] = pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
    yield futures
    for pool in (batch_pool, stream_pool):
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query(request, results, name, tables):
    actual = results[name, tables].result()
    if statement := equivalent_sql(name):
        assert_matches_sql(actual, statement, request.getfixturevalue(tables))
    if tables == "odd_dir":
        assert len(actual) > 0
    elif tables == "empty_dir" and not statement:
        assert len(actual) == 0

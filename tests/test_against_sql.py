"""Tests that every query with a reference SQL statement returns the same result as that statement."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from candlewick import queries
from tests.comparison import assert_matches_sql


def discover_query_sql_pairs():
    """Pair each query with the matching uppercase constant in its sibling ``_sql`` module."""
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.name.endswith("_sql"):
            statements = vars(importlib.import_module(module_info.name))
            module = importlib.import_module(module_info.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(module, inspect.isfunction):
                if name.upper() in statements:
                    yield name, (query, statements[name.upper()])


QUERY_SQL_PAIRS = dict(discover_query_sql_pairs())


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Yield futures for the selected comparisons, run concurrently because one small query leaves most cores idle."""
    tests = (item for item in request.session.items if item.module is request.module)
    names = dict.fromkeys(test.callspec.params["name"] for test in tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(compare, spark, data_dir, *QUERY_SQL_PAIRS[name])
        for name in names
    }
    pool.shutdown(cancel_futures=True)


def compare(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("name", QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()

"""Tests that each deterministic query matches its reference SQL."""

import importlib
import importlib.util
import re

import pytest

from tallyhouse.queries.index import all_queries
from tests.support import assert_matches_sql, get_executed_plan

QUERIES = all_queries()


def get_reference_sql(name: str) -> str | None:
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(importlib.import_module(module), name.upper(), None)
        if importlib.util.find_spec(module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_typical_data(spark, small_data, name):
    assert_matches_sql(
        QUERIES[name](spark, small_data), get_reference_sql(name), small_data
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_cases_with_large_table_plan(
    spark, odd_data, as_if_large, name
):
    result = QUERIES[name](spark, odd_data)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result)
    )
    assert_matches_sql(result, get_reference_sql(name), odd_data)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(spark, empty_data, name):
    assert_matches_sql(
        QUERIES[name](spark, empty_data), get_reference_sql(name), empty_data
    )

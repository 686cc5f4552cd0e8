"""Tests comparing each query that has a SQL definition with DuckDB on typical and edge-case rows."""

import pytest

from flightmill.queries import all_queries
from flightmill.queries.definitions import render_definition, has_definition
from tests.comparing import assert_matches_sql, get_physical_plan

UNWANTED_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


@pytest.mark.parametrize(
    "name", [name for name in all_queries() if has_definition(name)]
)
def test_query_matches_sql_definition(spark, awkward_dir, stored_plans, name):
    result = all_queries()[name](spark, awkward_dir)
    assert_matches_sql(result, render_definition(name), awkward_dir)
    plans = "".join(
        [get_physical_plan(result), *stored_plans["write"], *stored_plans["checkpoint"]]
    )
    assert not [operator for operator in UNWANTED_OPERATORS if operator in plans]

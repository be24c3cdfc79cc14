"""Tests that every plan with an exact result matches its reference SQL."""

import pytest

from ordersieve.plans.catalog import PLANS
from ordersieve.plans.plain_sql import load_plan_sql
from tests.results import assert_matches_sql

PLANS_WITH_SQL = [name for name, plan in PLANS.items() if load_plan_sql(plan)]
PLANS_WITHOUT_SQL = [name for name in PLANS if name not in PLANS_WITH_SQL]


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "no_data"])
@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_reference_sql(spark, request, name, data):
    plan = PLANS[name]
    data_dir = request.getfixturevalue(data)
    assert_matches_sql(plan(spark, data_dir), load_plan_sql(plan), data_dir)
    assert not spark.streams.active


@pytest.mark.parametrize("name", PLANS_WITHOUT_SQL)
def test_plan_without_sql_returns_no_rows_for_empty_tables(spark, no_data, name):
    assert PLANS[name](spark, no_data).isEmpty()

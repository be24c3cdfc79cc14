"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest

from ordersieve.operators.validation import filter_valid_orders
from ordersieve.plans.catalog import PLANS
from ordersieve.plans.inputs import read_recorded_orders
from ordersieve.schema import ORDER_FIELDS

LAZY_PLANS = [
    "parse_order_messages",
    "payload_schema_drift",
    "rule_set_violations",
    "field_completeness_profile",
    "backfill_sales_reports",
    "top_cities_by_day",
    "sales_cube",
    "orders_per_minute_trend",
    "revenue_overstatement",
    "orders_lost_to_quarantine",
    "duplicate_breakdown",
    "resend_delay_histogram",
    "event_id_collisions",
    "event_id_gaps",
    "quality_trend",
    "gauge_series_from_snapshots",
    "gauge_scrape_gaps",
    "gauge_stale_runs",
    "bad_data_episodes",
]


@pytest.fixture
def explain(capsys):
    def get_physical_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize("name", LAZY_PLANS)
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_data, explain, name):
    plan = explain(PLANS[name](spark, small_data))
    assert not re.search("EvalPython|InPandas|CartesianProduct|NestedLoopJoin", plan)


def test_filter_does_not_reparse_payloads(spark, small_data, explain):
    plan = explain(filter_valid_orders(read_recorded_orders(spark, small_data)))
    assert plan.count("from_json") == plan.count("as timestamp") == 1


def test_partial_dedup_and_top_n_limit_run_before_shuffles(spark, small_data, explain):
    plan = explain(PLANS["top_cities_by_day"](spark, small_data))
    assert "partial_min_by" in plan and "row_number(), 10, Partial" in plan
    pushed_filters = re.search("PushedFilters: (.*)", plan)[1]
    assert set(re.findall(r"IsNotNull\((\w+)\)", pushed_filters)) == set(
        ORDER_FIELDS
    ) - {"event_type"}


@pytest.mark.parametrize(
    ("name", "column"),
    [("event_id_gaps", "event_id"), ("approx_heavy_customers", "customer_id")],
)
def test_scans_prune_unused_columns(spark, small_data, explain, name, column):
    schemas = re.findall("ReadSchema: (.*)", explain(PLANS[name](spark, small_data)))
    assert set(schemas) == {f"struct<{column}:string>"}

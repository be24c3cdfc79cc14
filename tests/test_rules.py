"""Tests for validation rules and quality flags, with one edge case per row."""

import math

import pytest

from ordersieve.functions.rules import (
    ORDER_RULES,
    build_monitor_flags,
    build_order_rules,
)
from ordersieve.operators import rule_sets
from ordersieve.operators.quality import FLAG_COUNTERS, with_quality_flags
from ordersieve.operators.validation import (
    split,
    filter_valid_orders,
    with_rejection_reasons,
    with_bad_record_flag,
)
from ordersieve.plans.inputs import read_archived_orders
from ordersieve.schema import ORDER_FIELDS
from ordersieve.sources.dataset import read_table
from tests.builders import archive, make_df, order
from tests.results import assert_same_rows, collect_rows

# Each case is (overrides, expected rejection reasons, expected quality flags).
# The base order is valid and arrives 120 seconds after its event time.
CASES = [
    ({}, "", []),
    ({"second": -0.001}, "", ["is_late_event"]),
    ({"payment_status": "FAILED"}, "", []),
    ({"payment_status": "PENDING"}, "bad_status", ["is_invalid_payment_status"]),
    ({"payment_status": "success"}, "bad_status", ["is_invalid_payment_status"]),
    ({"event_type": None}, "", []),
    ({"customer_id": ""}, "", []),
    ({"quantity": 0}, "bad_quantity", ["is_invalid_quantity"]),
    ({"unit_price": 0.0}, "bad_unit_price", []),
    ({"total_amount": -1.0}, "bad_total_amount", ["is_invalid_total_amount"]),
    ({"total_amount": -math.inf}, "bad_total_amount", ["is_invalid_total_amount"]),
    ({"total_amount": 999.0}, "", []),
    ({"total_amount": math.nan}, "", []),
    ({"event_timestamp": "unreadable"}, "missing_field", ["is_bad_record"]),
    (
        {"order_id": None, "quantity": -1, "unit_price": -1.0},
        "missing_field,bad_quantity,bad_unit_price",
        ["is_bad_record", "is_invalid_quantity"],
    ),
    *[
        ({f: None}, "missing_field", ["is_bad_record"])
        for f in ORDER_FIELDS
        if f != "event_type"
    ],
]


@pytest.fixture(scope="module")
def cases(spark):
    return archive(spark, *[order(**overrides) for overrides, _, _ in CASES]).orderBy(
        "msg_offset"
    )


def test_sets_rejection_reasons_and_bad_record_flag(cases):
    validated = collect_rows(
        with_bad_record_flag(with_rejection_reasons(cases)), "reasons", "is_bad_record"
    )
    assert validated == [(reasons, bool(reasons)) for _, reasons, _ in CASES]


def test_sets_quality_flags(cases):
    flagged = collect_rows(with_quality_flags(cases), *FLAG_COUNTERS)
    assert flagged == [
        tuple(int(f in flags) for f in FLAG_COUNTERS) for _, _, flags in CASES
    ]


def test_split_routes_each_row_to_exactly_one_output(cases):
    valid_df, quarantine_df = split(with_bad_record_flag(cases))
    assert_same_rows(
        valid_df.unionByName(quarantine_df.drop("is_bad_record")), collect_rows(cases)
    )


def test_allowed_statuses_are_configurable(spark):
    orders = archive(
        spark, order(payment_status="PENDING"), order(payment_status="FAILED")
    )
    valid_df = filter_valid_orders(orders, build_order_rules(["PENDING"]))
    assert collect_rows(valid_df, "payment_status") == [("PENDING",)]


def test_historical_events_are_late_by_wall_clock_time(spark):
    flags = build_monitor_flags(clock="current_timestamp()")
    assert collect_rows(
        with_quality_flags(archive(spark, order()), flags), "is_late_event"
    ) == [(1,)]


def test_stored_rule_set_matches_built_in_rules(spark, small_data):
    stored_rules = rule_sets.load_rule_sets(
        read_table(spark, small_data, "quality_rules")
    )["routing"]
    orders = read_archived_orders(spark, small_data)
    assert_same_rows(
        filter_valid_orders(orders, stored_rules),
        collect_rows(filter_valid_orders(orders, ORDER_RULES)),
    )


def test_applies_all_rules_from_large_rule_table(spark):
    base_rule = {"rule_set": "big", "kind": "one_of", "field_name": "event_id"}
    rows = [
        {
            **base_rule,
            "rule_id": n,
            "rule_name": f"rule {n % 3}",
            "allowed": ["a", "b", "c", str(n)],
        }
        for n in range(12_000)
    ]
    rows[0]["allowed"], rows[-1]["allowed"] = ["a", "b"], ["a", "c"]
    loaded_rule_sets = rule_sets.load_rule_sets(make_df(spark, "quality_rules", rows))
    orders = archive(spark, *map(order, "abc"))
    counts = rule_sets.count_violations(orders, loaded_rule_sets, rules_per_pass=2)
    assert_same_rows(counts, [("big", f"rule {n}", 3, n != 1, 2) for n in range(3)])

"""Tests for reports on small inputs with hand-computed results."""

import math

from ordersieve.operators import sales
from ordersieve.operators.dedup import clean_orders
from ordersieve.operators.quality import (
    compute_bad_data_percentages,
    compute_windowed_counters,
    with_quality_flags,
)
from ordersieve.plans.catalog import PLANS
from tests.builders import archive, at, order, encode_payload, write_tables
from tests.results import assert_same_rows, collect_rows


def build_report(spark, report_type, *orders):
    return sales.extract_report(
        sales.compute_report_totals(clean_orders(archive(spark, *orders))), report_type
    )


def run_plan_on_topic(spark, data_dir, plan_name, *rows):
    """Run a plan on messages given as (offset, batch ID, arrival second, order) tuples."""
    message_rows = [
        {
            "msg_offset": offset,
            "batch_id": batch_id,
            "arrived_at": at(second),
            "payload": encode_payload(fields),
        }
        for offset, batch_id, second, fields in rows
    ]
    return PLANS[plan_name](spark, write_tables(data_dir, order_messages=message_rows))


def test_failed_payments_count_only_first_valid_record_per_event(spark):
    failed_payments_df = build_report(
        spark,
        sales.FAILED_PAYMENTS,
        order("a", payment_method="CASH"),
        order("a", payment_method="CASH", payment_status="FAILED"),
        order("b", quantity=0),
        order("b", payment_status="FAILED"),
        order("b", payment_status="FAILED"),
        order("c", payment_status="failed"),
        order("d", payment_status="FAILED", payment_method="voucher"),
    )
    assert_same_rows(failed_payments_df, [("VOUCHER", 1), ("voucher", 1)])


def test_city_sales_group_across_states_and_include_failed_payments(spark):
    city_sales_df = build_report(
        spark,
        sales.CITY_SALES,
        order("a", total_amount=1.004),
        order("b", total_amount=2.001, shipping_state="UU", payment_status="FAILED"),
        order("c", total_amount=math.inf),
        order("d", total_amount=math.nan, shipping_city="Testford "),
    )
    assert_same_rows(city_sales_df, [("Testford", 3.01), ("Testford ", None)])


def test_running_total_handles_decimal_overflow(spark):
    large_orders_df = archive(spark, order(total_amount=9e31), order(total_amount=9e31))
    previous_totals_df = sales.compute_report_totals(
        large_orders_df, [sales.CITY_SALES]
    )
    totals_df = sales.compute_report_totals(
        archive(spark, order()), [sales.CITY_SALES], previous_totals_df
    )
    assert collect_rows(sales.format_report_totals(totals_df), "figure") == [(1.8e32,)]


def test_gauges_use_latest_parseable_snapshot_with_highest_id_as_tiebreaker(
    spark, tmp_path
):
    snapshot_specs = [
        (9, 0, '{"raw_record_count": 1, "late_event_count": 1}'),
        (2, 5, '{"raw_record_count": 3}'),
        (1, 5, '{"raw_record_count": 2, "late_event_count": 2}'),
        (3, 9, '{"raw_record_count": 4'),
    ]
    snapshots = [
        {
            "snapshot_id": n,
            "monitor": "m",
            "batch_id": n,
            "written_at": at(second),
            "body": body,
        }
        for n, second, body in snapshot_specs
    ]
    data_dir = write_tables(tmp_path, metric_snapshots=snapshots)
    gauges_df = PLANS["export_latest_gauges"](spark, data_dir)
    readings = dict(collect_rows(gauges_df, "metric", "value"))
    assert readings.pop("raw_record_count") == 3 and list(readings.values()) == [0] * 8


def test_incomplete_rows_are_subset_of_rejected_rows(spark):
    rows = order(None), order(payment_status="PENDING"), order(event_type=None), order()
    percentages_df = compute_bad_data_percentages(
        archive(spark, *rows, order(event_timestamp="soon", batch_id=4))
    )
    assert_same_rows(
        percentages_df, [(0, 4, 1, 2, 25.0, 50.0), (4, 1, 1, 1, 100.0, 100.0)]
    )


def test_windowed_counters_count_duplicates_only_within_each_window(spark):
    rows = [order("a", arrived_at=at(second)) for second in (120, 124.999, 125)]
    rows.append(order(None, 135, arrived_at=at(135), total_amount=-1.0))
    assert_same_rows(
        compute_windowed_counters(with_quality_flags(archive(spark, *rows))),
        [
            (at(120), at(125), 2, 1, 1, 1, 0, 0, 0, 0, 1),
            (at(125), at(130), 1, 1, 1, 0, 0, 0, 0, 0, 1),
            (at(135), at(140), 1, 0, 1, 1, 1, 1, 0, 0, 0),
        ],
    )


def test_late_order_updates_all_five_overlapping_sliding_windows(spark, tmp_path):
    rows = (
        (0, 0, 60, order("a", 60)),
        (1, 1, 70, order("b", 59)),
        (2, 1, 70, order("a", 0)),
    )
    windows_df = run_plan_on_topic(
        spark, tmp_path, "stream_sliding_category_sales", *rows
    )
    assert_same_rows(
        windows_df.select("window_start", "total_sales"),
        [
            (at(-240), 25.0),
            *[(at(s), 50.0) for s in (-180, -120, -60, 0)],
            (at(60), 25.0),
        ],
    )


def test_late_order_recovery_keeps_duplicate_from_earliest_batch(spark, tmp_path):
    on_time_rows = (0, 0, 0, order("a", 1000)), (1, 1, 0, order("a", 1000))
    late_rows = (9, 2, 0, order("late", quantity=7)), (
        5,
        3,
        0,
        order("late", quantity=8),
    )
    recovered_df = run_plan_on_topic(
        spark, tmp_path, "recover_late_orders", *on_time_rows, *late_rows
    )
    assert collect_rows(recovered_df, "event_id", "quantity") == [("late", 7)]


def test_consumer_lag_makes_events_late_and_processing_time_is_monotonic(
    spark, tmp_path
):
    first_batch = (
        (0, 0, 121, order("a", 0)),
        (1, 0, 100.5, order("b", 79)),
        (2, 0, 200, order("c", 80)),
    )
    lag_df = run_plan_on_topic(
        spark, tmp_path, "stream_consumer_lag", *first_batch, (3, 2, 150, b"junk")
    )
    assert_same_rows(
        lag_df, [(0, at(200), 3, 2, 1, 1, 99.5), (2, at(200), 1, 0, 0, 0, 50.0)]
    )

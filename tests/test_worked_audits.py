"""Tests for ID, gauge, field and lateness audits on small inputs with hand-computed results."""

import math

from ordersieve.operators import gauges, identity, lateness, profiling
from ordersieve.operators.validation import filter_valid_orders, with_bad_record_flag
from tests.builders import archive, at, make_df, messages, order
from tests.results import assert_same_rows


def create_samples_df(spark, **series_by_metric):
    """Create gauge samples for one monitor from each metric's (second, reading) pairs."""
    rows = [
        {"monitor": "m", "metric": metric, "scraped_at": at(second), "reading": reading}
        for metric, series in series_by_metric.items()
        for second, reading in series
    ]
    return make_df(spark, "gauge_samples", rows)


def test_duplicate_counts_distinguish_null_ids_and_cross_batch_duplicates(spark):
    first_batch = [order(event_id) for event_id in ("a", "a", None, None, "")]
    later_batch = [order(event_id, batch_id=5) for event_id in ("a", "a", "A", "")]
    counts_df = identity.count_duplicates_per_batch(
        archive(spark, *first_batch, *later_batch, order("a", msg_offset=0))
    )
    assert_same_rows(counts_df, [(0, 5, 3, 2, 1, 0, 2), (5, 4, 1, 0, 1, 2, 1)])


def test_resend_delay_buckets_include_lower_bound(spark):
    duplicates = [
        order("a", arrived_at=at(second)) for second in (0, -5, 0.999, 1, 119.5, 86_400)
    ]
    assert_same_rows(
        identity.build_resend_delay_histogram(
            archive(spark, *duplicates, order(None), order(None), order("b"))
        ),
        [
            (0, 2, 5),
            (1, 1, 3),
            (10, 1, 2),
            (120, 0, 1),
            (600, 0, 1),
            (3600, 0, 1),
            (86_400, 1, 1),
        ],
    )


def test_reused_id_audit_sums_first_amount_of_each_dropped_order(spark):
    orders_df = archive(
        spark,
        order("a", order_id="invalid", quantity=0),
        order("a", order_id="z"),
        order("a", order_id="y", total_amount=1.005),
        order("a", order_id="y", total_amount=99.0),
        order("a", order_id="x", total_amount=2.0),
        order("b", order_id="z"),
        order("b", order_id="", total_amount=math.nan),
        *[order("resent")] * 2,
    )
    reused_ids_df = identity.find_reused_event_ids(filter_valid_orders(orders_df))
    assert_same_rows(reused_ids_df, [("a", 3, "z", 3.01), ("b", 2, "z", 0.0)])


def test_gap_detection_ignores_malformed_ids(spark):
    valid_ids = "EVT-1", "EVT-002", "EVT-2", "EVT-6", f"EVT-{2**41}"
    malformed_ids = "evt-3", "EVT-4 ", "EVT-5\n", "EVT-٤", "EVT-" + "9" * 19, None
    gaps_df = identity.find_event_id_gaps(
        archive(spark, *map(order, valid_ids + malformed_ids))
    )
    assert_same_rows(gaps_df, [(3, 5, 3), (7, 2**41 - 1, 2**41 - 7)])


def test_connected_components_follow_reused_ids_and_ignore_empty_ids(spark):
    edges = (
        ("a", "9"),
        ("a", "5"),
        ("b", "5"),
        ("b", "10"),
        ("c", "9"),
        ("", "9"),
        ("", "1"),
    )
    orders_df = archive(
        spark, *[order(event_id, order_id=order_id) for event_id, order_id in edges]
    )
    assert_same_rows(
        identity.find_connected_orders(orders_df),
        [(n, "10", 3, 3) for n in ("10", "5", "9")],
    )


def test_downsample_ignores_duplicate_and_non_finite_samples(spark):
    series = [(0, 8), (0, 8), (5, 1), (50, 3), (55, math.nan), (60, 2), (120, math.inf)]
    assert_same_rows(
        gauges.downsample(create_samples_df(spark, g=series)),
        [
            ("m", "g", at(0), 3, 1.0, 8.0, 4.0, 3.0),
            ("m", "g", at(60), 1, 2.0, 2.0, 2.0, 2.0),
        ],
    )


def test_scrape_gap_requires_over_one_and_a_half_intervals_without_any_metric(spark):
    samples_df = create_samples_df(
        spark, g=[(0, 1), (15, 1), (20, None), (27.5, 1), (7200, 1)], h=[(7.5, 1)]
    )
    assert_same_rows(
        gauges.find_scrape_gaps(samples_df),
        [("m", at(15), at(27.5), 12.5, 2), ("m", at(27.5), at(7200), 7172.5, 1434)],
    )


def test_stale_run_requires_full_minute_and_spans_hours_and_failed_scrapes(spark):
    series = [
        (-30, 0.0),
        (0, math.nan),
        (30, -0.0),
        (35, 1),
        (94.9, 1),
        (95, 0),
        (9000, 0),
    ]
    assert_same_rows(
        gauges.find_stale_runs(create_samples_df(spark, g=series)),
        [("m", "g", at(-30), at(30), 0.0, 2), ("m", "g", at(95), at(9000), 0.0, 2)],
    )


def test_bad_data_episode_ends_at_exactly_five_percent_or_without_valid_scrape(spark):
    samples_df = create_samples_df(
        spark,
        bad_record_count=[
            (0, 10),
            (5, 2),
            (60, 20),
            (120, 5),
            (180, 7),
            (240, 9),
            (300, 8),
        ],
        raw_record_count=[
            (0, 20),
            (5, 180),
            (60, 100),
            (120, 100),
            (180, 100),
            (300, 100),
        ],
    )
    assert_same_rows(
        gauges.find_high_bad_data_episodes(samples_df).drop("monitor"),
        [
            (at(0), at(120), 2, 20.0),
            (at(180), at(240), 1, 7.0),
            (at(300), at(360), 1, 8.0),
        ],
    )


def test_field_profile_distinguishes_blanks_from_nulls_and_normalizes_zeros_and_nans(
    spark,
):
    values = (
        ("", 0.0),
        ("  ", -0.0),
        ("\t", math.nan),
        ("🙂🙂🙂", math.nan),
        (None, None),
    )
    orders_df = archive(
        spark, *[order(shipping_city=city, unit_price=p) for city, p in values]
    )
    profile_df = profiling.profile_fields_by_day(orders_df).filter("null_count > 0")
    day = at(0).date()
    assert_same_rows(
        profile_df,
        [(day, "shipping_city", 5, 1, 2, 4, 3), (day, "unit_price", 5, 1, 0, 2, None)],
    )


def test_payload_keys_are_classified_by_exact_name_and_value_type(spark):
    payloads = [
        b'{"quantity": "2", "Quantity": {"a": 1}}',
        b'{"quantity": NaN}',
        b"[]",
        None,
    ]
    assert_same_rows(
        profiling.profile_payload_keys(messages(spark, payloads)).drop(
            "first_seen", "last_seen"
        ),
        [
            ("quantity", "string", "wrong_type", 1),
            ("quantity", "number", "expected", 1),
            ("Quantity", "object", "unknown_key", 1),
            (None, "unreadable", "unreadable", 2),
        ],
    )


def test_cutoff_uses_valid_events_from_two_batches_earlier(spark):
    batches = {
        0: [order("a", 1000), order("junk", 9000, quantity=0)],
        4: [order("b", 0), order("a", 1000), order("c", 5000)],
        9: [order("d", 880), order("d", 881), order("e", 880), order("b", 0)],
    }
    rows = [
        row | {"batch_id": batch_id}
        for batch_id, batch in batches.items()
        for row in batch
    ]
    validated_df = with_bad_record_flag(archive(spark, *rows))
    expected_counts = [(0, 2, 1, 0, 0, 1), (4, 3, 0, 0, 1, 2), (9, 4, 0, 3, 0, 1)]
    assert_same_rows(lateness.reconcile_message_counts(validated_df), expected_counts)
    losses_df = lateness.count_losses_per_watermark_delay(validated_df, [119, 120, 121])
    assert_same_rows(losses_df, [(119, 8, 4, 2), (120, 8, 3, 1), (121, 8, 1, 0)])

"""Tests for payload parsing and encoding. The malformed payloads are synthetic."""

import json
import math
from datetime import datetime

import pytest

from ordersieve.operators.wire import decode_payloads, encode_orders, parse_orders
from ordersieve.plans.ingest.queries import publish_order_events
from ordersieve.schema import ORDER_FIELDS
from ordersieve.sources.dataset import read_table
from tests.builders import archive, messages, order, encode_payload
from tests.results import assert_same_rows, collect_rows

ALL_NULL_ROW = (None,) * len(ORDER_FIELDS)


def parse_payloads(spark, payloads, *columns):
    return collect_rows(
        parse_orders(messages(spark, payloads)).orderBy("msg_offset"), *columns
    )


def test_truncated_payload_parses_to_all_nulls(spark):
    payload = encode_payload(order(quantity="two", extra={"nested": [1, 2]}))
    truncated_payloads = [payload[:length] for length in range(len(payload))]
    assert set(parse_payloads(spark, truncated_payloads, *ORDER_FIELDS)) == {
        ALL_NULL_ROW
    }


def test_non_object_json_parses_to_all_nulls(spark):
    json_array = b"[" + encode_payload(order()) + b"]"
    payloads = [
        None,
        b"",
        b"null",
        b"42",
        b'"text"',
        b"plain text",
        b"{'event_id': 'x'}",
        json_array,
    ]
    assert parse_payloads(spark, payloads, *ORDER_FIELDS) == [ALL_NULL_ROW] * len(
        payloads
    )


@pytest.mark.parametrize(
    ("field", "readings"),
    [
        (
            "quantity",
            [
                (3, 3),
                ("3", None),
                (2.5, None),
                (2.0, None),
                (2**31, None),
                (True, None),
            ],
        ),
        (
            "unit_price",
            [(3, 3.0), ("3.5", None), ({"cents": 1}, None), ("", None), ([1], None)],
        ),
        ("total_amount", [(math.nan, "NaN"), ("NaN", "NaN"), ("-Infinity", -math.inf)]),
        (
            "customer_id",
            [(70, "70"), (True, "true"), ([1, 2], "[1,2]"), (" x ", " x "), ("", "")],
        ),
    ],
)
def test_type_mismatch_does_not_affect_other_fields(spark, field, readings):
    payloads = [order(**{field: raw_value}) for raw_value, _ in readings]
    assert parse_payloads(spark, payloads, field, "shipping_state") == [
        (expected, "TT") for _, expected in readings
    ]


def test_number_in_string_field_preserves_raw_text(spark):
    numbers = ["1e3", "12345678901234567890.10", "1.50", "-0", "-2E+400"]
    payloads = [
        b'{"event_id" : %b, "unit_price": 1e3}' % number.encode() for number in numbers
    ]
    assert parse_payloads(spark, payloads, "event_id", "unit_price") == [
        (n, 1000.0) for n in numbers
    ]
    edge_cases = [order('{"order_id": 1e3}'), b'{"event_id": 01}']
    assert parse_payloads(spark, edge_cases, "event_id") == [
        ('{"order_id": 1e3}',),
        (None,),
    ]


def test_number_under_escaped_key_preserves_raw_text(spark):
    keys = rb"\u0065vent_id", rb"event\u005Fid", rb"eve\u006et\u005fi\u0064"
    payloads = [rb'{"%b": 1e3, "\u0075nit_price": 1e3}' % key for key in keys]
    assert parse_payloads(spark, payloads, "event_id", "unit_price") == [
        ("1e3", 1000.0)
    ] * len(keys)


def test_amounts_accept_quoted_and_unquoted_infinity_literals(spark):
    literals = b"Infinity", b"+Infinity", b"+INF", b"-Infinity", b"-INF"
    payloads = [b'{"unit_price": %b, "total_amount": "%b"}' % (s, s) for s in literals]
    expected = [(math.inf, math.inf)] * 3 + [(-math.inf, -math.inf)] * 2
    assert parse_payloads(spark, payloads, "unit_price", "total_amount") == expected


def test_parses_only_exactly_matching_top_level_keys(spark):
    payload = b'{"Event_ID": "a", "device": {"quantity": 9}, "order_id": "b"}'
    assert parse_payloads(spark, [payload], "event_id", "quantity", "order_id") == [
        (None, None, "b")
    ]


def test_event_time_accepts_only_iso_timestamps(spark):
    valid = {
        "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
        "2025-03-09T02:30:00.000250": datetime(2025, 3, 9, 2, 30, 0, 250),
        "2025-03-09T02:30:00+05:30": datetime(2025, 3, 8, 21, 0),
        "2025-03-09 02:30:00-0800": datetime(2025, 3, 9, 10, 30),
    }
    invalid = [
        "",
        "now",
        "2025",
        "12:30:00",
        "1741487400",
        "2025-02-30 00:00:00",
        "09/03/2025",
    ]
    malformed_iso = [
        "yyyy-MM-dd HH:mm:ss",
        "2025/03/09 02:30:00",
        "2025-03-09_02:30:00",
    ]
    raw_timestamps = [*valid, *invalid, *malformed_iso]
    event_times = parse_payloads(
        spark, [order(event_timestamp=ts) for ts in raw_timestamps], "event_time"
    )
    assert event_times == [(valid.get(ts),) for ts in raw_timestamps]


def test_invalid_utf8_replacement_matches_python(spark):
    payloads = [
        b"Qu\xe9l",
        b"\xf0\x9f\x8e x",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        "é🎁\r\n".encode(),
        b"",
    ]
    decoded_df = decode_payloads(messages(spark, [*payloads, None])).select("value")
    assert_same_rows(
        decoded_df, [(None,), *[(p.decode(errors="replace"),) for p in payloads]]
    )


def test_encoded_order_includes_null_fields(spark):
    orders = [order(shipping_city='"x"\n\\🎁'), dict.fromkeys(ORDER_FIELDS)]
    encoded_df = encode_orders(archive(spark, *orders)).orderBy("msg_offset")
    assert [
        json.loads(payload) for (payload,) in collect_rows(encoded_df, "payload")
    ] == orders


@pytest.mark.parametrize("data", ["small_data", "awkward_data"])
def test_published_orders_round_trip(spark, request, data):
    data_dir = request.getfixturevalue(data)
    published_df = publish_order_events(spark, data_dir)
    source_df = read_table(spark, data_dir, "order_events")
    assert_same_rows(
        published_df.drop("payload"),
        collect_rows(source_df, "msg_offset", *ORDER_FIELDS),
    )
    assert {
        tuple(json.loads(payload))
        for (payload,) in collect_rows(published_df, "payload")
    } == {ORDER_FIELDS}

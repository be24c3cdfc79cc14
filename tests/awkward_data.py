"""Generators for small random tables that cover the edge cases of the input formats.

All data, including the corrupt payloads, is synthetic. Low-cardinality IDs and coarse timestamps
make ties and boundary cases common. One hot event ID accounts for a third of the rows, offsets
are not ordered by batch, and time series cross the bucket boundaries that the operators use.
"""

import json
import math
from random import Random

from ordersieve.schema import COUNTERS, ORDER_FIELDS
from tests.builders import at, order, encode_payload

_AMOUNTS = [
    25.0,
    25.0,
    25.004,
    1.005,
    0.1,
    0.2,
    1e12,
    0.0,
    -0.0,
    -3.0,
    math.nan,
    math.inf,
]
_TEXTS = ["Maps", "maps", "Maps ", "Café", "Café", "", "  ", '"a"\nb\\', "￮", "🎁"]
_STATUSES = [*["SUCCESS", "FAILED", "FAILED", "PENDING"] * 4, "success", " FAILED", ""]
_EDGE_CASE_IDS = [
    "",
    "EVT-007",
    "evt-9",
    "EVT-9\n",
    "EVT-" + "9" * 18,
    "EVT-" + "1" * 19,
    "EVT-1048576",
]
_EDGE_CASE_TIMESTAMPS = [
    "1970-01-01 00:00:00",
    "1969-12-31T23:59:30.5Z",
    "2025-03-09T10:31:00+05:30",
    "2025-02-30 10:00:00",
    "09/03/2025 05:00:00",
    "1741496400",
    "now",
    "",
]
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"  ",
    b"42",
    b"null",
    b"[{}]",
    b'{"event_id": "EVT-1", "qu',
    b"\xff\xfe",
]
_BATCH_IDS = [3, 4, 6, 7, 8, 20, 21]
_MINUTES_PER_BATCH = 8


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, in random order."""
    rng = Random(seed)
    tables = {
        "order_events": _with_duplicates(rng, _events(rng)),
        "order_messages": _generate_messages(rng),
        "metric_snapshots": _with_duplicates(rng, _generate_snapshots(rng)),
        "gauge_samples": _with_duplicates(rng, _generate_samples(rng)),
        "quality_rules": _generate_rules(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 8)


def _generate_order(rng: Random, arrival_second: float, event_numbers: range) -> dict:
    event_id = "EVT-1" if rng.random() < 1 / 3 else f"EVT-{rng.choice(event_numbers)}"
    delay = rng.choice([0, 0, 60, 120, 120.000001, 119.999999, 300, 600, 1200, -60])
    fields = order(
        rng.choice(_EDGE_CASE_IDS) if rng.random() < 0.05 else event_id,
        arrival_second - delay,
        order_id=rng.choice(["", *[f"ORD-{rng.randrange(len(event_numbers))}"] * 30]),
        customer_id=rng.choice(["", "CUST-1", "CUST-1", f"CUST-{rng.randrange(8)}"]),
        product_category=rng.choice(_TEXTS),
        quantity=rng.choice([*[2] * 20, 0, -1, 2**31 - 1]),
        unit_price=rng.choice([12.5] * 60 + _AMOUNTS),
        total_amount=rng.choice([25.0] * 12 + _AMOUNTS),
        payment_method=rng.choice(["VOUCHER", "voucher", "CASH"]),
        payment_status=rng.choice(_STATUSES),
        shipping_city=rng.choice([*_TEXTS, "North", "South", "East", "West"]),
    )
    if rng.random() < 0.08:
        fields["event_timestamp"] = rng.choice(_EDGE_CASE_TIMESTAMPS)
    if rng.random() < 0.12:
        fields[rng.choice(ORDER_FIELDS)] = None
    return fields


def _events(rng: Random) -> list[dict]:
    rows = []
    for offset in rng.sample(range(10_000), 500):
        day = rng.choice([-9, -2, -1, 0])
        second = 86_400 * day + rng.choice([0, 0, -18_300]) + 60 * rng.randrange(20)
        envelope = {
            "msg_offset": offset,
            "batch_id": rng.randrange(6),
            "arrived_at": at(second),
        }
        rows.append({**envelope, **_generate_order(rng, second, range(600))})
    return rows


def _generate_messages(rng: Random) -> list[dict]:
    rows = []
    for offset in rng.sample(range(10_000), 700):
        batch_index = rng.randrange(len(_BATCH_IDS))
        second = 60 * (
            batch_index * _MINUTES_PER_BATCH + rng.randrange(_MINUTES_PER_BATCH)
        )
        fields = _generate_order(rng, second, range(500, 700))
        if batch_index == 2:
            fields["payment_status"] = "PENDING"
        if rng.random() < 0.06:
            key = rng.choice(
                ["quantity", "total_amount", "customer_id", "Event_ID", "extra"]
            )
            fields[key] = rng.choice(
                ["3", 2.5, 2**40, True, [1], {"quantity": 1}, "NaN"]
            )
        payload = encode_payload(fields)
        if rng.random() < 0.06:
            payload = rng.choice(
                [*_MALFORMED_PAYLOADS, payload.replace(b"TT", b"T\xe9\xf0\x9f")]
            )
        batch_id = _BATCH_IDS[batch_index]
        envelope = {
            "msg_offset": offset,
            "batch_id": batch_id,
            "arrived_at": at(second),
        }
        rows.append({**envelope, "payload": payload})
    return rows


def _generate_snapshots(rng: Random) -> list[dict]:
    ids = iter(rng.sample(range(10_000), 1000))
    rows = []
    for monitor in ["a", "A", "", "broken"]:
        second, batch_id = 3500.0, 0
        for index in range(120):
            second += (
                60_000 if index == 70 else rng.choice([0, 0.001, 1, 4, 5, 5, 12, 400])
            )
            second = rng.choice([second, 5 * math.ceil(second / 5)])
            batch_id = rng.choice([batch_id + 1] * 6 + [batch_id, batch_id + 3, 0])
            counters = {name: rng.randrange(50) for name in COUNTERS}
            fuzzed_key = rng.choice([*COUNTERS, "extra"])
            counters[fuzzed_key] = rng.choice([7, "7", 7.5, None, 2**70])
            body = json.dumps(counters)
            if monitor == "broken" or index == 0 or rng.random() < 0.15:
                body = rng.choice([None, "", body[:-1], "[]", "7"])
            elif rng.random() < 0.03:
                body = "{}"
            metadata = {
                "monitor": monitor,
                "batch_id": batch_id,
                "written_at": at(second),
            }
            rows.append({"snapshot_id": next(ids), **metadata, "body": body})
    return rows


def _generate_samples(rng: Random) -> list[dict]:
    values_by_metric = {
        "raw_record_count": [100.0, 100.0, 200.0, 0.0],
        "bad_record_count": [0.0, -0.0, 5.0, 20.0, 20.0],
        "late_event_count": [1.5, 70.0],
    }
    rows = []
    for monitor in ["a", "A", ""]:
        second = 3300.0
        readings = {metric: values[0] for metric, values in values_by_metric.items()}
        for _ in range(250):
            second += rng.choice([*[5] * 40, 7.5, 7.500001, 12.5, 60, 3600, 7300])
            for metric, values in values_by_metric.items():
                if rng.random() < 0.1:
                    readings[metric] = rng.choice(values)
                reading = rng.choice(
                    [*[readings[metric]] * 20, None, math.nan, -math.inf]
                )
                gauge = {"monitor": monitor, "metric": metric}
                rows.append({**gauge, "scraped_at": at(second), "reading": reading})
    return rows


def _generate_rules(rng: Random) -> list[dict]:
    fields = [*ORDER_FIELDS, "event_time", "msg_offset", "QUANTITY", None]
    return [
        {
            "rule_id": rule_id,
            "rule_set": rng.choice(["one", "two", "Two"]),
            "rule_name": f"rule {rng.randrange(12)}",
            "kind": rng.choice(["required", "positive", "one_of", "pattern", None]),
            "field_name": rng.choice(fields),
            "allowed": rng.choice(
                [None, [], [None], ["Maps", "SUCCESS", "TT", "", None]]
            ),
        }
        for rule_id in range(60)
    ]

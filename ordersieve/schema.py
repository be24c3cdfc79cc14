"""Shared schema definitions for order messages, orders and quality counters."""

from collections.abc import Iterable

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, appending `columns` as nullable fields."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema containing only the named fields, in the order given."""
    return StructType([schema[name] for name in names])


# The wire format: the top-level keys of one JSON order event.
ORDER_PAYLOAD = build_schema(
    event_id=StringType(),
    event_type=StringType(),
    order_id=StringType(),
    customer_id=StringType(),
    product_id=StringType(),
    product_category=StringType(),
    quantity=IntegerType(),
    unit_price=DoubleType(),
    total_amount=DoubleType(),
    payment_method=StringType(),
    payment_status=StringType(),
    shipping_city=StringType(),
    shipping_state=StringType(),
    event_timestamp=StringType(),
)

# Payment statuses sent by producers.
PENDING = "PENDING"
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Quality counters. Dashboards query them by these names.
COUNTERS = (
    "raw_record_count",
    "unique_event_id_count",
    "unique_order_id_count",
    "duplicate_events_count",
    "bad_record_count",
    "invalid_total_amount_count",
    "invalid_quantity_count",
    "invalid_payment_status_count",
    "late_event_count",
)

# Message metadata from the topic: offset, delivery batch ID and arrival time.
ENVELOPE = build_schema(
    msg_offset=LongType(), batch_id=LongType(), arrived_at=TimestampType()
)

MESSAGE = build_schema(ENVELOPE, payload=BinaryType())
ORDER = build_schema(ORDER_PAYLOAD, event_time=TimestampType())
RECEIVED_ORDER = build_schema(ENVELOPE, ORDER)
QUARANTINED_ORDER = build_schema(RECEIVED_ORDER, is_bad_record=BooleanType())
WINDOW = build_schema(window_start=TimestampType(), window_end=TimestampType())
COUNTER_SET = build_schema(**dict.fromkeys(COUNTERS, LongType()))
BATCH_METRICS = build_schema(select_fields(ENVELOPE, ["batch_id"]), COUNTER_SET)

ENVELOPE_COLUMNS = tuple(ENVELOPE.names)
ORDER_FIELDS = tuple(ORDER_PAYLOAD.names)
ORDER_COLUMNS = tuple(ORDER.names)

# Stream messages are ordered by delivery, then by offset within the delivery.
ARRIVAL_ORDER = ("batch_id", "msg_offset")

"""Deserialize and serialize order messages. Other columns, such as the envelope, pass through."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.payloads import (
    decode_utf8,
    encode_json_object,
    parse_json_fields,
)
from ordersieve.functions.times import parse_timestamp
from ordersieve.schema import ENVELOPE_COLUMNS, ORDER_FIELDS, ORDER_PAYLOAD


def decode_payloads(messages: DataFrame) -> DataFrame:
    """Replace `payload` with its UTF-8 decoded `value`, without parsing or trimming it."""
    return messages.withColumn("value", decode_utf8(F.col("payload"))).drop("payload")


def with_event_time(orders: DataFrame, column: str = "event_timestamp") -> DataFrame:
    """Add `event_time`, parsed from the producer's timestamp, or null if parsing fails."""
    # The generator blocks predicate pushdown, so downstream filters do not re-parse the string.
    return orders.withColumn(
        "event_time", F.explode(F.array(parse_timestamp(F.col(column))))
    )


def parse_orders(
    messages: DataFrame,
    fields: Sequence[str] = ORDER_FIELDS,
    keep_payload: bool = False,
) -> DataFrame:
    """Parse each message into an order, adding `event_time` if `event_timestamp` is in `fields`.

    A malformed payload yields null fields. Selecting fewer fields reduces parsing cost.
    """
    payload_text = decode_utf8(F.col("payload"))
    parsed = messages.select(
        "*", parse_json_fields(payload_text, ORDER_PAYLOAD, fields)
    )
    if "event_timestamp" in fields:
        parsed = with_event_time(parsed)
    return parsed if keep_payload else parsed.drop("payload")


def encode_orders(orders: DataFrame) -> DataFrame:
    """Serialize each order to a JSON `payload`, keeping any envelope columns."""
    envelope_columns = [
        column for column in ENVELOPE_COLUMNS if column in orders.columns
    ]
    return orders.select(
        *envelope_columns, encode_json_object(ORDER_FIELDS).alias("payload")
    )

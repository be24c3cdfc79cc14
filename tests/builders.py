"""Builders for small test inputs. All orders, customers and monitors are synthetic."""

import json
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ordersieve.operators.wire import with_event_time
from ordersieve.sources.dataset import TABLE_SCHEMAS, table_path

# Half an hour before daylight saving time starts in the test session's time zone.
START = datetime(2025, 3, 9, 5, 0)


def at(seconds: float) -> datetime:
    """Return the UTC timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def order(
    event_id: str | None = "EVT-1", second: float = 0, **overrides: object
) -> dict:
    """Build a valid order with event time `at(second)`, then apply `overrides`."""
    return {
        "event_id": event_id,
        "event_type": "ORDER_PLACED",
        "order_id": "ORD-1",
        "customer_id": "CUST-1",
        "product_id": "PROD-1",
        "product_category": "Maps",
        "quantity": 2,
        "unit_price": 12.5,
        "total_amount": 25.0,
        "payment_method": "VOUCHER",
        "payment_status": "SUCCESS",
        "shipping_city": "Testford",
        "shipping_state": "TT",
        "event_timestamp": str(at(second)),
        **overrides,
    }


def encode_payload(content: dict | bytes | None) -> bytes | None:
    """Serialize an order dict to JSON bytes. Raw payloads and None are returned unchanged."""
    return json.dumps(content).encode() if isinstance(content, dict) else content


def make_arrow_table(table: str, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table]))


def make_df(spark: SparkSession, table: str, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame from `rows` using the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def archive(spark: SparkSession, *orders: dict) -> DataFrame:
    """Build archived orders with `event_time`. Each order may override the envelope columns."""
    rows = [
        {"msg_offset": offset, "batch_id": 0, "arrived_at": at(120), **fields}
        for offset, fields in enumerate(orders)
    ]
    return with_event_time(make_df(spark, "order_events", rows))


def messages(
    spark: SparkSession, *batches: Sequence, first_batch: int = 0
) -> DataFrame:
    """Build a DataFrame of raw messages from one list of orders or payloads per batch."""
    rows = [
        {
            "msg_offset": 1000 * batch_id + index,
            "batch_id": batch_id,
            "arrived_at": at(120),
            "payload": encode_payload(content),
        }
        for batch_id, batch in enumerate(batches, first_batch)
        for index, content in enumerate(batch)
    ]
    return make_df(spark, "order_messages", rows)


def write_tables(data_dir: Path, **tables: Sequence[dict]) -> str:
    """Write all input tables to `data_dir` and return its path. Omitted tables are empty."""
    for table in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, tables.get(table, [])),
            table_path(str(data_dir), table),
        )
    return str(data_dir)

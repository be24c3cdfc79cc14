"""Read, preview and publish raw messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.payloads import decode_utf8
from ordersieve.operators.profiling import profile_payload_keys
from ordersieve.operators.wire import parse_orders
from ordersieve.plans.inputs import (
    read_raw_archive,
    read_recorded_messages,
    read_recorded_orders,
    open_recorded_topic,
)
from ordersieve.schema import ORDER_COLUMNS, ORDER_FIELDS
from ordersieve.sources.dataset import repartition_if_small
from ordersieve.sources.replay import ReplayTopic
from ordersieve.sources.topics import FileTopic
from ordersieve.sources.workspace import create_workspace
from ordersieve.streaming.ingest import PayloadTap
from ordersieve.streaming.publisher import publish_orders
from ordersieve.streaming.sinks import Console


def parse_order_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse messages into typed order fields and an event time; malformed data yields nulls."""
    return read_recorded_orders(spark, data_dir).select("msg_offset", *ORDER_COLUMNS)


def payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and JSON types that producers send, even those not in the order schema."""
    return profile_payload_keys(
        repartition_if_small(read_recorded_messages(spark, data_dir), "msg_offset")
    )


def publish_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a topic and return the published messages with their parsed fields."""
    topic = FileTopic(create_workspace(spark, "topic"))
    publish_orders(
        repartition_if_small(read_raw_archive(spark, data_dir), "msg_offset"), topic
    )
    published = parse_orders(topic.read(spark), keep_payload=True)
    payload_text = decode_utf8(F.col("payload")).alias("payload")
    return published.select("msg_offset", payload_text, *ORDER_FIELDS)


def stream_payload_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic from the earliest offset, preview it and return all payloads as raw text."""
    tap = PayloadTap(
        spark, create_workspace(spark, "tap"), console=Console(rows=3, truncate=96)
    )
    return tap.run(open_recorded_topic(spark, data_dir)).result().select("value")


def stream_tail_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tail the topic from the latest offset across a restart, with its first batch as the backlog.

    The backlog is skipped, but messages that arrive while the consumer is down are processed.
    """
    tap = PayloadTap(spark, create_workspace(spark, "tail"))
    with ReplayTopic(read_recorded_messages(spark, data_dir)) as replay:
        replay.release()
        with tap.start(replay.topic, start="latest") as first_run:
            first_run.feed(replay, steps=replay.remaining // 2)
        replay.release()
        with tap.start(replay.topic, start="latest") as second_run:
            second_run.feed(replay)
    return tap.result().select("msg_offset", "batch_id", "value")

"""Tests for parallelism and per-message cost in large micro-batches."""

import re

import pytest
from pyspark.sql import functions as F

from ordersieve.functions import payloads
from ordersieve.operators.wire import parse_orders
from ordersieve.schema import ORDER_FIELDS
from ordersieve.session import defaults
from ordersieve.sources.replay import ReplayTopic
from ordersieve.sources.topics import FileTopic
from ordersieve.streaming import dedup
from ordersieve.streaming.analytics import OrderAnalytics
from ordersieve.streaming.cutoffs import Horizon
from tests.builders import messages, order
from tests.results import collect_rows

LARGE_DELIVERY_SIZE = 40_000


def make_large_deliveries(spark, count):
    """Create deliveries with one partition each and synthetic payloads that compress poorly."""
    return spark.range(count * LARGE_DELIVERY_SIZE, numPartitions=count).select(
        F.col("id").alias("msg_offset"),
        F.floor(F.col("id") / LARGE_DELIVERY_SIZE).alias("batch_id"),
        F.timestamp_seconds("id").alias("arrived_at"),
        F.unhex(F.sha2(F.col("id").cast("string"), 512)).alias("payload"),
    )


def count_messages_per_task(spark, topic):
    with defaults(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        partition_counts = topic.read(spark).groupBy(F.spark_partition_id()).count()
        return [count for (count,) in collect_rows(partition_counts, "count")]


def test_published_file_is_split_across_tasks(spark, tmp_path):
    topic = FileTopic(str(tmp_path))
    topic.publish(make_large_deliveries(spark, 1))
    assert count_messages_per_task(spark, topic) == [LARGE_DELIVERY_SIZE // 4] * 4


def test_replayed_delivery_is_split_across_tasks(spark):
    with ReplayTopic(
        make_large_deliveries(spark, spark.sparkContext.defaultParallelism)
    ) as replay:
        replay.release()
        assert (
            count_messages_per_task(spark, replay.topic)
            == [LARGE_DELIVERY_SIZE // 4] * 4
        )


def test_each_published_file_contains_few_deliveries(spark, tmp_path):
    deliveries = spark.range(600_000, numPartitions=1).selectExpr(
        "id AS msg_offset",
        "id div 125000 AS batch_id",
        "now() AS arrived_at",
        "X'00' AS payload",
    )
    topic = FileTopic(str(tmp_path))
    topic.publish(deliveries)
    batch_ids = F.sort_array(F.collect_set("batch_id")).alias("ids")
    files = topic.read(spark).groupBy("_metadata.file_path").agg(batch_ids).collect()
    assert sorted(file.ids for file in files) == [[0, 1], [2, 3], [4]]


@pytest.mark.parametrize("join", ["BroadcastHashJoin", "SortMergeJoin"])
def test_dedup_join_shuffles_only_above_broadcast_limit(
    spark, tmp_path, monkeypatch, capsys, join
):
    delivered_rows = []

    class SpyAnalytics(OrderAnalytics):
        def _deliver(self, deduplicated_df, batch_number):
            deduplicated_df.explain()
            delivered_rows.extend(
                collect_rows(deduplicated_df, "msg_offset", "on_time", "any_time")
            )

    if join == "SortMergeJoin":
        monkeypatch.setattr(dedup, "MAX_BROADCAST_BLOCKS", 0)
    duplicated_orders = [order(f"e{index // 3}", 1000) for index in range(900)]
    last_delivery = [
        order("e0", 1000),
        order("slow", 0),
        order("slow", 1000),
        order("slow", 1000),
    ]
    topic = FileTopic(str(tmp_path / "topic"))
    topic.publish(
        messages(spark, duplicated_orders, [order("e1", 1000)], last_delivery).coalesce(
            1
        )
    )
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        SpyAnalytics(spark, str(tmp_path / "job"), deliveries_per_batch=2).run(topic)

    first_occurrences = [(offset, True, True) for offset in range(0, 900, 3)]
    assert sorted(delivered_rows) == [
        *first_occurrences,
        (2001, False, True),
        (2002, True, False),
    ]
    assert set(re.findall(r"\w+Join", capsys.readouterr().out)) == {join}


@pytest.mark.parametrize("fields", [ORDER_FIELDS, ["event_id"]])
def test_only_payloads_with_numbers_in_string_fields_are_rewritten(
    spark, monkeypatch, fields
):
    monkeypatch.setattr(
        payloads, "_quote_numbers", lambda *_: F.lit('{"event_id": "rewritten"}')
    )
    # Synthetic test payloads.
    regular_orders = [order("a"), order("a", shipping_city="Tëstford", quantity=-1)]
    numeric_id_payloads = [
        b'{"event_id":1e3}',
        b'{"quantity": 1, "event_id"\n:\t-0}',
        rb'{"event_i\u0064": 1.50}',
    ]
    parsed = parse_orders(
        messages(spark, [*regular_orders, *numeric_id_payloads]), fields
    ).orderBy("msg_offset")
    assert collect_rows(parsed, "event_id") == [("a",)] * 2 + [("rewritten",)] * 3


def test_open_and_closed_windows_are_computed_in_one_pass(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("long")
    def track_read(second):
        rows_read.add(1)
        return second

    seconds = spark.range(90).select(
        track_read.asNondeterministic()("id").alias("second")
    )
    orders = seconds.select(F.timestamp_seconds("second").alias("event_time"))
    minute_windows = OrderAnalytics(spark, str(tmp_path)).minutes
    minute_windows.add(orders, Horizon(0, cutoff=60_000_000), 0)
    assert rows_read.value == 90
    assert collect_rows(minute_windows.closed.read(), "orders_count") == [(60,)]
    minute_windows.close(Horizon(0, cutoff=120_000_000))
    assert sorted(collect_rows(minute_windows.closed.read(), "orders_count")) == [
        (30,),
        (60,),
    ]

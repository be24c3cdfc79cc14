"""Tests for topics, publishing, replay and the streaming job lifecycle."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from ordersieve.operators.wire import parse_orders
from ordersieve.schema import MESSAGE, ORDER_FIELDS
from ordersieve.sources.replay import ReplayTopic
from ordersieve.sources.topics import (
    FileTopic,
    JsonLinesSource,
    KafkaTopic,
    from_kafka_records,
    to_kafka_records,
)
from ordersieve.streaming.analytics import CLEAN_TABLE, OrderAnalytics
from ordersieve.streaming.ingest import PayloadTap, ValidatedIngest
from ordersieve.streaming.monitor import QualityMonitor
from ordersieve.streaming.publisher import publish_orders
from ordersieve.streaming.raw_sales import RawCategorySales
from ordersieve.streaming.sinks import Console, to_files
from tests.builders import archive, at, messages, order, encode_payload
from tests.results import assert_same_rows, collect_rows


class FakeKafkaSource:
    """Fake Kafka source backed by Parquet files with the Kafka source's columns."""

    whole_deliveries = True

    def __init__(self, folder):
        folder.mkdir()
        self.folder = folder

    def add(self, offset, *orders):
        """Write one record per Kafka partition, all at the given offset."""
        records = {
            "value": [encode_payload(fields) for fields in orders],
            "partition": pa.array(range(len(orders)), pa.int32()),
            "offset": [offset] * len(orders),
            "timestamp": pa.array([at(0)] * len(orders), pa.timestamp("us", "UTC")),
        }
        staging_path = self.folder / "_unfinished"
        pq.write_table(pa.table(records), staging_path)
        staging_path.rename(self.folder / f"{offset}.parquet")

    def stream(self, spark, start, checkpoint_dir):
        schema = "value binary, partition int, offset long, timestamp timestamp"
        return from_kafka_records(
            spark.readStream.schema(schema).parquet(str(self.folder))
        )


@pytest.fixture
def topic(tmp_path):
    (tmp_path / "topic").mkdir()
    return FileTopic(str(tmp_path / "topic"))


def test_kafka_options_and_unkeyed_records(spark):
    kafka_topic = KafkaTopic("broker.invalid:9092", "orders", {"minPartitions": "64"})
    common_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "minPartitions": "64",
    }
    read_options = {"subscribe": "orders", "startingOffsets": "latest"}
    assert kafka_topic.read_options("latest") == {**common_options, **read_options}
    assert kafka_topic.write_options() == {**common_options, "topic": "orders"}
    assert to_kafka_records(messages(spark, [order()])).dtypes == [("value", "binary")]


def test_each_kafka_micro_batch_is_one_input_batch(spark, tmp_path):
    source = FakeKafkaSource(tmp_path / "records")
    monitor = QualityMonitor(spark, str(tmp_path / "monitor"))
    analytics = OrderAnalytics(
        spark, str(tmp_path / "analytics"), outputs=[CLEAN_TABLE]
    )
    batches = [[order("a", 1000), order("a", 0)], [order("b", 0)], [order("c", 0)] * 3]
    with monitor.start(source) as running_monitor, analytics.start(
        source
    ) as running_analytics:
        for offset, orders in enumerate(batches):
            source.add(offset, *orders)
            running_monitor.catch_up()
            running_analytics.catch_up()
    assert collect_rows(monitor.result().orderBy("batch_id"), "raw_record_count") == [
        (2,),
        (1,),
        (3,),
    ]
    clean_df = analytics.clean.read().select("event_id", "event_time")
    assert_same_rows(clean_df, [("a", at(1000)), ("b", at(0))])


def test_replay_releases_one_complete_batch_at_a_time(spark):
    batches = [[] if batch_id == 7 else [order()] * 3 for batch_id in range(5, 12)]
    with ReplayTopic(messages(spark, *batches, first_batch=5)) as replay:
        assert replay.remaining == 6
        expected_counts = []
        for batch_id in 5, 6, 8, 9, 10, 11:
            replay.release()
            expected_counts.append((batch_id, 3))
            assert_same_rows(
                replay.topic.read(spark).groupBy("batch_id").count(), expected_counts
            )


def test_replay_splits_single_partition_batch_into_multiple_files(spark):
    num_cores = spark.sparkContext.defaultParallelism
    batch_per_partition_df = spark.range(
        25_000 * num_cores, numPartitions=num_cores
    ).selectExpr(
        "id AS msg_offset",
        "id div 25000 AS batch_id",
        "now() AS arrived_at",
        "X'00' AS payload",
    )
    with ReplayTopic(batch_per_partition_df, messages_per_file=10_000) as replay:
        replay.release()
        assert len(replay.topic.read(spark).inputFiles()) == 3


def test_streaming_publish_is_idempotent_on_batch_retry(spark, tmp_path, topic):
    orders_df = archive(spark, order("a"), order("b")).select(*ORDER_FIELDS)
    orders_df.write.parquet(str(tmp_path / "orders"))
    stream_df = spark.readStream.schema(orders_df.schema).parquet(
        str(tmp_path / "orders")
    )
    for _ in range(2):
        query = publish_orders(stream_df, topic, str(tmp_path / "progress"))
        query.processAllAvailable()
        query.stop()
        # Delete the commit log entry and its checksum so Spark treats the batch as failed.
        for commit_file in (tmp_path / "progress" / "commits").iterdir():
            commit_file.unlink()
    assert topic.read(spark).schema == MESSAGE
    published_df = parse_orders(topic.read(spark).dropna())
    assert_same_rows(published_df.select(*ORDER_FIELDS), collect_rows(orders_df))


def test_offsets_and_batch_ids_increase_across_publishes(spark, topic):
    for event_id in "abc":
        publish_orders(
            archive(spark, *[order(event_id)] * 3).select(*ORDER_FIELDS), topic
        )
    published_df = parse_orders(topic.read(spark)).orderBy("msg_offset")
    offsets, batch_ids, event_ids = zip(
        *collect_rows(published_df, "msg_offset", "batch_id", "event_id")
    )
    assert "".join(event_ids) == "aaabbbccc" and len(set(offsets)) == 9
    assert batch_ids[2] < batch_ids[3] == batch_ids[5] < batch_ids[6]


def test_payload_tap_stores_all_payloads_with_console_enabled(
    spark, tmp_path, topic, capsys
):
    topic.publish(messages(spark, [b"%d" % number for number in range(100)]))
    tap = PayloadTap(spark, str(tmp_path / "tap"), console=Console()).run(topic)
    assert tap.result().count() == 100
    assert "a preview of up to 20 rows" in capsys.readouterr().out


def test_starting_from_latest_skips_backlog_only_on_first_run(spark, tmp_path, topic):
    tap = PayloadTap(spark, str(tmp_path / "tap"))
    topic.publish(messages(spark, [b"backlog"]))
    tap.run(topic, start="latest")
    topic.publish(messages(spark, [b"while stopped"], first_batch=1))
    assert collect_rows(tap.run(topic, start="latest").result(), "value") == [
        ("while stopped",)
    ]


def test_json_lines_source_reads_each_file_once_line_by_line(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    job = ValidatedIngest(spark, str(tmp_path / "ingest"))
    source = JsonLinesSource(str(landing_dir))
    json_array = (
        b"[" + encode_payload(order("x")) + b"," + encode_payload(order("y")) + b"]"
    )
    (landing_dir / "1.jsonl").write_bytes(
        b"\n".join([encode_payload(order("a")), b" ", json_array])
    )
    job.run(source)
    (landing_dir / "2.jsonl").write_bytes(
        encode_payload(order("b", quantity=0)) + b"\r\n"
    )
    ingested_df = job.run(source).result().select("event_id", "is_bad_record")
    assert_same_rows(ingested_df, [("a", False), (None, True), ("b", True)])


def test_file_sink_supports_partitioning(spark, tmp_path, topic):
    topic.publish(messages(spark, [b"a"], [b"b"]))
    checkpoint_dir = str(tmp_path / "progress")
    stream_df = topic.stream(spark, "earliest", checkpoint_dir)
    writer = to_files(stream_df, str(tmp_path / "out"), partition_by=["batch_id"])
    assert (
        writer.trigger(availableNow=True)
        .start(checkpointLocation=checkpoint_dir)
        .awaitTermination(60)
    )
    assert {folder.name for folder in tmp_path.glob("out/*=*")} == {
        "batch_id=0",
        "batch_id=1",
    }


def test_console_shows_new_payloads_and_complete_aggregates(spark, tmp_path, capsys):
    messages_df = messages(
        spark, [order(product_category="Kites")], [b"second", order()]
    )
    RawCategorySales(spark, str(tmp_path / "sales"), console=Console()).replay(
        messages_df
    )
    first_output, second_output = capsys.readouterr().out.split("Batch 1")
    assert "Kites" in first_output and "Maps" not in first_output
    assert "Kites" in second_output and "Maps" in second_output

    PayloadTap(spark, str(tmp_path / "tap"), console=Console()).replay(messages_df)
    first_output, second_output = capsys.readouterr().out.split("Batch 1")
    assert (
        "Kites" in first_output
        and "Kites" not in second_output
        and "second" in second_output
    )


def test_ordering_dependent_jobs_reject_source_that_splits_batches(
    spark, tmp_path, topic
):
    with pytest.raises(ValueError, match="deliveries whole"):
        OrderAnalytics(spark, str(tmp_path / "out")).start(FileTopic(topic.path, 100))
    assert not spark.streams.active


@pytest.mark.parametrize(
    ("output", "checkpoint"), [("out", "new"), ("new", "progress")]
)
def test_rejects_mismatched_output_and_checkpoint(
    spark, tmp_path, topic, output, checkpoint
):
    PayloadTap(
        spark, str(tmp_path / "out"), checkpoint_dir=str(tmp_path / "progress")
    ).run(topic)
    mismatched_job = PayloadTap(
        spark, str(tmp_path / output), checkpoint_dir=str(tmp_path / checkpoint)
    )
    with pytest.raises(ValueError, match="is not the checkpoint of"):
        mismatched_job.run(topic)


def test_missing_topic_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        PayloadTap(spark, str(tmp_path / "out")).run(
            FileTopic(str(tmp_path / "mistyped"))
        )
    assert not (tmp_path / "mistyped").exists()


def test_job_terminates_when_any_query_fails(spark, tmp_path, topic):
    job = OrderAnalytics(spark, str(tmp_path / "out"))
    (tmp_path / "out").mkdir()
    (tmp_path / "out" / CLEAN_TABLE).write_text("a file where the table should be")
    topic.publish(messages(spark, [order()]))
    with pytest.raises(StreamingQueryException):
        job.start(topic).wait()
    assert not spark.streams.active


def test_job_terminates_when_any_query_is_stopped(spark, tmp_path, topic):
    running_job = OrderAnalytics(spark, str(tmp_path / "out")).start(topic)
    running_job.queries[-1].stop()
    with pytest.raises(RuntimeError, match="was stopped"):
        running_job.catch_up()
    running_job.wait()
    assert not spark.streams.active

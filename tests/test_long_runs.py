"""Tests for streaming correctness and efficiency with backlogs, idle topics and clock skew."""

import pytest
from pyspark.errors import StreamingQueryException

from ordersieve.plans.catalog import PLANS
from ordersieve.sources.replay import ReplayTopic
from ordersieve.sources.tables import VersionedTable
from ordersieve.sources.topics import FileTopic
from ordersieve.streaming.analytics import ORDERS_PER_MINUTE, TABLES, OrderAnalytics
from ordersieve.streaming.clean_sales import RunningReports
from ordersieve.streaming.monitor import QualityMonitor
from ordersieve.streaming.payments import FailureBursts, PendingSettlement
from ordersieve.streaming.raw_sales import ClosedWindowSales
from tests.builders import at, messages, order
from tests.results import assert_same_rows, collect_rows

DAY = 86_400


@pytest.mark.parametrize(
    ("plan", "owner", "emit"),
    [
        ("stream_city_sales", RunningReports, "add"),
        ("stream_quality_monitor", QualityMonitor, "_publish_latest"),
    ],
)
def test_plans_emit_after_each_delivery(
    spark, small_data, monkeypatch, plan, owner, emit
):
    emissions = []
    original_emit = getattr(owner, emit)
    monkeypatch.setattr(
        owner, emit, lambda *args: emissions.append(original_emit(*args))
    )
    PLANS[plan](spark, small_data)
    assert len(emissions) == 7


def test_backlog_is_batched_without_reprocessing_committed_batches(spark, tmp_path):
    attempts = []

    class FailOnceAnalytics(OrderAnalytics):
        def take_in(self, validated_df, deliveries, batch_number):
            attempts.append([delivery.batch_id for delivery in deliveries])
            super().take_in(validated_df, deliveries, batch_number)
            if len(attempts) == 2:
                raise RuntimeError("made to fail")

    topic = FileTopic(str(tmp_path / "the topic"))
    events = ("a", 1000), ("b", 0), ("late", 0), ("a", 1000), ("c", 2000)
    backlog = messages(spark, *[[order(*event)] for event in events])
    topic.publish(backlog.union(backlog))
    job = FailOnceAnalytics(
        spark, str(tmp_path / "job"), outputs=TABLES, deliveries_per_batch=2
    )
    with pytest.raises(StreamingQueryException, match="made to fail"):
        job.run(topic)
    job.run(topic)
    assert attempts == [[0, 1], [2, 3], [2, 3], [4]]
    assert_same_rows(job.clean.read().select("event_id"), [("a",), ("b",), ("c",)])
    assert collect_rows(job.late_drops()) == [(2, at(880), 2)]

    state_schema = (
        spark.read.format("statestore").load((job.checkpoints / "dedup").path).schema
    )
    assert state_schema["key"].dataType.names == ["event_id"]
    for position_field in state_schema["value"].dataType:
        assert position_field.dataType.names == [
            "intake_batch",
            "batch_id",
            "msg_offset",
            "intake_row",
        ]
    with pytest.raises(ValueError, match="in all runs"):
        OrderAnalytics(spark, job.output_dir, outputs=TABLES).run(topic)


def test_duplicate_only_delivery_closes_expired_windows(spark, tmp_path):
    messages_df = messages(spark, [order("a", 0), order("b", 1000)], [order("b", 1000)])
    job = OrderAnalytics(spark, str(tmp_path), outputs=[ORDERS_PER_MINUTE]).replay(
        messages_df
    )
    assert collect_rows(job.minutes.closed.read()) == [(at(0), at(60), 1, 1)]


def test_windows_can_close_while_topic_is_idle(spark, tmp_path):
    job = OrderAnalytics(
        spark, str(tmp_path), outputs=[ORDERS_PER_MINUTE], close_when_idle=True
    )
    messages_df = messages(
        spark, [order("a", 0), order("b", 180)], [b"junk"], [order("late", 59)]
    )
    with ReplayTopic(messages_df) as replay, job.start(replay.topic) as running_job:
        for _ in range(3):
            running_job.feed(replay, steps=1)
            assert collect_rows(job.minutes.closed.read()) == [(at(0), at(60), 1, 0)]


def test_far_future_message_does_not_block_closed_window_output(spark, tmp_path):
    first_delivery = [order("a", 0), order(None, 10**8)]
    messages_df = messages(spark, first_delivery, [order("b", 300)], [order("c", 600)])
    job = ClosedWindowSales(spark, str(tmp_path)).replay(messages_df)
    assert_same_rows(job.result().select("window_start"), [(at(0),), (at(300),)])
    assert collect_rows(job.set_aside(), "msg_offset") == [(1,)]


@pytest.mark.parametrize(
    ("job_class", "results"), [(PendingSettlement, 4), (FailureBursts, 2)]
)
def test_very_late_events_do_not_trigger_history_scan(
    spark, tmp_path, monkeypatch, job_class, results
):
    def make_delivery(n):
        events = (n, "FAILED"), (n - 3 * DAY, "FAILED"), (n - 3 * DAY, "PENDING")
        return [
            order(f"{s}{t}", t, order_id=str(n), payment_status=s) for t, s in events
        ]

    folder_counts = []
    original_read_folders = VersionedTable.read_folders
    monkeypatch.setattr(
        VersionedTable,
        "read_folders",
        lambda table, folders: folder_counts.append(len(folders))
        or original_read_folders(table, folders),
    )
    job = job_class(spark, str(tmp_path)).replay(
        messages(spark, *map(make_delivery, range(4)))
    )
    assert set(folder_counts) == {1}
    for query in job.running.queries:
        assert (
            len({progress.numInputRows for progress in query.recentProgress} - {0}) == 1
        )
    assert job.result().dropna().count() == results

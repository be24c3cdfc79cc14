"""Tests for streaming job semantics across micro-batches, using hand-crafted event timelines."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from ordersieve.operators.validation import filter_valid_orders
from ordersieve.operators.wire import parse_orders
from ordersieve.plans.inputs import read_recorded_messages
from ordersieve.schema import COUNTERS
from ordersieve.session import defaults
from ordersieve.sources.replay import ReplayTopic
from ordersieve.sources.topics import FileTopic
from ordersieve.streaming.analytics import CLEAN_TABLE, OrderAnalytics
from ordersieve.streaming.job import StreamJob
from ordersieve.streaming.lateness import ExpiringDedup, LateOrders
from ordersieve.streaming.monitor import QualityMonitor
from ordersieve.streaming.payments import FailureBursts, OrderStatus, PendingSettlement
from ordersieve.streaming.sinks import to_files
from tests.builders import at, messages, order
from tests.results import assert_same_rows, collect_rows

# (event ID, event time in seconds) per batch. The last three use the cutoffs 880, 1880 and 2880.
TIMELINE = [
    [("a", 1000), ("a", 1000)],
    [("b", 100), ("c", 2000)],
    [("d", 879), ("e", 880), ("f", 881), ("g", 3000), ("b", 100)],
    [("h", 4000)],
    [("a", 5000), ("d", 4990)],
]


class NativeWatermarkBaseline(StreamJob):
    """Baseline job that uses Spark's built-in watermarking and deduplication."""

    def writers(self, messages):
        valid_df = filter_valid_orders(parse_orders(messages))
        clean_df = valid_df.withWatermark("event_time", "2 minutes").dropDuplicates(
            ["event_id"]
        )
        return {"clean": to_files(clean_df, self.output("clean"))}

    def result(self):
        return self.spark.read.parquet(self.output("clean"))


@pytest.fixture(scope="module")
def timeline(spark):
    return messages(spark, *[[order(*event) for event in batch] for batch in TIMELINE])


def ids(orders_df):
    return "".join(
        sorted(event_id for (event_id,) in collect_rows(orders_df, "event_id"))
    )


def test_late_messages_are_counted_only_in_reports(spark, tmp_path, timeline):
    job = OrderAnalytics(spark, str(tmp_path)).replay(timeline)
    assert ids(job.clean.read()) == "abcdfgh"
    assert collect_rows(job.clean.read().filter("event_id = 'd'"), "event_time") == [
        (at(4990),)
    ]
    assert ("category_sales", "Maps", 8 * 25.0) in collect_rows(job.result())

    def read_closed_windows():
        return job.minutes.closed.read().select("window_start", "orders_count")

    assert_same_rows(
        read_closed_windows(),
        [(at(second), 1) for second in (60, 840, 960, 1980, 3000)],
    )
    job.finish().finish()
    assert_same_rows(
        read_closed_windows(),
        [(at(second), 1) for second in (60, 840, 960, 1980, 3000, 3960)],
    )
    with pytest.raises(RuntimeError, match="closed its last minutes"):
        job.replay(timeline)


def test_analytics_internal_queue_stays_bounded(spark, tmp_path, timeline):
    job = OrderAnalytics(spark, str(tmp_path), outputs=[CLEAN_TABLE])
    with ReplayTopic(timeline) as replay:
        with job.start(replay.topic) as running_job:
            for _ in range(4):
                running_job.feed(replay, steps=1)
        assert len(list(Path(job.state("valid_messages")).glob("commit=*"))) == 1
        with job.start(replay.topic) as running_job:
            running_job.feed(replay)
    assert ids(job.clean.read()) == "abcdfgh"


def test_cutoff_matches_native_watermark(spark, tmp_path, small_data):
    messages_df = read_recorded_messages(spark, small_data)
    with defaults(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}):
        baseline = NativeWatermarkBaseline(spark, str(tmp_path / "native")).replay(
            messages_df
        )
    job = OrderAnalytics(spark, str(tmp_path / "own"), outputs=[CLEAN_TABLE]).replay(
        messages_df
    )
    assert_same_rows(
        job.clean.read().select("event_id"), collect_rows(baseline.result(), "event_id")
    )


def test_late_messages_are_stored_with_cutoff_time(spark, tmp_path, timeline):
    late_df = LateOrders(spark, str(tmp_path)).replay(timeline).result()
    assert_same_rows(
        late_df.select("event_id", "cutoff_time"), [(i, at(880)) for i in "bde"]
    )


@pytest.mark.parametrize(
    ("max_lead", "late"), [(None, "cd"), (timedelta(hours=1), "d")]
)
def test_max_lead_stops_future_events_from_advancing_cutoff(
    spark, tmp_path, max_lead, late
):
    first_batch = [order("future", 10**8), order("a", 120)]
    messages_df = messages(
        spark, first_batch, [order("b")], [order("c", 1), order("d", 0)]
    )
    job = LateOrders(spark, str(tmp_path), max_lead=max_lead).replay(messages_df)
    assert ids(job.result()) == late


def test_expired_id_is_evicted_from_state_and_accepted_again(spark, tmp_path, timeline):
    job = ExpiringDedup(spark, str(tmp_path)).replay(timeline)
    assert ids(job.result()) == "aabcdfgh"
    assert ids(job.memory.read()) == "adgh"


def test_monitor_skips_backlog_and_ignores_empty_batch(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "topic"))
    output_dir = tmp_path / "monitor"
    monitor = QualityMonitor(
        spark, str(output_dir), checkpoint_dir=str(tmp_path / "progress")
    )

    def get_file_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in output_dir.rglob("*")
            if file.is_file()
        }

    topic.publish(messages(spark, [order("backlog")]))
    with monitor.start(topic) as running_job:
        batch = [order("a"), order("a"), order(None), order("b", -1, quantity=0)]
        topic.publish(messages(spark, batch, first_batch=1))
        running_job.catch_up()
        mtimes_before = get_file_mtimes()
        topic.publish(messages(spark))
        running_job.catch_up()
    assert get_file_mtimes() == mtimes_before
    counters = (4, 2, 1, 2, 1, 0, 1, 0, 1)
    assert collect_rows(monitor.result()) == [(1, *counters)]
    assert json.loads((output_dir / "metrics.json").read_text()) == dict(
        zip(COUNTERS, counters)
    )
    prometheus_text = (output_dir / "metrics.prom").read_text()
    assert "# TYPE raw_record_count gauge\nraw_record_count 4\n" in prometheus_text


def test_out_of_order_event_does_not_overwrite_newer_status(spark, tmp_path):
    messages_df = messages(
        spark, [order("paid", 60)], [order("placed", 0, payment_status="PENDING")]
    )
    status_df = OrderStatus(spark, str(tmp_path)).replay(messages_df).result()
    assert collect_rows(status_df, "payment_status", "first_event_time") == [
        ("SUCCESS", at(0))
    ]


def test_late_pending_event_can_revert_or_update_settlement(spark, tmp_path):
    def make_event(order_id, status, second):
        return order(
            f"{order_id}@{second}", second, order_id=order_id, payment_status=status
        )

    messages_df = messages(
        spark,
        [make_event("undone", "PENDING", 2000), make_event("undone", "SUCCESS", 2100)],
        [make_event("moved", "FAILED", 1800), make_event("moved", "PENDING", 2000)],
        [make_event("moved", "SUCCESS", 2100), make_event("early", "SUCCESS", 1)],
        [
            make_event("undone", "PENDING", 0),
            make_event("moved", "PENDING", 0),
            make_event("early", "PENDING", 2),
        ],
        [make_event("undone", "FAILED", 3700)],
    )
    job = PendingSettlement(spark, str(tmp_path)).replay(messages_df)
    assert_same_rows(
        job.result(),
        [
            ("undone", at(0), "UNSETTLED", None, None),
            ("moved", at(0), "FAILED", at(1800), "moved@1800"),
            ("early", at(2), "UNSETTLED", None, None),
        ],
    )


def test_late_failure_merges_two_bursts(spark, tmp_path):
    def make_failures(*seconds):
        return [
            order(f"at {second}", second, payment_status="FAILED") for second in seconds
        ]

    two_bursts_and_isolated_failure = make_failures(0, 10, 20, 620, 630, 640, 941)
    messages_df = messages(
        spark, two_bursts_and_isolated_failure, make_failures(320), make_failures(-300)
    )
    job = FailureBursts(spark, str(tmp_path)).replay(messages_df)
    assert collect_rows(job.result()) == [("CUST-1", at(-300), at(640), 8)]

"""Streaming and batch query plans for data quality metrics."""

from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession

from ordersieve.maintenance.metrics import backfill_metrics
from ordersieve.operators.quality import (
    FLAG_COUNTERS,
    compute_bad_data_percentages,
    summarize_counters,
    compute_windowed_counters,
    with_quality_flags,
)
from ordersieve.plans.inputs import (
    ARCHIVE_DELIVERIES_PER_BATCH,
    read_archived_orders,
    read_raw_archive,
    publish_in_arrival_order,
    read_recorded_messages,
    read_recorded_orders,
)
from ordersieve.sources.replay import ReplayTopic
from ordersieve.sources.workspace import create_workspace
from ordersieve.streaming.monitor import ConsumerLag, QualityMonitor


def flag_order_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived row with the monitor's five independent quality flags."""
    flagged_df = with_quality_flags(read_archived_orders(spark, data_dir))
    return flagged_df.select("msg_offset", "event_id", "event_time", *FLAG_COUNTERS)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start the monitor on an empty topic and record nine counters per replayed delivery."""
    monitor = QualityMonitor(spark, create_workspace(spark, "monitor"))
    return monitor.replay(read_recorded_messages(spark, data_dir)).result()


@dataclass(kw_only=True)
class CrashingMonitor(QualityMonitor):
    """A monitor that fails after writing a micro-batch but before committing its checkpoint."""

    crash_at: int
    crashed: bool = False

    def record(self, flagged_df: DataFrame, micro_batch_id: int) -> None:
        super().record(flagged_df, micro_batch_id)
        if micro_batch_id == self.crash_at:
            self.crashed = True
            raise RuntimeError("deliberate failure for a recovery drill")


def stream_quality_monitor_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test failure recovery: crash the monitor midway, restart it and return its metrics table."""
    workspace_dir = create_workspace(spark, "monitor")
    with ReplayTopic(read_recorded_messages(spark, data_dir)) as replay:
        num_deliveries = (replay.remaining + 1) // 2
        crashing_monitor = CrashingMonitor(
            spark, workspace_dir, crash_at=num_deliveries - 1
        )
        try:
            with crashing_monitor.start(replay.topic) as running_job:
                running_job.feed(replay, num_deliveries)
        except StreamingQueryException:
            if not crashing_monitor.crashed:
                raise
        replay.release()
        monitor = QualityMonitor(spark, workspace_dir)
        with monitor.start(replay.topic) as running_job:
            running_job.feed(replay)
    return monitor.result()


def stream_orders_to_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run monitoring end to end: publish the archive, monitor the topic and summarize metrics."""
    workspace_dir = create_workspace(spark, "monitoring-chain")
    topic = publish_in_arrival_order(
        read_raw_archive(spark, data_dir), f"{workspace_dir}/topic"
    )
    monitor = QualityMonitor(
        spark,
        f"{workspace_dir}/monitor",
        deliveries_per_batch=ARCHIVE_DELIVERIES_PER_BATCH,
    )
    return summarize_counters(monitor.run(topic, start="earliest").result())


def stream_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per delivery, events that arrived late and events made late by consumer lag."""
    job = ConsumerLag(spark, create_workspace(spark, "lag"), clock="arrival")
    return job.replay(read_recorded_messages(spark, data_dir)).result()


def backfill_quality_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the metrics table with the monitor's counters for every archived batch.

    Rerunning the backfill for a subset of batches overwrites only those batches' rows.
    """
    return backfill_metrics(
        read_archived_orders(spark, data_dir), create_workspace(spark, "metrics")
    )


def bad_data_percentage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each batch's percentages of incomplete rows and of rows that fail validation."""
    return compute_bad_data_percentages(read_archived_orders(spark, data_dir))


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the nine quality counters in five-second windows over all topic messages."""
    return compute_windowed_counters(
        with_quality_flags(read_recorded_orders(spark, data_dir))
    )

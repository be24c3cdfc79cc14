"""Produce clean orders and reconcile dropped records."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.functions.times import HOUR
from ordersieve.maintenance.clean_table import LATE, CleanTable
from ordersieve.operators.dedup import clean_orders, deduplicate_by_key
from ordersieve.operators.estimates import estimate_delay_quantiles
from ordersieve.operators.lateness import (
    count_losses_per_watermark_delay,
    reconcile_message_counts,
)
from ordersieve.operators.validation import with_bad_record_flag
from ordersieve.plans.inputs import (
    ARCHIVE_DELIVERIES_PER_BATCH,
    read_archived_orders,
    read_raw_archive,
    read_clean_archive,
    publish_in_arrival_order,
    read_recorded_messages,
    read_recorded_orders,
)
from ordersieve.schema import ARRIVAL_ORDER, ORDER_COLUMNS
from ordersieve.sources.replay import ReplayTopic
from ordersieve.sources.workspace import create_workspace
from ordersieve.streaming.analytics import (
    CLEAN_TABLE,
    LATE_TABLE,
    QUARANTINE_TABLE,
    TABLES,
    OrderAnalytics,
)
from ordersieve.streaming.lateness import ExpiringDedup, LateOrders


def stream_order_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full order analytics job on the topic and return the metrics for all outputs."""
    job = OrderAnalytics(spark, create_workspace(spark, "analytics"))
    return job.replay(read_recorded_messages(spark, data_dir)).finish().result()


def stream_order_analytics_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart order analytics midway to test recovery, and return clean and quarantined rows."""
    workspace = create_workspace(spark, "analytics")
    with ReplayTopic(read_recorded_messages(spark, data_dir)) as replay:
        # Process half of the input, then the rest, then restart with no new data.
        for steps in ((replay.remaining + 1) // 2, None, None):
            job = OrderAnalytics(
                spark, workspace, outputs=(CLEAN_TABLE, QUARANTINE_TABLE)
            )
            with job.start(replay.topic) as running_job:
                running_job.feed(replay, steps)
    clean, quarantine = (
        table.read().select(F.lit(name).alias("destination"), *ORDER_COLUMNS)
        for name, table in (("clean", job.clean), ("quarantine", job.quarantine))
    )
    return clean.unionByName(quarantine)


def stream_backlog_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the archive as a backlog in bounded micro-batches and return all three tables.

    An event time more than an hour ahead of its arrival time does not advance the watermark.
    """
    workspace = create_workspace(spark, "backlog")
    topic = publish_in_arrival_order(
        read_raw_archive(spark, data_dir).distinct(), f"{workspace}/topic"
    )
    job = OrderAnalytics(
        spark,
        f"{workspace}/analytics",
        outputs=TABLES,
        max_lead=HOUR,
        deliveries_per_batch=ARCHIVE_DELIVERIES_PER_BATCH,
    ).run(topic)
    columns = "msg_offset", "batch_id", *ORDER_COLUMNS
    tables = {"clean": job.clean, "late": job.late, "quarantine": job.quarantine}
    labelled = (
        table.read().select(*columns, F.lit(name).alias("destination"))
        for name, table in tables.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def stream_clean_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into a table of valid, on-time orders deduplicated by event id."""
    job = OrderAnalytics(
        spark, create_workspace(spark, "clean"), outputs=(CLEAN_TABLE,)
    )
    return (
        job.replay(read_recorded_messages(spark, data_dir))
        .clean.read()
        .select(*ORDER_COLUMNS)
    )


def stream_late_orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic and capture the valid messages that the watermark would drop."""
    job = LateOrders(spark, create_workspace(spark, "late"))
    return (
        job.replay(read_recorded_messages(spark, data_dir)).result().drop("arrived_at")
    )


def recover_late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the late table into the stream's clean orders and return the recovered events."""
    workspace = create_workspace(spark, "recovery")
    analytics = OrderAnalytics(
        spark, f"{workspace}/analytics", outputs=(CLEAN_TABLE, LATE_TABLE)
    )
    analytics.replay(read_recorded_messages(spark, data_dir))
    table = CleanTable(spark, f"{workspace}/clean")
    table.merge(analytics.clean.read())
    table.merge(
        deduplicate_by_key(analytics.late.read(), order=F.struct(*ARRIVAL_ORDER)), LATE
    )
    return table.read().filter(F.col("origin") == LATE).select(*ORDER_COLUMNS)


def stream_dedup_expiring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the topic with expiring state, so an id can be emitted again after eviction."""
    job = ExpiringDedup(spark, create_workspace(spark, "expiring"))
    deduplicated = job.replay(read_recorded_messages(spark, data_dir)).result()
    return deduplicated.select(
        "msg_offset", "batch_id", "event_id", "order_id", "total_amount", "event_time"
    )


def backfill_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the clean order table from the archive, partitioned by event date.

    The rebuild overwrites the date partitions that it writes, so it is idempotent.
    """
    table = CleanTable(spark, create_workspace(spark, "clean"))
    table.rebuild(read_clean_archive(spark, data_dir))
    return table.read().drop("origin")


def merge_topic_into_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean table from the archive, then insert new events from the topic.

    The merge is insert-only and idempotent: existing rows are never updated or duplicated.
    """
    table = CleanTable(spark, create_workspace(spark, "clean"))
    table.rebuild(read_clean_archive(spark, data_dir))
    table.merge(clean_orders(read_recorded_orders(spark, data_dir)))
    return table.read().drop("event_date")


def order_flow_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each batch's messages into quarantined, late, duplicate and clean counts."""
    return reconcile_message_counts(
        with_bad_record_flag(read_recorded_orders(spark, data_dir))
    )


def watermark_delay_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare watermark delays by how many valid messages and entire events each would drop."""
    return count_losses_per_watermark_delay(
        with_bad_record_flag(read_recorded_orders(spark, data_dir))
    )


def approx_lateness_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival delay quantiles per payment method to help choose a watermark delay."""
    return estimate_delay_quantiles(read_archived_orders(spark, data_dir))

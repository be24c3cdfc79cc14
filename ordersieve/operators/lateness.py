"""Simulate the effect of a watermark on recorded messages without running a stream.

A batch's watermark is the maximum valid event time seen two or more batches earlier, minus the
allowed lateness; a message at or before it is late. The first two batches have no watermark.
This matches both the rule that `streaming.cutoffs` applies live and Spark's watermark semantics.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.rules import ALLOWED_LATENESS
from ordersieve.functions.times import micros, micros_between
from ordersieve.operators.skew import join_broadcast_or_salted
from ordersieve.sources.workspace import materialize

# Watermark delays to compare, in seconds.
CANDIDATE_DELAYS = (0, 30, 60, 120, 600, 3600, 86400)


def reconcile_message_counts(
    validated: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Break down each batch's message count into quarantined, late, duplicate and clean."""
    messages = _with_lag(validated)
    is_valid = ~F.col("is_bad_record")
    is_late = _is_late(allowed_lateness)
    batch_counts = messages.groupBy("batch_id").agg(
        F.count("*").alias("received"),
        F.count_if(~is_valid).alias("quarantined"),
        F.count_if(is_valid & is_late).alias("late_dropped"),
        F.count_if(is_valid & ~is_late).alias("on_time"),
    )
    accepted_counts = (
        messages.filter(is_valid & ~is_late)
        .groupBy("event_id")
        .agg(F.min("batch_id").alias("batch_id"))
        .groupBy("batch_id")
        .count()
    )
    clean_count = F.coalesce("count", F.lit(0))
    return batch_counts.join(accepted_counts, "batch_id", "left").select(
        "batch_id",
        "received",
        "quarantined",
        "late_dropped",
        (F.col("on_time") - clean_count).alias("duplicates_dropped"),
        clean_count.alias("clean_written"),
    )


def count_losses_per_watermark_delay(
    validated: DataFrame, delays_seconds: Sequence[int] = CANDIDATE_DELAYS
) -> DataFrame:
    """For each watermark delay, count the valid but late messages and the events lost entirely.

    All delays share one shuffle, which aggregates each event to a few counts.
    """
    delay_by_column = {
        f"late_{index}": delay for index, delay in enumerate(delays_seconds)
    }
    event_counts = (
        _with_lag(validated)
        .filter(~F.col("is_bad_record"))
        .groupBy("event_id")
        .agg(
            F.count("*").alias("messages"),
            *[
                F.count_if(_is_late(timedelta(seconds=delay))).alias(column)
                for column, delay in delay_by_column.items()
            ],
        )
    )
    losses = [
        F.struct(
            F.lit(delay).alias("delay_seconds"),
            F.coalesce(F.sum("messages"), F.lit(0)).alias("valid_messages"),
            F.coalesce(F.sum(column), F.lit(0)).alias("late_messages"),
            F.count_if(F.col(column) == F.col("messages")).alias("lost_events"),
        )
        for column, delay in delay_by_column.items()
    ]
    return event_counts.agg(F.array(*losses).alias("losses")).select(F.inline("losses"))


def _is_late(allowed_lateness: timedelta) -> Column:
    return F.coalesce(F.col("lag") >= micros(allowed_lateness), F.lit(False))


def _with_lag(validated: DataFrame) -> DataFrame:
    """Add `lag`: how many microseconds a message is behind the event time that sets its watermark.

    The required columns are materialized first, so that payloads are parsed only once.
    """
    messages = materialize(
        validated.select(
            "msg_offset", "batch_id", "event_id", "event_time", "is_bad_record"
        )
    )
    valid_event_time = F.when(~F.col("is_bad_record"), F.col("event_time"))
    batch_max_times = messages.groupBy("batch_id").agg(
        F.max(valid_event_time).alias("highest")
    )
    # This unpartitioned window processes only one row per batch, not one per message.
    prior_window = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -2)
    prior_max_times = batch_max_times.select(
        "batch_id", F.max("highest").over(prior_window).alias("mark")
    )
    return join_broadcast_or_salted(
        messages, prior_max_times, ["batch_id"], spread_by="msg_offset"
    ).withColumn("lag", micros_between("event_time", "mark"))

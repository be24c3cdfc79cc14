"""Payment outcome analysis: failure rates, latest status, settlement and failure bursts."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.money import money_sum
from ordersieve.functions.rules import ORDER_RULES, SETTLED_STATUSES, Rule
from ordersieve.functions.times import (
    HOUR,
    floor_timestamp,
    micros,
    micros_between,
    period_index,
)
from ordersieve.operators.validation import split, with_bad_record_flag
from ordersieve.schema import FAILED, PENDING

KNOWN_STATUSES = (PENDING, *SETTLED_STATUSES)
SETTLEMENT_DEADLINE = timedelta(minutes=30)
BURST_GAP = timedelta(minutes=5)


def compute_hourly_failure_rate(orders: DataFrame) -> DataFrame:
    """Compute counts, failure rate and failed amount per event hour and payment method."""
    is_failed = F.col("payment_status") == FAILED
    hour = floor_timestamp("event_time", HOUR).alias("hour_start")
    return orders.groupBy(hour, "payment_method").agg(
        F.count("*").alias("payments"),
        F.count_if(is_failed).alias("failed_count"),
        (F.count_if(is_failed) / F.count("*")).alias("failure_rate"),
        money_sum(F.when(is_failed, F.col("total_amount")), default=0.0).alias(
            "failed_amount"
        ),
    )


def find_fully_rejected_orders(
    orders: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Find orders that are missing from sales reports because they have no valid events."""
    valid, quarantined = split(
        with_bad_record_flag(orders.filter(F.isnotnull("order_id")), rules)
    )
    messages = quarantined.select(
        "order_id", "msg_offset", "arrived_at", "payment_status", "total_amount"
    ).distinct()
    candidates = messages.groupBy("order_id").agg(
        F.count("*").alias("message_count"),
        F.min("arrived_at").alias("first_arrived_at"),
        F.max_by("payment_status", "msg_offset").alias("last_status"),
        F.max_by("total_amount", "msg_offset").alias("last_amount"),
        F.bool_and(F.col("payment_status").eqNullSafe(PENDING)).alias("only_pending"),
    )
    return candidates.join(valid.select("order_id").distinct(), "order_id", "left_anti")


def status_events(orders: DataFrame) -> DataFrame:
    """Keep events with an order id, event time and known status, even if otherwise invalid."""
    return orders.filter(
        F.isnotnull("order_id")
        & F.isnotnull("event_time")
        & F.col("payment_status").isin(*KNOWN_STATUSES)
    )


def get_latest_status(events: DataFrame) -> DataFrame:
    """Return each order's latest status event by `event_time`, regardless of arrival order."""
    event = F.struct(
        "event_time", "msg_offset", "event_id", "payment_status", "total_amount"
    )
    return (
        events.groupBy("order_id")
        .agg(
            F.max(event).alias("latest"), F.min("event_time").alias("first_event_time")
        )
        .select(
            "order_id",
            "latest.msg_offset",
            "latest.event_id",
            "latest.payment_status",
            "latest.total_amount",
            "latest.event_time",
            "first_event_time",
        )
    )


def deduplicate_status_events(events: DataFrame) -> DataFrame:
    """Keep the lowest-offset event per order, event time and status type (pending or outcome)."""
    event = F.struct("msg_offset", "event_id", "payment_status")
    return (
        events.groupBy("order_id", "event_time", F.col("payment_status") == PENDING)
        .agg(F.min(event).alias("event"))
        .select("order_id", "event_time", "event.*")
    )


def find_settlement_candidates(
    events: DataFrame, deadline: timedelta = SETTLEMENT_DEADLINE
) -> DataFrame:
    """Find the earliest pending event and its outcome per order and period of length `deadline`.

    This is a single aggregation, so it also runs on a stream. A pending event is assigned to its
    own period and the next, which contain all outcomes that can settle it. An order's settlement
    is thus its candidate with the earliest `pending_time`, with ties broken by earliest outcome.
    """
    is_pending = F.col("payment_status") == PENDING
    period = period_index("event_time", deadline)
    outcome = F.struct("event_time", "msg_offset", "payment_status", "event_id")
    outcomes_within_deadline = F.filter(
        "outcomes",
        lambda event: micros_between("pending_time", event["event_time"]).between(
            0, micros(deadline)
        ),
    )
    return (
        events.withColumn(
            "period", F.explode(F.sequence(period, period + is_pending.cast("int")))
        )
        .groupBy("order_id", "period")
        .agg(
            F.min(F.when(is_pending, F.col("event_time"))).alias("pending_time"),
            F.collect_set(F.when(~is_pending, outcome)).alias("outcomes"),
        )
        .filter(F.isnotnull("pending_time"))
        .withColumn("first", F.array_min(outcomes_within_deadline))
        .select(
            "order_id",
            "pending_time",
            F.coalesce("first.payment_status", F.lit("UNSETTLED")).alias("outcome"),
            F.col("first.event_time").alias("settled_time"),
            F.col("first.event_id").alias("settled_event_id"),
            F.col("first.msg_offset").alias("settled_offset"),
        )
    )


def failure_spans(orders: DataFrame, gap: timedelta = BURST_GAP) -> DataFrame:
    """Return the first time, last time and count of failed payments per customer and period.

    Periods have length `gap`, so failures within one always belong to the same burst. The output
    has at most one row per customer and period, regardless of message volume.
    """
    return (
        orders.filter(F.col("payment_status") == FAILED)
        .groupBy("customer_id", period_index("event_time", gap).alias("period"))
        .agg(
            F.min("event_time").alias("first_time"),
            F.max("event_time").alias("last_time"),
            F.count("*").alias("failed_count"),
        )
        .drop("period")
    )


def merge_intervals(
    spans: DataFrame, gap: timedelta = BURST_GAP, keys: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Merge failure spans with the same `keys` that overlap or are at most `gap` apart."""
    window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    previous_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", micros_between(previous_max_end, "first_time") > micros(gap)
        )
        .withColumn("burst", F.count_if("after_pause").over(window))
        .groupBy(*keys, "burst")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("failed_count").alias("failed_count"),
        )
        .drop("burst")
    )

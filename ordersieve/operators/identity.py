"""Event id audits: duplicates, resends, reuse, sequence gaps and orders linked by reused ids."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.money import (
    to_exact_amount,
    exact_difference,
    exact_sum,
    round_to_cents,
)
from ordersieve.functions.times import micros_between
from ordersieve.operators.components import connected_components
from ordersieve.operators.dedup import deduplicate_messages, deduplicate_by_key
from ordersieve.operators.sequences import with_next_position
from ordersieve.operators.skew import with_group_aggregates
from ordersieve.sources.workspace import materialize

# Lower bounds of the resend delay buckets, in seconds.
RESEND_BUCKETS = (0, 1, 10, 120, 600, 3600, 86400)

_NUMBERED_ID = r"^EVT-([0-9]{1,18})\z"

# Eighteen digits fit into 60 bits, so no task sorts more than 2^20 numbers at any level.
_EVENT_NUMBER_CHUNK_WIDTHS = (2**20, 2**40)


def count_duplicates_per_batch(archive: DataFrame) -> DataFrame:
    """Count null ids, within-batch duplicates, cross-batch duplicates and new events per batch.

    `reported_duplicates` matches the quality monitor: null ids plus within-batch duplicates.
    """
    event_counts = (
        deduplicate_messages(archive, "batch_id", "event_id")
        .groupBy("batch_id", "event_id")
        .count()
    )
    has_id = F.isnotnull("event_id")
    batch_counts = event_counts.groupBy("batch_id").agg(
        F.sum("count").alias("message_count"),
        F.sum(F.when(has_id, 0).otherwise(F.col("count"))).alias("null_ids"),
        F.count_if(has_id).alias("events"),
    )
    first_seen_counts = (
        archive.filter(has_id)
        .groupBy("event_id")
        .agg(F.min("batch_id").alias("batch_id"))
        .groupBy("batch_id")
        .count()
    )
    reported_duplicates = F.col("message_count") - F.col("events")
    new_events = F.coalesce("count", F.lit(0))
    return batch_counts.join(first_seen_counts, "batch_id", "left").select(
        "batch_id",
        "message_count",
        reported_duplicates.alias("reported_duplicates"),
        "null_ids",
        (reported_duplicates - F.col("null_ids")).alias("same_batch_copies"),
        (F.col("events") - new_events).alias("missed_copies"),
        new_events.alias("new_events"),
    )


def build_resend_delay_histogram(
    archive: DataFrame, buckets: Sequence[int] = RESEND_BUCKETS
) -> DataFrame:
    """Build a histogram of the delay between an event's first message and each duplicate.

    Empty buckets are included. A duplicate that arrived before its original has zero delay.
    """
    messages = deduplicate_messages(
        archive.filter(F.isnotnull("event_id")), "event_id", "arrived_at"
    )
    resent_events = with_group_aggregates(
        messages,
        ["event_id"],
        [
            F.count("*").alias("messages"),
            F.min("msg_offset").alias("original_offset"),
            F.min_by("arrived_at", "msg_offset").alias("original_arrival"),
        ],
        spread_by="msg_offset",
        having=F.col("messages") > 1,
    )
    duplicates = resent_events.filter(~F.equal_null("msg_offset", "original_offset"))
    delay = F.greatest(micros_between("original_arrival", "arrived_at"), F.lit(0))
    tail_counts = [F.count_if(delay >= start * 1_000_000) for start in buckets] + [
        F.lit(0)
    ]
    histogram = [
        F.struct(
            F.lit(start).alias("from_seconds"),
            (tail_counts[index] - tail_counts[index + 1]).alias("copies"),
            tail_counts[index].alias("copies_at_or_beyond"),
        )
        for index, start in enumerate(buckets)
    ]
    return duplicates.agg(F.array(*histogram).alias("buckets")).select(
        F.inline("buckets")
    )


def find_reused_event_ids(valid_orders: DataFrame) -> DataFrame:
    """Find event ids shared by multiple orders, with the revenue that deduplication drops."""
    event_orders = deduplicate_by_key(
        valid_orders.select("event_id", "order_id", "msg_offset", "total_amount"),
        ("event_id", "order_id"),
    ).withColumn("amount", to_exact_amount("total_amount"))
    dropped_sales = exact_difference(
        exact_sum("amount"), F.min_by("amount", "msg_offset")
    )
    return (
        event_orders.groupBy("event_id")
        .agg(
            F.count("*").alias("order_count"),
            F.min_by("order_id", "msg_offset").alias("kept_order_id"),
            round_to_cents(dropped_sales, default=0.0).alias("dropped_sales"),
        )
        .filter(F.col("order_count") > 1)
    )


def find_event_id_gaps(orders: DataFrame) -> DataFrame:
    """Find ranges of missing sequence numbers between the lowest and highest `EVT-n` ids."""
    number = F.regexp_extract("event_id", _NUMBERED_ID, 1).try_cast("long")
    numbers = orders.select(number.alias("number")).dropna().distinct()
    first_missing = F.col("number") + 1
    next_number = F.col("next_position")
    return (
        with_next_position(numbers, [], "number", _EVENT_NUMBER_CHUNK_WIDTHS)
        .filter(next_number > first_missing)
        .select(
            first_missing.alias("first_missing"),
            (next_number - 1).alias("last_missing"),
            (next_number - first_missing).alias("missing_count"),
        )
    )


def find_connected_orders(orders: DataFrame) -> DataFrame:
    """Group the orders that share event ids, directly or transitively.

    Each order is linked to the anchor (lowest order id) of each of its events. This gives the same
    connected components as linking all pairs, with only one edge per event-order pair.
    """
    event_orders = materialize(
        orders.filter((F.col("event_id") != "") & (F.col("order_id") != ""))
        .select("event_id", "order_id")
        .distinct()
    )
    anchor = F.min("order_id").alias("anchor")
    edges = with_group_aggregates(
        event_orders,
        ["event_id"],
        [anchor, F.count("*").alias("orders")],
        spread_by="order_id",
        having=F.col("orders") > 1,
    )
    components = connected_components(edges, "order_id", "anchor").toDF(
        "order_id", "group_id"
    )

    # An event's orders share one component, so count it at its anchor to avoid double counting.
    events_per_anchor = (
        event_orders.groupBy("event_id").agg(anchor).groupBy("anchor").count()
    )
    return with_group_aggregates(
        components.join(
            events_per_anchor, F.col("order_id") == F.col("anchor"), "left"
        ),
        ["group_id"],
        [F.count("*").alias("group_orders"), F.sum("count").alias("group_events")],
        spread_by="order_id",
    ).select("order_id", "group_id", "group_orders", "group_events")

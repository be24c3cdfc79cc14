"""The quality monitor's flags, counters and derived metrics."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.rules import (
    ALLOWED_LATENESS,
    MISSING_FIELD,
    MONITOR_FLAGS,
    ORDER_RULES,
    Rule,
    Timely,
    any_check_fails,
)
from ordersieve.functions.times import floor_timestamp, micros_between, shift_timestamp
from ordersieve.schema import COUNTERS

SCRAPE_INTERVAL = timedelta(seconds=5)

# Maps each flag column to the counter that sums it.
FLAG_COUNTERS = {
    "is_bad_record": "bad_record_count",
    "is_invalid_total_amount": "invalid_total_amount_count",
    "is_invalid_quantity": "invalid_quantity_count",
    "is_invalid_payment_status": "invalid_payment_status_count",
    "is_late_event": "late_event_count",
}

# The message columns that `compute_quality_counters` requires.
COUNTER_INPUT_COLUMNS = ("event_id", "order_id", *FLAG_COUNTERS)


def with_quality_flags(
    orders: DataFrame, flags: Sequence[Rule] = MONITOR_FLAGS
) -> DataFrame:
    """Add one 0/1 column per flag. Flags are independent, so a row can have several."""
    return orders.withColumns({flag.name: flag.fires().cast("int") for flag in flags})


def compute_quality_counters(
    flagged: DataFrame, group_by: Column | str = "batch_id"
) -> DataFrame:
    """Compute the nine quality counters per group of flagged messages.

    The duplicate count is messages minus distinct event ids, so every null id counts as a
    duplicate and duplicates across groups are not detected. The distinct counts shuffle by id,
    so a large group is distributed across all tasks.
    """
    message_count = F.count("*")
    event_count = F.count_distinct("event_id")
    return flagged.groupBy(group_by).agg(
        message_count.alias("raw_record_count"),
        event_count.alias("unique_event_id_count"),
        F.count_distinct("order_id").alias("unique_order_id_count"),
        (message_count - event_count).alias("duplicate_events_count"),
        *[F.sum(flag).alias(counter) for flag, counter in FLAG_COUNTERS.items()],
    )


def compute_lag_counters(
    messages: DataFrame, allowed_lateness: timedelta = ALLOWED_LATENESS
) -> DataFrame:
    """Count, per batch, the events that are late at `processed_at` and those late on arrival."""
    late_count, late_on_arrival_count = (
        F.count_if(Timely(column, allowed_lateness).fires())
        for column in ("processed_at", "arrived_at")
    )
    return messages.groupBy("batch_id", "processed_at").agg(
        F.count("*").alias("raw_record_count"),
        late_count.alias("late_event_count"),
        late_on_arrival_count.alias("late_on_arrival_count"),
        F.greatest(late_count - late_on_arrival_count, F.lit(0)).alias(
            "late_by_lag_count"
        ),
        (F.max(micros_between("arrived_at", "processed_at")) / 1e6).alias(
            "max_lag_seconds"
        ),
    )


def compute_windowed_counters(
    flagged: DataFrame, interval: timedelta = SCRAPE_INTERVAL
) -> DataFrame:
    """Compute the counters per arrival-time window; unlike sampled gauges, they cover every row."""
    counters = compute_quality_counters(
        flagged, floor_timestamp("arrived_at", interval).alias("window_start")
    )
    window_end = shift_timestamp("window_start", interval).alias("window_end")
    return counters.select("window_start", window_end, *COUNTERS)


def summarize_counters(metrics: DataFrame) -> DataFrame:
    """Return one row per counter with its latest batch value, peak and total, defaulting to 0."""

    def build_summary(counter: str) -> Column:
        aggregates = {
            "latest_value": F.max_by(counter, "batch_id"),
            "peak_value": F.max(counter),
            "total_value": F.sum(counter),
        }
        return F.struct(
            F.lit(counter).alias("metric"),
            *[
                F.coalesce(expr, F.lit(0)).alias(name)
                for name, expr in aggregates.items()
            ],
        )

    summaries = F.array(*[build_summary(counter) for counter in COUNTERS])
    return metrics.agg(summaries.alias("rows")).select(F.inline("rows"))


def compute_bad_data_percentages(
    orders: DataFrame, rules: Sequence[Rule] = ORDER_RULES
) -> DataFrame:
    """Compute the percentages of incomplete rows and of quarantined rows per batch."""
    counts = orders.groupBy("batch_id").agg(
        F.count("*").alias("raw_record_count"),
        F.count_if(MISSING_FIELD.fires()).alias("bad_record_count"),
        F.count_if(any_check_fails(rules)).alias("quarantined_count"),
    )
    return counts.withColumns(
        {
            "bad_data_pct": 100 * F.col("bad_record_count") / F.col("raw_record_count"),
            "quarantined_pct": 100
            * F.col("quarantined_count")
            / F.col("raw_record_count"),
        }
    )

"""Overall health status of each monitored order stream, for a dashboard summary."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.numbers import is_finite
from ordersieve.functions.times import MINUTE, micros, micros_between, shift_timestamp
from ordersieve.operators.gauges import (
    BAD_DATA_ALERT_PCT,
    metric_value,
    filter_finite_samples,
)
from ordersieve.schema import COUNTERS


@dataclass(frozen=True)
class HealthThreshold:
    """Warning and critical thresholds for a counter, as percentages of all records."""

    name: str
    counter: str
    warning: float
    critical: float


# Resends, pending payments and delays are part of normal traffic, so their thresholds are higher.
HEALTH_THRESHOLDS = (
    HealthThreshold("bad_data_pct", "bad_record_count", BAD_DATA_ALERT_PCT, 15.0),
    HealthThreshold("invalid_amount_pct", "invalid_total_amount_count", 5.0, 15.0),
    HealthThreshold("invalid_quantity_pct", "invalid_quantity_count", 5.0, 15.0),
    HealthThreshold("invalid_status_pct", "invalid_payment_status_count", 40.0, 60.0),
    HealthThreshold("duplicate_pct", "duplicate_events_count", 25.0, 50.0),
    HealthThreshold("late_pct", "late_event_count", 25.0, 50.0),
)


def evaluate_stream_health(
    samples: DataFrame,
    thresholds: tuple[HealthThreshold, ...] = HEALTH_THRESHOLDS,
    lookback: timedelta = 5 * MINUTE,
    timeout: timedelta = MINUTE,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each monitor's `status` and `reason` at the `as_of` timestamp.

    `as_of` defaults to the median of the monitors' last scrape times, which is robust to a single
    skewed clock. Samples timestamped more than `timeout` after it are ignored.

    The first matching status applies:

    - DOWN: no successful scrape within `timeout`, so the stream's state is unknown.
    - STALLED: no gauge has changed for `timeout`; the monitor or its input has stopped.
    - CRITICAL, then WARNING: a counter's percentage of records in `lookback` exceeds a threshold.
    - HEALTHY.
    """
    now = _median_last_scrape(samples) if as_of is None else F.lit(as_of)
    within_upper_bound = F.col("scraped_at") <= shift_timestamp(now, timeout)
    monitors = samples.groupBy("monitor").agg(
        F.max(
            F.when(is_finite("reading") & within_upper_bound, F.col("scraped_at"))
        ).alias("last_scrape_at")
    )
    recent_samples = filter_finite_samples(samples).filter(
        (F.col("scraped_at") > shift_timestamp(now, -lookback))
        & within_upper_bound
        & F.col("metric").isin(*COUNTERS)
    )
    monitor_stats = monitors.join(
        _compute_counter_percentages(recent_samples, thresholds), "monitor", "left"
    ).join(_get_last_change_time(recent_samples), "monitor", "left")

    def format_breaches(level: str) -> Column:
        names = [
            F.when(F.col(threshold.name) > getattr(threshold, level), threshold.name)
            for threshold in thresholds
        ]
        return F.concat_ws(",", *names)

    def build_status(status: str, reason: Column | str | None) -> Column:
        return F.struct(F.lit(status).alias("status"), F.lit(reason).alias("reason"))

    is_reachable = micros_between("last_scrape_at", now) <= micros(timeout)
    is_stalled = micros_between("last_change_at", "last_scrape_at") >= micros(timeout)
    health = (
        F.when(
            ~F.coalesce(is_reachable, F.lit(False)),
            build_status("DOWN", "no_successful_scrape"),
        )
        .when(is_stalled, build_status("STALLED", "gauges_frozen"))
        .when(
            format_breaches("critical") != "",
            build_status("CRITICAL", format_breaches("critical")),
        )
        .when(
            format_breaches("warning") != "",
            build_status("WARNING", format_breaches("warning")),
        )
        .otherwise(build_status("HEALTHY", None))
    )
    return monitor_stats.withColumn("health", health).select(
        "monitor",
        "health.*",
        now.alias("as_of"),
        "last_scrape_at",
        *[threshold.name for threshold in thresholds],
    )


def _median_last_scrape(samples: DataFrame) -> Column:
    last_scrapes = samples.groupBy("monitor").agg(
        F.unix_micros(F.max("scraped_at")).alias("micros")
    )
    median = last_scrapes.selectExpr(
        "percentile_disc(0.5) WITHIN GROUP (ORDER BY micros)"
    ).first()[0]
    return F.timestamp_micros(F.lit(median).cast("long"))


def _compute_counter_percentages(
    samples: DataFrame, thresholds: tuple[HealthThreshold, ...]
) -> DataFrame:
    """Compute each counter as a percentage of the record count, over scrapes that report both."""
    scrapes = samples.groupBy("monitor", "scraped_at").agg(
        metric_value("raw_record_count").alias("records"),
        *[
            metric_value(threshold.counter).alias(threshold.name)
            for threshold in thresholds
        ],
    )

    def compute_percentage(name: str) -> Column:
        record_count = F.sum(F.when(F.isnotnull(name), F.col("records")))
        return (100 * F.sum(name) / record_count).alias(name)

    nonempty_scrapes = scrapes.filter(F.col("records") > 0)
    return nonempty_scrapes.groupBy("monitor").agg(
        *[compute_percentage(threshold.name) for threshold in thresholds]
    )


def _get_last_change_time(recent_samples: DataFrame) -> DataFrame:
    """Return, per monitor, the latest time any of its gauges changed value or first appeared.

    Each window partition holds one gauge's samples from the lookback, only a few dozen rows.
    """
    previous_reading = F.lag("reading").over(
        Window.partitionBy("monitor", "metric").orderBy("scraped_at")
    )
    return (
        recent_samples.withColumn(
            "changed", ~previous_reading.eqNullSafe(F.col("reading"))
        )
        .filter("changed")
        .groupBy("monitor")
        .agg(F.max("scraped_at").alias("last_change_at"))
    )

"""Operators for snapshots of the counters file that each quality monitor repeatedly overwrites."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.numbers import floor_div
from ordersieve.functions.payloads import is_json_object, parse_json_fields
from ordersieve.functions.times import HOUR, micros, period_index, period_start
from ordersieve.operators.quality import SCRAPE_INTERVAL
from ordersieve.operators.sequences import with_next_position, with_run_number
from ordersieve.schema import COUNTER_SET, COUNTERS
from ordersieve.sources.workspace import materialize

_WRITE_ORDER = ("written_at", "snapshot_id")
_TICKS_PER_CHUNK = 10_000


def parse_snapshots(snapshots: DataFrame) -> DataFrame:
    """Replace `body` with the nine counters and `readable`, true if it is a complete JSON object.

    A counter is null if its key is missing or its value is not an integer.
    """
    body = F.col("body")
    # Any non-null counter implies a readable body, so most rows skip the second parse.
    is_readable = F.coalesce(*COUNTERS).isNotNull() | is_json_object(body)
    parsed = snapshots.select("*", parse_json_fields(body, COUNTER_SET))
    return parsed.withColumn("readable", is_readable).drop("body")


def get_latest_gauges(parsed: DataFrame) -> DataFrame:
    """Return nine gauges per monitor from its latest readable snapshot, or zeros if it has none."""
    latest_snapshot = F.max(
        F.when(F.col("readable"), F.struct(*_WRITE_ORDER, *COUNTERS))
    )
    monitors = (
        parsed.groupBy("monitor")
        .agg(latest_snapshot.alias("newest"))
        .select("monitor", "newest.*")
    )
    return (
        _fill_missing_counters(monitors)
        .unpivot(["monitor", "written_at"], list(COUNTERS), "metric", "value")
        .select("monitor", "metric", "value", "written_at")
    )


def build_batch_history(parsed: DataFrame) -> DataFrame:
    """Return the latest readable snapshot for each monitor, run and batch.

    A monitor resets `batch_id` to 0 after a restart, so a new run starts whenever `batch_id`
    decreases. Unreadable snapshots are still used to detect restarts.
    """
    runs = with_run_number(
        parsed.distinct(),
        keys=["monitor"],
        order=_WRITE_ORDER,
        chunk=period_index("written_at", HOUR),
        value="batch_id",
        starts_run=lambda previous, current: current < previous,
    )
    batch_keys = ("monitor", "run_no", "batch_id")
    latest_snapshots = _get_latest_snapshots(runs.filter("readable"), *batch_keys)
    return _fill_missing_counters(
        latest_snapshots.select(*batch_keys, "written_at", *COUNTERS)
    )


def count_unscraped_snapshots(
    parsed: DataFrame, interval: timedelta = SCRAPE_INTERVAL
) -> DataFrame:
    """Count each monitor's readable snapshots that were overwritten before being scraped.

    Missed counts are the totals for each scrape interval minus that interval's last snapshot.
    """
    metrics = {
        "missed_count": F.col("readable").cast("long"),
        "missed_records": F.coalesce("raw_record_count", F.lit(0)),
        "missed_bad_records": F.coalesce("bad_record_count", F.lit(0)),
    }
    tick_counts = (
        parsed.distinct()
        .withColumns(metrics)
        .groupBy("monitor", _next_scrape_tick(interval))
        .agg(
            F.count_if("readable").alias("readable_count"),
            F.count_if(~F.col("readable")).alias("unreadable_count"),
            *[
                (F.sum(m) - F.max_by(m, F.struct(*_WRITE_ORDER))).alias(m)
                for m in metrics
            ],
        )
    )
    count_columns = ("readable_count", "unreadable_count", *metrics)
    return tick_counts.groupBy("monitor").agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )


def build_gauge_series(
    parsed: DataFrame, interval: timedelta = SCRAPE_INTERVAL
) -> DataFrame:
    """Reconstruct the gauge values at every scrape tick of each monitor's lifetime.

    A scrape reads only the latest snapshot written since the previous scrape. If that snapshot
    is missing or unreadable, the previous values are forward-filled.
    """
    scraped = materialize(
        _get_latest_snapshots(
            parsed.select("*", _next_scrape_tick(interval)), "monitor", "tick"
        )
    )
    readable = scraped.filter("readable")
    # Bound the series with two rows that have no snapshot, one tick before and one tick after it.
    boundary_rows = (
        scraped.groupBy("monitor")
        .agg(F.array(F.min("tick") - 1, F.max("tick") + 1).alias("tick"))
        .withColumn("tick", F.explode("tick"))
    )
    change_points = with_next_position(
        readable.unionByName(boundary_rows, allowMissingColumns=True),
        ["monitor"],
        "tick",
        [_TICKS_PER_CHUNK],
    )
    tick_ranges = change_points.withColumns(
        {
            "first": F.col("tick") + F.isnull("snapshot_id").cast("long"),
            "last": F.col("next_position") - 1,
        }
    ).filter(F.col("first") <= F.col("last"))
    tick_time = period_start(F.col("tick"), interval).alias("tick_time")
    series = _explode_ticks(tick_ranges).select(
        "monitor", tick_time, "snapshot_id", *COUNTERS
    )
    return _fill_missing_counters(series)


def _get_latest_snapshots(parsed: DataFrame, *keys: str) -> DataFrame:
    latest_snapshot = F.max(F.struct(*_WRITE_ORDER, "readable", *COUNTERS))
    return (
        parsed.groupBy(*keys).agg(latest_snapshot.alias("last")).select(*keys, "last.*")
    )


def _fill_missing_counters(counters: DataFrame) -> DataFrame:
    return counters.fillna(0, list(COUNTERS))


def _next_scrape_tick(interval: timedelta) -> Column:
    """Return the index of the first scrape at or after `written_at`."""
    return (-floor_div(-F.unix_micros("written_at"), micros(interval))).alias("tick")


def _explode_ticks(tick_ranges: DataFrame) -> DataFrame:
    """Generate one row per `tick` from `first` to `last`, splitting long ranges across tasks."""
    chunk_starts = F.sequence("first", "last", F.lit(_TICKS_PER_CHUNK))
    chunk_end = F.least("last", F.col("first") + _TICKS_PER_CHUNK - 1)
    chunks = tick_ranges.withColumn("first", F.explode(chunk_starts)).repartition(
        "monitor", "first"
    )
    return chunks.withColumn("tick", F.explode(F.sequence("first", chunk_end)))

"""Time series analysis of the gauges scraped from the quality monitors."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.numbers import floor_div, is_finite
from ordersieve.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    floor_timestamp,
    micros,
    micros_between,
    period_index,
    period_start,
)
from ordersieve.operators.quality import SCRAPE_INTERVAL
from ordersieve.operators.sequences import with_next_position, with_run_number

BAD_DATA_ALERT_PCT = 5.0


def filter_finite_samples(samples: DataFrame) -> DataFrame:
    """Keep the samples with a finite reading; failed scrapes produce NaN or null."""
    return samples.filter(is_finite("reading"))


def metric_value(metric: str) -> Column:
    """Return an aggregate that extracts one scrape's reading of `metric`, or null if missing."""
    return F.max(F.when(F.col("metric") == metric, F.col("reading")))


def downsample(samples: DataFrame, interval: timedelta = MINUTE) -> DataFrame:
    """Compute the count, minimum, maximum, mean and last reading per gauge and interval."""
    return (
        filter_finite_samples(samples)
        .distinct()
        .groupBy(
            "monitor",
            "metric",
            floor_timestamp("scraped_at", interval).alias("window_start"),
        )
        .agg(
            F.count("*").alias("sample_count"),
            F.min("reading").alias("min_reading"),
            F.max("reading").alias("max_reading"),
            F.avg("reading").alias("mean_reading"),
            F.max_by("reading", "scraped_at").alias("last_reading"),
        )
    )


def find_scrape_gaps(
    samples: DataFrame, interval: timedelta = SCRAPE_INTERVAL
) -> DataFrame:
    """Find gaps longer than 1.5 intervals between a monitor's successful scrapes."""
    scrapes = (
        filter_finite_samples(samples)
        .select("monitor", F.unix_micros("scraped_at").alias("position"))
        .distinct()
    )
    interval_micros = micros(interval)
    gap_micros = F.col("next_position") - F.col("position")
    return (
        with_next_position(scrapes, ["monitor"], "position", [micros(HOUR)])
        .filter(2 * gap_micros > 3 * interval_micros)
        .select(
            "monitor",
            F.timestamp_micros("position").alias("gap_start"),
            F.timestamp_micros("next_position").alias("gap_end"),
            (gap_micros / 1_000_000).alias("gap_seconds"),
            (floor_div(gap_micros + interval_micros // 2, interval_micros) - 1).alias(
                "missed_scrapes"
            ),
        )
    )


def find_stale_runs(samples: DataFrame, min_duration: timedelta = MINUTE) -> DataFrame:
    """Find runs in which a gauge's value stayed constant; failed scrapes do not end a run.

    Runs are first computed per hour. Only an hour's first and last runs can cross its boundaries,
    so only those are merged per gauge, and short interior runs are filtered out early.
    """
    gauge_keys = ("monitor", "metric")
    meets_min_duration = micros_between("run_start", "run_end") >= micros(min_duration)
    single_sample_runs = (
        filter_finite_samples(samples)
        .distinct()
        .withColumns(
            {
                "hour": period_index("scraped_at", HOUR),
                "run_start": F.col("scraped_at"),
                "run_end": F.col("scraped_at"),
                "sample_count": F.lit(1),
            }
        )
    )
    hourly_runs = _merge_adjacent_runs(
        single_sample_runs, (*gauge_keys, "hour"), may_join=F.lit(True)
    )

    is_first_run = F.col("run_no") == 0
    is_last_run = F.col("run_no") == F.max("run_no").over(
        Window.partitionBy(*gauge_keys, "hour")
    )
    candidates = hourly_runs.withColumns(
        {
            "opens_hour": is_first_run,
            "inside_hour": F.when(~is_first_run & ~is_last_run, F.col("hour")),
        }
    ).filter(F.isnull("inside_hour") | meets_min_duration)
    runs = _merge_adjacent_runs(
        candidates, (*gauge_keys, "inside_hour"), may_join=F.col("opens_hour")
    )
    return runs.filter(meets_min_duration).select(
        *gauge_keys, "run_start", "run_end", "reading", "sample_count"
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: Sequence[str], may_join: Column
) -> DataFrame:
    """Merge each run into the previous one if `may_join` is true and their readings are equal."""
    window = Window.partitionBy(*keys).orderBy("run_start")
    starts_run = (F.col("reading") != F.lag("reading").over(window)) | ~may_join
    return (
        runs.withColumn("apart", starts_run)
        .withColumn("run_no", F.count_if("apart").over(window))
        .groupBy(*keys, "run_no")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            F.min("reading").alias("reading"),
            F.sum("sample_count").alias("sample_count"),
        )
    )


def find_high_bad_data_episodes(
    samples: DataFrame, threshold_pct: float = BAD_DATA_ALERT_PCT
) -> DataFrame:
    """Find each monitor's runs of consecutive minutes with over `threshold_pct` bad records."""
    scrapes = (
        filter_finite_samples(samples)
        .filter(F.col("metric").isin("bad_record_count", "raw_record_count"))
        .groupBy("monitor", "scraped_at")
        .agg(
            metric_value("bad_record_count").alias("bad"),
            metric_value("raw_record_count").alias("raw"),
        )
        .filter(F.isnotnull("bad") & (F.col("raw") > 0))
    )
    bad_minutes = (
        scrapes.groupBy("monitor", period_index("scraped_at", MINUTE).alias("minute"))
        .agg((100 * F.sum("bad") / F.sum("raw")).alias("pct"))
        .filter(F.col("pct") > threshold_pct)
    )
    episodes = with_run_number(
        bad_minutes,
        keys=["monitor"],
        order=["minute"],
        chunk=floor_div(F.col("minute"), DAY // MINUTE),
        value="minute",
        starts_run=lambda previous, current: current > previous + 1,
    )
    return (
        episodes.groupBy("monitor", "run_no")
        .agg(
            period_start(F.min("minute"), MINUTE).alias("episode_start"),
            period_start(F.max("minute") + 1, MINUTE).alias("episode_end"),
            F.count("*").alias("minute_count"),
            F.max("pct").alias("peak_pct"),
        )
        .drop("run_no")
    )

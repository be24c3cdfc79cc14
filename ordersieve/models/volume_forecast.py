"""Hourly message volume forecast that is robust to historical spikes and outages.

    forecast = daily volume x hourly share x category share

The first two factors are based on medians, so a few outlier hours do not affect them.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.times import DAY, HOUR, period_index, period_start, utc_hour
from ordersieve.operators.dedup import deduplicate_messages
from ordersieve.sources.workspace import materialize

_HOURS = range(24)

# A day's weight halves every week. Weekdays and weekends are poor predictors of each other.
_HALF_LIFE_DAYS = 7
_DAY_TYPE_MISMATCH_WEIGHT = 0.01


def forecast_latest_day(archive: DataFrame) -> DataFrame:
    """Forecast volume for the archive's latest arrival date from the preceding days.

    Returns one row per hour and known category, with `forecast_count` and `actual_count`.
    """
    counts = materialize(
        deduplicate_messages(archive, "arrived_at", "product_category")
        .groupBy(
            period_index("arrived_at", DAY).alias("day"),
            utc_hour("arrived_at").alias("hour"),
            "product_category",
        )
        .count()
    )
    target_day = counts.agg(F.max("day")).first()[0] or 0
    history = counts.filter(
        (F.col("day") < target_day) & F.isnotnull("product_category")
    )
    actual = counts.filter(F.col("day") == target_day)
    return (
        forecast_day(history, target_day)
        .join(actual, ["hour", "product_category"], "left")
        .select(
            period_start(F.col("hour") + len(_HOURS) * target_day, HOUR).alias(
                "hour_start"
            ),
            "product_category",
            F.coalesce("count", F.lit(0)).alias("actual_count"),
            "forecast_count",
        )
    )


def forecast_day(history: DataFrame, target_day: int) -> DataFrame:
    """Compute `forecast_count` by `hour` and category from `count` by day, hour and category."""
    hourly = [
        F.sum(F.when(F.col("hour") == hour, F.col("count")).otherwise(0))
        for hour in _HOURS
    ]
    daily = history.groupBy("day").agg(
        F.array(*hourly).alias("hours"), F.sum("count").alias("total")
    )
    median_shares = F.array(
        *[F.median(F.col("hours")[hour] / F.col("total")) for hour in _HOURS]
    )
    shares, total_count, last_day = daily.agg(
        median_shares, F.sum("total"), F.max("day")
    ).first()

    active_hours = [hour for hour in _HOURS if shares[hour]]
    if active_hours:
        volumes = F.array_sort(
            F.array(*[F.col("hours")[h] / shares[h] for h in active_hours])
        )
        baseline_volume = volumes[len(active_hours) // 2]
    else:
        # Too few messages to estimate daily seasonality, so assume uniform hourly shares.
        shares, baseline_volume = [1 / len(_HOURS)] * len(_HOURS), F.col("total")
    weight = F.pow(0.5, (F.lit(last_day) - F.col("day")) / _HALF_LIFE_DAYS) * F.when(
        _is_weekend(F.col("day")) == _is_weekend(F.lit(target_day)), 1.0
    ).otherwise(_DAY_TYPE_MISMATCH_WEIGHT)
    volume = (
        daily.agg(F.sum(weight * baseline_volume) / F.sum(weight)).first()[0] or 0.0
    )

    expected = F.posexplode(F.lit([volume * share for share in shares])).alias(
        "hour", "expected"
    )
    category_shares = history.groupBy("product_category").agg(
        (F.sum("count") / F.lit(total_count)).alias("share")
    )
    return category_shares.select("*", expected).select(
        "hour",
        "product_category",
        (F.col("expected") * F.col("share")).alias("forecast_count"),
    )


def _is_weekend(day: Column) -> Column:
    return F.weekday(F.date_from_unix_date(day.cast("int"))) >= 5

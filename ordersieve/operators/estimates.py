"""Approximate aggregates from fixed-size sketches, where exact results would shuffle every value.

Each scan task builds its own sketches. They are merged in two stages, first within groups of
tasks, so that no single task has to merge the sketches of all the others.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.sketches import build_hll_sketch, estimate_distinct_count
from ordersieve.functions.times import micros_between, utc_date

PERCENTILES = (50, 90, 95, 99)

# Maps each estimate's output column to its source id column.
SKETCH_ID_COLUMNS = {
    "approx_event_ids": "event_id",
    "approx_order_ids": "order_id",
    "approx_customer_ids": "customer_id",
}

# A frequent-items sketch that tracks n values has a count error below 3.5 / n of all rows.
_FREQUENT_ITEMS_ERROR = 3.5

# With this size, a quantile sketch's ranks have a standard error of about 0.014 percent.
_QUANTILE_SKETCH_SIZE = 8192

_MERGE_GROUPS = 256


def estimate_delay_quantiles(
    orders: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Estimate percentiles of arrival time minus event time, in seconds, per payment method.

    Each estimate is an observed delay, with a rank error well below 0.1 percent.
    """
    delay = micros_between("event_time", "arrived_at")
    partial_sketches = (
        orders.filter(delay.isNotNull())
        .groupBy("payment_method", _merge_group_id())
        .agg(
            F.count("*").alias("row_count"),
            F.kll_sketch_agg_bigint(delay, _QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )
    merged = partial_sketches.groupBy("payment_method").agg(
        F.sum("row_count").alias("row_count"),
        F.kll_merge_agg_bigint("sketch", _QUANTILE_SKETCH_SIZE).alias("sketch"),
    )
    delays = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([p / 100 for p in percentiles])
    )
    pairs = F.inline(F.arrays_zip(F.lit(list(percentiles)), delays)).alias(
        "percentile", "delay"
    )
    seconds = (F.col("delay") / 1_000_000).alias("delay_seconds")
    return merged.select("*", pairs).select(
        "payment_method", "percentile", "row_count", seconds
    )


def find_heavy_hitters(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Find the values of a string column that make up at least `min_share` of its non-null rows.

    A single pass finds all such values, with no false positives below `min_share / 2`. The error
    in `approx_rows` is less than `min_share / 4` of the non-null rows.
    """
    error_margin = min_share / 4
    max_items_tracked = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / error_margin))
    share_threshold = min_share - error_margin
    partial_sketches = (
        df.filter(F.isnotnull(column))
        .groupBy(_merge_group_id())
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(column), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Spark cannot combine zero sketches. Group by a constant so that empty input yields no rows.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    # At most this many values can reach half of `min_share`, so the result is never truncated.
    top_k = F.lit(math.ceil(2 / min_share))
    candidates = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), top_k)
    )
    return merged.select(candidates.alias(column, "approx_rows"), "total_rows").filter(
        F.col("approx_rows") >= share_threshold * F.col("total_rows")
    )


def build_daily_id_sketches(
    orders: DataFrame, id_columns: Mapping[str, str] = SKETCH_ID_COLUMNS
) -> DataFrame:
    """Build one row per arrival date with its `row_count` and an HLL sketch of each id column."""
    partial_sketches = orders.groupBy(
        utc_date("arrived_at").alias("arrival_date"), _merge_group_id()
    ).agg(
        F.count("*").alias("row_count"),
        *[build_hll_sketch(column).alias(name) for name, column in id_columns.items()],
    )
    return partial_sketches.groupBy("arrival_date").agg(
        F.sum("row_count").alias("row_count"),
        *[F.hll_union_agg(name).alias(name) for name in id_columns],
    )


def estimate_rolling_distinct_ids(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct ids over the `days` ending on each date from `build_daily_id_sketches`."""
    sketch_columns = [
        name for name in sketches.columns if name not in ("arrival_date", "row_count")
    ]
    day_offsets = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("age")
    return (
        sketches.select("*", day_offsets)
        .groupBy(F.date_add("arrival_date", "age").alias("arrival_date"))
        .agg(
            F.min("age").alias("youngest"),
            F.sum("row_count").alias("row_count"),
            *[estimate_distinct_count(name).alias(name) for name in sketch_columns],
        )
        .filter(F.col("youngest") == 0)
        .drop("youngest")
    )


def _merge_group_id() -> Column:
    return (F.spark_partition_id() % _MERGE_GROUPS).alias("merge_group")

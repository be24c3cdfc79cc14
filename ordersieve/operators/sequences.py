"""Lead and lag operations on long series without sorting a whole series in one task.

A window partitioned only by key puts that key's entire history into a single task. These helpers
split the series into chunks that are sorted independently. Cross-chunk state is computed from
one summary row per chunk and passed to each chunk as an extra sentinel row.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersieve.functions.numbers import floor_div


def with_next_position(
    df: DataFrame, keys: Sequence[str], position: str, chunk_widths: Sequence[int]
) -> DataFrame:
    """Add `next_position`, the next higher `position` for the same key, or null for the last row.

    Positions must be integers and unique within a key. `chunk_widths` must be ascending: rows are
    chunked by the first width, the chunks' minimum positions by the second, and so on.
    """
    if not chunk_widths:
        key_window = Window.partitionBy(*keys).orderBy(position)
        return df.withColumn("next_position", F.lead(position).over(key_window))

    chunk = floor_div(F.col(position), chunk_widths[0])
    chunked = df.withColumn("_chunk", chunk)
    chunk_starts = (
        chunked.groupBy(*keys, "_chunk")
        .agg(F.min(position).alias(position))
        .drop("_chunk")
    )
    # Each sentinel row holds the next chunk's minimum position, so it sorts last in its own chunk.
    sentinel_rows = (
        with_next_position(chunk_starts, keys, position, chunk_widths[1:])
        .filter(F.isnotnull("next_position"))
        .select(*keys, chunk.alias("_chunk"), F.col("next_position").alias(position))
        .withColumn("_messenger", F.lit(True))
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(position)
    return (
        chunked.unionByName(sentinel_rows, allowMissingColumns=True)
        .withColumn("next_position", F.lead(position).over(chunk_window))
        .filter(F.isnull("_messenger"))
        .drop("_chunk", "_messenger")
    )


def with_run_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    chunk: Column,
    value: str,
    starts_run: Callable[[Column, Column], Column],
) -> DataFrame:
    """Add `run_no`, which starts at 1 for each key and increments at the start of each new run.

    `starts_run(previous, current)` compares `value` in consecutive rows and must not be true for
    a null. `order` must be unique within a key, and `chunk` must be non-decreasing in `order`.
    """
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order)
    key_window = Window.partitionBy(*keys).orderBy("_chunk")
    is_run_start = starts_run(F.lag(value).over(chunk_window), F.col(value))

    chunked = df.withColumn("_chunk", chunk)
    summaries = (
        chunked.withColumn("_starts", is_run_start)
        .groupBy(*keys, "_chunk")
        .agg(
            F.min_by(value, F.struct(*order)).alias("first"),
            F.max_by(value, F.struct(*order)).alias("last"),
            F.count_if("_starts").alias("inside"),
        )
        .withColumn(
            "at_seam", starts_run(F.lag("last").over(key_window), F.col("first"))
        )
    )
    # Each sentinel row holds its chunk's first run number. Its `order` is null, so it sorts first.
    run_offset = (
        F.count_if("at_seam").over(key_window)
        + F.sum("inside").over(key_window)
        - F.col("inside")
    )
    sentinel_rows = summaries.select(
        *keys, "_chunk", (1 + run_offset).alias("_first_run")
    )
    return (
        chunked.unionByName(sentinel_rows, allowMissingColumns=True)
        .withColumn("_starts", is_run_start)
        .withColumn(
            "run_no",
            F.max("_first_run").over(chunk_window)
            + F.count_if("_starts").over(chunk_window),
        )
        .filter(F.isnull("_first_run"))
        .drop("_chunk", "_starts", "_first_run")
    )

"""Streaming sinks and write helpers. Each sink returns a writer that the caller must start."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from itertools import chain, pairwise
from operator import or_
from threading import Lock

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordersieve.functions.times import HOUR, micros, period_index

BatchHandler = Callable[[DataFrame, int], object]

_MAX_TIME_RANGES = 32
_PRINT_LOCK = Lock()


@dataclass(frozen=True)
class Console:
    """Print a preview of a DataFrame, fetching only the rows that are displayed."""

    rows: int = 20
    truncate: bool | int = False

    def show(self, title: str, df: DataFrame) -> None:
        with _PRINT_LOCK:
            print(f"{title} (a preview of up to {self.rows} rows)")
            df.show(self.rows, truncate=self.truncate)


def to_files(
    stream: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataStreamWriter:
    """Append to a file sink. The exactly-once guarantee applies only to Spark readers."""
    writer = stream.writeStream.format(file_format).option("path", path)
    return writer.partitionBy(*partition_by) if partition_by else writer


def for_each_batch(
    stream: DataFrame, handler: BatchHandler, mode: str = "append"
) -> DataStreamWriter:
    """Call `handler(batch_df, micro_batch_id)` for each micro-batch, including on retries.

    For stateful streams, `handler` must consume all rows, because that is when state is committed.
    """
    return stream.writeStream.outputMode(mode).foreachBatch(handler)


def to_console(
    stream: DataFrame, mode: str = "append", console: Console = Console()
) -> DataStreamWriter:
    """Preview each micro-batch: new rows in append mode, or the full result in complete mode."""

    def show_batch(batch_df: DataFrame, micro_batch_id: int) -> None:
        with cached(batch_df):
            console.show(f"Batch {micro_batch_id}: {batch_df.count()} rows", batch_df)

    return for_each_batch(stream, show_batch, mode)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` within the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_writes_concurrently(
    spark: SparkSession, writes: Sequence[Callable[[], object]]
) -> None:
    """Run independent writes concurrently, so one write's tasks overlap with another's commit.

    All writes finish before this returns or raises, so a retry never races an in-flight write.
    They inherit the caller's job group, so stopping the query cancels them.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(write)) for write in writes
        ]
    for future in futures:
        future.result()


def timestamp_literal(epoch_micros: int | None) -> Column:
    """Convert microseconds since the epoch to a timestamp literal."""
    return F.timestamp_micros(F.lit(epoch_micros).cast("long"))


def build_hour_range_filter(rows: DataFrame, column: str) -> Column:
    """Build a data-skipping predicate on `column` that covers every hour present in `rows`.

    The hours are split into ranges at the largest gaps, so an old outlier adds only its own hour.
    """
    hour_rows = rows.select(period_index(column, HOUR)).distinct().collect()
    hours = sorted(hour for (hour,) in hour_rows)
    gaps = sorted(pairwise(hours), key=lambda gap: gap[0] - gap[1])[
        : _MAX_TIME_RANGES - 1
    ]
    bounds = sorted([*hours[:1], *chain.from_iterable(gaps), *hours[-1:]])
    range_filters = (
        F.col(column).between(
            timestamp_literal(first * micros(HOUR)),
            timestamp_literal((last + 1) * micros(HOUR) - 1),
        )
        for first, last in zip(bounds[::2], bounds[1::2])
    )
    return reduce(or_, range_filters, F.lit(False))

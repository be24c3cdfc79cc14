"""The order analytics job, which builds three tables and four sales reports in one topic pass."""

import sys
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass
from functools import partial, reduce
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType

from ordersieve.functions.times import format_utc_timestamp
from ordersieve.operators.sales import SALES_REPORTS, count_orders_per_window
from ordersieve.operators.validation import split
from ordersieve.schema import (
    ARRIVAL_ORDER,
    ORDER,
    QUARANTINED_ORDER,
    RECEIVED_ORDER,
    WINDOW,
    select_fields,
    build_schema,
)
from ordersieve.sources.files import Location
from ordersieve.sources.tables import VersionedTable
from ordersieve.streaming.clean_sales import RunningReports
from ordersieve.streaming.cutoffs import (
    LATE_ORDER,
    CutoffJob,
    Delivery,
    Horizon,
    MultipleDeliveriesError,
    is_late,
)
from ordersieve.streaming.dedup import EventDeduplicator
from ordersieve.streaming.job import StreamJob
from ordersieve.streaming.sinks import (
    cached,
    timestamp_literal,
    run_writes_concurrently,
)

CLEAN_TABLE = "clean_table"
QUARANTINE_TABLE = "quarantine_table"
LATE_TABLE = "late_table"
ORDERS_PER_MINUTE = "orders_per_minute"
TABLES = (CLEAN_TABLE, QUARANTINE_TABLE, LATE_TABLE)
ALL_OUTPUTS = (*TABLES, ORDERS_PER_MINUTE, *(report.name for report in SALES_REPORTS))

_VALIDATION_STAGE_TABLES = {QUARANTINE_TABLE, LATE_TABLE}
_CLEAN_ORDER = build_schema(select_fields(RECEIVED_ORDER, ARRIVAL_ORDER), ORDER)
_MINUTE_COUNT = build_schema(WINDOW, orders_count=LongType())
_CLOSED_MINUTE = build_schema(_MINUTE_COUNT, closed_after_batch_id=LongType())
_AFTER_ALL_BATCHES = sys.maxsize


class MinuteCounts:
    """Order counts per one-minute window, each emitted once when the cutoff reaches its end."""

    def __init__(self, job: StreamJob) -> None:
        self.closed = VersionedTable(
            job.spark, job.output(ORDERS_PER_MINUTE), _CLOSED_MINUTE
        )
        self._open = VersionedTable(job.spark, job.state("open_minutes"), _MINUTE_COUNT)
        self._job = job

    def add(self, new_orders: DataFrame, horizon: Horizon, batch_number: int) -> None:
        counts = (
            self._open.read(before=batch_number)
            .unionByName(count_orders_per_window(new_orders))
            .groupBy(*WINDOW.names)
            .agg(F.sum("orders_count").alias("orders_count"))
            # There is only one row per minute, so a single output file is enough.
            .repartition(1)
        )
        save_state = partial(
            self._open.replace, counts.filter(~_is_window_closed(horizon)), batch_number
        )
        with cached(counts):
            run_writes_concurrently(
                self._job.spark,
                [partial(self._emit, counts, horizon, batch_number), save_state],
            )

    def close(self, horizon: Horizon) -> None:
        """Emit the final windows after the stream has ended."""
        self._emit(self._open.read(), horizon, _AFTER_ALL_BATCHES)

    def _emit(self, counts: DataFrame, horizon: Horizon, batch_number: int) -> None:
        closed_after = F.lit(horizon.batch_id).cast("long")
        closed_df = counts.filter(_is_window_closed(horizon)).withColumn(
            "closed_after_batch_id", closed_after
        )
        self._job.show(
            ORDERS_PER_MINUTE, batch_number, self.closed.append(closed_df, batch_number)
        )


def _is_window_closed(horizon: Horizon) -> Column:
    """Return whether a window ends at or before the cutoff."""
    return F.coalesce(
        F.col("window_end") <= timestamp_literal(horizon.cutoff), F.lit(False)
    )


@dataclass(kw_only=True)
class OrderAnalytics(CutoffJob):
    """Validate the order stream, quarantine bad records, deduplicate the rest and report sales.

    The job chains two queries. The first parses and validates each message once, and writes it
    to the quarantine table or a queue of valid messages. The second deduplicates that queue in one
    state store and feeds all other outputs. The clean table and the minute counts use each
    event's first on-time message; the running reports use its first message, even if late.
    Messages dropped by the cutoff go to the late table, where they can be counted and recovered.

    `outputs` is a subset of `ALL_OUTPUTS` and must not change for the lifetime of a checkpoint.
    """

    outputs: Collection[str] = ALL_OUTPUTS

    def __post_init__(self) -> None:
        if unknown := set(self.outputs) - set(ALL_OUTPUTS):
            raise ValueError(f"unknown outputs: {sorted(unknown)}")
        self.clean = VersionedTable(self.spark, self.output(CLEAN_TABLE), _CLEAN_ORDER)
        self.quarantine = VersionedTable(
            self.spark, self.output(QUARANTINE_TABLE), QUARANTINED_ORDER
        )
        self.late = VersionedTable(self.spark, self.output(LATE_TABLE), LATE_ORDER)
        self.minutes = MinuteCounts(self)
        self.totals = RunningReports(
            self, [r for r in SALES_REPORTS if r.name in self.outputs]
        )
        self._finished = Location(self.spark, self.state("finished"))
        self._dedup = self._plan_dedup()

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        if self._finished.exists():
            raise RuntimeError(
                f"the job in {self.output_dir} has closed its last minutes"
            )
        dedup_outputs = set(self.outputs) - _VALIDATION_STAGE_TABLES
        dedup_writers = self._dedup.writers(
            self._deliver, one_pass=dedup_outputs == {CLEAN_TABLE}
        )
        return super().writers(messages) | dedup_writers

    def receive(self, messages: DataFrame, batch_number: int) -> None:
        # Fast path: with no quarantine or late table, parse a single delivery straight into the
        # queue. A batch with multiple deliveries wastes one pass and disables the fast path.
        if self.expects_one_delivery and _VALIDATION_STAGE_TABLES.isdisjoint(
            self.outputs
        ):
            validated_df, commit_cutoff = self.as_one_delivery(messages, batch_number)
            with suppress(MultipleDeliveriesError):
                self._dedup.offer(
                    split(validated_df).valid, batch_number, commit_cutoff
                )
                return
        super().receive(messages, batch_number)

    def take_in(
        self, validated_df: DataFrame, deliveries: Sequence[Delivery], batch_number: int
    ) -> None:
        valid_df, rejected_df = split(validated_df)
        writes = {
            QUARANTINE_TABLE: lambda: self.quarantine.append(rejected_df, batch_number),
            LATE_TABLE: lambda: self._keep_late(
                valid_df.filter(is_late()), batch_number
            ),
        }
        run_writes_concurrently(
            self.spark,
            [partial(self._dedup.offer, valid_df, batch_number), *self._wanted(writes)],
        )

    def late_drops(self) -> DataFrame:
        """Return the `cutoff_time` and late message `count` of each delivery with late messages."""
        return _count_per_delivery(self.late.read())

    def finish(self) -> Self:
        """Mark the stream as finished and close the windows that were awaiting more deliveries.

        Call this after the job has caught up and stopped. The job cannot be restarted afterwards.
        """
        self._finished.write_text("")
        horizon = self.horizon()
        self.minutes.close(horizon.after(horizon.batch_id))
        return self

    def result(self) -> DataFrame:
        """Return all outputs except the late table as `output_name`, `group_key` and `figure`."""
        minute_counts = self.minutes.closed.read().select(
            F.lit(ORDERS_PER_MINUTE),
            format_utc_timestamp("window_start"),
            "orders_count",
        )
        row_counts = [
            table.read().select(F.lit(name), F.lit("all"), F.count("*"))
            for name, table in (
                (CLEAN_TABLE, self.clean),
                (QUARANTINE_TABLE, self.quarantine),
            )
            if name in self.outputs
        ]
        return reduce(
            DataFrame.union, [minute_counts, *row_counts], self.totals.figures()
        )

    def _plan_dedup(self) -> EventDeduplicator:
        """Build a deduplicator with only the columns and eligibility filters the outputs need."""
        columns = _CLEAN_ORDER.names if CLEAN_TABLE in self.outputs else ["event_time"]
        eligibility_filters = {"on_time": ~is_late()}
        if self.totals.reports:
            eligibility_filters["any_time"] = F.lit(True)
        return EventDeduplicator(
            self, [*columns, *self.totals.columns], eligibility_filters
        )

    def _deliver(self, deduped_df: DataFrame, batch_number: int) -> None:
        on_time_df = deduped_df.filter("on_time")
        horizon = self.horizon(after=batch_number)
        writes = self._wanted(
            {
                CLEAN_TABLE: lambda: self.clean.append(on_time_df, batch_number),
                ORDERS_PER_MINUTE: lambda: self.minutes.add(
                    on_time_df, horizon, batch_number
                ),
            }
        )
        if self.totals.reports:
            writes.append(
                lambda: self.totals.add(deduped_df.filter("any_time"), batch_number)
            )
        run_writes_concurrently(self.spark, writes)

    def _keep_late(self, late_df: DataFrame, batch_number: int) -> None:
        self.show(
            "late messages",
            batch_number,
            _count_per_delivery(self.late.append(late_df, batch_number)),
        )

    def _wanted(
        self, writes: Mapping[str, Callable[[], object]]
    ) -> list[Callable[[], object]]:
        return [write for output, write in writes.items() if output in self.outputs]


def _count_per_delivery(late_df: DataFrame) -> DataFrame:
    return late_df.groupBy("batch_id", "cutoff_time").count()

"""Running sales aggregates over each event's first valid message, regardless of lateness."""

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StringType

from ordersieve.functions.money import (
    EXACT_AMOUNT_TYPE,
    to_exact_amount,
    exact_sum,
    round_to_cents,
)
from ordersieve.functions.rules import ORDER_RULES, Rule
from ordersieve.functions.times import MINUTE
from ordersieve.operators.sales import (
    SALES_REPORTS,
    Report,
    aggregate_by_window,
    get_required_columns,
    format_report_totals,
    compute_report_totals,
    extract_report,
)
from ordersieve.operators.validation import filter_valid_orders
from ordersieve.operators.wire import parse_orders
from ordersieve.schema import WINDOW, build_schema
from ordersieve.sources.tables import KeyedTable, VersionedTable
from ordersieve.sources.workspace import stored
from ordersieve.streaming.dedup import EventDeduplicator
from ordersieve.streaming.deliveries import DeliveryJob
from ordersieve.streaming.job import StreamJob
from ordersieve.streaming.sinks import build_hour_range_filter

_REPORT_TOTALS = build_schema(
    output_name=StringType(), group_key=StringType(), total=EXACT_AMOUNT_TYPE
)
_WINDOW_KEY = build_schema(WINDOW, product_category=StringType())
_WINDOW_TOTALS = build_schema(
    _WINDOW_KEY, orders_count=LongType(), total=EXACT_AMOUNT_TYPE
)


class RunningReports:
    """Running totals for a job's sales reports, saved as a full snapshot after each micro-batch."""

    def __init__(self, job: StreamJob, reports: Sequence[Report]) -> None:
        self.reports = reports
        self.columns = get_required_columns(reports)
        self._job = job
        self._table = VersionedTable(job.spark, job.output("reports"), _REPORT_TOTALS)

    def add(self, new_orders: DataFrame, batch_number: int) -> None:
        previous_totals = self._table.read(before=batch_number)
        totals = self._table.replace(
            compute_report_totals(new_orders, self.reports, previous_totals),
            batch_number,
        )
        if self._job.console:
            for report in self.reports:
                self._job.show(
                    report.name, batch_number, extract_report(totals, report)
                )

    def read(self, report: Report) -> DataFrame:
        return extract_report(self._table.read(), report)

    def figures(self) -> DataFrame:
        return format_report_totals(self._table.read())


@dataclass(kw_only=True)
class CleanOrderJob(DeliveryJob):
    """A job that validates messages and processes each event's first valid message exactly once."""

    rules: Sequence[Rule] = ORDER_RULES

    @abstractmethod
    def columns(self) -> Sequence[str]:
        """Return the order columns that `accept` requires; only these are queued."""

    @abstractmethod
    def accept(self, new_orders: DataFrame, batch_number: int) -> None:
        """Process the events first seen in micro-batch `batch_number`."""

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        return super().writers(messages) | self._dedup.writers(self.accept)

    def receive(self, messages: DataFrame, batch_number: int) -> None:
        self._dedup.offer(
            filter_valid_orders(parse_orders(messages), self.rules), batch_number
        )

    @cached_property
    def _dedup(self) -> EventDeduplicator:
        return EventDeduplicator(self, self.columns(), {"first": F.lit(True)})


@dataclass(kw_only=True)
class CleanSales(CleanOrderJob):
    """Report revenue by category and by city, and failed payments by payment method."""

    reports: Sequence[Report] = SALES_REPORTS

    @cached_property
    def totals(self) -> RunningReports:
        return RunningReports(self, self.reports)

    def columns(self) -> Sequence[str]:
        return self.totals.columns

    def accept(self, new_orders: DataFrame, batch_number: int) -> None:
        self.totals.add(new_orders, batch_number)

    def result(self) -> DataFrame:
        return self.totals.figures()


@dataclass(kw_only=True)
class SlidingSales(CleanOrderJob):
    """Aggregate order counts and revenue by category over sliding event-time windows.

    Each micro-batch upserts only the windows that its orders fall into, including past windows.
    """

    window: timedelta = 5 * MINUTE
    slide: timedelta = MINUTE

    @cached_property
    def table(self) -> KeyedTable:
        path = self.output("sliding_sales")
        return KeyedTable(self.spark, path, _WINDOW_TOTALS, _WINDOW_KEY.names)

    def columns(self) -> Sequence[str]:
        return "event_time", "product_category", "total_amount"

    def accept(self, new_orders: DataFrame, batch_number: int) -> None:
        batch_totals = aggregate_by_window(
            new_orders.withColumn("amount", to_exact_amount("total_amount")),
            ["product_category"],
            [F.count("*").alias("orders_count"), exact_sum("amount").alias("total")],
            self.window,
            self.slide,
        )
        with stored(batch_totals, self.checkpoints) as deltas_df:
            in_range = build_hour_range_filter(deltas_df, "window_start")
            previous_totals = self.table.read(
                before=batch_number,
                narrow=lambda df: df.filter(in_range).join(
                    deltas_df, self.table.keys, "left_semi"
                ),
            )
            updated_totals = (
                previous_totals.unionByName(deltas_df)
                .groupBy(*self.table.keys)
                .agg(
                    F.sum("orders_count").alias("orders_count"),
                    exact_sum("total").alias("total"),
                )
            )
            self.show(
                "sliding_sales",
                batch_number,
                self.table.upsert(updated_totals, batch_number),
            )

    def result(self) -> DataFrame:
        return (
            self.table.read()
            .withColumn("total_sales", round_to_cents("total"))
            .drop("total")
        )

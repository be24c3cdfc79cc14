"""Jobs that track payments in a stream with out-of-order events."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import ArrayType, LongType, StringType, TimestampType

from ordersieve.functions.times import HOUR, period_index
from ordersieve.operators.payments import (
    BURST_GAP,
    SETTLEMENT_DEADLINE,
    get_latest_status,
    deduplicate_status_events,
    failure_spans,
    merge_intervals,
    find_settlement_candidates,
    status_events,
)
from ordersieve.operators.wire import parse_orders
from ordersieve.schema import RECEIVED_ORDER, select_fields, build_schema
from ordersieve.sources.tables import KeyedTable
from ordersieve.streaming.clean_sales import CleanOrderJob
from ordersieve.streaming.job import StreamJob
from ordersieve.streaming.progress import MicroBatchQueue
from ordersieve.streaming.sinks import for_each_batch

_STATUS_FIELDS = ("event_id", "order_id", "payment_status", "event_timestamp")
_STATUS_EVENT = select_fields(
    RECEIVED_ORDER,
    ["order_id", "msg_offset", "event_id", "payment_status", "event_time"],
)
_ORDER_STATUS = build_schema(
    select_fields(
        RECEIVED_ORDER,
        [
            "order_id",
            "msg_offset",
            "event_id",
            "payment_status",
            "total_amount",
            "event_time",
        ],
    ),
    first_event_time=TimestampType(),
)
_SETTLEMENT = build_schema(
    order_id=StringType(),
    pending_time=TimestampType(),
    outcome=StringType(),
    settled_time=TimestampType(),
    settled_event_id=StringType(),
    settled_offset=LongType(),
)
_FAILURE_RUN = build_schema(
    first_time=TimestampType(), last_time=TimestampType(), failed_count=LongType()
)
_CUSTOMER_HOUR = build_schema(customer_id=StringType(), hour=LongType())


class OrderStatus(StreamJob):
    """Maintain each order's current payment status; an older event never overwrites a newer one.

    The state store holds every order's latest event, so a micro-batch upserts the affected
    orders without reading the table.
    """

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.output("order_status"), _ORDER_STATUS, ["order_id"]
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        events = status_events(
            parse_orders(messages, (*_STATUS_FIELDS, "total_amount"))
        )
        return {
            "order_status": for_each_batch(
                get_latest_status(events), self._upsert, "update"
            )
        }

    def result(self) -> DataFrame:
        return self.table.read()

    def _upsert(self, updates: DataFrame, batch_number: int) -> None:
        self.show(
            "order_status", batch_number, self.table.upsert(updates, batch_number)
        )


@dataclass(kw_only=True)
class PendingSettlement(StreamJob):
    """Match each order's pending payment with its outcome, or report it as UNSETTLED.

    Either event may arrive arbitrarily late, so the state store keeps the earliest pending time
    and the outcomes per order and period. Resent events are deduplicated before they reach it. A
    micro-batch reads only the affected state entries, and no stored table. A match found within
    one period is never earlier than the true match, so the table keeps each order's earliest.
    """

    deadline: timedelta = SETTLEMENT_DEADLINE

    @cached_property
    def table(self) -> KeyedTable:
        match_priority = F.struct(
            -F.unix_micros("pending_time"),
            -F.unix_micros("settled_time"),
            -F.col("settled_offset"),
        )
        return KeyedTable(
            self.spark,
            self.output("settlements"),
            _SETTLEMENT,
            ["order_id"],
            match_priority,
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        events = status_events(parse_orders(messages, _STATUS_FIELDS))
        candidates = find_settlement_candidates(self._events.stream(), self.deadline)
        return {
            "intake": for_each_batch(events, self._enqueue),
            self._events.reader: for_each_batch(candidates, self._upsert, "update"),
        }

    def result(self) -> DataFrame:
        return self.table.read().drop("settled_offset")

    @cached_property
    def _events(self) -> MicroBatchQueue:
        return MicroBatchQueue(
            self, "status_events", _STATUS_EVENT, reader="settlements"
        )

    def _enqueue(self, events: DataFrame, batch_number: int) -> None:
        self._events.push(deduplicate_status_events(events), batch_number)

    def _upsert(self, candidates: DataFrame, batch_number: int) -> None:
        self.show(
            "settlements",
            batch_number,
            self.table.upsert(self.table.best(candidates), batch_number),
        )


@dataclass(kw_only=True)
class FailureBursts(CleanOrderJob):
    """Detect customers with repeated payment failures at most `gap` apart.

    The state store keeps failure intervals per customer and hour. A micro-batch merges them into
    runs for the affected hours, without reading a stored table. Runs still below `min_failures`
    are stored too, and runs that cross an hour boundary are merged when the result is read.
    """

    gap: timedelta = BURST_GAP
    min_failures: int = 3

    @cached_property
    def table(self) -> KeyedTable:
        schema = build_schema(_CUSTOMER_HOUR, runs=ArrayType(_FAILURE_RUN))
        return KeyedTable(
            self.spark, self.output("failure_runs"), schema, _CUSTOMER_HOUR.names
        )

    def columns(self) -> Sequence[str]:
        return "customer_id", "payment_status", "event_time"

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        bursts_writer = for_each_batch(
            _collect_runs_by_hour(self._spans.stream()), self._upsert, "update"
        )
        return super().writers(messages) | {self._spans.reader: bursts_writer}

    def accept(self, new_orders: DataFrame, batch_number: int) -> None:
        spans = failure_spans(new_orders, self.gap)
        self._spans.push(
            spans.withColumn("hour", period_index("first_time", HOUR)), batch_number
        )

    def result(self) -> DataFrame:
        return self._bursts(self.table.read())

    @cached_property
    def _spans(self) -> MicroBatchQueue:
        return MicroBatchQueue(
            self,
            "failure_spans",
            build_schema(_CUSTOMER_HOUR, _FAILURE_RUN),
            reader="bursts",
        )

    def _upsert(self, hourly_runs: DataFrame, batch_number: int) -> None:
        runs = merge_intervals(
            _explode_runs(hourly_runs), self.gap, _CUSTOMER_HOUR.names
        )
        self.show(
            "bursts",
            batch_number,
            self._bursts(self.table.upsert(_collect_runs_by_hour(runs), batch_number)),
        )

    def _bursts(self, hourly_runs: DataFrame) -> DataFrame:
        runs = merge_intervals(_explode_runs(hourly_runs), self.gap)
        return runs.filter(F.col("failed_count") >= self.min_failures)


def _collect_runs_by_hour(runs: DataFrame) -> DataFrame:
    runs_array = F.collect_list(F.struct(*_FAILURE_RUN.names)).alias("runs")
    return runs.groupBy(*_CUSTOMER_HOUR.names).agg(runs_array)


def _explode_runs(hourly_runs: DataFrame) -> DataFrame:
    return hourly_runs.select(*_CUSTOMER_HOUR.names, F.inline("runs"))

"""Streaming revenue aggregations over the raw topic, without validation or deduplication."""

from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, LongType, StringType

from ordersieve.functions.money import money_sum
from ordersieve.functions.rules import ALLOWED_LATENESS
from ordersieve.functions.times import (
    HOUR,
    MINUTE,
    format_interval,
    micros,
    micros_between,
)
from ordersieve.operators.sales import sum_revenue_by, compute_windowed_revenue
from ordersieve.operators.wire import parse_orders
from ordersieve.schema import MESSAGE, WINDOW, build_schema
from ordersieve.sources.tables import VersionedTable
from ordersieve.streaming.job import StreamJob
from ordersieve.streaming.sinks import cached, for_each_batch, to_files

_SALES_FIELDS = ("product_category", "total_amount")
_CATEGORY_TOTAL = build_schema(product_category=StringType(), total_sales=DoubleType())
_WINDOW_TOTAL = build_schema(WINDOW, _CATEGORY_TOTAL)


class RawCategorySales(StreamJob):
    """Aggregate revenue per product category in complete output mode."""

    @cached_property
    def table(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.output("category_sales"), _CATEGORY_TOTAL
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        totals = sum_revenue_by(
            parse_orders(messages, _SALES_FIELDS), "product_category"
        )
        return {"category_sales": for_each_batch(totals, self._emit, "complete")}

    def result(self) -> DataFrame:
        return self.table.read()

    def _emit(self, totals: DataFrame, micro_batch_id: int) -> None:
        self.show(
            "category_sales", micro_batch_id, self.table.replace(totals, micro_batch_id)
        )


@dataclass(kw_only=True)
class RawWindowedSales(StreamJob):
    """Aggregate revenue per event-time window and category in complete output mode.

    There is no watermark, so a message updates its window no matter how late it arrives.
    """

    window: timedelta = MINUTE

    @cached_property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.output("windowed_sales"), _WINDOW_TOTAL)

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        orders = parse_orders(messages, (*_SALES_FIELDS, "event_timestamp"))
        totals = compute_windowed_revenue(orders, "product_category", self.window)
        return {"windowed_sales": for_each_batch(totals, self._emit, "complete")}

    def result(self) -> DataFrame:
        return self.table.read()

    def _emit(self, totals: DataFrame, micro_batch_id: int) -> None:
        self.show(
            "windowed_sales", micro_batch_id, self.table.replace(totals, micro_batch_id)
        )


@dataclass(kw_only=True)
class ClosedWindowSales(StreamJob):
    """Aggregate revenue per event-time window and category, appending each window once it closes.

    Unlike `RawWindowedSales`, this job can run indefinitely because state holds only open windows.
    The watermark closes a window `allowance` after its end, and later data for it is dropped.

    A message with an event time more than `max_lead` after its arrival would advance the watermark
    and close windows prematurely, so a second query quarantines it instead.
    """

    window: timedelta = MINUTE
    allowance: timedelta = ALLOWED_LATENESS
    max_lead: timedelta = HOUR

    needs_whole_deliveries: ClassVar[bool] = True

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        orders = parse_orders(messages, (*_SALES_FIELDS, "event_timestamp"))
        is_future_dated = micros_between("arrived_at", "event_time") > micros(
            self.max_lead
        )
        watermarked = orders.filter(~is_future_dated).withWatermark(
            "event_time", format_interval(self.allowance)
        )
        totals = compute_windowed_revenue(watermarked, "product_category", self.window)
        quarantined = parse_orders(
            messages, ["event_timestamp"], keep_payload=True
        ).filter(is_future_dated)
        return {
            "closed_windows": to_files(totals, self.output("closed_windows")),
            "set_aside": to_files(
                quarantined.select(*MESSAGE.names), self.output("set_aside")
            ),
        }

    def set_aside(self) -> DataFrame:
        """Return the messages quarantined for having an event time too far in the future."""
        return self.spark.read.schema(MESSAGE).parquet(self.output("set_aside"))

    def result(self) -> DataFrame:
        return self.spark.read.schema(_WINDOW_TOTAL).parquet(
            self.output("closed_windows")
        )


class RawSalesHistory(StreamJob):
    """Append a snapshot of running category revenue per micro-batch, with its latest `batch_id`."""

    needs_whole_deliveries: ClassVar[bool] = True

    @cached_property
    def table(self) -> VersionedTable:
        schema = build_schema(build_schema(batch_id=LongType()), _CATEGORY_TOTAL)
        return VersionedTable(self.spark, self.output("sales_history"), schema)

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        totals = (
            parse_orders(messages, _SALES_FIELDS)
            .groupBy("product_category")
            .agg(
                money_sum("total_amount").alias("total_sales"),
                F.max("batch_id").alias("batch_id"),
            )
        )
        return {"sales_history": for_each_batch(totals, self._emit, "complete")}

    def result(self) -> DataFrame:
        return self.table.read()

    def _emit(self, totals: DataFrame, micro_batch_id: int) -> None:
        with cached(totals):
            latest_batch_id = totals.agg(F.max("batch_id")).first()[0]
            snapshot = totals.withColumn(
                "batch_id", F.lit(latest_batch_id).cast("long")
            )
            self.show(
                "sales_history",
                micro_batch_id,
                self.table.append(snapshot, micro_batch_id),
            )

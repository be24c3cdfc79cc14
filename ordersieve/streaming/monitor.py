"""Jobs that monitor the data quality and volume of the order stream."""

import time
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import cached_property
from typing import ClassVar, Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import DoubleType, IntegerType, LongType, TimestampType

from ordersieve.functions.rules import ALLOWED_LATENESS, MONITOR_FLAGS, Rule
from ordersieve.functions.sketches import build_hll_sketch
from ordersieve.functions.times import MINUTE, floor_timestamp
from ordersieve.maintenance.metrics import metrics_table
from ordersieve.operators.quality import (
    FLAG_COUNTERS,
    compute_lag_counters,
    compute_quality_counters,
    with_quality_flags,
)
from ordersieve.operators.wire import parse_orders
from ordersieve.schema import COUNTERS, RECEIVED_ORDER, select_fields, build_schema
from ordersieve.sources.files import Location
from ordersieve.sources.tables import KeyedTable, VersionedTable
from ordersieve.sources.topics import StartingOffsets
from ordersieve.streaming.deliveries import DeliveryJob
from ordersieve.streaming.job import StreamJob
from ordersieve.streaming.progress import BatchCheckpoint, lookup_delivery_timestamp
from ordersieve.streaming.sinks import cached, for_each_batch, timestamp_literal

_FLAGGED_MESSAGE = build_schema(
    select_fields(RECEIVED_ORDER, ["batch_id", "event_id", "order_id"]),
    **dict.fromkeys(FLAG_COUNTERS, IntegerType()),
)
_LAG_METRICS = build_schema(
    batch_id=LongType(),
    processed_at=TimestampType(),
    raw_record_count=LongType(),
    late_event_count=LongType(),
    late_on_arrival_count=LongType(),
    late_by_lag_count=LongType(),
    max_lag_seconds=DoubleType(),
)
_ID_ESTIMATES = build_schema(
    window_start=TimestampType(),
    raw_record_count=LongType(),
    approx_event_ids=LongType(),
    approx_order_ids=LongType(),
)


@dataclass(kw_only=True)
class QualityMonitor(DeliveryJob):
    """Record nine quality counters for every delivery.

    The latest are also written to `metrics.json`, and to `metrics.prom` for Prometheus to collect.
    By default the monitor skips messages already in the topic at its first start. A retried
    micro-batch overwrites its own rows, and an empty one is a no-op.

    Distinct counts are not additive. If the source splits deliveries across micro-batches, set
    `split_deliveries`: the monitor then stores ids and flags, and recomputes a delivery's counters
    when more of its messages arrive.
    """

    flags: Sequence[Rule] = MONITOR_FLAGS
    split_deliveries: bool = False

    default_start: ClassVar[StartingOffsets] = "latest"

    @property
    def needs_whole_deliveries(self) -> bool:
        return not self.split_deliveries

    @cached_property
    def table(self) -> KeyedTable:
        return metrics_table(self.spark, self.output("metrics"))

    def receive(self, messages: DataFrame, batch_number: int) -> None:
        flagged = with_quality_flags(parse_orders(messages), self.flags)
        self.record(flagged.select(*_FLAGGED_MESSAGE.names), batch_number)

    def record(self, flagged: DataFrame, batch_number: int) -> None:
        """Compute and upsert the quality counters for each delivery in a micro-batch."""
        if self.split_deliveries:
            flagged = self._with_earlier_parts(flagged, batch_number)
        # There is only one row per delivery, so a single output file is enough.
        with cached(compute_quality_counters(flagged).repartition(1)) as metrics:
            latest = metrics.orderBy(F.desc("batch_id")).first()
            if latest is not None:
                self.show("metrics", batch_number, self.table.upsert(metrics))
                self._publish_latest({counter: latest[counter] for counter in COUNTERS})

    def result(self) -> DataFrame:
        return self.table.read()

    def _publish_latest(self, counters: dict[str, int]) -> None:
        gauges = "".join(
            f"# TYPE {name} gauge\n{name} {counters[name]}\n" for name in counters
        )
        Location(self.spark, self.output("metrics.json")).write_json(counters)
        Location(self.spark, self.output("metrics.prom")).write_text(gauges)

    @cached_property
    def _parts(self) -> VersionedTable:
        return VersionedTable(
            self.spark, self.state("flagged_messages"), _FLAGGED_MESSAGE
        )

    def _with_earlier_parts(self, flagged: DataFrame, batch_number: int) -> DataFrame:
        """Append the micro-batch and return all stored messages for the deliveries it affects."""
        appended = self._parts.append(
            flagged.sortWithinPartitions("batch_id"), batch_number
        )
        affected_batch_ids = [
            batch_id for (batch_id,) in appended.select("batch_id").distinct().collect()
        ]
        return self._parts.read().filter(F.col("batch_id").isin(affected_batch_ids))


@dataclass(kw_only=True)
class ConsumerLag(DeliveryJob):
    """Distinguish events that arrived late from those made late by consumer lag.

    All messages in a delivery share one processing time, determined by `clock`. "wall" uses
    wall-clock time. "arrival" uses the latest arrival time so far, which is deterministic on replay.
    """

    clock: Literal["arrival", "wall"] = "wall"
    allowance: timedelta = ALLOWED_LATENESS

    @cached_property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.output("consumer_lag"), _LAG_METRICS)

    def receive(self, messages: DataFrame, batch_number: int) -> None:
        parsed = parse_orders(messages, ["event_timestamp"])
        with cached(
            parsed.select("batch_id", "arrived_at", "event_time")
        ) as timestamps:
            processed = timestamps.withColumn(
                "processed_at", self._read_clock(timestamps, batch_number)
            )
            metrics = compute_lag_counters(processed, self.allowance).repartition(1)
            self.show(
                "consumer_lag", batch_number, self.table.append(metrics, batch_number)
            )

    def result(self) -> DataFrame:
        return self.table.read()

    def _read_clock(self, messages: DataFrame, batch_number: int) -> Column:
        if self.clock == "wall":
            return timestamp_literal(time.time_ns() // 1000)
        checkpoint = BatchCheckpoint(self, "latest_arrival", None)
        processing_times = {}
        latest = checkpoint.after(batch_number - 1)
        arrivals = messages.groupBy("batch_id").agg(F.unix_micros(F.max("arrived_at")))
        for batch_id, arrival in sorted(arrivals.collect()):
            latest = processing_times[batch_id] = (
                arrival if latest is None else max(latest, arrival)
            )
        checkpoint.save(batch_number, latest)
        return lookup_delivery_timestamp(processing_times)


@dataclass(kw_only=True)
class UniqueIdEstimates(StreamJob):
    """Estimate distinct event and order ids per arrival-time window, and for the whole stream.

    The state for each window is a count and two fixed-size HyperLogLog sketches. The row for the
    whole stream has a null `window_start`.
    """

    window: timedelta = 10 * MINUTE

    @cached_property
    def table(self) -> KeyedTable:
        return KeyedTable(
            self.spark, self.output("unique_ids"), _ID_ESTIMATES, ["window_start"]
        )

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        window_keys = F.array(floor_timestamp("arrived_at", self.window), F.lit(None))
        estimates = (
            parse_orders(messages, ("event_id", "order_id"))
            .withColumn("window_start", F.explode(window_keys))
            .groupBy("window_start")
            .agg(
                F.count("*").alias("raw_record_count"),
                F.hll_sketch_estimate(build_hll_sketch("event_id")).alias(
                    "approx_event_ids"
                ),
                F.hll_sketch_estimate(build_hll_sketch("order_id")).alias(
                    "approx_order_ids"
                ),
            )
        )
        return {"unique_ids": for_each_batch(estimates, self._upsert, "update")}

    def result(self) -> DataFrame:
        return self.table.read()

    def _upsert(self, updates: DataFrame, batch_number: int) -> None:
        self.show("unique_ids", batch_number, self.table.upsert(updates, batch_number))

"""Jobs that use the lateness cutoff to capture late data and expire deduplication state."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.functions.times import micros
from ordersieve.operators.dedup import deduplicate_by_key
from ordersieve.operators.validation import split
from ordersieve.schema import ORDER, RECEIVED_ORDER, select_fields
from ordersieve.sources.tables import VersionedTable
from ordersieve.streaming.cutoffs import LATE_ORDER, CutoffJob, Delivery, is_late
from ordersieve.streaming.sinks import timestamp_literal


class LateOrders(CutoffJob):
    """Store the valid messages that other jobs drop as late, so they can be recovered."""

    @cached_property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.output("late_orders"), LATE_ORDER)

    def take_in(
        self, validated: DataFrame, deliveries: Sequence[Delivery], batch_number: int
    ) -> None:
        late_orders = split(validated).valid.filter(is_late())
        self.show(
            "late_orders", batch_number, self.table.append(late_orders, batch_number)
        )

    def result(self) -> DataFrame:
        return self.table.read()


class ExpiringDedup(CutoffJob):
    """Deduplicate an unbounded stream with bounded state.

    An event id expires once the cutoff reaches its event time plus the allowed lateness. By then
    any true duplicate would be late, while a new event that reuses the id is accepted. The state
    therefore holds only the ids of the last few deliveries.
    """

    @cached_property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, self.output("orders"), RECEIVED_ORDER)

    @cached_property
    def memory(self) -> VersionedTable:
        schema = select_fields(ORDER, ["event_id", "event_time"])
        return VersionedTable(self.spark, self.state("remembered_ids"), schema)

    def take_in(
        self, validated: DataFrame, deliveries: Sequence[Delivery], batch_number: int
    ) -> None:
        on_time = split(validated).valid.filter(~is_late())
        # Process a backlog sequentially: each delivery depends on the previous one's state.
        for delivery in deliveries:
            orders = on_time.filter(F.col("batch_id") == delivery.batch_id)
            self.show("orders", batch_number, self._keep_unseen(orders, delivery))

    def result(self) -> DataFrame:
        return self.table.read()

    def _keep_unseen(self, orders: DataFrame, delivery: Delivery) -> DataFrame:
        seen_ids = self.memory.read(before=delivery.batch_id)
        if delivery.cutoff is not None:
            expiry_threshold = timestamp_literal(
                delivery.cutoff - micros(self.allowance)
            )
            seen_ids = seen_ids.filter(F.col("event_time") > expiry_threshold)
        new_orders = deduplicate_by_key(orders).join(seen_ids, "event_id", "left_anti")
        appended = self.table.append(new_orders, delivery.batch_id)
        self.memory.replace(
            seen_ids.unionByName(appended.select(*seen_ids.columns)), delivery.batch_id
        )
        return appended

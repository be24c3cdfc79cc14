"""Late-data cutoff tracking for streaming jobs.

A delivery's cutoff is the maximum valid event time seen at least two deliveries earlier, minus
the allowed lateness; a message at or before it is late. Spark's watermark follows the same rule,
but it drops late rows silently and shifts when a restart or backlog changes micro-batch boundaries.
The cutoff depends only on the deliveries and is exposed as a column, so jobs can keep late rows.
"""

from abc import abstractmethod
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ordersieve.functions.rules import ALLOWED_LATENESS, ORDER_RULES, Rule
from ordersieve.functions.times import micros, micros_between
from ordersieve.operators.validation import with_bad_record_flag
from ordersieve.operators.wire import parse_orders
from ordersieve.schema import RECEIVED_ORDER, build_schema
from ordersieve.streaming.deliveries import DeliveryJob
from ordersieve.streaming.progress import BatchCheckpoint, lookup_delivery_timestamp
from ordersieve.streaming.sinks import cached, timestamp_literal

LATE_ORDER = build_schema(RECEIVED_ORDER, cutoff_time=TimestampType())


class Delivery(NamedTuple):
    """A delivery ID and its cutoff in epoch microseconds."""

    batch_id: int
    cutoff: int | None


class Horizon(NamedTuple):
    """The cutoffs for the next two deliveries after delivery `batch_id`."""

    batch_id: int | None = None
    cutoff: int | None = None
    next_cutoff: int | None = None

    def after(
        self, batch_id: int | None, candidate_cutoff: int | None = None
    ) -> "Horizon":
        cutoffs = [
            value for value in (self.next_cutoff, candidate_cutoff) if value is not None
        ]
        return Horizon(batch_id, self.next_cutoff, max(cutoffs, default=None))


class MultipleDeliveriesError(Exception):
    """Raised when a micro-batch expected to contain one delivery contains several."""


def is_late() -> Column:
    """Return whether a message's `event_time` is at or before its `cutoff_time`; never null."""
    return F.coalesce(F.col("event_time") <= F.col("cutoff_time"), F.lit(False))


@dataclass(kw_only=True)
class CutoffJob(DeliveryJob):
    """A job that validates messages and applies the late-data cutoff.

    One producer whose clock is years ahead makes all subsequent messages late. `max_lead` guards
    against this clock skew: event times further ahead of arrival do not advance the cutoff.

    With `close_when_idle`, each idle period after the job catches up with the topic counts as an
    empty delivery. The cutoff then reflects the latest events without waiting for more input.
    """

    rules: Sequence[Rule] = ORDER_RULES
    allowance: timedelta = ALLOWED_LATENESS
    max_lead: timedelta | None = None
    close_when_idle: bool = False
    _most_deliveries: int = field(default=0, init=False, repr=False)

    @abstractmethod
    def take_in(
        self, validated_df: DataFrame, deliveries: Sequence[Delivery], batch_number: int
    ) -> None:
        """Process a micro-batch of orders annotated with validation results and `cutoff_time`."""

    def horizon(self, after: int | None = None) -> Horizon:
        """Return the cutoff state at the end of micro-batch `after`, by default the latest."""
        return Horizon(
            *(self._horizons.latest() if after is None else self._horizons.after(after))
        )

    def receive(self, messages: DataFrame, batch_number: int) -> None:
        with cached(
            with_bad_record_flag(parse_orders(messages), self.rules)
        ) as validated_df:
            candidate_cutoffs = (
                validated_df.groupBy("batch_id").agg(self._proposal()).collect()
            )
            deliveries = self._advance(candidate_cutoffs, batch_number)
            cutoff_time = lookup_delivery_timestamp(dict(deliveries))
            self.take_in(
                validated_df.withColumn("cutoff_time", cutoff_time),
                deliveries,
                batch_number,
            )

    @property
    def expects_one_delivery(self) -> bool:
        """Whether every micro-batch so far held one delivery, as on Kafka or with no backlog."""
        return self._most_deliveries == 1

    def as_one_delivery(
        self, messages: DataFrame, batch_number: int
    ) -> tuple[DataFrame, Callable[[], None]]:
        """Return the `take_in` input for single-pass processing, and a callback to run afterwards.

        The next delivery's cutoff is already known, so no caching or extra scan is needed. The
        callback advances the cutoff using the metrics observed during the pass. If it raises
        `MultipleDeliveriesError` instead, the output of the pass must be discarded.
        """
        observation = Observation()
        validated_df = with_bad_record_flag(parse_orders(messages), self.rules).observe(
            observation,
            F.min("batch_id").alias("first"),
            F.max("batch_id").alias("last"),
            self._proposal().alias("proposal"),
        )

        def commit_cutoff() -> None:
            first_id, last_id, candidate_cutoff = observation.get.values()
            if first_id != last_id:
                raise MultipleDeliveriesError
            self._advance(
                [] if last_id is None else [(last_id, candidate_cutoff)], batch_number
            )

        cutoff_time = timestamp_literal(self.horizon(after=batch_number - 1).cutoff)
        return validated_df.withColumn("cutoff_time", cutoff_time), commit_cutoff

    @cached_property
    def _horizons(self) -> BatchCheckpoint:
        return BatchCheckpoint(self, "cutoffs", Horizon())

    def _proposal(self) -> Column:
        """Return the aggregate expression for a delivery's candidate cutoff."""
        is_eligible = ~F.col("is_bad_record")
        if self.max_lead is not None:
            is_eligible &= micros_between("arrived_at", "event_time") <= micros(
                self.max_lead
            )
        return F.max(F.when(is_eligible, F.unix_micros("event_time"))) - micros(
            self.allowance
        )

    def _advance(
        self, candidate_cutoffs: Iterable[tuple[int, int | None]], batch_number: int
    ) -> list[Delivery]:
        """Advance the cutoff from (delivery ID, candidate) pairs; return deliveries in order."""
        horizon = self.horizon(after=batch_number - 1)
        deliveries = []
        for batch_id, candidate_cutoff in sorted(candidate_cutoffs):
            deliveries.append(Delivery(batch_id, horizon.cutoff))
            horizon = horizon.after(batch_id, candidate_cutoff)
        if self.close_when_idle and self.has_caught_up(batch_number):
            horizon = horizon.after(horizon.batch_id)
        self._horizons.save(batch_number, horizon)
        self._most_deliveries = max(self._most_deliveries, len(deliveries))
        return deliveries

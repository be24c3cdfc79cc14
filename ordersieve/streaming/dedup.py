"""Deduplication across micro-batches, storing only ids and positions in the state store."""

from collections.abc import Callable, Mapping, Sequence
from functools import partial, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import BooleanType, LongType

from ordersieve.schema import ARRIVAL_ORDER, RECEIVED_ORDER, select_fields, build_schema
from ordersieve.session import defaults
from ordersieve.streaming.job import StreamJob
from ordersieve.streaming.progress import MicroBatchQueue
from ordersieve.streaming.sinks import BatchHandler, cached, for_each_batch

# Bitmasks for up to 32 million messages take a few dozen megabytes. Above that, use a shuffle join.
MAX_BROADCAST_BLOCKS = 500_000

# A broadcast that has to wait for the state store may take as long as a whole micro-batch.
_NO_BROADCAST_TIMEOUT = {"spark.sql.broadcastTimeout": "-1"}


class EventDeduplicator:
    """Emits the first message for each event id once, using a dedicated streaming query.

    `contests` maps the name of each deduplication scope to its filter condition, so one state
    store can track both an event's first message and, for example, its first on-time message.

    `dropDuplicates` would keep an arbitrary duplicate within a micro-batch and shuffle all
    duplicates to one task. An aggregation keeps the earliest position and combines duplicates
    before the shuffle. A first occurrence is new if its position is in the queue's current batch,
    from which its `columns` are fetched. First occurrences are encoded as one bit per message, so
    the bitmasks can be broadcast and the queued rows need no shuffle or sort.
    """

    def __init__(
        self, job: StreamJob, columns: Sequence[str], contests: Mapping[str, Column]
    ) -> None:
        self._contests = dict(contests)
        self._schema = build_schema(
            select_fields(
                RECEIVED_ORDER, dict.fromkeys(["event_id", *ARRIVAL_ORDER, *columns])
            ),
            **dict.fromkeys(contests, BooleanType()),
            intake_batch=LongType(),
            intake_row=LongType(),
        )
        self._queue = MicroBatchQueue(
            job, "valid_messages", self._schema, reader="dedup"
        )
        self._small_batch: int | None = None

    def offer(
        self,
        orders: DataFrame,
        batch_number: int,
        hold: Callable[[], None] | None = None,
    ) -> None:
        """Enqueue the orders in a micro-batch that match at least one deduplication scope.

        `hold` is a pre-commit hook, called after the rows are written. They become visible to the
        deduplication query when it returns, and are not committed if it raises.
        """
        position_columns = {
            "intake_batch": F.lit(batch_number).cast("long"),
            "intake_row": F.monotonically_increasing_id(),
        }
        candidates = orders.withColumns(self._contests).filter(
            reduce(or_, map(F.col, self._contests))
        )
        queue_rows = candidates.withColumns(position_columns).select(
            *self._schema.names
        )
        observation = Observation()

        def before_commit() -> None:
            if hold:
                hold()
            can_broadcast = observation.get["messages"] <= 64 * MAX_BROADCAST_BLOCKS
            self._small_batch = batch_number if can_broadcast else None

        self._queue.push(
            queue_rows.observe(observation, F.count("*").alias("messages")),
            batch_number,
            before_commit,
        )

    def writers(
        self, handler: BatchHandler, one_pass: bool = False
    ) -> dict[str, DataStreamWriter]:
        """Build the writer that passes new first occurrences to `handler`, with a flag per scope.

        Each pass over these rows reads the columns it needs from the queue's files. With
        `one_pass`, `handler` must read them exactly once, so the bitmasks need not be cached.
        """
        position = F.struct("intake_batch", *ARRIVAL_ORDER, "intake_row")
        aggregations = [
            F.min(F.when(F.col(name), position)).alias(name) for name in self._contests
        ]
        first_positions = (
            self._queue.stream().groupBy("event_id").agg(*aggregations).drop("event_id")
        )
        fetch = partial(self._fetch, handler, one_pass)
        return {self._queue.reader: for_each_batch(first_positions, fetch, "update")}

    def _fetch(
        self,
        handler: BatchHandler,
        one_pass: bool,
        first_positions: DataFrame,
        batch_number: int,
    ) -> None:
        # Spark commits the state when the bitmasks are fully evaluated, by the broadcast or count.
        bitmasks = self._new_wins(first_positions, batch_number)
        if one_pass and self._small_batch == batch_number:
            first_occurrences = self._winners(F.broadcast(bitmasks), batch_number)
            with defaults(first_occurrences.sparkSession, _NO_BROADCAST_TIMEOUT):
                handler(first_occurrences, batch_number)
        else:
            with cached(bitmasks):
                can_broadcast = bitmasks.count() <= MAX_BROADCAST_BLOCKS
                handler(
                    self._winners(
                        F.broadcast(bitmasks) if can_broadcast else bitmasks,
                        batch_number,
                    ),
                    batch_number,
                )

    def _winners(self, bitmasks: DataFrame, batch_number: int) -> DataFrame:
        """Return the rows of the queued batch whose bit is set in `bitmasks` for any scope."""
        block, bit = _bitmap_position(F.col("intake_row"))
        is_first_by_scope = {
            name: F.col(name).bitwiseAND(bit) != 0 for name in self._contests
        }
        queued = (
            self._queue.batch(batch_number)
            .drop(*self._contests)
            .withColumn("block", block)
        )
        flagged = queued.join(bitmasks, "block").withColumns(is_first_by_scope)
        return flagged.filter(reduce(or_, map(F.col, is_first_by_scope))).drop("block")

    def _new_wins(self, first_positions: DataFrame, batch_number: int) -> DataFrame:
        """Build a bitmask of the queued batch's first occurrences for each `block` and scope."""
        positions = first_positions.select(
            F.posexplode(F.array(*self._contests)).alias("contest", "lead")
        )
        block, bit = _bitmap_position(F.col("lead.intake_row"))
        masks = [
            F.bit_or(F.when(F.col("contest") == index, bit).otherwise(0)).alias(name)
            for index, name in enumerate(self._contests)
        ]
        new_positions = positions.filter(F.col("lead.intake_batch") == batch_number)
        return new_positions.groupBy(block.alias("block")).agg(*masks)


def _bitmap_position(row_id: Column) -> tuple[Column, Column]:
    """Return the index of the 64-row block containing `row_id`, and its bit within that block."""
    bit_offset = (row_id % 64).cast("int")
    return F.shiftright(row_id, 6), F.call_function(
        "shiftleft", F.lit(1).cast("long"), bit_offset
    )

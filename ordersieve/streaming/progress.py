"""Job state that persists across micro-batches outside Spark's state store."""

from collections.abc import Callable, Mapping
from threading import RLock
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersieve.sources.files import Location
from ordersieve.sources.tables import VersionedTable
from ordersieve.streaming.job import StreamJob


class BatchCheckpoint:
    """A small JSON value saved after each micro-batch. The previous value is kept for retries."""

    def __init__(self, job: StreamJob, name: str, initial: Any) -> None:
        self._file = Location(job.spark, job.state(f"{name}.json"))
        self._initial = initial
        # Another query may be reading, and Hadoop replaces a file and its checksum non-atomically.
        self._lock = RLock()

    def after(self, batch_number: int) -> Any:
        return self._entries()[batch_number]

    def latest(self) -> Any:
        return max(self._entries().items())[1]

    def save(self, batch_number: int, value: Any) -> None:
        with self._lock:
            self._file.write_json(
                [
                    (batch_number - 1, self.after(batch_number - 1)),
                    (batch_number, value),
                ]
            )

    def _entries(self) -> dict[int, Any]:
        with self._lock:
            return (
                dict(self._file.read_json())
                if self._file.exists()
                else {-1: self._initial}
            )


class MicroBatchQueue:
    """Passes one query's micro-batches to the job's `reader` query, preserving batch numbers.

    A batch is written while the reader processes the previous one, but is committed only once the
    reader has finished. The reader therefore never falls behind or merges batches.
    """

    def __init__(
        self, job: StreamJob, name: str, schema: StructType, reader: str
    ) -> None:
        self.reader = reader
        self._job = job
        self._table = VersionedTable(job.spark, job.state(name), schema)

    def stream(self) -> DataFrame:
        return self._table.stream()

    def push(
        self,
        df: DataFrame,
        batch_number: int,
        before_commit: Callable[[], None] | None = None,
    ) -> None:
        """Enqueue a batch. Must be called for every upstream micro-batch, even an empty one.

        `before_commit` is called once the rows are written and the reader is idle, just before the
        rows become visible.
        """

        def prepare_commit() -> None:
            self._job.running.await_query(self.reader)
            self._table.forget_before(batch_number)
            if before_commit:
                before_commit()

        self._table.append(df, batch_number, hold=prepare_commit)

    def batch(self, batch_number: int) -> DataFrame:
        """Return the input rows of the reader's given micro-batch."""
        return self._table.read_batch(batch_number)


def lookup_delivery_timestamp(micros_by_batch_id: Mapping[int, int | None]) -> Column:
    """Look up each message's timestamp by `batch_id` in a mapping of epoch microseconds."""
    pairs = ", ".join(
        f"{key}L, {value}L"
        for key, value in micros_by_batch_id.items()
        if value is not None
    )
    lookup = F.expr(f"map({pairs})").cast("map<long,long>")
    return F.timestamp_micros(F.try_element_at(lookup, "batch_id"))

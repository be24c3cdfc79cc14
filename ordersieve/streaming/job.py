"""Lifecycle management shared by all streaming jobs."""

import uuid
from abc import ABC, abstractmethod
from dataclasses import KW_ONLY, dataclass, field
from datetime import timedelta
from itertools import cycle
from typing import ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordersieve.functions.times import format_interval
from ordersieve.session import defaults, get_streaming_defaults
from ordersieve.sources.files import Location
from ordersieve.sources.replay import ReplayTopic
from ordersieve.sources.topics import MessageSource, StartingOffsets
from ordersieve.streaming.sinks import Console

_POLL_SECONDS = 0.2


class RunningJob:
    """The queries of one job, upstream first. Exiting a `with` block stops them all."""

    def __init__(self) -> None:
        self._by_name: dict[str, StreamingQuery] = {}

    @property
    def queries(self) -> list[StreamingQuery]:
        return list(self._by_name.values())

    def add_upstream(self, name: str, query: StreamingQuery) -> None:
        self._by_name = {name: query, **self._by_name}

    def await_query(self, name: str) -> None:
        """Block until the named query has processed and committed all available input."""
        query = self._by_name[name]
        query.processAllAvailable()
        _require_active(query)

    def catch_up(self) -> None:
        """Block until all available source data has reached every output."""
        for query in self.queries:
            query.processAllAvailable()
        _require_active(*self.queries)

    def feed(self, replay: ReplayTopic, steps: int | None = None) -> None:
        """Replay the next `steps` deliveries (all by default), one per micro-batch."""
        for _ in range(replay.remaining if steps is None else steps):
            replay.release()
            self.queries[0].processAllAvailable()
            _require_active(*self.queries)
        self.catch_up()

    def wait(self) -> None:
        """Block until any query terminates, then stop the others; raise the error if one failed.

        If a query terminates normally, its downstream queries first drain their remaining input.
        """
        with self:
            for index, query in cycle(enumerate(self.queries)):
                if query.awaitTermination(_POLL_SECONDS):
                    for downstream in self.queries[index + 1 :]:
                        downstream.processAllAvailable()
                    return

    def stop(self) -> None:
        for query in self.queries:
            query.stop()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self.stop()


def _require_active(*queries: StreamingQuery) -> None:
    for query in queries:
        if not query.isActive:
            raise query.exception() or RuntimeError(
                f"the query {query.name} was stopped"
            )


@dataclass
class StreamJob(ABC):
    """A job that reads a stream of messages and maintains tables in `output_dir`.

    Progress and state are saved in `checkpoint_dir`, by default inside `output_dir`. A job
    restarted with the same two directories resumes where it left off; they only work as a pair.
    With a `console`, the job also prints its reports as they change.
    """

    spark: SparkSession
    output_dir: str
    _: KW_ONLY
    checkpoint_dir: str | None = None
    console: Console | None = None
    running: RunningJob = field(default_factory=RunningJob, init=False, repr=False)

    default_start: ClassVar[StartingOffsets] = "earliest"
    needs_whole_deliveries: ClassVar[bool] = False

    @abstractmethod
    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers by query name, upstream first."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's main output so far from storage."""

    def start(
        self,
        source: MessageSource,
        start: StartingOffsets | None = None,
        interval: timedelta = timedelta(0),
        available_now: bool = False,
    ) -> RunningJob:
        """Start the job in the background, with `interval` as the trigger interval.

        With `available_now`, the job reads only the data currently available in the source.
        """
        if self.needs_whole_deliveries and not source.whole_deliveries:
            raise ValueError(
                f"{type(self).__name__} needs a source that keeps deliveries whole"
            )
        self._pair_folders()
        running = self.running = RunningJob()
        try:
            with defaults(
                self.spark, get_streaming_defaults(self.spark, self.checkpoints.scheme)
            ):
                messages = source.stream(
                    self.spark, start or self.default_start, self.checkpoints.path
                )
                # Start downstream queries first, since an upstream query may block on them.
                writers = list(enumerate(self.writers(messages).items()))
                for index, (name, writer) in reversed(writers):
                    if available_now and index == 0:
                        writer.trigger(availableNow=True)
                    else:
                        writer.trigger(processingTime=format_interval(interval))
                    writer.option("checkpointLocation", (self.checkpoints / name).path)
                    running.add_upstream(
                        name, writer.queryName(self.output(name)).start()
                    )
        except BaseException:
            running.stop()
            raise
        return running

    def run(self, source: MessageSource, start: StartingOffsets | None = None) -> Self:
        """Process the data currently available in the source, then stop."""
        self.start(source, start, available_now=True).wait()
        return self

    def replay(self, messages: DataFrame) -> Self:
        """Replay a table of recorded messages as a stream, with one micro-batch per delivery."""
        with ReplayTopic(messages) as replay, self.start(replay.topic) as running:
            running.feed(replay)
        return self

    def finish(self) -> Self:
        """Signal end of stream, for jobs that buffer results while more input may arrive."""
        return self

    @property
    def checkpoints(self) -> Location:
        return Location(self.spark, self.checkpoint_dir or self.output("_checkpoints"))

    def output(self, name: str) -> str:
        """Return the path of the named output."""
        return f"{self.output_dir.rstrip('/')}/{name}"

    def state(self, name: str) -> str:
        """Return the path of an internal state table or file."""
        return (self.checkpoints / "tables" / name).path

    def show(self, title: str, batch_number: int, df: DataFrame) -> None:
        """Print the output of a micro-batch, if the job has a console."""
        if self.console:
            self.console.show(f"Batch {batch_number}: {title}", df)

    def _pair_folders(self) -> None:
        """Write a shared id to the output and checkpoint directories, or verify their ids match.

        With a new checkpoint, batch numbers would restart and the existing tables would treat new
        batches as retries. With new tables, all previously consumed data would be missing.
        """
        checkpoint_marker = self.checkpoints / "_checkpoint_id.json"
        output_marker = Location(self.spark, self.output("_output_id.json"))
        if output_marker.exists():
            is_paired = (
                checkpoint_marker.exists()
                and checkpoint_marker.read_json() == output_marker.read_json()
            )
        else:
            is_paired = all(
                name.startswith(("_", ".")) for name in self.checkpoints.names()
            )
            if is_paired:
                pair_id = uuid.uuid4().hex
                checkpoint_marker.write_json(pair_id)
                output_marker.write_json(pair_id)
        if not is_paired:
            raise ValueError(
                f"{self.checkpoints.path} is not the checkpoint of {self.output_dir}"
            )

"""Replay a recorded topic in delivery order."""

from collections import deque
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersieve.schema import MESSAGE
from ordersieve.sources.dataset import repartition_if_small
from ordersieve.sources.files import TempPath
from ordersieve.sources.topics import MESSAGE_FILE_OPTIONS, MESSAGES_PER_FILE, FileTopic
from ordersieve.sources.workspace import get_shared_folder


class ReplayTopic:
    """A topic that replays recorded messages one delivery at a time.

    Recorded files are unordered, but deduplication and late-event detection depend on arrival
    order. Messages are therefore partitioned by delivery in a single pass, and each delivery is
    published with one directory rename.

    Use as a context manager to delete the partitioned copy on exit.
    """

    def __init__(
        self, messages_df: DataFrame, messages_per_file: int = MESSAGES_PER_FILE
    ) -> None:
        self._scratch = TempPath(get_shared_folder(messages_df.sparkSession), "replay")
        self._waiting = self._scratch.location / "waiting"
        self._released = self._scratch.location / "topic"
        self._released.make_folder()
        self.topic = FileTopic(self._released.path)

        step = F.col("batch_id").alias("step")
        writer = (
            repartition_if_small(messages_df, "msg_offset")
            .select(*MESSAGE.names, step)
            .write
        )
        # If the recording is already sorted, only a few tasks write each delivery. Splitting their
        # output into small files and row groups lets all cores read the micro-batch in parallel.
        writer.options(**MESSAGE_FILE_OPTIONS).option(
            "maxRecordsPerFile", messages_per_file
        )
        writer.partitionBy("step").parquet(self._waiting.path)
        partitions = [
            name for name in self._waiting.names() if name.startswith("step=")
        ]
        self._folders = deque(
            sorted(partitions, key=lambda name: int(name.removeprefix("step=")))
        )

    @property
    def remaining(self) -> int:
        """The number of deliveries not yet published."""
        return len(self._folders)

    def release(self) -> None:
        """Publish the next delivery, if any, to the topic."""
        if self._folders:
            partition = self._folders.popleft()
            (self._waiting / partition).move_to(self._released / partition)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._scratch.remove()

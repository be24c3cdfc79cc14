"""Jobs that consume a topic in whole deliveries and can process a backlog in bounded steps."""

import re
from abc import abstractmethod
from dataclasses import dataclass
from itertools import islice
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from ordersieve.schema import MESSAGE
from ordersieve.sources.files import Location
from ordersieve.streaming.job import StreamJob
from ordersieve.streaming.progress import BatchCheckpoint
from ordersieve.streaming.sinks import for_each_batch

_GLOB_CHARACTER = re.compile(r"[\\*?\[\]{}]")


@dataclass(kw_only=True)
class DeliveryJob(StreamJob):
    """A job whose micro-batches contain whole deliveries, in ascending order.

    Spark's rate limits for a file topic can split a delivery across micro-batches. With
    `deliveries_per_batch`, a separate query reads only the `batch_id` of new files and records
    which files belong to each step. The job then processes one step per micro-batch and
    checkpoints after each. No messages are copied, and a file is read only for the steps it has
    rows for. The value may change between runs, but must be set in all runs or in none. On Kafka,
    use `maxOffsetsPerTrigger` instead.
    """

    deliveries_per_batch: int | None = None

    needs_whole_deliveries: ClassVar[bool] = True

    @abstractmethod
    def receive(self, messages: DataFrame, batch_number: int) -> None:
        """Process the messages of a micro-batch. Called again if the micro-batch is retried."""

    def writers(self, messages: DataFrame) -> dict[str, DataStreamWriter]:
        has_batch_limit = self.deliveries_per_batch is not None
        if has_batch_limit and self.deliveries_per_batch < 1:
            raise ValueError("deliveries_per_batch must be at least 1")
        if (
            self.checkpoints / "intake"
        ).exists() and self._steps.exists() != has_batch_limit:
            raise ValueError(
                "deliveries_per_batch must be set in all runs of a job, or in none"
            )
        if not has_batch_limit:
            return {"intake": for_each_batch(messages, self.receive)}
        self._steps.make_folder()
        delivery_files = messages.select(
            "batch_id", F.col("_metadata.file_path").alias("file")
        )
        step_reader = self.spark.readStream.option("maxFilesPerTrigger", 1)
        return {
            "index": for_each_batch(delivery_files, self._plan_steps),
            "intake": for_each_batch(
                step_reader.text(self._steps.path), self._take_step
            ),
        }

    def has_caught_up(self, batch_number: int) -> bool:
        """Return whether the given micro-batch reaches the end of the discovered backlog."""
        return (
            self.deliveries_per_batch is None
            or self._step(batch_number).read_json()["last"]
        )

    @property
    def _steps(self) -> Location:
        return Location(self.spark, self.state("steps"))

    def _step(self, step_number: int) -> Location:
        return self._steps / f"{step_number}.json"

    def _plan_steps(self, delivery_files: DataFrame, batch_number: int) -> None:
        checkpoint = BatchCheckpoint(self, "planned_steps", 0)
        step = checkpoint.after(batch_number - 1)
        by_delivery = delivery_files.groupBy("batch_id").agg(
            F.collect_set("file").alias("files")
        )
        # Keep steps planned by an interrupted attempt, as they may already have been processed.
        while self._step(step).exists():
            last_planned_id = self._step(step).read_json()["ids"][-1]
            step = step + 1
        if step > checkpoint.after(batch_number - 1):
            by_delivery = by_delivery.filter(F.col("batch_id") > last_planned_id)
        deliveries = by_delivery.orderBy("batch_id").toLocalIterator()
        group = list(islice(deliveries, self.deliveries_per_batch))
        while group:
            next_group = list(islice(deliveries, self.deliveries_per_batch))
            files = sorted({file for delivery in group for file in delivery.files})
            batch_ids = [delivery.batch_id for delivery in group]
            self._step(step).write_json(
                {"ids": batch_ids, "files": files, "last": not next_group}
            )
            step, group = step + 1, next_group
        checkpoint.save(batch_number, step)

    def _take_step(self, trigger_df: DataFrame, batch_number: int) -> None:
        manifest = self._step(batch_number).read_json()
        files = [
            _GLOB_CHARACTER.sub(r"\\\g<0>", unquote(file)) for file in manifest["files"]
        ]
        messages = trigger_df.sparkSession.read.schema(MESSAGE).parquet(*files)
        self.receive(
            messages.filter(F.col("batch_id").isin(manifest["ids"])), batch_number
        )

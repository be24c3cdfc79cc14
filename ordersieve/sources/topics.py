"""Kafka-backed and file-backed topics of order messages.

Both produce the `schema.MESSAGE` columns, so jobs are independent of the backend.
`batch_id` identifies the delivery a message arrived in, and deliveries arrive in ascending order.
"""

import hashlib
import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Literal, Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from ordersieve.schema import ARRIVAL_ORDER, MESSAGE
from ordersieve.sources.files import StagedWrite, Location
from ordersieve.sources.tables import write_parquet

StartingOffsets = Literal["earliest", "latest"]

# Cap the file size: readers plan tasks over entire files, so reading only some of the deliveries
# in a large file leaves most tasks idle.
MESSAGES_PER_FILE = 250_000

# A Parquet row group cannot be split across tasks. At the default size it holds about a million
# messages, which one core would parse while the others wait for the micro-batch to finish.
MESSAGE_FILE_OPTIONS = {
    "parquet.block.row.count.limit": "10000",
    "maxRecordsPerFile": str(MESSAGES_PER_FILE),
}

_KAFKA_PARTITION_BITS = 16


class MessageSource(Protocol):
    """A streaming source of messages."""

    @property
    def whole_deliveries(self) -> bool:
        """Whether micro-batches always contain complete deliveries."""

    def stream(
        self, spark: SparkSession, start: StartingOffsets, checkpoint_dir: str
    ) -> DataFrame:
        """Read the messages as a stream. `start` only applies to a new checkpoint."""


class Topic(MessageSource, Protocol):
    """A message source that also supports publishing."""

    def publish(self, messages: DataFrame) -> None:
        """Publish a batch DataFrame of messages."""

    def publisher(self, messages: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        """Return a writer that publishes a stream of messages."""


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, treating each micro-batch as one delivery.

    The delivery ID is the micro-batch's start time, which Spark checkpoints and reuses on retry.
    The Kafka offset and partition are packed into an offset that is unique within the topic.
    """
    msg_offset = F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")
    return records.select(
        msg_offset.alias("msg_offset"),
        F.unix_millis(F.current_timestamp()).alias("batch_id"),
        F.col("timestamp").alias("arrived_at"),
        F.col("value").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to keyless records, which Kafka distributes evenly across partitions."""
    return messages.select(F.col("payload").alias("value"))


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the spark-sql-kafka connector on the classpath.

    `options` are passed to the connector, for example `maxOffsetsPerTrigger` or `minPartitions`.
    """

    bootstrap_servers: str
    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def whole_deliveries(self) -> bool:
        return True

    def read_options(self, start: StartingOffsets) -> dict[str, str]:
        return self._options(subscribe=self.name, startingOffsets=start)

    def write_options(self) -> dict[str, str]:
        return self._options(topic=self.name)

    def stream(
        self, spark: SparkSession, start: StartingOffsets, checkpoint_dir: str
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").options(**self.read_options(start))
        return from_kafka_records(reader.load())

    def publish(self, messages: DataFrame) -> None:
        to_kafka_records(messages).write.format("kafka").options(
            **self.write_options()
        ).save()

    def publisher(self, messages: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        writer = to_kafka_records(messages).writeStream.format("kafka")
        return writer.options(checkpointLocation=checkpoint_dir, **self.write_options())

    def _options(self, **overrides: str) -> dict[str, str]:
        return {
            **self.options,
            "kafka.bootstrap.servers": self.bootstrap_servers,
            **overrides,
        }


@dataclass(frozen=True)
class FileTopic:
    """A single-publisher topic stored as Parquet; each publish atomically adds a subfolder.

    The folder must exist before it is read. `max_bytes_per_trigger` limits the micro-batch size
    but may split a delivery across micro-batches. `tasks` repartitions each micro-batch into that
    many partitions, to increase parallelism for topics with few files.
    """

    path: str
    max_bytes_per_trigger: int | None = None
    tasks: int | None = None

    @property
    def whole_deliveries(self) -> bool:
        return self.max_bytes_per_trigger is None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far as a batch DataFrame."""
        return (
            spark.read.schema(MESSAGE)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(
        self, spark: SparkSession, start: StartingOffsets, checkpoint_dir: str
    ) -> DataFrame:
        reader = _create_file_stream_reader(spark, self.max_bytes_per_trigger)
        messages = reader.schema(MESSAGE).parquet(self.path)
        if self.tasks:
            messages = messages.repartition(self.tasks, "msg_offset")
        skip_through = self._starting_point(spark, start, checkpoint_dir)
        if skip_through is None:
            return messages
        batch_id, offset = skip_through
        return messages.filter(
            (F.col("batch_id") > batch_id)
            | ((F.col("batch_id") == batch_id) & (F.col("msg_offset") > offset))
        )

    def publish(self, messages: DataFrame) -> None:
        self._publish_as(messages, uuid.uuid4().hex)

    def publisher(self, messages: DataFrame, checkpoint_dir: str) -> DataStreamWriter:
        # Name each folder by checkpoint and micro-batch so that retries are idempotent.
        publisher_id = hashlib.sha256(checkpoint_dir.encode()).hexdigest()[:16]
        return messages.writeStream.option(
            "checkpointLocation", checkpoint_dir
        ).foreachBatch(
            lambda df, batch_number: self._publish_as(
                df, f"{publisher_id}-{batch_number}"
            )
        )

    def _publish_as(self, messages: DataFrame, name: str) -> None:
        """Write subfolder `name`. Messages without envelope columns form a delivery arriving now.

        Generated offsets exceed all earlier ones. The topic's new end position is saved before the
        messages are committed, so a failure in between leaves a gap but never reuses an offset.
        """
        spark = messages.sparkSession
        target, end_file = (
            Location(spark, self.path) / entry for entry in (name, "_end.json")
        )
        if target.exists():
            return
        end = (
            end_file.read_json()
            if end_file.exists()
            else dict.fromkeys(ARRIVAL_ORDER, -1)
        )
        now = F.current_timestamp()
        envelope = {
            "msg_offset": F.monotonically_increasing_id() + (end["msg_offset"] + 1),
            "batch_id": F.greatest(F.unix_millis(now), F.lit(end["batch_id"] + 1)),
            "arrived_at": now,
        }
        enriched_df = messages.withColumns(
            {
                column: value
                for column, value in envelope.items()
                if column not in messages.columns
            }
        )
        end_observation = Observation()
        max_exprs = [F.greatest(F.max(key), F.lit(end[key])).alias(key) for key in end]
        observed_df = enriched_df.select(*MESSAGE.names).observe(
            end_observation, *max_exprs
        )
        with StagedWrite(target) as staging_dir:
            write_parquet(observed_df, staging_dir, MESSAGE_FILE_OPTIONS)
            end_file.write_json(end_observation.get)

    def _starting_point(
        self, spark: SparkSession, start: StartingOffsets, checkpoint_dir: str
    ) -> list[int] | None:
        """Return the position of the last message to skip, as saved on the reader's first run."""
        start_file = Location(spark, checkpoint_dir) / "topic_start.json"
        if not start_file.exists():
            end = None
            if start == "latest":
                end = self.read(spark).agg(F.max(F.struct(*ARRIVAL_ORDER))).first()[0]
            start_file.write_json({"skip_through": end})
        return start_file.read_json()["skip_through"]


@dataclass(frozen=True)
class JsonLinesSource:
    """A landing folder of text files with one payload per line and no envelope columns.

    Producers must move files in only once they are complete, because each file is read only once.
    """

    path: str
    max_bytes_per_trigger: int | None = None

    @property
    def whole_deliveries(self) -> bool:
        return False

    def stream(
        self, spark: SparkSession, start: StartingOffsets, checkpoint_dir: str
    ) -> DataFrame:
        if start != "earliest":
            raise ValueError(
                "lines have no position, so a landing folder is read from the start"
            )
        lines = _create_file_stream_reader(spark, self.max_bytes_per_trigger).text(
            self.path
        )
        not_blank = F.col("value").rlike(r"\S")
        return lines.filter(not_blank).select(
            F.col("value").cast("binary").alias("payload")
        )


def _create_file_stream_reader(
    spark: SparkSession, max_bytes_per_trigger: int | None
) -> DataStreamReader:
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_bytes_per_trigger is None:
        return reader
    return reader.option("maxBytesPerTrigger", max_bytes_per_trigger)

"""Helpers that load plan inputs from a data directory as DataFrames or topics."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.operators.dedup import clean_orders
from ordersieve.operators.wire import parse_orders, with_event_time
from ordersieve.schema import ARRIVAL_ORDER, ORDER_COLUMNS
from ordersieve.sources.dataset import (
    has_low_scan_parallelism,
    read_table,
    table_path,
    repartition_if_small,
)
from ordersieve.sources.topics import FileTopic
from ordersieve.streaming.publisher import publish_orders

# The archive has about one delivery per hour, so each micro-batch covers two days of data.
ARCHIVE_DELIVERIES_PER_BATCH = 48

# Caps the micro-batch size, which limits reprocessing after a failure.
_MICRO_BATCH_BYTES_PER_CORE = 512 * 2**20


def read_raw_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order archive without validation or deduplication."""
    return read_table(spark, data_dir, "order_events")


def read_archived_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order archive and add `event_time`."""
    return with_event_time(read_raw_archive(spark, data_dir))


def read_clean_archive(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read each archived event's first valid row: its id and `columns` (default: order columns)."""
    return clean_orders(read_archived_orders(spark, data_dir), columns or ORDER_COLUMNS)


def read_recorded_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw messages recorded from the order topic."""
    return read_table(spark, data_dir, "order_messages")


def read_recorded_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse the messages recorded from the order topic."""
    return parse_orders(
        repartition_if_small(read_recorded_messages(spark, data_dir), "msg_offset")
    )


def open_unordered_topic(spark: SparkSession, path: str) -> FileTopic:
    """Open a topic with size-limited micro-batches, for jobs independent of batch boundaries."""
    num_cores = spark.sparkContext.defaultParallelism
    num_tasks = (
        num_cores if has_low_scan_parallelism(FileTopic(path).read(spark)) else None
    )
    return FileTopic(path, num_cores * _MICRO_BATCH_BYTES_PER_CORE, num_tasks)


def open_recorded_topic(spark: SparkSession, data_dir: str) -> FileTopic:
    """Open the recorded messages as a topic streamed in place, without writing a sorted copy."""
    return open_unordered_topic(spark, table_path(data_dir, "order_messages"))


def publish_in_arrival_order(orders: DataFrame, path: str) -> FileTopic:
    """Publish archived orders to a new topic with files in arrival order, like a live topic."""
    topic = FileTopic(path)
    sorted_orders = orders.repartitionByRange(*ARRIVAL_ORDER).sortWithinPartitions(
        *ARRIVAL_ORDER
    )
    publish_orders(sorted_orders, topic)
    return topic

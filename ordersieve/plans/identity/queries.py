"""Audit and count event, order and customer ids."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.operators import identity
from ordersieve.operators.estimates import (
    build_daily_id_sketches,
    find_heavy_hitters,
    estimate_rolling_distinct_ids,
)
from ordersieve.operators.validation import filter_valid_orders
from ordersieve.plans.inputs import (
    read_archived_orders,
    read_raw_archive,
    open_recorded_topic,
)
from ordersieve.sources.tables import KeyedTable
from ordersieve.sources.workspace import create_workspace
from ordersieve.streaming.monitor import UniqueIdEstimates


def duplicate_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each batch's duplicate count into repeated and null ids; count undetected duplicates."""
    return identity.count_duplicates_per_batch(read_raw_archive(spark, data_dir))


def resend_delay_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of resend delays to help choose the deduplication state TTL."""
    return identity.build_resend_delay_histogram(read_raw_archive(spark, data_dir))


def event_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find event ids reused for different orders and the revenue lost to deduplication."""
    return identity.find_reused_event_ids(
        filter_valid_orders(read_archived_orders(spark, data_dir))
    )


def event_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing events from gaps in the producers' sequence numbers."""
    return identity.find_event_id_gaps(read_raw_archive(spark, data_dir))


def linked_order_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of orders that share event ids, to repair each as a unit."""
    return identity.find_connected_orders(read_raw_archive(spark, data_dir))


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with at least one percent of all rows, without counting every customer."""
    return find_heavy_hitters(read_raw_archive(spark, data_dir), "customer_id")


def approx_rolling_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily id sketches and use them to estimate rolling weekly distinct counts."""
    sketches = build_daily_id_sketches(read_raw_archive(spark, data_dir))
    table = KeyedTable(
        spark, create_workspace(spark, "sketches"), sketches.schema, ["arrival_date"]
    )
    table.upsert(sketches)
    return estimate_rolling_distinct_ids(table.read())


def stream_approx_unique_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate running distinct event and order id counts, per ten-minute window and overall."""
    job = UniqueIdEstimates(spark, create_workspace(spark, "unique-ids"))
    return job.run(open_recorded_topic(spark, data_dir)).result()

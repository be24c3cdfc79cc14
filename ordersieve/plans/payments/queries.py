"""Query plans for payment status, settlement and failure analysis."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.models.payment_failure import score_recent_payments
from ordersieve.operators.payments import (
    compute_hourly_failure_rate,
    find_fully_rejected_orders,
)
from ordersieve.plans.inputs import (
    read_archived_orders,
    read_clean_archive,
    read_recorded_messages,
    open_recorded_topic,
)
from ordersieve.sources.workspace import create_workspace
from ordersieve.streaming.payments import FailureBursts, OrderStatus, PendingSettlement


def payment_failure_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the hourly failure rate and failed amount per payment method for clean orders."""
    columns = "event_time", "payment_method", "payment_status", "total_amount"
    return compute_hourly_failure_rate(read_clean_archive(spark, data_dir, *columns))


def orders_lost_to_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders missing from reports because every event was rejected, e.g. as unsettled."""
    return find_fully_rejected_orders(read_archived_orders(spark, data_dir))


def payment_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a payment failure model on older clean orders and score the last 72 hours."""
    return score_recent_payments(read_archived_orders(spark, data_dir))


def stream_order_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each order's current payment status from out-of-order events."""
    job = OrderStatus(spark, create_workspace(spark, "order-status"))
    return job.run(open_recorded_topic(spark, data_dir)).result()


def stream_pending_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pending payment with its outcome, or UNSETTLED after a 30-minute timeout."""
    job = PendingSettlement(spark, create_workspace(spark, "settlement"))
    return job.run(open_recorded_topic(spark, data_dir)).result()


def stream_failed_payment_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers with three or more failed payments, with gaps of at most five minutes."""
    job = FailureBursts(spark, create_workspace(spark, "bursts"))
    return job.replay(read_recorded_messages(spark, data_dir)).result()

"""Tests that streaming results are independent of micro-batch boundaries and failure points."""

from itertools import count

import pytest

from ordersieve.plans.catalog import PLANS
from ordersieve.plans.inputs import read_recorded_messages
from ordersieve.plans.plain_sql import load_plan_sql
from ordersieve.sources.tables import VersionedTable
from ordersieve.sources.topics import FileTopic
from ordersieve.streaming.analytics import OrderAnalytics
from ordersieve.streaming.clean_sales import SlidingSales
from ordersieve.streaming.lateness import ExpiringDedup, LateOrders
from ordersieve.streaming.monitor import QualityMonitor
from ordersieve.streaming.payments import FailureBursts, OrderStatus, PendingSettlement
from ordersieve.streaming.raw_sales import (
    RawCategorySales,
    RawSalesHistory,
    RawWindowedSales,
)
from tests.results import assert_matches_sql, run_sql

PLAN_NAME_BY_JOB = {
    OrderAnalytics: "stream_order_analytics",
    LateOrders: "stream_late_orders_table",
    ExpiringDedup: "stream_dedup_expiring",
    SlidingSales: "stream_sliding_category_sales",
    FailureBursts: "stream_failed_payment_bursts",
    OrderStatus: "stream_order_status_upsert",
    PendingSettlement: "stream_pending_settlement",
    QualityMonitor: "stream_quality_monitor",
    RawCategorySales: "stream_raw_category_sales",
    RawWindowedSales: "stream_raw_minute_sales",
    RawSalesHistory: "stream_running_sales_history",
}

# Inject a failure after these table writes. The intervals vary so that different steps fail.
FAILING_WRITES = {2, 5, 9, 14, 20, 27, 35}


def assert_job_matches_sql(job, data_dir):
    sql = load_plan_sql(PLANS[PLAN_NAME_BY_JOB[type(job)]])
    assert_matches_sql(
        job.result().select(*run_sql(sql, data_dir).column_names), sql, data_dir
    )


@pytest.fixture
def failing_writes(monkeypatch):
    """Inject failures right after selected table writes, before the micro-batch is committed."""
    original_publish = VersionedTable._publish
    write_counter = count(1)

    def publish_and_fail(*args):
        result = original_publish(*args)
        if next(write_counter) in FAILING_WRITES:
            raise RuntimeError("made to fail")
        return result

    monkeypatch.setattr(VersionedTable, "_publish", publish_and_fail)


def test_backlog_in_single_micro_batch_matches_reference_sql(
    spark, tmp_path, awkward_data
):
    topic = FileTopic(str(tmp_path / "topic"))
    topic.publish(read_recorded_messages(spark, awkward_data))
    job = OrderAnalytics(spark, str(tmp_path / "job")).run(topic)
    assert_job_matches_sql(job.finish(), awkward_data)

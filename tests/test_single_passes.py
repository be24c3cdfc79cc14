"""Tests that metadata is collected during writes, without a second scan of the data."""

import pytest
from pyspark.errors import StreamingQueryException

from ordersieve.functions.rules import build_order_rules
from ordersieve.schema import MESSAGE
from ordersieve.session import defaults
from ordersieve.sources.files import Location
from ordersieve.sources.tables import create_empty_df
from ordersieve.sources.topics import FileTopic
from ordersieve.streaming import cutoffs, dedup
from ordersieve.streaming.analytics import (
    ALL_OUTPUTS,
    CLEAN_TABLE,
    TABLES,
    OrderAnalytics,
)
from tests.builders import messages, order
from tests.results import assert_same_rows

# Synthetic data: duplicates, null and empty IDs, malformed payloads, deliveries with no new events.
EDGE_CASE_DELIVERIES = (
    [order("a", 1000, quantity=0), order("a", 1000), order("a", 1000), order("", 1000)],
    [order(None, 9000), None, b"", b"junk"],
    [order("slow", 0), order("lost", 880)],
    [order("a", 1000), order("", 1000)],
    [order("slow", 0), order("slow", 881)],
)
FIRST_ON_TIME_ORDERS = [(1, "a"), (3, ""), (4001, "slow")]


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def edge_case_topic(spark, tmp_path):
    topic = FileTopic(str(tmp_path / "topic"))
    messages_df = messages(spark, *EDGE_CASE_DELIVERIES)
    topic.publish(messages_df.union(messages_df).coalesce(2))
    return topic


def test_publish_runs_one_spark_job(spark, tmp_path):
    sc = spark.sparkContext
    messages_df = messages(spark, *EDGE_CASE_DELIVERIES)
    sc.setLocalProperty("spark.jobGroup.id", tmp_path.name)
    try:
        FileTopic(str(tmp_path)).publish(messages_df)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup(tmp_path.name)) == 1


def test_publishing_empty_or_older_batches_preserves_end_offset(spark, tmp_path):
    messages_df = messages(spark, *EDGE_CASE_DELIVERIES)
    empty_dfs = (
        messages(spark),
        create_empty_df(spark, MESSAGE),
        messages_df.subtract(messages_df),
    )
    for batch_df in messages_df, *empty_dfs, messages(spark, [None]):
        FileTopic(str(tmp_path)).publish(batch_df)
        end_position = Location(spark, str(tmp_path / "_end.json")).read_json()
        assert end_position == {"batch_id": 4, "msg_offset": 4001}


@pytest.mark.parametrize("too_large", [False, True])
def test_deduplicated_clean_rows_are_cached_only_for_large_batches(
    spark, tmp_path, monkeypatch, too_large
):
    plans = []

    class SpyAnalytics(OrderAnalytics):
        def _deliver(self, deduplicated_df, batch_number):
            plans.append(get_executed_plan(deduplicated_df))
            super()._deliver(deduplicated_df, batch_number)

    if too_large:
        monkeypatch.setattr(dedup, "MAX_BROADCAST_BLOCKS", 0)
    job = SpyAnalytics(
        spark, str(tmp_path / "job"), outputs=TABLES, deliveries_per_batch=1
    )
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        job.run(edge_case_topic(spark, tmp_path))

    assert_same_rows(
        job.clean.read().select("msg_offset", "event_id"), FIRST_ON_TIME_ORDERS
    )
    assert (job.late.read().count(), job.quarantine.read().count()) == (6, 10)
    assert (
        ("InMemoryTableScan" in plans[0]) == ("SortMergeJoin" in plans[0]) == too_large
    )


@pytest.mark.parametrize(("outputs", "queued"), [(TABLES, 12), (ALL_OUTPUTS, 18)])
def test_late_messages_are_deduplicated_only_when_a_report_needs_them(
    spark, tmp_path, outputs, queued
):
    job = OrderAnalytics(
        spark, str(tmp_path / "job"), outputs=outputs, deliveries_per_batch=3
    )
    job.run(edge_case_topic(spark, tmp_path))
    assert (
        sum(
            progress.numInputRows for progress in job.running.queries[-1].recentProgress
        )
        == queued
    )
    assert_same_rows(
        job.clean.read().select("msg_offset", "event_id"), FIRST_ON_TIME_ORDERS
    )
    assert (job.late.read().count(), job.quarantine.read().count()) == (6, 10)


def test_restarted_job_writes_batch_queued_before_failure(spark, tmp_path):
    class FailingAnalytics(OrderAnalytics):
        def _deliver(self, deduplicated_df, batch_number):
            raise RuntimeError("made to fail")

    topic = edge_case_topic(spark, tmp_path)
    settings = {"outputs": TABLES, "deliveries_per_batch": 3}
    with pytest.raises(StreamingQueryException, match="made to fail"):
        FailingAnalytics(spark, str(tmp_path / "job"), **settings).run(topic)
    job = OrderAnalytics(spark, str(tmp_path / "job"), **settings).run(topic)
    assert_same_rows(
        job.clean.read().select("msg_offset", "event_id"), FIRST_ON_TIME_ORDERS
    )


@pytest.fixture
def cached_batches(monkeypatch):
    batches, original_cached = [], cutoffs.cached
    monkeypatch.setattr(
        cutoffs, "cached", lambda df: batches.append(df) or original_cached(df)
    )
    return batches


def test_single_delivery_batches_write_clean_table_without_caching(
    spark, tmp_path, cached_batches
):
    messages_df = messages(spark, *EDGE_CASE_DELIVERIES)
    job = OrderAnalytics(spark, str(tmp_path), outputs=[CLEAN_TABLE])
    job.replay(messages_df.union(messages_df))
    assert_same_rows(
        job.clean.read().select("msg_offset", "event_id"), FIRST_ON_TIME_ORDERS
    )
    assert len(cached_batches) == 1


def test_unexpected_multi_delivery_batch_preserves_per_delivery_cutoffs(
    spark, tmp_path, cached_batches
):
    topic = FileTopic(str(tmp_path / "topic"))
    messages_df = messages(spark, *EDGE_CASE_DELIVERIES)
    topic.publish(messages_df.filter("batch_id = 0"))
    job = OrderAnalytics(spark, str(tmp_path / "job"), outputs=[CLEAN_TABLE])
    with job.start(topic) as running_job:
        running_job.catch_up()
        horizons = [job.horizon()]
        for batch_ids in [], [1, 2, 3], [4]:
            topic.publish(messages_df.filter(messages_df.batch_id.isin(batch_ids)))
            running_job.catch_up()
            horizons.append(job.horizon())
    assert horizons[0] == horizons[1]
    assert [horizon.batch_id for horizon in horizons] == [0, 0, 3, 4]
    assert_same_rows(
        job.clean.read().select("msg_offset", "event_id"), FIRST_ON_TIME_ORDERS
    )
    assert len(cached_batches) == 3


def test_deliveries_are_tracked_when_all_rows_are_rejected(spark, tmp_path):
    job = OrderAnalytics(
        spark, str(tmp_path), outputs=[CLEAN_TABLE], rules=build_order_rules([])
    )
    job.replay(messages(spark, *EDGE_CASE_DELIVERIES[:2]))
    assert job.clean.read().isEmpty()
    assert job.horizon() == (1, None, None)

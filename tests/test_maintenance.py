"""Tests for the correctness and idempotency of batch table maintenance jobs."""

from datetime import date

import pytest

from ordersieve.functions.rules import build_order_rules
from ordersieve.maintenance import quarantine as quarantine_jobs
from ordersieve.maintenance.clean_table import CleanTable, DailySales
from ordersieve.maintenance.metrics import backfill_metrics, load_snapshots
from ordersieve.operators.dedup import clean_orders
from ordersieve.operators.validation import filter_rejected_orders
from ordersieve.plans.inputs import read_archived_orders, read_clean_archive
from ordersieve.plans.validation.queries import compact_quarantine_table
from ordersieve.sources.tables import PartitionedTable
from tests.builders import archive, at, make_df, order
from tests.results import assert_same_rows, collect_rows

DAY = 86_400


def list_parquet_files(directory):
    return set(directory.rglob("*.parquet"))


def test_clean_table_rebuild_is_idempotent(spark, tmp_path, awkward_data):
    table = CleanTable(spark, str(tmp_path))
    clean_df = read_clean_archive(spark, awkward_data)
    table.rebuild(clean_df)
    initial_rows = collect_rows(table.read())
    table.rebuild(clean_orders(clean_df))
    assert_same_rows(table.read(), initial_rows)
    partition_dirs = {file.parent.name for file in list_parquet_files(tmp_path)}
    assert partition_dirs == {f"event_date={row[-1]}" for row in initial_rows}


def test_rebuild_moves_events_between_partitions_without_duplicates(spark, tmp_path):
    sales = DailySales(spark, str(tmp_path))
    sales.rebuild(
        archive(spark, order("alone"), order("moves", DAY), order("stays", DAY))
    )
    sales.rebuild(archive(spark, order("alone", 2 * DAY), order("moves", 2 * DAY)))
    march_10 = date(2025, 3, 10)
    march_11 = date(2025, 3, 11)
    assert_same_rows(
        sales.ledger.read().select("event_id", "event_date"),
        [("alone", march_11), ("moves", march_11), ("stays", march_10)],
    )
    totals = sales.totals.read().select("event_date", "orders_count")
    assert_same_rows(totals, [(march_10, 1), (march_11, 2)])


def test_merge_inserts_only_new_ids_regardless_of_date(spark, tmp_path):
    table = CleanTable(spark, str(tmp_path))
    table.rebuild(archive(spark, order("old")))
    incoming_df = archive(spark, order("old", DAY, total_amount=1.0), order("new"))
    table.merge(incoming_df)
    files = list_parquet_files(tmp_path)
    table.merge(incoming_df)
    assert list_parquet_files(tmp_path) == files
    stored_df = table.read().select("event_id", "total_amount", "origin")
    assert_same_rows(stored_df, [("old", 25.0, "archive"), ("new", 25.0, "topic")])


def test_restate_rewrites_only_affected_partitions_and_recovers_from_failure(
    spark, tmp_path, monkeypatch
):
    sales = DailySales(spark, str(tmp_path))
    sales.rebuild(archive(spark, order("a", total_amount=0.004), order("b", DAY)))
    unaffected_files = list_parquet_files(
        tmp_path / "daily_sales" / "event_date=2025-03-10"
    )
    incoming_df = archive(spark, order("b", DAY), order("late", total_amount=0.004))

    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(sales.ledger, "append", lambda df: 1 / 0)
        sales.restate(incoming_df)
    sales.restate(incoming_df)
    files = list_parquet_files(tmp_path)
    sales.restate(incoming_df)

    assert list_parquet_files(tmp_path) == files > unaffected_files
    assert_same_rows(
        sales.totals.read(),
        [
            (date(2025, 3, 9), "Maps", 2, 0.01, 1),
            (date(2025, 3, 10), "Maps", 1, 25.0, 0),
        ],
    )


def test_quarantine_reprocessing_moves_rows_once(spark, tmp_path):
    orders = archive(
        spark,
        order("settled", payment_status="PENDING"),
        order("settled"),
        order("waiting", payment_status="PENDING"),
        order("waiting", payment_status="PENDING", total_amount=1.0),
        order("broken", payment_status="PENDING", quantity=0),
    )
    clean_table = CleanTable(spark, str(tmp_path / "clean"))
    clean_table.rebuild(clean_orders(orders))
    quarantine = quarantine_jobs.quarantine_table(spark, str(tmp_path / "quarantine"))
    quarantine.replace(filter_rejected_orders(orders))
    relaxed_rules = build_order_rules(["SUCCESS", "FAILED", "PENDING"])

    outcomes = quarantine_jobs.reprocess_quarantine(
        quarantine, clean_table, relaxed_rules
    )
    files = list_parquet_files(tmp_path)
    rerun_outcomes = quarantine_jobs.reprocess_quarantine(
        quarantine, clean_table, relaxed_rules
    )

    assert list_parquet_files(tmp_path) == files
    outcome_by_offset = dict(collect_rows(outcomes, "msg_offset", "outcome"))
    assert outcome_by_offset == {
        0: "duplicate",
        2: "admitted",
        3: "duplicate",
        4: "rejected",
    }
    assert outcomes.count() == len(outcome_by_offset)
    assert collect_rows(rerun_outcomes) == [(4, "broken", "rejected")]
    assert collect_rows(quarantine.read(), "event_id") == [("broken",)]
    assert_same_rows(
        clean_table.read().select(
            "event_id", "payment_status", "total_amount", "origin"
        ),
        [
            ("settled", "SUCCESS", 25.0, "archive"),
            ("waiting", "PENDING", 25.0, "quarantine"),
        ],
    )


def test_routing_preserves_all_rows(spark, tmp_path, awkward_data):
    orders = read_archived_orders(spark, awkward_data)
    paths = str(tmp_path / "valid"), str(tmp_path / "quarantine")
    valid_df, quarantine_df = quarantine_jobs.route_orders(orders, *paths)
    rejected_df = quarantine_df.filter("is_bad_record").drop("is_bad_record")
    assert_same_rows(valid_df.unionByName(rejected_df), collect_rows(orders))


def test_compaction_preserves_rows_and_reduces_file_count(spark, awkward_data):
    expected_by_date = {}
    rejected_df = filter_rejected_orders(read_archived_orders(spark, awkward_data))
    for arrived_at, offset, event_id in collect_rows(
        rejected_df, "arrived_at", "msg_offset", "event_id"
    ):
        offsets, event_ids = expected_by_date.setdefault(arrived_at.date(), ([], set()))
        offsets.append(offset)
        event_ids.add(event_id)
    report = compact_quarantine_table(spark, awkward_data)
    assert_same_rows(
        report.drop("files_before"),
        [
            (day, len(o), len(e - {None}), min(o), max(o), 1)
            for day, (o, e) in expected_by_date.items()
        ],
    )
    assert all(file_count > 1 for (file_count,) in collect_rows(report, "files_before"))


def test_compaction_does_not_publish_mismatched_output(spark, tmp_path, monkeypatch):
    original_append = PartitionedTable.append

    def append_first_row_twice(table, df):
        original_append(table, df.limit(1).union(df.limit(1)))

    monkeypatch.setattr(PartitionedTable, "append", append_first_row_twice)
    target = tmp_path / "compacted"
    with pytest.raises(quarantine_jobs.CompactionError):
        quarantine_jobs.compact_by_arrival_date(
            archive(spark, order("a"), order("b")), str(target)
        )
    assert not target.exists() and not list_parquet_files(tmp_path)


def test_partial_backfill_overwrites_only_input_batches(spark, tmp_path):
    backfill_metrics(
        archive(spark, order(batch_id=1), order(batch_id=2)), str(tmp_path)
    )
    metrics = backfill_metrics(
        archive(spark, order(batch_id=2), order(batch_id=2)), str(tmp_path)
    )
    assert_same_rows(metrics.select("batch_id", "raw_record_count"), [(1, 1), (2, 2)])


def test_load_snapshots_upserts_retried_batches_and_quarantines_malformed_files(
    spark, tmp_path
):
    bodies = [
        (5, '{"raw_record_count": 1}'),
        (0, "{"),
        (5, "{}"),
        (5, '{"raw_record_count": 9}'),
    ]
    snapshots = [
        {
            "snapshot_id": n,
            "monitor": "m",
            "batch_id": batch_id,
            "written_at": at(n),
            "body": body,
        }
        for n, (batch_id, body) in enumerate(bodies)
    ]
    paths = str(tmp_path / "history"), str(tmp_path / "unreadable")
    load_snapshots(make_df(spark, "metric_snapshots", snapshots[:3]), *paths)
    assert collect_rows(spark.read.parquet(paths[1]), "snapshot_id", "body") == [
        (1, "{")
    ]
    history = load_snapshots(make_df(spark, "metric_snapshots", snapshots), *paths)
    batches = history.select("run_no", "batch_id", "raw_record_count")
    assert_same_rows(batches, [(1, 5, 1), (2, 5, 9)])

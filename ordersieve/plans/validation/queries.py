"""Batch and streaming query plans for order validation and quarantine maintenance."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.functions.rules import ORDER_RULES, SETTLED_STATUSES, build_order_rules
from ordersieve.maintenance.clean_table import CleanTable
from ordersieve.maintenance.quarantine import (
    compact_by_arrival_date,
    build_compaction_report,
    quarantine_table,
    reprocess_quarantine,
    route_orders,
)
from ordersieve.operators.profiling import find_amount_errors, profile_fields_by_day
from ordersieve.operators.rule_sets import count_violations, load_rule_sets
from ordersieve.operators.validation import (
    summarize_daily_rejections,
    filter_rejected_orders,
    with_rejection_reasons,
    with_rule_results,
    with_bad_record_flag,
)
from ordersieve.plans.inputs import (
    read_archived_orders,
    read_raw_archive,
    read_clean_archive,
    open_recorded_topic,
)
from ordersieve.schema import ORDER_COLUMNS, PENDING, QUARANTINED_ORDER
from ordersieve.sources.dataset import read_table
from ordersieve.sources.tables import PartitionedTable
from ordersieve.sources.workspace import create_workspace
from ordersieve.streaming.ingest import QuarantineWithReasons, Quarantine


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every archived row with its per-rule results and the overall bad-record flag."""
    validated_df = with_bad_record_flag(
        with_rule_results(read_archived_orders(spark, data_dir))
    )
    return validated_df.select(
        "msg_offset", *[rule.name for rule in ORDER_RULES], "is_bad_record"
    )


def split_valid_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route archived orders to valid and quarantine tables, and return the valid orders."""
    workspace_dir = create_workspace(spark, "routes")
    orders_df = read_archived_orders(spark, data_dir)
    routes = route_orders(
        orders_df, f"{workspace_dir}/valid", f"{workspace_dir}/quarantine"
    )
    return routes.valid.drop("batch_id", "arrived_at")


def quarantined_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived rows that fail validation, with the names of the violated rules."""
    rejected_df = with_rejection_reasons(
        filter_rejected_orders(read_archived_orders(spark, data_dir))
    )
    return rejected_df.select("msg_offset", *ORDER_COLUMNS, "reasons")


def rule_set_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived rows that violate each rule and rule set in `quality_rules`."""
    rule_sets = load_rule_sets(read_table(spark, data_dir, "quality_rules"))
    return count_violations(read_archived_orders(spark, data_dir), rule_sets)


def quarantine_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejected rows by day and combination of violated rules."""
    return summarize_daily_rejections(read_archived_orders(spark, data_dir))


def field_completeness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each order field by day to identify which one caused a rise in bad records."""
    return profile_fields_by_day(read_raw_archive(spark, data_dir))


def amount_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find clean orders whose amount is non-finite or differs from quantity times unit price.

    No validation rule rejects these orders.
    """
    columns = "order_id", "quantity", "unit_price", "total_amount"
    return find_amount_errors(read_clean_archive(spark, data_dir, *columns))


def stream_quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic's rejected orders to a Parquet quarantine table and return them."""
    job = Quarantine(spark, create_workspace(spark, "quarantine")).run(
        open_recorded_topic(spark, data_dir)
    )
    return job.result().drop("msg_offset", "batch_id", "arrived_at")


def stream_quarantine_json_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream rejected messages to a JSON quarantine with their payloads and violated rules."""
    job = QuarantineWithReasons(spark, create_workspace(spark, "rejects"))
    return (
        job.run(open_recorded_topic(spark, data_dir))
        .result()
        .drop("batch_id", "arrived_at")
    )


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the archive with the default rules, then allow PENDING and reprocess the quarantine.

    Returns the outcome for each quarantined message. Only messages that still fail validation
    remain in quarantine, so reprocessing is idempotent for both tables.
    """
    workspace_dir = create_workspace(spark, "recheck")
    clean_table = CleanTable(spark, f"{workspace_dir}/clean")
    clean_table.rebuild(read_clean_archive(spark, data_dir))
    quarantine = quarantine_table(spark, f"{workspace_dir}/quarantine")
    quarantine.replace(filter_rejected_orders(read_archived_orders(spark, data_dir)))
    return reprocess_quarantine(
        quarantine, clean_table, build_order_rules((*SETTLED_STATUSES, PENDING))
    )


def compact_quarantine_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition rejected archive rows by delivery, compact by arrival date and compare layouts."""
    workspace_dir = create_workspace(spark, "compaction")
    table = PartitionedTable(
        spark, f"{workspace_dir}/by_delivery", QUARANTINED_ORDER, "batch_id"
    )
    table.append(filter_rejected_orders(read_archived_orders(spark, data_dir)))
    original_df = table.read()
    return build_compaction_report(
        original_df, compact_by_arrival_date(original_df, f"{workspace_dir}/by_date")
    )

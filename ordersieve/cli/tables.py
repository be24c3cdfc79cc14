"""CLI commands that build, update and repair stored tables."""

from argparse import ArgumentParser, Namespace

from pyspark.sql import DataFrame, SparkSession

from ordersieve.cli.options import (
    CommandRegistry,
    add_rule_options,
    add_status_option,
    resolve_rules,
)
from ordersieve.functions.rules import build_monitor_flags
from ordersieve.maintenance import metrics, quarantine
from ordersieve.maintenance.clean_table import CleanTable, DailySales
from ordersieve.operators.dedup import clean_orders
from ordersieve.operators.wire import parse_orders, with_event_time

_PATH_HELP = {
    "orders": "Parquet table of archived orders or of wire messages",
    "snapshots": "Parquet table of counters files",
    "valid": "folder of the valid table",
    "clean": "folder of the clean table",
    "quarantine": "folder of the quarantine table",
    "compacted": "new folder for the compacted table",
    "sales": "folder of the daily sales",
    "metrics": "folder of the metrics table",
    "history": "folder of the metrics history",
    "unreadable": "folder for unreadable counters files",
}


def add_commands(commands: CommandRegistry) -> None:
    """Register one subcommand per maintenance job."""

    def add_path_options(parser: ArgumentParser, *names: str) -> ArgumentParser:
        for name in names:
            parser.add_argument(f"--{name}", required=True, help=_PATH_HELP[name])
        return parser

    add_rule_options(
        add_path_options(commands.add("split", split), "orders", "valid", "quarantine")
    )
    add_rule_options(
        add_path_options(
            commands.add("rebuild-clean", rebuild_clean), "orders", "clean"
        )
    )
    add_rule_options(
        add_path_options(commands.add("merge-clean", merge_clean), "orders", "clean")
    )
    add_rule_options(
        add_path_options(
            commands.add("rebuild-sales", rebuild_sales), "orders", "sales"
        )
    )
    add_rule_options(
        add_path_options(
            commands.add("restate-sales", restate_sales), "orders", "sales"
        )
    )
    add_rule_options(
        add_path_options(commands.add("recheck", recheck), "quarantine", "clean")
    )
    add_path_options(commands.add("compact", compact), "quarantine", "compacted")
    add_status_option(
        add_path_options(
            commands.add("backfill-metrics", backfill), "orders", "metrics"
        )
    )
    add_path_options(
        commands.add("load-snapshots", load_snapshots),
        "snapshots",
        "history",
        "unreadable",
    )


def split(spark: SparkSession, args: Namespace) -> None:
    """Route orders into a valid table and a quarantine table."""
    rules = resolve_rules(spark, args)
    quarantine.route_orders(
        _read_orders(spark, args), args.valid, args.quarantine, rules
    )


def rebuild_clean(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the clean table from the full archive."""
    clean_df = clean_orders(_read_orders(spark, args), rules=resolve_rules(spark, args))
    CleanTable(spark, args.clean).rebuild(clean_df)


def merge_clean(spark: SparkSession, args: Namespace) -> None:
    """Insert new or late orders into the clean table, skipping events that already exist."""
    clean_df = clean_orders(_read_orders(spark, args), rules=resolve_rules(spark, args))
    CleanTable(spark, args.clean).merge(clean_df)


def rebuild_sales(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the daily category sales from the full archive."""
    clean_df = clean_orders(
        _read_orders(spark, args), DailySales.COLUMNS, resolve_rules(spark, args)
    )
    DailySales(spark, args.sales).rebuild(clean_df)


def restate_sales(spark: SparkSession, args: Namespace) -> None:
    """Add new or late orders to the daily category sales without double-counting events."""
    clean_df = clean_orders(
        _read_orders(spark, args), DailySales.COLUMNS, resolve_rules(spark, args)
    )
    DailySales(spark, args.sales).restate(clean_df)


def recheck(spark: SparkSession, args: Namespace) -> None:
    """Revalidate quarantined rows against new rules and move valid rows to the clean table."""
    outcomes_df = quarantine.reprocess_quarantine(
        quarantine.quarantine_table(spark, args.quarantine),
        CleanTable(spark, args.clean),
        resolve_rules(spark, args),
    )
    outcomes_df.groupBy("outcome").count().show()


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the quarantine table's small files into a new table, by arrival date."""
    original_df = quarantine.read_quarantine(spark, args.quarantine)
    compacted_df = quarantine.compact_by_arrival_date(original_df, args.compacted)
    quarantine.build_compaction_report(original_df, compacted_df).orderBy(
        "arrival_date"
    ).show()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Backfill data quality metrics for archived batches."""
    metrics.backfill_metrics(
        _read_orders(spark, args), args.metrics, build_monitor_flags(args.statuses)
    )


def load_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Load metrics snapshots into a typed history table."""
    metrics.load_snapshots(
        spark.read.parquet(args.snapshots), args.history, args.unreadable
    )


def _read_orders(spark: SparkSession, args: Namespace) -> DataFrame:
    df = spark.read.option("recursiveFileLookup", True).parquet(args.orders)
    return parse_orders(df) if "payload" in df.columns else with_event_time(df)

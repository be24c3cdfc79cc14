"""CLI commands that consume from and publish to a topic."""

from argparse import ArgumentParser, Namespace, RawDescriptionHelpFormatter
from dataclasses import fields
from datetime import timedelta

from pyspark.sql import SparkSession

from ordersieve.cli.options import (
    CommandRegistry,
    UsageError,
    add_rule_options,
    resolve_rules,
    get_docstring_summary,
)
from ordersieve.functions.rules import (
    ALLOWED_LATENESS,
    SETTLED_STATUSES,
    build_monitor_flags,
)
from ordersieve.sources.topics import (
    FileTopic,
    JsonLinesSource,
    KafkaTopic,
    MessageSource,
    Topic,
)
from ordersieve.streaming import (
    clean_sales,
    ingest,
    lateness,
    monitor,
    payments,
    raw_sales,
)
from ordersieve.streaming.analytics import OrderAnalytics
from ordersieve.streaming.job import StreamJob
from ordersieve.streaming.publisher import publish_orders
from ordersieve.streaming.sinks import Console

JOBS: dict[str, type[StreamJob]] = {
    "analytics": OrderAnalytics,
    "monitor": monitor.QualityMonitor,
    "consumer-lag": monitor.ConsumerLag,
    "tap": ingest.PayloadTap,
    "ingest": ingest.ValidatedIngest,
    "quarantine": ingest.Quarantine,
    "explained-quarantine": ingest.QuarantineWithReasons,
    "raw-category-sales": raw_sales.RawCategorySales,
    "raw-minute-sales": raw_sales.RawWindowedSales,
    "closed-minute-sales": raw_sales.ClosedWindowSales,
    "raw-sales-history": raw_sales.RawSalesHistory,
    "clean-sales": clean_sales.CleanSales,
    "sliding-sales": clean_sales.SlidingSales,
    "late-orders": lateness.LateOrders,
    "expiring-dedup": lateness.ExpiringDedup,
    "order-status": payments.OrderStatus,
    "pending-settlement": payments.PendingSettlement,
    "failure-bursts": payments.FailureBursts,
    "unique-ids": monitor.UniqueIdEstimates,
}

DELIVERIES_PER_BATCH = 24

_CLOCK_EXPRESSIONS = {"arrival": "arrived_at", "wall": "current_timestamp()"}
_JOBS_WITHOUT_REPORTS = (
    "ingest",
    "quarantine",
    "explained-quarantine",
    "closed-minute-sales",
)

# Maps each job-specific CLI option to the job settings it configures.
_SETTINGS_BY_OPTION = {
    "rule_set": {"rules"},
    "statuses": {"rules", "flags"},
    "allowance": {"allowance", "flags"},
    "clock": {"clock", "flags"},
    "max_lead": {"max_lead"},
    "close_when_idle": {"close_when_idle"},
    "deliveries_per_batch": {"deliveries_per_batch"},
    "console": {"console"},
}


def add_commands(commands: CommandRegistry) -> None:
    """Register the `stream` and `publish` subcommands."""
    stream_parser = commands.add("stream", run_job)
    stream_parser.formatter_class = RawDescriptionHelpFormatter
    stream_parser.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {get_docstring_summary(job)}" for name, job in JOBS.items()
    )
    stream_parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    _add_topic_options(stream_parser, json_lines=True)
    stream_parser.add_argument(
        "--output", required=True, help="folder for the job's tables"
    )
    stream_parser.add_argument(
        "--checkpoint", help="folder for progress and state; default: in --output"
    )
    stream_parser.add_argument(
        "--start", choices=("earliest", "latest"), help="where a first run begins"
    )
    stream_parser.add_argument(
        "--interval",
        type=_parse_seconds,
        default=timedelta(0),
        help="seconds between micro-batches",
    )
    stream_parser.add_argument(
        "--deliveries-per-batch",
        type=int,
        help=f"the most of a file topic in one micro-batch; default: {DELIVERIES_PER_BATCH}",
    )
    stream_parser.add_argument(
        "--allowance", type=_parse_seconds, help="seconds a message may lag"
    )
    stream_parser.add_argument(
        "--clock", choices=_CLOCK_EXPRESSIONS, help="what a monitor judges lateness by"
    )
    stream_parser.add_argument(
        "--close-when-idle",
        action="store_true",
        default=None,
        help="let the cut-off catch up whenever the topic pauses",
    )
    stream_parser.add_argument(
        "--max-lead",
        type=_parse_seconds,
        help="seconds by which a sender's clock may run ahead",
    )
    stream_parser.add_argument(
        "--available-now", action="store_true", help="stop when caught up"
    )
    stream_parser.add_argument(
        "--finish",
        action="store_true",
        help="stop when caught up, and close all results for good",
    )
    stream_parser.add_argument(
        "--console", action="store_true", default=None, help="preview results"
    )
    add_rule_options(stream_parser)

    publish_parser = commands.add("publish", run_publisher)
    publish_parser.add_argument("orders", help="Parquet table with the order fields")
    _add_topic_options(publish_parser)
    publish_parser.add_argument(
        "--follow",
        metavar="CHECKPOINT",
        help="keep publishing new files, saving progress here",
    )


def run_job(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job until it fails, is stopped or, optionally, has caught up."""
    job_class = JOBS[args.job]
    if args.json_lines and job_class is not ingest.ValidatedIngest:
        raise UsageError(
            "lines have no offsets or arrival times, so only `ingest` reads them"
        )
    source: MessageSource = (
        JsonLinesSource(args.json_lines) if args.json_lines else _build_topic(args)
    )
    job = job_class(spark, args.output, **_build_job_settings(spark, args))
    job.start(
        source, args.start, args.interval, args.available_now or args.finish
    ).wait()
    if args.finish:
        job.finish()


def run_publisher(spark: SparkSession, args: Namespace) -> None:
    """Publish a table of orders to a topic as JSON messages."""
    orders_df = spark.read.parquet(args.orders)
    if args.follow:
        stream_df = spark.readStream.schema(orders_df.schema).parquet(args.orders)
        publish_orders(stream_df, _build_topic(args), args.follow).awaitTermination()
    else:
        publish_orders(orders_df, _build_topic(args))


def _build_job_settings(spark: SparkSession, args: Namespace) -> dict[str, object]:
    """Build job settings from CLI options, raising `UsageError` for unsupported options."""
    supported_settings = {field.name for field in fields(JOBS[args.job])}
    if args.job in _JOBS_WITHOUT_REPORTS:
        supported_settings.remove("console")
    if not args.files:
        supported_settings.discard("deliveries_per_batch")
    options = {name: getattr(args, name) for name in _SETTINGS_BY_OPTION}
    overrides = {
        k: v for k, v in options.items() if v is not None and v is not SETTLED_STATUSES
    }
    if unsupported := [
        name for name in overrides if not _SETTINGS_BY_OPTION[name] & supported_settings
    ]:
        option_names = ", ".join(f"--{name.replace('_', '-')}" for name in unsupported)
        raise UsageError(f"`{args.job}` cannot use {option_names} with this source")
    clock = _CLOCK_EXPRESSIONS[args.clock or "arrival"]
    tolerance = overrides.get("allowance", ALLOWED_LATENESS)
    settings = {
        "deliveries_per_batch": DELIVERIES_PER_BATCH,
        **overrides,
        "checkpoint_dir": args.checkpoint,
        "console": Console() if args.console else None,
        "rules": resolve_rules(spark, args),
        "flags": build_monitor_flags(args.statuses, clock, tolerance),
    }
    return {
        name: value for name, value in settings.items() if name in supported_settings
    }


def _add_topic_options(parser: ArgumentParser, json_lines: bool = False) -> None:
    topic_group = parser.add_mutually_exclusive_group(required=True)
    topic_group.add_argument(
        "--kafka", nargs=2, metavar=("SERVERS", "TOPIC"), help="a topic on a broker"
    )
    topic_group.add_argument(
        "--files", metavar="FOLDER", help="a topic kept as Parquet files"
    )
    if json_lines:
        topic_group.add_argument(
            "--json-lines", metavar="FOLDER", help="a landing folder of JSON lines"
        )
    parser.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="passed to the Kafka connector; may be repeated",
    )


def _build_topic(args: Namespace) -> Topic:
    if args.kafka_option and not args.kafka:
        raise UsageError("--kafka-option needs --kafka")
    return (
        KafkaTopic(*args.kafka, dict(args.kafka_option))
        if args.kafka
        else FileTopic(args.files)
    )


def _parse_seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))

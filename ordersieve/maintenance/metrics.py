"""Populate the quality counter tables from archived orders and counter snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, TimestampType

from ordersieve.functions.payloads import is_json_object
from ordersieve.functions.rules import MONITOR_FLAGS, Rule
from ordersieve.operators.dedup import deduplicate_messages
from ordersieve.operators.quality import (
    COUNTER_INPUT_COLUMNS,
    compute_quality_counters,
    with_quality_flags,
)
from ordersieve.operators.snapshots import build_batch_history, parse_snapshots
from ordersieve.schema import BATCH_METRICS, COUNTER_SET, build_schema
from ordersieve.sources.tables import KeyedTable

_BATCH_KEY_SCHEMA = build_schema(
    monitor=StringType(), run_no=LongType(), batch_id=LongType()
)
_HISTORY_SCHEMA = build_schema(
    _BATCH_KEY_SCHEMA, build_schema(written_at=TimestampType()), COUNTER_SET
)


def metrics_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the quality counter table, keyed by `batch_id`, for the monitor and the backfill."""
    return KeyedTable(spark, path, BATCH_METRICS, ["batch_id"])


def backfill_metrics(
    archive: DataFrame, path: str, flags: Sequence[Rule] = MONITOR_FLAGS
) -> DataFrame:
    """Recompute and upsert counters for the batches in `archive`, and return the full table."""
    messages = deduplicate_messages(
        with_quality_flags(archive, flags), "batch_id", *COUNTER_INPUT_COLUMNS
    )
    table = metrics_table(archive.sparkSession, path)
    table.upsert(compute_quality_counters(messages))
    return table.read()


def load_snapshots(
    snapshots: DataFrame, history_path: str, unreadable_path: str
) -> DataFrame:
    """Upsert snapshots into a typed history table and return it, quarantining unreadable ones.

    Runs are numbered from a monitor's first snapshot, so pass all snapshots of each monitor
    being loaded. Rows for other monitors are unchanged.
    """
    spark = snapshots.sparkSession
    unreadable = KeyedTable(spark, unreadable_path, snapshots.schema, ["snapshot_id"])
    unreadable.upsert(snapshots.filter(~is_json_object(F.col("body"))).distinct())
    history = KeyedTable(spark, history_path, _HISTORY_SCHEMA, _BATCH_KEY_SCHEMA.names)
    history.upsert(build_batch_history(parse_snapshots(snapshots)))
    return history.read()

"""Quarantine rejected orders, reprocess them under new rules, and compact their files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from ordersieve.functions.rules import ORDER_RULES, Rule
from ordersieve.functions.times import utc_date
from ordersieve.maintenance.clean_table import QUARANTINE, CleanTable
from ordersieve.operators.dedup import deduplicate_by_key
from ordersieve.operators.validation import ValidationSplit, split, with_bad_record_flag
from ordersieve.schema import QUARANTINED_ORDER, RECEIVED_ORDER, build_schema
from ordersieve.sources.files import StagedWrite, Location
from ordersieve.sources.tables import PartitionedTable, VersionedTable
from ordersieve.sources.workspace import materialize


class CompactionError(RuntimeError):
    """Raised when the compacted table's rows do not match the original's."""


def quarantine_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the table of rejected orders written by both the batch and streaming jobs."""
    return VersionedTable(spark, path, QUARANTINED_ORDER)


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read quarantined rows from either a versioned table or a plain Parquet directory."""
    table = quarantine_table(spark, path)
    if table.live_folders():
        return table.read()
    return (
        spark.read.schema(QUARANTINED_ORDER)
        .parquet(path)
        .select(*QUARANTINED_ORDER.names)
    )


def route_orders(
    orders: DataFrame,
    valid_path: str,
    quarantine_path: str,
    rules: Sequence[Rule] = ORDER_RULES,
) -> ValidationSplit:
    """Write each order to either the valid or the quarantine table, and return both as stored."""
    spark = orders.sparkSession
    valid, rejected = split(with_bad_record_flag(orders, rules))
    return ValidationSplit(
        VersionedTable(spark, valid_path, RECEIVED_ORDER).replace(valid),
        quarantine_table(spark, quarantine_path).replace(rejected),
    )


def reprocess_quarantine(
    quarantine: VersionedTable, clean_table: CleanTable, rules: Sequence[Rule]
) -> DataFrame:
    """Revalidate quarantined rows against new `rules` and move valid ones to the clean table.

    Returns each message's `outcome`: admitted, duplicate (now valid, but its event is already in
    the clean table or has an earlier valid message) or rejected. Only rejected rows stay in
    quarantine. The clean table is written first, so a failure between the writes loses no data.
    Any job that writes to the quarantine must be stopped while this runs.
    """
    if not quarantine.live_folders():
        raise ValueError(
            f"{quarantine.root.path} is not a versioned table, so it cannot shrink"
        )
    validated = with_bad_record_flag(quarantine.read(), rules)
    valid, rejected = split(validated)
    admitted = materialize(
        deduplicate_by_key(valid).join(
            clean_table.read().select("event_id"), "event_id", "left_anti"
        )
    )
    outcome = (
        F.when(F.col("is_bad_record"), "rejected")
        .when(F.col("admitted"), "admitted")
        .otherwise("duplicate")
    )
    outcomes = materialize(
        validated.select("msg_offset", "event_id", "is_bad_record")
        .distinct()
        .join(
            admitted.select("msg_offset", F.lit(True).alias("admitted")),
            "msg_offset",
            "left",
        )
        .select("msg_offset", "event_id", outcome.alias("outcome"))
    )
    if not valid.isEmpty():
        clean_table.append(clean_table.as_rows(admitted, QUARANTINE))
        quarantine.replace(rejected)
    return outcomes


def compact_by_arrival_date(df: DataFrame, target_path: str) -> DataFrame:
    """Compact a table's small files into a copy partitioned by `arrival_date`.

    The copy is committed to `target_path` only after its rows are verified against the source,
    which is left unchanged. Returns the compacted copy.
    """
    spark = df.sparkSession
    target = Location(spark, target_path)
    if target.exists():
        raise FileExistsError(target_path)
    schema = build_schema(df.schema, arrival_date=DateType())
    with StagedWrite(target) as staging:
        compacted = PartitionedTable(spark, staging.path, schema, "arrival_date")
        compacted.append(df.withColumn("arrival_date", utc_date("arrived_at")))
        if fingerprint(compacted.read().select(*df.columns)) != fingerprint(df):
            raise CompactionError(
                f"rows were lost or doubled on the way to {target_path}"
            )
    return PartitionedTable(spark, target_path, schema, "arrival_date").read()


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """Return the row count and sum of row hashes, independent of row order and file layout."""
    # Spark's hash skips nulls, so include null flags to detect a value shifting between columns.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    count, checksum = df.agg(
        F.count("*"), F.sum(row_hash.cast("decimal(20,0)"))
    ).first()
    return count, int(checksum or 0)


def build_compaction_report(original: DataFrame, compacted: DataFrame) -> DataFrame:
    """Report compacted row statistics and before/after file counts for each arrival date."""
    arrival_date = utc_date("arrived_at").alias("arrival_date")

    def count_files(df: DataFrame, alias: str) -> DataFrame:
        files = df.select(arrival_date, F.input_file_name()).distinct()
        return files.groupBy("arrival_date").agg(F.count("*").alias(alias))

    row_stats = compacted.groupBy("arrival_date").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("event_id").alias("event_ids"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    return row_stats.join(count_files(original, "files_before"), "arrival_date").join(
        count_files(compacted, "files_after"), "arrival_date"
    )

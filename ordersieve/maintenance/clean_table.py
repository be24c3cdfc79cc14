"""The clean orders table and the daily sales aggregates kept in sync with it."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from ordersieve.functions.money import money_sum
from ordersieve.functions.times import utc_date
from ordersieve.schema import ORDER, ORDER_COLUMNS, select_fields, build_schema
from ordersieve.sources.tables import PartitionedTable
from ordersieve.sources.workspace import stored

# Values of the `origin` column, which records the source of a clean row.
ARCHIVE = "archive"
TOPIC = "topic"
QUARANTINE = "quarantine"
LATE = "late"

_DAILY_SALES_SCHEMA = build_schema(
    event_date=DateType(),
    product_category=StringType(),
    orders_count=LongType(),
    total_sales=DoubleType(),
    added_orders=LongType(),
)


class CleanTable(PartitionedTable):
    """Parquet table of clean orders, with one row per event id, partitioned by `event_date`.

    `origin` records each row's source. Input orders must already be validated and deduplicated.
    """

    def __init__(
        self, spark: SparkSession, path: str, columns: Sequence[str] = ORDER_COLUMNS
    ) -> None:
        schema = build_schema(
            select_fields(ORDER, columns), origin=StringType(), event_date=DateType()
        )
        super().__init__(spark, path, schema, "event_date")

    def rebuild(self, orders: DataFrame, origin: str = ARCHIVE) -> None:
        """Overwrite the partitions covered by `orders` and delete its events from all others."""
        rows = self.as_rows(orders, origin)
        current = self.read()
        if not current.inputFiles():
            self.replace_partitions(rows)
            return
        with stored(rows) as new:
            other_partitions = current.filter(
                ~F.col("event_date").isin(_collect_partition_dates(new))
            )
            stale_dates = _collect_partition_dates(
                other_partitions.join(new, "event_id", "left_semi")
            )
            retained = current.filter(F.col("event_date").isin(stale_dates)).join(
                new, "event_id", "anti"
            )
            empty_dates = stale_dates - _collect_partition_dates(retained)
            self.replace_partitions(new.unionByName(retained))
            self.empty_partitions(empty_dates)

    def merge(self, orders: DataFrame, origin: str = TOPIC) -> None:
        """Insert events that are not yet in the table. Existing rows are never updated."""
        self.append(self.unseen(self.as_rows(orders, origin)))

    def unseen(self, orders: DataFrame) -> DataFrame:
        """Return the orders whose event id is not in the table.

        A reused id can be in any partition, so all partitions are scanned, reading only the ids.
        The join key is unique on both sides, so there is no skew.
        """
        return orders.join(self.read().select("event_id"), "event_id", "left_anti")

    def as_rows(self, orders: DataFrame, origin: str) -> DataFrame:
        """Add `origin` and `event_date` to `orders` and select the table's columns."""
        derived_columns = {
            "origin": F.lit(origin),
            "event_date": utc_date("event_time"),
        }
        return orders.withColumns(derived_columns).select(*self.schema.names)


class DailySales:
    """Stored sales by event date and category, with incremental updates for late orders.

    A narrow ledger of processed events prevents redelivered events from being double-counted.
    """

    COLUMNS = ("event_id", "product_category", "total_amount", "event_time")

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.totals = PartitionedTable(
            spark, f"{path}/daily_sales", _DAILY_SALES_SCHEMA, "event_date"
        )
        self.ledger = CleanTable(spark, f"{path}/counted_events", self.COLUMNS)

    def rebuild(self, orders: DataFrame) -> None:
        """Fully recompute the dates covered by the archive's clean orders."""
        self.ledger.rebuild(orders)
        processed = self.ledger.read()
        old_dates = _collect_partition_dates(self.totals.read())
        self.totals.replace_partitions(_aggregate_daily_sales(processed))
        self.totals.empty_partitions(
            old_dates and old_dates - _collect_partition_dates(processed)
        )

    def restate(self, orders: DataFrame) -> None:
        """Add unprocessed events to the totals, overwriting only the affected partitions.

        The ledger is updated last, so a retry after an earlier failure finds the same new events
        and writes the same totals.
        """
        with stored(self.ledger.unseen(self.ledger.as_rows(orders, TOPIC))) as new:
            if dates := _collect_partition_dates(new):
                processed = self.ledger.read().filter(F.col("event_date").isin(dates))
                self.totals.replace_partitions(
                    _aggregate_daily_sales(processed.unionByName(new))
                )
                self.ledger.append(new)


def _collect_partition_dates(df: DataFrame) -> set[date]:
    """Collect the distinct event dates, for use as literals that enable partition pruning."""
    return {row.event_date for row in df.select("event_date").distinct().collect()}


def _aggregate_daily_sales(events: DataFrame) -> DataFrame:
    return events.groupBy("event_date", "product_category").agg(
        F.count("*").alias("orders_count"),
        money_sum("total_amount").alias("total_sales"),
        F.count_if(F.col("origin") != ARCHIVE).alias("added_orders"),
    )

"""Input tables, stored as `<table>.parquet` files or directories in a single data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, TimestampType

from ordersieve.schema import ENVELOPE, MESSAGE, ORDER_PAYLOAD, build_schema

TABLE_SCHEMAS = {
    "order_events": build_schema(ENVELOPE, ORDER_PAYLOAD),
    "order_messages": MESSAGE,
    "metric_snapshots": build_schema(
        snapshot_id=LongType(),
        monitor=StringType(),
        batch_id=LongType(),
        written_at=TimestampType(),
        body=StringType(),
    ),
    "gauge_samples": build_schema(
        monitor=StringType(),
        metric=StringType(),
        scraped_at=TimestampType(),
        reading=DoubleType(),
    ),
    "quality_rules": build_schema(
        rule_id=LongType(),
        rule_set=StringType(),
        rule_name=StringType(),
        kind=StringType(),
        field_name=StringType(),
        allowed=ArrayType(StringType()),
    ),
}


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the named table under `data_dir`."""
    return f"{data_dir.rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table using its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def has_low_scan_parallelism(df: DataFrame) -> bool:
    """Return whether `df` has so few partitions that a scan would use under half of the cores."""
    return (
        2 * df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism
    )


def repartition_if_small(df: DataFrame, partition_column: str) -> DataFrame:
    """Repartition a small input across all cores before costly work; large inputs are unchanged."""
    if has_low_scan_parallelism(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, partition_column
        )
    return df

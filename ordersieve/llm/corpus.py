"""Readers for the text tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordersieve.sources.dataset import table_path
from ordersieve.sources.files import Location

_SMALL_TABLE_BYTES_PER_CORE = 8 * 2**20


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return read_texts(spark, table_path(data_dir, "documents"), "doc_id")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw web pages: `page_id`, `url` and `html`."""
    return read_texts(spark, table_path(data_dir, "pages"), "page_id")


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the benchmark items that must not appear in training text: `item_id` and `text`."""
    return spark.read.parquet(table_path(data_dir, "benchmark"))


def read_conversation_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read chat logs, one row per turn: `conv_id`, `turn`, `role` and `text`."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def read_texts(spark: SparkSession, path: str, id_column: str) -> DataFrame:
    """Read a Parquet table, repartitioning across all cores only if it is small with few files."""
    df = spark.read.parquet(path)
    n_cores = spark.sparkContext.defaultParallelism
    has_few_files = len(df.inputFiles()) < n_cores
    if (
        has_few_files
        and Location(spark, path).size() < n_cores * _SMALL_TABLE_BYTES_PER_CORE
    ):
        return df.repartition(n_cores, id_column)
    return df

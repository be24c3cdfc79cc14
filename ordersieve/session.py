"""SparkSession creation and configuration.

Results never depend on session settings such as the time zone or ANSI mode, so the library
runs in any session. The settings here only affect performance and memory usage, and
user-configured values take precedence over the defaults.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"

# Deduplication state is too large for the heap, so RocksDB stores it on local disk. Changelog
# checkpointing uploads only each micro-batch's changes. Row count tracking is disabled because
# it costs an extra read per write.
_ROCKSDB_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

# On a local file system, the default checkpoint file manager spawns several processes per rename.
_LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}

# Parquet stores min/max statistics for this timestamp encoding, so time filters can skip files.
PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# By default, Spark launches a job to list more than 32 directories, slowing every stream trigger.
LISTING_DEFAULTS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "1024"}

# Static settings that must be set at session startup. Each reduces per-trigger overhead.
STARTUP_SETTINGS = {
    # Capturing an expression's call site takes more JVM calls than building the expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Generated code is cached per class loader, and each isolated session clone has its own.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Number of active `defaults` contexts using each (session, config key) pair.
_default_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_default_ref_counts_lock = Lock()


def build_session(
    app_name: str = "ordersieve", master: str | None = None
) -> SparkSession:
    """Get or create a UTC session, using spark-submit's master unless `master` is given."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.sql.session.timeZone", "UTC"
    )
    if master:
        builder = builder.master(master)
    spark = builder.config(map=STARTUP_SETTINGS).getOrCreate()
    _set_if_unset(spark, LISTING_DEFAULTS)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalesces small ones."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_streaming_defaults(
    spark: SparkSession, checkpoint_scheme: str
) -> dict[str, str]:
    """Return streaming query defaults. Most are fixed by the checkpoint on the first run."""
    cores = spark.sparkContext.defaultParallelism
    state_partitions = (
        cores if is_local(spark) else max(cores, get_shuffle_partitions(spark))
    )
    return {
        "spark.sql.shuffle.partitions": str(state_partitions),
        **_ROCKSDB_STATE_STORE_SETTINGS,
        **PARQUET_DEFAULTS,
        **(_LOCAL_CHECKPOINT_SETTINGS if checkpoint_scheme == "file" else {}),
    }


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any `settings` that are not already set on the session.

    Settings are reference-counted across threads and unset when the last context using them exits.
    """
    with _default_ref_counts_lock:
        applied_keys = _set_if_unset(spark, settings)
        tracked_keys = [
            key
            for key in settings
            if key in applied_keys or (spark, key) in _default_ref_counts
        ]
        _default_ref_counts.update((spark, key) for key in tracked_keys)
    try:
        yield
    finally:
        with _default_ref_counts_lock:
            for key in tracked_keys:
                _default_ref_counts[spark, key] -= 1
                if not _default_ref_counts[spark, key]:
                    del _default_ref_counts[spark, key]
                    spark.conf.unset(key)


def _set_if_unset(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys

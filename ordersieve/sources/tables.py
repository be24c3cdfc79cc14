"""Plain Parquet output tables whose writes can be safely retried after a failure."""

import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from ordersieve.schema import build_schema
from ordersieve.session import LISTING_DEFAULTS, PARQUET_DEFAULTS, defaults
from ordersieve.sources.files import StagedWrite, Location

_VERSION_FOLDER = re.compile(r"(commit|snapshot)=(\d+)(?:-batch(-?\d+))?")
_VERSION_COLUMN = "_version"

# Retain recently superseded snapshots for retries and in-flight readers.
_RETAINED_SNAPSHOTS = 3


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer prunes from any plan that uses it."""
    return (
        spark.range(1)
        .select(F.lit(None).cast(schema).alias("row"))
        .select("row.*")
        .limit(0)
    )


def write_parquet(
    df: DataFrame, target: Location, options: Mapping[str, str] | None = None
) -> None:
    """Write `df` as Parquet to `target`, which must not already exist."""
    with defaults(df.sparkSession, PARQUET_DEFAULTS):
        df.write.options(**(options or {})).parquet(target.path)


class PartitionedTable:
    """A Parquet table partitioned by the `partition` column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, partition: str
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition = partition
        partition_cols = {
            name.split("=")[0] for name in Location(spark, path).names() if "=" in name
        }
        if partition_cols - {partition}:
            raise ValueError(
                f"{path} holds a table that is not laid out by {partition}"
            )

    def read(self) -> DataFrame:
        if not Location(self.spark, self.path).exists():
            return create_empty_df(self.spark, self.schema)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def append(self, df: DataFrame) -> None:
        self._write(df, "append")

    def replace_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in `df`."""
        self._write(df, "overwrite")

    def empty_partitions(self, values: Iterable[date | int]) -> None:
        """Overwrite the partitions for `values` with empty ones."""
        empty_df = create_empty_df(self.spark, self.schema).drop(self.partition)
        for value in values:
            empty_df.write.mode("overwrite").parquet(
                f"{self.path}/{self.partition}={value}"
            )

    def _write(self, df: DataFrame, mode: str) -> None:
        # Rebalance to write one file per small partition and split large ones across tasks.
        rebalanced_df = df.select(*self.schema.names).hint("rebalance", self.partition)
        writer = rebalanced_df.write.mode(mode).option(
            "partitionOverwriteMode", "dynamic"
        )
        with defaults(df.sparkSession, PARQUET_DEFAULTS):
            writer.partitionBy(self.partition).parquet(self.path)


class _Version(NamedTuple):
    number: int
    kind: str
    batch: int | None

    @property
    def folder(self) -> str:
        return f"{self.kind}={self.number}" + (
            "" if self.batch is None else f"-batch{self.batch}"
        )

    def is_before(self, batch: int | None) -> bool:
        return batch is None or self.batch is None or self.batch < batch


class VersionedTable:
    """A single-writer Parquet table that commits each write atomically as a version folder.

    `commit=N` appends rows and `snapshot=N` supersedes all earlier versions. Streaming jobs pass
    their increasing `batch` number, which is recorded in the folder name. This makes writes
    idempotent: a batch that is already committed is not added again.

    The writer lists the folders once and stores its ID in a marker file. It reuses the cached
    listing while the marker holds that ID, so write cost does not grow with the table's history.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.schema = schema
        self.root = Location(spark, path)
        self._written: dict[_Version, StagedWrite] = {}
        self._known: list[_Version] | None = None
        self._mark = uuid.uuid4().hex
        self._mark_file = self.root / "_writer.json"

    def append(
        self,
        df: DataFrame,
        batch: int | None = None,
        hold: Callable[[], None] | None = None,
    ) -> DataFrame:
        """Append `df` to the table and return the stored rows.

        `hold` is a pre-commit hook that runs after staging. If it raises, the commit is aborted.
        """
        return self._publish(df, "commit", batch, hold)

    def replace(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Overwrite the table with a snapshot of `df` and return the stored rows."""
        stored_df = self._publish(df, "snapshot", batch)
        snapshots = sorted(
            version for version in self._written if version.kind == "snapshot"
        )
        if len(snapshots) >= _RETAINED_SNAPSHOTS:
            self._retire(lambda version: version < snapshots[-_RETAINED_SNAPSHOTS])
        return stored_df

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table, optionally as of the start of batch `before`."""
        return self.read_folders(self.live_folders(before))

    def read_batch(self, batch: int) -> DataFrame:
        """Read the rows written by `batch`."""
        (version,) = [version for version in self._versions() if version.batch == batch]
        return self.read_folders([(self.root / version.folder).path])

    def stream(self) -> DataFrame:
        """Read an append-only table as a stream of complete commits."""
        self.root.make_folder()
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.root.path)

    def forget_before(self, batch: int) -> None:
        """Delete the consumed versions before `batch` from a table used as a queue."""
        self._retire(lambda version: version.is_before(batch))

    def next_version(self) -> int:
        """Return the version number of the next write."""
        return _next_version_number(self._versions())

    def live_folders(self, before: int | None = None) -> list[str]:
        """Return the folders that `read` scans: the latest snapshot and all later commits."""
        versions = list(
            takewhile(lambda version: version.is_before(before), self._versions())
        )
        snapshot_indices = [
            i for i, version in enumerate(versions) if version.kind == "snapshot"
        ]
        return [
            (self.root / v.folder).path
            for v in versions[max(snapshot_indices, default=0) :]
        ]

    def read_folders(self, folders: Sequence[str]) -> DataFrame:
        """Read the given version folders."""
        if not folders:
            return create_empty_df(self.spark, self.schema)
        with defaults(self.spark, LISTING_DEFAULTS):
            return self.spark.read.schema(self.schema).parquet(*folders)

    def _is_writer(self) -> bool:
        return self._known is not None and self._mark_file.read_json() == self._mark

    def _versions(self) -> list[_Version]:
        cached_versions = self._known
        if cached_versions is not None and self._is_writer():
            return cached_versions
        matches = filter(None, map(_VERSION_FOLDER.fullmatch, self.root.names()))
        return sorted(
            _Version(int(m[2]), m[1], int(m[3]) if m[3] else None) for m in matches
        )

    def _publish(
        self,
        df: DataFrame,
        kind: str,
        batch: int | None,
        hold: Callable[[], None] | None = None,
    ) -> DataFrame:
        versions = self._versions()
        if not self._is_writer():
            self._mark_file.write_json(self._mark)
        self._known = versions
        existing = [
            version
            for version in versions
            if batch is not None and version.batch == batch
        ]
        version = (
            existing[0]
            if existing
            else _Version(_next_version_number(versions), kind, batch)
        )
        target = self.root / version.folder
        staged_write = StagedWrite(target)
        # Write even on a retry: Spark commits a micro-batch's state as its rows are consumed.
        with staged_write as staging_dir:
            write_parquet(df.select(*self.schema.names), staging_dir)
            if hold:
                hold()
            # Invalidate the cache: if the rename fails, only a listing shows if the folder exists.
            versions, self._known = self._known, None
        if staged_write.published:
            self._written[version] = staged_write
        self._known = versions if existing else [*versions, version]
        return self.read_folders([target.path])

    def _retire(self, is_obsolete: Callable[[_Version], bool]) -> None:
        """Delete obsolete versions, but only those written by this instance."""
        for version in filter(is_obsolete, list(self._written)):
            self._written.pop(version).remove()
            self._known = self._known and [v for v in self._known if v != version]


def _next_version_number(versions: Sequence[_Version]) -> int:
    return versions[-1].number + 1 if versions else 0


class KeyedTable:
    """A merge-on-read table with one row per key, where upsert cost scales with upsert size.

    An upsert writes only the changed rows, and `read` deduplicates by key, keeping the latest row
    or, if `precedence` is given, the row with its highest value. Every `compact_after` upserts,
    the table is compacted into a new snapshot if the deltas have reached the size of the last
    one. This bounds write amplification to a constant factor.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        precedence: Column | None = None,
        compact_after: int = 64,
    ) -> None:
        self.schema = schema
        self.keys = list(keys)
        self.precedence = F.col(_VERSION_COLUMN) if precedence is None else precedence
        self.compact_after = compact_after
        self._changes = VersionedTable(
            spark, path, build_schema(schema, **{_VERSION_COLUMN: LongType()})
        )

    def upsert(self, df: DataFrame, batch: int | None = None) -> DataFrame:
        """Upsert `df`, whose keys must be unique, and return its rows as stored."""
        version = self._changes.next_version()
        version_col = F.lit(version).cast("long").alias(_VERSION_COLUMN)
        updates_df = df.select(*self.schema.names, version_col)
        if not self._is_compaction_due(self._changes.live_folders(before=batch)):
            stored_df = self._changes.append(updates_df, batch)
        else:
            combined_df = updates_df.unionByName(self._changes.read(before=batch))
            stored_df = self._changes.replace(self.best(combined_df), batch)
            stored_df = stored_df.filter(F.col(_VERSION_COLUMN) == version)
        return stored_df.drop(_VERSION_COLUMN)

    def read(
        self,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read one row per key, optionally as of the start of batch `before`.

        `narrow` filters the stored rows before the shuffle. If it keeps a stale row for a key,
        it must also keep that key's current row.
        """
        folders = self._changes.live_folders(before)
        df = self._changes.read_folders(folders)
        if narrow:
            df = narrow(df)
        # Keys are unique within a folder, so a freshly compacted table needs no shuffle.
        return (self.best(df) if len(folders) > 1 else df).select(*self.schema.names)

    def best(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key, keeping the row with the highest precedence."""
        values = F.struct(*[name for name in df.columns if name not in self.keys])
        deduped_df = df.groupBy(*self.keys).agg(
            F.max_by(values, self.precedence).alias("row")
        )
        return deduped_df.select(*self.keys, "row.*")

    def _is_compaction_due(self, folders: Sequence[str]) -> bool:
        if not folders or len(folders) % self.compact_after:
            return False
        if not folders[0].rpartition("/")[2].startswith("snapshot"):
            return True
        snapshot_size, *delta_sizes = (
            Location(self._changes.spark, path).size() for path in folders
        )
        return sum(delta_sizes) >= snapshot_size

"""Build a Merkle tree per file and replica, and compare the trees top-down to find mismatches.

The leaves are a file's entries. A level-1 node hashes, in order, the entries that start in one
offset range, and each higher node hashes a fixed number of adjacent ranges. The tree structure
depends only on offsets, so corruption changes only the ancestors of the affected leaves, and
matching roots verify a whole file with one comparison.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm.warc.records import hash_records
from ordersieve.operators.skew import with_group_aggregates
from ordersieve.sources.files import Location
from ordersieve.sources.workspace import materialize, create_workspace

# Bytes covered by a node at each intermediate level: 64 kB, 4 MB and 256 MB.
RANGE_BYTES = (2**16, 2**22, 2**28)

_MANIFEST_FILE = "forest.json"
_RECORD_METADATA_COLUMNS = ("length", "record_id", "target_uri")


@dataclass(frozen=True)
class MerkleForest:
    """Merkle trees for all files in a set of replicas, stored in `path` as one table per level.

    Every level has the columns `replica`, `file`, `offset` (the node's start) and `hash`.
    """

    spark: SparkSession
    path: str
    replicas: Sequence[str]
    range_bytes: Sequence[int]

    @classmethod
    def build(
        cls,
        spark: SparkSession,
        replicas: Mapping[str, str],
        range_bytes: Sequence[int] = RANGE_BYTES,
        path: str | None = None,
    ) -> Self:
        """Scan each replica's directory once and write the trees to a new `path`."""
        if not replicas or any(
            parent % child for child, parent in pairwise(range_bytes)
        ):
            raise ValueError(
                "need replicas, and ranges that are each a multiple of the one before"
            )
        forest = cls(
            spark,
            path or create_workspace(spark, "merkle"),
            sorted(replicas),
            range_bytes,
        )
        nodes = materialize(hash_records(spark, replicas), forest._level_path(0))
        for level in range(1, forest.height + 1):
            children = F.sort_array(F.collect_list(F.struct("offset", "hash")))
            serialized = F.transform(
                children,
                lambda child: F.concat_ws(":", child["offset"], F.hex(child["hash"])),
            )
            parents = nodes.groupBy(
                "replica", "file", forest._start_of(level).alias("offset")
            ).agg(
                F.unhex(F.sha2(F.concat_ws(",", F.lit(level), serialized), 256)).alias(
                    "hash"
                )
            )
            nodes = materialize(parents, forest._level_path(level))
        (Location(spark, forest.path) / _MANIFEST_FILE).write_json(
            [forest.replicas, range_bytes]
        )
        return forest

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the forest written to `path` by a completed `build`."""
        return cls(spark, path, *(Location(spark, path) / _MANIFEST_FILE).read_json())

    @property
    def height(self) -> int:
        """The root level. Leaves are at level 0."""
        return len(self.range_bytes) + 1

    def level(self, level: int) -> DataFrame:
        return self.spark.read.parquet(self._level_path(level))

    def suspect_entries(self) -> DataFrame:
        """Return the leaves under the level-1 nodes that differ between replicas.

        Starting from the roots, only the children of mismatched nodes are compared. Those nodes
        are materialized first, so Spark knows their size and can broadcast a small set.
        """
        nodes = self.level(self.height)
        for level in range(self.height, 0, -1):
            agree = (F.count("*") == len(self.replicas)) & (
                F.min("hash") == F.max("hash")
            )
            grouped = nodes.groupBy("file", F.col("offset").alias("parent"))
            mismatched = materialize(
                grouped.agg(agree.alias("agree")).filter(~F.col("agree"))
            )
            children = self.level(level - 1).withColumn("parent", self._start_of(level))
            nodes = children.join(mismatched, ["file", "parent"], "left_semi").drop(
                "parent"
            )
        return nodes

    def audit(self) -> DataFrame:
        """Return a row for each offset where a replica differs from the others, if any.

        At each offset, the intact entry found in the most replicas is the reference. `finding` is

        - `damaged` if the entry is not intact,
        - `shifted` if every replica has the entry, but at different offsets,
        - `outvoted` or `disputed` if another entry has more or equally many votes, respectively,
        - `missing` if the replica has no entry, or a shifted one, in place of the reference.

        `repair_from` names a replica with the reference entry, unless the vote is tied. The
        reference is also the fallback for `length`, `record_id` and `target_uri`. Corruption
        common to all replicas causes no root mismatch; check `intact` at level 0 to detect it.
        """
        in_all = (F.size(F.collect_set("replica")) == len(self.replicas)).alias(
            "in_all"
        )
        suspects = materialize(self.suspect_entries())
        entry = F.struct(
            "replica", "hash", "intact", "in_all", *_RECORD_METADATA_COLUMNS
        )
        entries_by_offset = (
            with_group_aggregates(suspects, ["file", "hash"], [in_all], "offset")
            .groupBy("file", "offset")
            .agg(F.collect_list(entry).alias("held"))
        )
        return _compare_replicas(entries_by_offset, self.replicas)

    def _start_of(self, level: int) -> Column:
        """Return the start offset of the node at `level` that covers `offset`."""
        if level == self.height:
            return F.lit(0).cast("long")
        return F.col("offset") - F.col("offset") % self.range_bytes[level - 1]

    def _level_path(self, level: int) -> str:
        return f"{self.path}/level-{level}"


def _compare_replicas(
    entries_by_offset: DataFrame, replicas: Sequence[str]
) -> DataFrame:
    """Classify mismatches by replica and offset. `held` has at most one entry per replica."""

    def votes(entry: Column) -> Column:
        return F.size(F.filter("held", lambda other: other["hash"] == entry["hash"]))

    ref, own = F.col("good"), F.col("own")
    candidates = F.filter("held", lambda entry: entry["intact"] & ~entry["in_all"])
    by_votes = F.transform(
        candidates, lambda entry: F.struct(-votes(entry), entry.alias("entry"))
    )
    tied = F.exists(
        candidates, lambda x: (votes(x) == votes(ref)) & (x["hash"] != ref["hash"])
    )
    finding = (
        F.when(votes(own) == len(replicas), None)
        .when(~own["intact"], "damaged")
        .when(ref.isNull(), F.when(own["in_all"], "shifted"))
        .when(own.isNull() | own["in_all"], "missing")
        .when(votes(own) < votes(ref), "outvoted")
        .when(tied, "disputed")
    )
    replica_entries = F.filter(
        "held", lambda entry: entry["replica"] == F.col("replica")
    )
    return (
        entries_by_offset.withColumn("good", F.array_min(by_votes)["entry"])
        .withColumn("replica", F.explode(F.lit(list(replicas))))
        .withColumn("own", F.get(replica_entries, 0))
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
        .withColumn("own", F.when(F.col("finding") != "missing", own))
        .select(
            "replica",
            "file",
            "offset",
            *[
                F.coalesce(own[name], ref[name]).alias(name)
                for name in _RECORD_METADATA_COLUMNS
            ],
            "finding",
            F.when(~tied, ref["replica"]).alias("repair_from"),
        )
    )

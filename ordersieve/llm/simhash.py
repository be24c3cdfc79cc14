"""Near-duplicate clustering with SimHash (Charikar 2002; Manku et al. 2007).

Fingerprints are deduplicated first, so a group of exact duplicates costs the same as one document.
Distinct fingerprints are bucketed by subsets of their bits and compared within each bucket by
`bit_slices`, which finds every pair within the Hamming radius. Only fingerprints and IDs are
shuffled, and each step is materialized in the shared directory.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from ordersieve.llm.batches import find_run_boundaries, make_batched_text_udf
from ordersieve.llm.bit_slices import BITS, to_bit_matrix, find_near_pairs
from ordersieve.llm.columns import text_of, unique_column_name
from ordersieve.llm.workers import ship_package
from ordersieve.operators.components import connected_components
from ordersieve.operators.skew import join_salted, with_group_aggregates
from ordersieve.sources.workspace import materialize

_SEED = 42
_BATCH_BYTES = 4 * 2**20
_SHINGLES_PER_STEP = 2**15


@dataclass(frozen=True)
class SimHash:
    """Cluster documents by linking fingerprints whose Hamming distance is at most `radius`.

    Buckets with more than `max_bucket` fingerprints are split further, which bounds the work per
    task without changing the result.
    """

    shingle_words: int = 3
    radius: int = 2
    max_bucket: int = 4096

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or self.max_bucket < 2 ** (self.radius + 2)
        ):
            raise ValueError(
                "need shingle_words >= 1, radius >= 0, max_bucket >= 2**(radius + 2)"
            )

    def classes(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return each row's `doc_id`, `fingerprint` and `component_id` (its cluster's smallest ID).

        The 64-bit fingerprint is returned as a signed long. Text without words has fingerprint zero
        and is clustered as usual. Rows with a null ID are clustered but never supply the cluster ID.
        """
        fingerprints = self._fingerprints(docs, F.col(id_column), text)
        representatives = self._leaders(fingerprints).select("fingerprint", "leader")
        return join_salted(
            fingerprints, representatives, ["fingerprint"], "rank"
        ).select(
            F.col("rank").alias("doc_id"),
            "fingerprint",
            F.col("leader").alias("component_id"),
        )

    def deduplicate(
        self, docs: DataFrame, id_column: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return exactly one unchanged row per cluster: the one with the smallest ID.

        Null IDs sort last, ties are broken by text hash, and only one copy of a duplicate row is kept.
        """
        rank = F.struct(
            F.isnull(id_column).alias("no_id"),
            F.col(id_column).alias("id"),
            F.xxhash64(text_of(text)).alias("text_hash"),
        )
        join_key = unique_column_name("rank")
        row_num_column = unique_column_name("copy")
        representatives = self._leaders(self._fingerprints(docs, rank, text))
        keys_to_keep = representatives.filter("rank = leader").select(
            _rank_to_join_key(F.col("rank")).alias(join_key)
        )
        # Spark applies the window group limit before the shuffle, and the join reuses that shuffle.
        return (
            docs.withColumn(join_key, _rank_to_join_key(rank))
            .withColumn(
                row_num_column,
                F.row_number().over(Window.partitionBy(join_key).orderBy(join_key)),
            )
            .filter(F.col(row_num_column) == 1)
            .join(keys_to_keep, join_key, "left_semi")
            .drop(join_key, row_num_column)
        )

    def fingerprint(self, text: bytes) -> int:
        """Compute the SimHash: each bit is set if over half of the shingles' XXH64 hashes set it.

        Only ASCII letters are lowercased. Text shorter than a shingle is treated as one shingle.
        """
        words = text.lower().split()
        shingle_size = min(self.shingle_words, len(words))
        shingles = map(
            b" ".join, zip(*[words[offset:] for offset in range(shingle_size)])
        )
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_SEED)), np.uint64)
        bit_counts = np.zeros(BITS, np.int64)
        for start in range(0, len(hashes), _SHINGLES_PER_STEP):
            bit_counts += to_bit_matrix(hashes[start : start + _SHINGLES_PER_STEP]).sum(
                0, np.uint16
            )
        return (
            np.packbits(2 * bit_counts > len(hashes), bitorder="little")
            .view(np.int64)
            .item()
        )

    def links(self, fingerprints: DataFrame) -> DataFrame:
        """Return edges (`low`, `high`) that connect distinct `fingerprint` values into clusters.

        Within a bucket, each fingerprint gets one edge to a representative instead of one per
        matching pair, which yields the same connected components.
        """

        @F.arrow_udf("array<long>")
        def refine_masks(fixed_masks: pa.Array) -> pa.Array:
            encoded = fixed_masks.dictionary_encode()
            masks = map(self._narrower_masks, encoded.dictionary.to_pylist())
            return pa.array(masks, pa.list_(pa.int64())).take(encoded.indices)

        ship_package(fingerprints.sparkSession)
        bucketed = _assign_buckets(fingerprints, F.lit(self._narrower_masks(0)))
        finalized_dfs = []
        while True:
            bucket_sizes = bucketed.groupBy("bucket").count()
            oversized_buckets = materialize(
                bucket_sizes.filter(F.col("count") > self.max_bucket)
            )
            if oversized_buckets.isEmpty():
                break
            finalized_dfs.append(
                bucketed.join(oversized_buckets, "bucket", "left_anti")
            )
            to_rebucket = materialize(
                bucketed.join(oversized_buckets, "bucket", "left_semi").distinct()
            )
            bucketed = _assign_buckets(to_rebucket, refine_masks("fixed"))
        return (
            reduce(DataFrame.unionByName, finalized_dfs, bucketed)
            .select("bucket", "fingerprint")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
            .mapInArrow(partial(_link_buckets, self.radius), "low long, high long")
        )

    def _fingerprints(self, docs: DataFrame, rank: Column, text: str) -> DataFrame:
        def fingerprint_batch(texts: pa.Array) -> pa.Array:
            encoded = texts.cast(pa.large_binary()).to_pylist()
            return pa.array(map(self.fingerprint, encoded), pa.int64())

        ship_package(docs.sparkSession)
        fingerprint = make_batched_text_udf(fingerprint_batch, "long", _BATCH_BYTES)(
            text_of(text)
        )
        return materialize(
            docs.select(rank.alias("rank"), fingerprint.alias("fingerprint"))
        )

    def _leaders(self, fingerprints: DataFrame) -> DataFrame:
        """Return each `fingerprint` with its minimum `rank` and its cluster's minimum as `leader`."""
        distinct = materialize(
            fingerprints.groupBy("fingerprint").agg(F.min("rank").alias("rank"))
        )
        components = connected_components(self.links(distinct), "low", "high")
        clustered = distinct.join(
            components, F.col("fingerprint") == F.col("node"), "left"
        ).select(
            "fingerprint",
            "rank",
            F.coalesce("component", "fingerprint").alias("component"),
        )
        min_rank = F.min("rank").alias("leader")
        return with_group_aggregates(
            clustered, ["component"], [min_rank], "fingerprint"
        )

    def _narrower_masks(self, fixed_mask: int) -> list[int]:
        """Return masks extending `fixed_mask` so that each linked pair agrees on at least one.

        The remaining bits are split round-robin into `radius + 2` blocks. Linked fingerprints
        differ in at most `radius` blocks, so they agree on at least two.
        """
        bits = (1 << np.arange(BITS, dtype=np.int64)).tolist()
        free_bits = [bit for bit in bits if not bit & fixed_mask]
        blocks = [
            sum(free_bits[offset :: self.radius + 2])
            for offset in range(self.radius + 2)
        ]
        return [
            fixed_mask | block_a | block_b
            for block_a, block_b in combinations(blocks, 2)
        ]


def _rank_to_join_key(rank: Column) -> Column:
    """Build a string join key, as Spark would cast a struct to its stored schema and reshuffle."""
    return F.concat_ws(":", rank["text_hash"], rank["id"].cast("string"))


def _assign_buckets(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """Explode each fingerprint into one `bucket` per mask (`fixed`), keyed by its masked bits."""
    exploded = fingerprints.select(
        "fingerprint", F.explode(masks.cast("array<long>")).alias("fixed")
    )
    masked_bits = F.col("fingerprint").bitwiseAND(F.col("fixed"))
    return exploded.withColumn("bucket", F.xxhash64("fixed", masked_bits))


def _link_buckets(
    radius: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for buckets, fingerprints in _iter_complete_buckets(batches):
        roots = np.arange(len(buckets))
        for left, right in find_near_pairs(
            fingerprints.view(np.uint64), buckets, radius
        ):
            roots = _union_components(roots, left, right)
        non_roots = np.flatnonzero(roots != np.arange(len(roots)))
        yield pa.record_batch(
            {"low": fingerprints[roots[non_roots]], "high": fingerprints[non_roots]}
        )


def _iter_complete_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Yield the sorted rows in chunks aligned to bucket boundaries."""
    pending = np.empty((2, 0), np.int64)
    for batch in filter(len, batches):
        rows = np.hstack([pending, [column.to_numpy() for column in batch.columns]])
        complete, pending = np.hsplit(rows, [find_run_boundaries(rows[0])[-2]])
        yield complete
    yield pending


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Union `left` and `right` pairwise, and map each index to the smallest in its component."""
    while (roots[left] != roots[right]).any():
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots

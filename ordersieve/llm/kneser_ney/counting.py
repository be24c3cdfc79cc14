"""Count all n-grams in a corpus, without pruning or collecting them to the driver.

Each stage pre-aggregates its counts, and Spark shuffles the partial sums by shard. The task for a
shard merges them, writes the shard file, and emits the inputs for the next lower order: a count of
one for each n-gram's suffix, and the n-gram's own count for its context. Partial sums are shuffled
as compressed blocks, which take about four bytes per n-gram versus over twenty as individual rows.
"""

import json
from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordersieve.llm.batches import (
    split_by_byte_size,
    lengths_to_offsets,
    find_run_boundaries,
)
from ordersieve.llm.kneser_ney.hash_arrays import (
    hash_columns,
    argsort_hashes,
    radix_argsort,
    write_shard,
)
from ordersieve.llm.kneser_ney.ngrams import (
    BATCH_BYTES,
    ModelLayout,
    TokenBatch,
    pivot_row,
)
from ordersieve.llm.workers import publish_file
from ordersieve.session import defaults

_BLOCK_SCHEMA = pa.schema(
    {"shard": pa.int32(), "size": pa.int64(), "block": pa.binary()}
)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SUMMARY_FIELDS = ("distinct", "total", "n1", "n2", "n3", "n4")


def count_ngrams(texts: DataFrame, layout: ModelLayout) -> dict[int, Row]:
    """Count the n-grams in a single-column text DataFrame and write the tables of `layout`.

    Returns a summary per n-gram length, where 0 is the vocabulary: the number of `distinct`
    entries, their `total` count, and the counts of counts `n1` to `n4`.
    """
    block_schema = from_arrow_schema(_BLOCK_SCHEMA)
    word_blocks = texts.mapInArrow(partial(_count_words, layout), block_schema)
    _run_step(_write_shards(word_blocks, layout, 0))
    ngram_blocks = texts.mapInArrow(
        partial(_count_highest_order_ngrams, layout), block_schema
    )
    for length in range(layout.order, 0, -1):
        ngram_blocks = _write_shards(ngram_blocks, layout, length)
    _run_step(ngram_blocks)

    summary_schema = ", ".join(
        f"`{name}` long" for name in ("length", *_SUMMARY_FIELDS)
    )
    summaries = texts.sparkSession.read.schema(summary_schema).json(
        f"{unquote(layout.uri)}/summaries"
    )
    sums = summaries.groupBy("length").agg(
        *[F.sum(name).alias(name) for name in _SUMMARY_FIELDS]
    )
    return {row["length"]: row for row in sums.collect()}


def _run_step(df: DataFrame) -> None:
    """Execute `df` for its side effects and clean up its shuffle files, which are model-sized."""
    with defaults(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        df.write.format("noop").mode("append").save()


def _write_shards(blocks: DataFrame, layout: ModelLayout, length: int) -> DataFrame:
    """Write all shards of a table, including empty ones, and return the lower-order blocks."""

    def reduce_shard(key: tuple[pa.Scalar, ...], shard_blocks: pa.Table) -> pa.Table:
        shard, n_keys = key[0].as_py(), max(length, 1)
        columns = _deserialize_blocks(
            shard_blocks, length, n_keys + layout.width(length)
        )
        if not length:
            _write_word_shard(layout, shard, *columns)
            return _BLOCK_SCHEMA.empty_table()
        ngrams, hashes, values = _sum_by_ngram(columns[:n_keys], columns[n_keys:])
        _write_shard_with_summary(layout, length, shard, hashes, values, values[0])
        return pa.Table.from_batches(
            _build_lower_order_blocks(layout, ngrams, values[0]), _BLOCK_SCHEMA
        )

    shard_ids = blocks.sparkSession.range(layout.shards, numPartitions=1)
    all_shards = shard_ids.select(F.col("id").cast("int").alias("shard"))
    padded = blocks.unionByName(all_shards, allowMissingColumns=True)
    partitioned_by_shard = padded.repartitionById(layout.shards, "shard")
    return partitioned_by_shard.groupBy("shard").applyInArrow(
        reduce_shard, blocks.schema
    )


def _tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[TokenBatch]:
    for batch in batches:
        yield from map(TokenBatch, split_by_byte_size(batch.column(0), BATCH_BYTES))


def _count_words(
    layout: ModelLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tokens in _tokenize(batches):
        columns = np.stack(
            [tokens.word_hashes.view(np.int64), np.bincount(tokens.codes)]
        )
        shards = layout.home_of(tokens.word_hashes)
        sort_order = radix_argsort(shards, tokens.word_hashes & 0xFFFFFFFF)
        yield _serialize_blocks(shards[sort_order], columns.take(sort_order, axis=1), 0)


def _write_word_shard(
    layout: ModelLayout, shard: int, word_hashes: np.ndarray, counts: np.ndarray
) -> None:
    hashes, inverse_indices = np.unique(
        word_hashes.view(np.uint64), return_inverse=True
    )
    totals = np.zeros(len(hashes), np.int64)
    np.add.at(totals, inverse_indices, counts)
    ranks = np.argsort(-totals, kind="stable").argsort()
    _write_shard_with_summary(
        layout,
        0,
        shard,
        hashes,
        np.stack([ranks * layout.shards + shard, totals]),
        totals,
    )


def _count_highest_order_ngrams(
    layout: ModelLayout, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for tokens in _tokenize(batches):
        word_ids, _ = layout.words(tokens.word_hashes)
        for codes in tokens.ngrams(layout.order):
            yield _build_shuffle_blocks(
                layout, word_ids[codes], np.ones((1, codes.shape[1]), np.int64)
            )


def _build_lower_order_blocks(
    layout: ModelLayout, ngrams: np.ndarray, counts: np.ndarray
) -> list[pa.RecordBatch]:
    """Build blocks of continuation counts for suffixes and successor counts for contexts."""
    if len(ngrams) == 1:
        return []
    context_stats = np.stack([counts, counts == 1, counts == 2, counts > 2])
    return [
        _build_shuffle_blocks(layout, ngrams[1:], np.minimum(counts, 1)[None]),
        _build_shuffle_blocks(layout, ngrams[:-1], context_stats, first_statistic=1),
    ]


def _write_shard_with_summary(
    layout: ModelLayout,
    length: int,
    shard: int,
    hashes: np.ndarray,
    values: np.ndarray,
    counts: np.ndarray,
) -> None:
    write_shard(layout.table(length), shard, hashes, values)
    stats = [
        np.count_nonzero(counts),
        counts.sum(),
        *[(counts == n).sum() for n in range(1, 5)],
    ]
    summary = {"length": length, **dict(zip(_SUMMARY_FIELDS, map(int, stats)))}
    publish_file(
        f"{layout.uri}/summaries/{length}-{shard}.json", json.dumps(summary).encode()
    )


def _sum_by_ngram(
    ngrams: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-grams, their hashes and their summed values, sorted by hash."""
    hashes = hash_columns(ngrams)
    first_indices, sums = _sum_by_hash(hashes, values, argsort_hashes(hashes))
    return ngrams.take(first_indices, axis=1), hashes.take(first_indices), sums


def _sum_by_hash(
    hashes: np.ndarray, values: np.ndarray, sort_order: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index and summed values of each run of equal hashes in `sort_order`."""
    run_starts = find_run_boundaries(hashes.take(sort_order))[:-1]
    sums = np.stack(
        [np.add.reduceat(row.take(sort_order), run_starts) for row in values]
    )
    return sort_order.take(run_starts), sums


def _build_shuffle_blocks(
    layout: ModelLayout,
    ngrams: np.ndarray,
    values: np.ndarray,
    first_statistic: int = 0,
) -> pa.RecordBatch:
    """Build blocks that add `values` to the n-gram statistics, starting at `first_statistic`.

    A single sort both orders the data for serialization and groups identical n-grams.
    """
    length, hashes = len(ngrams), hash_columns(ngrams)
    shards = layout.shard_of(ngrams, hashes)
    pivot = pivot_row(length)
    first_indices, sums = _sum_by_hash(
        hashes, values, radix_argsort(shards, *ngrams[pivot:], *ngrams[:pivot])
    )
    columns = np.zeros((length + layout.width(length), len(first_indices)), np.int64)
    columns[:length] = ngrams.take(first_indices, axis=1)
    columns[length + first_statistic :][: len(sums)] = sums
    return _serialize_blocks(shards.take(first_indices), columns, length)


def _serialize_blocks(
    shards: np.ndarray, columns: np.ndarray, length: int
) -> pa.RecordBatch:
    """Serialize columns sorted by shard and pivot word into one compressed block per shard.

    The pivot word is delta-encoded. Each byte plane of each column is compressed separately,
    because most planes are almost entirely zero.
    """
    pivot = pivot_row(length)
    offsets = find_run_boundaries(shards)
    compressor = zstandard.ZstdCompressor(level=1)
    blocks = []
    for start, stop in pairwise(offsets):
        block_data = columns[:, start:stop].astype(np.uint64)
        block_data[pivot, 1:] = np.diff(block_data[pivot])
        downcast = block_data.astype(np.min_scalar_type(block_data.max()))
        planes = (
            downcast.view(np.uint8)
            .reshape(*block_data.shape, -1)
            .transpose(0, 2, 1)
            .copy()
        )
        stream = compressor.compressobj(planes.size)
        chunks = []
        for plane in planes.reshape(-1, stop - start):
            chunks += stream.compress(plane), stream.flush(
                zstandard.COMPRESSOBJ_FLUSH_BLOCK
            )
        blocks.append(b"".join(chunks) + stream.flush())
    return pa.record_batch(
        [shards[offsets[:-1]], np.diff(offsets), blocks], _BLOCK_SCHEMA
    )


def _deserialize_blocks(blocks: pa.Table, length: int, width: int) -> np.ndarray:
    """Decompress all blocks and concatenate them into `width` columns."""
    blocks = blocks.drop_null()
    offsets = lengths_to_offsets(blocks["size"].to_numpy())
    columns = np.empty((width, offsets[-1]), np.uint64)
    decompressor = zstandard.ZstdDecompressor()
    for (start, stop), block in zip(pairwise(offsets), blocks["block"].to_pylist()):
        planes = np.frombuffer(decompressor.decompress(block), np.uint8)
        value_bytes = planes.reshape(width, -1, stop - start).transpose(0, 2, 1).copy()
        block_data = columns[:, start:stop]
        block_data[:] = value_bytes.view(f"u{value_bytes.shape[2]}")[..., 0]
        block_data[pivot_row(length)] = block_data[pivot_row(length)].cumsum()
    return columns.view(np.int64)

"""Lookup tables from 64-bit hashes to integer rows, stored as sorted, memory-mapped arrays.

A table is a directory with one file per shard. Each file is a sequence of 64-bit words: the entry
count, the sorted entries, and the distinct value rows. Counts are highly repetitive, so rows are
dictionary-encoded and each entry stores its row's code in place of the lowest few hash bits. If
all rows are distinct, the full hashes are kept and the rows are stored in hash order.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from ordersieve.llm.batches import find_run_boundaries
from ordersieve.llm.workers import map_file, publish_file

_BISECTION_STEPS = (16, 8, 4, 2, 1)


def hash_columns(columns: np.ndarray) -> np.ndarray:
    """Compute one hash per position across equal-length integer columns with SplitMix64 mixing."""
    hashes = np.zeros(columns.shape[1], np.uint64)
    for column in columns:
        hashes += column.view(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
        for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
            hashes ^= hashes >> shift
            hashes *= np.uint64(multiplier)
        hashes ^= hashes >> 31
    return hashes


def radix_argsort(*keys: np.ndarray) -> np.ndarray:
    """Return stable sort indices for non-negative integer `keys`, most significant key first.

    NumPy uses a linear-time radix sort for 16-bit integers and a comparison sort for wider ones.
    """
    digits = [
        (key >> shift).astype(np.uint16)
        for key in reversed(keys)
        for shift in range(0, int(key.max(initial=1)).bit_length(), 16)
    ]
    return np.lexsort(digits)


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return ascending sort indices. Presorting by the upper 32 bits makes the full sort cheap."""
    presort_order = radix_argsort(hashes >> 32)
    return presort_order.take(hashes.take(presort_order).argsort(kind="stable"))


def write_shard(
    table_uri: str, shard: int, hashes: np.ndarray, values: np.ndarray
) -> None:
    """Write a shard file from ascending, distinct `hashes` and their `values` columns."""
    encoded = pa.array(hash_columns(values)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[codes] = np.arange(len(codes))
    mask = _code_mask(len(hashes), len(unique_indices))
    entries = (hashes & ~mask) | (codes.astype(np.uint64) & mask)
    rows = values[:, unique_indices].T.ravel().view(np.uint64)
    buffer = np.concatenate([np.array([len(entries)], np.uint64), entries, rows])
    publish_file(f"{table_uri}/{shard}.bin", buffer.data)


def look_up_hashes(
    table_uri: str, shards: np.ndarray, hashes: np.ndarray, width: int
) -> np.ndarray:
    """Look up each hash in its shard and return `width` value columns, with zeros for misses.

    Lookups are sorted so that each shard is opened once and read sequentially.
    """
    sort_order = radix_argsort(shards, hashes >> 48)
    shards = shards.take(sort_order)
    values = np.zeros((width, len(hashes)), np.int64)
    for start, stop in pairwise(find_run_boundaries(shards)):
        buffer = np.frombuffer(map_file(f"{table_uri}/{shards[start]}.bin"), np.uint64)
        if size := int(buffer[0]):
            entries = buffer[1 : 1 + size]
            rows = buffer[1 + size :].view(np.int64).reshape(-1, width)
            mask = _code_mask(size, len(rows))
            targets = hashes.take(sort_order[start:stop]) & ~mask
            indices = np.minimum(interpolation_search(entries, targets), size - 1)
            candidates = entries.take(indices)
            is_match = candidates & ~mask == targets
            codes = (
                indices if len(rows) == size else (candidates & mask).astype(np.intp)
            )
            values[:, start:stop] = rows.take(codes, axis=0).T
            values[:, start:stop] *= is_match
    for column in values:
        column[sort_order] = column.copy()
    return values


def interpolation_search(entries: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute `entries.searchsorted(targets)` with fewer cache misses. `entries` must not be empty.

    Hashes are uniformly distributed, so a hash's value gives an estimate of its index. Correcting
    the estimate with the entry at that index reduces the error to its square root, and two rounds
    leave only a small range to bisect. Unresolved targets fall back to a full binary search.
    """

    def get_entries(indices: np.ndarray) -> np.ndarray:
        return entries.take(indices, mode="clip")

    density = len(entries) / 2**64
    estimates = targets * density
    indices = estimates.astype(np.intp)
    for _ in range(2):
        indices += (estimates - get_entries(indices) * density).astype(np.intp)
    indices -= _BISECTION_STEPS[0]
    for step in _BISECTION_STEPS:
        indices += step * (get_entries(indices + (step - 1)) < targets)
    unresolved = np.flatnonzero(
        (get_entries(indices - 1) >= targets) | (get_entries(indices) < targets)
    )
    indices[unresolved] = entries.searchsorted(targets[unresolved])
    return indices


def _code_mask(n_entries: int, rows: int) -> np.uint64:
    return np.uint64(0 if rows == n_entries else 2 ** (rows - 1).bit_length() - 1)

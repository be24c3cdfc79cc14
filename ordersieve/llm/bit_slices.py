"""Bit-sliced Hamming distance search with 64 comparisons per machine word.

Fingerprints are transposed into bit planes: for each block of 64 fingerprints, plane `p` is one
word holding bit `p` of each. A single XOR then compares one query bit against an entire block.
"""

from collections.abc import Iterator

import numpy as np

from ordersieve.llm.batches import lengths_to_offsets, find_run_boundaries

BITS = 64

_LANES = 64
_ALL_LANES_MASK = np.uint64(2**_LANES - 1)
_PLANES_BETWEEN_CHECKS = 8
_QUERIES_PER_STEP = 2048


def to_bit_matrix(words: np.ndarray) -> np.ndarray:
    """Unpack each word into a row of 64 bits, least significant bit first."""
    return np.unpackbits(words.view(np.uint8), bitorder="little").reshape(-1, BITS)


def to_bit_planes(fingerprints: np.ndarray) -> np.ndarray:
    """Transpose fingerprints into bit planes.

    Lane `i` of `planes[p, block]` is bit `p` of fingerprint `64 * block + i`.
    """
    bits = to_bit_matrix(np.pad(fingerprints, (0, -len(fingerprints) % _LANES)))
    return np.packbits(bits.T.copy(), axis=1, bitorder="little").view(np.uint64)


def find_near_pairs(
    fingerprints: np.ndarray, buckets: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield, in batches, the indices of all same-bucket pairs within Hamming distance `radius`.

    Equal values in `buckets` must be contiguous. Each fingerprint is compared with those after it.
    """
    planes = to_bit_planes(fingerprints)
    boundaries = find_run_boundaries(buckets)
    bucket_ends = np.repeat(boundaries[1:], np.diff(boundaries))
    indices_with_candidates = np.flatnonzero(np.arange(len(buckets)) + 1 < bucket_ends)
    for start in range(0, len(indices_with_candidates), _QUERIES_PER_STEP):
        query_indices = indices_with_candidates[start : start + _QUERIES_PER_STEP]
        query_indices, blocks, lane_masks = _get_candidate_blocks(
            query_indices, bucket_ends[query_indices]
        )
        matched_rows, lane_masks = _filter_within_radius(
            fingerprints[query_indices], planes, blocks, lane_masks, radius
        )
        hits, lanes = np.nonzero(to_bit_matrix(lane_masks))
        yield query_indices[matched_rows[hits]], blocks[
            matched_rows[hits]
        ] * _LANES + lanes


def _get_candidate_blocks(
    query_indices: np.ndarray, bucket_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return one row per query and block, with a mask of the later lanes in the query's bucket."""
    first_blocks = (query_indices + 1) // _LANES
    block_counts = (bucket_ends - 1) // _LANES - first_blocks + 1
    offsets = lengths_to_offsets(block_counts)
    blocks = np.arange(offsets[-1]) + np.repeat(
        first_blocks - offsets[:-1], block_counts
    )
    query_indices = np.repeat(query_indices, block_counts)
    bucket_ends = np.repeat(bucket_ends, block_counts)
    skipped_low = np.maximum(query_indices + 1 - blocks * _LANES, 0).astype(np.uint64)
    skipped_high = np.maximum((blocks + 1) * _LANES - bucket_ends, 0).astype(np.uint64)
    return (
        query_indices,
        blocks,
        (_ALL_LANES_MASK << skipped_low) & (_ALL_LANES_MASK >> skipped_high),
    )


def _filter_within_radius(
    queries: np.ndarray,
    planes: np.ndarray,
    blocks: np.ndarray,
    lane_masks: np.ndarray,
    radius: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and lane masks of candidates within `radius` of their query.

    Distance counters are also bit-sliced: `counter_bits[k]` holds bit `k` of 64 counters. They are
    initialized to overflow at `radius + 1` differences, which clears the lane from the mask.
    """
    counter_width = max(radius.bit_length(), 1)
    initial_count = 2**counter_width - 1 - radius
    counter_bits = [
        np.full(len(lane_masks), _ALL_LANES_MASK * (initial_count >> k & 1))
        for k in range(counter_width)
    ]
    rows = np.arange(len(lane_masks))
    for plane in range(0, BITS, 2):
        diff_a, diff_b = (
            planes[p][blocks] ^ -(queries >> p & 1) for p in (plane, plane + 1)
        )
        # A carry-save adder accumulates two planes at once and propagates a single carry.
        partial_sum = diff_a ^ diff_b
        carry, counter_bits[0] = (diff_a & diff_b) | (
            partial_sum & counter_bits[0]
        ), partial_sum ^ counter_bits[0]
        for k in range(1, counter_width):
            carry, counter_bits[k] = carry & counter_bits[k], carry ^ counter_bits[k]
        lane_masks = lane_masks & ~carry
        if (plane + 2) % _PLANES_BETWEEN_CHECKS == 0:
            active_indices = np.flatnonzero(lane_masks)
            rows, queries, blocks, lane_masks, *counter_bits = (
                column[active_indices]
                for column in (rows, queries, blocks, lane_masks, *counter_bits)
            )
            if not len(rows):
                break
    return rows, lane_masks

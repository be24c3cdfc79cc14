"""Tests for SimHash near-duplicate clustering against brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from ordersieve.llm.bit_slices import find_near_pairs
from ordersieve.llm.simhash import SimHash
from ordersieve.session import defaults
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_df,
    lower_ascii,
    generate_prose,
    split_on_whitespace,
)

UINT64_MASK = 2**64 - 1


def plain_fingerprint(text):
    words = split_on_whitespace(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def hamming_distance(left, right):
    return ((left ^ right) & UINT64_MASK).bit_count()


def reference_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return [min(components[node]) for node in nodes]


def generate_clustered_hashes(seed, count, unstable_bits=64):
    rng = random.Random(seed)
    centres = [rng.getrandbits(64) for _ in range(3)]
    bits = rng.sample(range(64), unstable_bits)
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bits, rng.randint(0, 7)))
        for _ in range(count)
    )
    return np.array(
        list({rng.choice(centres) ^ mask for mask in flip_masks}), np.uint64
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7])
def test_near_pairs_within_radius_match_brute_force(radius):
    fingerprints = np.repeat(generate_clustered_hashes(radius, 200), 2)
    buckets = np.searchsorted(
        [1, 2, 64, 65, 130], np.arange(len(fingerprints)), side="right"
    )
    pairs = [
        pair
        for batch in find_near_pairs(fingerprints, buckets, radius)
        for pair in zip(*batch)
    ]
    assert sorted(pairs) == [
        (a, b)
        for (a, hash_a), (b, hash_b) in combinations(
            enumerate(fingerprints.tolist()), 2
        )
        if buckets[a] == buckets[b] and hamming_distance(hash_a, hash_b) <= radius
    ]


def test_clusters_match_brute_force(spark):
    originals = [generate_prose(seed, 400) for seed in range(4)]
    near_duplicates = [
        f"{text} {generate_prose(n, n % 9)}" for text in originals for n in range(25)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *near_duplicates,
        *originals,
        originals[0].upper(),
        "same " * 70_000,
    ]
    fingerprints = list(map(plain_fingerprint, texts))
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 2
    ]
    assert any(fingerprints[a] != fingerprints[b] for a, b in edges)
    rows = collect_sorted_by_id(SimHash().classes(make_docs_df(spark, texts)))
    assert [row["fingerprint"] & UINT64_MASK for row in rows] == fingerprints
    assert [row["component_id"] for row in rows] == reference_component_ids(ids, edges)


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = (
        generate_clustered_hashes(1, 500, unstable_bits=20).view(np.int64).tolist()
    )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    expected_edges = [
        pair for pair in combinations(fingerprints, 2) if hamming_distance(*pair) <= 2
    ]
    edges = SimHash(max_bucket=16).links(fingerprints_df).collect()
    assert reference_component_ids(fingerprints, edges) == reference_component_ids(
        fingerprints, expected_edges
    )


def test_deduplicate_keeps_one_row_per_cluster_with_null_and_duplicate_ids(spark):
    a, b, c, d = (generate_prose(seed, 80) for seed in range(4))
    rows = [(5, a), (2, a), (2, a), (None, a), (None, b), (None, b), (7, c), (7, d)]
    docs_df = spark.createDataFrame(
        [*rows, (8, None), (9, "")], "doc_id long, text string"
    )
    deduplicated_rows = sorted(
        map(tuple, SimHash().deduplicate(docs_df).collect()), key=repr
    )
    assert deduplicated_rows == sorted(
        [(2, a), (None, b), (7, c), (7, d), (8, None)], key=repr
    )
    null_id_rows = SimHash().classes(docs_df).filter("doc_id IS NULL").collect()
    assert sorted((row["component_id"] for row in null_id_rows), key=repr) == [
        2,
        None,
        None,
    ]


def test_deduplicate_shuffles_texts_only_once(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    with defaults(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = (
            SimHash()
            .deduplicate(docs_df)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    join_shuffle_count = plan.count("Exchange hashpartitioning(_rank_")
    assert join_shuffle_count == 2 and "hashpartitioning(cast" not in plan

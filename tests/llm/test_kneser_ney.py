"""Tests for the Kneser-Ney language model against a recursive, dictionary-based reference."""

import math
import shutil
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyarrow import fs

from ordersieve.llm.kneser_ney import counting, hash_arrays
from ordersieve.llm.kneser_ney.hash_arrays import (
    hash_columns,
    look_up_hashes,
    write_shard,
)
from ordersieve.llm.kneser_ney.model import FALLBACK_DISCOUNTS, LanguageModel
from ordersieve.llm.kneser_ney.ngrams import ModelLayout
from ordersieve.llm.workers import fetch_if_missing
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_df,
    lower_ascii,
    generate_prose,
    split_on_whitespace,
)

BEGIN, END = "<begin of text>", "<end of text>"


def ngrams(text, order):
    tokens = [BEGIN] * (order - 1) + split_on_whitespace(lower_ascii(text)) + [END]
    return Counter(zip(*[tokens[offset:] for offset in range(order)]))


class ReferenceModel:
    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter()
        for text in texts:
            counts.update(ngrams(text, order))
        self.n_words = len({gram[-1] for gram in counts})
        for length in range(order, 0, -1):
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
            n = Counter(counts.values())
            self.discounts[length] = [0, *FALLBACK_DISCOUNTS]
            if n[1] and n[2] and n[3] and n[4]:
                y = n[1] / (n[1] + 2 * n[2])
                d = (
                    1 - 2 * y * n[2] / n[1],
                    2 - 3 * y * n[3] / n[2],
                    3 - 4 * y * n[4] / n[3],
                )
                self.discounts[length] = [0, *(d if min(d) > 0 else FALLBACK_DISCOUNTS)]
            counts = Counter(gram[1:] for gram in counts)

    def probability(self, gram):
        if not gram:
            return 1 / (self.n_words + 1)
        next_counts = self.followers[gram[:-1]]
        d = self.discounts[len(gram)]
        if not next_counts:
            return self.probability(gram[1:])
        count = next_counts.get(gram[-1], 0)
        backoff_mass = sum(d[min(c, 3)] for c in next_counts.values())
        return (
            count - d[min(count, 3)] + backoff_mass * self.probability(gram[1:])
        ) / sum(next_counts.values())

    def log10_prob(self, text):
        grams = ngrams(text, self.order).items()
        return sum(count * math.log10(self.probability(gram)) for gram, count in grams)


TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    *EDGE_CASE_TEXTS[3:7],
    *(generate_prose(seed, 120, 150) for seed in range(25)),
]


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceModel(TRAINING_TEXTS, 3)
    for context in (BEGIN, BEGIN), ("de", "fi"), ("never", "de"), ("never", "seen"):
        words = [*model.followers[()], "an unknown word"]
        assert sum(
            model.probability((*context, word)) for word in words
        ) == pytest.approx(1)


@pytest.mark.parametrize("order", [1, 2, 3, 5])
def test_scores_match_reference_model(spark, order):
    texts = [
        *TRAINING_TEXTS[:22],
        generate_prose(99, 300, 400),
        "never seen de fi",
        "de fi go " * 200_000,
    ]
    model = LanguageModel.train(make_docs_df(spark, TRAINING_TEXTS), order)
    reference = ReferenceModel(TRAINING_TEXTS, order)
    assert any(tuple(discounts) != FALLBACK_DISCOUNTS for discounts in model.discounts)
    for text, row in zip(
        texts,
        collect_sorted_by_id(model.score(make_docs_df(spark, texts))),
        strict=True,
    ):
        assert row["log10_prob"] == pytest.approx(reference.log10_prob(text), rel=1e-10)
        assert row["perplexity"] == pytest.approx(
            10 ** -(row["log10_prob"] / row["n_tokens"])
        )


def test_copied_model_outperforms_unigram_baseline_on_held_out_text(spark, tmp_path):
    def generate_word_pairs(seed):
        return " ".join(
            f"{word} then-{word}"
            for word in split_on_whitespace(generate_prose(seed, 200, 60))
        )

    LanguageModel.train(
        make_docs_df(spark, map(generate_word_pairs, range(20))),
        path=f"{tmp_path}/first model",
    )
    shutil.copytree(tmp_path / "first model", tmp_path / "copy")
    model = LanguageModel.load(spark, f"{tmp_path}/copy")
    (row,) = collect_sorted_by_id(
        model.score(make_docs_df(spark, [generate_word_pairs(77)]))
    )
    assert row["log10_prob"] > 0.7 * row["unigram_log10_prob"]
    with pytest.raises(FileExistsError):
        LanguageModel.train(make_docs_df(spark, []), path=f"{tmp_path}/copy")


def test_model_trained_on_empty_corpus_treats_all_tokens_as_unknown(spark):
    (row,) = collect_sorted_by_id(
        LanguageModel.train(make_docs_df(spark, [])).score(make_docs_df(spark, ["a b"]))
    )
    assert [row[name] for name in ("n_tokens", "n_known", "log10_prob")] == [3, 0, 0]


def test_training_and_scoring_include_null_empty_and_duplicate_rows(spark):
    # Synthetic test data.
    rows = [
        (1, "de fi go"),
        (1, "de fi go"),
        (1, "go de"),
        (None, "fi"),
        (2, None),
        (3, ""),
    ]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    reference = ReferenceModel([text for _, text in rows], 3)
    scored = LanguageModel.train(docs).score(docs).collect()
    assert Counter((row["doc_id"], row["text"]) for row in scored) == Counter(rows)
    for row in scored:
        assert row["log10_prob"] == pytest.approx(
            reference.log10_prob(row["text"]), rel=1e-10
        )


def test_shards_are_memory_mapped_once_per_batch_and_long_texts_are_chunked(
    spark, monkeypatch
):
    model = LanguageModel.train(make_docs_df(spark, TRAINING_TEXTS))
    reference = ReferenceModel(TRAINING_TEXTS, 3)
    mapped_uris, map_file = [], hash_arrays.map_file
    monkeypatch.setattr(
        hash_arrays, "map_file", lambda uri: mapped_uris.append(uri) or map_file(uri)
    )
    for repeats, expected_mappings in (300_000, 1), (400_001, 2):
        mapped_uris.clear()
        texts = ["", "de fi go " * repeats, "never seen de fi"]
        scores = model._score(pa.array(texts)).field("log10_prob").to_pylist()
        assert scores == pytest.approx(
            list(map(reference.log10_prob, texts)), rel=1e-10
        )
        assert max(Counter(mapped_uris).values()) == expected_mappings


def test_shuffle_blocks_contain_sorted_aggregated_ngrams():
    ids = [*range(20), 2**16, 2**16 + 1, 2**32, 2**40 + 1]
    grams = np.random.default_rng(5).choice(ids, (3, 30_000))
    blocks = counting._build_shuffle_blocks(
        ModelLayout("", 3, 7), grams, np.ones((1, 30_000), np.int64)
    )
    actual = []
    for index in range(len(blocks)):
        entries = counting._deserialize_blocks(
            pa.table(blocks.slice(index, 1)), 3, 4
        ).T.tolist()
        assert entries == sorted(
            entries, key=lambda entry: (entry[1], entry[2], entry[0])
        )
        actual += [(tuple(gram), count) for *gram, count in entries]
    assert sorted(actual) == sorted(Counter(map(tuple, grams.T.tolist())).items())


@pytest.mark.parametrize("size", [0, 1, 5000])
@pytest.mark.parametrize("highest", [0, 2**16 - 1, 2**16, 2**63 - 1])
def test_radix_argsort_matches_comparison_sort(size, highest):
    rng = np.random.default_rng(3)
    primary = rng.choice([0, highest // 2, highest], size)
    secondary = rng.integers(0, highest, size, endpoint=True)
    expected = sorted(range(size), key=lambda index: (primary[index], secondary[index]))
    assert hash_arrays.radix_argsort(primary, secondary).tolist() == expected


def test_argsort_orders_hashes_with_equal_upper_32_bits():
    hashes = hash_columns(np.arange(1000)[None])
    hashes = np.concatenate([hashes, hashes ^ 1, hashes, hashes >> 32])
    assert (hashes[hash_arrays.argsort_hashes(hashes)] == np.sort(hashes)).all()


def test_skewed_context_is_distributed_across_all_shards():
    next_words = np.arange(64_000)
    grams = np.stack(
        [np.full_like(next_words, 3), np.full_like(next_words, 5), next_words]
    )
    shard_sizes = np.bincount(
        ModelLayout("", 3, 64).shard_of(grams, hash_columns(grams))
    )
    assert len(shard_sizes) == 64 and shard_sizes.max() < 1200


@pytest.mark.parametrize("distinct_rows", [1, 7, 1000])
def test_hash_arrays_round_trip(tmp_path, distinct_rows):
    stored_hashes, missing_hashes = np.split(hash_columns(np.arange(2000)[None]), 2)
    values = np.stack([np.arange(1000) % distinct_rows, np.full(1000, 2**40)])
    write_shard(
        str(tmp_path), 0, np.sort(stored_hashes), values[:, stored_hashes.argsort()]
    )
    shards = np.zeros(1000, np.int64)
    assert (look_up_hashes(str(tmp_path), shards, stored_hashes, 2) == values).all()
    assert not look_up_hashes(str(tmp_path), shards, missing_hashes, 2).any()


@pytest.mark.parametrize("size", [1, 2, 33, 50_000])
@pytest.mark.parametrize("kept_bits", [2**64 - 1, 2**63 + 2**20 - 1, 15 << 60, 0])
def test_interpolation_search_matches_binary_search_for_any_distribution(
    size, kept_bits
):
    hashes = hash_columns(np.arange(2 * size)[None])
    entries = np.sort(hashes[:size] & np.uint64(kept_bits))
    extremes = np.array([0, 2**64 - 1], np.uint64)
    queries = np.concatenate([hashes, entries, entries + 1, entries - 1, extremes])
    assert (
        hash_arrays.interpolation_search(entries, queries)
        == entries.searchsorted(queries)
    ).all()


def test_interpolation_search_rarely_falls_back_to_full_binary_search():
    fallback_queries = []

    class SpyArray(np.ndarray):
        def searchsorted(self, queries):
            fallback_queries.extend(queries)
            return super().searchsorted(queries)

    hashes = hash_columns(np.arange(1_000_000)[None])
    hash_arrays.interpolation_search(np.sort(hashes[::2]).view(SpyArray), hashes)
    assert len(fallback_queries) < len(hashes) / 100


def test_multi_shard_lookup_preserves_order_with_duplicates_and_misses(tmp_path):
    hashes = hash_columns(np.arange(900)[None])
    values = np.stack([np.arange(900) % 7 + 1, np.arange(900) % 2])
    expected = np.zeros_like(values)
    for shard, stop in enumerate([600, 2, 0]):
        stored_indices = np.arange(shard, stop, 3)
        stored_indices = stored_indices[hashes[stored_indices].argsort()]
        write_shard(
            str(tmp_path), shard, hashes[stored_indices], values[:, stored_indices]
        )
        expected[:, stored_indices] = values[:, stored_indices]
    for size in 0, 1, 5000:
        query_indices = np.random.default_rng(1).integers(0, 900, size)
        actual = look_up_hashes(
            str(tmp_path), query_indices % 3, hashes[query_indices], 2
        )
        assert actual.tolist() == expected[:, query_indices].tolist()


def test_remote_file_is_fetched_only_once(tmp_path):
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    for content in b"first", b"second":
        (tmp_path / "shard").write_bytes(content)
        assert (
            tmp_path / fetch_if_missing(remote_fs, "shard", tmp_path)
        ).read_bytes() == b"first"

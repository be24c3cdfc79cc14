"""Train a Kneser-Ney n-gram language model and score texts with it."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm.batches import make_batched_text_udf
from ordersieve.llm.columns import text_of, with_struct_fields
from ordersieve.llm.kneser_ney.counting import count_ngrams
from ordersieve.llm.kneser_ney.ngrams import (
    BATCH_BYTES,
    ModelLayout,
    TokenBatch,
    iter_cache_sized_slices,
)
from ordersieve.llm.workers import ship_package
from ordersieve.sources.files import Location
from ordersieve.sources.workspace import create_workspace

# Used when the corpus is too small or too uniform to estimate discounts.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_TEXT_BYTES_PER_SHARD = 4 * 2**20
_MANIFEST_FILE = "model.json"
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, log10_prob double, unigram_log10_prob double"
)

# Use large batches: even a small lookup memory-maps every shard and touches most of its pages.
_TOKENS_PER_LOOKUP = 2**20


@dataclass(frozen=True)
class LanguageModel:
    """A persisted model. Only this metadata is serialized with tasks; workers memory-map the tables.

    `discounts` has one entry per n-gram order, with the discounts for counts of 1, 2 and 3+.
    `empty_context` holds the sum of the unigram counts, followed by the number of unigrams with
    counts of 1, 2 and 3+.
    """

    layout: ModelLayout
    n_tokens: int
    n_words: int
    discounts: Sequence[Sequence[float]]
    empty_context: Sequence[int]

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        order: int = 3,
        text: str = "text",
        path: str | None = None,
    ) -> Self:
        """Train a model and write it to the new directory `path` (default: in the shared workspace).

        Rows are not deduplicated, and a null or empty text contributes only an end token. If `docs`
        is empty, the model treats every token as the unknown word, with probability 1.
        """
        if order < 1:
            raise ValueError("the order must be at least 1")
        spark = docs.sparkSession
        model_dir = Location(spark, path or create_workspace(spark, "language-model"))
        if model_dir.exists():
            raise FileExistsError(model_dir.path)
        ship_package(spark)
        texts = docs.select(text_of(text).alias("text"))
        total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
        num_shards = max(
            total_bytes // _TEXT_BYTES_PER_SHARD + 1,
            spark.sparkContext.defaultParallelism,
        )
        layout = ModelLayout(model_dir.uri, order, num_shards)
        summaries = count_ngrams(texts, layout)
        word_summary = summaries[0]
        unigram_summary = summaries[1]
        counts_of_counts = [unigram_summary["n1"], unigram_summary["n2"]]
        model = cls(
            layout,
            n_tokens=word_summary["total"],
            n_words=word_summary["distinct"],
            discounts=[
                _estimate_discounts(summaries[length]) for length in range(1, order + 1)
            ],
            empty_context=[
                unigram_summary["total"],
                *counts_of_counts,
                unigram_summary["distinct"] - sum(counts_of_counts),
            ],
        )
        (model_dir / _MANIFEST_FILE).write_json(asdict(model))
        return model

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model from the output directory of a completed `train` run, or a copy of it."""
        model_dir = Location(spark, path)
        manifest = (model_dir / _MANIFEST_FILE).read_json()
        return cls(
            **manifest
            | {"layout": ModelLayout(**manifest["layout"] | {"uri": model_dir.uri})}
        )

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add `n_tokens`, `n_known`, `log10_prob`, `unigram_log10_prob` and `perplexity` columns.

        `n_tokens` includes the end token, so it is 1 for a null or empty text. `n_known` counts
        tokens seen in training. `unigram_log10_prob` is a unigram baseline with add-0.5 smoothing.
        """
        ship_package(docs.sparkSession)
        scored = with_struct_fields(
            docs,
            make_batched_text_udf(self._score, _SCORES_SCHEMA, BATCH_BYTES)(
                text_of(text)
            ),
        )
        return scored.withColumn(
            "perplexity", F.pow(10, -F.col("log10_prob") / F.col("n_tokens"))
        )

    def _score(self, texts: pa.Array) -> pa.Array:
        tokens = TokenBatch(texts)
        word_ids, counts = self.layout.words(tokens.word_hashes)
        unigram_log_probs = np.log10(
            (counts + 0.5) / (self.n_tokens + 0.5 * (self.n_words + 1))
        )
        unigram_stats = self.layout.statistics(word_ids, np.arange(len(word_ids))[None])
        end = tokens.codes[-1]
        ngram_chunks = tokens.ngrams(self.layout.order, _TOKENS_PER_LOOKUP)
        padded_chunks = map(partial(_prepend_initial_contexts, end), ngram_chunks)
        log_probs = [
            np.log10(self._probabilities(ngrams, word_ids, unigram_stats, end))
            for ngrams in padded_chunks
        ]

        def sum_per_text(token_values: np.ndarray) -> np.ndarray:
            return np.add.reduceat(token_values, tokens.offsets[:-1])

        scores = {
            "n_tokens": np.diff(tokens.offsets).astype(np.int64),
            "n_known": sum_per_text(np.minimum(counts, 1)[tokens.codes]),
            "log10_prob": sum_per_text(np.concatenate(log_probs)),
            "unigram_log10_prob": sum_per_text(unigram_log_probs[tokens.codes]),
        }
        return pa.record_batch(scores).to_struct_array()

    def _probabilities(
        self,
        ngrams: np.ndarray,
        word_ids: np.ndarray,
        unigram_stats: np.ndarray,
        end: int,
    ) -> np.ndarray:
        """Return P(last word | context) for each n-gram, excluding the two prepended contexts.

        A token's context is the lower-order n-gram ending at the previous token, so one lookup
        covers both n-grams and contexts. Unigram probabilities are computed once per distinct word.
        """
        unigram_discounts, *higher_order_discounts = self.discounts
        totals, backoff_mass = _compute_context_weights(
            np.array(self.empty_context)[:, None], unigram_discounts
        )
        unigram_probs = _interpolate(
            unigram_stats[0],
            totals,
            backoff_mass,
            unigram_discounts,
            1 / (self.n_words + 1),
        )
        probs = unigram_probs.take(ngrams[-1, 2:])
        stats = unigram_stats
        prev_codes = ngrams[-1, 1:-1]
        for length, discounts in enumerate(higher_order_discounts, start=2):
            totals, backoff_mass = _compute_context_weights(stats[1:], discounts)
            del stats  # These are the largest arrays, so keep only one order in memory at a time.
            stats = self.layout.statistics(word_ids, ngrams[-length:])
            for chunk in iter_cache_sized_slices(len(prev_codes)):
                context_idx = prev_codes[chunk]
                if length > 2:
                    context_idx = np.where(
                        context_idx == end,
                        0,
                        np.arange(len(context_idx)) + chunk.start + 1,
                    )
                weights = totals.take(context_idx), backoff_mass.take(context_idx)
                probs[chunk] = _interpolate(
                    stats[0, 2:][chunk], *weights, discounts, probs[chunk]
                )
        return probs


def _prepend_initial_contexts(end: int, codes: np.ndarray) -> np.ndarray:
    """Prepend the start-of-text context and the first token's context to consecutive n-grams."""
    first_context = np.roll(codes[:, :1], 1)
    return np.hstack([np.full_like(first_context, end), first_context, codes])


def _compute_context_weights(
    context_stats: np.ndarray, discounts: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's total count and the count mass reserved for the lower-order model."""
    return context_stats[0].copy(), sum(
        d * n for d, n in zip(discounts, context_stats[1:])
    )


def _interpolate(
    counts: np.ndarray,
    total: np.ndarray,
    backoff_mass: np.ndarray,
    discounts: Sequence[float],
    lower_order_probs: np.ndarray | float,
) -> np.ndarray:
    """Interpolate discounted counts with `lower_order_probs`, backing off fully for unseen contexts."""
    discounted = counts - np.array([0, *discounts]).take(np.minimum(counts, 3))
    return np.where(
        total > 0,
        (discounted + backoff_mass * lower_order_probs) / np.maximum(total, 1),
        lower_order_probs,
    )


def _estimate_discounts(summary: Row) -> list[float]:
    """Compute Chen and Goodman's closed-form discounts from the counts of counts `n1` to `n4`."""
    n = {count: summary[f"n{count}"] for count in range(1, 5)}
    if all(n.values()):
        y = n[1] / (n[1] + 2 * n[2])
        estimates = [
            count - (count + 1) * y * n[count + 1] / n[count] for count in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return estimates
    return list(FALLBACK_DISCOUNTS)

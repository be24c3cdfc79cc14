"""Queries that run the text operators on a data directory, each taking `(spark, data_dir)`.

When an operator's full output is large, the query adds digests so that runs can be compared.
Each query expressible in plain SQL has a DuckDB equivalent in a `.sql` file of the same name.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm import corpus
from ordersieve.llm.bpe import BytePairCodec
from ordersieve.llm.chat import format_conversations
from ordersieve.llm.decontamination import Benchmark
from ordersieve.llm.kneser_ney.model import LanguageModel
from ordersieve.llm.pii import CORE_RECOGNIZERS, find_pii
from ordersieve.llm.quality import BASE_POLICY, apply_policy, build_ledger
from ordersieve.llm.simhash import SimHash
from ordersieve.llm.token_counts import count_tokens
from ordersieve.llm.tokenizer_files import tokenizer_path

BPE_RANKS_FILE = "byte_bpe_50k.tiktoken"
COUNTING_TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_LENGTH = 2048


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on an 80% split, plus a unigram baseline."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False)
    )
    docs = corpus.documents(spark, data_dir).select(
        "doc_id", "text", is_held_out.alias("held_out")
    )
    model = LanguageModel.train(docs.filter(~F.col("held_out")))
    return model.score(docs).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        F.col("unigram_log10_prob").alias("base_score"),
        F.col("log10_prob").alias("score"),
        "perplexity",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document with byte-level BPE and decode it again."""
    codec = BytePairCodec.from_rank_file(spark, tokenizer_path(BPE_RANKS_FILE))
    encoded = codec.encode_with_digests(corpus.documents(spark, data_dir))
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def chat_training_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render logged conversations as ChatML, dropping duplicates and prefixes of longer ones."""
    rendered = format_conversations(corpus.read_conversation_turns(spark, data_dir))
    return rendered.withColumn(
        "loss_spans", _format_spans(F.col("loss_spans"), "start", "end")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the quality ledger for all documents and apply the standard policy."""
    results = apply_policy(build_ledger(corpus.documents(spark, data_dir)))
    metric_names = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return results.select(
        "doc_id",
        *[f"measured.{name}" for name in metric_names],
        (~BASE_POLICY.keeps(results)).alias("base_failed"),
        "kept",
        "failure_bits",
        "policy",
        "rejected_by",
    )


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tokens per document and flag documents that exceed the context length."""
    token_counts = count_tokens(
        corpus.documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER_FILE)
    )
    is_over_limit = F.col("n_tokens") > CONTEXT_LENGTH
    return token_counts.select(
        "doc_id", "n_bytes", "n_tokens", is_over_limit.alias("over_limit")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate cluster."""
    clusters = SimHash().classes(corpus.documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the words in each document that overlap with benchmark passages."""
    benchmark = Benchmark(corpus.read_benchmark_items(spark, data_dir))
    return benchmark.find_overlap(corpus.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        "contaminated",
        _format_spans(F.col("hit_spans"), "start", "end").alias("hit_spans"),
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in every document and count the spans of each of the four core kinds."""
    core_kinds = [recognizer.kind for recognizer in CORE_RECOGNIZERS]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    return find_pii(corpus.documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in core_kinds
        ],
        F.sha2(
            _format_spans(filter_spans(*core_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("pii_spans"), "kind", "start", "end").alias("spans"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's `fields` with colons."""
    return F.concat_ws(
        ",", F.transform(spans, lambda s: F.concat_ws(":", *[s[f] for f in fields]))
    )

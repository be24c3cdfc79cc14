"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and encode.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the data directory. Every
stage except the last preserves the input columns regardless of their names, and empty input
produces empty output. Only `doc_id` and `text` are read; nulls in other columns pass through.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm import corpus
from ordersieve.llm.bpe import BytePairCodec
from ordersieve.llm.columns import unique_column_name
from ordersieve.llm.decontamination import Benchmark
from ordersieve.llm.pii import redact_pii
from ordersieve.llm.quality import filter_by_policy
from ordersieve.llm.queries import BPE_RANKS_FILE
from ordersieve.llm.simhash import SimHash
from ordersieve.llm.tokenizer_files import tokenizer_path
from ordersieve.session import build_session
from ordersieve.sources.dataset import table_path
from ordersieve.sources.files import StagedWrite, Location
from ordersieve.sources.workspace import create_workspace

_INPUT_TABLES = ("documents", "benchmark")


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by the default quality policy. Keeps duplicates; drops null and empty texts."""
    return filter_by_policy(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster, ordering null ids last.

    Identical rows are also deduplicated. Null and empty texts count as duplicates of each other.
    """
    return SimHash(shingle_words=3, radius=2).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. Null and empty texts are kept."""
    return Benchmark(corpus.read_benchmark_items(spark, sf_dir)).drop_contaminated(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders and recompute `n_chars` for modified texts.

    No rows are dropped. Rows without PII are unchanged, and null text stays null.
    """
    original_col = unique_column_name("original")
    redacted_df = redact_pii(docs.withColumn(original_col, F.col("text")))
    if "n_chars" in docs.columns:
        updated_length = F.when(F.col("text") != F.col(original_col), F.length("text"))
        redacted_df = redacted_df.withColumn(
            "n_chars", F.coalesce(updated_length, "n_chars")
        )
    return redacted_df.drop(original_col)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `token_ids`, `n_tokens`, and digests of the token ids and the decoded text.

    No rows are dropped. Null or empty text has no tokens. Existing output columns are overwritten.
    """
    codec = BytePairCodec.from_rank_file(spark, tokenizer_path(BPE_RANKS_FILE))
    return codec.encode_with_digests(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("pii_redaction", redact_personal_data),
    ("byte_pair_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the final stage's output."""
    *_, final_df = run_pipeline(spark, sf_dir, output_dir).values()
    return final_df


def run_pipeline(
    spark: SparkSession, sf_dir: str, output_dir: str | None = None
) -> dict[str, DataFrame]:
    """Return each stage's output by name, saved in `output_dir` or a new shared workspace.

    Each output is written to Parquet and read back, so losing an executor never recomputes an
    earlier stage. Writes are atomic, and a rerun with the same `output_dir` resumes after the
    last completed stage. Raises `ValueError` if that directory was built from different inputs.
    """
    output = Location(spark, output_dir or create_workspace(spark, "corpus"))
    _record_or_verify_inputs(output, sf_dir)
    docs = corpus.documents(spark, sf_dir)
    results = {}
    for name, stage in STAGES:
        target = output / name
        if not target.exists():
            with StagedWrite(target) as staging:
                stage(spark, docs, sf_dir).write.parquet(staging.path)
        docs = results[name] = spark.read.parquet(target.path)
    return results


def _record_or_verify_inputs(output: Location, sf_dir: str) -> None:
    """Write a manifest of input table URIs and sizes to `output`, or verify it when resuming."""
    tables = (
        Location(output.spark, table_path(sf_dir, name)) for name in _INPUT_TABLES
    )
    input_sizes = {table.uri: table.size() for table in tables}
    manifest = output / "_inputs.json"
    if not any((output / name).exists() for name, _ in STAGES):
        manifest.write_json(input_sizes)
    elif not manifest.exists() or manifest.read_json() != input_sizes:
        raise ValueError(f"{output.path} holds the results of other inputs")


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print the document count after each stage."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--data", required=True, help="folder with the documents and the benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the result of each stage"
    )
    args = parser.parse_args(argv)
    for name, docs in run_pipeline(
        build_session("corpus pipeline"), args.data, args.output
    ).items():
        print(f"{name}: {docs.count()} documents")


if __name__ == "__main__":
    main()

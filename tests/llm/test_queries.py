"""Tests for the built-in queries: parity with reference SQL, empty inputs and physical plans."""

import inspect
from pathlib import Path

import duckdb
import pytest

from ordersieve.llm import queries
from ordersieve.llm.bpe import BytePairCodec
from ordersieve.llm.decontamination import Benchmark
from ordersieve.llm.pii import find_pii, redact_pii
from ordersieve.llm.quality import filter_by_policy
from ordersieve.llm.token_counts import count_tokens
from ordersieve.llm.tokenizer_files import tokenizer_path
from tests.llm.samples import EDGE_CASE_TEXTS, collect_sorted_by_id, write_data_folder

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}
SQL_NAMES_BY_QUERY = {
    "benchmark_contamination": "benchmark_overlap",
    "language_model_scores": "unigram_scores",
    "quality_verdicts": "quality_measurements",
}


@pytest.fixture(scope="module")
def odd_data(tmp_path_factory):
    documents = [
        (doc_id, text, None, None, None)
        for doc_id, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    benchmark_items = [(10, "Two words"), (9, "words"), (8, None), (7, "a " * 12)]
    return write_data_folder(tmp_path_factory.mktemp("odd"), documents, benchmark_items)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("data", ["small_data", "odd_data"])
@pytest.mark.parametrize("name", SQL_NAMES_BY_QUERY)
def test_queries_match_reference_sql_on_shared_columns(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    sql = (
        Path(queries.__file__).with_name(f"{SQL_NAMES_BY_QUERY[name]}.sql").read_text()
    )
    with duckdb.connect() as connection:
        for table in "documents", "benchmark":
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql).to_arrow_table().sort_by("doc_id")
    actual = collect_sorted_by_id(
        QUERIES[name](spark, data_dir).select(*expected.schema.names)
    )
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected.to_pylist()]


@pytest.mark.parametrize("name", QUERIES)
def test_empty_tables_produce_empty_results(spark, tmp_path, name):
    assert QUERIES[name](spark, write_data_folder(tmp_path)).collect() == []


def test_standard_policy_agrees_with_quality_labels(spark, medium_data):
    labels_df = spark.read.parquet(f"{medium_data}/labels.parquet")
    verdicts_df = queries.quality_verdicts(spark, medium_data).filter("NOT base_failed")
    agreement_df = verdicts_df.join(labels_df, "doc_id").selectExpr(
        "avg(int(kept = (quality = 1)))"
    )
    assert agreement_df.first()[0] > 0.99


def test_rules_and_redaction_run_without_python_udfs_or_shuffle(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet")
    for result_df in filter_by_policy(docs_df), find_pii(docs_df), redact_pii(docs_df):
        assert not any(
            keyword in get_physical_plan(result_df)
            for keyword in ("Python", "Arrow", "Exchange")
        )


def test_python_udfs_are_evaluated_once_and_allow_predicate_pushdown(spark, small_data):
    docs_df = spark.read.parquet(f"{small_data}/documents.parquet").selectExpr(
        "*", "'x' AS n_tokens"
    )
    codec = BytePairCodec.from_rank_file(spark, tokenizer_path(queries.BPE_RANKS_FILE))
    benchmark = Benchmark(spark.read.parquet(f"{small_data}/benchmark.parquet"))
    for result_df in (
        codec.encode(docs_df).filter("size(token_ids) > 5"),
        count_tokens(docs_df, tokenizer_path(queries.COUNTING_TOKENIZER_FILE)).filter(
            "n_tokens > 5"
        ),
        benchmark.find_overlap(docs_df).filter("contaminated"),
    ):
        plan = get_physical_plan(result_df.filter("lang = 'en'"))
        assert plan.count("ArrowEvalPython") == 1
        assert "EqualTo(lang,en)" in plan and "Exchange" not in plan

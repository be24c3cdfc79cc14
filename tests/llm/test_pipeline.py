"""Tests for the corpus pipeline. All documents and the PII they contain are synthetic."""

import hashlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_df,
    generate_prose,
    write_data_folder,
)

QUESTION = generate_prose(100, 40, 10**6)
CONFLICTING_COLUMNS = (
    "kept measured failure_bits fingerprint rank leader component_id n_words n_hit contaminated"
    " pii_spans col count token_ids n_tokens dotted.name"
).split()


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_text = generate_prose(1, 3000)
    pii_text = generate_prose(2, 100) + " write to ann@example.com today"
    contaminated_text = f"{generate_prose(3, 99)} {QUESTION}"
    texts = [
        clean_text,
        "junk " * 50,
        clean_text,
        clean_text + " more",
        contaminated_text,
        pii_text,
        None,
    ]
    documents = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in enumerate(texts)
    ]
    rows = collect_sorted_by_id(
        corpus_pipeline.run(
            spark, write_data_folder(tmp_path, documents, [(1, QUESTION)])
        )
    )
    redacted_text = pii_text.replace("ann@example.com", "[EMAIL]")
    assert [(row["doc_id"], row["text"]) for row in rows] == [
        (0, clean_text),
        (5, redacted_text),
    ]
    for row in rows:
        assert (
            row["n_chars"] == len(row["text"])
            and row["n_tokens"] == len(row["token_ids"]) > 0
        )
        assert row["decoded_sha256"] == hashlib.sha256(row["text"].encode()).hexdigest()


def test_failed_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch, capsys
):
    calls = []

    def keep_texts(_spark, docs_df, _data_dir):
        calls.append("keep_texts")
        return docs_df.dropna(subset="text")

    def fail_once(_spark, docs_df, _data_dir):
        calls.append("fail_once")
        text_col = F.when(F.lit(len(calls) > 2), F.col("text")).otherwise(
            F.raise_error("made to fail")
        )
        return docs_df.withColumn("text", text_col)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("first", keep_texts), ("second", fail_once)]
    )
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda *_: spark)
    data_dir = write_data_folder(tmp_path, [(1, "a"), (2, None)])
    output_dir = str(tmp_path / "output")
    with pytest.raises(Exception, match="made to fail"):
        corpus_pipeline.run(spark, data_dir, output_dir)
    corpus_pipeline.main(["--data", data_dir, "--output", output_dir])
    assert calls == ["keep_texts", "fail_once", "fail_once"]
    assert capsys.readouterr().out.endswith("first: 1 documents\nsecond: 1 documents\n")

    with pytest.raises(ValueError, match="other inputs"):
        corpus_pipeline.run(
            spark,
            write_data_folder(tmp_path, [(1, generate_prose(1, 100))]),
            output_dir,
        )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_folder(tmp_path)).isEmpty()


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_handle_edge_case_rows_and_conflicting_columns(
    spark, tmp_path, name, stage
):
    base_df = make_docs_df(spark, [generate_prose(1, 30_000, 10**6), *EDGE_CASE_TEXTS])
    invalid_utf8 = F.concat(
        F.lit(generate_prose(2, 50)), F.unhex(F.lit("FF")).cast("string")
    )
    null_id_df = base_df.limit(1).withColumns(
        {"doc_id": F.lit(None), "text": invalid_utf8}
    )
    docs_df = (
        base_df.union(base_df)
        .union(null_id_df)
        .withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))
    )
    result_df = stage(
        spark,
        docs_df,
        write_data_folder(tmp_path, benchmark=[(1, QUESTION), (None, None)]),
    )
    rows = result_df.collect()
    assert result_df.columns[: len(docs_df.columns)] == docs_df.columns
    assert {0, None} <= {row["doc_id"] for row in rows}
    overwritten_columns = {
        column for column in CONFLICTING_COLUMNS if rows[0][column] != "mine"
    }
    assert overwritten_columns == (
        {"token_ids", "n_tokens"} if name == "byte_pair_encoding" else set()
    )

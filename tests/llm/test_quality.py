"""Tests for quality ledger metrics (against a Python reference), policies and rule ablations."""

from collections import Counter

import pytest
from pyspark.errors import SparkRuntimeException

from ordersieve.llm.quality import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    QualityPolicy,
    compute_rule_ablations,
    apply_policy,
    build_ledger,
    compare_policies,
    filter_by_policy,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_df,
    generate_random_strings,
    generate_prose,
    split_on_whitespace,
)

CLEAN_TEXT = generate_prose(1, 200)
SYMBOL_HEAVY_TEXT = CLEAN_TEXT.replace(" ", "# ")


def reference_counts(text):
    words = split_on_whitespace(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + k
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for k in range(5)
            }
        ),
    }


def test_metrics_match_reference_counts(spark):
    fragments = ["a ", "a ", "b ", "A ", "\n", "\r\n", "&| ", "🙂 ", "\u00a0"]
    long_texts = (
        generate_prose(2, 60_000),
        "again " * 60_000,
        "x" * 500_000,
        "line\n" * 50_000,
    )
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(fragments, 300, 60),
        *long_texts,
        "." + " " * 300_000 + "x",
    ]
    for text, row in zip(
        texts,
        collect_sorted_by_id(build_ledger(make_docs_df(spark, texts))),
        strict=True,
    ):
        assert reference_counts(text).items() <= row["measured"].items()


def test_each_rule_rejects_matching_low_quality_text(spark):
    failing_text_by_rule = {
        "too_few_words": "only nine words are in this very short text.",
        "repeated_phrases": f"{CLEAN_TEXT} {CLEAN_TEXT}",
        "many_symbols": SYMBOL_HEAVY_TEXT,
        "repeated_line_text": "the same long line\nthe same long line\nother",
        "tiny_words": "a b c d e f g h i j k",
        "giant_words": CLEAN_TEXT.replace(" ", ""),
        "shouting": CLEAN_TEXT.upper(),
        "few_letters": " ".join(map(str, range(100))),
        "broken_encoding": CLEAN_TEXT.replace("a", "\ufffd"),
        "short": generate_prose(3, 49),
        "repeated_lines": "x\nx\n" + "one long line " * 9,
        "bullet_list": "- one\n- two\n• three",
        "trailing_off": "more...\nand more…\nend.",
        "unfinished_lines": "home\nabout\ncontact",
    }
    assert list(failing_text_by_rule) == [rule.name for rule in RULES]
    ledger_df = build_ledger(
        make_docs_df(spark, [CLEAN_TEXT, None, *failing_text_by_rule.values()])
    )
    clean_row, null_row, *rows = collect_sorted_by_id(
        apply_policy(ledger_df, STRICT_POLICY)
    )
    assert (clean_row["kept"], clean_row["failure_bits"], clean_row["policy"]) == (
        True,
        0,
        "strict-1",
    )
    assert null_row["rejected_by"] == "too_few_words,short"
    for rule_name, row in zip(failing_text_by_rule, rows):
        assert rule_name in row["rejected_by"].split(",") and not row["kept"]


def test_repeated_word_ratio_of_exactly_20_percent_passes(spark):
    def make_text(num_filler_words):
        return "a b c d e x a b c d e " + " ".join(
            f"w{n}" for n in range(num_filler_words)
        )

    filtered_df = filter_by_policy(
        make_docs_df(spark, [make_text(39), make_text(38)]), BASE_POLICY
    )
    assert [row["doc_id"] for row in collect_sorted_by_id(filtered_df)] == [0]


def test_saved_ledger_supports_ablations_and_policy_comparison(spark, tmp_path):
    texts = [
        CLEAN_TEXT,
        CLEAN_TEXT,
        CLEAN_TEXT.upper(),
        SYMBOL_HEAVY_TEXT.upper(),
        generate_prose(3, 20),
    ]
    build_ledger(make_docs_df(spark, texts), path=f"{tmp_path}/ledger")
    ledger_df = spark.read.parquet(f"{tmp_path}/ledger")
    ablations = {row[0]: row[1:] for row in compute_rule_ablations(ledger_df).collect()}
    assert ablations["shouting"] == (2, 1, 200, 1 << 6)
    assert ablations["many_symbols"] == (1, 0, 0, 1 << 6 | 1 << 2)
    assert ablations["tiny_words"] == (0, 0, 0, None)
    comparison_df = compare_policies(ledger_df, STANDARD_POLICY, STRICT_POLICY)
    assert sorted(map(tuple, comparison_df.collect())) == [
        (False, False, 2, 400, 1 << 6 | 1 << 2),
        (True, False, 1, 20, 1 << 9),
        (True, True, 2, 400, 0),
    ]


def test_apply_policy_raises_on_missing_or_duplicate_rules(spark):
    ledger_df = build_ledger(make_docs_df(spark, [CLEAN_TEXT]), rules=BASE_POLICY.rules)
    with pytest.raises(SparkRuntimeException, match="lacks rules"):
        apply_policy(ledger_df, STANDARD_POLICY).collect()
    with pytest.raises(ValueError):
        apply_policy(ledger_df, QualityPolicy("twice", [RULES[0], RULES[0]]))

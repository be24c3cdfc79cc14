"""Tests for benchmark overlap detection against a brute-force sliding-window reference."""

import re
from itertools import combinations

import pytest

from ordersieve.llm.decontamination import Benchmark, WindowMatcher
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_df,
    generate_random_strings,
    lower_ascii,
    generate_prose,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def reference_overlap(text, items, window):
    words = re.findall(WORD_PATTERN, lower_ascii(text))
    hit_positions = set()
    matched_ids = set()
    for item_id, item_text in items:
        item_words = re.findall(WORD_PATTERN, lower_ascii(item_text))
        size = min(window, len(item_words))
        windows = {
            tuple(item_words[i : i + size]) for i in range(len(item_words) - size + 1)
        } - {()}
        for i in range(len(words)):
            if tuple(words[i : i + size]) in windows:
                hit_positions.update(range(i, i + size))
                matched_ids.add(item_id)
    return {
        "n_words": len(words),
        "n_hit": len(hit_positions),
        "item_ids": sorted(map(str, matched_ids - {None})),
        "contaminated": bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    }


def make_items_df(spark, rows):
    return spark.createDataFrame(rows, "item_id long, text string")


@pytest.mark.parametrize("max_automaton_bytes", [2**20, 40])
def test_overlap_matches_brute_force_with_single_or_multiple_passes(
    spark, max_automaton_bytes
):
    items = [
        (10, "a b, A é b"),
        (9, "b b"),
        (9, "É"),
        (None, "é é a"),
        (3, None),
        (4, "?!"),
    ]
    items += [(2, "ab"), (11, "a b a b a b b b a a"), (11, "a b a b a b b b a a")]
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_strings(
            ["a ", "B ", "b", "é ", "É_", "... ", "\n", "🙂"], 400, 40
        ),
    ]
    benchmark = Benchmark(
        make_items_df(spark, items),
        window_words=3,
        max_automaton_bytes=max_automaton_bytes,
    )
    for text, row in zip(
        texts,
        collect_sorted_by_id(benchmark.find_overlap(make_docs_df(spark, texts))),
        strict=True,
    ):
        assert reference_overlap(text, items, 3).items() <= row.items()
        matched_text = " ".join(
            text[span["start"] : span["end"]] for span in row["hit_spans"]
        )
        assert len(re.findall(WORD_PATTERN, lower_ascii(matched_text))) == row["n_hit"]


@pytest.mark.parametrize("window", [1, 2, 4, 7, 13])
def test_matcher_finds_windows_at_any_item_offset(window):
    words = [f"w{n}" for n in range(31)]
    items = [("long", " ".join(words)), ("tail", " ".join(words[9:]))]
    items += [
        (f"short{size}", " ".join(words[7 : 7 + size])) for size in (1, 7, 12, 13)
    ]
    matcher = WindowMatcher(items, window)
    for start, stop in combinations(range(len(words) + 1), 2):
        passage = " ".join(words[start:stop])
        for text in passage, f"x {passage} y {passage}z":
            expected = reference_overlap(text, items, window)
            del expected["contaminated"]
            assert expected.items() <= matcher.overlap(text.encode()).items(), text


def test_spans_index_original_text_for_questions_and_answers(spark):
    items = spark.createDataFrame(
        [("q1", "What is 2+2?", "It is four")], ["item_id", "q", "a"]
    )
    text = "🙂 Quiz:  WHAT is 2 + 2 ??? Well, it_is\nfour."
    (row,) = collect_sorted_by_id(
        Benchmark(items, text_columns=("q", "a")).find_overlap(
            make_docs_df(spark, [text])
        )
    )
    passages = [text[span["start"] : span["end"]] for span in row["hit_spans"]]
    assert passages == ["WHAT is 2 + 2", "it_is\nfour"]
    assert row["item_ids"] == ["q1"]


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    item_words = [f"w{n}" for n in range(30)]
    passage = " ".join(item_words[5:18])
    too_short = " ".join(item_words[:12])
    texts = [passage + " x" * 247, passage + " x" * 248, too_short, None]
    docs = make_docs_df(
        spark, [*texts, f"{generate_prose(1, 9999)} {passage}", f"{passage} " * 50_000]
    )
    clean_docs = Benchmark(
        make_items_df(spark, [(1, " ".join(item_words))])
    ).drop_contaminated(docs)
    assert [row["doc_id"] for row in collect_sorted_by_id(clean_docs)] == [1, 2, 3, 4]
    assert Benchmark(make_items_df(spark, [])).drop_contaminated(docs).count() == 6

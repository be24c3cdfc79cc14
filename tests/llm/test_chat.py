"""Tests for chat log deduplication and formatting. All conversations are synthetic."""

import random

from ordersieve.llm.chat import (
    PLAIN_TEMPLATE,
    format_conversations,
    deduplicate_conversations,
)


def make_turns_df(spark, rows):
    return spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )


def test_deduplication_matches_brute_force_prefix_comparison(spark):
    rng = random.Random(5)
    choices = [("user", "a"), ("user", "b"), ("use", "ra")]
    logs = {
        conv_id: rng.choices(choices, k=rng.randint(1, 5)) for conv_id in range(150)
    }
    rows = [
        (conv_id, (i - 2) * (1, 7, 900)[conv_id % 3], *turn)
        for conv_id, log in logs.items()
        for i, turn in enumerate(log)
    ]
    expected = {
        (
            min(duplicate_ids := [conv_id for conv_id in logs if logs[conv_id] == log]),
            len(log),
            len(duplicate_ids),
        )
        for log in logs.values()
        if not any(
            len(other) > len(log) and other[: len(log)] == log
            for other in logs.values()
        )
    }
    actual = deduplicate_conversations(make_turns_df(spark, rows + rows[::3])).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_formatting_marks_assistant_loss_spans_and_handles_nulls(spark):
    rows = [
        (1, 0, "user", "Hi 🙂"),
        (2, 1, "assistant", "Hello"),
        (2, 0, "user", "Hi 🙂"),
        (2, 0, "user", "Hi 🙂"),
        (2, None, "assistant", None),
        (None, 0, None, "Lost"),
    ]
    name_collision_df = make_turns_df(spark, rows).selectExpr(
        "*", "1 AS part", "2 AS place", "3 AS conv"
    )
    null_id_conv, full_conv = (
        format_conversations(name_collision_df).orderBy("conv_id").collect()
    )
    assert (null_id_conv.conv_id, null_id_conv.text) == (
        None,
        "<|im_start|>unknown\nLost<|im_end|>\n",
    )
    assert full_conv[:4] == (2, 3, 1, 0)
    assert full_conv.text == (
        "<|im_start|>user\nHi 🙂<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n"
        "<|im_start|>assistant\n<|im_end|>\n"
    )
    assert [full_conv.text[start:end] for start, end in full_conv.loss_spans] == [
        "Hello<|im_end|>\n",
        "<|im_end|>\n",
    ]


def test_tied_turns_are_all_kept_in_deterministic_order(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 4, "user", "b"),
        (2, 4, "user", "a"),
    ]
    (row,) = format_conversations(make_turns_df(spark, rows), PLAIN_TEMPLATE).collect()
    assert row[:3] == (1, 2, 2) and sorted(row.text.split("\n\n")) == [
        "",
        "user: a",
        "user: b",
    ]


def test_long_conversation_is_split_into_parts_and_its_prefixes_are_dropped(spark):
    texts = [*map(str, range(2499)), "long " * 100_000]
    rows = [
        (n_turns, i, "user", texts[i])
        for n_turns in (1024, 2048, 2500)
        for i in range(n_turns)
    ]
    parts = (
        format_conversations(make_turns_df(spark, rows), PLAIN_TEMPLATE, 1000)
        .orderBy("part")
        .collect()
    )
    assert [(row.conv_id, row.part) for row in parts] == [
        (2500, 0),
        (2500, 1),
        (2500, 2),
    ]
    assert "".join(row.text for row in parts) == "".join(
        f"user: {text}\n\n" for text in texts
    )

"""Tests for byte-pair encoding and token counts against tokenizer libraries run on unsplit texts."""

import base64
import hashlib
import os
import struct
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from ordersieve.llm.batches import split_by_byte_size
from ordersieve.llm.bpe import SPLIT_PATTERN, BytePairCodec, decode_ids, encode_texts
from ordersieve.llm.merge_replay import Vocabulary
from ordersieve.llm.token_counts import TokenCounter, count_tokens
from ordersieve.llm.tokenizer_files import tokenizer_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    make_docs_df,
    generate_random_strings,
    generate_prose,
)

TEXT_FRAGMENTS = [
    *"  \n\t\r'sa1.é🙂漢\u00a0\u2003\u0301\x1c\u2581",
    "the",
    "ll",
    " of",
    "<|endoftext|>",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *generate_random_strings(TEXT_FRAGMENTS, 800, 30),
    generate_prose(1, 40_000),
    "ab" * 3000,
    " " * 3000,
]
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def read_tokenizer_file(name):
    return Path(os.environ["TOKENIZER_DIR"], name).read_bytes()


def make_reference_encoder(ranks, pattern=SPLIT_PATTERN):
    encoding = tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_encoding_matches_tiktoken_and_round_trips(spark, name):
    lines = map(bytes.split, read_tokenizer_file(name).splitlines())
    encode = make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )
    codec = BytePairCodec.from_rank_file(spark, tokenizer_path(name))
    rows = collect_sorted_by_id(
        codec.encode_with_digests(make_docs_df(spark, TEXTS), batch_bytes=5000)
    )
    for text, row in zip(TEXTS, rows, strict=True):
        ids = encode(text or "")
        assert (row["token_ids"], row["n_tokens"]) == (ids, len(ids))
        assert (
            row["ids_sha256"]
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert (
            row["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
        )


@settings(deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text("ab c", max_size=30)), st.sampled_from([SPLIT_PATTERN, r"[\s\S]+"])
)
def test_overlapping_pairs_and_unreachable_tokens_match_tiktoken(texts, pattern):
    merged_tokens = (
        b"aa",
        b"ab",
        b"aaaa",
        b"abab",
        b"aab",
        b"b a",
        b"  ",
        b"ccc",
        b"aaa",
    )
    ranks = BYTE_RANKS | {token: 256 + i for i, token in enumerate(merged_tokens)}
    vocabulary = Vocabulary(ranks)
    ids = encode_texts(pa.array(texts, pa.string()), vocabulary, pattern)
    assert ids.to_pylist() == list(map(make_reference_encoder(ranks, pattern), texts))
    assert decode_ids(ids, vocabulary).to_pylist() == [text.encode() for text in texts]


@pytest.mark.parametrize("neighbour", ["a", "1"])
def test_letter_and_digit_classes_match_tiktoken_for_all_code_points(neighbour):
    # `neighbour` merges with any following byte, so the token IDs reveal a word boundary after it.
    ranks = BYTE_RANKS | {
        neighbour.encode() + byte: 256 + rank for byte, rank in BYTE_RANKS.items()
    }
    code_points = [*range(0xD800), *range(0xE000, 0x110000)]
    texts = [
        neighbour.join(map(chr, code_points[i : i + 999]))
        for i in range(0, len(code_points), 998)
    ]
    ids = encode_texts(pa.array(texts), Vocabulary(ranks)).to_pylist()
    encode = make_reference_encoder(ranks)
    assert [
        hex(ord(text[0])) for text, actual in zip(texts, ids) if actual != encode(text)
    ] == []


def test_unknown_and_null_ids_decode_to_null(spark):
    id_lists = [[104, 105], [], None, [104, None], [256], [-1], [195]]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "ids array<int>"
    ).coalesce(1)
    decoded_df = ids_df.select(
        BytePairCodec(spark, Vocabulary(BYTE_RANKS)).decoded("ids")
    )
    assert [row[0] for row in decoded_df.collect()] == [
        b"hi",
        b"",
        None,
        None,
        None,
        None,
        b"\xc3",
    ]


def test_vocabulary_rejects_missing_bytes_and_invalid_merge_order():
    with pytest.raises(ValueError, match="256 bytes"):
        Vocabulary({b"a": 0})
    with pytest.raises(ValueError, match="order of merging"):
        Vocabulary(BYTE_RANKS | {b"abc": 256, b"ab": 257})


@pytest.mark.parametrize(
    "name", ["word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_splitting_texts_preserves_token_counts(spark, name):
    full_texts = [text or "" for text in TEXTS]
    if name.endswith(".json"):
        tokenizer = Tokenizer.from_buffer(read_tokenizer_file(name))
        encoded = tokenizer.encode_batch(full_texts, add_special_tokens=False)
    else:
        encoded = SentencePieceProcessor(model_proto=read_tokenizer_file(name)).encode(
            full_texts
        )
    assert TokenCounter(name, read_tokenizer_file(name)).rule.spaces
    rows = collect_sorted_by_id(
        count_tokens(make_docs_df(spark, TEXTS), tokenizer_path(name), batch_bytes=5000)
    )
    assert [row["n_tokens"] for row in rows] == list(map(len, encoded))
    assert [row["n_bytes"] for row in rows] == [
        len(text.encode()) for text in full_texts
    ]


def test_texts_are_not_split_when_tokens_can_span_spaces():
    whole_text_tokenizer = Tokenizer(models.WordLevel({"?": 0}, unk_token="?"))
    counter = TokenCounter("whole.json", whole_text_tokenizer.to_str().encode())
    assert counter.count(pa.array(["a b c", "", " d\ne"])).to_pylist() == [1, 0, 1]


def test_batches_are_balanced_by_byte_size():
    texts = pa.array(["x" * 100] * 3 + ["y"] * 300 + [""])
    assert [len(batch) for batch in split_by_byte_size(texts, 250)] == [2, 101, 201]
    assert [len(batch) for batch in split_by_byte_size(pa.array(["", ""]), 250)] == [2]

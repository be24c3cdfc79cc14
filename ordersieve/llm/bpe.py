"""Byte-level BPE encoding and decoding.

Each task reads its partition in large batches, deduplicates the words in each batch, and applies
the BPE merges to all of them at once (`merge_replay`). No shuffle is needed, and each distinct
word is encoded once per batch regardless of its frequency.
"""

import hashlib
import sys
from collections.abc import Iterator
from functools import cache, lru_cache, partial
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm.batches import (
    ASCII_WHITESPACE,
    split_by_byte_size,
    split_before_whitespace,
    from_byte_buffer,
    lengths_to_offsets,
    make_batched_text_udf,
)
from ordersieve.llm.columns import text_of, with_struct_fields
from ordersieve.llm.merge_replay import Vocabulary, encode_words
from ordersieve.llm.tokenizer_files import read_tokenizer_file
from ordersieve.llm.workers import ship_package

# Pre-tokenization regex used by GPT-2 and derived tokenizers.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

BATCH_BYTES = 8 * 2**20
_BYTES_PER_SPLIT = 2**18
_ROWS_PER_DECODE = 256
_NONCHARACTER = "\uffff"
_ROUND_TRIP_SCHEMA = (
    "token_ids array<int>, n_tokens long, ids_sha256 string, decoded_sha256 string"
)

_parse_vocabulary = lru_cache(maxsize=4)(Vocabulary.from_rank_file)


class BytePairCodec:
    """Encodes text to token ids and decodes it back. Special tokens are not supported.

    Each match of `pattern` is encoded independently. As in tiktoken, characters newer than Arrow's
    Unicode tables do not match the pattern's letter or digit classes.
    """

    def __init__(
        self, spark: SparkSession, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
    ) -> None:
        ship_package(spark)
        self.pattern = pattern
        self._vocabulary = spark.sparkContext.broadcast(vocabulary)

    @classmethod
    def from_rank_file(
        cls, spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
    ) -> Self:
        """Load a codec from a `.tiktoken` file."""
        return cls(spark, _parse_vocabulary(read_tokenizer_file(spark, path)), pattern)

    def encode(
        self, docs: DataFrame, text_column: str = "text", batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Add a `token_ids` array column, which is empty for null or empty text."""
        encode = partial(_encode, self._vocabulary, self.pattern)
        token_ids = make_batched_text_udf(encode, "array<int>", batch_bytes)(
            text_of(text_column)
        )
        return with_struct_fields(docs, F.struct(token_ids.alias("token_ids")))

    def decoded(self, token_ids: Column | str) -> Column:
        """Decode an id array to bytes, or null if the array is null or has a null or unknown id.

        A complete sequence decodes to the original UTF-8. A partial one may end mid-character.
        """
        vocabulary = self._vocabulary

        @F.arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            return decode_ids(id_lists, vocabulary.value)

        return decode(token_ids)

    def encode_with_digests(
        self, docs: DataFrame, text_column: str = "text", batch_bytes: int = BATCH_BYTES
    ) -> DataFrame:
        """Add `token_ids` (as in `encode`), `n_tokens`, and two SHA-256 hex digests.

        `ids_sha256` hashes the ids as little-endian unsigned 32-bit integers. The same worker also
        decodes the ids: `decoded_sha256` equals the text's digest if the round trip is lossless.
        """
        round_trip = partial(_round_trip, self._vocabulary, self.pattern)
        return with_struct_fields(
            docs,
            make_batched_text_udf(round_trip, _ROUND_TRIP_SCHEMA, batch_bytes)(
                text_of(text_column)
            ),
        )


def encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> pa.Array:
    """Encode each text as a list of token ids."""
    # Only the default pattern is guaranteed not to match across these chunk boundaries.
    chunks = split_before_whitespace(
        texts, ASCII_WHITESPACE if pattern == SPLIT_PATTERN else b""
    )
    words_per_chunk = pa.chunked_array(
        _pretokenize(chunks.distinct, pattern), pa.large_list(pa.large_string())
    ).combine_chunks()
    words = words_per_chunk.flatten().dictionary_encode()
    ids_per_word = encode_words(words.dictionary, vocabulary)
    ids_per_chunk = _concat_lists(
        ids_per_word, words.indices.to_numpy(), _list_offsets(words_per_chunk)
    )
    return _concat_lists(ids_per_chunk, chunks.codes, chunks.offsets)


def decode_ids(id_lists: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Decode each id list to bytes, or null if the list is null or has a null or unknown id."""

    def decode_batch(batch: pa.Array) -> pa.Array:
        ids = pc.fill_null(batch.flatten(), -1).to_numpy()
        valid_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(vocabulary.tokens)))
        tokens = pa.LargeListArray.from_arrays(
            _list_offsets(batch),
            vocabulary.tokens.take(valid_ids),
            mask=batch.is_null(),
        )
        return pc.binary_join(tokens, pa.scalar(b"", pa.large_binary()))

    starts = range(0, len(id_lists), _ROWS_PER_DECODE)
    decoded_batches = [
        decode_batch(id_lists.slice(start, _ROWS_PER_DECODE)) for start in starts
    ]
    return pa.chunked_array(decoded_batches, pa.large_binary()).combine_chunks()


def _encode(vocabulary: Broadcast, pattern: str, texts: pa.Array) -> pa.Array:
    return encode_texts(texts, vocabulary.value, pattern)


def _round_trip(vocabulary: Broadcast, pattern: str, texts: pa.Array) -> pa.Array:
    def compute_digests(values: pa.Array) -> list[str]:
        return [hashlib.sha256(value.as_buffer()).hexdigest() for value in values]

    token_ids = _encode(vocabulary, pattern, texts)
    offsets = _list_offsets(token_ids)
    flat_ids = token_ids.flatten().to_numpy().astype("<i4", copy=False)
    fields = {
        "token_ids": token_ids,
        "n_tokens": np.diff(offsets),
        "ids_sha256": compute_digests(
            from_byte_buffer(flat_ids.view(np.uint8), 4 * offsets)
        ),
        "decoded_sha256": compute_digests(decode_ids(token_ids, vocabulary.value)),
    }
    return pa.record_batch(fields).to_struct_array()


def _pretokenize(chunks: pa.Array, pattern: str) -> Iterator[pa.Array]:
    """Split each chunk into words, in small batches to limit the Python strings held in memory."""
    compiled = regex.compile(pattern)
    if compiled.groups or compiled.fullmatch(""):
        raise ValueError(
            "a split pattern must neither capture groups nor match the empty text"
        )
    for batch in split_by_byte_size(chunks, _BYTES_PER_SPLIT):
        texts = batch.to_pylist()
        matches = list(map(compiled.findall, texts))
        is_printable = pc.utf8_is_printable(pc.utf8_trim_whitespace(batch))
        for i in np.flatnonzero(
            pc.invert(pc.or_(is_printable, pc.string_is_ascii(batch)))
        ):
            masked = texts[i].translate(_build_new_character_masks())
            matches[i] = [
                texts[i][slice(*match.span())] for match in compiled.finditer(masked)
            ]
        words = pa.array(list(chain.from_iterable(matches)), pa.large_string())
        yield pa.LargeListArray.from_arrays(
            lengths_to_offsets(list(map(len, matches))), words
        )


@cache
def _build_new_character_masks() -> dict[int, str]:
    """Map each character known to `regex` but not yet to Arrow to a Unicode noncharacter."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4").tobytes()
    visible = pa.array(
        regex.findall(r"[^\p{C}\p{Z}]", code_points.decode("utf-32-le", "ignore"))
    )
    unknown_to_arrow = visible.filter(pc.invert(pc.utf8_is_printable(visible)))
    return dict.fromkeys(map(ord, unknown_to_arrow.to_pylist()), _NONCHARACTER)


def _concat_lists(
    lists: pa.Array, indices: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Gather `lists` by `indices` and concatenate them within each group defined by `offsets`."""
    gathered = lists.cast(pa.list_(pa.int32())).take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return lengths_to_offsets(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())

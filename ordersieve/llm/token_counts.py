"""Token counting with a pretrained tokenizer, using Arrow UDFs that return only the counts.

Texts are split at token boundaries, so the tokenizer never holds a long text's full encoding in
memory. Each distinct chunk in a batch is encoded once, in calls of equal byte size.
"""

import os
from dataclasses import dataclass
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ordersieve.llm.batches import (
    ASCII_WHITESPACE,
    split_by_byte_size,
    split_before_whitespace,
    lengths_to_offsets,
    make_batched_text_udf,
)
from ordersieve.llm.columns import text_of, with_struct_fields
from ordersieve.llm.tokenizer_files import read_tokenizer_file
from ordersieve.llm.workers import ship_package

BATCH_BYTES = 16 * 2**20
_BYTES_PER_CALL = 2**16

# A split rule is only used with a tokenizer if it preserves the token counts of these texts.
_PROBE_TEXTS = (
    "It's one of the best in the world, isn't it? We'll see: 1 234 567.89 %",
    " two  spaces,\ttabs\t\tand   runs \n of white space \r\n\r\n",
    "def f(x):\n    return x;\n}\n\n# Title.\n\n- item ,\n",
    "Ünï cödé e\u0301 \u0301x ΟΔΟΣ Σ 漢字 かな\u00a0 🙂 ▁ <|endoftext|> <s> x",
)


@dataclass(frozen=True)
class SplitRule:
    """Split text before `spaces`, and prepend `lead` when encoding every chunk but the first.

    Some tokenizers add a start-of-input marker, which then attaches to `lead` instead of the chunk.
    """

    spaces: bytes
    lead: str = ""


_SPLIT_RULES = (
    SplitRule(ASCII_WHITESPACE),
    SplitRule(b" "),
    SplitRule(b" ", lead="a"),
    SplitRule(b""),
)


class TokenCounter:
    """Count tokens with the finest `SplitRule` safe for the tokenizer, falling back to no splitting."""

    def __init__(self, name: str, content: bytes) -> None:
        if name.endswith(".json"):
            tokenizer = Tokenizer.from_buffer(content)
            tokenizer.no_truncation()
            tokenizer.no_padding()
            self._encode = partial(
                tokenizer.encode_batch_fast, add_special_tokens=False
            )
        else:
            processor = SentencePieceProcessor(model_proto=content)
            self._encode = partial(processor.encode, num_threads=1)
        probes = pa.array(_PROBE_TEXTS)
        expected = self._lengths(probes)
        self.rule = next(
            rule for rule in _SPLIT_RULES if all(self._count(probes, rule) == expected)
        )

    def count(self, texts: pa.Array) -> pa.Array:
        return pa.array(self._count(texts, self.rule))

    def _count(self, texts: pa.Array, rule: SplitRule) -> np.ndarray:
        chunks = split_before_whitespace(texts, rule.spaces)
        lengths = self._lengths(chunks.distinct, rule.lead)[chunks.codes]
        if rule.lead:
            first_indices = np.unique(chunks.offsets)[:-1]
            lengths[first_indices] = self._lengths(
                chunks.distinct.take(chunks.codes[first_indices])
            )
        return np.diff(lengths_to_offsets(lengths)[chunks.offsets])

    def _lengths(self, texts: pa.Array, prefix: str = "") -> np.ndarray:
        lengths = []
        for batch in split_by_byte_size(texts, _BYTES_PER_CALL):
            lengths += map(
                len, self._encode([prefix + text for text in batch.to_pylist()])
            )
        return np.array(lengths, np.int32) - len(self._encode([prefix])[0])


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text: str = "text",
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add `n_tokens` and the UTF-8 size `n_bytes`; both are 0 for null or empty text.

    `tokenizer_path` is a Hugging Face tokenizers `.json` file or a SentencePiece `.model` file.
    No truncation or padding is applied, and no BOS or EOS token is added. Special token strings
    that appear in the text get the tokenizer library's default handling.
    """
    if not tokenizer_path.endswith((".json", ".model")):
        raise ValueError(f"{tokenizer_path} is neither a .json nor a .model file")
    spark = docs.sparkSession
    ship_package(spark)
    content = spark.sparkContext.broadcast(read_tokenizer_file(spark, tokenizer_path))
    count_udf = make_batched_text_udf(
        partial(_count, tokenizer_path, content), "long", batch_bytes
    )
    text_col = text_of(text)
    sizes = F.octet_length(text_col).cast("long").alias("n_bytes"), count_udf(
        text_col
    ).alias("n_tokens")
    return with_struct_fields(docs, F.struct(*sizes))


_get_worker_counter = cache(TokenCounter)


def _count(name: str, content: Broadcast, texts: pa.Array) -> pa.Array:
    # Spark already runs one task per core, so a thread pool per task would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return _get_worker_counter(name, content.value).count(texts)

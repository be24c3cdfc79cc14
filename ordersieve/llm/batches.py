"""Helpers for processing Arrow batches of text within a Spark task."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

ASCII_WHITESPACE = b" \t\n\v\f\r"

# Non-ASCII Unicode whitespace, and the metaspace symbol that SentencePiece uses for a space.
_UNICODE_WHITESPACE = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_METASPACE_CODE_POINT = 0x2581
_WHITESPACE_LAST_BYTES = [
    chr(c).encode()[-1]
    for c in (*ASCII_WHITESPACE, *_UNICODE_WHITESPACE, _METASPACE_CODE_POINT)
]


def make_batched_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array], return_type: str, batch_bytes: int
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls `batch_fn` on about `batch_bytes` of text at a time.

    Spark sizes batches primarily by row count, which is a poor proxy for memory usage.
    """

    @F.arrow_udf(return_type)
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(batch_fn, split_by_byte_size(texts, batch_bytes))

    return process_batches


def split_by_byte_size(texts: pa.Array, batch_bytes: int) -> Iterator[pa.Array]:
    """Split `texts` into similarly sized slices that exceed `batch_bytes` by at most one text."""
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy())
    target_offsets = np.linspace(
        0, offsets[-1], offsets[-1] // batch_bytes + 1, endpoint=False
    )
    split_indices = np.unique([*np.searchsorted(offsets, target_offsets), len(texts)])
    return (texts[start:stop] for start, stop in pairwise(split_indices))


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the final end index."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of `texts`, and their offsets in it."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary_array.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. The inverse of `to_byte_buffer`."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Chunks(NamedTuple):
    """Dictionary-encoded text chunks.

    Text `i` concatenates `distinct[code]` for each code in `codes[offsets[i] : offsets[i + 1]]`.
    """

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_before_whitespace(
    texts: pa.Array, delimiters: bytes = ASCII_WHITESPACE
) -> Chunks:
    """Split texts before each whitespace run that starts with one of `delimiters`.

    Common tokenizers never merge across such a boundary, and it never falls inside a character.
    Most chunks in a batch are duplicates, so encoding only distinct chunks saves most of the work.
    """
    data, text_offsets = to_byte_buffer(texts)
    is_delimiter = np.isin(np.arange(256), list(delimiters))
    ends_word = np.isin(np.arange(256), _WHITESPACE_LAST_BYTES, invert=True)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_delimiter[data[1:]] & ends_word[data[:-1]]
    is_boundary[text_offsets] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    encoded = from_byte_buffer(data, chunk_offsets).dictionary_encode()
    distinct = encoded.dictionary.cast(pa.large_string())
    return Chunks(
        distinct,
        encoded.indices.to_numpy(),
        np.searchsorted(chunk_offsets, text_offsets),
    )

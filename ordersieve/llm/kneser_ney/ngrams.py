"""Tokenization, n-gram extraction and sharding logic shared by counting and scoring.

N-grams are stored as an array with one row per word position, in text order, and one column per
n-gram. A word's id is `rank * shards + home_shard`, where `home_shard` is the shard it hashes to
and `rank` is its rank within that shard by descending count. This gives frequent words small ids
without a global sort.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from ordersieve.llm.kneser_ney.hash_arrays import hash_columns, look_up_hashes

BATCH_BYTES = 6 * 2**20
UNKNOWN_WORD_ID = -1

# An n-gram's count, then its statistics as a context: the total count of its continuations and
# the number of continuations with counts of 1, 2 and 3+.
STATISTICS = ("count", "total", "ones", "twos", "more")

_TOKENS_PER_STEP = 2**19
_TOKENS_PER_SLICE = 2**14


class TokenBatch:
    """A batch of texts tokenized on ASCII whitespace, with ASCII letters lowercased.

    Each text ends with an empty-string token, which also serves as start-of-text padding.
    """

    def __init__(self, texts: pa.Array) -> None:
        end_token = pa.scalar("", texts.type)
        space = pa.scalar(" ", texts.type)
        terminated = pc.binary_join_element_wise(
            pc.ascii_lower(texts), end_token, space
        )
        words = pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated))
        encoded = words.flatten().dictionary_encode()
        distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        self.word_hashes = np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64
        )
        self.codes = encoded.indices.to_numpy()
        self.offsets = words.offsets.to_numpy()

    def ngrams(
        self, order: int, chunk_size: int = _TOKENS_PER_STEP
    ) -> Iterator[np.ndarray]:
        """Return the n-gram ending at each token as indices into `word_hashes`, in bounded chunks."""
        rows = [self.codes]
        for _ in range(order - 1):
            rows.insert(0, np.roll(rows[0], 1))
            rows[0][self.offsets[:-1]] = self.codes[-1]
        num_chunks = len(self.codes) // chunk_size + 1
        return map(np.stack, zip(*[np.array_split(row, num_chunks) for row in rows]))


@dataclass(frozen=True)
class ModelLayout:
    """Storage layout of a model: a vocabulary table and one table per n-gram order."""

    uri: str
    order: int
    shards: int

    def table(self, length: int) -> str:
        """Return the table URI for n-grams of this length, or the vocabulary URI for length 0."""
        return f"{self.uri}/{length}-grams" if length else f"{self.uri}/words"

    def width(self, length: int) -> int:
        """Return the number of `STATISTICS` per n-gram. The highest order has no context statistics."""
        return 1 if length in (0, self.order) else len(STATISTICS)

    def home_of(self, word_hashes: np.ndarray) -> np.ndarray:
        return (word_hashes % np.uint64(self.shards)).astype(np.int64)

    def shard_of(self, ngrams: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return each n-gram's shard: the home shard of its last context word, plus a salt.

        This lets n-grams that share a context or suffix be pre-aggregated before the next shuffle.
        To avoid skew from frequent words or phrases, the n-grams of a shard's most frequent word
        are salted across all shards, those of the second across half of them, and so on.
        """
        rank, home_shard = np.divmod(ngrams[pivot_row(len(ngrams))], self.shards)
        salt_buckets = np.maximum(self.shards >> np.clip(rank, 0, 62), 1)
        return (home_shard + (hashes >> 1).view(np.int64) % salt_buckets) % self.shards

    def words(self, word_hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up each word's id and its count in the training corpus."""
        word_ids, counts = look_up_hashes(
            self.table(0), self.home_of(word_hashes), word_hashes, 2
        )
        return np.where(counts > 0, word_ids, UNKNOWN_WORD_ID), counts

    def statistics(self, word_ids: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Look up `STATISTICS` for the n-grams `word_ids[codes]`, one row per statistic (0 if unseen)."""
        length, size = codes.shape
        hashes = np.empty(size, np.uint64)
        shard_ids = np.empty(size, np.min_scalar_type(self.shards))
        for chunk in iter_cache_sized_slices(size):
            ngrams = word_ids.take(codes[:, chunk])
            hashes[chunk] = hash_columns(ngrams)
            shard_ids[chunk] = self.shard_of(ngrams, hashes[chunk])
        return look_up_hashes(self.table(length), shard_ids, hashes, self.width(length))


def iter_cache_sized_slices(size: int) -> Iterator[slice]:
    """Split `size` tokens into slices small enough to be processed within the CPU cache."""
    return (
        slice(start, start + _TOKENS_PER_SLICE)
        for start in range(0, size, _TOKENS_PER_SLICE)
    )


def pivot_row(length: int) -> int:
    """Return the row index of the word used as the shard key for n-grams of this length."""
    return max(length - 2, 0)

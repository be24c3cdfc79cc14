"""Vectorized byte-pair encoding (BPE) that applies each merge to all words of a corpus at once."""

import base64
import heapq
from collections.abc import Mapping
from itertools import pairwise
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ordersieve.llm.batches import to_byte_buffer, find_run_boundaries

_NO_TOKEN = -1
_POSITIONS_PER_STEP = 2**18


class Vocabulary:
    """A byte-level BPE vocabulary. A token's rank is both its id and its merge priority.

    In any context, a token is merged from the same two parts as when its bytes are encoded in
    isolation, so each merge rank maps to exactly one token pair.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        token_by_rank = {rank: token for token, rank in ranks.items()}
        self.tokens = pa.array(
            map(token_by_rank.get, range(max(token_by_rank) + 1)), pa.large_binary()
        )
        self.byte_ranks = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self.pairs = {
            rank: pair
            for token, rank in ranks.items()
            if (pair := _find_last_merge(token, ranks))
        }
        parts = ((part, rank) for rank, pair in self.pairs.items() for part in pair)
        if any(part > rank and part in self.pairs for part, rank in parts):
            raise ValueError(
                "ranks must follow the order of merging: parts before their whole"
            )
        # Append a sentinel larger than any pair key so `searchsorted` always returns a valid index.
        entries = sorted(
            (left << 32 | right, rank) for rank, (left, right) in self.pairs.items()
        )
        self._pair_keys, self._pair_ranks = np.array(
            [*entries, (2**63 - 1, _NO_TOKEN)]
        ).T.copy()

    @classmethod
    def from_rank_file(cls, content: bytes) -> Self:
        """Parse a `.tiktoken` file, where each line has a base64-encoded token and its rank."""
        lines = filter(None, map(bytes.split, content.splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def merges(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the mergeable token pairs and the ranks of those merges."""
        keys = left.astype(np.int64) << 32 | right
        indices = self._pair_keys.searchsorted(keys)
        can_merge = self._pair_keys[indices] == keys
        return can_merge, self._pair_ranks[indices[can_merge]]


def _find_last_merge(
    token: bytes, ranks: Mapping[bytes, int]
) -> tuple[int, int] | None:
    """Return the ranks of the pair that merges into `token`, or None if no merge produces it."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        candidates = map(bytes.__add__, parts, parts[1:])
        merges = [
            (ranks[pair], i) for i, pair in enumerate(candidates) if pair in ranks
        ]
        if not merges:
            return None
        _, i = min(merges)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]
    return (ranks[parts[0]], ranks[parts[1]]) if len(parts) == 2 else None


def encode_words(words: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Encode each word as a list of token ids. Words must be non-empty."""
    return _MergeReplay(words, vocabulary).run()


class _MergeReplay:
    """Apply BPE merges using a linked list of tokens per word and a pair-to-positions inverted index.

    Merges are applied in rank order. Each updates only the positions indexed for its pair, then
    indexes the new pairs formed with adjacent tokens. Stale entries invalidated by an earlier
    merge are skipped lazily.
    """

    def __init__(self, words: pa.Array, vocabulary: Vocabulary) -> None:
        buffer, self.edges = to_byte_buffer(words)
        self.vocabulary = vocabulary
        # The first and last token of each word link to a shared sentinel position with no token.
        sentinel = len(buffer)
        self.tokens = np.append(vocabulary.byte_ranks[buffer], np.int32(_NO_TOKEN))
        self.next = np.arange(1, sentinel + 2, dtype=np.int32)
        self.previous = np.arange(-1, sentinel, dtype=np.int32)
        self.next[self.edges - 1] = self.previous[self.edges] = sentinel
        self.positions: dict[int, list[np.ndarray]] = {}
        self.pending: list[int] = []
        self._take_whole_tokens(words)
        for start in range(0, sentinel, _POSITIONS_PER_STEP):
            self._index(np.arange(start, min(start + _POSITIONS_PER_STEP, sentinel)))

    def run(self) -> pa.Array:
        while self.pending:
            self._merge(heapq.heappop(self.pending))
        token_positions = np.flatnonzero(self.tokens != _NO_TOKEN)
        return pa.LargeListArray.from_arrays(
            token_positions.searchsorted(self.edges), self.tokens[token_positions]
        )

    def _take_whole_tokens(self, words: pa.Array) -> None:
        """Encode each in-vocabulary word as a single token, even if no merges would produce it."""
        ranks = pc.index_in(words.cast(pa.large_binary()), self.vocabulary.tokens)
        is_token = ranks.is_valid().to_numpy(zero_copy_only=False)
        self.tokens[:-1][np.repeat(is_token, np.diff(self.edges))] = _NO_TOKEN
        self.tokens[self.edges[:-1][is_token]] = ranks.drop_null().to_numpy()

    def _index(self, starts: np.ndarray) -> None:
        """Index the mergeable pairs that start at these positions by merge rank."""
        can_merge, ranks = self.vocabulary.merges(
            self.tokens[starts], self.tokens[self.next[starts]]
        )
        if not len(ranks):
            return
        order = ranks.argsort()
        ranks = ranks[order]
        starts = starts[can_merge][order].astype(np.int32)
        boundaries = find_run_boundaries(ranks)
        for rank, (run_start, run_end) in zip(
            ranks[boundaries[:-1]].tolist(), pairwise(boundaries.tolist())
        ):
            self._list(rank, starts[run_start:run_end])

    def _list(self, rank: int, starts: np.ndarray) -> None:
        if rank not in self.positions:
            heapq.heappush(self.pending, rank)
        self.positions.setdefault(rank, []).append(starts)

    def _merge(self, rank: int) -> None:
        left, right = self.vocabulary.pairs[rank]
        starts = np.concatenate(self.positions.pop(rank), dtype=np.intp)
        starts = starts[
            (self.tokens[starts] == left) & (self.tokens[self.next[starts]] == right)
        ]
        if not len(starts):
            return
        if left == right:
            starts = self._without_overlaps(np.unique(starts))
        right_positions = self.next[starts]
        next_positions = self.next[right_positions]
        self.tokens[starts], self.tokens[right_positions] = rank, _NO_TOKEN
        self.next[starts], self.previous[next_positions] = next_positions, starts
        prev_positions = self.previous[starts]
        self._index(
            np.concatenate(
                [starts, prev_positions[self.tokens[prev_positions] != rank]]
            )
        )

    def _without_overlaps(self, starts: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs in runs of a repeated token, keeping every other pair from the left."""
        indices = np.arange(len(starts))
        is_run_start = np.append(True, self.next[starts[:-1]] != starts[1:])
        return starts[
            (indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0
        ]

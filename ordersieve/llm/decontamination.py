"""Detect benchmark contamination in training documents with an Aho-Corasick automaton.

Benchmark items and documents use the same normalisation: A to Z are lowercased, and every
non-alphanumeric ASCII character is a word separator. One automaton indexes all items, so a single
scan of a document finds every candidate match for an item's windows. Documents are not shuffled.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from ordersieve.llm.columns import text_of, unique_column_name, with_struct_fields
from ordersieve.llm.workers import ship_package
from ordersieve.sources.workspace import materialize

_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_SPACE = ord(" ")
_NORMALISATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else _SPACE for byte in range(256)
).lower()

_OVERLAP_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "item_ids": pa.list_(pa.string()),
        "hit_spans": pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()})),
    }
)


class WindowMatcher:
    """Aho-Corasick matcher for the word windows (n-grams) of `(item id, text)` pairs.

    Matches normalised UTF-8 byte by byte. Patterns are space-padded to match whole words only.
    An item shorter than a window is a single pattern. Longer items are split into half-window
    segments, so every window contains a full segment while each word is stored only once.
    """

    def __init__(
        self, items: Iterable[tuple[str | None, str]], window_words: int
    ) -> None:
        self._window_words = window_words
        self._piece_words = (window_words + 1) // 2
        self._first_owner: dict[bytes, str | None] = {}
        self._further_owners: dict[bytes, set[str | None]] = defaultdict(set)
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for item_id, text in items:
            if words := _normalise(text.encode()).split():
                self._add(item_id, words)
        self._automaton.make_automaton()

    def overlap(self, text: bytes, previous_overlap: dict | None = None) -> dict:
        """Compute the overlap of `text` with these items, merged with any `previous_overlap`."""
        normalised = _normalise(text)
        overlap = previous_overlap or {
            "n_words": normalised.count(b" ") - 1,
            "n_hit": 0,
            "item_ids": [],
            "hit_spans": [],
        }
        is_hit = np.zeros(overlap["n_words"], bool)
        windows = set()
        for start, stop, window in self._occurrences(normalised):
            is_hit[start:stop] = True
            windows.add(window)
        if not windows:
            return overlap

        # Normalisation preserves word indices, so they also apply to the original text.
        word_spans = chain.from_iterable(
            map(re.Match.span, _WORD_PATTERN.finditer(text.decode()))
        )
        starts, ends = np.fromiter(word_spans, np.int64).reshape(-1, 2).T.copy()
        for span in overlap["hit_spans"]:
            is_hit[
                starts.searchsorted(span["start"]) : starts.searchsorted(span["end"])
            ] = True
        run_starts, run_stops = (
            np.flatnonzero(np.diff(is_hit, prepend=False, append=False))
            .reshape(-1, 2)
            .T
        )
        item_ids = {*overlap["item_ids"], *map(self._first_owner.get, windows)}
        item_ids.update(*(self._further_owners.get(window, ()) for window in windows))
        return overlap | {
            "n_hit": int(is_hit.sum()),
            "item_ids": sorted(item_ids - {None}),
            "hit_spans": [
                {"start": start, "end": end}
                for start, end in zip(
                    starts[run_starts].tolist(), ends[run_stops - 1].tolist()
                )
            ],
        }

    def _add(self, item_id: str | None, words: list[bytes]) -> None:
        size = min(self._window_words, len(words))
        for window in map(b" ".join, zip(*[words[offset:] for offset in range(size)])):
            if self._first_owner.setdefault(window, item_id) != item_id:
                self._further_owners[window].add(item_id)
        step = self._piece_words if size == self._window_words else size
        for stop in range(step, len(words) + 1, step):
            pattern = b" %b " % b" ".join(words[stop - step : stop])
            self._automaton.add_word(pattern.decode("latin-1"), step)

    def _occurrences(self, normalised: bytes) -> Iterator[tuple[int, int, bytes]]:
        """Yield `(start, stop, window)` for each matched window, as end-exclusive word indices."""
        matches = (
            self._automaton.iter(normalised.decode("latin-1"))
            if self._first_owner
            else ()
        )
        flat_matches = np.fromiter(chain.from_iterable(matches), np.int64)
        if not len(flat_matches):
            return
        match_ends, sizes = flat_matches.reshape(-1, 2).T
        space_offsets = np.flatnonzero(np.frombuffer(normalised, np.uint8) == _SPACE)
        stops = space_offsets.searchsorted(match_ends)
        lookbacks = np.arange(self._piece_words, self._window_words + 1)
        starts = np.unique(stops[sizes == self._piece_words, None] - lookbacks)
        starts = starts[
            (starts >= 0) & (starts + self._window_words < len(space_offsets))
        ]
        candidate_spans = zip(starts, starts + self._window_words)
        for start, stop in chain(zip(stops - sizes, stops), candidate_spans):
            if (
                window := normalised[space_offsets[start] + 1 : space_offsets[stop]]
            ) in self._first_owner:
                yield start, stop, window


def _normalise(text: bytes) -> bytes:
    """Return the lowercased words, separated and surrounded by single spaces."""
    padded = b" %b " % text.translate(_NORMALISATION_TABLE)
    while b"  " in padded:
        padded = padded.replace(b"  ", b" ")
    return padded


@dataclass(frozen=True)
class Benchmark:
    """Benchmark `items` whose `text_columns` (e.g. question and answer) are matched in documents.

    A window is `window_words` consecutive words. A shorter text is a single window, and a text
    without words has none. Rows that share an id form one item. Items with a null id produce hits
    but are omitted from `item_ids`. A document is contaminated if it has at least one hit and the
    hits cover at least `hit_percent` percent of its words.

    The items' total size is computed before they are broadcast. If their text exceeds
    `max_automaton_bytes`, documents are scanned in multiple passes, with the same result. The
    automaton needs about 60 times that size in memory on each worker.
    """

    items: DataFrame
    id_column: str = "item_id"
    text_columns: Sequence[str] = ("text",)
    window_words: int = 13
    hit_percent: int = 5
    max_automaton_bytes: int = 6 * 2**20

    def find_overlap(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add `n_words`, `n_hit`, `item_ids`, `hit_spans` and `contaminated`.

        A word is a hit if it falls within any matched window. `hit_spans` are the runs of hits as
        end-exclusive code-point offsets into the original text. `item_ids` are sorted strings.
        Null or empty text has no words and is not contaminated.
        """
        overlap_column = unique_column_name("overlap")
        overlap = F.col(overlap_column).withField(
            "contaminated", self._is_contaminated(F.col(overlap_column))
        )
        return with_struct_fields(
            self._scan(docs, text_column, overlap_column), overlap
        ).drop(overlap_column)

    def drop_contaminated(
        self, docs: DataFrame, text_column: str = "text"
    ) -> DataFrame:
        """Drop the rows that `find_overlap` flags as contaminated, leaving the rest unchanged."""
        overlap_column = unique_column_name("overlap")
        return (
            self._scan(docs, text_column, overlap_column)
            .where(~self._is_contaminated(F.col(overlap_column)))
            .drop(overlap_column)
        )

    def _is_contaminated(self, overlap: Column) -> Column:
        n_hit = overlap["n_hit"]
        return (n_hit > 0) & (100 * n_hit >= self.hit_percent * overlap["n_words"])

    def _scan(
        self, docs: DataFrame, text_column: str, overlap_column: str
    ) -> DataFrame:
        ship_package(docs.sparkSession)
        docs = docs.withColumn(
            overlap_column, F.lit(None).cast(from_arrow_type(_OVERLAP_TYPE))
        )
        for pass_index, bucket in enumerate(self._parts()):
            if pass_index:
                docs = materialize(docs)
            items = docs.sparkSession.sparkContext.broadcast(
                list(map(tuple, bucket.collect()))
            )
            overlap = _make_overlap_udf(items, self.window_words)(
                text_of(text_column), overlap_column
            )
            docs = with_struct_fields(docs, F.struct(overlap.alias(overlap_column)))
        return docs

    def _parts(self) -> list[DataFrame]:
        """Hash-partition the item ids and texts into enough buckets to keep each automaton small."""
        texts = self.items.select(
            F.col(self.id_column).cast("string").alias("item_id"),
            F.explode(F.array(*map(text_of, self.text_columns))).alias("text"),
        ).distinct()
        total_bytes = texts.agg(
            F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))
        ).first()[0]
        n_buckets = (total_bytes or 0) // self.max_automaton_bytes + 1
        bucket_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_buckets))
        return [texts.where(bucket_id == i) for i in range(n_buckets)]


def _make_overlap_udf(
    items: Broadcast, window_words: int
) -> Callable[[Column, str], Column]:
    @F.arrow_udf(from_arrow_type(_OVERLAP_TYPE))
    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        matcher = _get_worker_matcher(items, window_words)
        for texts, previous_overlaps in batches:
            encoded = (text.as_py() for text in texts.cast(pa.large_binary()))
            yield pa.array(
                list(map(matcher.overlap, encoded, previous_overlaps.to_pylist())),
                _OVERLAP_TYPE,
            )

    return scan


@lru_cache(maxsize=1)
def _get_worker_matcher(items: Broadcast, window_words: int) -> WindowMatcher:
    return WindowMatcher(items.value, window_words)

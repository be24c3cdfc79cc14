"""Train the main text extractor on labelled pages and apply it to new pages."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import chain, compress, count, repeat
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersieve.llm.batches import make_batched_text_udf
from ordersieve.llm.columns import text_of, with_struct_fields
from ordersieve.llm.main_text.crf import SequenceBatch, LinearChainCrf
from ordersieve.llm.main_text.dom import Page
from ordersieve.llm.main_text.features import (
    NUM_TRANSITION_TYPES,
    extract_block_features,
    get_transition_types,
)
from ordersieve.llm.workers import ship_package
from ordersieve.sources.files import Location

MAX_TRAINING_PAGES = 2000
MAX_TRAINING_PAGE_BLOCKS = 1000

# Separate states for boilerplate before, within and after the main text let the model learn that
# an article does not resume after, for example, the comments section.
_STATES = _BEFORE, _MAIN, _INSET, _AFTER = range(4)
_UNKNOWN_FEATURE = 0
_BATCH_BYTES = 2 * 2**20


@dataclass(frozen=True)
class MainTextExtractor:
    """A trained CRF extractor, with on the order of a hundred features and a few weights for each."""

    feature_numbers: Mapping[str, int]
    crf: LinearChainCrf

    @classmethod
    def train(
        cls,
        labelled_pages: DataFrame,
        html: str = "html",
        main_text: str = "main_text",
        max_pages: int = MAX_TRAINING_PAGES,
        max_page_blocks: int = MAX_TRAINING_PAGE_BLOCKS,
    ) -> Self:
        """Train on pages whose `main_text` column contains the expected blocks, one per line.

        The weights are fitted on the driver using a hash-based sample of at most `max_pages` pages.
        Sampled pages with more than `max_page_blocks` blocks are dropped. A null label means that
        the page has no main text. A model trained on no pages extracts nothing.
        """

        @F.arrow_udf(
            "features array<array<string>>, steps array<int>, labels array<int>"
        )
        def build_examples(sources: pa.Array, main_texts: pa.Array) -> pa.Array:
            return pa.array(
                list(
                    map(
                        _build_training_example,
                        sources.to_pylist(),
                        main_texts.to_pylist(),
                    )
                )
            )

        spark = labelled_pages.sparkSession
        ship_package(spark)
        examples = (
            labelled_pages.select(
                text_of(html).alias("html"), text_of(main_text).alias("label")
            )
            .withColumn("draw", F.xxhash64("html", "label"))
            .orderBy("draw")
            .limit(max_pages)
            .repartition(spark.sparkContext.defaultParallelism)
            .select("draw", F.inline(F.array(build_examples("html", "label"))))
            .filter(F.size("steps") <= max_page_blocks)
            .toArrow()
            .sort_by("draw")
        )
        block_features, transition_types, labels = (
            examples[name].combine_chunks().flatten()
            for name in ("features", "steps", "labels")
        )
        encoded_features = block_features.flatten().dictionary_encode()
        feature_to_id = dict(
            zip(encoded_features.dictionary.to_pylist(), count(_UNKNOWN_FEATURE + 1))
        )
        batch = SequenceBatch(
            encoded_features.indices.to_numpy() + 1,
            block_features.value_lengths(),
            transition_types,
        )
        crf = LinearChainCrf.untrained(
            len(_STATES), len(feature_to_id) + 1, NUM_TRANSITION_TYPES
        )
        crf.fit(batch, labels.to_numpy())
        return cls(feature_to_id, crf)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        feature_to_id, *weights = Location(spark, path).read_json()
        return cls(feature_to_id, LinearChainCrf(*map(np.array, weights)))

    def save(self, spark: SparkSession, path: str) -> None:
        weights = self.crf.emissions.tolist(), self.crf.transitions.tolist()
        Location(spark, path).write_json([self.feature_numbers, *weights])

    def extract(self, pages: DataFrame, html: str = "html") -> DataFrame:
        """Add a `text` column with the main text blocks in document order, one per line.

        No shuffle is required. The text is empty if the page is null, empty or has no article.
        Scripts, styles and hidden elements are always excluded. Malformed HTML is parsed on a
        best-effort basis.
        """
        ship_package(pages.sparkSession)
        text = make_batched_text_udf(self.main_texts, "string", _BATCH_BYTES)(
            text_of(html)
        )
        return with_struct_fields(pages, F.struct(text.alias("text")))

    def main_texts(self, sources: pa.Array) -> pa.Array:
        """Extract the main text of each page in a batch."""
        texts = []
        block_features = []
        transition_types = []
        for page in map(Page, sources.to_pylist()):
            texts.append([block.text for block in page.blocks])
            block_features += extract_block_features(page)
            transition_types += get_transition_types(page)
        feature_names = chain.from_iterable(block_features)
        feature_ids = list(
            map(self.feature_numbers.get, feature_names, repeat(_UNKNOWN_FEATURE))
        )
        states = self.crf.decode(
            SequenceBatch(feature_ids, list(map(len, block_features)), transition_types)
        )
        is_main = iter((states == _MAIN).tolist())
        return pa.array(
            ["\n".join(compress(blocks, is_main)) for blocks in texts], pa.string()
        )


def _build_training_example(source: str, main_text: str) -> dict:
    page = Page(source)
    labels = _label_blocks([block.text for block in page.blocks], main_text)
    return {
        "features": extract_block_features(page),
        "steps": get_transition_types(page),
        "labels": labels,
    }


def _label_blocks(blocks: Sequence[str], main_text: str) -> list[int]:
    """Label each block with a CRF state by aligning the blocks with the lines of `main_text`."""
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    matches = SequenceMatcher(None, blocks, lines, autojunk=False).get_matching_blocks()
    main_indices = {
        i for match in matches for i in range(match.a, match.a + match.size)
    }
    first = min(main_indices, default=len(blocks))
    last = max(main_indices, default=0)
    return [
        (
            _MAIN
            if i in main_indices
            else _BEFORE if i < first else _INSET if i < last else _AFTER
        )
        for i in range(len(blocks))
    ]

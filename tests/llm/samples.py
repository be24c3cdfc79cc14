"""Small corpora and helpers for testing the text operators. All texts are synthetic."""

import random
import re
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
BENCHMARK_ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
TURN_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "one",
    "two words",
    "  Leading and TRAILING space  \n",
    "ÉCOLE école İstanbul ΟΔΟΣ straße \u212a e\u0301 \u0301",
    "no\u00a0break\u2003wide\u0085next\u2028line\x1cfile \u3000 \u00a0  x \u2581 y",
    "nul\x00inside \ufeffmark \ufffd broken",
    "🙂🙂 astral 𝒳 漢字かな १२३ ½",
    "it's we'll I'M 'S 12345 3.14 a_b <|endoftext|> <|startoftext|>x <s> </s>",
    "line\r\nline\r\nline\nline\n\n \nline",
    "a a a a a a a a a a a a",
    "aaaaaaaaaaaaaaaaaaaaaaaaa ........... ======== 0000000000\n\n\n\n\n     x",
)


def generate_prose(seed: int, n_words: int, vocab_size: int = 2000) -> str:
    """Generate sentences of pseudo-words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    syllables = "ba de fi go hu ka le mi né pu".split()
    word_ids = (int(vocab_size ** rng.random()) for _ in range(n_words))
    words = (
        "".join(syllables[int(digit)] for digit in str(word_id)) for word_id in word_ids
    )
    return "".join(
        word + rng.choice([*[" "] * 12, ", ", ". ", ".\n"]) for word in words
    ).strip()


def generate_random_strings(
    parts: Iterable[str], count: int, max_parts: int
) -> list[str]:
    """Generate `count` strings, each concatenating up to `max_parts` random items from `parts`."""
    rng, choices = random.Random(count), list(parts)
    return [
        "".join(rng.choices(choices, k=rng.randint(1, max_parts))) for _ in range(count)
    ]


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def make_docs_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with three partitions and sequential IDs starting at 0."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    ).repartition(3)


def collect_sorted_by_id(df: DataFrame) -> list[dict]:
    return df.toArrow().sort_by("doc_id").to_pylist()


def write_data_folder(
    data_dir: Path, documents=(), benchmark=(), conversations=()
) -> str:
    """Write each table's row tuples to Parquet in `data_dir` and return the directory path."""
    tables = {
        "documents": (documents, DOCUMENT_SCHEMA),
        "benchmark": (benchmark, BENCHMARK_ITEM_SCHEMA),
        "conversations": (conversations, TURN_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        records = [dict(zip(schema.names, row)) for row in rows]
        pq.write_table(
            pa.Table.from_pylist(records, schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)

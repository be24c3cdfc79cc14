"""Helpers for locating and reading pretrained tokenizer files."""

import os

from pyspark.sql import SparkSession

from ordersieve.sources.files import Location

# Tokenizers are broadcast, so cap their size. The largest published ones are about 35 MB.
MAX_TOKENIZER_BYTES = 128 * 2**20


def tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path to `filename` in `directory`, which defaults to the local `TOKENIZER_DIR`."""
    return f"{directory or 'file:' + os.path.abspath(os.environ['TOKENIZER_DIR'])}/{filename}"


def read_tokenizer_file(spark: SparkSession, path: str) -> bytes:
    """Read a tokenizer file on the driver. Executors do not need access to it."""
    file = Location(spark, path)
    if file.size() > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer")
    return file.read_bytes()

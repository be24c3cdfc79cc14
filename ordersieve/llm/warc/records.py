"""Hash the records of WARC files, either uncompressed or with one gzip member per record.

A file is split into contiguous, non-overlapping entries. An entry is either a record or an
unparseable byte range that extends to the next well-formed record. Files are streamed, so neither
a file nor a record has to fit in memory.
"""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from functools import reduce
from itertools import islice
from typing import BinaryIO
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ordersieve.llm.workers import open_file, ship_package
from ordersieve.sources.files import Location

_ENTRY_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "hash": pa.binary(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "intact": pa.bool_(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_WARC_MAGIC = b"WARC/1."
_RECORD_START_PATTERN = re.compile(
    b"|".join(map(re.escape, (_GZIP_MAGIC, _WARC_MAGIC)))
)
_BLOCK_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_MAX_HEADER_BYTES = 2**20
_CHUNK_BYTES = 2**14
_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_TASK = 512 * 2**20


def hash_records(spark: SparkSession, replicas: Mapping[str, str]) -> DataFrame:
    """Return the entries of all `.warc` and `.warc.gz` files under each replica's directory.

    `file` is the path relative to that directory and `hash` is the SHA-256 of the stored bytes.
    An entry is `intact` if it is a well-formed record that matches its gzip checksum and block
    digest, where present. `record_id` and `target_uri` are null if they cannot be parsed. An
    empty file yields one zero-length entry that is not intact.
    """
    ship_package(spark)
    listings = [
        _list_files(spark, name, directory) for name, directory in replicas.items()
    ]
    files = reduce(DataFrame.unionByName, listings)
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    num_tasks = max(
        total_bytes // _BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    return files.repartition(num_tasks).mapInArrow(
        _hash_files, from_arrow_schema(_ENTRY_SCHEMA)
    )


def read_entries(stream: BinaryIO) -> Iterator[dict]:
    """Yield the entries of one file. See `hash_records` for the fields."""
    size, offset = stream.seek(0, io.SEEK_END), 0
    if not size:
        yield {
            "offset": 0,
            "length": 0,
            "hash": hashlib.sha256().digest(),
            "intact": False,
        }
    while offset < size:
        headers = {}
        intact = _verify_entry(stream, offset, headers)
        end = (
            _find_next_record(stream, offset + 1, size)
            if intact is None
            else stream.tell()
        )
        stream.seek(offset)
        yield {
            "offset": offset,
            "length": end - offset,
            "hash": _compute_digest(stream, end - offset, "sha256"),
            "record_id": headers.get("warc-record-id"),
            "target_uri": headers.get("warc-target-uri"),
            "intact": bool(intact),
        }
        offset = end


def _list_files(spark: SparkSession, replica: str, directory: str) -> DataFrame:
    reader = spark.read.format("binaryFile")
    files = reader.load(
        directory, recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    root = unquote(Location(spark, directory).uri).rstrip("/")
    return files.select(
        F.lit(replica).alias("replica"),
        F.substr(
            _strip_scheme_and_authority(F.col("path")),
            F.length(_strip_scheme_and_authority(F.lit(root))) + 2,
        ).alias("file"),
        F.col("_metadata.file_path").alias("uri"),
        "length",
    )


def _strip_scheme_and_authority(path: Column) -> Column:
    """Strip the URI scheme and authority, which Hadoop formats inconsistently."""
    return F.regexp_replace(path, "^[^:/]+:(//[^/]*)?", "")


def _hash_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            with open_file(file["uri"]) as stream:
                entries = (file | entry for entry in read_entries(stream))
                while rows := list(islice(entries, _ENTRIES_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(rows, _ENTRY_SCHEMA)


class _MalformedRecordError(Exception):
    """Raised when the input is not a complete, well-formed record."""


class _GzipMember(io.RawIOBase):
    """Reader for one gzip member. At EOF, the underlying stream is positioned just after it."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream = stream
        self._inflater = zlib.decompressobj(zlib.MAX_WBITS | 16)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = b""
        while not content and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._stream.read(
                _CHUNK_BYTES
            )
            if not compressed:
                raise _MalformedRecordError
            content = self._inflater.decompress(compressed, len(buffer))
            self._stream.seek(-len(self._inflater.unused_data), io.SEEK_CUR)
        buffer[: len(content)] = content
        return len(content)


def _verify_entry(
    stream: BinaryIO, offset: int, headers: dict[str, str]
) -> bool | None:
    """Return whether the record at `offset` matches its digest, or None if it is malformed.

    Populates `headers` with any parsed headers and leaves the stream at the end of the record.
    """
    stream.seek(offset)
    is_gzip = stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
    stream.seek(offset)
    try:
        if not is_gzip:
            return _verify_record(stream, headers)
        member = io.BufferedReader(_GzipMember(stream))
        intact = _verify_record(member, headers)
        while member.peek(1):
            intact &= _verify_record(member, {})
        return intact
    except (_MalformedRecordError, zlib.error):
        return None


def _verify_record(stream: BinaryIO, headers: dict[str, str]) -> bool:
    if stream.readline(_MAX_HEADER_BYTES)[:-3] != _WARC_MAGIC:
        raise _MalformedRecordError
    remaining_bytes = _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        if not line.endswith(b"\r\n"):
            raise _MalformedRecordError
        name, _, value = line.decode(errors="replace").partition(":")
        headers[name.lower()] = value.strip()
        remaining_bytes -= len(line)
    if not re.fullmatch("[0-9]{1,18}", length := headers.get("content-length", "")):
        raise _MalformedRecordError
    algorithm, _, expected = headers.get("warc-block-digest", "").lower().partition(":")
    can_verify = algorithm in _BLOCK_DIGEST_ALGORITHMS
    digest = _compute_digest(stream, int(length), algorithm if can_verify else "sha1")
    if stream.read(4) != b"\r\n\r\n":
        raise _MalformedRecordError
    encoded_digests = digest.hex(), base64.b32encode(digest).decode().lower().rstrip(
        "="
    )
    return not can_verify or expected.rstrip("=") in encoded_digests


def _compute_digest(stream: BinaryIO, length: int, algorithm: str) -> bytes:
    digest = hashlib.new(algorithm)
    while length and (chunk := stream.read(min(length, _CHUNK_BYTES))):
        digest.update(chunk)
        length -= len(chunk)
    return digest.digest()


def _find_next_record(stream: BinaryIO, offset: int, size: int) -> int:
    """Return the start of the first well-formed record at or after `offset`, or `size` if none."""
    for start in range(offset, size, _CHUNK_BYTES):
        stream.seek(start)
        for match in _RECORD_START_PATTERN.finditer(
            stream.read(_CHUNK_BYTES + len(_WARC_MAGIC))
        ):
            if _verify_entry(stream, start + match.start(), {}) is not None:
                return start + match.start()
    return size

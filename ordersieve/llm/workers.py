"""Code distribution and shared file access for the Python workers that run the operators."""

import io
import mmap
import uuid
import zipfile
from functools import cache
from importlib import import_module
from pathlib import Path

import pyarrow as pa
import xxhash
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from ordersieve.sources.files import Location
from ordersieve.sources.workspace import create_workspace

_READ_AHEAD_BYTES = 4 * 2**20


@cache
def ship_package(spark: SparkSession, package: str = "ordersieve") -> None:
    """Make `package` importable on all executors, including those added later."""
    root = Path(import_module(package).__file__).parent
    if not root.is_dir():
        return  # The package was submitted as an archive, which Spark already distributes.
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in sorted(root.rglob("*.py")):
            archive.write(source, source.relative_to(root.parent))
    target = Location(spark, create_workspace(spark, package) + ".zip")
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.uri)


def open_file(uri: str) -> io.BufferedReader:
    """Open a shared file as a seekable stream."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    return io.BufferedReader(filesystem.open_input_file(path), _READ_AHEAD_BYTES)


def publish_file(uri: str, content: bytes | memoryview) -> None:
    """Write a shared file atomically. A retried task overwrites it."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    parent_dir = path.rpartition("/")[0]
    temp_path = f"{parent_dir}/_draft-{uuid.uuid4().hex}"
    filesystem.create_dir(parent_dir)
    with filesystem.open_output_stream(temp_path) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def map_file(uri: str) -> pa.Buffer:
    """Memory-map an immutable shared file, so workers on the same host share its pages.

    A locally mounted file is mapped in place. A remote file is first downloaded, once per
    executor, to the SparkFiles root directory. The file must not be empty.
    """
    filesystem, path = fs.FileSystem.from_uri(uri)
    if not isinstance(filesystem, fs.LocalFileSystem):
        path = fetch_if_missing(filesystem, path, Path(SparkFiles.getRootDirectory()))
    # Avoid PyArrow's memory map, which requests every page from the OS each time it is opened.
    with open(path, "rb", buffering=0) as file:
        return pa.py_buffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))


def fetch_if_missing(filesystem: fs.FileSystem, path: str, cache_dir: Path) -> str:
    """Download a file to `cache_dir` unless it is already cached, and return its local path."""
    local_path = cache_dir / xxhash.xxh128_hexdigest(path.encode())
    if not local_path.exists():
        temp_path = cache_dir / uuid.uuid4().hex
        fs.copy_files(path, str(temp_path), filesystem, fs.LocalFileSystem())
        temp_path.replace(local_path)
    return str(local_path)

"""File system operations not provided by Spark's readers and writers.

These use the Hadoop FileSystem API, so they work on any storage that supports Spark checkpoints.
Like checkpoints, they require atomic renames.
"""

import json
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import SparkSession

# Spark's readers skip directories whose names start with an underscore.
_STAGING_DIR = "_drafts"


@dataclass(frozen=True)
class Location:
    """A file or directory on any file system accessible to the session."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def parent(self) -> "Location":
        return Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )

    @property
    def scheme(self) -> str:
        return self._fs.getUri().getScheme()

    @property
    def uri(self) -> str:
        """The fully qualified URI (with scheme and authority), consistent across machines."""
        return self._fs.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        if not self.exists():
            self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return this directory's entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._java_class("FileUtil").stat2Paths(self._fs.listStatus(self._path))
        if not paths:
            return []
        # Fetch all paths as one "{path,path}" string; a Py4J call per entry would be much slower.
        listing = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        parent_dir = paths[0].getParent().toString()
        return f",{listing[1:-1]}".split(f",{parent_dir}/")[1:]

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory to `target`, which must not already exist."""
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def read_bytes(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, content: Any) -> None:
        self.write_text(json.dumps(content))

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create or overwrite a small file, so readers never see a partial write."""
        with TempPath(self.parent / _STAGING_DIR, "draft") as temp_file:
            stream = self._fs.create(temp_file._path)
            try:
                stream.write(content)
            finally:
                stream.close()
            if not self._fs.rename(temp_file._path, self._path):
                self._rename_over(temp_file)

    def _rename_over(self, source: "Location") -> None:
        """Replace this file with `source` where a plain rename cannot overwrite, as on HDFS."""
        rename_enum = self._java_class("Options$Rename")
        rename_options = self.spark.sparkContext._gateway.new_array(rename_enum, 1)
        rename_options[0] = rename_enum.OVERWRITE
        file_context = self._java_class("FileContext").getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        file_context.rename(source._path, self._path, rename_options)

    def _java_class(self, name: str) -> JavaClass:
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    @cached_property
    def _path(self) -> JavaObject:
        return self._java_class("Path")(self.path)

    @cached_property
    def _fs(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class TempPath:
    """A unique temporary path under `parent`, deleted by `remove` or on context exit.

    This is the only place where the library deletes files, and it can only delete data under
    the path it generated.
    """

    def __init__(self, parent: Location, prefix: str) -> None:
        self.location = parent / f"{prefix}-{uuid.uuid4().hex}"

    def remove(self) -> None:
        self.location._fs.delete(self.location._path, True)

    def __enter__(self) -> Location:
        return self.location

    def __exit__(self, *_exc_info: object) -> None:
        self.remove()


class StagedWrite(TempPath):
    """A hidden staging path that is renamed to `target` when the `with` block succeeds.

    The commit is atomic, so readers never see a partially written directory. If `target` exists
    at commit time, an earlier attempt has already published it and the staged data is discarded.
    """

    def __init__(self, target: Location) -> None:
        super().__init__(target.parent / _STAGING_DIR, "draft")
        self.published = False
        self._target = target

    def __exit__(self, exc_type: type | None, *_exc_info: object) -> None:
        if exc_type or self._target.exists():
            self.remove()
        else:
            self.location.move_to(self._target)
            self.location, self.published = self._target, True

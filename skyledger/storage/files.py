"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import os
import uuid
from functools import cached_property
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``qualified`` URI to an Arrow file system and path. Used in tasks, which cannot call Hadoop."""
    scheme, separator, path = uri.partition(":/")
    if not separator:
        return LocalFileSystem(), uri
    if scheme == "file":
        return LocalFileSystem(), f"/{path.lstrip('/')}"
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:/{quote(path, safe='/:@')}"
    )


class StoragePath:
    """A file or folder on the file system identified by its path or URI."""

    def __init__(self, spark: SparkSession, path: str | os.PathLike):
        self._spark = spark
        self._address = os.fspath(path).rstrip("/")

    def __str__(self) -> str:
        return self._address

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self._address}/{name}")

    @cached_property
    def _path(self):
        return getattr(self._spark._jvm, "org.apache.hadoop.fs.Path")(self._address)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self._spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified URI, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names that match a glob, or an empty list if this folder does not exist."""
        return [status.getPath().getName() for status in self._matches(pattern)]

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def modification_times(self) -> dict[str, float]:
        """Return the modification time of each entry in this folder, in seconds on the file system's clock."""
        return {
            status.getPath().getName(): status.getModificationTime() / 1000
            for status in self._matches("*")
        }

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Write a new file atomically, so readers never see partial content."""
        temp_file = StoragePath(
            self._spark, f"{self._address}.{uuid.uuid4().hex}.draft"
        )
        temp_file.write_text(text)
        temp_file.move_to(self)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, target: StoragePath) -> None:
        """Rename this path to ``target``, which must not already exist."""
        if target.exists() or not self._system.rename(self._path, target._path):
            raise FileExistsError(f"Cannot move {self} to {target}")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)

    def _matches(self, pattern: str):
        return self._system.globStatus((self / pattern)._path) or []

"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Folder:
    """A directory in cluster storage, accessed through Hadoop's ``FileSystem`` API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def has(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._files.exists(self._new_path(self._path, name))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or ``None`` if nothing matches."""
        matches = self._files.globStatus(self._new_path(self._path, pattern))
        return matches[len(matches) - 1].getPath().getName() if len(matches) else None

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a uniquely named subdirectory, yield its path and delete it on exit."""
        temp_dir = self._new_path(self._path, f"temporary-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file; raise ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        target_path = self._new_path(self._path, name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(target_path.toString())

"""Hadoop file system operations that Spark's readers and writers do not provide."""

import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at `path`."""
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the file size in bytes."""
        return self._system.getFileStatus(self._path(path)).getLen()

    def matching(self, pattern: str) -> Iterator[str]:
        """Return an iterator over the paths that match a glob."""
        return (
            status.getPath().toString()
            for status in self._system.globStatus(self._path(pattern)) or []
        )

    def has_files(self, pattern: str) -> bool:
        """Return whether the glob matches a file, or a folder containing a file at any depth."""
        return any(
            self._system.listFiles(self._path(path), True).hasNext()
            for path in self.matching(pattern)
        )

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. An existing file is never overwritten."""
        temp_path = f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(text.encode())
        self.move(temp_path, path)

    def make_folder(self, path: str) -> None:
        """Create a folder and any missing parents."""
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. `target` must not exist, but its parent folder must."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def make_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary folder under `parent` that is deleted when the Spark application exits."""
        folder = self.qualified(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder(folder)
        self._system.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def short_lived_folder(self, parent: str, prefix: str) -> Iterator[str]:
        """Create a temporary folder under `parent` that is deleted when the context exits."""
        folder = self.qualified(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self.remove(folder)

    def remove(self, folder: str) -> None:
        """Recursively delete a folder created by this run."""
        self._system.delete(self._path(folder), True)

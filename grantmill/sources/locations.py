"""Paths on any file system that Spark supports: local disks, HDFS or object stores."""

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

_MAX_ARRAY_LENGTH = (1 << 31) - 1
_HIDDEN_PREFIXES = (".", "_")


@dataclass(frozen=True)
class Location:
    """A file or directory accessed through Hadoop's ``FileSystem``. Meant for listings and marker files, not data."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def is_folder(self) -> bool:
        fs, path = self.hadoop()
        return fs.isDirectory(path)

    def entries(self) -> Iterator["Location"]:
        """Lazily yield the directory's non-hidden entries, in arbitrary order."""
        fs, path = self.hadoop()
        if fs.isDirectory(path):
            statuses = fs.listStatusIterator(path)
            while statuses.hasNext():
                name = statuses.next().getPath().getName()
                if not name.startswith(_HIDDEN_PREFIXES):
                    yield self / name

    def children(self) -> list["Location"]:
        """Return the directory's entries sorted by name, or an empty list if it does not exist."""
        return sorted(self.entries(), key=lambda entry: entry.name)

    def hidden_files(self, pattern: str) -> Iterator[str]:
        """Recursively yield the URIs of files that match a glob ``pattern`` and are hidden or in a hidden directory."""
        fs, path = self.hadoop()
        matches_glob = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        ).accept
        stack = [(path, False)] if fs.isDirectory(path) else []
        while stack:
            folder, is_parent_hidden = stack.pop()
            for status in fs.listStatus(folder):
                child_path = status.getPath()
                is_hidden = is_parent_hidden or child_path.getName().startswith(
                    _HIDDEN_PREFIXES
                )
                if status.isDirectory():
                    stack.append((child_path, is_hidden))
                elif is_hidden and matches_glob(child_path):
                    yield child_path.toUri().toString()

    def read_text(self) -> str:
        """Read the file as UTF-8 text."""
        return self.read_opening(_MAX_ARRAY_LENGTH).decode()

    def read_opening(self, n_bytes: int) -> bytes:
        """Read up to ``n_bytes`` from the start of the file."""
        fs, path = self.hadoop()
        stream = fs.open(path)
        try:
            return bytes(stream.readNBytes(n_bytes))
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a file in this directory by writing a temporary file and renaming it."""
        fs, temp_path = (self / f"_pending-{uuid.uuid4().hex}").hadoop()
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not fs.rename(temp_path, (self / name).hadoop()[1]):
            raise OSError(f"could not publish {name} in {self.path}")

    def hadoop(self) -> tuple:
        """Return the JVM ``FileSystem`` and ``Path`` objects for this location."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

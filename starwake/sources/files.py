"""File listing and small metadata file I/O, using the same file systems and credentials as Spark."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from pathlib import PurePosixPath

from pyspark.sql import SparkSession


class Location:
    """A file or directory on any Hadoop file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        unqualified_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(unqualified_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self.uri}/{name}")

    def exists(self) -> bool:
        """Return whether this path exists."""
        return self._system.exists(self._path)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this directory that match a glob."""
        matches = self._system.globStatus((self / pattern)._path) or ()
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def last(self, pattern: str) -> Location | None:
        """Return the lexicographically last glob match, if any, without fetching the other paths from the JVM."""
        matches = self._system.globStatus((self / pattern)._path)
        return (
            Location(self._spark, matches[-1].getPath().toString()) if matches else None
        )

    def read_text(self) -> str:
        """Read the entire file as UTF-8 text."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Atomically create a text file in this directory. Raise ``FileExistsError`` if it already exists."""
        temp_name = f".{uuid.uuid4().hex}.draft"
        stream = self._system.create((self / temp_name)._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename_child(temp_name, name)

    def rename_child(self, old_name: str, new_name: str) -> None:
        """Rename an entry in this directory. The target must not already exist."""
        target = self / new_name
        if target.exists() or not self._system.rename(
            (self / old_name)._path, target._path
        ):
            raise FileExistsError(target.uri)


class ManagedFiles:
    """Tracks the paths this run created under a root directory. Only tracked paths can be deleted."""

    def __init__(self, root: Location, created_paths: Iterable[str] = ()):
        self._root = root
        self.paths = set(created_paths)

    def remove(self, paths: set[str]) -> None:
        """Delete the given relative ``paths``, skipping any that this run did not create."""
        paths_to_delete = self.paths & paths
        for path in paths_to_delete:
            if not any(
                str(parent) in paths_to_delete for parent in PurePosixPath(path).parents
            ):
                location = self._root / path
                location._system.delete(location._path, True)
        self.paths -= paths_to_delete

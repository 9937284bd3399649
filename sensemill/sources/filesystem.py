"""Lightweight metadata operations on any file system that Spark can access.

This is the only module in the library that deletes anything, and it only deletes folders created in the current run.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable

from pyspark.sql import SparkSession

_made_in_this_run: set[str] = set()


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class Folder:
    """A folder on local disk, HDFS or an object store, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._jvm = sc._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        location = self._hadoop_path(str(path))
        self._system = location.getFileSystem(sc._jsc.hadoopConfiguration())
        self.path: str = self._system.makeQualified(location).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        """Return whether the named file or subfolder exists. Without a name, check this folder."""
        return self._system.exists(self._hadoop_path(self / name))

    def has_folder(self, name: str = "") -> bool:
        """Return whether the named path is a directory. Without a name, check this folder's own path."""
        return self._system.isDirectory(self._hadoop_path(self / name))

    def size(self, name: str = "") -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._system.getContentSummary(
            self._hadoop_path(self / name)
        ).getLength()

    def make_folder(self, name: str) -> str:
        """Create a subfolder that must not exist yet and return its path. The current run may delete it later."""
        if self.exists(name) or not self._system.mkdirs(self._hadoop_path(self / name)):
            raise FileExistsError(self / name)
        _made_in_this_run.add(self / name)
        return self / name

    def remove_own(self, paths: Iterable[str]) -> list[str]:
        """Delete the paths that are folders created by this run, or their partitions, and return the remaining ones."""
        remaining_paths = []
        for path in paths:
            parent, name = path.rsplit("/", 1)
            is_deletable = (
                path in _made_in_this_run or parent in _made_in_this_run and "=" in name
            )
            if is_deletable and self._system.delete(self._hadoop_path(path), True):
                _made_in_this_run.discard(path)
            else:
                remaining_paths.append(path)
        return remaining_paths

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern, relative to this folder."""
        statuses = self._system.globStatus(
            self._hadoop_path(f"{escape_glob_path(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        # Serialize the paths as one "{path,path}" string to fetch them all from the JVM in a single call.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = getattr(
            self._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)[1:-1]
        scheme = joined_paths.split(":")[0]
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(path.split("/")[-depth:])
            for path in joined_paths.split(f",{scheme}:/")
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small UTF-8 file atomically."""
        target_path = self._hadoop_path(self / name)
        temp_path = self._hadoop_path(
            target_path.getParent(), f"_draft-{uuid.uuid4().hex}"
        )
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target_path) or not self._system.rename(
            temp_path, target_path
        ):
            raise FileExistsError(self / name)

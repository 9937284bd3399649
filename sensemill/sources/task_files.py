"""File access from Spark tasks through PyArrow. This module is shipped to the executors."""

from __future__ import annotations

import re

from pyarrow import fs


class FileSystemResolver:
    """Resolves Spark-style URIs to PyArrow file systems, caching one connection per bucket or cluster."""

    def __init__(self) -> None:
        self._roots: dict[str, tuple[fs.FileSystem, str]] = {}

    def resolve(self, path: str) -> tuple[fs.FileSystem, str]:
        """Return the file system for a URI and the path within it."""
        scheme, authority, uri_path = re.fullmatch(
            r"([\w+.-]+):(?://([^/]*))?(.*)", path, re.DOTALL
        ).groups("")
        root_uri = f"{'s3' if scheme == 's3a' else scheme}://{authority}/"
        if root_uri not in self._roots:
            self._roots[root_uri] = fs.FileSystem.from_uri(root_uri)
        filesystem, prefix = self._roots[root_uri]
        return filesystem, prefix.rstrip("/") + uri_path

    def read(self, path: str) -> bytes:
        """Read an entire file as bytes."""
        filesystem, resolved_path = self.resolve(path)
        with filesystem.open_input_stream(resolved_path, compression=None) as stream:
            return stream.read()

    def entries(
        self, folder: str, recursive: bool = False
    ) -> list[tuple[str, fs.FileInfo]]:
        """List a folder's files and subfolders as (full path, file info) pairs."""
        filesystem, resolved_path = self.resolve(folder)
        file_infos = filesystem.get_file_info(
            fs.FileSelector(resolved_path, recursive=recursive)
        )
        return [
            (folder + info.path.removeprefix(resolved_path), info)
            for info in file_infos
        ]

"""File operations that Spark's readers and writers don't provide, for any Hadoop URI."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in `path`, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class HadoopFiles:
    """A wrapper around the Hadoop FileSystem API that uses the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession) -> None:
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._name_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter
        self._configuration = spark._jsparkSession.sessionState().newHadoopConf()

    def _locate(self, path: str):
        hadoop_path = self._new_path(path)
        return hadoop_path.getFileSystem(self._configuration), hadoop_path

    def _glob(self, pattern: str):
        fs, hadoop_path = self._locate(pattern)
        return fs.globStatus(hadoop_path) or []

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI."""
        fs, hadoop_path = self._locate(path)
        return fs.makeQualified(hadoop_path).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        fs, hadoop_path = self._locate(path)
        return fs.exists(hadoop_path)

    def is_folder(self, path: str) -> bool:
        """Return whether the path exists and is a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.isDirectory(hadoop_path)

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._locate(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def count(self, pattern: str) -> int:
        """Count the paths that match a glob pattern."""
        return len(self._glob(pattern))

    def matching(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern, in sorted order."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def children(self, dir_glob: str, name_glob: str) -> list[str]:
        """List the entries matching `name_glob` in the directories matching `dir_glob`.

        Unlike a single combined glob, this supports arbitrary entry names.
        """
        fs = self._locate(dir_glob)[0]
        name_filter = self._name_filter(name_glob)
        listings = (
            fs.listStatus(parent.getPath(), name_filter)
            for parent in self._glob(dir_glob)
        )
        return [
            status.getPath().toString() for listing in listings for status in listing
        ]

    def last(self, pattern: str) -> str | None:
        """Return the last matching path in sorted order, or None if nothing matches."""
        matches = self._glob(pattern)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_bytes(self, path: str) -> bytes:
        """Read a small file into memory."""
        fs, hadoop_path = self._locate(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file atomically. Raises FileExistsError if the path exists."""
        fs, target_path = self._locate(path)
        temp_path = self._new_path(target_path.getParent(), f"_{uuid.uuid4().hex}.tmp")
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if fs.exists(target_path) or not fs.rename(temp_path, target_path):
            raise FileExistsError(path)

"""Lightweight metadata operations on any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def mounted_path(self, path: str) -> str | None:
        """Return the absolute OS path for ``path``, or None if it is only accessible through Hadoop."""
        uri = self._fs.makeQualified(self._path(path)).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def glob(self, pattern: str) -> list[str]:
        return [status.getPath().toString() for status in self._matches(pattern)]

    def last_match(self, pattern: str) -> str | None:
        """Return the matching path that sorts last, or None if nothing matches."""
        matches = self._matches(pattern)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._path(path)
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{path} was created by another writer")

    def _matches(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []

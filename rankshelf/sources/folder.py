"""File operations not covered by the DataFrame API, for any file system that Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._location = self._hadoop_path(path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def names(self) -> list[str]:
        """Return the sorted names of the directory entries."""
        if not self._files.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )

    def holds(self, name: str) -> bool:
        """Return whether an entry with this name exists."""
        return self._files.exists(self._entry(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a small file atomically. Raises `FileExistsError` if it already exists."""
        temp_path = self._entry(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(temp_path, self._entry(name)):
            self._files.delete(temp_path, False)
            raise FileExistsError(self._entry(name).toString())

    def remove_if_empty(self) -> None:
        """Delete the directory if it is empty, to clean up after a write that produced no files."""
        if not self.names():
            self._files.delete(self._location, False)

    def temporary_child(self, prefix: str) -> str:
        """Create a subdirectory that is deleted when the application exits, and return its path."""
        temp_dir = self._entry(f"{prefix}-{uuid.uuid4().hex}")
        self._files.mkdirs(temp_dir)
        self._files.deleteOnExit(temp_dir)
        return temp_dir.toString()

    def _entry(self, name: str):
        return self._hadoop_path(self._location, name)

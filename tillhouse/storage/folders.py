"""Hadoop FileSystem helpers for file operations that Spark's readers and writers do not cover."""

import uuid
from collections.abc import Callable
from functools import partial

from pyspark.sql import SparkSession


def unique_name(prefix: str) -> str:
    """Generate a unique directory name with the given prefix."""
    return f"{prefix}-{uuid.uuid4().hex[:16]}"


class Folder:
    """A directory on the Hadoop file system selected by its path's scheme, such as file:, hdfs: or s3a:."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._path_type(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(hadoop_path).toString().rstrip("/")

    def create(self, name: str = ".") -> None:
        """Create this directory, or the named subdirectory, if it does not exist."""
        self._fs.mkdirs(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [
            self._relative(status)
            for status in self._fs.globStatus(self._child(pattern)) or ()
        ]

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file or subdirectory. Raise `FileExistsError` rather than overwrite an existing target."""
        destination = self._child(target)
        if self._fs.exists(destination):
            raise FileExistsError(f"{self.path}/{target} already exists")
        if not self._fs.rename(self._child(source), destination):
            raise OSError(f"could not rename {source} to {target} in {self.path}")

    def new_child(self, prefix: str) -> tuple[str, Callable[[], object]]:
        """Return a unique subdirectory path and a cleanup callback that deletes it recursively."""
        name = unique_name(prefix)
        return f"{self.path}/{name}", partial(self._fs.delete, self._child(name), True)

    def _child(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def _relative(self, status) -> str:
        return status.getPath().toString()[len(self.path) + 1 :]

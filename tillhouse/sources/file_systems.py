"""File system access from within Spark tasks.

Spark's built-in file sources skip names that start with '_' or '.', never scan empty files, cannot open names
containing a colon, and fail the whole job on one bad file. Every file in a landing folder must be accounted for, so
tasks use Arrow's file systems instead: local and mounted folders, HDFS, S3, Google Cloud Storage and Azure.
"""

import re
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.fs


class FileSystemResolver:
    """Resolves unescaped locations such as `hdfs://host/in/a b.csv`, caching one client per scheme and host."""

    def __init__(self):
        self._stores: dict[str, tuple[pyarrow.fs.FileSystem, str]] = {}

    def resolve(self, location: str) -> tuple[pyarrow.fs.FileSystem, str]:
        """Return the file system for a location and the path within it."""
        base_uri, path = re.fullmatch(r"(?s)([^/]*(?://[^/]*)?)(.*)", location).groups()
        if base_uri not in self._stores:
            scheme, host = urlsplit(base_uri)[:2]
            self._stores[base_uri] = pyarrow.fs.FileSystem.from_uri(
                f"{scheme.replace('s3a', 's3')}://{host}/"
            )
        file_system, root = self._stores[base_uri]
        return file_system, root.rstrip("/") + path

    def open(self, location: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, path = self.resolve(location)
        return file_system.open_input_file(path)

    def entries(self, location: str) -> list[pyarrow.fs.FileInfo]:
        """List a folder's contents non-recursively."""
        file_system, path = self.resolve(location)
        return file_system.get_file_info(pyarrow.fs.FileSelector(path))

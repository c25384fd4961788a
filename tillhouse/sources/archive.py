"""Landing files archived as a table of file_path, modified_at and file_bytes."""

import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.file_systems import FileSystemResolver
from tillhouse.sources.landing import LandingFolder
from tillhouse.storage.folders import Folder

# Characters that are unsupported in Hadoop paths or make Spark skip a file. Escaping also prevents '..' path traversal.
_NEEDS_ESCAPE = re.compile(r"[%:\x00-\x1f]|(?<![^/])[._]|_(?=COPYING_)")


def list_archived_files(archive_df: DataFrame) -> DataFrame:
    """Return the file_path, modified_at and size_bytes of every archived file."""
    return archive_df.select(
        "file_path",
        "modified_at",
        F.octet_length("file_bytes").cast("bigint").alias("size_bytes"),
    )


def unpack_archive(archive_df: DataFrame, path: str) -> LandingFolder:
    """Restore archived files under `path` in parallel. Each file is written atomically, so task retries are safe."""
    folder = Folder(archive_df.sparkSession, path)
    folder.create()
    target_dir = folder.path

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystemResolver().resolve(target_dir)
        for batch in batches:
            for file_path, content in zip(*batch.columns, strict=True):
                destination = f"{root}/" + _NEEDS_ESCAPE.sub(
                    lambda match: f"%{ord(match[0]):02X}", file_path.as_py()
                )
                parent_dir = posixpath.dirname(destination)
                temp_path = f"{parent_dir}/.{uuid.uuid4().hex}"
                file_system.create_dir(parent_dir)
                with file_system.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, destination)
            yield batch.select(["file_path"])

    written_df = archive_df.select("file_path", "file_bytes").mapInArrow(
        write_files, "file_path string"
    )
    written_df.write.format("noop").mode("append").save()
    return LandingFolder(folder.path, escaped=True, skip_uploads=True)

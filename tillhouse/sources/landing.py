"""List the landing area as a DataFrame with one row per file, and route loadable files to their target tables."""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.functions.names import (
    file_extension,
    parent_folder,
    table_name_from_file,
)
from tillhouse.session import FILE_OPEN_BYTES, clone_session, get_shuffle_partitions
from tillhouse.sources.file_systems import FileSystemResolver
from tillhouse.storage.folders import Folder, unique_name
from tillhouse.storage.scratch import materialize

STRUCTURED = "structured"
SEMI_STRUCTURED = "semi_structured"

# The supported extensions and their routes. Semi-structured records also keep a JSON document.
ROUTES = {
    "csv": STRUCTURED,
    "xlsx": STRUCTURED,
    "xls": STRUCTURED,
    "json": SEMI_STRUCTURED,
    "txt": SEMI_STRUCTURED,
}
SUPPORTED_EXTENSIONS = tuple(ROUTES)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ENTRY_SCHEMA = (
    "location string, is_folder boolean, modified_micros long, size_bytes long"
)
# Matches common in-progress upload markers in any path segment. Spark's file sources do not list such names.
IN_PROGRESS_UPLOAD_PATTERN = r"(\A|/)[._]|\._COPYING_(/|\z)"


@dataclass(frozen=True)
class LandingFolder:
    """A folder that receives incoming deliveries.

    Attributes:
        path: The folder path, on storage accessible to all executors.
        depth: The number of folder levels between `path` and the files: 1 for a folder per delivery, 0 if flat.
        escaped: Whether names are percent-encoded, as written by `unpack_archive`.
        skip_uploads: Whether to skip files and folders whose name starts with '_' or '.', for senders
            that upload under such a temporary name and rename on completion.
    """

    path: str
    depth: int = 1
    escaped: bool = False
    skip_uploads: bool = False

    def listing(self, spark: SparkSession) -> DataFrame:
        """Lazily list the files at `depth` on the executors: file_path (relative), location, modified_at and size_bytes."""
        return self._describe(self._entries(spark, self.depth).filter("NOT is_folder"))

    def files(self, spark: SparkSession) -> DataFrame:
        """Materialize the current `listing` so that all steps of a load see the same snapshot."""
        return materialize(self.listing(spark), "listing")

    def deliveries(self, spark: SparkSession) -> DataFrame:
        """Return the relative path of every `delivery` folder, regardless of its contents."""
        return self._describe(
            self._entries(spark, self.depth - 1).filter("is_folder")
        ).selectExpr("file_path delivery")

    def arrivals(self, spark: SparkSession, max_bytes_per_batch: int) -> DataFrame:
        """Stream the rows of `files`, once per path, excluding empty files and paths matching `IN_PROGRESS_UPLOAD_PATTERN`."""
        reader = (
            _create_listing_session(spark)
            .readStream.format("binaryFile")
            .schema(_BINARY_FILE_SCHEMA)
        )
        options = {
            "recursiveFileLookup": True,
            "maxFileAge": "36500d",
            "maxBytesPerTrigger": max_bytes_per_batch,
        }
        stream_df = _rebind_to_session(spark, reader.options(**options).load(self.path))
        metadata_columns = F.unix_micros("modificationTime").alias(
            "modified_micros"
        ), F.col("length").alias("size_bytes")
        return self._describe(
            stream_df.select(F.col("path").alias("location"), *metadata_columns)
        )

    def _entries(self, spark: SparkSession, depth: int) -> DataFrame:
        root = F.lit(Folder(spark, self.path).path).alias("location")
        entries_df = spark.range(0, 1, 1, 1).select(
            root, F.lit(True).alias("is_folder")
        )
        for level in range(depth + 1):
            folders_df = entries_df.filter("is_folder").select("location")
            partitioned_df = (
                folders_df.repartition(get_shuffle_partitions(spark), "location")
                if level
                else folders_df
            )
            entries_df = partitioned_df.mapInArrow(_list_folders, _ENTRY_SCHEMA)
        return entries_df

    def _describe(self, entries_df: DataFrame) -> DataFrame:
        def strip_scheme_and_host(uri: Column) -> Column:
            return F.regexp_replace(uri, r"\A[^/]*(//[^/]*)?", "")

        root = strip_scheme_and_host(
            F.lit(Folder(entries_df.sparkSession, self.path).path)
        )
        relative_path = F.substr(
            strip_scheme_and_host(F.col("location")), F.length(root) + 2
        )
        return entries_df.filter(
            ~(
                F.lit(self.skip_uploads)
                & relative_path.rlike(IN_PROGRESS_UPLOAD_PATTERN)
            )
        ).select(
            (unescape_path(relative_path) if self.escaped else relative_path).alias(
                "file_path"
            ),
            "location",
            F.timestamp_micros("modified_micros")
            .cast("timestamp_ntz")
            .alias("modified_at"),
            "size_bytes",
        )


def _create_listing_session(spark: SparkSession) -> SparkSession:
    """Create a session tuned for file listing, since a file stream always lists with its original session's config.

    By default, the stream launches a task for every folder and every new file, and each task sends its metrics and
    block locations to the driver. This stream never opens a file, so it needs neither.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            4 * spark.sparkContext.defaultParallelism
        ),
        "spark.sql.sources.ignoreDataLocality": "true",
        "spark.sql.files.openCostInBytes": str(FILE_OPEN_BYTES),
    }
    return clone_session(spark, settings)


def _rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind another session's DataFrame to `spark`, so that its query runs and is monitored there."""
    view_name = unique_name("moved").replace("-", "_")
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolver = FileSystemResolver()
    for folder in (
        location for batch in batches for location in batch["location"].to_pylist()
    ):
        if entries := resolver.entries(folder):
            yield pa.record_batch(
                {
                    "location": [f"{folder}/{entry.base_name}" for entry in entries],
                    "is_folder": [
                        entry.type == FileType.Directory for entry in entries
                    ],
                    "modified_micros": [
                        (entry.mtime_ns or 0) // 1000 for entry in entries
                    ],
                    "size_bytes": [entry.size or 0 for entry in entries],
                }
            )


def unescape_path(path: Column) -> Column:
    """Decode a percent-encoded path. Unlike in a query string, a plus sign in a path is not a space."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def validate_extensions(extensions: Collection[str]) -> set[str]:
    """Return the extensions lowercased and without leading dots. Raises ValueError if any is unsupported."""
    normalized = {extension.lower().lstrip(".") for extension in extensions}
    if unsupported := sorted(normalized.difference(SUPPORTED_EXTENSIONS)):
        raise ValueError(
            f"no reader for {unsupported}; the supported extensions are {', '.join(SUPPORTED_EXTENSIONS)}"
        )
    return normalized


def filter_loadable_files(files_df: DataFrame, depth: int = 1) -> DataFrame:
    """Keep the files at `depth` that have a stem and a supported extension, adding extension, route and table_name."""
    path = F.col("file_path")
    return (
        files_df.withColumns(
            {
                "extension": file_extension(path),
                "table_name": table_name_from_file(path),
            }
        )
        .filter(
            F.col("extension").isin(*SUPPORTED_EXTENSIONS) & (F.col("table_name") != "")
        )
        .filter(F.regexp_count(path, F.lit("/")) == depth)
        .withColumn("route", route_for_extension(F.col("extension")))
    )


def route_for_extension(extension: Column) -> Column:
    """Return the route for a supported extension."""
    structured_extensions = [
        name for name, route in ROUTES.items() if route == STRUCTURED
    ]
    return F.when(extension.isin(*structured_extensions), STRUCTURED).otherwise(
        SEMI_STRUCTURED
    )


def build_manifest(files_df: DataFrame, depth: int = 1) -> DataFrame:
    """List the loadable files without reading them. `collides` flags files that share a folder and target table."""
    folder = parent_folder(F.col("file_path"))
    # Window partitions stay small: each holds only the spelling and format variants of one name in one folder.
    has_collision = F.count("*").over(Window.partitionBy(folder, "table_name")) > 1
    manifest_columns = ("file_path", "extension", "route", "table_name", "size_bytes")
    return (
        filter_loadable_files(files_df, depth)
        .select(*manifest_columns)
        .withColumn("collides", has_collision)
    )

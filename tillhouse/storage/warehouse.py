"""Versioned Parquet tables named `layer.name` under a single root directory.

Spark's overwrite mode deletes existing data before writing, so a failed job leaves a partial table.
Instead, each write goes to a new directory and is committed by a small version file that lists the
table's data paths. Until that commit, readers see the previous version. Data is never deleted:
`unused_paths` lists what a retention job may expire. Only one application may write to a table at a time.
"""

import hashlib
import json
import re
import threading
import uuid
from collections.abc import Callable, Iterable, Sequence
from itertools import count
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from tillhouse.session import estimate_size_bytes, job_pool
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import write_parquet

# Write directories use Hive-style partition names so that Spark can prune the data partitions beneath them.
_WRITE_ID_COLUMN = "_write"
# Tiered compaction fan-in: this many small directories at one level are merged into one at the next level.
_MERGED_AT_ONCE = 32
_SMALL_FOLDER_BYTES = 128 << 20


class MissingTableError(LookupError):
    """Raised when reading a table that has no committed writes."""


class Batch(NamedTuple):
    """Identifies a sequentially numbered batch of a feed. Each batch is committed to a table at most once."""

    feed: str
    number: int


class _TableVersion(NamedTuple):
    table: str
    number: int
    schema: dict
    paths: list[str]
    progress: dict[str, int]


def sanitize_identifier(name: str) -> str:
    """Return an identifier that is safe in paths and SQL. Rewritten names get a hash suffix to avoid collisions."""
    if re.fullmatch("[a-z][a-z0-9_]{0,49}", name):
        return name
    return f"t_{re.sub('[^a-z0-9]+', '_', name)[:36]}_{hashlib.sha256(name.encode()).hexdigest()[:10]}"


class Warehouse:
    """Reads, overwrites and appends to the tables under `root`.

    `name` identifies this warehouse in audit entries. `sql_prefix` is prepended to each layer name in
    the Spark catalog so that multiple warehouses can share a catalog.
    """

    def __init__(
        self, spark: SparkSession, root: str, name: str = "main", sql_prefix: str = ""
    ):
        self.spark = spark
        self.name = name
        self.sql_prefix = sql_prefix
        self._folder = Folder(spark, root)
        self._commit_lock = threading.Lock()
        self._merge_lock = threading.Lock()
        self._namespaces: set[str] = set()
        self._known: dict[str, _TableVersion] = {}
        self.root = self._folder.path

    def create_namespace(self, layer: str) -> None:
        """Create a layer's directory and catalog schema if they do not exist."""
        if layer in self._namespaces:
            return
        location = f"{self.root}/{layer}".replace("'", r"\'")
        self.spark.sql(
            f"CREATE SCHEMA IF NOT EXISTS `{self.sql_prefix}{layer}` LOCATION '{location}'"
        )
        self._folder.create(layer)
        self._namespaces.add(layer)

    def expose(self, table: str) -> str:
        """Create or replace a catalog view over the table's current version, and return the view's SQL name."""
        layer, name = self._home(table).split("/")
        self.create_namespace(layer)
        view = f"`{self.sql_prefix}{layer}`.`{name}`"
        base_path = f"{self.root}/{layer}/{name}"
        paths = self._require(table).paths
        options = f"'basePath' = {base_path!r}, 'mergeSchema' = '{len(paths) > 1}'"
        source = f"parquet.`{base_path}/{{{','.join(paths)}}}` WITH ({options})"
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {view} AS SELECT * EXCEPT ({_WRITE_ID_COLUMN}) FROM {source}"
        )
        return view

    def expose_all(self) -> None:
        """Refresh the catalog views of all tables."""
        with job_pool(self.spark) as submit:
            for table in self.tables():
                submit(self.expose, table)

    def tables(self, layer: str = "*") -> list[str]:
        """List table names, optionally filtered by layer."""
        first_versions = self._folder.names(f"{layer}/*/_versions/{1:010d}.json")
        return sorted(
            json.loads(self._folder.read_text(name))["table"] for name in first_versions
        )

    def exists(self, table: str) -> bool:
        """Return whether the table has at least one committed write."""
        return self.version(table) > 0

    def version(self, table: str) -> int:
        """Return the table's current version number, which is its count of committed writes."""
        return self._latest(table).number

    def has_batch(self, table: str, batch: Batch | None) -> bool:
        """Return whether the batch has already been committed to the table."""
        return batch is not None and batch.number <= self._latest(table).progress.get(
            batch.feed, -1
        )

    def read(self, table: str, files: Sequence[str] | None = None) -> DataFrame:
        """Read the table's current snapshot, optionally limited to `files`. Later writes do not affect the result."""
        version = self._require(table)
        schema = StructType.fromJson(version.schema)
        base_path = f"{self.root}/{self._home(table)}"
        paths = version.paths if files is None else map(_relative, files)
        reader = self.spark.read.schema(schema).option("basePath", base_path)
        return reader.parquet(*(f"{base_path}/{path}" for path in paths)).drop(
            _WRITE_ID_COLUMN
        )

    def read_partitions(
        self, table: str, name: str, values: Iterable[object]
    ) -> DataFrame:
        """Read the partitions where column `name` is in `values`, without listing files in other partitions."""
        table_dir = self._home(table)
        partition_names = {f"{name}={value}" for value in values}
        dirs = [
            d
            for path in self._require(table).paths
            for d in self._folder.names(f"{table_dir}/{path}/{name}=*")
        ]
        return self.read(
            table, [d for d in dirs if d.rpartition("/")[2] in partition_names]
        )

    def replace(self, table: str, df: DataFrame, batch: Batch | None = None) -> None:
        """Atomically overwrite a table's data and schema. `df` may be derived from the same table."""
        self._write(table, df, batch, lambda current: [])

    def append(
        self,
        table: str,
        df: DataFrame,
        batch: Batch | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append rows, creating the table if needed. New columns are null in existing rows."""
        self._write(table, df, batch, lambda current: current.paths, partition_by)
        with self._merge_lock:
            for level in count():
                candidates = [
                    p
                    for p in self._latest(table).paths
                    if p.startswith(f"{_WRITE_ID_COLUMN}=w{level}-")
                ]
                candidates = candidates[-_MERGED_AT_ONCE:]
                if len(candidates) < _MERGED_AT_ONCE or not self._merge(
                    table, candidates, partition_by, level + 1
                ):
                    return

    def rewrite(
        self,
        table: str,
        files: Sequence[str],
        df: DataFrame,
        batch: Batch | None = None,
    ) -> None:
        """Atomically replace the given data files (URIs as returned by `inputFiles`) with `df`."""
        retained_paths = set(map(_relative, self.read(table).inputFiles())) - set(
            map(_relative, files)
        )
        self._write(table, df, batch, lambda current: sorted(retained_paths))

    def compact(self, table: str, partition_by: Sequence[str] = ()) -> None:
        """Compact the small files left by repeated appends, preserving the table's rows and batch progress."""
        self._write(
            table,
            self.read(table).hint("rebalance", *partition_by),
            None,
            lambda current: [],
            partition_by,
        )

    def unused_paths(self, table: str) -> list[str]:
        """List directories from superseded or uncommitted writes that the current version does not reference."""
        table_dir = self._home(table)
        active = {
            f"{table_dir}/{path.split('/')[0]}" for path in self._latest(table).paths
        }
        return [
            f"{self.root}/{d}"
            for d in self._folder.names(f"{table_dir}/{_WRITE_ID_COLUMN}=*")
            if d not in active
        ]

    def _merge(
        self, table: str, paths: list[str], partition_by: Sequence[str], level: int
    ) -> bool:
        """Compact `paths` into one directory if they are small, to keep the path list short. Return True if merged."""
        df = self.read(table, [f"/{path}" for path in paths]).hint(
            "rebalance", *partition_by
        )
        if is_small := estimate_size_bytes(df) <= len(paths) * _SMALL_FOLDER_BYTES:
            self._write(
                table,
                df,
                None,
                lambda current: [p for p in current.paths if p not in paths],
                partition_by,
                level,
            )
        return is_small

    def _write(
        self,
        table: str,
        df: DataFrame,
        batch: Batch | None,
        get_retained_paths: Callable[[_TableVersion], list[str]],
        partition_by: Sequence[str] = (),
        level: int = 0,
    ) -> None:
        if self.has_batch(table, batch):
            return
        table_dir = self._home(table)
        write_dir = f"{_WRITE_ID_COLUMN}=w{level}-{uuid.uuid4().hex[:16]}"
        write_parquet(df, f"{self.root}/{table_dir}/{write_dir}", partition_by)
        with self._commit_lock:
            current = self._latest(table)
            retained = get_retained_paths(current)
            schema = _merge_schemas(
                StructType.fromJson(current.schema) if retained else StructType(),
                df.schema,
            )
            progress = current.progress | ({batch.feed: batch.number} if batch else {})
            version = _TableVersion(
                table,
                current.number + 1,
                schema.jsonValue(),
                [*retained, write_dir],
                progress,
            )
            self._folder.publish_text(
                self._version_file(table, version.number), json.dumps(version._asdict())
            )

    def _latest(self, table: str) -> _TableVersion:
        """Find the latest version by exponential search from the cached one. Version numbers are contiguous."""
        cached = self._known.get(table) or _TableVersion(
            table, 0, StructType().jsonValue(), [], {}
        )
        number, stride = cached.number, 1
        while stride:
            found = self._folder.has(self._version_file(table, number + stride))
            number, stride = (
                (number + stride, stride * 2) if found else (number, stride // 2)
            )
        if number > cached.number:
            cached = _TableVersion(
                **json.loads(self._folder.read_text(self._version_file(table, number)))
            )
            self._known[table] = cached
        return cached

    def _version_file(self, table: str, number: int) -> str:
        return f"{self._home(table)}/_versions/{number:010d}.json"

    def _require(self, table: str) -> _TableVersion:
        version = self._latest(table)
        if version.number == 0:
            raise MissingTableError(f"{table} does not exist in {self.root}")
        return version

    @staticmethod
    def _home(table: str) -> str:
        layer, name = table.split(".", 1)
        return f"{sanitize_identifier(layer)}/{sanitize_identifier(name)}"


def _relative(file_uri: str) -> str:
    return (
        f"{_WRITE_ID_COLUMN}="
        + unquote(file_uri).rpartition(f"/{_WRITE_ID_COLUMN}=")[2]
    )


def _merge_schemas(table_schema: StructType, incoming_schema: StructType) -> StructType:
    fields = {field.name.lower(): field for field in table_schema}
    for field in incoming_schema:
        existing = fields.setdefault(
            field.name.lower(),
            StructField(field.name, field.dataType, True, field.metadata),
        )
        if existing.simpleString() != field.simpleString():
            raise TypeError(
                f"cannot add {field.simpleString()} to a table with {existing.simpleString()}"
            )
    return StructType(list(fields.values()))

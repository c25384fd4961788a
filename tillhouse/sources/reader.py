"""Single entry point for all formats: decode files by extension and expose their records per table."""

import logging
from collections import defaultdict
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.names import DOCUMENT_COLUMN, column, file_name
from tillhouse.operators.joins import join_lookup, union_all
from tillhouse.session import job_pool, estimate_scan_tasks
from tillhouse.sources.chunks import (
    split_files_into_chunks,
    read_chunks,
    as_single_chunks,
)
from tillhouse.sources.decoded import (
    FILE_COLUMNS,
    field,
    has_metadata_fields,
    decode_layout,
    padded,
    drop_metadata_keys,
)
from tillhouse.sources.delimited import SEPARATORS, decode_delimited, split_lines
from tillhouse.sources.json_arrays import decode_json_arrays
from tillhouse.sources.landing import (
    SEMI_STRUCTURED,
    SUPPORTED_EXTENSIONS,
    LandingFolder,
    validate_extensions,
    filter_loadable_files,
    route_for_extension,
)
from tillhouse.sources.workbooks import WORKBOOK_EXTENSIONS, decode_workbooks
from tillhouse.storage.folders import Folder
from tillhouse.storage.scratch import materialize_at, scratch_path, write_parquet

log = logging.getLogger(__name__)

# Approximate chunk size for decoding text files. It affects only how work is distributed, never the result.
CHUNK_BYTES = 4 << 20

_LINEAGE_COLUMNS = ("_file_path", "_source_file", "_file_extension", "_ingested_at")
_RESERVED_NAMES = ("", "_write", "_metadata", DOCUMENT_COLUMN, *_LINEAGE_COLUMNS)
# Column metadata key that holds the column's original name in the source file.
_ORIGINAL_NAME_KEY = "delivered_as"

_TEXT_DECODERS = {("json",): decode_json_arrays, tuple(SEPARATORS): decode_delimited}

_STAGED_SCHEMA = """
    file_path string, extension string, table_name string, modified_at timestamp_ntz,
    start bigint, header array<string>, names array<string>, record_count bigint, error string,
    layout string, width int, lines array<string>, values array<string>, document string, write int, part string
"""


class UnreadableFileError(ValueError):
    """A file, or every file of a table, could not be decoded."""


class Feed(NamedTuple):
    """Summary of one table's source files. `routes` and `columns` cover only the readable files."""

    name: str
    routes: frozenset[str]
    columns: tuple[str, ...]
    files_loaded: int
    files_failed: int
    first_error: str | None


def decode_files(
    files_df: DataFrame,
    extensions: Collection[str] = SUPPORTED_EXTENSIONS,
    chunk_bytes: int = CHUNK_BYTES,
) -> list[DataFrame]:
    """Decode the files from `filter_loadable_files` that match `extensions`, returning one DataFrame per format present."""
    extension = F.col("extension")
    is_large = F.col("size_bytes") > chunk_bytes
    files_df = files_df.filter(extension.isin(sorted(validate_extensions(extensions))))
    aggregations = (
        F.count("*").alias("files"),
        F.sum("size_bytes").alias("bytes"),
        F.max(is_large).alias("large"),
    )
    extension_stats = files_df.groupBy(extension).agg(*aggregations).collect()
    decoded_dfs = []
    for format_extensions in (WORKBOOK_EXTENSIONS, *_TEXT_DECODERS):
        if not (
            format_stats := [
                row for row in extension_stats if row.extension in format_extensions
            ]
        ):
            continue
        format_files_df = files_df.filter(extension.isin(*format_extensions))
        num_partitions = estimate_scan_tasks(
            files_df.sparkSession,
            sum(row.files for row in format_stats),
            sum(row.bytes for row in format_stats),
        )
        if format_extensions == WORKBOOK_EXTENSIONS:
            decoded_dfs.append(
                decode_workbooks(format_files_df.repartition(num_partitions))
            )
            continue
        chunk_dfs = [as_single_chunks(format_files_df.filter(~is_large))]
        if any(row.large for row in format_stats):
            chunk_dfs.append(
                split_files_into_chunks(
                    format_files_df.filter(is_large), chunk_bytes, num_partitions
                )
            )
        decoded_dfs.append(
            _TEXT_DECODERS[format_extensions](
                read_chunks(union_all(chunk_dfs), num_partitions)
            )
        )
    return decoded_dfs


class DecodedFiles:
    """The output of `decode_files`, staged once under `path` and partitioned by table.

    A table's schema is known only after all its files have been read, so its records are first staged in a
    generic row format. Only `feeds`, the list of tables and their columns, is collected to the driver.
    """

    def __init__(
        self, spark: SparkSession, decoded_dfs: Sequence[DataFrame], path: str
    ):
        Folder(spark, path).create("rows")
        with job_pool(spark) as submit:
            for write_index, df in enumerate(decoded_dfs):
                partition_key = F.when(_is_chunk_row(), "chunks").otherwise(
                    F.md5("table_name")
                )
                submit(
                    write_parquet,
                    df.withColumn("part", partition_key),
                    f"{path}/rows/write={write_index}",
                    ["part"],
                )
        self._staged = spark.read.schema(_STAGED_SCHEMA).parquet(f"{path}/rows")
        self._files = _aggregate_by_file(self._staged.filter(F.col("part") == "chunks"))
        summary = self._summarize()
        # File loads are all-or-nothing, so records from the readable chunks of a failed file must be excluded.
        self._spoiled_tables = {row.table_name for row in summary if row.spoiled}
        if self._spoiled_tables:
            self._spoiled = materialize_at(
                self._files.filter("spoiled").select("file_path"), f"{path}/spoiled"
            )
        self.feeds = _build_feeds(summary)
        for feed in self.feeds.values():
            if feed.files_failed:
                log.warning(
                    "%d unreadable %s file(s), such as %s",
                    feed.files_failed,
                    feed.name,
                    feed.first_error,
                )

    def files(self) -> DataFrame:
        """Return one row per file with its load status, row count and columns, or its error if it failed."""
        is_loaded = F.col("error").isNull()
        return self._files.select(
            *FILE_COLUMNS,
            is_loaded.alias("loaded"),
            F.when(is_loaded, F.col("record_count")).otherwise(0).alias("rows_loaded"),
            F.when(is_loaded, F.col("header")).alias("columns"),
            "error",
        )

    def records(
        self,
        table: str,
        columns: Sequence[str] | None = None,
        documents: bool = False,
        beside: Collection[str] = (),
    ) -> DataFrame:
        """Return a table's records as string columns, followed by `raw_data` and the file lineage columns.

        Args:
            table: The table name, as derived from the file names.
            columns: The source columns to return. Defaults to the union of all files' columns.
            documents: Whether to also populate `raw_data` for records from structured files.
            beside: Other source columns of the target table, included when resolving case-insensitive name collisions.
        """
        feed = self.feeds.get(table, Feed(table, frozenset(), (), 0, 0, None))
        source_names = feed.columns if columns is None else columns
        resolved_names = _resolve_name_collisions({*source_names, *beside})
        projection = [
            field(name).alias(resolved_names[name], metadata={_ORIGINAL_NAME_KEY: name})
            for name in source_names
        ]
        if documents or SEMI_STRUCTURED in feed.routes:
            needs_document = F.lit(documents) | (
                route_for_extension(F.col("extension")) == SEMI_STRUCTURED
            )
            projection.append(
                F.when(needs_document, _record_to_json()).alias(DOCUMENT_COLUMN)
            )
        records_df = self._staged.filter(F.col("part") == F.md5(F.lit(table)))
        if table in self._spoiled_tables:
            records_df = join_lookup(
                records_df, self._spoiled, "file_path", "left_anti"
            )
        records_df = split_lines(records_df).withColumn(
            "values", padded(F.col("values"))
        )
        return records_df.select(
            *projection,
            F.col("file_path").alias("_file_path"),
            file_name(F.col("file_path")).alias("_source_file"),
            F.col("extension").alias("_file_extension"),
        )

    def _summarize(self) -> list[Row]:
        """Collect one row per table and column, plus one row per table (with a null column) holding its file counts."""
        is_failed = F.col("error").isNotNull()
        names = F.concat(F.array(F.lit(None)), F.when(~is_failed, F.col("names")))
        return (
            self._files.select(
                "*", F.posexplode_outer(names).alias("position", "column")
            )
            .groupBy("table_name", "column")
            .agg(
                F.avg("position").alias("position"),
                F.count_if(~is_failed).alias("loaded"),
                F.count_if(is_failed).alias("failed"),
                F.max("spoiled").alias("spoiled"),
                F.collect_set(
                    F.when(~is_failed, route_for_extension(F.col("extension")))
                ).alias("routes"),
                F.min(F.concat("file_path", F.lit(": "), "error")).alias("error"),
            )
            .collect()
        )


def read_files(
    files_df: DataFrame,
    extensions: Collection[str] = SUPPORTED_EXTENSIONS,
    chunk_bytes: int = CHUNK_BYTES,
) -> DecodedFiles:
    """Decode the files from `filter_loadable_files` into scratch space. Raises ValueError if an extension is unsupported."""
    spark = files_df.sparkSession
    return DecodedFiles(
        spark,
        decode_files(files_df, extensions, chunk_bytes),
        scratch_path(spark, "decoded"),
    )


def inspect_files(files_df: DataFrame) -> DataFrame:
    """Return the `DecodedFiles.files` report for the files from `filter_loadable_files`, without staging their records."""
    spark = files_df.sparkSession
    chunk_row_dfs = [df.filter(_is_chunk_row()) for df in decode_files(files_df)]
    return DecodedFiles(spark, chunk_row_dfs, scratch_path(spark, "inspected")).files()


def read_file(spark: SparkSession, path: str) -> DataFrame:
    """Read the records of a single file. Raises ValueError if its extension is unsupported or its content is unreadable."""
    folder, _, name = path.rpartition("/")
    landing = LandingFolder(folder or ".", depth=0)
    files_df = filter_loadable_files(landing.files(spark), depth=0).filter(
        F.col("file_path") == name
    )
    decoded = read_files(files_df, [name.rpartition(".")[2]])
    if not decoded.feeds:
        raise FileNotFoundError(path)
    (feed,) = decoded.feeds.values()
    if feed.files_failed:
        raise UnreadableFileError(feed.first_error)
    return decoded.records(feed.name)


def get_original_names(df: DataFrame) -> dict[str, str]:
    """Map the stored name of each source column to its original name in the source file."""
    return {
        col.name: col.metadata[_ORIGINAL_NAME_KEY]
        for col in df.schema
        if _ORIGINAL_NAME_KEY in col.metadata
    }


def align_column_names(df: DataFrame, other_columns: Collection[str]) -> DataFrame:
    """Rename stored columns, resolving name collisions as if `other_columns` had been loaded with them."""
    original_names = get_original_names(df)
    resolved_names = _resolve_name_collisions(
        {*original_names.values(), *other_columns}
    )
    return df.select(
        *(
            column(name).alias(resolved_names.get(original_names.get(name), name))
            for name in df.columns
        )
    )


def _is_chunk_row() -> Column:
    return F.col("header").isNotNull() | F.col("error").isNotNull()


def _aggregate_by_file(chunks_df: DataFrame) -> DataFrame:
    sorted_chunks = F.sort_array(F.collect_list(F.struct("start", "header", "names")))
    error = F.col("error")
    return chunks_df.groupBy(*FILE_COLUMNS).agg(
        *(
            F.array_distinct(F.flatten(sorted_chunks[name])).alias(name)
            for name in ("header", "names")
        ),
        F.sum("record_count").alias("record_count"),
        F.min(error).alias("error"),
        (F.max(error.isNull()) & F.max(error.isNotNull())).alias("spoiled"),
    )


def _record_to_json() -> Column:
    """Convert a record row to a JSON object, using its source document if present and its string fields otherwise."""
    fields = F.map_from_arrays(decode_layout(F.col("layout")), "values")
    without_metadata = F.when(
        has_metadata_fields(F.col("layout")), drop_metadata_keys(fields)
    ).otherwise(fields)
    return F.coalesce(F.parse_json("document"), F.to_variant_object(without_metadata))


def _build_feeds(summary: list[Row]) -> dict[str, Feed]:
    columns_by_table = defaultdict(list)
    for row in sorted(
        (row for row in summary if row.column is not None),
        key=lambda row: (row.position, row.column),
    ):
        columns_by_table[row.table_name].append(row.column)
    feeds = [
        Feed(
            row.table_name,
            frozenset(row.routes),
            tuple(columns_by_table[row.table_name]),
            row.loaded,
            row.failed,
            row.error,
        )
        for row in summary
        if row.column is None
    ]
    return {feed.name: feed for feed in sorted(feeds)}


def _resolve_name_collisions(columns: Collection[str]) -> dict[str, str]:
    """Assign unique column names. 'email' and 'Email' collide in Spark, so keep the lowercase one and number the other."""
    used_names = set(_RESERVED_NAMES)
    resolved_names = {}
    for source_name in sorted(columns, key=lambda name: (name != name.lower(), name)):
        name, suffix = source_name, 1
        while name.lower() in used_names:
            suffix += 1
            name = f"{source_name}#{suffix}"
        used_names.add(name.lower())
        resolved_names[source_name] = name
    return resolved_names

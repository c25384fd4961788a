"""DataFrame helpers to process text in Arrow batches, materialize intermediate results and join them back."""

import ctypes
import json
import sys
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tillhouse.llm.arrays import split_by_weight
from tillhouse.session import default_settings
from tillhouse.storage.scratch import materialize_at, scratch_path, temporary_path

KEY_COLUMNS = ("doc_id", "text_hash")
KEY_SCHEMA = "doc_id long, text_hash long"

# Python tasks process about this much text at a time, which bounds the size of their temporary arrays.
_SLICE_BYTES = 2 << 20
_ROW_OVERHEAD_BYTES = 64
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
# Upstream shuffle files are no longer needed once a result is materialized.
_SHUFFLE_CLEANUP_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Columns = Mapping[str, pa.Array | np.ndarray | list]


def null_to_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the key columns and `text` of each document."""
    return docs.select(*_key_columns(), null_to_empty("text").alias("text"))


def pack_rows_as_structs(docs: DataFrame) -> DataFrame:
    """Pack each document into two structs, `_key` and `_row`.

    Struct fields are compared null-safely, and their names cannot collide with other column names.
    """
    return docs.select(
        F.struct(*_key_columns()).alias("_key"), F.struct("*").alias("_row")
    )


def join_to_documents(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to `results` on the document key. Result columns replace input columns of the same name."""
    return _join_packed(pack_rows_as_structs(docs), results, how)


def join_results(left: DataFrame, right: DataFrame) -> DataFrame:
    """Left join two result DataFrames on the document key."""
    return _join_packed(
        left.select(F.struct(*KEY_COLUMNS).alias("_key"), F.struct("*").alias("_row")),
        right,
        "left",
    )


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Run `mapInArrow` with a function that yields columns by name, converting them to the types in `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batch for batch in batches if batch.num_rows):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)
        _release_memory()

    return rows.mapInArrow(process_partition, schema)


def scan_texts(
    rows: DataFrame, func: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """Apply `func` to all rows, in batch slices holding a bounded amount of `text`.

    Also caps the Arrow batch size unless the session sets its own, since much larger batches would only fill buffers.
    """
    if rows.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        rows.sparkSession.conf.set(_BATCH_BYTES_SETTING, str(2 * _SLICE_BYTES))
    return map_batches(
        rows, lambda batches: map(func, slice_text_batches(batches)), schema
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of about two megabytes of `text`."""
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).to_numpy() + _ROW_OVERHEAD_BYTES
        for start, end in pairwise(split_by_weight(row_sizes, _SLICE_BYTES)):
            yield batch.slice(start, end - start)


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator. As a plain projection, Spark would recompute it for a filter."""
    return F.explode_outer(F.array(expr))


def get_batch_keys(
    batch: pa.RecordBatch, rows: np.ndarray | None = None
) -> dict[str, pa.Array]:
    """Return the key columns of a batch, optionally only at the indices in `rows`."""
    return {
        name: batch[name] if rows is None else batch[name].take(rows)
        for name in KEY_COLUMNS
    }


def store(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` in the shared checkpoint directory and clean up the shuffle files used to compute them."""
    return _materialize_with_shuffle_cleanup(
        rows, scratch_path(rows.sparkSession, purpose)
    )


@contextmanager
def stored(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Materialize `rows` like `store`, but only for the duration of the `with` block."""
    with temporary_path(rows.sparkSession, purpose) as path:
        yield _materialize_with_shuffle_cleanup(rows, path)


def bounded_sample(
    rows: DataFrame, key_column: str, limit: int, total_rows: int
) -> DataFrame:
    """Deterministically sample at most `limit` out of `total_rows` rows by hashing `key_column`."""
    hash_fraction = F.pmod(F.xxhash64(key_column), F.lit(1 << 40)) / (1 << 40)
    return (
        rows.where(hash_fraction < 1.2 * limit / max(total_rows, 1))
        .orderBy(hash_fraction, *rows.columns)
        .limit(limit)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame as a literal in the query plan, so reading it needs no Python worker."""
    row_type = StructType.fromDDL(schema)
    rows_json = json.dumps(
        [dict(zip(row_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(row_type)))
    )


def _release_memory() -> None:
    """Return unused memory to the OS. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _key_columns() -> list[Column]:
    return [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(null_to_empty("text")).alias("text_hash"),
    ]


def _join_packed(packed_df: DataFrame, results: DataFrame, how: str) -> DataFrame:
    result_columns = [
        name
        for name in results.columns
        if name not in KEY_COLUMNS and how in ("left", "inner")
    ]
    input_columns = packed_df.schema["_row"].dataType.names
    passthrough_columns = [
        F.col("_row")[name].alias(name)
        for name in input_columns
        if name.lower() not in result_columns
    ]
    return packed_df.join(
        results.select(F.struct(*KEY_COLUMNS).alias("_key"), *result_columns),
        "_key",
        how,
    ).select(*passthrough_columns, *result_columns)


def _materialize_with_shuffle_cleanup(rows: DataFrame, path: str) -> DataFrame:
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_SETTINGS):
        return materialize_at(rows, path)

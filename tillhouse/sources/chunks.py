"""Split text files at record boundaries so that the same decoder can read files of any size.

A delimiter can also appear inside a record, so a task cannot locate record boundaries from its own block alone.
Each task scans its block for both possible initial states: outside quotes and inside quotes. A sequential pass over
these summaries, one row per block, then finds an actual boundary in each block. The resulting chunks are read as
small standalone files, with the header prepended or enclosing brackets added. File content is never shuffled.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillhouse.sources.decoded import FILE_COLUMNS
from tillhouse.sources.delimited import (
    QUOTED_TEXT_PATTERN,
    SEPARATORS,
    UNCLOSED_QUOTE_ERROR,
)
from tillhouse.sources.file_systems import FileSystemResolver
from tillhouse.sources.json_arrays import INVALID_JSON_ARRAY_ERROR

_PEEK_BYTES = 1 << 16
_BATCH_BYTES = 4 << 20


class _BlockScanResult(NamedTuple):
    """Parser state after a block: whether it ends inside quotes, and its net change in bracket depth.

    `cut` is the offset of the best candidate record boundary, or -1. `cut_depth` is the relative depth at that offset.
    """

    inside: int
    depth: int
    cut: int
    cut_depth: int


class _DelimitedFormat:
    """Records end at line breaks outside quotes. A quote opens a quoted field only at the start of the field."""

    delimiter, record_depth, unclosed = re.compile(rb"[\r\n]"), 0, UNCLOSED_QUOTE_ERROR

    def __init__(self, separator: str):
        quote_pattern = (
            rf'(?<![^{separator}\r\n])"{QUOTED_TEXT_PATTERN}"|(?<=[^{separator}\r\n])"'
        )
        self._closed = re.compile(rf'(?:[^"]++|{quote_pattern})*+'.encode())
        self._record = re.compile(
            rf'[\r\n]*+(?:[^"\r\n]++|{quote_pattern})++[\r\n]'.encode()
        )

    def effect(self, block: bytes, in_quotes: bool) -> _BlockScanResult:
        text = b'"' * in_quotes + block
        first_record = self._record.match(text)
        return _BlockScanResult(
            int(not self._closed.fullmatch(text)),
            0,
            first_record.end() - in_quotes if first_record else -1,
            0,
        )

    def lead(self, file: pa.NativeFile) -> bytes:
        """Return the header to prepend to every chunk after the first."""
        read_size = _PEEK_BYTES
        while (
            not (
                header := self._record.match(
                    file.read_at(read_size, 0).removeprefix(BOM_UTF8)
                )
            )
            and read_size < file.size()
        ):
            read_size *= 2
        return header[0] if header else b""

    def closed(self, chunk: bytes) -> bytes:
        return chunk


class _JsonArrayFormat:
    """Records end at the commas of the top-level array."""

    delimiter, record_depth, unclosed = re.compile(b","), 1, INVALID_JSON_ARRAY_ERROR

    def effect(self, block: bytes, in_quotes: bool) -> _BlockScanResult:
        text = np.frombuffer(
            block.replace(b"\\\\", b"  ").replace(b'\\"', b"  "), np.uint8
        )
        offsets = np.flatnonzero(np.isin(text, list(b'"[]{},'), kind="table"))
        is_quote = text[offsets] == ord('"')
        offsets = offsets[(np.cumsum(is_quote) + in_quotes) % 2 == 0]
        depth_deltas = np.isin(text[offsets], list(b"[{")).astype(int) - np.isin(
            text[offsets], list(b"]}")
        )
        is_comma = text[offsets] == ord(",")
        depths = np.cumsum(depth_deltas)[is_comma]
        boundary = (
            (offsets[is_comma][depths.argmin()] + 1, depths.min())
            if len(depths)
            else (-1, 0)
        )
        return _BlockScanResult(
            *map(int, ((is_quote.sum() + in_quotes) % 2, depth_deltas.sum(), *boundary))
        )

    def lead(self, file: pa.NativeFile) -> bytes:
        """Return '['. Raises ValueError if the file is clearly not an array of objects, to avoid reading it as one record."""
        if not re.match(
            rb"\s*+(?:\[\s*+(?:[]{]|\Z)|\Z)",
            file.read_at(_PEEK_BYTES, 0).removeprefix(BOM_UTF8),
        ):
            raise ValueError(INVALID_JSON_ARRAY_ERROR)
        return b"["

    def closed(self, chunk: bytes) -> bytes:
        return chunk[:-1] + b"]"


def as_single_chunks(files_df: DataFrame) -> DataFrame:
    """Return one chunk per file: the byte range from `start` to `end` at its `location`, with a null `error`."""
    byte_range = F.lit(0).cast("long").alias("start"), F.col("size_bytes").alias("end")
    return files_df.select(
        *FILE_COLUMNS,
        "location",
        "size_bytes",
        *byte_range,
        F.lit(None).cast("string").alias("error"),
    )


def split_files_into_chunks(
    files_df: DataFrame, block_bytes: int, num_partitions: int
) -> DataFrame:
    """Like `as_single_chunks`, but with chunks of about `block_bytes`. A file that ends mid-record yields only an error row."""
    whole_files_df = as_single_chunks(files_df)
    start_offsets = F.explode(
        F.sequence("start", F.col("size_bytes") - 1, F.lit(block_bytes))
    )
    blocks_df = whole_files_df.withColumn("start", start_offsets).withColumn(
        "end", F.least(F.col("start") + block_bytes, "size_bytes")
    )
    summaries_df = blocks_df.repartition(num_partitions).mapInArrow(
        _summarize, f"{blocks_df.schema.toDDL()}, effects array<array<long>>"
    )
    arrow_schema = to_arrow_schema(whole_files_df.schema)
    return summaries_df.groupBy("location").applyInArrow(
        lambda group: _find_boundaries(arrow_schema, group), whole_files_df.schema
    )


def read_chunks(chunks_df: DataFrame, num_partitions: int) -> DataFrame:
    """Read each chunk into `file_bytes` as a standalone file, or set `error` if the read fails."""
    return chunks_df.repartition(num_partitions).mapInArrow(
        _read_chunk_batches, f"{chunks_df.schema.toDDL()}, file_bytes binary"
    )


def _get_format(row: dict) -> _DelimitedFormat | _JsonArrayFormat:
    return (
        _DelimitedFormat(SEPARATORS[row["extension"]])
        if row["extension"] in SEPARATORS
        else _JsonArrayFormat()
    )


def _summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolver = FileSystemResolver()
    for batch in batches:
        rows = batch.to_pylist()
        for row in rows:
            try:
                with resolver.open(row["location"]) as file:
                    row["start"], block = _read_aligned_block(
                        file, _get_format(row), row["start"], row["end"]
                    )
                row["effects"] = [
                    _get_format(row).effect(block, in_quotes)
                    for in_quotes in (False, True)
                ]
            except (OSError, ValueError) as exc:
                row["error"] = str(exc)
        yield pa.RecordBatch.from_pylist(
            rows,
            batch.schema.append(pa.field("effects", pa.list_(pa.list_(pa.int64())))),
        )


def _read_aligned_block(
    file: pa.NativeFile,
    file_format: _DelimitedFormat | _JsonArrayFormat,
    start: int,
    end: int,
) -> tuple[int, bytes]:
    """Read a block with both ends advanced past the next delimiter, to avoid splitting an escape or doubled quote."""
    block = file.read_at(end - start, start)
    if start == 0:
        file_format.lead(file)
        skip_bytes = len(BOM_UTF8) * (file.read_at(len(BOM_UTF8), 0) == BOM_UTF8)
    elif start_delimiter := file_format.delimiter.search(block):
        skip_bytes = start_delimiter.end()
    else:
        return start, b""
    parts, end_delimiter = [block], None
    while not end_delimiter and (lookahead := file.read_at(_PEEK_BYTES, end)):
        end_delimiter = file_format.delimiter.search(lookahead)
        parts.append(lookahead[: end_delimiter.end()] if end_delimiter else lookahead)
        end += len(lookahead)
    return start + skip_bytes, b"".join(parts)[skip_bytes:]


def _find_boundaries(schema: pa.Schema, summaries: pa.Table) -> pa.Table:
    blocks = summaries.sort_by("end").to_pylist()
    file_row = blocks[0]
    file_format = _get_format(blocks[0])
    in_quotes = False
    depth = 0
    boundaries = []
    error = next((block["error"] for block in blocks if block["error"]), None)
    for block in () if error else blocks:
        scan_result = _BlockScanResult(*block["effects"][in_quotes])
        if (
            scan_result.cut >= 0
            and depth + scan_result.cut_depth == file_format.record_depth
        ):
            boundaries.append(block["start"] + scan_result.cut)
        in_quotes = scan_result.inside
        depth = depth + scan_result.depth
    if error or in_quotes or depth:
        return pa.Table.from_pylist(
            [file_row | {"error": error or file_format.unclosed}], schema
        )
    byte_ranges = pairwise(sorted({0, *boundaries, file_row["size_bytes"]}))
    return pa.Table.from_pylist(
        [file_row | {"start": start, "end": end} for start, end in byte_ranges], schema
    )


def _read_chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    resolver = FileSystemResolver()
    for batch in batches:
        schema = batch.schema.append(pa.field("file_bytes", pa.binary()))
        buffered_rows = []
        buffered_bytes = 0
        for row in batch.to_pylist():
            try:
                content = None if row["error"] else _read_chunk_as_file(resolver, row)
            except (OSError, ValueError) as exc:
                content, row["error"] = None, str(exc)
            buffered_rows.append(row | {"file_bytes": content})
            if (buffered_bytes := buffered_bytes + len(content or b"")) >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffered_rows, schema)
                buffered_rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffered_rows, schema)


def _read_chunk_as_file(resolver: FileSystemResolver, chunk: dict) -> bytes:
    file_format = _get_format(chunk)
    start = chunk["start"]
    end = chunk["end"]
    if not chunk["size_bytes"]:
        raise ValueError("the file is empty")
    with resolver.open(chunk["location"]) as file:
        if file.size() != chunk["size_bytes"]:
            raise OSError("the file changed while it was being loaded")
        content = (file_format.lead(file) if start else b"") + file.read_at(
            end - start, start
        )
    return file_format.closed(content) if end < chunk["size_bytes"] else content

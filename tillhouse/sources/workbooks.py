"""Excel (.xlsx) reader. Spark cannot read the zipped XML format natively, so it is parsed in Python tasks."""

import posixpath
import re
import zipfile
from collections.abc import Iterator
from datetime import datetime, timedelta
from decimal import Decimal
from functools import lru_cache
from itertools import count, islice
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.decoded import FILE_COLUMNS, tabular_rows, with_field_names
from tillhouse.sources.file_systems import FileSystemResolver

WORKBOOK_EXTENSIONS = ("xlsx", "xls")

_ROWS_PER_CHUNK = 2000
# Built-in number format IDs for dates and times (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = frozenset(map(str, (*range(14, 23), 45, 46, 47)))


def decode_workbooks(files_df: DataFrame) -> DataFrame:
    """Decode the first sheet of each workbook, using its first row as the header."""
    schema = (
        files_df.select(*FILE_COLUMNS).schema.toDDL()
        + ", start long, rows array<array<string>>, error string"
    )
    rows_col = F.col("rows")
    chunks_df = (
        files_df.select(*FILE_COLUMNS, "location")
        .mapInArrow(_read_workbook_batches, schema)
        .withColumn("header", F.coalesce(F.get(rows_col, 0), F.array()))
        .withColumn(
            "record_count", F.greatest(F.size(rows_col) - 1, F.lit(0)).cast("bigint")
        )
    )
    cells_df = with_field_names(chunks_df).select(
        "*", F.posexplode_outer(rows_col).alias("position", "cells")
    )
    return tabular_rows(
        cells_df.withColumn("values", F.when(F.col("position") > 0, F.col("cells"))),
        "values",
    )


def _read_workbook_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    resolver = FileSystemResolver()
    chunk_schema = pa.schema(
        {
            "start": pa.int64(),
            "rows": pa.list_(pa.list_(pa.string())),
            "error": pa.string(),
        }
    )
    for batch in batches:
        schema = pa.schema([*batch.drop_columns("location").schema, *chunk_schema])
        buffer = []
        row_count = 0
        for file in batch.to_pylist():
            for chunk in _read_workbook_chunks(resolver, file["location"]):
                buffer.append(file | chunk)
                if (
                    row_count := row_count + len(chunk.get("rows", ()))
                ) >= _ROWS_PER_CHUNK:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, row_count = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_workbook_chunks(
    resolver: FileSystemResolver, location: str
) -> Iterator[dict]:
    try:
        with resolver.open(location) as stream:
            for chunk_index, rows in enumerate(_chunk_rows(_read_first_sheet(stream))):
                yield {"start": chunk_index, "rows": rows}
    except (
        Exception
    ) as exc:  # Corrupt archives raise many exception types; one bad file must not fail the rest.
        yield {
            "start": -1,
            "error": f"the file is not an intact xlsx workbook: {exc!r}",
        }


def _chunk_rows(rows: Iterator[list[str]]) -> Iterator[list[list[str]]]:
    """Yield chunks of non-empty rows. Each starts with the header, padded with '' to match its widest row."""
    header = next(rows, [])
    records = filter(None, rows)
    for chunk_index in count():
        chunk = list(islice(records, _ROWS_PER_CHUNK))
        if chunk_index and not chunk:
            return
        yield [header + [""] * (max(map(len, chunk), default=0) - len(header)), *chunk]


def _read_first_sheet(stream: pa.NativeFile) -> Iterator[list[str]]:
    """Yield the first sheet's rows as lists of strings, starting with an empty row if row 1 is omitted."""
    with zipfile.ZipFile(stream) as archive:
        workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
        part_paths = {}
        for rel in ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels")):
            path = posixpath.normpath(posixpath.join("/xl", rel.get("Target"))).lstrip(
                "/"
            )
            part_paths[rel.get("Id")] = part_paths[
                posixpath.basename(rel.get("Type"))
            ] = path

        def iter_elements(part: str, tag: str) -> Iterator[ElementTree.Element]:
            for _, element in ElementTree.iterparse(archive.open(part_paths[part])):
                if _local_name(element.tag) == tag:
                    yield element
                    element.clear()

        present = {
            part for part, path in part_paths.items() if path in archive.namelist()
        }
        strings = (
            list(map(_parse_rich_text, iter_elements("sharedStrings", "si")))
            if "sharedStrings" in present
            else []
        )
        date_styles = (
            _find_date_styles(next(iter_elements("styles", "styleSheet")))
            if "styles" in present
            else set()
        )
        date1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.iterfind("{*}workbookPr")
        )
        sheet_id = next(
            value
            for key, value in workbook.find("{*}sheets/{*}sheet").items()
            if key.endswith("}id")
        )
        for index, row in enumerate(iter_elements(sheet_id, "row")):
            if index == 0 and row.get("r", "1") != "1":
                yield []
            yield _parse_row(row, strings, date_styles, date1904)


def _find_date_styles(styles: ElementTree.Element) -> set[str]:
    date_format_ids = set(_DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        without_literals = re.sub(
            r'"[^"]*"|\[[^]]*]|[\\_*].', "", custom_format.get("formatCode")
        )
        if re.search("[dmyhs]", without_literals, re.IGNORECASE):
            date_format_ids.add(custom_format.get("numFmtId"))
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        str(index)
        for index, style in cell_styles
        if style.get("numFmtId") in date_format_ids
    }


@lru_cache
def _local_name(tag: str) -> str:
    """Strip the namespace from a tag. Comparing local names is much faster than a '{*}name' search per cell."""
    return tag.rpartition("}")[2]


def _parse_rich_text(item: ElementTree.Element) -> str:
    plain, formatted = [], []
    for child in item:
        if (name := _local_name(child.tag)) == "t":
            plain.append(child.text or "")
        elif name == "r":
            formatted += [
                run.text or "" for run in child if _local_name(run.tag) == "t"
            ]
    text = "".join(plain + formatted)
    return (
        re.sub("_x(00[0-9A-Fa-f]{2})_", lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _get_raw_cell_text(cell: ElementTree.Element) -> str:
    """Return a cell's inline string, falling back to its raw value."""
    value = None
    for child in cell:
        if (name := _local_name(child.tag)) == "is":
            return _parse_rich_text(child)
        if name == "v" and value is None:
            value = child.text or ""
    return value or ""


def _parse_row(
    row: ElementTree.Element,
    shared_strings: list[str],
    date_styles: set[str],
    date1904: bool,
) -> list[str]:
    """Return a row's values up to the last non-empty cell, filling missing cells with ''."""
    values, position = [], 0
    for cell in row:
        if _local_name(cell.tag) != "c":
            continue
        position = (
            _column_number(cell.get("r", "").rstrip("0123456789")) or position + 1
        )
        cell_type = cell.get("t", "n")
        text = _get_raw_cell_text(cell)
        if text and cell_type == "s":
            text = shared_strings[int(text)]
        elif text and cell_type == "b":
            text = str(text in ("1", "true"))
        elif text and cell_type == "d":
            text = (
                datetime.fromisoformat(text)
                .replace(tzinfo=None)
                .isoformat(" ", "seconds")
            )
        elif text and cell_type == "n":
            text = _format_numeric_cell(
                text, cell.get("s", "0") in date_styles, date1904
            )
        if text:
            values += [""] * (position - len(values))
            values[position - 1] = text
    return values


@lru_cache(maxsize=1 << 14)
def _column_number(address: str) -> int:
    """Convert column letters to a 1-based index ('AB' is 28). Return 0 for an empty address."""
    letters = re.match("[A-Z]{0,3}", address)[0]
    return sum(
        (ord(letter) - ord("A") + 1) * 26**power
        for power, letter in enumerate(reversed(letters))
    )


def _format_numeric_cell(raw_value: str, is_date: bool, date1904: bool) -> str:
    number = float(raw_value)
    if is_date and 0 <= number < 2_957_000:
        # Excel's 1900 date system wrongly treats 1900 as a leap year, so serials below 60 need an epoch one day later.
        epoch = (
            datetime(1904, 1, 1)
            if date1904
            else datetime(1899, 12, 31 if number < 60 else 30)
        )
        return (epoch + timedelta(seconds=round(number * 86_400))).isoformat(" ")
    if raw_value.lstrip("-").isdigit():
        return str(int(raw_value))
    return format(Decimal(repr(number + 0.0)).normalize(), "f")

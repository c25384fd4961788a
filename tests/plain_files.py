"""Reference parsers for landing files, built on the Python standard library, for validating the Spark decoders."""

import csv
import html
import io
import json
import re
import zipfile
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq

from tillhouse.entities import ENTITIES


class ParsedFile(NamedTuple):
    """The parse result for a file in a supported format. `records` is None if the file is unreadable."""

    path: str
    name: str
    table: str
    extension: str
    modified_at: datetime
    content: bytes
    columns: list[str]
    records: list[dict] | None


def read_delimited(content: bytes, delimiter: str) -> tuple[list[str], list[dict]]:
    """Parse delimited text into column names and records. Raise ValueError if the file is unreadable."""
    # Append a sentinel line to detect unclosed quotes, which would make it part of the quoted field.
    *rows, last_row = filter(
        None,
        csv.reader(
            io.StringIO(content.decode("utf-8-sig") + "\nEND", newline=""),
            delimiter=delimiter,
        ),
    )
    if last_row != ["END"] or not rows or max(map(len, rows)) > len(rows[0]):
        raise ValueError("unreadable")
    header = rows[0]
    return header, [
        dict(zip(header, row + [""] * len(header), strict=False)) for row in rows[1:]
    ]


def read_json(content: bytes) -> tuple[list[str], list[dict]]:
    """Parse a JSON array of objects into column names and records. Raise ValueError if the file is unreadable."""
    objects = json.loads(content.decode(), parse_int=str, parse_float=str)
    if not isinstance(objects, list) or not all(
        isinstance(element, dict) for element in objects
    ):
        raise ValueError("unreadable")

    def to_string(raw: object, typed: object) -> str | None:
        serialized = json.dumps(
            typed, sort_keys=True, separators=(",", ":"), ensure_ascii=False
        )
        return raw if raw is None or isinstance(raw, str) else serialized

    pairs = zip(objects, json.loads(content), strict=True)
    records = [
        {key: to_string(value, typed[key]) for key, value in raw.items()}
        for raw, typed in pairs
    ]
    return list({key: None for record in records for key in record}), records


def read_workbook(content: bytes) -> tuple[list[str], list[dict]]:
    """Parse the first sheet. Only the simple sample workbooks, where style 1 is the date style, are supported."""
    archive = zipfile.ZipFile(io.BytesIO(content))

    def read_part(name: str) -> str:
        return archive.read(f"xl/{name}").decode()

    relationship_id = re.search('<sheet [^>]*r:id="(.*?)"', read_part("workbook.xml"))[
        1
    ]
    sheet = read_part(
        re.search(
            f'Id="{relationship_id}"[^>]*Target="(.*?)"',
            read_part("_rels/workbook.xml.rels"),
        )[1]
    )
    shared_strings = [
        _strip_xml_tags(item)
        for item in re.findall("(?s)<si>(.*?)</si>", read_part("sharedStrings.xml"))
    ]
    rows = []
    for row in re.findall("(?s)<row.*?</row>", sheet):
        cells = {}
        for column, attributes, body in re.findall(
            r'(?s)<c r="([A-Z]+)\d+"([^>/]*)>(.*?)</c>', row
        ):
            value = _strip_xml_tags(body)
            if 't="s"' in attributes:
                value = shared_strings[int(value)]
            elif 't="b"' in attributes:
                value = str(value == "1")
            elif 's="1"' in attributes:
                value = f"{datetime(1899, 12, 30) + timedelta(days=float(value), seconds=0.5):%Y-%m-%d %H:%M:%S}"
            elif "inlineStr" not in attributes:
                value = str(float(value)).removesuffix(".0")
            cells[column] = value
        rows.append(cells)
    records = [
        {name: row.get(column, "") for column, name in rows[0].items()}
        for row in rows[1:]
        if any(row.values())
    ]
    return list(rows[0].values()), records


def parse_archived_files(data_dir: str) -> list[ParsedFile]:
    """Parse every supported file in the landing file archive under `data_dir`."""
    readers = {
        "csv": lambda content: read_delimited(content, ","),
        "txt": lambda content: read_delimited(content, "|"),
        "json": read_json,
        "xlsx": read_workbook,
        "xls": read_workbook,
    }
    files = []
    for row in pq.read_table(f"{data_dir}/landing_files.parquet").to_pylist():
        path, content = Path(row["file_path"]), row["file_bytes"]
        extension = path.suffix[1:].lower()
        if len(path.parts) != 2 or extension not in readers:
            continue
        try:
            columns, records = readers[extension](content)
        except (ValueError, zipfile.BadZipFile):
            columns, records = [], None
        table = re.sub("[- ]", "_", path.stem.lower())
        files.append(
            ParsedFile(
                str(path),
                path.name,
                table,
                extension,
                row["modified_at"],
                content,
                columns,
                records,
            )
        )
    return files


def write_raw_tables(files: list[ParsedFile], output_dir: Path) -> str:
    """Write parsed records as raw Parquet tables, so the SQL definitions can compute the expected refresh results."""
    for entity in ENTITIES:
        schema = pa.schema(
            dict.fromkeys((*entity.columns, "_source_file"), pa.string())
            | {"_ingested_at": pa.timestamp("us")}
        )
        records = [
            record
            for file in files
            if file.table == entity.name
            for record in file.records or ()
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema),
            output_dir / f"raw_{entity.name}.parquet",
        )
    return str(output_dir)


def _strip_xml_tags(xml: str) -> str:
    return html.unescape(re.sub("<.*?>", "", xml))

"""Builders for small test inputs. All people, addresses and sales are synthetic."""

import io
import zipfile
from collections.abc import Mapping, Sequence
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.datasets import raw_schema
from tillhouse.operators.cleaning import Entity

LOADED_AT = datetime(2024, 1, 2, 8)

_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def create_df(spark: SparkSession, schema: str, rows: Sequence[Sequence]) -> DataFrame:
    """Create a JVM-backed DataFrame via Arrow, so reading it does not start Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def create_raw_df(
    spark: SparkSession, entity: Entity, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a raw DataFrame for an entity. Omitted columns default to null, except for lineage columns."""
    defaults = dict.fromkeys(entity.columns) | {
        "_source_file": "a.csv",
        "_file_extension": "csv",
        "_ingested_at": LOADED_AT,
    }
    return create_df(
        spark,
        raw_schema(entity),
        [list((defaults | dict(row)).values()) for row in rows],
    )


def create_cleaned_df(
    spark: SparkSession, entity: Entity, rows: Sequence[Mapping[str, object]]
) -> DataFrame:
    """Create a DataFrame with `create_raw_df` and apply the entity's cleaning rules."""
    return entity.clean(create_raw_df(spark, entity, rows), keep=["_ingested_at"])


def line(
    order="o1", customer="c1", product="p1", price="10", day="2024-01-01", **overrides
) -> dict[str, object]:
    """Build a raw order line whose defaults pass the cleaning rules."""
    fields = {
        "order_id": order,
        "customer_id": customer,
        "product_id": product,
        "unit_price": price,
        "order_date": day,
    }
    return (
        fields
        | {"quantity": "1", "status": "completed", "discount_pct": "0"}
        | overrides
    )


def write_landing_files(landing_dir: Path, files: Mapping[str, bytes | str]) -> str:
    """Write files to a landing directory and return its path."""
    for name, content in files.items():
        (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (landing_dir / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(landing_dir)


def build_sheet_xml(rows: Sequence[Sequence[object]]) -> str:
    """Build worksheet XML from rows of strings and numbers, omitting None cells."""

    def build_cell_xml(cell_ref: str, value: object) -> str:
        if isinstance(value, str):
            return (
                f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
            )
        return "" if value is None else f'<c r="{cell_ref}"><v>{value}</v></c>'

    return "".join(
        "<row>"
        + "".join(
            build_cell_xml(f"{chr(65 + i)}{row_num}", value)
            for i, value in enumerate(row)
        )
        + "</row>"
        for row_num, row in enumerate(rows, start=1)
    )


def workbook(
    rows_xml: str, shared_strings: str = "", styles: str = "", properties: str = ""
) -> bytes:
    """Build an .xlsx file with `rows_xml` in its first sheet, which is deliberately not sheet1.xml."""
    relationships = {
        "a": ("worksheet", "worksheets/sheet1.xml"),
        "b": ("worksheet", "/xl/worksheets/sheet2.xml"),
        "c": ("sharedStrings", "sharedStrings.xml"),
        "d": ("styles", "styles.xml"),
    }
    relationships_xml = "".join(
        f'<Relationship Id="{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in relationships.items()
    )
    sheets_xml = (
        '<sheets><sheet name="Data" r:id="b"/><sheet name="Notes" r:id="a"/></sheets>'
    )
    parts = {
        "xl/workbook.xml": f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}">{properties}{sheets_xml}</workbook>',
        "xl/_rels/workbook.xml.rels": f"<Relationships>{relationships_xml}</Relationships>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{build_sheet_xml([['note']])}</sheetData></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{rows_xml}</sheetData></worksheet>",
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{shared_strings}</sst>",
        "xl/styles.xml": f"<styleSheet {_SPREADSHEET_XMLNS}>{styles}</styleSheet>",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()

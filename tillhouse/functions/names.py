"""Helpers for file, table and column names."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

DOCUMENT_COLUMN = "raw_data"


def column(name: str) -> Column:
    """Reference a column by its exact name, escaping the dots and backticks that source headers may contain."""
    return F.col("`" + name.replace("`", "``") + "`")


def source_columns(column_names: Iterable[str]) -> list[str]:
    """Return the source column names, excluding underscore-prefixed metadata and the raw document column."""
    return [
        name
        for name in column_names
        if not name.startswith("_") and name != DOCUMENT_COLUMN
    ]


def file_name(path: Column) -> Column:
    """Return the last component of a path."""
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column) -> Column:
    """Return the parent directory of a path."""
    return F.regexp_extract(path, r"(?s)\A(.*)/", 1)


def file_extension(path: Column) -> Column:
    """Return the lowercase file extension without the dot, or an empty string if there is none."""
    return F.lower(F.regexp_extract(path, r"\.([^./]*)\z", 1))


def table_name_from_file(path: Column) -> Column:
    """The table that a file feeds: 'in/Web-Orders.CSV' gives 'web_orders'."""
    stem = F.regexp_extract(file_name(path), r"(?s)\A(.*)\.", 1)
    return F.translate(F.lower(stem), "- ", "__")

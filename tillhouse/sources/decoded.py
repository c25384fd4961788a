"""The common row format that every decoder produces, so that files of any format can be processed together.

A file is decoded in one or more chunks, ordered by their `start` offset. Each chunk produces one *chunk row*
with its `header`, its deduplicated field `names`, its `record_count` and, if it is unreadable, an `error`.
A readable chunk also produces one *record row* per record, with its `values` as strings and their field names as
a `layout`. A layout is a single comma-separated string, which is much cheaper to build, store and search in every
row than map keys. Delimited records are even cheaper to store unparsed: each of their rows holds several
raw `lines`, which are split into values on read.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FILE_COLUMNS = ("file_path", "extension", "table_name", "modified_at")

INVALID_UTF8_ERROR = "the file is not valid UTF-8"


def deduplicate_field_names(header: Column) -> Column:
    """Make header names unique. The first occurrence is unchanged; duplicates are suffixed with '#' and their position."""
    longest_hash_run = F.array_max(
        F.regexp_extract_all(F.array_join(header, ","), F.lit("#+"), 0)
    )
    suffix_separator = F.concat_ws("", longest_hash_run, F.lit("#"))

    def make_unique(name: Column, index: Column) -> Column:
        is_first = F.array_position(header, name) == index + 1
        return F.when(is_first, name).otherwise(
            F.concat(name, suffix_separator, (index + 1).cast("string"))
        )

    return F.transform(header, make_unique)


def encode_layout(names: Column) -> Column:
    """Encode an array of field names as a layout string."""
    needs_escaping = F.array_join(names, "").rlike("[,%]")
    return F.array_join(
        F.when(needs_escaping, F.transform(names, _escape)).otherwise(names), ","
    )


def decode_layout(layout: Column) -> Column:
    """Decode a layout string into an array of field names."""

    def unescape(name: Column) -> Column:
        return F.replace(
            F.replace(name, F.lit("%2C"), F.lit(",")), F.lit("%25"), F.lit("%")
        )

    names = F.split(layout, ",")
    return F.when(layout.contains("%"), F.transform(names, unescape)).otherwise(names)


def field(name: str) -> Column:
    """Look up a record row's value by exact field name, returning null if the field is missing."""
    return F.get("values", F.find_in_set(_escape(F.lit(name)), "layout") - 1)


def has_metadata_fields(layout: Column) -> Column:
    """Check whether any field name in the layout starts with an underscore."""
    return layout.startswith("_") | layout.contains(",_")


def drop_metadata_keys(fields: Column) -> Column:
    """Drop map entries whose key starts with an underscore."""
    return F.map_filter(fields, lambda name, _: ~name.startswith("_"))


def with_field_names(files_df: DataFrame) -> DataFrame:
    """Add the `names`, `layout` and `width` columns derived from a tabular file's `header`."""
    named_df = files_df.withColumn("names", deduplicate_field_names(F.col("header")))
    return named_df.withColumns(
        {"layout": encode_layout(F.col("names")), "width": F.size("names")}
    )


def padded(values: Column) -> Column:
    """Pad a short record with empty strings up to its file's `width`, if one is set."""
    missing_count = F.col("width") - F.size(values)
    return F.when(
        missing_count > 0, F.concat(values, F.array_repeat(F.lit(""), missing_count))
    ).otherwise(values)


def tabular_rows(df: DataFrame, content_column: str) -> DataFrame:
    """Build decoded rows from `with_field_names` output. `content_column` ('values' or 'lines') is null in chunk rows."""
    is_chunk_row = F.col(content_column).isNull()
    return df.select(
        *FILE_COLUMNS,
        *(
            F.when(is_chunk_row, F.col(name)).alias(name)
            for name in ("header", "names")
        ),
        "start",
        "record_count",
        "error",
        "layout",
        "width",
        content_column,
    )


def _escape(name: Column) -> Column:
    return F.replace(
        F.replace(name, F.lit("%"), F.lit("%25")), F.lit(","), F.lit("%2C")
    )

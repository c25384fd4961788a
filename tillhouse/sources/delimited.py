"""Decode comma- and pipe-delimited text.

Spark's CSV reader applies one header to all files and silently ignores unclosed quotes and invalid
bytes. Deliveries need per-file headers and per-file errors, so records and fields are parsed with
regular expressions in the JVM instead. Values remain untrimmed strings. A quote opens a quoted field only
at the start of the field; within one it is escaped by doubling, and anywhere else it is a literal character.

The expressions in this module read each row's separator from its `separator` column.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import decode_utf8
from tillhouse.sources.decoded import INVALID_UTF8_ERROR, tabular_rows, with_field_names

SEPARATORS = {"csv": ",", "txt": "|"}
UNCLOSED_QUOTE_ERROR = "a quote is never closed"

# Large enough to amortize per-row storage overhead, small enough to keep scan batches small.
_LINES_PER_ROW = 32

QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!"))[^SEP\r\n]*+'
_LENIENT_FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}(?:"|\z)|(?!"))[^SEP\r\n]*+'


def decode_delimited(chunks: DataFrame) -> DataFrame:
    """Decode the output of `chunks.read_chunks` without a shuffle."""
    text, records = F.col("text"), F.col("records")
    parsed_df = (
        chunks.withColumns(
            {"text": decode_utf8(F.col("file_bytes")), "separator": _separator()}
        )
        .withColumns(
            {"is_utf8": F.is_valid_utf8(text), "records": _split_records(text)}
        )
        .withColumns(
            {
                "header": _split_values(F.get(records, 0)),
                "is_closed": _has_balanced_quotes(F.try_element_at(records, F.lit(-1))),
                "most_values": F.array_max(F.transform(records, _count_values)),
                "record_count": (F.size(records) - 1).cast("bigint"),
            }
        )
    )
    valid_batches = F.when(F.col("error").isNull(), _batch_records(records))
    return tabular_rows(
        with_field_names(_with_error(parsed_df)).withColumn(
            "lines", F.explode_outer(valid_batches)
        ),
        "lines",
    )


def split_lines(decoded_df: DataFrame) -> DataFrame:
    """Explode `lines` into one row per line and parse its `values`. Record rows of other formats pass through."""
    exploded_df = decoded_df.withColumn("separator", _separator()).withColumn(
        "line", F.explode_outer("lines")
    )
    return exploded_df.withColumn(
        "values", F.coalesce("values", _split_values(F.col("line")))
    )


def _separator() -> Column:
    return F.create_map(*(F.lit(item) for pair in SEPARATORS.items() for item in pair))[
        F.col("extension")
    ]


def _batch_records(records: Column) -> Column:
    """Group the data records into batches. A leading null replaces the header and becomes the chunk row."""
    last_index = F.size(records) - 1

    # Inside a lambda, `slice` would copy the whole array for every batch.
    def build_batch(start_index: Column) -> Column:
        indices = F.sequence(
            start_index, F.least(start_index + _LINES_PER_ROW - 1, last_index)
        )
        return F.when(
            start_index > 0, F.transform(indices, lambda index: F.get(records, index))
        )

    return F.transform(
        F.sequence(F.lit(1 - _LINES_PER_ROW), last_index, F.lit(_LINES_PER_ROW)),
        build_batch,
    )


def _split_records(text: Column) -> Column:
    """Split text into records, skipping blank lines. A record with an unclosed quote extends to the end of the text."""
    matched_records = F.regexp_extract_all(
        text,
        _build_pattern(
            rf"(?=[^\r\n]){_LENIENT_FIELD_PATTERN}(?:[SEP]{_LENIENT_FIELD_PATTERN})*+"
        ),
        0,
    )
    lines = F.array_remove(F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n"), "")
    return F.when(text.contains('"'), matched_records).otherwise(lines)


def _split_values(record: Column) -> Column:
    """Split a record into fields and unquote them."""

    def unquote(field: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(field, rf'(?s)\A"({QUOTED_TEXT_PATTERN})"(.*)', group)
            for group in (1, 2)
        )
        unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        return F.when(field.startswith('"'), unquoted).otherwise(field)

    plain_fields = F.split(record, _build_pattern(r"\SEP"))
    return F.when(
        record.contains('"'), F.transform(_extract_quoted_fields(record), unquote)
    ).otherwise(plain_fields)


def _count_values(record: Column) -> Column:
    """Count the fields in a record."""
    separator_count = F.octet_length(record) - F.octet_length(
        F.replace(record, F.col("separator"))
    )
    return F.when(
        record.contains('"'), F.size(_extract_quoted_fields(record))
    ).otherwise(separator_count + 1)


def _has_balanced_quotes(text: Column) -> Column:
    """Check whether every quoted field is closed, assuming the text starts outside quotes."""
    return ~text.contains('"') | (
        F.regexp_instr(
            text,
            _build_pattern(rf"\A{_FIELD_PATTERN}(?:[SEP\r\n]{_FIELD_PATTERN})*+\z"),
        )
        > 0
    )


def _with_error(chunks: DataFrame) -> DataFrame:
    """Validate each chunk using `header`, `is_utf8`, `is_closed` and `most_values`, and set `error` if it is null."""
    header = F.col("header")
    error = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(header.isNull(), "the file has no header")
        .when(~F.col("is_utf8"), INVALID_UTF8_ERROR)
        .when(~F.col("is_closed"), UNCLOSED_QUOTE_ERROR)
        .when(
            F.col("most_values") > F.size(header),
            "a record has more fields than the header",
        )
    )
    return chunks.withColumn("error", error)


def _extract_quoted_fields(record: Column) -> Column:
    return F.regexp_extract_all(
        F.concat("separator", record), _build_pattern(f"[SEP]({_FIELD_PATTERN})"), 1
    )


def _build_pattern(template: str) -> Column:
    return F.replace(F.lit(template), F.lit("SEP"), F.col("separator"))

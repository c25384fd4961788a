"""Decode files that contain a single JSON array of objects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.documents import (
    allow_duplicate_keys,
    is_object,
    members,
    parse_json_strict,
    quote_numbers,
    unwrap_numbers,
    wrap_oversize_numbers,
)
from tillhouse.functions.text import decode_utf8
from tillhouse.sources.decoded import (
    FILE_COLUMNS,
    INVALID_UTF8_ERROR,
    has_metadata_fields,
    encode_layout,
    drop_metadata_keys,
)

INVALID_JSON_ARRAY_ERROR = "the file is not one complete JSON array of objects"


def decode_json_arrays(chunks: DataFrame) -> DataFrame:
    """Decode the output of `chunks.read_chunks` without a shuffle."""
    allow_duplicate_keys(chunks.sparkSession)
    text = F.col("text")
    variants = F.col("typed")
    string_maps = F.col("spelled")
    all_objects = F.forall(variants, is_object) & F.forall(
        string_maps, lambda record: record.isNotNull()
    )
    # An empty chunk in a multi-chunk file indicates a stray comma.
    is_complete = (F.size(variants) > 0) | (
        F.col("end") - F.col("start") == F.col("size_bytes")
    )
    parse_error = F.when(~F.col("is_utf8"), INVALID_UTF8_ERROR).when(
        ~(all_objects & is_complete).eqNullSafe(True), INVALID_JSON_ARRAY_ERROR
    )
    parsed_df = (
        chunks.withColumn("text", decode_utf8(F.col("file_bytes")))
        .withColumn("wrapped", wrap_oversize_numbers(text))
        .withColumns(
            {
                "is_utf8": F.is_valid_utf8(text),
                "typed": parse_json_strict(F.col("wrapped"), "array<variant>"),
                "spelled": F.from_json(
                    quote_numbers(text), "array<map<string,string>>"
                ),
            }
        )
        .withColumns(
            {
                "header": F.array_distinct(
                    F.flatten(
                        F.transform(string_maps, lambda record: F.map_keys(record))
                    )
                ),
                "record_count": F.size(variants).cast("bigint"),
                "error": F.coalesce("error", parse_error),
            }
        )
    )
    # The leading null becomes the chunk row.
    entries = F.when(
        F.col("error").isNull(),
        F.concat(F.array(F.lit(None)), F.arrays_zip(variants, string_maps)),
    )
    return parsed_df.select(
        *FILE_COLUMNS,
        "header",
        "start",
        "record_count",
        "error",
        F.inline_outer(entries),
    ).select(
        *FILE_COLUMNS,
        *(
            F.when(variants.isNull(), F.col("header")).alias(name)
            for name in ("header", "names")
        ),
        "start",
        "record_count",
        "error",
        *_record_columns(variants, string_maps),
    )


def _record_columns(variant: Column, string_map: Column) -> list[Column]:
    """Build a record row's `layout`, `values` and `document` (the object's JSON without its metadata keys).

    Args:
        variant: The object as a variant, used for the document and nested values.
        string_map: The object as a map of strings, parsed with numbers quoted to preserve their original formatting.
    """

    def restore_nested_value(key: Column, value: Column) -> Column:
        is_nested = value.startswith("{") | value.startswith("[")
        return F.when(
            is_nested, unwrap_numbers(variant.cast("map<string,string>")[key])
        ).otherwise(value)

    # Layout lookups return the first match, so reverse the order to use the last value of a duplicate key.
    layout = encode_layout(F.reverse(F.map_keys(string_map)))
    values = F.reverse(
        F.map_values(F.transform_values(string_map, restore_nested_value))
    )
    without_metadata = F.to_variant_object(drop_metadata_keys(members(variant)))
    document = F.to_json(
        F.when(has_metadata_fields(layout), without_metadata).otherwise(variant)
    )
    return [layout.alias("layout"), values.alias("values"), document.alias("document")]

"""Functions for building and querying JSON documents stored in variant columns."""

import json
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.names import column

# Starting at the end of the previous match, captures non-numeric text (including whole strings), then one number.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?\d[\d.eE+-]*+)'
# Numbers that a variant would serialise differently: trailing zeros, exponents, negative zero or too many digits.
_NON_CANONICAL_NUMBER_PATTERN = r"\.\d*0(?!\d)|\d[eE]|-0(?!\d)|[\d.]{30}"
# Valid numbers that may not fit in a variant: too long for a decimal, or beyond the precision or range of a double.
_OVERSIZE_NUMBER_PATTERN = (
    r"(?=-?(?:[\d.]{39}|[\d.]{16,}+[eE]|[\d.]++[eE][+-]?\d{3}))"
    r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+(?![\d.eE+-])"
)
_OVERSIZE_PREFILTER_PATTERN = r"\d(?:[\d.]{15}|[eE][+-]?\d{3})"


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark would otherwise reject the whole document."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_strict(text: Column, data_type: str = "variant") -> Column:
    """Parse text containing exactly one JSON value; return null for anything else.

    Spark's parsers ignore trailing content after the first value. To detect it, the text is wrapped in an array
    followed by its checksum, which is the second and last element only if the text is one complete value.
    """
    checksum = F.concat(F.lit("["), F.xxhash64(text).cast("string"), F.lit("]"))
    strict_options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(
        F.concat(F.lit("["), text, F.lit(","), checksum, F.lit("]")),
        f"array<{data_type}>",
        strict_options,
    )
    validated = F.filter(
        F.array(parsed),
        lambda pair: (F.size(pair) == 2) & (F.to_json(F.get(pair, 1)) == checksum),
    )
    return F.get(F.get(validated, 0), 0)


def with_parsed_json(
    df: DataFrame, text: str, output_col: str = "document"
) -> DataFrame:
    """Parse a JSON string column into `output_col`, which is null unless the text is exactly one JSON value."""
    allow_duplicate_keys(df.sparkSession)
    # Spark inlines a projected expression into every filter that uses it. A generator (explode) parses only once.
    return df.withColumn(output_col, F.explode(F.array(parse_json_strict(F.col(text)))))


def find_documents(
    df: DataFrame, text: str, fragment: object, output_col: str = "document"
) -> DataFrame:
    """Return the rows whose JSON `text` contains `fragment`, with the parsed document in `output_col`.

    Parsing is expensive, so rows are prefiltered by substring: text without escape sequences can only match
    if it contains every key and string value of the fragment verbatim.
    """
    raw_json = F.col(text)
    has_all_terms = reduce(
        and_,
        (raw_json.contains(f'"{term}"') for term in _extract_search_terms(fragment)),
        F.lit(True),
    )
    candidates_df = df.filter(has_all_terms | raw_json.contains("\\"))
    return with_parsed_json(candidates_df, text, output_col).filter(
        json_contains(F.col(output_col), fragment)
    )


def quote_numbers(text: Column) -> Column:
    """Quote the numbers in JSON text so that parsing preserves literals such as 1.50 and 1e3."""
    return F.regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def wrap_oversize_numbers(text: Column) -> Column:
    """Wrap JSON numbers that a variant cannot store losslessly as strings, e.g. {"$number": "1e999"}."""
    skip_pattern = (
        rf'"(?:[^"\\]++|\\.)*+"|[^"\d-]++|(?!{_OVERSIZE_NUMBER_PATTERN})-?\d[\d.eE+-]*+'
    )
    wrapped = F.regexp_replace(
        text,
        rf"\G((?:{skip_pattern})*+)({_OVERSIZE_NUMBER_PATTERN})",
        r'$1{"\$number":"$2"}',
    )
    return F.when(text.rlike(_OVERSIZE_PREFILTER_PATTERN), wrapped).otherwise(text)


def unwrap_numbers(text: Column) -> Column:
    """Restore the number literals wrapped by `wrap_oversize_numbers` in a serialised variant."""
    restored = F.regexp_replace(
        text, rf'\{{"\$number":"({_OVERSIZE_NUMBER_PATTERN})"}}', "$1"
    )
    return F.when(text.contains('{"$number"'), restored).otherwise(text)


def document_text(document: Column) -> Column:
    """Serialise a stored document to a JSON string."""
    return unwrap_numbers(F.to_json(document))


def row_to_json(column_names: Sequence[str]) -> Column:
    """Combine the named columns into one JSON object, including nulls."""
    return F.to_variant_object(F.struct(*map(column, column_names)))


def is_object(document: Column) -> Column:
    """Check whether a document is a JSON object without reading its members."""
    return F.try_variant_get(document, "$", "struct<any:variant>").isNotNull()


def members(document: Column) -> Column:
    """Return an object's members as a map of variants, or null if the document is not an object."""
    return F.try_variant_get(document, "$", "map<string,variant>")


def get_json_member(document: Column, *keys: str) -> Column:
    """Return the variant at a path of exact keys, or null if a key is missing or a parent is not an object."""
    for key in keys:
        # Spark's path syntax has no escaping, so keys with special characters fall back to a slower map lookup.
        is_identifier = key.isascii() and key.isidentifier()
        document = (
            F.try_variant_get(document, f"$.{key}", "variant")
            if is_identifier
            else members(document)[key]
        )
    return document


def json_type(document: Column) -> Column:
    """Return 'object', 'array', 'string', 'number', 'boolean' or 'null'. SQL null input returns SQL null."""
    variant_type = F.substring_index(F.schema_of_variant(document), "<", 1)
    type_expr = F.when(variant_type == "VOID", "null")
    for type_name in ("string", "object", "array", "boolean"):
        type_expr = type_expr.when(variant_type == type_name.upper(), type_name)
    return type_expr.when(variant_type.isNotNull(), "number")


def json_field(
    document: Column, *keys: str, source_text: Column | None = None
) -> Column:
    """Extract a field as text: strings are unescaped, objects and arrays stay JSON, and JSON null becomes SQL null.

    Variants normalise numbers. Pass the `source_text` the document was parsed from to preserve their formatting.
    """
    value = get_json_member(document, *keys)
    if source_text is not None:
        value_type = F.when(
            source_text.rlike(_NON_CANONICAL_NUMBER_PATTERN), json_type(value)
        )
        value = (
            F.when(
                value_type == "number",
                get_json_member(F.try_parse_json(quote_numbers(source_text)), *keys),
            )
            .when(
                value_type.isin("object", "array"),
                get_json_member(
                    F.try_parse_json(wrap_oversize_numbers(source_text)), *keys
                ),
            )
            .otherwise(value)
        )
    return F.get(F.transform(F.array(value.cast("string")), unwrap_numbers), 0)


def json_contains(document: Column, fragment: object) -> Column:
    """Check whether a document contains `fragment`, a Python value as returned by `json.loads`.

    Containment is recursive: objects must contain the fragment's value under each of its keys, and arrays must
    have an element containing each of its elements. Scalars must match in type and value. Never returns null.
    """
    if isinstance(fragment, dict):
        conditions = [
            json_contains(get_json_member(document, key), expected)
            for key, expected in fragment.items()
        ]
        return reduce(and_, conditions) if conditions else is_object(document)
    if isinstance(fragment, list):
        elements = F.try_variant_get(document, "$", "array<variant>")
        return reduce(
            and_,
            (_any_element_contains(elements, expected) for expected in fragment),
            elements.isNotNull(),
        )
    if fragment is None or isinstance(fragment, str | bool):
        return F.to_json(document).eqNullSafe(
            F.to_json(F.parse_json(F.lit(json.dumps(fragment))))
        )
    return _equals_number(document, fragment)


def _extract_search_terms(fragment: object) -> list[str]:
    if isinstance(fragment, dict):
        return [*fragment, *_extract_search_terms(list(fragment.values()))]
    if isinstance(fragment, list):
        return [term for element in fragment for term in _extract_search_terms(element)]
    return [fragment] if isinstance(fragment, str) else []


def _any_element_contains(elements: Column, fragment: object) -> Column:
    return F.exists(elements, lambda element: json_contains(element, fragment))


def _equals_number(document: Column, expected: float) -> Column:
    """Compare as both double and decimal: doubles lose precision on long IDs, decimals on tiny or huge values."""
    actual = document.cast("string")
    literal = F.lit(repr(expected))
    conditions = [
        actual.try_cast(dtype).eqNullSafe(literal.try_cast(dtype))
        for dtype in ("double", "decimal(38,9)")
    ]
    return F.when(json_type(document) == "number", reduce(and_, conditions)).otherwise(
        False
    )

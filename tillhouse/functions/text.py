"""Functions for normalising manually entered text."""

from codecs import BOM_UTF8

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace, plus the four ASCII separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\v\f\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Null placeholders written by export tools. Matching is exact: 'null' and 'N/A' are kept as values.
NULL_TEXTS = ("", "None", "nan", "NaN", "NULL", "<NA>")

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_ASCII_TITLE = r"\A[A-Z][a-z]*+(?:[ '-][A-Z][a-z]*+)*+\z"


def clean_string(text: Column) -> Column:
    """Trim surrounding whitespace and convert null placeholders to null."""
    # Most values start and end with visible ASCII, and checking for that is three times as fast as trimming.
    is_trimmed = text.between("!", "~") & F.substring(text, -1, 1).between("!", "~")
    return F.when(is_trimmed & ~text.isin(*NULL_TEXTS), text).otherwise(
        _strip_or_null(text)
    )


def lower_case(text: Column) -> Column:
    """Clean text and convert it to lowercase, the canonical form for statuses and emails."""
    return F.lower(clean_string(text))


def upper_case(text: Column) -> Column:
    """Clean text and convert it to uppercase."""
    return F.upper(clean_string(text))


def title_case(text: Column) -> Column:
    """Clean text and capitalise each run of cased letters: o'NEIL mary-ann becomes O'Neil Mary-Ann.

    `initcap` only treats spaces as word boundaries, so a temporary space is inserted at all other word
    boundaries and removed afterwards. Existing spaces are temporarily doubled to distinguish them.
    """
    padded = F.regexp_replace(
        _strip_or_null(text), f" |[^{_CASED}](?=[{_CASED}])", "$0 "
    )
    is_title_case = text.rlike(_ASCII_TITLE) & ~text.isin(*NULL_TEXTS)
    return F.when(is_title_case, text).otherwise(
        F.regexp_replace(F.initcap(padded), " ( ?)", "$1")
    )


def yes_no_flag(text: Column) -> Column:
    """Parse a case-insensitive yes/no value as a boolean; return null for anything else."""
    return F.create_map(*map(F.lit, ("YES", True, "NO", False)))[upper_case(text)]


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping a leading BOM. Invalid bytes are preserved for `is_valid_utf8` to detect."""
    has_bom = F.substring(content, 1, 3) == F.lit(BOM_UTF8)
    return (
        F.when(has_bom, F.substr(content, F.lit(4))).otherwise(content).cast("string")
    )


def _strip_or_null(text: Column) -> Column:
    stripped = F.btrim(text, F.lit(WHITE_SPACE))
    return F.when(~stripped.isin(*NULL_TEXTS), stripped)

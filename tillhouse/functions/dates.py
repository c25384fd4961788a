"""Date parsing functions. Timestamps are timezone-naive, so timezone settings do not affect them."""

import re
from collections.abc import Sequence
from datetime import UTC, datetime
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.text import WHITE_SPACE

# Supported date formats. `yyyy` is four digits; every other field is one or two.
ISO = ("yyyy-M-d H:m:s", "yyyy-M-dTH:m:s", "yyyy-M-d")
DAY_FIRST = (*ISO, "yyyy/M/d", "d-M-yyyy", "d/M/yyyy")
MONTH_FIRST = (*ISO, "yyyy/M/d", "M-d-yyyy", "M/d/yyyy")

# Matches the ISO formats, which Spark can cast directly.
_ISO_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{1,2}+-[0-9]{1,2}+(?:[ T][0-9]{1,2}+:[0-9]{1,2}+:[0-9]{1,2}+)?+\z"
_FIELD = re.compile("(yyyy|[MdHms])")


def parse_date(
    text: Column, layouts: Sequence[str] = MONTH_FIRST, strip: bool = False
) -> Column:
    """Parse a timestamp using the first matching format; return null if none matches or the date is invalid.

    Surrounding whitespace is rejected unless `strip` is set. Each value is parsed independently, so the
    result does not depend on row order. A regex match followed by a cast is much cheaper than trying
    each format in turn, which raises an exception on every mismatch.
    """
    iso_candidates = []
    remaining_formats = layouts
    padding = f"[{WHITE_SPACE}]*+" if strip else ""
    if tuple(layouts[: len(ISO)]) == ISO:
        iso_candidates.append(F.when(text.rlike(_ISO_PATTERN), text))
        remaining_formats = layouts if strip else layouts[len(ISO) :]
    # Consecutive formats with the same fields share one regex, which keeps the generated code small.
    for fields, formats in groupby(
        remaining_formats, lambda fmt: set(_FIELD.findall(fmt))
    ):
        regexes = [_format_to_regex(fmt, index) for index, fmt in enumerate(formats)]
        pattern = rf"\A{padding}(?:{'|'.join(regexes)}){padding}\z"
        iso_candidates.append(
            F.when(
                text.rlike(pattern),
                F.regexp_replace(
                    text, pattern, _build_iso_replacement(fields, len(regexes))
                ),
            )
        )
    return F.coalesce(*iso_candidates).try_cast("timestamp_ntz")


def parse_date_dayfirst(text: Column) -> Column:
    """Parse a timestamp using day-first formats, so 05-01-2024 is 5 January."""
    return parse_date(text, DAY_FIRST)


def calendar_day(moment: str) -> Column:
    """Cast the named timestamp column to a date."""
    return F.col(moment).cast("date")


def calendar_month(moment: str) -> Column:
    """Truncate the named date or timestamp column to the first day of the month."""
    return F.trunc(calendar_day(moment), "month")


def timestamp_literal(moment: datetime) -> Column:
    """Return a `timestamp_ntz` literal that is independent of the system and session timezones."""
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime. This is the default clock for a run."""
    return datetime.now(UTC).replace(tzinfo=None)


def _format_to_regex(fmt: str, index: int) -> str:
    """Convert a date format to a regex with one named group per field, suffixed with `index`."""

    def token_to_regex(token: str) -> str:
        digits = "(?!0000)[0-9]{4}" if token == "yyyy" else "[0-9]{1,2}"
        return (
            f"(?<{token}{index}>{digits})"
            if _FIELD.fullmatch(token)
            else re.escape(token)
        )

    return "".join(map(token_to_regex, _FIELD.split(fmt)))


def _build_iso_replacement(fields: set[str], num_formats: int) -> str:
    """Build a regex replacement that puts the fields in ISO order. Groups from unmatched formats are empty."""

    def build_backreferences(match: re.Match) -> str:
        return (
            "".join(f"${{{match[0]}{index}}}" for index in range(num_formats))
            if match[0] in fields
            else "0"
        )

    return _FIELD.sub(build_backreferences, "yyyy-M-d H:m:s")

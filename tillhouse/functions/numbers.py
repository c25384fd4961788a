"""Number parsing functions. Invalid input returns null instead of failing the job."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cast alone would also accept '1d', '1f', 'nan', 'inf' and hexadecimal.
_DECIMAL_PATTERN = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
# Fast path for nearly all values: cheap to match, and cannot overflow a double or a bigint.
_SIMPLE_NUMBER_PATTERN = r"\A[0-9]{1,18}+(?:\.[0-9]++)?+\z"


def parse_number(text: Column) -> Column:
    """Parse a finite number as a double, allowing a sign, decimal point, exponent and surrounding whitespace."""
    value = text.try_cast("double")
    return F.when(
        text.rlike(_SIMPLE_NUMBER_PATTERN)
        | (text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < math.inf)),
        value,
    )


def parse_integer(text: Column) -> Column:
    """Parse a bigint without precision loss, truncating toward zero ('2.7' becomes 2); return null on overflow."""
    decimal_value = text.try_cast("decimal(38,19)")
    # The double is only used to filter out extreme exponents, which would be slow to expand as decimals.
    magnitude = F.abs(parse_number(text))
    fallback = F.when(magnitude < 0.5, 0).when(
        magnitude < 1e19, decimal_value.try_cast("bigint")
    )
    return F.when(
        text.rlike(_SIMPLE_NUMBER_PATTERN),
        F.substring_index(text, ".", 1).try_cast("bigint"),
    ).otherwise(fallback)


def repair_price(text: Column) -> Column:
    """Normalise a formatted price for parsing: '$1,250.00' becomes '1250.00', and '12,5' becomes '12.5'."""
    with_decimal_point = F.regexp_replace(text, r",(\d\d?)\z", ".$1")
    return F.regexp_replace(with_decimal_point, r"\A\$|,", "")

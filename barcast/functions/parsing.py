"""Strict parsers for CSV fields. Malformed input returns null rather than raising or being coerced.

Spark's built-in casts are too lenient for a price feed: they accept `1d`, `inf`, `0x1p3`
and dates without a time. The patterns below handle validation; the casts only convert.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    length,
    lit,
    split,
    transform,
    trim,
    when,
)

# Field formats. Possessive quantifiers keep matching linear on long malformed input.
INTEGER_PATTERN = r"[+-]?+\d++"
DECIMAL_PATTERN = r"[+-]?+(?:\d++(?:\.\d*+)?+|\.\d++)(?:[eE][+-]?+\d++)?+|NaN"
HOUR_MINUTE_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d"
TIMESTAMP_PATTERN = rf"(?!0000)\d{{4}}-\d\d-\d\d {HOUR_MINUTE_PATTERN}:[0-5]\d(?:[+-]{HOUR_MINUTE_PATTERN})?"


def split_fields(line: Column) -> Column:
    """Split a line on commas and trim each field. A null line is treated as empty."""
    return transform(split(coalesce(line, lit("")), ","), lambda field: trim(field))


def matches(field: Column, pattern: str) -> Column:
    """Check whether the entire field matches the regex `pattern`."""
    return field.rlike(rf"\A(?:{pattern})\z")


def parse_integer(field: Column) -> Column:
    """Parse a 64-bit integer with no decimal point or exponent."""
    return when(matches(field, INTEGER_PATTERN), field.try_cast("bigint"))


def parse_timestamp(field: Column) -> Column:
    """Parse a valid `yyyy-MM-dd HH:mm:ss`, converting to UTC if it has a signed `HH:mm` offset."""
    local_ts = field.substr(1, 19).try_cast("timestamp_ntz")
    offset = field.substr(20, 6).try_cast("interval hour to minute")
    utc_ts = when(length(field) > 19, local_ts - offset).otherwise(local_ts)
    return when(matches(field, TIMESTAMP_PATTERN), utc_ts)


def all_decimal_or_empty(fields: Column) -> Column:
    """Check whether every array element is null, empty, NaN or a decimal number."""
    optional_decimal = f"(?:{DECIMAL_PATTERN})?+"
    return matches(
        array_join(fields, ","), f"{optional_decimal}(?:,{optional_decimal})*+"
    )

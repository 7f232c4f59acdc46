"""Strict casts that return null for invalid values instead of raising an error or coercing them.

Spark's built-in casts are too permissive for schema enforcement: they parse "1d" as a number and "2024" as a
timestamp, and truncate 1.5 to 1. Strings are therefore validated against the accepted format before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampType,
)

from curbcast.functions.numeric import is_finite

# Allowed characters for integers, decimals and timestamps. The cast determines whether a match is a valid value.
_INTEGER_PATTERN = "[-+0-9]+"
_DECIMAL_PATTERN = "[-+0-9.eE ]+"
_TIMESTAMP_PATTERN = (
    "[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(?:[.][0-9]+)?"
)


def _null_unless_matches(text: Column, pattern: str) -> Column:
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text)


def parse_cell(text: Column, target_type: DataType) -> Column:
    """Parse a CSV cell as `target_type`.

    Integers are signed digits within range. Doubles use decimal or scientific notation or are NaN, and may be padded
    with spaces. Timestamps are `yyyy-MM-dd HH:mm:ss`, with optional fractional seconds and `T` separator.
    """
    if isinstance(target_type, IntegralType):
        text = _null_unless_matches(text, _INTEGER_PATTERN)
    elif isinstance(target_type, FractionalType):
        text = _null_unless_matches(text, f"{_DECIMAL_PATTERN}| *NaN *")
    elif isinstance(target_type, TimestampType):
        text = _null_unless_matches(text, _TIMESTAMP_PATTERN)
    return text.try_cast(target_type)


def cast_lossless(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast a value from `source_type` to `target_type`, returning null if it cannot be converted losslessly.

    Strings cast to a numeric type are parsed as decimals, so " 1 " and "1.0" both become the integer 1.
    """
    if source_type == target_type:
        return value
    if isinstance(source_type, StringType) and isinstance(target_type, NumericType):
        number = _null_unless_matches(F.trim(value), _DECIMAL_PATTERN)
        if isinstance(target_type, IntegralType):
            return _cast_if_integral(number.try_cast("decimal(38,19)"), target_type)
        return F.when(
            is_finite(number.try_cast("double")), number.try_cast(target_type)
        )
    if isinstance(source_type, FractionalType) and isinstance(
        target_type, IntegralType
    ):
        return _cast_if_integral(value, target_type)
    return value.try_cast(target_type)


def _cast_if_integral(number: Column, target_type: DataType) -> Column:
    return F.when(number % 1 == 0, number.try_cast(target_type))
